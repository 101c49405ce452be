"""Tests for merging chat events into conversations and rendering them. All conversations are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from distillframe.llm.chat import ChatTemplate, Message, format_conversations
from distillframe.llm.chat_audit import audit_conversations
from tests.llm.corpora import generate_text, sha256, with_extra_columns
from tests.support import collect_sorted_tuples

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(["\\", "\n", "<", "<turn>", "</turn>", "/turn>", "assistant", "é"])
).map("".join)


def make_events_df(spark, events):
    schema = "conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string, text string"
    return spark.createDataFrame(random.Random(0).sample(events, len(events)), schema)


def test_deltas_edits_regenerations_deletions_and_redeliveries(spark):
    events = [
        (1, 0, 1, 1, "start", "user", "Whats 2+2"),
        (1, 1, 1, 2, "start", "assistant", None),
        (1, 1, 1, 3, "delta", None, "Five"),
        (1, 2, 1, 4, "start", "user", "Wrong"),
        (1, 0, 1, 5, "edit", None, "What is 2+2?"),
        (1, 2, 1, 6, "delete", None, None),
        (1, 1, 1, 7, "regenerate", None, None),
        (1, 1, 1, 8, "delta", None, "Fo"),
        (1, 1, 1, 8, "delta", None, "Fo"),
        (1, 1, 1, 9, "thumbs_up", None, "ignored"),
        (1, 1, 1, 10, "delta", None, "ur</turn>"),
    ]
    expected_text = (
        "<turn>user\nWhat is 2+2?</turn>\n<turn>assistant\nFour<\\/turn></turn>\n"
    )
    result_df = format_conversations(
        with_extra_columns(make_events_df(spark, events), "section", "loss_spans")
    )
    assert collect_sorted_tuples(result_df) == [(1, 0, 2, expected_text, [(47, 59)], 1)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Message,
            EDGE_CASE_TEXT_STRATEGY | st.just("assistant"),
            EDGE_CASE_TEXT_STRATEGY,
        ),
        max_size=4,
    )
)
def test_render_and_parse_round_trip(messages):
    template = ChatTemplate()
    text, spans = template.render(messages)
    assert list(template.parse(text)) == messages
    assert text.count(template.start) == text.count(template.end) == len(messages)
    assert [template.unescape(text[start:end]) for start, end in spans] == [
        content for role, content in messages if role == "assistant"
    ]


def test_large_conversation_is_split_into_sections_without_data_loss(spark):
    turns = [
        (
            "assistant" if turn % 2 else "user",
            generate_text(turn, 100_000 if turn == 7 else 3),
        )
        for turn in range(1000)
    ]
    sections_df = format_conversations(
        make_events_df(
            spark,
            [
                (5, turn, 1, turn, "start", *message)
                for turn, message in enumerate(turns)
            ],
        )
    )
    assert collect_sorted_tuples(sections_df, "section", "n_turns") == [
        (0, 256),
        (1, 256),
        (2, 256),
        (3, 232),
    ]
    assistant_text = "".join(text for _, text in turns[1::2])
    expected = (
        5,
        1000,
        sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(assistant_text),
        sha256(assistant_text),
    )
    assert collect_sorted_tuples(
        audit_conversations(sections_df).drop("formatted_chars")
    ) == [expected]


def test_nulls_and_tied_turns(spark):
    events = [
        (None, None, None, None, "start", "user", "last"),
        (None, 0, 2, 1, "delta", "assistant", "orphan"),
        (None, 0, 1, 1, "start", None, None),
        (3, 0, 1, 1, None, "user", "no kind"),
    ]
    actual = collect_sorted_tuples(
        audit_conversations(format_conversations(make_events_df(spark, events))),
        "conv_id",
        "n_turns",
        "turns_sha256",
    )
    assert actual == [
        (None, 3, sha256("\n\nassistant\norphan\nuser\nlast\n")),
        (3, 0, sha256("")),
    ]


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(start="###", end="</s>")


def test_empty_log(spark):
    assert (
        audit_conversations(format_conversations(make_events_df(spark, []))).collect()
        == []
    )
