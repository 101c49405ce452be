"""Small query tests with hand-computed expected rows. All texts and log lines are synthetic."""

from datetime import UTC, date, datetime
from math import inf, log, nan

import pytest

from distillframe.queries import calls, prompting, scores, students, training_data
from tests.edge_tables import write_tables
from tests.support import collect_sorted_tuples, format_user_turn

PROMPT_PREFIX = (
    "Summarize the text in three plain lines of at most 50 characters each.\nText: "
)
NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)


def call(
    call_id: int,
    doc_id: int,
    model: str,
    hour: int,
    text: str | None,
    error: str | None = None,
) -> tuple:
    return call_id, doc_id, model, NOON.replace(hour=hour), NOON, "P:", text, error


def line(
    run_id: str, step: int, loss: float | None = None, eval_loss: float | None = None
) -> tuple:
    return run_id, step, NOON, 0.0, loss, None, eval_loss


TABLES = {
    "report_texts": [
        (1, "law", "a b"),
        (2, "law", "c"),
        (3, "law", "d"),
        (4, None, None),
        (5, None, "w " * 1977),
        (6, None, "w " * 2000),
        (7, "tax", "e"),
    ],
    "model_calls": [
        call(10, 1, "teacher", 1, "P:- old"),
        *[call(11, 1, "teacher", 1, "P: - a\n- b\n- c\n")] * 2,
        call(12, 1, "student", 23, "??- a **d**"),
        call(20, 2, "teacher", 1, None, "timeout"),
        call(21, 2, "teacher", 2, "P:- cut", "overload"),
        call(30, 3, "teacher", 1, "P: "),
    ],
    "trainer_logs": [
        line("a", 100, loss=4.0),
        line("a", 500, loss=9.0),
        line("a", 500, loss=2.0, eval_loss=1.5),
        line("a", 600, loss=inf),
        line("a", 1000, eval_loss=nan),
        line("a", 1000, eval_loss=1.03125),
        line("a", 1500, eval_loss=1.03125),
        line("a", 2000, loss=1.0, eval_loss=1.25),
        line("b", 100, loss=3.0),
    ],
    "token_logits": [
        (1, "a", 500, 7, 900.0, True),
        (1, "a", 500, 8, 900.0, False),
        (1, "a", 500, 9, nan, False),
        (2, "a", 500, 7, log(3), False),
        (2, "a", 500, 8, 0.0, False),
        (2, "a", 500, 8, -5.0, True),
        (3, "a", 1000, 7, 1.0, False),
    ],
    "summary_pairs": [
        (1, "law", "x", "- a\n- b\n- c"),
        (2, "law", "x", "<bos><start_of_turn>user\nx<end_of_turn>\n **y** "),
        (3, "law", "x", "y"),
        (4, None, "w " * 2100, "z" * 51),
        (5, None, "x", None),
        (6, None, None, " "),
    ],
    "conversations": [
        (1, 7, "assistant", " Hello "),
        *[(1, 0, "user", "Hi")] * 2,
        (2, 0, "system", "Be brief"),
        (3, 0, "user", "Hi"),
        (3, 1, "user", "Anyone?"),
        (4, 0, "user", None),
    ],
    "encoded_examples": [
        (1, [7]),
        (2, [7] * 3),
        (3, None),
        (4, [7] * 2),
        (5, [7] * 2),
        (6, [7] * 5),
    ],
}
TABLES["documents"] = [
    (doc_id, text, None, None, None) for doc_id, _, text in TABLES["report_texts"]
]

EXPECTED = {
    calls.completion_extract: [
        (10, "- old"),
        (11, "- a\n- b\n- c"),
        (12, "- a **d**"),
        (20, None),
        (21, "- cut"),
        (30, ""),
    ],
    calls.nonempty_pairs: [(1, 11, "a b", "P: - a\n- b\n- c\n"), (3, 30, "d", "P: ")],
    calls.pending_documents: [(2, 2, "overload"), (7, 0, None)],
    calls.run_report: [
        (None, "no_room", 1, 1978),
        (None, "no_text", 1, 0),
        (None, "too_long", 1, 2001),
        ("law", "empty", 1, 2),
        ("law", "error", 1, 2),
        ("law", "ok", 1, 3),
        ("tax", "not_called", 1, 2),
    ],
    calls.format_rates_by_model: [
        ("student", date(2025, 3, 9), 1, 0, 0.0),
        ("teacher", date(2025, 3, 9), 3, 1, 1 / 3),
    ],
    calls.teacher_student_compare: [(1, "- a\n- b\n- c", "- a **d**", 0.4)],
    scores.eval_loss: [("a", 500, 2, pytest.approx((log(2) + log(4)) / 2))],
    scores.best_checkpoint: [
        ("a", 500, 1.5, "best_model_eval_loss_1.5000"),
        ("a", 1000, 1.03125, "best_model_eval_loss_1.0312"),
    ],
    scores.final_versus_best_model: [
        ("a", 4, 2000, 1.25, 1000, 1.03125, 0.21875),
        ("b", 0, *[None] * 5),
    ],
    scores.training_curve: [
        ("a", 500, 1.5, 2, 3.0),
        ("a", 1000, 1.03125, 0, None),
        ("a", 1500, 1.03125, 0, None),
        ("a", 2000, 1.25, 1, 1.0),
    ],
    # Context 1 always keeps two tokens and context 3 keeps one. top_prob is the highest token probability in context 2.
    scores.sampling_settings_sweep: [
        (temperature, top_p, 3, 4 + (top_prob < top_p), 2 - (top_prob < top_p))
        for temperature, top_prob in [
            (0.2, 0.996),
            (0.4, 0.94),
            (0.7, 0.83),
            (1.0, 0.75),
        ]
        for top_p in (0.8, 0.9, 0.95)
    ],
    prompting.length_limit_sweep: [
        (512, 2, 0, 4, 97),
        (1024, 2, 0, 4, 97),
        (2000, 1, 1, 4, 97),
        (4096, 0, 0, 6, 4120),
        (8192, 0, 0, 6, 4120),
    ],
    prompting.chat_messages: [
        (1, [("user", f"{PROMPT_PREFIX}x"), ("model", "- a\n- b\n- c")]),
        (
            2,
            [
                ("user", f"{PROMPT_PREFIX}x"),
                ("model", "<bos><start_of_turn>user\nx<end_of_turn>\n **y** "),
            ],
        ),
        (3, [("user", f"{PROMPT_PREFIX}x"), ("model", "y")]),
        (4, [("user", PROMPT_PREFIX + "w " * 2100), ("model", "z" * 51)]),
        (5, [("user", f"{PROMPT_PREFIX}x")]),
    ],
    prompting.chat_template_render: [
        (
            1,
            "ok",
            "<bos><start_of_turn>user\nHi<end_of_turn>\n<start_of_turn>model\nHello<end_of_turn>\n",
        ),
        (2, "system_role", None),
        (3, "not_alternating", None),
        (4, "incomplete", None),
    ],
    training_data.summary_format_check: [
        (1, 3, True, True, True, True),
        (2, 3, True, True, False, False),
        (3, 1, False, True, True, False),
        (4, 1, False, False, True, False),
        (5, 0, False, True, True, False),
        (6, 0, False, True, True, False),
    ],
    training_data.strip_prompt_echo: [
        (1, "x", "- a\n- b\n- c", False),
        (2, "x", "**y**", True),
        (3, "x", "y", False),
        (4, "w " * 2100, "z" * 51, False),
    ],
    # The long example has 2123 prompt tokens, 3 model-turn header tokens, 1 summary token and 2 closing tokens.
    training_data.truncation_report: [(None, 1, 1, 81, 1), ("law", 3, 0, 0, 0)],
    training_data.dataset_preview: [
        (
            4,
            format_user_turn(PROMPT_PREFIX + "w " * 2099 + "w")
            + f"<start_of_turn>model\n{'z' * 51}<end_of_turn>\n",
        )
    ],
    training_data.padding_overhead: [
        (1, 5, 13, 0),
        (4, 2, 13, 4),
        (16, 1, 13, 12),
        (64, 1, 13, 12),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def two_pairs(spark, tmp_path_factory) -> str:
    """Write training pair 1 and held-out pair 3. Pair 1's text has 30 tokens (23 distinct), including five newlines."""
    return write_tables(
        tmp_path_factory.mktemp("pairs"),
        {"summary_pairs": [(1, "", "x", "x"), (3, "", "x", "y")]},
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tables, query):
    assert collect_sorted_tuples(query(spark, tables)) == EXPECTED[query]


def test_vocabulary_assigns_ids_by_training_token_frequency(spark, two_pairs):
    vocabulary = collect_sorted_tuples(
        training_data.vocab_build(spark, two_pairs), "token_id", "token", "occurrences"
    )
    assert vocabulary[:4] == [
        (4, "\n", 5),
        (5, "<end_of_turn>", 2),
        (6, "<start_of_turn>", 2),
        (7, "x", 2),
    ]
    assert (vocabulary[4], vocabulary[-1]) == ((8, ".", 1), (26, "user", 1))
    suffixes = [
        (key, ids[-3:], *rest)
        for key, ids, *rest in collect_sorted_tuples(
            training_data.vocab_encode(spark, two_pairs)
        )
    ]
    assert suffixes == [(1, [7, 5, 4], 30, False), (3, [3, 5, 4], 30, False)]


def test_bigram_student_smooths_over_training_vocabulary_plus_unknown_token(
    spark, two_pairs
):
    bigrams_df = students.student_fit(spark, two_pairs).where(
        "context in ('x', '<start_of_turn>')"
    )
    assert collect_sorted_tuples(bigrams_df) == [
        ("<start_of_turn>", "model", 1, 2 / 26),
        ("<start_of_turn>", "user", 1, 2 / 26),
        ("x", "<end_of_turn>", 2, 3 / 26),
    ]
    # Grouped by context: the 19 seen once in training, then newlines, turn markers and `x`, and the unseen `y`.
    probabilities = [
        *[2 / 25] * 19,
        *[2 / 28] * 3,
        1 / 28,
        *[2 / 26] * 2,
        *[3 / 26] * 3,
        1 / 24,
    ]
    expected_loss = -sum(map(log, probabilities)) / 29
    assert collect_sorted_tuples(students.eval_loss_by_pair(spark, two_pairs)) == [
        (3, 29, pytest.approx(expected_loss))
    ]
