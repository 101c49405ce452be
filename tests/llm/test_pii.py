"""Tests for PII detection against a regex baseline. All names, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from distillframe.llm import queries
from distillframe.llm.pii import estimate_labeler_accuracies, redact, with_pii_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sha256, with_extra_columns
from tests.support import get_executed_plan, collect_sorted_tuples


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_documents_match_baseline(spark, sample_tables, sample_texts):
    result_df = queries.detect_pii(spark, sample_tables)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    rows = collect_sorted_tuples(result_df)
    assert [row[0] for row in rows] == sorted(sample_texts)
    for doc_id, *counts, digest, detected_spans in rows:
        spans = find_baseline_spans(sample_texts[doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in BASELINE_DETECTORS
        ]
        assert digest == sha256(",".join(formatted_spans))
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', sample_texts[doc_id])
        ]
        assert {*formatted_spans, *secret_spans} <= set(detected_spans.split(","))
        assert not detected_spans or re.search("[0-9]", sample_texts[doc_id])


def test_base_spans_match_baseline_on_random_texts(spark):
    parts = [*"a1.@-_+ (😀é\n", "a@b.c", "1.2.3.4", "255", "256", "0004", "00000"]
    parts += ["4111 1111 1111 1111", "+1 234 567 89"]
    texts = [
        "".join(random.Random(seed).choices(parts, k=seed % 40)) for seed in range(1500)
    ]
    for row in with_pii_spans(documents(spark, enumerate(texts))).collect():
        assert [span[:3] for span in row.spans if span.is_base] == find_baseline_spans(
            row.text
        ), row.text


def test_labeler_votes_add_spans_without_false_positives(spark):
    cases = {
        "é😀 write to kim@example.org or 10.1.2.3.": "é😀 write to [EMAIL] or [IP].",
        "card 4111 1111 1111 1111, parcel 4111111111111112": "card [CARD], parcel 4111111111111112",
        "+1 (202) 555-0100 4111111111111111": "[PHONE] [CARD]",
        "call (202) 555-0143 today": "call [PHONE] today",
        "SSN: 219-09-9999, part 000-12-3456": "SSN: [SSN], part 000-12-3456",
        "IBAN GB82 WEST 1234 5698 7654 32 please": "IBAN [IBAN] please",
        'api_key = "f00dfeed0123456789abcdef"': 'api_key = "[SECRET]"',
        "see commit f00dfeed0123456789abcdef": "see commit f00dfeed0123456789abcdef",
        "born on 1990-02-03, printed 2020-02-03": "born on [BIRTH_DATE], printed 2020-02-03",
        "we met Maria Exampleson and Dr. Quill Nobody": "we met [NAME] and Dr. [NAME]",
        "who lives at 12 Nowhere Street": "who lives at [ADDRESS]",
        "the General Public License and Plain Words": "the General Public License and Plain Words",
    }
    assert collect_sorted_tuples(redact(documents(spark, enumerate(cases)))) == list(
        enumerate(cases.values())
    )


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], size=(20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    estimated, _ = estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_edge_case_rows_and_long_repeated_patterns(spark):
    unchanged = [
        *EDGE_CASE_TEXTS,
        "1 " * 100_000,
        "7" * 200_000,
        "a" * 200_000 + " @",
        "+1" + "(" * 100_000,
    ]
    rows = [
        *enumerate(unchanged),
        *[(None, "é a@b.cd " * 20_000)] * 2,
        (-1, "x@y" + ".z" * 100_000),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "spans", "features")
    redacted_df = redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        *[(None, "é [EMAIL] " * 20_000)] * 2,
        (-1, "[EMAIL]"),
        *enumerate(unchanged),
    ]
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == expected


def test_empty_table(spark):
    assert redact(documents(spark, [])).collect() == []
