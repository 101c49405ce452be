"""Tests for quality rules: statistics against reference counts, and bands on prose, repetitive text and noise."""

import base64
import random
from collections import Counter

from distillframe.llm import queries
from distillframe.llm.quality import Bands, drop_low_quality, with_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import get_executed_plan, read_table_rows, collect_sorted_tuples

STATISTICS_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_noise(n_words: int) -> str:
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(20)).decode() for _ in range(n_words)
    )


def generate_counter_lines(n_lines: int) -> str:
    """Generate repetitive log lines that contain no duplicate word 5-grams."""
    return "\n".join(
        f"connection-accepted-from-gateway {line} status-code-successful"
        for line in range(n_lines)
    )


def test_sample_documents_match_reference(spark, sample_tables, sample_texts):
    result_df = queries.quality_rules(spark, sample_tables)
    assert collect_sorted_tuples(result_df, *STATISTICS_COLUMNS) == sorted(
        (i, *compute_reference_statistics(text)) for i, text in sample_texts.items()
    )
    assert result_df.where("base_failed and kept").isEmpty()


def test_fitted_bands_keep_high_quality_and_drop_low_quality_missed_by_base_rules(
    spark, larger_tables
):
    kept_by_id = dict(
        collect_sorted_tuples(
            queries.quality_rules(spark, larger_tables).where("not base_failed"),
            "doc_id",
            "kept",
        )
    )
    labels = [
        row
        for row in read_table_rows(larger_tables, "labels")
        if row["doc_id"] in kept_by_id
    ]
    high_quality_kept, low_quality_kept = (
        [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == label]
        for label in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) < len(low_quality_kept)


def test_edge_case_texts_match_reference(odd_docs):
    assert collect_sorted_tuples(with_quality(odd_docs), *STATISTICS_COLUMNS) == [
        (i, *compute_reference_statistics(t)) for i, t in enumerate(EDGE_CASE_TEXTS)
    ]


def test_reports_each_rejection_reason(spark):
    cases = [
        (None, generate_text(1, 12)),
        (None, generate_text(2, 30_000)),
        ("too_short", None),
        ("too_short", generate_text(3, 9)),
        ("repeated_words", generate_text(4, 20) + " " + generate_text(4, 20)),
        ("repetitive", generate_counter_lines(200)),
        ("incompressible", generate_noise(100)),
        ("bad_chunks", generate_counter_lines(100) + " " + generate_noise(250)),
    ]
    quality_df = with_quality(
        documents(spark, enumerate(text for _, text in cases)), Bands.for_any_prose()
    )
    assert collect_sorted_tuples(quality_df, "doc_id", "reason", "kept") == [
        (i, reason, reason is None) for i, (reason, _) in enumerate(cases)
    ]


def test_duplicate_texts_do_not_skew_fitted_bands(spark):
    clean = [generate_text(seed, 100 + 3 * seed) for seed in range(400)]
    padded = " ".join(f"{word} ---------" for word in words(generate_text(-1, 150)))
    quality_df = with_quality(documents(spark, enumerate(clean + [padded] * 200)))
    assert quality_df.where("doc_id < 400 and not kept").isEmpty()


def test_filter_preserves_passing_rows_and_input_columns(spark):
    rows = [
        (None, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (2, generate_text(2, 50)),
        (3, None),
        (4, generate_noise(100)),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "kept", "row", "ratio", "_computed"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df) == [
        (*row, *["mine"] * 5) for row in rows[:3]
    ]
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)
    assert (
        collect_sorted_tuples(with_quality(docs_df), "kept")
        == [(False,)] * 2 + [(True,)] * 3
    )


def test_empty_table(spark):
    assert drop_low_quality(documents(spark, [])).count() == 0
