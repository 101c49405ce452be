"""Test substring deduplication against a brute-force reference that counts every sliding window."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from distillframe.llm import queries, substrings
from distillframe.llm.substrings import partition_prefixes, remove_duplicate_substrings
from distillframe.llm.suffixes import iter_word_batches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    with_extra_columns,
    words,
)
from tests.support import collect_sorted_tuples


def deduplicate_substrings_reference(texts: list, window: int) -> list[list[str]]:
    tokenized = [words(text) for text in texts]
    ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    duplicate_positions = [
        {
            i + k
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        for doc_ngrams in ngrams
    ]
    return [
        [word for i, word in enumerate(tokens) if i not in removed]
        for tokens, removed in zip(tokenized, duplicate_positions)
    ]


def assert_matches_reference(spark, texts: list, window: int, **options) -> None:
    result_df = remove_duplicate_substrings(
        documents(spark, enumerate(texts)), window, **options
    )
    expected = [
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(kept_words),
            " ".join(kept_words),
        )
        for doc_id, (text, kept_words) in enumerate(
            zip(texts, deduplicate_substrings_reference(texts, window))
        )
    ]
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_words", "n_removed", "kept_text")
        == expected
    )


def test_matches_reference_on_sample_documents(spark, sample_tables, sample_texts):
    deduped_docs = deduplicate_substrings_reference(list(sample_texts.values()), 35)
    expected = [
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for (doc_id, text), kept_words in zip(sample_texts.items(), deduped_docs)
    ]
    assert collect_sorted_tuples(
        queries.substring_dedup(spark, sample_tables)
    ) == sorted(expected)


def test_removes_only_duplicate_spans_of_at_least_35_words(spark):
    short_span = generate_text(1, 34)
    long_span = generate_text(2, 35)
    texts = [
        f"a {short_span} b",
        f"c {short_span} d",
        f"e {long_span} f",
        f"g\n{long_span}\th",
    ]
    result_df = remove_duplicate_substrings(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(result_df, "doc_id", "removed") == [
        (0, []),
        (1, []),
        (2, [(1, 36)]),
        (3, [(1, 36)]),
    ]


@pytest.mark.parametrize("window, alphabet", [(1, 3000), (3, 16), (12, 2), (35, 2)])
def test_matches_reference_with_small_alphabets_and_many_groups(
    spark, window, alphabet
):
    rng = random.Random(window)
    weights = [1 + (window - 12) / 4 * (window > 12), *[1] * (alphabet - 1)]
    texts = [
        " ".join(map(str, rng.choices(range(alphabet), weights, k=rng.randrange(120))))
        for _ in range(60)
    ]
    assert_matches_reference(spark, texts, window, group_bytes=2048)


@pytest.mark.parametrize("seed", range(60))
def test_task_functions_match_reference_for_any_partitioning_and_chunk_size(
    monkeypatch, seed
):
    rng = random.Random(seed)
    monkeypatch.setattr(
        "distillframe.llm.words._RUN_BYTES", rng.choice([7, 100, 10_000])
    )
    monkeypatch.setattr(
        "distillframe.llm.suffixes._STRETCH_BYTES", rng.choice([500, 100_000])
    )
    window = rng.choice([1, 2, 4, 5, 9, 35])
    alphabet = rng.choice([2, 3, 1000])
    source_words = [
        str(number) * (1 + number % 9) for number in rng.choices(range(alphabet), k=200)
    ]
    excerpts = [
        " ".join(source_words[start : start + rng.randrange(70)])
        for start in rng.choices(range(200), k=9)
    ]
    texts = [
        generate_text(seed, 40),
        *(" \n".join(rng.choices(excerpts, k=rng.randrange(4))) for _ in range(8)),
    ]

    heavy_prefix_bitmap = np.packbits(
        np.random.default_rng(seed).random(256) < rng.choice([0, 0.5, 0.9, 1])
    )
    broadcast_stub = SimpleNamespace(
        value=substrings.PrefixPartition(
            window, rng.choice([1, 3]), heavy_prefix_bitmap
        )
    )
    batch = pa.record_batch(
        {"id": range(9), "digest": range(9), "text": [text.encode() for text in texts]}
    )
    group_bytes = rng.choice([100, 100_000])
    partitioned_suffixes = pa.Table.from_batches(
        substrings._partition_suffixes([batch], broadcast_stub, group_bytes)
    ).sort_by("group")
    span_batches = substrings._find_repeats_in_groups(
        partitioned_suffixes.to_batches(), window, group_bytes
    )
    spans = [span for span_batch in span_batches for span in span_batch.to_pylist()]
    for doc_id, (text, kept_words) in enumerate(
        zip(texts, deduplicate_substrings_reference(texts, window))
    ):
        starts, ends = (
            [span[bound] for span in spans if span["doc_id"] == doc_id]
            for bound in ("start", "end")
        )
        assert substrings._remove_spans(text.encode(), starts, ends)[
            "kept_text"
        ] == " ".join(kept_words)


def test_duplicate_documents_sharing_a_substring_with_another_document(spark):
    originals = [generate_text(seed, 60) for seed in range(30)]
    assert_matches_reference(
        spark,
        [
            text
            for original in originals
            for text in (original, original, " ".join(words(original)[22:58]))
        ],
        35,
    )


def test_edge_case_texts_and_duplicates_across_chunk_boundaries(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    excerpts = [
        long_text[start : start + 400]
        for start in range((1 << 19) - 600, (1 << 19) + 300, 450)
    ]
    assert_matches_reference(spark, EDGE_CASE_TEXTS + excerpts, 35)


def test_skewed_corpus_with_exact_duplicates_and_boilerplate(spark):
    boilerplate = generate_text(-1, 30)
    duplicate_text = generate_text(-2, 80)
    text_factories = (
        lambda i: duplicate_text,
        lambda i: f"{generate_text(i, 20)} {boilerplate} {generate_text(1000 + i, 20)}",
        lambda i: generate_text(i, 60),
    )
    assert_matches_reference(
        spark, [text_factories[i % 3](i + 10) for i in range(300)], 35, group_bytes=8192
    )


def test_partition_prefixes_are_longer_for_frequent_substrings(spark):
    boilerplate = generate_text(0, 60)
    rows = [(i, f"{generate_text(i, 200)} {boilerplate}") for i in range(1, 300)]
    texts_df = documents(spark, rows).select(
        "doc_id", col("doc_id").alias("digest"), col("text").cast("binary")
    )
    partition = partition_prefixes(texts_df, 35, group_bytes=1 << 17)
    (word_batch,) = iter_word_batches(
        [pa.record_batch({"id": [1], "digest": [1], "text": [rows[0][1].encode()]})], 35
    )
    anchors = word_batch.suffixes().anchor
    lengths = partition.prefix_lengths(word_batch, anchors)
    assert partition.groups > 5
    assert (
        np.median(lengths[anchors < 190]) <= 2 and lengths[anchors >= 200].max() >= 16
    )


def test_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, generate_text(1, 40)),
        (None, generate_text(2, 40)),
        (0, generate_text(3, 40)),
        (0, generate_text(3, 40)),
        (0, generate_text(4, 40)),
    ]
    result_df = remove_duplicate_substrings(
        with_extra_columns(
            documents(spark, rows), "_key", "_spans", "N_WORDS", "digest"
        )
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_removed") == [
        (None, 0),
        (None, 0),
        (0, 0),
        (0, 40),
        (0, 40),
    ]
    assert set(
        collect_sorted_tuples(result_df, "_key", "_spans", "digest", "n_words")
    ) == {("mine", "mine", "mine", 40)}


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
