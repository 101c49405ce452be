"""Tests for source mixing: targets, sampled word counts, and the splitting tree's sampling distribution."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from distillframe.llm import queries
from distillframe.llm.mixing import (
    MixConfig,
    weights_by_name,
    cyclic_weights,
    mix_sources,
    plan_mix,
    count_sampled_words,
)
from distillframe.llm.splitting_tree import (
    assign_blocks_to_shards,
    multivariate_hypergeometric,
)
from tests.llm.corpora import generate_text, with_extra_columns, words
from tests.support import get_executed_plan, read_table_rows, collect_sorted_tuples


def corpus(spark, rows):
    return spark.createDataFrame(
        list(rows), "doc_id bigint, source string, text string"
    )


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if scale * weights[source] > 3 * sizes[source]
            }
        ):
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def test_sample_documents_match_reference_targets(spark, sample_tables):
    docs = {
        row["doc_id"]: (row["source"], len(words(row["text"])))
        for row in read_table_rows(sample_tables, "documents")
    }
    sizes, sampled_words = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    targets = compute_reference_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    )
    result_df = queries.source_mix(spark, sample_tables)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, size, 2 * size, 3 * size)
        sampled_words[source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= max(size for doc_source, size in docs.values() if doc_source == source)
            / 2
        )


def test_excess_is_redistributed_and_null_source_sorts_last(spark):
    counts = {"B": 1, "a": 8, "é": 61, None: 10}
    rows = [
        (source, generate_text(0, 10))
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows += [("ü", None), ("ü", "")]
    docs_df = corpus(spark, ((doc_id, *row) for doc_id, row in enumerate(rows)))
    report_df = count_sampled_words(
        plan_mix(
            docs_df,
            MixConfig(cyclic_weights([5, 2, 1]), block_words=25, shard_blocks=4),
        )
    )
    totals = collect_sorted_tuples(
        report_df.groupBy("source_size", "target").sum("taken")
    )
    assert totals == [
        (0, 0.0, 0),
        (10, 30.0, 30),
        (80, 240.0, 240),
        (100, 300.0, 300),
        (610, 230.0, 230),
    ]


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [5, 3, 0, 4], 20_000
    sample_col = multivariate_hypergeometric(
        lit(counts).cast("array<bigint>"), lit(6), col("id")
    )
    outcome_counts = collect_sorted_tuples(
        spark.range(trials).groupBy(sample_col).count()
    )
    assert len(outcome_counts) == 18
    for outcome, observed in outcome_counts:
        expected = (
            trials * math.prod(map(math.comb, counts, outcome)) / math.comb(12, 6)
        )
        assert sum(outcome) == 6 and abs(observed - expected) < 4 * math.sqrt(expected)


def test_assigns_each_block_once_to_equal_sized_shards(spark):
    quotas = [2000, 1, 0, 999]
    assignments = collect_sorted_tuples(
        assign_blocks_to_shards(
            spark.createDataFrame(enumerate(quotas), "source_no int, quota bigint"),
            3000,
            300,
            1,
        )
    )
    blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert [row[:2] for row in assignments] == blocks
    assert Counter(shard for *_, shard in assignments) == dict.fromkeys(range(300), 10)


def test_mix_is_shuffled_and_independent_of_input_order(spark):
    rows = [
        (n, ("web", "web", "books", "spam")[n % 4], generate_text(n, 10))
        for n in range(400)
    ]
    config = MixConfig(
        weights_by_name({"web": 1, "books": 3}),
        share=0.5,
        block_words=50,
        shard_blocks=10,
    )
    mixed = (
        mix_sources(corpus(spark, rows), config)
        .withColumn("shard", spark_partition_id())
        .collect()
    )
    assert Counter(row.source for row in mixed) == {"web": 50, "books": 150}
    assert Counter(row.shard for row in mixed) == dict.fromkeys(range(4), 50)
    assert (
        sum(row.source != next_row.source for row, next_row in zip(mixed, mixed[1:]))
        > 40
    )
    assert mix_sources(corpus(spark, rows[::-1]).repartition(3), config).collect() == [
        row[:3] for row in mixed
    ]


def test_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, None, "a b"),
        (None, None, "c"),
        (1, None, generate_text(1, 100_000)),
        (2, None, "d"),
        (2, None, "d"),
    ]
    docs_df = with_extra_columns(
        corpus(spark, [*rows, (3, None, None)]), "key", "row", "shard", "size"
    )
    assert collect_sorted_tuples(
        mix_sources(docs_df, MixConfig(cyclic_weights([1])))
    ) == [(*row, *["mine"] * 5) for row in rows]


def test_heavily_duplicated_rows_are_sampled_individually_and_spread_across_shards(
    spark,
):
    rows = [(None, "spam", "buy now")] * 5000 + [
        (n, "books", generate_text(n, 2)) for n in range(5000)
    ]
    docs_df = corpus(spark, rows)
    config = MixConfig(
        weights_by_name({"spam": 1, "books": 4}), block_words=100, shard_blocks=50
    )
    report_df = (
        count_sampled_words(plan_mix(docs_df, config))
        .groupBy("target")
        .agg(F.count("*"), F.sum("size"), F.sum("taken"))
    )
    assert collect_sorted_tuples(report_df) == [
        (4000.0, 5000, 10_000, 4000),
        (16_000.0, 5000, 10_000, 16_000),
    ]
    mixed = (
        mix_sources(docs_df, config).withColumn("shard", spark_partition_id()).collect()
    )
    assert Counter(row.source for row in mixed) == {"spam": 2000, "books": 8000}
    assert Counter(row.shard for row in mixed) == dict.fromkeys(range(4), 2500)


def test_preserves_extra_column_values_of_otherwise_identical_rows(spark):
    rows = [(1, "web", "a b", {"crawl": crawl}) for crawl in (1, 1, 2)]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, source string, text string, copy map<string, int>"
    )
    assert sorted(
        row.copy["crawl"]
        for row in mix_sources(docs_df, MixConfig(cyclic_weights([1]))).collect()
    ) == [1, 1, 2]


def test_empty_table(spark):
    assert (
        mix_sources(corpus(spark, []), MixConfig(cyclic_weights([1]))).collect() == []
    )
