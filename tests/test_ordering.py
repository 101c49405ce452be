"""Test splits, ranks, running totals and lookups against pure Python reference results."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from distillframe.operators.batching import assign_shuffled_batches
from distillframe.operators.lookup import lookup
from distillframe.operators.ordering import (
    find_split_boundary,
    rank_sorted,
    shuffle_key,
    with_preceding_aggregates,
)
from distillframe.operators.split import with_exact_split, with_stable_split
from distillframe.settings import Training
from tests.support import md5, get_executed_plan, collect_sorted_tuples


@pytest.mark.parametrize(
    ("rows", "held_out"),
    [(0, 0), (1, 1), (5, 1), (6, 2), (10, 2), (15, 3), (10**18 + 1, 2 * 10**17 + 1)],
)
def test_holdout_size_is_one_fifth_rounded_up(rows, held_out):
    assert Training().test_rows(rows) == held_out


@pytest.mark.parametrize(
    ("rows", "partitions"), [(1, 1), (6, 3), (30_001, 1), (30_001, 13)]
)
def test_exact_split_does_not_depend_on_partitioning(spark, rows, partitions):
    split_df = with_exact_split(spark.range(rows, numPartitions=partitions), "id")
    expected = sorted(range(rows), key=lambda key: md5(f"42:{key}"))[: -(-rows // 5)]
    assert {row.id for row in split_df.where("split = 'test'").collect()} == set(
        expected
    )
    assert "Exchange" not in get_executed_plan(split_df)


def test_exact_split_rejects_duplicate_keys_at_boundary(spark):
    with pytest.raises(ValueError, match="unique"):
        with_exact_split(spark.range(10).select(lit(1).alias("id")), "id")


def test_split_boundary_can_fall_within_duplicate_group(spark):
    num_copies = when(col("id") == 3, 1000).otherwise(1)
    key = shuffle_key(1, "id")
    boundary = find_split_boundary(spark.range(50), key, 500, num_copies)
    assert (boundary.key, boundary.total) == (md5("1:3"), 1049)
    assert (
        spark.range(50).agg(F.sum(boundary.copies_before(key, num_copies))).first()[0]
        == 500
    )


def test_stable_split_approximates_test_fraction(spark):
    assert (
        abs(
            with_stable_split(spark.range(40_000), "id").where("split = 'test'").count()
            - 8000
        )
        < 400
    )


def test_rank_sorted_handles_clustered_and_extreme_ids(spark):
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(2**62, 2**62 + 3000),
            *range(-500, 500, 7),
            *(3**n for n in range(39)),
        }
    )
    ranked_df, total = rank_sorted(
        spark.createDataFrame([(key,) for key in reversed(ids)], "id bigint"), "id"
    )
    assert (collect_sorted_tuples(ranked_df, "rank", "id"), total) == (
        list(enumerate(ids)),
        len(ids),
    )


def test_gradient_accumulation_groups_batches_into_steps(spark):
    batches_df = assign_shuffled_batches(
        spark.range(10), "id", Training(gradient_accumulation_steps=2)
    )
    batch_sizes = Counter(
        collect_sorted_tuples(batches_df, "epoch", "batch_id", "step")
    )
    assert batch_sizes == {
        (0, 0, 1): 4,
        (0, 1, 1): 4,
        (0, 2, 2): 2,
        (1, 0, 3): 4,
        (1, 1, 3): 4,
        (1, 2, 4): 2,
    }


@pytest.mark.parametrize("span", [None, 1, 16])
def test_running_aggregates_accumulate_across_blocks(spark, span):
    rng = random.Random(3)
    groups = {
        group: [
            (pos, rng.randrange(99)) for pos in sorted(rng.sample(range(-90, 90), 60))
        ]
        for group in "ab"
    }
    schema = "name string, at int, value int"
    df = spark.createDataFrame(
        [(name, *row) for name in groups for row in groups[name]], schema
    )
    for agg in ("sum", "min"):
        df = with_preceding_aggregates(
            df, agg, {agg: col("value")}, within=["name"], order=col("at"), span=span
        )

    expected = []
    for name, group_rows in groups.items():
        values = [value for _, value in group_rows]
        running_aggs = zip(
            group_rows, accumulate(values, initial=0), [None, *accumulate(values, min)]
        )
        expected += [
            (name, pos, total, minimum) for (pos, _), total, minimum in running_aggs
        ]
    assert collect_sorted_tuples(df, "name", "at", "sum", "min") == expected


def test_lookup_above_broadcast_limit_avoids_partition_skew(spark):
    session = spark.newSession()
    for conf_key in (
        "spark.distillframe.maxBroadcastBytes",
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        session.conf.set(conf_key, -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(9000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    lookup_df = session.range(4000).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )

    joined_df = lookup(skewed_df, lookup_df, spread_by=["id"]).withColumn(
        "task", spark_partition_id()
    )
    rows = joined_df.collect()
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert len(rows) == 9000
    assert all(row.value == (row.key + 1 if row.key < 4000 else None) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 3000
