"""Compute split boundaries, ranks and running aggregates without a single-task bottleneck.

To scale to whole tables and very large groups, all three divide the sort order into blocks,
aggregate each block, and combine the few block totals with results computed within a block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    least,
    lit,
    md5,
    percentile_approx,
    posexplode,
    shiftright,
    substring,
    when,
)

from distillframe.functions.arrays import array_literal, integer_divide
from distillframe.session import shuffle_partitions

_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 1 << 16
_KEY_DIGITS = 32
_DIGITS_PER_PASS = 3
_MAX_KEY_SENTINEL = "g"


def shuffle_key(seed: int, *parts: Column | str) -> Column:
    """Return the MD5 of `seed:part:...`, a pseudorandom sort key independent of row order and cluster size."""
    return md5(concat_ws(":", lit(seed), *parts))


@dataclass(frozen=True)
class SplitBoundary:
    """A split point in shuffle key order, preceded by `before` of the `total` rows.

    The preceding rows are those with a key less than `key`, plus `ties` of the rows with an equal key.
    """

    key: str
    ties: int
    before: int
    total: int

    def copies_before(self, key: Column, copies: Column) -> Column:
        return (
            when(key < self.key, copies).when(key == self.key, self.ties).otherwise(0)
        )


def find_split_boundary(
    df: DataFrame,
    key: Column,
    split_size: int | Callable[[int], int],
    copies: Column | None = None,
    cache: bool = True,
) -> SplitBoundary:
    """Find the boundary after the first `split_size` rows in `shuffle_key` order.

    `split_size` is a row count or a function of the total count. Each row counts as `copies` identical
    rows. The input is not sorted or shuffled: each pass counts keys by a longer prefix, in at most 4096
    groups, and narrows the search to the group containing the boundary. Three passes are enough for
    10**10 rows. Disable `cache` if the keys are already a materialized column.
    """
    keys = df.select(
        key.alias("key"), (lit(1) if copies is None else copies).alias("copies")
    )
    if cache:
        keys.persist()
    try:
        prefix_counts = _count_by_prefix(keys, "", _DIGITS_PER_PASS)
        total = sum(weighted_count for _, weighted_count, _ in prefix_counts)
        rows_before = remaining = min(
            split_size(total) if callable(split_size) else split_size, total
        )
        if rows_before == total:
            return SplitBoundary(_MAX_KEY_SENTINEL, 0, rows_before, total)
        while True:
            for prefix, weighted_count, row_count in prefix_counts:
                if remaining < weighted_count:
                    break
                remaining -= weighted_count
            if remaining == 0 or len(prefix) == _KEY_DIGITS:
                return SplitBoundary(prefix, remaining, rows_before, total)
            is_small_group = row_count <= 16**_DIGITS_PER_PASS
            prefix_counts = _count_by_prefix(
                keys,
                prefix,
                _KEY_DIGITS if is_small_group else len(prefix) + _DIGITS_PER_PASS,
            )
    finally:
        keys.unpersist()


def _count_by_prefix(
    keys: DataFrame, within: str, prefix_length: int
) -> list[tuple[str, int, int]]:
    grouped = keys.where(col("key").startswith(within)).groupBy(
        substring("key", 1, prefix_length)
    )
    return sorted(map(tuple, grouped.agg(F.sum("copies"), count("*")).collect()))


def epoch_keys(by: str, seed: int, epochs: int) -> Column:
    """Return an array with the row's `shuffle_key` for each epoch."""
    return array(*(shuffle_key(seed, lit(epoch), by) for epoch in range(epochs)))


def rank_shuffled(
    df: DataFrame, by: str, seed: int, epochs: int, copies: str | None = None
) -> tuple[DataFrame, int]:
    """Replicate rows for each `epoch` and add their zero-based `rank` in that epoch's shuffled order.

    `by` must be unique. A row representing `copies` identical rows reserves that many ranks and is
    assigned the first. Also returns the number of ranks per epoch.
    """
    return rank_by_epoch_keys(df, epoch_keys(by, seed, epochs), epochs, copies)


def rank_by_epoch_keys(
    df: DataFrame, keys: Column, epochs: int, copies: str | None = None
) -> tuple[DataFrame, int]:
    """Rank rows like `rank_shuffled`, reusing precomputed `epoch_keys` because they are expensive to compute."""
    num_buckets = _bucket_count(df)
    keyed = df.select("*", posexplode(keys).alias("epoch", "_key"))
    leading_bits = conv(substring("_key", 1, 8), 16, 10).cast("bigint")
    bucket = col("epoch") * num_buckets + shiftright(leading_bits * num_buckets, 32)
    ranked, total = _rank_by_bucket(
        keyed.withColumn("_bucket", bucket.cast("int")),
        "_key",
        epochs * num_buckets,
        copies,
    )
    ranks_per_epoch = total // epochs
    rank_in_epoch = col("rank") - col("epoch").cast("bigint") * ranks_per_epoch
    return ranked.withColumn("rank", rank_in_epoch).drop("_key"), ranks_per_epoch


def rank_sorted(df: DataFrame, by: str) -> tuple[DataFrame, int]:
    """Add a zero-based `rank` ordered by the unique numeric column `by`, and also return the row count.

    Bucket boundaries are quantiles of `by`, so gaps and clusters in its values do not cause skew.
    The input is scanned three times, so it should have few columns and be materialized.
    """
    num_buckets = _bucket_count(df)
    with_value = df.withColumn("_value", col(by).cast("double"))
    probabilities = array_literal(
        [index / num_buckets for index in range(1, num_buckets)], "double"
    )
    quantiles = with_value.agg(
        percentile_approx("_value", probabilities, 2 * num_buckets)
    ).first()[0] or [0.0]
    splits = [float("-inf"), *sorted(set(quantiles)), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_bucket"
    ).transform(with_value)
    return _rank_by_bucket(
        bucketed.withColumn("_bucket", col("_bucket").cast("int")).drop("_value"),
        by,
        num_buckets,
    )


def _bucket_count(df: DataFrame) -> int:
    return min(
        _MAX_BUCKETS, _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )


def _rank_by_bucket(
    df: DataFrame, order: str, num_buckets: int, copies: str | None = None
) -> tuple[DataFrame, int]:
    weight = col(copies) if copies else lit(1)
    bucket_sizes = dict(df.groupBy("_bucket").agg(F.sum(weight)).collect())
    *bucket_offsets, total = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(num_buckets)), initial=0
    )
    cumulative_window = (
        Window.partitionBy("_bucket")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rank = (
        array_literal(bucket_offsets, "bigint")[col("_bucket")]
        + F.sum(weight).over(cumulative_window)
        - weight
    )
    return df.withColumn("rank", rank).drop("_bucket"), total


_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda *totals: sum(coalesce(total, lit(0)) for total in totals)),
    "min": (F.min, lambda *minima: least(lit(None), *minima)),
}


def with_preceding_aggregates(
    df: DataFrame,
    aggregate: Literal["sum", "min"],
    values: Mapping[str, Column],
    *,
    within: Sequence[str],
    order: Column,
    span: int | None,
) -> DataFrame:
    """For each named value, add its sum (0 if none) or minimum (null if none) over the group's preceding rows.

    `order` must be an integer that is unique per group, and neither it nor `within` may be null. Each
    window partition holds at most `span` consecutive `order` values, or one aggregate per such block.
    Pass `span=None` only if the groups are known to be small.
    """
    agg_fn, combine_fn = _RUNNING_AGGREGATES[aggregate]

    def aggregate_preceding(
        value: Column, partition_by: Sequence[str], order_by: Column
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_fn(value).over(window)

    if span is None:
        return df.withColumns(
            {
                name: combine_fn(aggregate_preceding(value, within, order))
                for name, value in values.items()
            }
        )
    block_keys = [*within, "_block"]
    with_block = df.withColumn("_block", integer_divide(order, span))
    block_aggregates = with_block.groupBy(*block_keys).agg(
        *(agg_fn(value).alias(name) for name, value in values.items())
    )
    prefix_aggregates = block_aggregates.withColumns(
        {name: aggregate_preceding(col(name), within, col("_block")) for name in values}
    )
    preceding_exprs = {
        name: combine_fn(col(name), aggregate_preceding(value, block_keys, order))
        for name, value in values.items()
    }
    return (
        with_block.join(prefix_aggregates, block_keys)
        .withColumns(preceding_exprs)
        .drop("_block")
    )
