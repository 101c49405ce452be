"""Assign each source's blocks to shards as a uniform global shuffle would, without performing one.

The root of a binary tree holds every source's block quota and the full shard range. Each node fills its left
half of the shards with a multivariate hypergeometric sample of its quotas and assigns the rest to the right
half, so both quotas and shard sizes are met exactly. Randomness comes from hashing the seed and the node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from distillframe.functions.arrays import integer_divide
from distillframe.llm.columns import let

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
MAX_BLOCKS = 2_654_435_761

_LEVELS_PER_STAGE = 8


def assign_blocks_to_shards(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Expand (`source_no`, `quota`) rows totalling `n_blocks` into one (`source_no`, `block`, `shard`) row per block.

    Shard sizes differ by at most one block. Each leaf gets a disjoint range of each source's draw indices,
    which a permutation maps to blocks. Each tree node is one row with an entry per source.
    """
    if n_blocks >= MAX_BLOCKS:
        raise ValueError(f"{n_blocks} blocks are too many; make them larger")
    share = struct(
        "source_no",
        "quota",
        lit(0).cast("bigint").alias("first"),
        col("quota").alias("count"),
    )
    bounds = lit(0).cast("bigint").alias("shard"), lit(n_shards).cast("bigint").alias(
        "end"
    )
    nodes = (
        quotas.where("quota > 0")
        .agg(sort_array(collect_list(share)).alias("shares"))
        .select(*bounds, "shares")
    )
    children = _split_node(n_blocks, n_shards, seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(inline(children)).where("shard < end")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(2**_LEVELS_PER_STAGE, "shard")
    leaves = nodes.select("shard", inline("shares"))
    draws = leaves.withColumn(
        "draw", explode(sequence("first", col("first") + col("count") - 1))
    )
    offset = pmod(xxhash64(lit(seed), "source_no"), "quota")
    block = (col("draw") * (MAX_BLOCKS % col("quota")) + offset) % col("quota")
    return draws.select("source_no", block.alias("block"), col("shard").cast("int"))


def multivariate_hypergeometric(
    counts: Column, n_draws: Column, rng_key: Column
) -> Column:
    """Return per-category counts for `n_draws` items drawn without replacement, sampling one category at a time."""

    def make_state(
        sampled: Column, remaining_draws: Column, population: Column
    ) -> Column:
        return struct(
            sampled.alias("taken"),
            remaining_draws.alias("wanted"),
            population.alias("pool"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        sampled = acc["taken"]
        remaining_draws = acc["wanted"]
        remaining_population = acc["pool"] - count
        n_drawn = _hypergeometric(
            count,
            remaining_population,
            remaining_draws,
            xxhash64(rng_key, size(sampled)),
        )
        return let(
            n_drawn,
            lambda n: make_state(
                array_append(sampled, n), remaining_draws - n, remaining_population
            ),
        )

    total = aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)
    return aggregate(
        counts,
        make_state(array().cast("array<bigint>"), n_draws.cast("bigint"), total),
        sample_category,
    )["taken"]


def _hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, rng_key: Column
) -> Column:
    """Draw an exact hypergeometric sample with the Gumbel-max trick (argmax of log-probability plus Gumbel noise).

    Each probability is computed from the previous one. Only outcomes near the mean are evaluated; by
    Hoeffding's inequality, the omitted tails have a total probability below 1e-31.
    """
    mean = n_draws * (n_good / greatest(n_good + n_bad, lit(1)))
    radius = 6 * sqrt(least(n_good, n_draws))
    lower_bound = greatest(lit(0), n_draws - n_bad, floor(mean - radius))
    upper_bound = least(n_good, n_draws, ceil(mean + radius))

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("score"), outcome.alias("outcome"))
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, x: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(rng_key, x), 12) + 0.5) / 2.0**52
        log_ratio = log(
            (n_good - x) / (x + 1) * (n_draws - x) / (n_bad - n_draws + x + 1)
        )
        candidate = make_state(
            acc["log_weight"] + log_ratio, acc["log_weight"] - log(-log(uniform)), x
        )
        return candidate.withField("best", greatest(candidate["best"], acc["best"]))

    initial_state = make_state(lit(0.0), lit(float("-inf")), lower_bound)
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "best"
    ]["outcome"]


def _split_node(n_blocks: int, n_shards: int, seed: int) -> Column:
    start, end = col("shard"), col("end")
    mid = integer_divide(start + end, 2)
    left_capacity = integer_divide(mid * n_blocks, n_shards) - integer_divide(
        start * n_blocks, n_shards
    )

    def make_node(start_shard: Column, end_shard: Column, shares: Column) -> Column:
        non_empty = F.filter(shares, lambda share: share["count"] > 0)
        return struct(
            start_shard.alias("shard"),
            end_shard.alias("end"),
            non_empty.alias("shares"),
        )

    def get_remainder(share: Column, n_drawn: Column) -> Column:
        return share.withField("first", share["first"] + n_drawn).withField(
            "count", share["count"] - n_drawn
        )

    def make_children(left_counts: Column) -> Column:
        left_shares = zip_with(
            "shares", left_counts, lambda share, count: share.withField("count", count)
        )
        return array(
            make_node(start, mid, left_shares),
            make_node(mid, end, zip_with("shares", left_counts, get_remainder)),
        )

    return let(
        multivariate_hypergeometric(
            col("shares.count"), left_capacity, xxhash64(lit(seed), start, end)
        ),
        make_children,
    )
