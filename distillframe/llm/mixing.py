"""Mix data sources to target weights using only Spark SQL functions.

Each source is treated as a stream of documents that is reshuffled every epoch, truncated at the source's
target and split into blocks of equal word count. A splitting tree assigns the blocks to output shards, and
each shard is shuffled independently. Planning uses only ids and sizes; text is shuffled only in the last step.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from distillframe.functions.arrays import array_literal, integer_divide
from distillframe.llm.columns import pack_rows
from distillframe.llm.splitting_tree import assign_blocks_to_shards
from distillframe.llm.words import word_count
from distillframe.operators.lookup import anti_join, lookup, semi_join
from distillframe.operators.ordering import with_preceding_aggregates
from distillframe.operators.staging import materialize

# Maps a source's name and index to its weight. Indices are zero-based, in code point order with nulls last.
Weights = Callable[[Column, Column], Column]

_BUCKET_SPAN = 1 << 42
_COPIES_PER_RUN = 1 << 12


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Look up weights by source name, using `default` for unlisted and null sources."""
    names = list(weights)
    values = list(weights.values())
    return lambda source, _: coalesce(
        map_from_arrays(
            array_literal(names, "string"), array_literal(values, "double")
        )[source],
        lit(default),
    )


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin by source index."""
    return lambda _, source_index: array_literal(weights, "double")[
        source_index % len(weights)
    ]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, using each document at most `max_epochs` times."""

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1 << 14
    shard_blocks: int = 256
    seed: int = 42


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. Input rows are identified by `key`, plus a `copy` index to distinguish duplicates.

    `documents` holds every input row with its `size`, `source_size` and `target`, `draws` holds one row each
    time a document is sampled, and `repeated` holds the keys that have duplicates.
    """

    documents: DataFrame
    draws: DataFrame
    repeated: DataFrame
    shards: int


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how often each document (`doc_id`, `source`, `text`) is sampled and which shards it goes to.

    Each source's sampled word count is within half a document of its target. Null sources and ids are treated
    as regular values. Documents without words and sources without a positive weight are excluded. Duplicate
    rows count as separate documents, and documents are never split. Other columns are used only to distinguish
    rows. Empty input produces an empty plan. The plan is independent of row order and partitioning.
    """
    doc_sizes = docs.select(_key().alias("key"), word_count("text").alias("size"))
    distinct_docs = materialize(
        doc_sizes.groupBy("key", "size").agg(count("*").alias("copies"))
    )
    distinct_docs = distinct_docs.withColumn("origin", struct("key.source"))
    sources = materialize(_compute_source_quotas(distinct_docs, config))
    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(1, -(-n_blocks // config.shard_blocks))
    documents = lookup(
        _explode_copies(distinct_docs), sources, spread_by=["key", "copy"]
    )
    assignments = _assign_blocks(documents, config).join(
        assign_blocks_to_shards(sources, n_blocks, n_shards, config.seed),
        ["source_no", "block"],
    )
    position = xxhash64(lit(config.seed), "shard", "epoch", "key", "copy")
    draws = assignments.select(
        "key", "copy", "copies", "epoch", "block", "shard", position.alias("position")
    )
    return MixPlan(
        documents, draws, distinct_docs.where("copies > 1").select("key"), n_shards
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus with the input columns, as one randomly ordered partition per shard.

    Duplicate rows are deduplicated map-side. Their draws can be heavily skewed, so they form the streamed
    side of a separate join, which adaptive query execution can split.
    """
    plan = plan_mix(docs, config)
    rows = pack_rows(docs, _key().alias("key"))
    sampled = anti_join(rows, plan.repeated).join(
        plan.draws.where("copies = 1").hint("shuffle_hash"), "key"
    )
    if not plan.repeated.isEmpty():
        deduplicated = materialize(
            semi_join(rows, plan.repeated).dropDuplicates(["key"])
        )
        sampled = sampled.unionByName(
            plan.draws.where("copies > 1").join(deduplicated.hint("merge"), "key")
        )
    return (
        sampled.repartitionById(plan.shards, "shard")
        .sortWithinPartitions("position")
        .select("row.*")
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each document's `size`, source size and target, and sampled word count (`taken`) including repeats."""
    draw_counts = plan.documents.join(
        plan.draws.groupBy("key", "copy").count(), ["key", "copy"], "left"
    )
    sampled_words = (col("size") * zeroifnull("count")).alias("taken")
    return draw_counts.select(
        "key.doc_id", "size", "source_size", "target", sampled_words
    )


def _key() -> Column:
    """Build a deduplication key from all columns, so rows that share a key are interchangeable."""
    metadata = struct("*").withField("text", isnull("text")).cast("string")
    return struct("doc_id", "source", xxhash64("text", metadata).alias("digest"))


def _explode_copies(distinct_docs: DataFrame) -> DataFrame:
    """Explode each distinct row into one row per `copy`, spreading heavily duplicated rows across tasks."""
    run_starts = sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_RUN))
    runs = (
        distinct_docs.where("copies > 1")
        .withColumn("copy", explode(run_starts))
        .repartition("key", "copy")
    )
    copy_indices = sequence("copy", least(col("copy") + _COPIES_PER_RUN, "copies") - 1)
    return (
        distinct_docs.where("copies = 1")
        .withColumn("copy", lit(0))
        .union(runs.withColumn("copy", explode(copy_indices)))
    )


def _compute_source_quotas(distinct_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source, with its `target` in words and its `quota` in blocks.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each source gives a candidate
    level (words per unit weight), assuming only the preceding sources are saturated. The maximum is the true level.
    """
    n_words = col("size") * col("copies")
    sources = distinct_docs.groupBy("origin").agg(
        F.sum(n_words).alias("source_size"), F.sum("copies").alias("documents")
    )
    source_index = (
        row_number().over(Window.orderBy(asc_nulls_last("origin.source"))) - 1
    )
    weight = greatest(
        config.weights(col("origin.source"), col("source_no")).cast("double"), lit(0.0)
    )
    weighted = sources.withColumn("source_no", source_index).withColumn(
        "weight", weight
    )

    capacity = when(
        col("weight") > 0, config.max_epochs * col("source_size")
    ).otherwise(0)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(try_divide(capacity, "weight"), "source_no")

    def sum_preceding(value: Column) -> Column:
        return zeroifnull(
            F.sum(value).over(
                saturation_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )

    remaining_words = config.share * F.sum("source_size").over(
        global_window
    ) - sum_preceding(capacity)
    remaining_weight = F.sum("weight").over(global_window) - sum_preceding(
        col("weight")
    )
    source_levels = weighted.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least(capacity, col("weight") * F.max("level").over(global_window))
    return source_levels.withColumn("target", target).withColumn(
        "quota", ceil(col("target") / config.block_words)
    )


def _assign_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Keep the draws whose midpoint in the source's stream is within the target, and assign each a block.

    Offsets use a two-level prefix sum: within random buckets, then across buckets. Each level handles roughly
    the square root of the source's document count, even when one source dominates the corpus.
    """
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")) - 1)
    candidates = documents.where("size > 0 and target > 0").withColumn(
        "epoch", explode(epochs)
    )
    shuffle_hash = xxhash64(lit(config.seed), "epoch", "key", "copy")
    sort_key = pmod(shuffle_hash, 4 * ceil(sqrt("documents")) * _BUCKET_SPAN)
    candidates = candidates.withColumn("place", sort_key)
    prefix_sums = with_preceding_aggregates(
        candidates,
        "sum",
        {"before": col("size")},
        within=["source_no", "epoch"],
        order=col("place"),
        span=_BUCKET_SPAN,
    )
    offset = col("epoch") * col("source_size") + col("before")
    sampled = prefix_sums.where(offset + col("size") / 2 <= col("target"))
    return sampled.withColumn("block", integer_divide(offset, config.block_words))
