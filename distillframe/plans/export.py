"""The export job: prepare training data as shards of padded batches for a trainer outside Spark."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from distillframe.config import Config
from distillframe.functions.arrays import (
    array_literal,
    binary_search_floor,
    integer_divide,
)
from distillframe.functions.tokenizers import SubwordTokenizer
from distillframe.operators.batching import assign_shuffled_batches, with_padding
from distillframe.operators.examples import filter_complete_pairs, build_training_texts
from distillframe.operators.ordering import rank_shuffled, shuffle_key
from distillframe.operators.split import exact_split_column
from distillframe.operators.staging import materialize, releasing_stages
from distillframe.operators.subwords import encode, truncate
from distillframe.session import shuffle_partitions
from distillframe.settings import Training
from distillframe.sources.store import PublishedFolder, StoredTable

_MIN_BATCHES_PER_RUN = 256
_IDS_PER_RUN = 1 << 24
_MAX_RUNS = 1 << 16


@releasing_stages()
def export_batch_plan(examples: DataFrame, key: str, config: Config) -> DataFrame:
    """Write the shuffled batch assignments of all epochs to `batch_plan`, partitioned by epoch, and return them."""
    table = StoredTable(examples.sparkSession, config.paths.output("batch_plan"))
    table.replace(
        assign_shuffled_batches(
            materialize(examples.select(key)), key, config.training
        ),
        partition_by=["epoch"],
    )
    return table.read()


@releasing_stages()
def export_training_shards(
    pairs: DataFrame,
    key: str,
    vocabulary: DataFrame | SubwordTokenizer,
    config: Config,
    keep_text: bool = False,
) -> DataFrame:
    """Write the pairs to `shards`, partitioned by `split` and `epoch`, and return the written rows.

    Each row has `key`, `batch_id`, `slot`, and padded `input_ids`, `attention_mask` and `labels`. Train
    pairs are reshuffled for each epoch; test pairs are batched once. Each file contains whole batches
    in order, so a trainer can stream it independently. `keep_text` adds each row's `training_text`.

    Token IDs go through a single shuffle. Each epoch's order is split into runs (contiguous ranges of whole
    batches) with boundaries computed from the keys alone. Rows are range-partitioned on those boundaries, then
    ranked, padded and written. Each run is one task, so more pairs increase the task count, not the task size.
    """
    training = config.training
    is_train = col("split") == "train"
    keys = materialize(filter_complete_pairs(pairs).select(key))
    split = exact_split_column(keys, key, training)
    bounds = _find_run_boundaries(keys.withColumn("split", split), key, training)

    texts = build_training_texts(
        pairs, config.prompting.template, training.chat
    ).withColumn("training_text", col("text"))
    extra_cols = ["training_text"] if keep_text else []
    encoded = truncate(
        encode(texts.select(key, "text", *extra_cols), key, "text", vocabulary),
        training.max_seq_length,
    )
    epochs = explode(sequence(lit(0), when(is_train, training.epochs - 1).otherwise(0)))
    exploded = encoded.withColumn("split", split).withColumn("epoch", epochs)
    with_run = exploded.withColumn(
        "_run",
        binary_search_floor([row.place for row in bounds], _sort_key(key, training)),
    )
    # Partition explicitly, or Spark coalesces runs by shuffle size, a fraction of the IDs' in-memory size.
    partitioned = with_run.repartitionById(max(1, len(bounds)), "_run")

    run_window = Window.partitionBy("_run").orderBy(_sort_key(key, training))
    rank = (
        array_literal([row.rank for row in bounds], "bigint")[col("_run")]
        + row_number().over(run_window)
        - 1
    )
    batch_size = when(is_train, training.train_batch_size).otherwise(
        training.eval_batch_size
    )
    batched = partitioned.withColumn("_rank", rank).withColumns(
        {
            "batch_id": integer_divide(col("_rank"), batch_size),
            "slot": (col("_rank") % batch_size).cast("int"),
        }
    )
    # The width window and the write share one sort, so rows are never buffered with their padding, mask and labels.
    batch_cols = ["split", "epoch", "_run", "batch_id"]
    unbounded_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_length = F.max(size("input_ids")).over(
        unbounded_window.partitionBy(*batch_cols).orderBy("slot")
    )
    ordered = batched.withColumn("_width", max_length).sortWithinPartitions(
        *batch_cols, "slot"
    )
    padded = with_padding(ordered, col("_width"), training.pad_id)
    shards = padded.select(
        "split",
        "epoch",
        "batch_id",
        "slot",
        key,
        "input_ids",
        "attention_mask",
        "labels",
        *extra_cols
    )
    output = PublishedFolder(pairs.sparkSession, config.paths.output("shards"))
    with output.writing() as folder:
        shards.write.option("maxRecordsPerFile", 0).parquet(
            folder, partitionBy=["split", "epoch"]
        )
    return (
        pairs.sparkSession.read.schema(shards.schema)
        .parquet(output.path)
        .select(*shards.columns)
    )


def _sort_key(key: str, training: Training) -> Column:
    """Build a key that sorts by split, then epoch, then the epoch's shuffled order."""
    return concat_ws(":", "split", "epoch", shuffle_key(training.seed, "epoch", key))


def _find_run_boundaries(keys: DataFrame, key: str, training: Training) -> list:
    """Collect the sort key (`place`) and `rank` of each run's first row, in order. The run count is bounded."""
    n_partitions = shuffle_partitions(keys.sparkSession)

    def find_run_starts(split: str, epochs: int, batch_size: int) -> DataFrame:
        ranked, n_rows = rank_shuffled(
            keys.where(col("split") == split), key, training.seed, epochs
        )
        n_batches = epochs * -(-n_rows // batch_size)
        target_batches = max(_MIN_BATCHES_PER_RUN, -(-n_batches // n_partitions))
        max_batches = _IDS_PER_RUN // (batch_size * training.max_seq_length)
        rows_per_run = batch_size * max(
            min(target_batches, max_batches), 1 + n_batches // _MAX_RUNS
        )
        return ranked.where(col("rank") % rows_per_run == 0).select(
            _sort_key(key, training).alias("place"), "rank"
        )

    train_starts = find_run_starts("train", training.epochs, training.train_batch_size)
    return sorted(
        train_starts.union(
            find_run_starts("test", 1, training.eval_batch_size)
        ).collect()
    )
