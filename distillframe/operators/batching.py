"""Batch and pad encoded examples in the same way as a training data loader."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_repeat,
    col,
    count,
    count_if,
    exists,
    explode,
    isnull,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from distillframe.functions.arrays import pad_right, integer_divide
from distillframe.operators.ordering import rank_shuffled, rank_sorted
from distillframe.operators.staging import materialize
from distillframe.operators.sweeps import aggregate_per_setting
from distillframe.settings import Training

IGNORED_LABEL = -100


def filter_valid_examples(
    examples: DataFrame, training: Training = Training()
) -> DataFrame:
    """Keep examples with non-empty, null-free `input_ids` and truncate them to `max_seq_length`."""
    ids = col("input_ids")
    valid_examples = examples.where((size(ids) > 0) & ~exists(ids, isnull))
    return valid_examples.withColumn(
        "input_ids", F.slice(ids, 1, training.max_seq_length)
    )


def assign_shuffled_batches(
    df: DataFrame, key: str, training: Training = Training()
) -> DataFrame:
    """Return one row per `epoch` and key with its `batch_id`, `slot` within the batch and `step`.

    Each epoch is reshuffled and keeps its final partial batch. Batch IDs restart at 0 in each epoch;
    steps start at 1 and continue across epochs. The keys are scanned twice and should be materialized.
    """
    ranked, num_examples = rank_shuffled(
        df.select(key), key, training.seed, training.epochs
    )
    step_offset = col("epoch").cast("bigint") * training.steps_per_epoch(num_examples)
    return ranked.select(
        "epoch",
        key,
        integer_divide(col("rank"), training.train_batch_size).alias("batch_id"),
        (col("rank") % training.train_batch_size).cast("int").alias("slot"),
        (
            step_offset + integer_divide(col("rank"), training.examples_per_step) + 1
        ).alias("step"),
    )


def with_padding(examples: DataFrame, width: Column, pad_id: int) -> DataFrame:
    """Right-pad `input_ids` to `width` and add `attention_mask` and `labels`.

    Labels are a copy of the input IDs, including the prompt, masked by token ID as in standard data
    collators. Padding with the EOS token therefore also excludes the real EOS token from the loss.
    """
    ids = col("input_ids")
    masked_ids = transform(
        ids, lambda token: when(token == pad_id, IGNORED_LABEL).otherwise(token)
    )
    unpadded_labels = when(array_contains(ids, pad_id), masked_ids).otherwise(ids)
    return examples.withColumns(
        {
            "input_ids": pad_right(ids, width, lit(pad_id).cast("bigint")),
            "attention_mask": pad_right(array_repeat(lit(1), size(ids)), width, lit(0)),
            "labels": pad_right(
                unpadded_labels, width, lit(IGNORED_LABEL).cast("bigint")
            ),
        }
    )


def unpadded_ids() -> Column:
    """Return `input_ids` without the padding added by `with_padding`."""
    return F.slice("input_ids", 1, size(array_remove("attention_mask", 0)))


def build_evaluation_batches(
    examples: DataFrame, key: str, training: Training = Training()
) -> DataFrame:
    """Assign `batch_id` in key order and pad each example to the longest sequence in its batch.

    Batches and their widths are computed from keys and lengths, so token IDs are shuffled only once.
    """
    batches = _rank_example_lengths(examples, key).withColumn(
        "batch_id", integer_divide(col("rank"), training.eval_batch_size)
    )
    widths = batches.select(
        key,
        "batch_id",
        F.max("length").over(Window.partitionBy("batch_id")).alias("_width"),
    )
    return with_padding(
        widths.join(examples, key), col("_width"), training.pad_id
    ).drop("_width")


def padding_by_batch_size(
    examples: DataFrame, key: str, batch_sizes: Sequence[int]
) -> DataFrame:
    """Count `batches`, `real_ids` and `pad_ids` for each `batch_size` when batching in key order."""
    exploded = _rank_example_lengths(examples, key).withColumn(
        "size", explode(lit(sorted(set(batch_sizes))))
    )
    batches = exploded.groupBy("size", integer_divide(col("rank"), col("size"))).agg(
        F.sum("length").alias("real"),
        (F.max("length") * count("*") - F.sum("length")).alias("padding"),
    )

    def build_metrics(batch_size: int) -> dict[str, Column]:
        matches_size = col("size") == batch_size
        return {
            "batch_size": lit(batch_size),
            "batches": count_if(matches_size),
            "real_ids": zeroifnull(F.sum(when(matches_size, col("real")))),
            "pad_ids": zeroifnull(F.sum(when(matches_size, col("padding")))),
        }

    return aggregate_per_setting(batches, map(build_metrics, batch_sizes))


def _rank_example_lengths(examples: DataFrame, key: str) -> DataFrame:
    ranked, _ = rank_sorted(
        materialize(examples.select(key, size("input_ids").alias("length"))), key
    )
    return ranked
