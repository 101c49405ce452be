"""Compute the bigram student's training loss on each batch, measured before training on that batch.

The steps are not replayed. The model's count for a bigram or context at any step is a cumulative sum of
its per-step counts. A step's total loss is the sum of `n(a) ln(C(a) + V)` over its contexts minus
the sum of `n(a, b) ln(C(a, b) + 1)` over its bigrams.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, least, lit, log, when

from distillframe.functions.arrays import integer_divide
from distillframe.models.bigram import BIGRAM_COLUMNS, merge_counts, count_bigrams
from distillframe.operators.batching import assign_shuffled_batches
from distillframe.operators.ordering import with_preceding_aggregates
from distillframe.operators.staging import materialize
from distillframe.settings import Training

_STEPS_PER_BLOCK = 1 << 16


def training_loss_log(
    examples: DataFrame, key: str, training: Training = Training()
) -> DataFrame:
    """Return `step`, `epoch` and `loss` every `logging_steps` steps and at the end of a run over `input_ids`.

    `loss` is the unweighted mean of the step losses since the previous entry, or null if those steps had no bigrams.
    """
    keys = materialize(examples.select(key))
    steps_per_epoch = training.steps_per_epoch(keys.count())
    total_steps = training.epochs * steps_per_epoch
    logging_steps = training.logging_steps
    vocabulary_size = examples.select(explode("input_ids")).distinct().count() + 1

    scheduled = examples.join(
        assign_shuffled_batches(keys, key, training)
        .select(key, "step")
        .hint("shuffle_hash"),
        key,
    )
    bigram_counts = materialize(count_bigrams(scheduled, col("input_ids"), "step"))
    context_counts = merge_counts(bigram_counts.withColumn("token", lit(0)), "step")
    counts = bigram_counts.withColumn("is_context", lit(False)).unionByName(
        context_counts.withColumn("is_context", lit(True))
    )
    n_seen = col("n_seen")
    preceding_count = col("learned")
    is_context = col("is_context")
    block_size = _STEPS_PER_BLOCK if total_steps > _STEPS_PER_BLOCK else None
    partition_cols = [*BIGRAM_COLUMNS, "is_context"]
    terms = with_preceding_aggregates(
        counts,
        "sum",
        {"learned": n_seen},
        within=partition_cols,
        order=col("step"),
        span=block_size,
    )

    term_loss = n_seen * when(
        is_context, log(preceding_count + vocabulary_size)
    ).otherwise(-log(preceding_count + 1))
    step_losses = terms.groupBy("step").agg(
        (F.sum(term_loss) / F.sum(when(is_context, n_seen))).alias("loss")
    )
    interval_losses = step_losses.groupBy(
        integer_divide(col("step") - 1, logging_steps).alias("id")
    ).agg(avg("loss").alias("loss"))
    log_entries = examples.sparkSession.range(-(-total_steps // logging_steps)).join(
        interval_losses, "id", "left"
    )
    step = least((col("id") + 1) * logging_steps, lit(total_steps))
    return log_entries.select(
        step.alias("step"), (step / steps_per_epoch).alias("epoch"), "loss"
    )
