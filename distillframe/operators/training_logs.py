"""Checkpoints and loss curves from the logs of multiple training runs.

Duplicate entries for a step are resolved to the minimum loss. Spark orders NaN above every
number, so a minimum is NaN only if all values are, and `loss < infinity` is false for NaN.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from distillframe.operators.ordering import with_preceding_aggregates

INFINITY = float("inf")
_STEPS_PER_BLOCK = 1 << 20


def _finite_or_null(loss: Column) -> Column:
    return when(F.abs(loss) < INFINITY, loss)


def evaluations(logs: DataFrame) -> DataFrame:
    """Return the minimum `eval_loss` for each evaluated `run_id` and `step`."""
    eval_logs = logs.where(col("eval_loss").isNotNull())
    return eval_logs.groupBy("run_id", "step").agg(
        F.min("eval_loss").alias("eval_loss")
    )


def checkpoint_name(loss: Column) -> Column:
    """Return `best_model_eval_loss_` followed by the loss to four decimal places.

    Formatting runs in Python, which rounds the exact binary value half to even. JVM formatters
    round the shortest decimal representation and would name some checkpoints differently.
    """

    @arrow_udf("string")
    def format_names(losses: pa.Array) -> pa.Array:
        return pa.array(
            [
                f"best_model_eval_loss_{value:.4f}"
                for value in losses.to_numpy().tolist()
            ],
            pa.string(),
        )

    return format_names(loss)


def improving_evaluations(logs: DataFrame) -> DataFrame:
    """Return evaluations whose loss is strictly below all earlier ones in their run, with a `checkpoint_name`."""
    loss = col("eval_loss")
    with_previous_best = with_preceding_aggregates(
        evaluations(logs.where(loss < INFINITY)),
        "min",
        {"best_before": loss},
        within=["run_id"],
        order=col("step"),
        span=_STEPS_PER_BLOCK,
    )
    improving = with_previous_best.where(loss < coalesce("best_before", lit(INFINITY)))
    return improving.select(
        "run_id", "step", "eval_loss", checkpoint_name(loss).alias("checkpoint_name")
    )


def compare_last_and_best(logs: DataFrame) -> DataFrame:
    """Return each run's last evaluation, its best finite evaluation and the `loss_gap` between them."""
    loss = col("eval_loss")
    # Group non-evaluation rows under a null step so that runs with no evaluations are retained.
    by_step = logs.groupBy("run_id", when(loss.isNotNull(), col("step")).alias("step"))
    step_losses = by_step.agg(F.min(loss).alias("eval_loss"))
    best = F.min(when(_finite_or_null(loss).isNotNull(), struct("eval_loss", "step")))
    runs = step_losses.groupBy("run_id").agg(
        count("step").alias("evaluations"),
        F.max("step").alias("last_step"),
        max_by("eval_loss", "step").alias("last_loss"),
        best["step"].alias("best_step"),
        best["eval_loss"].alias("best_loss"),
    )
    return runs.withColumn(
        "loss_gap", _finite_or_null(col("last_loss")) - col("best_loss")
    )


def loss_curves(logs: DataFrame) -> DataFrame:
    """Return each evaluation with the count and mean of finite training losses since the previous one."""
    step_losses = logs.groupBy("run_id", "step").agg(
        F.min("eval_loss").alias("eval_loss"),
        F.min(_finite_or_null(col("loss"))).alias("loss"),
    )
    eval_step = when(col("eval_loss").isNotNull(), col("step"))
    step_desc = bitwise_not("step")
    assigned = with_preceding_aggregates(
        step_losses,
        "min",
        {"next_evaluation": eval_step},
        within=["run_id"],
        order=step_desc,
        span=_STEPS_PER_BLOCK,
    ).withColumn("step", coalesce(eval_step, "next_evaluation"))
    return (
        assigned.where(col("step").isNotNull())
        .groupBy("run_id", "step")
        .agg(
            F.min("eval_loss").alias("eval_loss"),
            count("loss").alias("train_points"),
            avg("loss").alias("train_loss"),
        )
    )


def run_progress(logs: DataFrame) -> DataFrame:
    """Return each run's `latest_step`, its minimum loss below infinity and the first step with that loss."""
    is_valid_loss = col("eval_loss") < INFINITY
    progress = logs.select(
        "run_id",
        col("step").alias("latest_step"),
        when(is_valid_loss, col("step")).alias("best_step"),
        when(is_valid_loss, col("eval_loss")).alias("best_loss"),
    )
    return merge_run_progress(progress)


def merge_run_progress(progress: DataFrame) -> DataFrame:
    """Merge `run_progress` rows from overlapping parts of a log."""
    best = F.min(when(col("best_loss").isNotNull(), struct("best_loss", "best_step")))
    return progress.groupBy("run_id").agg(
        F.max("latest_step").alias("latest_step"),
        best["best_step"].alias("best_step"),
        best["best_loss"].alias("best_loss"),
    )
