"""Sample tokens and compute loss from tables of next-token logits.

A context may have any number of rows. Tokens are deduplicated by partial aggregation, and Spark
applies the top-k limit per partition before the shuffle, so no task receives a context's raw rows.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    first,
    lag,
    lit,
    log,
    rint,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from distillframe.operators.sweeps import aggregate_per_setting
from distillframe.settings import Sampling

# Prevents floating-point error from pushing a cumulative probability equal to top-p just below it.
_TOP_P_TOLERANCE = 1e-12
_BAND_WIDTH = 128


def get_candidate_tokens(
    scores: DataFrame, context_keys: Sequence[str] = ("context_id",)
) -> DataFrame:
    """Return one row per context and `token_id` with its maximum finite `logit` and `is_label` flag."""
    finite_scores = scores.where(F.abs("logit") < float("inf"))
    return finite_scores.groupBy(*context_keys, "token_id").agg(
        F.max("logit").alias("logit"), F.max("is_label").alias("is_label")
    )


def prune_candidates(
    scores: DataFrame, context_key: str, token_key: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Apply temperature, top-k and top-p to scores with one `logit` per context and token.

    Adds `token_rank`, the renormalized `probability`, and the cumulative probability bounds
    `mass_before` and `mass_through`, which assign each remaining token a disjoint subinterval of [0, 1).
    """
    top_k_tokens = _top_k(
        scores, context_key, token_key, sampling.top_k if sampling.do_sample else 1
    )
    weighted = top_k_tokens.withColumn(
        "_weight", exp(col("_gap") / sampling.temperature)
    )
    weight, cumulative, total = col("_weight"), *_cumulative_weights(
        col("_weight"), context_key
    )
    top_p_tokens = weighted.withColumn("_share", (cumulative - weight) / total).where(
        _is_within_top_p(col("_share"), sampling.top_p)
    )
    normalized = top_p_tokens.withColumns(
        {"probability": weight / total, "mass_through": cumulative / total}
    )
    mass_before = lag("mass_through", default=0.0).over(
        Window.partitionBy(context_key).orderBy("token_rank")
    )
    return normalized.withColumn("mass_before", mass_before).drop(
        "_gap", "_weight", "_share"
    )


def draw(candidates: DataFrame, context_key: str, seed: int) -> DataFrame:
    """Sample one row per context from the output of `prune_candidates`, using a hash of seed and context."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), context_key), 11) / float(1 << 53)
    return candidates.where(
        (col("mass_before") <= uniform) & (uniform < col("mass_through"))
    )


def sweep_sampling(
    scores: DataFrame,
    temperatures: Sequence[float],
    top_ps: Sequence[float],
    top_k: int = Sampling.top_k,
) -> DataFrame:
    """Count `contexts`, `kept_tokens` and `single_choice` contexts for each `temperature` and `top_p`."""
    preceding_masses = []
    for temperature in temperatures:
        weight = exp(col("_gap") / temperature)
        cumulative, total = _cumulative_weights(weight, "context_id")
        preceding_masses.append((cumulative - weight) / total)
    top_k_tokens = _top_k(scores, "context_id", "token_id", top_k).select(
        "token_rank", array(*preceding_masses).alias("shares")
    )
    rank = col("token_rank")

    def build_metrics(temperature_index: int, top_p: float) -> dict[str, Column]:
        is_in_top_p = _is_within_top_p(col("shares")[temperature_index], top_p)
        return {
            "temperature": lit(float(temperatures[temperature_index])),
            "top_p": lit(float(top_p)),
            "contexts": count_if(rank == 1),
            "kept_tokens": count_if(is_in_top_p),
            "single_choice": count_if(rank == 1) - count_if(is_in_top_p & (rank == 2)),
        }

    return aggregate_per_setting(
        top_k_tokens,
        [
            build_metrics(*setting)
            for setting in product(range(len(temperatures)), top_ps)
        ],
    )


def _top_k(scores: DataFrame, context_key: str, token_key: str, k: int) -> DataFrame:
    """Return the top `k` rows per context with `_gap`, the logit minus the maximum, to avoid `exp` overflow."""
    score_window = Window.partitionBy(context_key).orderBy(desc("logit"), token_key)
    top_k_tokens = scores.withColumn(
        "token_rank", row_number().over(score_window)
    ).where(col("token_rank") <= k)
    max_logit = first("logit").over(
        score_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return top_k_tokens.withColumn("_gap", col("logit") - max_logit)


def _cumulative_weights(weight: Column, context_key: str) -> tuple[Column, Column]:
    """Return each context's inclusive cumulative weight in rank order and its total weight."""
    rank_window = Window.partitionBy(context_key).orderBy("token_rank")
    return (
        F.sum(weight).over(
            rank_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        F.sum(weight).over(
            rank_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    )


def _is_within_top_p(preceding_mass: Column, top_p: float) -> Column:
    return preceding_mass < top_p * (1 - _TOP_P_TOLERANCE)


def checkpoint_losses(scores: DataFrame) -> DataFrame:
    """Compute the mean cross-entropy `eval_loss` over `n_scored` contexts per `run_id` and `step`.

    Only contexts with exactly one label are scored. A numerically stable softmax usually subtracts
    the context's maximum logit, which requires all its rows in one partition. Instead, each logit is
    shifted by the nearest multiple of the band width. This allows partial aggregation per band, so
    only a few band totals per context need to be combined.
    """
    context_keys = ["run_id", "step", "context_id"]
    logit, band = col("logit"), col("band")
    band_stats = (
        get_candidate_tokens(scores, context_keys)
        .withColumn("band", rint(logit / _BAND_WIDTH) * _BAND_WIDTH)
        .groupBy(*context_keys, "band")
        .agg(
            F.max(logit).alias("peak"),
            (F.sum(exp(logit - band)) / exp(F.max(logit) - band)).alias("mass"),
            count_if("is_label").alias("labels"),
            F.max(when(col("is_label"), logit)).alias("label_logit"),
        )
        .withColumn("highest", F.max("peak").over(Window.partitionBy(*context_keys)))
    )
    log_sum_exp = log(F.sum(col("mass") * exp(col("peak") - col("highest"))))
    context_losses = band_stats.groupBy(*context_keys).agg(
        F.sum("labels").alias("labels"),
        (F.max("peak") - F.max("label_logit") + log_sum_exp).alias("loss"),
    )
    scored = context_losses.where(col("labels") == 1)
    return scored.groupBy("run_id", "step").agg(
        count("*").alias("n_scored"), avg("loss").alias("eval_loss")
    )
