"""Queries for sampling and loss over saved next-token logits, and for checkpoint selection from trainer logs."""

from pyspark.sql import DataFrame, SparkSession

from distillframe.operators import logits, training_logs
from distillframe.settings import Sampling
from distillframe.sources.tables import read_table

TEMPERATURES = (0.2, 0.4, 0.7, 1.0)
TOP_PS = (0.8, 0.9, 0.95)


def _load_pruned_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return logits.prune_candidates(
        logits.get_candidate_tokens(read_table(spark, data_dir, "token_logits")),
        "context_id",
        "token_id",
    )


def next_token_topk_topp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each context's next-token distribution after temperature scaling and top-k and top-p filtering."""
    return _load_pruned_candidates(spark, data_dir).select(
        "context_id", "token_id", "token_rank", "probability"
    )


def next_token_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one token from each context's pruned distribution, using a fixed seed for reproducibility."""
    sampled = logits.draw(
        _load_pruned_candidates(spark, data_dir), "context_id", Sampling.seed
    )
    return sampled.select("context_id", "token_id", "probability")


def sampling_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate tokens retained for each combination of temperature and top-p."""
    return logits.sweep_sampling(
        logits.get_candidate_tokens(read_table(spark, data_dir, "token_logits")),
        TEMPERATURES,
        TOP_PS,
    )


def eval_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each checkpoint's held-out loss per token from its saved logits."""
    return logits.checkpoint_losses(read_table(spark, data_dir, "token_logits"))


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation that improves on its run's best loss, with the corresponding checkpoint name."""
    return training_logs.improving_evaluations(
        read_table(spark, data_dir, "trainer_logs")
    )


def final_versus_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between the final and best evaluation loss for each run."""
    return training_logs.compare_last_and_best(
        read_table(spark, data_dir, "trainer_logs")
    )


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation loss with the mean training loss since the previous evaluation, to detect overfitting."""
    return training_logs.loss_curves(read_table(spark, data_dir, "trainer_logs"))
