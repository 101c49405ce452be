"""Resumable, checkpointed training over encoded examples."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from distillframe.config import Config
from distillframe.models.bigram import BigramStudent, merge_counts, count_bigrams
from distillframe.models.saving import load_model, save_and_reload
from distillframe.operators.ordering import find_split_boundary, shuffle_key
from distillframe.operators.staging import materialize, releasing_stages
from distillframe.settings import Training
from distillframe.sources.store import Output, StoredTable

logger = logging.getLogger(__name__)


@releasing_stages()
def train_resumably(
    examples: DataFrame,
    key: str,
    config: Config,
    checkpoints_per_epoch: int = 4,
    stop_after: int | None = None,
) -> BigramStudent | None:
    """Count the `input_ids` bigrams of all examples in every epoch, resuming from the latest checkpoint.

    A checkpoint holds the counts, epoch and step, and is written atomically. The batches between
    two checkpoints form a range of the epoch's shuffle keys, so a filter selects them without a
    Spark shuffle of the examples. Returns the student saved as `final_model`, or `None` if the
    run stopped early after writing `stop_after` checkpoints.
    """
    spark = examples.sparkSession
    training = config.training
    checkpoint = StoredTable(spark, config.paths.output("checkpoint"))
    keys = materialize(examples.select(key))
    n_examples, keys_digest = keys.agg(count("*"), bit_xor(xxhash64(key))).first()
    fingerprint = [n_examples, keys_digest, training.seed, training.examples_per_step]
    progress = (
        checkpoint.current().notes
        if checkpoint.exists()
        else {"run": fingerprint, "epoch": None, "step": 0}
    )
    if progress["run"] != fingerprint:
        raise ValueError(
            f"The checkpoint at {checkpoint.path} belongs to other examples or settings"
        )

    steps_per_epoch = training.steps_per_epoch(n_examples)
    pending_checkpoints = [
        entry
        for entry in _checkpoint_schedule(
            training, steps_per_epoch, checkpoints_per_epoch
        )
        if entry[1] > progress["step"]
    ]
    for epoch, step in pending_checkpoints[:stop_after]:
        sort_key = shuffle_key(training.seed, lit(epoch), key)
        end_offset = (step - epoch * steps_per_epoch) * training.examples_per_step
        batches = (
            examples.where(sort_key >= progress["next_key"])
            if progress["epoch"] == epoch
            else examples
        )
        next_key = None
        if end_offset < n_examples:
            next_key = find_split_boundary(keys, sort_key, end_offset).key
            batches = batches.where(sort_key < next_key)
        counts = count_bigrams(batches, col("input_ids"))
        if checkpoint.exists():
            counts = merge_counts(checkpoint.read().unionByName(counts))
        progress = {
            "run": fingerprint,
            "epoch": epoch,
            "step": step,
            "next_key": next_key,
        }
        checkpoint.replace(counts, **progress)
        logger.info("Saved a checkpoint at step %d, in epoch %d", step, epoch)

    if progress["step"] < training.epochs * steps_per_epoch:
        return None
    final_model = Output(spark, config.paths.final_model)
    checkpoint_parts = checkpoint.current().parts if checkpoint.exists() else []
    if (
        final_model.exists()
        and final_model.current().notes.get("checkpoint") == checkpoint_parts
    ):
        return load_model(spark, final_model.path)
    counts = (
        checkpoint.read()
        if checkpoint_parts
        else count_bigrams(examples, col("input_ids"))
    )
    return save_and_reload(
        spark, BigramStudent(counts), final_model.path, checkpoint=checkpoint_parts
    )


def _checkpoint_schedule(
    training: Training, steps_per_epoch: int, checkpoints_per_epoch: int
) -> Iterator[tuple[int, int]]:
    """Yield the epoch and global step of each checkpoint. Every epoch ends with a checkpoint."""
    checkpoint_numbers = range(1, checkpoints_per_epoch + 1)
    step_offsets = sorted(
        {
            steps_per_epoch * number // checkpoints_per_epoch
            for number in checkpoint_numbers
        }
        - {0}
    )
    for epoch in range(training.epochs):
        for offset in step_offsets:
            yield epoch, epoch * steps_per_epoch + offset
