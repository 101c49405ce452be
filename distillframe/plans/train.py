"""Training job: read pair CSV files, train a student, and save it with its held-out losses."""

import dataclasses
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, sha2, sort_array

from distillframe.config import Config
from distillframe.functions.tokens import tokens
from distillframe.models.base import TrainingRun
from distillframe.models.bigram import (
    BigramStudent,
    UpdatedBigramStudent,
    merge_counts,
    count_bigrams,
)
from distillframe.models.bigram_training import train_bigram_student
from distillframe.models.extractive import train_extractive_student
from distillframe.models.saving import load_model, save_and_reload
from distillframe.operators.examples import (
    deduplicate_texts,
    with_record_key,
    build_training_texts,
)
from distillframe.operators.lookup import semi_join
from distillframe.operators.staging import materialize, releasing_stages
from distillframe.sources.pair_csv import (
    check_pair_files,
    parse_pair_records,
    extract_valid_records,
)
from distillframe.sources.quarantine import append_to_quarantine, select_rejects
from distillframe.sources.store import Output, StoredTable

logger = logging.getLogger(__name__)


def load_pairs(files: DataFrame, config: Config) -> DataFrame:
    """Return the records from valid CSV files and quarantine invalid files."""
    return extract_valid_records(files, config.paths.quarantine("pairs"), config.strict)


@releasing_stages()
def train(files: DataFrame, config: Config) -> TrainingRun:
    """Train on rows of `path` and CSV `content`, overwriting `final_model` and `losses` in the output directory."""
    spark = files.sparkSession
    run = _train_student(load_pairs(files, config), config)
    logger.info(
        "Trained for %d steps on %d pairs, with %d held out",
        run.steps,
        run.train_rows,
        run.test_rows,
    )

    if not run.train_rows and Output(spark, config.paths.final_model).exists():
        raise ValueError(
            f"There are no pairs to train on; the model at {config.paths.final_model} is kept"
        )
    student = save_and_reload(spark, run.student, config.paths.final_model)
    losses = StoredTable(spark, config.paths.output("losses"))
    losses.replace(run.losses)
    return dataclasses.replace(run, student=student, losses=losses.read())


def _train_student(pairs: DataFrame, config: Config) -> TrainingRun:
    if config.student == "counts":
        return train_bigram_student(
            _build_training_texts(pairs, config), config.training
        )
    return train_extractive_student(with_record_key(pairs), "record", config.training)


def _build_training_texts(pairs: DataFrame, config: Config) -> DataFrame:
    return build_training_texts(pairs, config.prompting.template, config.training.chat)


@releasing_stages()
def update_student(files: DataFrame, config: Config) -> BigramStudent:
    """Incrementally update the saved bigram student with the pairs from new CSV files.

    Files are identified by path and content digest. The list of merged files is committed atomically
    with the counts, so redelivering a file is idempotent, even after a crash.
    """
    spark = files.sparkSession
    student = load_model(spark, config.paths.final_model, BigramStudent)
    section_digests = sort_array(collect_list(sha2("content", 256)))
    incoming_files = files.groupBy("path").agg(
        array_join(section_digests, "").alias("digest")
    )
    was_updated = isinstance(student, UpdatedBigramStudent)
    processed_files = student.merged_files if was_updated else incoming_files.limit(0)
    new_files = materialize(
        incoming_files.join(processed_files, ["path", "digest"], "anti")
    )
    if was_updated and new_files.isEmpty():
        return student

    validated = materialize(
        check_pair_files(semi_join(files, new_files.select("path")))
    )
    append_to_quarantine(
        select_rejects(validated),
        config.paths.quarantine("pair_updates"),
        config.strict,
    )
    texts = deduplicate_texts(
        _build_training_texts(parse_pair_records(validated), config)
    )
    new_counts = count_bigrams(
        texts, tokens(col("text"), config.training.max_seq_length), copies=col("copies")
    )
    updated_student = UpdatedBigramStudent(
        counts=merge_counts(student.counts.unionByName(new_counts)),
        merged_files=processed_files.unionByName(new_files),
    )
    return save_and_reload(spark, updated_student, config.paths.final_model)
