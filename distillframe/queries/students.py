"""Queries for student model training, evaluation and inference."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from distillframe.config import Paths, scratch_config
from distillframe.functions.chat import END_OF_TURN
from distillframe.functions.tokens import first_token, tokens
from distillframe.models.backoff import BackoffStudent
from distillframe.models.bigram import BigramStudent, count_bigrams
from distillframe.models.extractive import ExtractiveStudent
from distillframe.models.lead import LeadSentences
from distillframe.models.loss_log import training_loss_log
from distillframe.models.saving import save_model, save_and_reload
from distillframe.operators.batching import filter_valid_examples
from distillframe.operators.examples import filter_complete_pairs, build_training_texts
from distillframe.operators.split import train_and_test
from distillframe.plans.infer import infer, parse_requests, filter_valid_requests
from distillframe.plans.run import run_job
from distillframe.plans.train import train, update_student
from distillframe.plans.train_resumably import train_resumably
from distillframe.settings import Sampling, Training
from distillframe.sources.tables import read_table, read_texts, table_path


def _truncated_tokens() -> Column:
    return tokens(col("text"), Training.max_seq_length)


def _fit_on_train_split(
    spark: SparkSession, data_dir: str
) -> tuple[BigramStudent, DataFrame]:
    texts = build_training_texts(read_texts(spark, data_dir, "summary_pairs"))
    train_texts, test_texts = train_and_test(texts, "pair_id")
    student = BigramStudent(count_bigrams(train_texts, _truncated_tokens()))
    return (
        save_and_reload(spark, student, scratch_config(spark).paths.final_model),
        test_texts,
    )


def student_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the bigram student on the train split, save and reload it, and return its probabilities."""
    student, _ = _fit_on_train_split(spark, data_dir)
    return student.probabilities()


def eval_loss_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bigram student's loss per held-out pair, to identify the texts it predicts worst."""
    student, test_texts = _fit_on_train_split(spark, data_dir)
    return student.losses(test_texts, "pair_id", _truncated_tokens())


def train_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the train job on the pair files and return the evaluation loss every 500 steps and at the final step."""
    return train(
        read_texts(spark, data_dir, "pair_csv_files"), scratch_config(spark)
    ).losses


def train_loss_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigram student's training loss every 100 steps, measured on batches before training on them."""
    examples, _ = train_and_test(
        filter_valid_examples(read_texts(spark, data_dir, "encoded_examples")),
        "example_id",
    )
    return training_loss_log(examples, "example_id")


def student_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a student on the stored pairs, update it incrementally with new pair files, and return its counts."""
    config = scratch_config(spark)
    texts = build_training_texts(read_texts(spark, data_dir, "summary_pairs"))
    save_model(
        spark,
        BigramStudent(count_bigrams(texts, _truncated_tokens())),
        config.paths.final_model,
    )
    return update_student(read_texts(spark, data_dir, "pair_csv_files"), config).counts


def train_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a two-epoch run during its first epoch, resume from the checkpoint, and return the final counts."""
    config = scratch_config(spark)
    examples = filter_valid_examples(read_texts(spark, data_dir, "encoded_examples"))
    train_resumably(
        examples, "example_id", config, checkpoints_per_epoch=2, stop_after=1
    )
    student = train_resumably(examples, "example_id", config, checkpoints_per_epoch=2)
    return student.counts.withColumnsRenamed(
        {"context": "previous_id", "token": "token_id"}
    )


def _decode_requests(
    spark: SparkSession, data_dir: str, sampling: Sampling
) -> DataFrame:
    config = scratch_config(spark, sampling=sampling)
    summaries = read_texts(spark, data_dir, "summary_pairs").dropna(subset="summary")
    counts = count_bigrams(summaries, tokens(concat("summary", lit(END_OF_TURN))))
    student = save_and_reload(spark, BigramStudent(counts), config.paths.final_model)
    requests = filter_valid_requests(
        parse_requests(read_table(spark, data_dir, "request_files"))
    )
    nonempty_requests = requests.where(first_token(col("document")).isNotNull())
    return student.continue_documents(
        nonempty_requests, "request_id", config.prompting, sampling
    )


def student_decode_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bigram student on the summaries and answer each request with greedy decoding."""
    return _decode_requests(spark, data_dir, Sampling(do_sample=False))


def student_decode_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a bigram student on the summaries and answer each request with temperature, top-k and top-p sampling."""
    return _decode_requests(spark, data_dir, Sampling())


def student_next_token_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a backoff student, then return the predicted and actual token ID at each held-out position."""
    examples = filter_valid_examples(read_texts(spark, data_dir, "encoded_examples"))
    train_examples, test_examples = train_and_test(examples, "example_id")
    student = save_and_reload(
        spark,
        BackoffStudent.fit(train_examples),
        scratch_config(spark).paths.final_model,
    )
    return student.predict(test_examples, "example_id")


def student_extractive_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an extractive student, then return the three sentences it selects per held-out document."""
    train_pairs, test_pairs = train_and_test(
        filter_complete_pairs(read_texts(spark, data_dir, "summary_pairs")), "pair_id"
    )
    student = save_and_reload(
        spark,
        ExtractiveStudent.fit(train_pairs),
        scratch_config(spark).paths.final_model,
    )
    return student.pick(test_pairs.select("pair_id", "document"), "pair_id")


def student_extractive_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the extractive student on the pair files and generate a three-bullet summary for each request."""
    config = scratch_config(spark, student="extractive")
    train(read_texts(spark, data_dir, "pair_csv_files"), config)
    return infer(read_table(spark, data_dir, "request_files"), config)


def infer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the infer job with the stub model saved as `final_model` and return the output records."""
    config = scratch_config(spark)
    save_model(spark, LeadSentences(), config.paths.final_model)
    return infer(read_table(spark, data_dir, "request_files"), config)


def distill_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run summarize, train and infer with one configuration and return their metrics as a single row."""
    input_paths = Paths(
        corpus_table=table_path(data_dir, "corpus_files"),
        requests_table=table_path(data_dir, "request_files"),
    )
    config = scratch_config(spark, paths=input_paths, keep_prompt=True)
    metrics = {}
    for job in ("summarize", "train", "infer"):
        metrics |= run_job(spark, job, config)
    return spark.createDataFrame(pa.Table.from_pylist([metrics])).drop("output")
