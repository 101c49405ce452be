"""Schemas and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from distillframe.filesystem import Location

SCHEMAS = {
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "corpus_files": "path string, modified_at timestamp, content string",
    "corpus_updates": "update_id bigint, path string, modified_at timestamp, content string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "encoded_examples": "example_id bigint, input_ids array<bigint>",
    "model_calls": (
        "call_id bigint, doc_id bigint, model string, called_at timestamp, logged_at timestamp, "
        "prompt string, generated_text string, error string"
    ),
    "pair_csv_files": "path string, content string",
    "prompt_templates": "template_name string, template string",
    "report_texts": "doc_id bigint, committee string, document string",
    "request_files": "request_id bigint, received_at timestamp, content string",
    "summary_pairs": "pair_id bigint, committee string, document string, summary string",
    "token_logits": "context_id bigint, run_id string, step bigint, token_id bigint, logit double, is_label boolean",
    "tokenizer_vocab": "token_id bigint, piece string",
    "trainer_logs": (
        "run_id string, step bigint, logged_at timestamp, epoch double, "
        "loss double, learning_rate double, eval_loss double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory, raising `FileNotFoundError` with the path if it is missing.

    With `spread`, repartition across all cores if the table has too few row groups to use half of
    them. Large inputs therefore never incur this shuffle.
    """
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"No table at {path}")
    df = spark.read.schema(schema).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if spread and 0 < location.parquet_splits(parallelism // 2) < parallelism // 2
        else df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning small inputs for expensive per-row work such as parsing, tokenization or generation."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name], spread=True)
