"""Shared test helpers: pure-Python reference implementations of text processing and DuckDB result comparison."""

import hashlib
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow.parquet
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lpad
from pyspark.sql.pandas.types import from_arrow_schema

from distillframe.models.base import GenerationConfig, Generator, Request
from distillframe.models.lead import LeadSentences
from distillframe.sources.tables import SCHEMAS, table_path

tokens = regex.compile(
    r"<(?:bos|eos|start_of_turn|end_of_turn)>|[\p{L}\p{N}]+|[^\p{L}\p{N}\x20\t\r\f\x0B]"
).findall
words = regex.compile(r"[\p{L}\p{N}]+").findall
sentences = regex.compile(r"[\p{L}\p{N}][^.!?\n]*").findall


def format_user_turn(message: str) -> str:
    return f"<bos><start_of_turn>user\n{message.strip()}<end_of_turn>\n"


def prompt(document: str) -> str:
    return format_user_turn(
        f"Summarize the text in three plain lines of at most 50 characters each.\nText: {document}"
    )


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def split_train_test(rows: Sequence[dict], key: str) -> tuple[list[dict], list[dict]]:
    sorted_rows = sorted(rows, key=lambda row: md5(f"42:{row[key]}"))
    test_size = -(-len(sorted_rows) // 5)
    return sorted_rows[test_size:], sorted_rows[:test_size]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pyarrow.parquet.read_table(table_path(data_dir, name)).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def measure_max_python_batch_bytes(df: DataFrame, column: str) -> int:
    """Return the size in bytes of the largest Arrow batch of `column` sent to a Python worker."""

    @arrow_udf("bigint")
    def batch_bytes(values: pyarrow.Array) -> pyarrow.Array:
        return pyarrow.repeat(values.nbytes, len(values))

    return df.select(batch_bytes(column).alias("bytes")).agg(F.max("bytes")).first()[0]


def make_long_documents_df(spark: SparkSession) -> DataFrame:
    """Build a single-partition DataFrame with 12 MB of synthetic text in the `document` column."""
    return spark.range(3000, numPartitions=1).withColumn(
        "document", lpad(col("id").cast("string"), 4000, "x")
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in a formatted plan."""
    inputs = regex.findall(r"\) Exchange\nInput(?: \[\d+\])?: \[(.*)\]", plan)
    return [set(regex.findall(r"(\w+)#", columns)) for columns in inputs]


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual = result_df.toArrow()
    assert actual.num_rows == expected.num_rows

    def to_sorted_rows(table: pyarrow.Table) -> list[dict]:
        rows = table.cast(expected.schema).to_pylist()
        return sorted(
            rows,
            key=lambda row: repr(
                sorted(row.values(), key=lambda value: isinstance(value, float))
            ),
        )

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return actual == wanted


@dataclass(frozen=True)
class RecordingModel(LeadSentences):
    """Test model that logs each load and request to a file in `folder`. Raises if a document contains `poison`."""

    folder: str = ""

    def load(self) -> Generator:
        self._record("load", str(os.getpid()))
        return self.generate

    def generate(
        self, requests: Sequence[Request], config: GenerationConfig
    ) -> list[str]:
        self._record("settings", repr(config))
        for request in requests:
            self._record("call", request.document)
        if any("poison" in request.document for request in requests):
            raise RuntimeError("poisoned")
        return super().generate(requests, config)

    def _record(self, event_type: str, text: str) -> None:
        Path(self.folder, f"{event_type}-{uuid.uuid4().hex}").write_bytes(text.encode())

    def recorded(self, event_type: str = "call") -> Counter:
        return Counter(
            path.read_bytes().decode()
            for path in Path(self.folder).glob(f"{event_type}-*")
        )
