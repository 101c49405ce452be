"""Helpers for adding computed columns to a DataFrame without column name collisions."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, explode, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from distillframe.session import prepare_workers


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, overwriting any with the same names.

    The struct is wrapped in a generator (`explode`) so that downstream filters and projections don't recompute it.
    """
    temp_col = unique_column_name(df, "_computed")
    struct_df = df.select("*", explode(array(struct)).alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a `row` struct to avoid collisions with temporary columns. Select `row.*` to unpack it."""
    return df.select(F.struct("*").alias("row"), *columns)


def apply_row_udf(
    func: Callable[..., Any], return_type: str, *columns: Column
) -> Column:
    """Apply a Python function to each row's values, transferring them in Arrow batches."""
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*arrays)],
            arrow_type,
        )

    return arrow_udf(apply, spark_type)(*columns)


def apply_batch_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    column: Column,
) -> Column:
    """Apply `func` to each task's iterator of Arrow batches for one column. It must preserve row order."""
    prepare_workers(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    return arrow_udf(apply, return_type)(column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda in the body references it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]
