"""Deterministic train/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from distillframe.operators.ordering import find_split_boundary, shuffle_key
from distillframe.settings import Training


def with_exact_split(
    df: DataFrame, key: str, training: Training = Training()
) -> DataFrame:
    """Add `split`, assigning exactly the first `ceil(test_size * n)` rows in shuffle key order to `test`.

    Only the split boundary is computed, so the rows are not repartitioned and filters on `split`
    are pushed down to the scan.
    """
    return df.withColumn("split", exact_split_column(df, key, training))


def exact_split_column(
    keys: DataFrame, key: str, training: Training = Training()
) -> Column:
    """Return the `split` expression used by `with_exact_split`, reusable on any table with the same keys."""
    sort_key = shuffle_key(training.seed, key)
    boundary = find_split_boundary(keys, sort_key, training.test_rows)
    if boundary.ties:
        raise ValueError(f"An exact split needs unique values of {key}")
    return _split_label(sort_key < boundary.key)


def train_and_test(
    df: DataFrame, key: str, training: Training = Training()
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames defined by `with_exact_split`."""
    with_split = with_exact_split(df, key, training)
    return with_split.where(col("split") == "train").drop("split"), with_split.where(
        col("split") == "test"
    ).drop("split")


def with_stable_split(
    df: DataFrame, key: str, training: Training = Training()
) -> DataFrame:
    """Add a hash-based `split` that depends only on the seed and row key, for growing datasets.

    The test fraction is approximate, but adding rows never changes an existing row's assignment.
    """
    threshold = f"{int(training.test_size * 2**64):016x}"
    return df.withColumn(
        "split", _split_label(shuffle_key(training.seed, key) < threshold)
    )


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")
