"""Broadcast and salted joins against model lookup tables of any size or key skew."""

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from distillframe.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.distillframe.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

_BYTES_PER_FIELD = 16
_MAX_SALTS = 1024
_MIN_HOT_KEY_FRACTION = 1e-4


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes. Supports numeric, string and nested struct fields."""
    return sum(_value_bytes(col(field.name), field.dataType) for field in df.schema)


def _value_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            fixed_bytes,
        )
    if isinstance(data_type, StringType):
        return fixed_bytes + zeroifnull(octet_length(value))
    if isinstance(data_type, NumericType):
        return fixed_bytes
    raise TypeError(f"Cannot bound the size of a {data_type.simpleString()}")


def fits_broadcast(df: DataFrame) -> bool:
    """Check the in-memory size against the broadcast limit. Compressed file sizes would underestimate it."""
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= broadcast_limit(
        df.sparkSession
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows matching the distinct `keys`, which are broadcast to avoid a shuffle if they fit the limit."""
    return df.join(
        broadcast(keys) if fits_broadcast(keys) else keys, keys.columns, "semi"
    )


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no match in `keys`, the complement of `semi_join`."""
    return df.join(
        broadcast(keys) if fits_broadcast(keys) else keys, keys.columns, "anti"
    )


def lookup(df: DataFrame, *tables: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Left-join lookup tables on the columns they share with `df`. Each must have one row per join key.

    Tables within the limit are broadcast, and the others are joined with `salted_lookup`. Estimating
    a table's size takes an extra scan, so the tables should be materialized.
    """
    broadcast_flags = [fits_broadcast(table) for table in tables]
    large_tables = [
        table
        for table, can_broadcast in zip(tables, broadcast_flags)
        if not can_broadcast
    ]
    joined = (
        salted_lookup(df, *large_tables, spread_by=spread_by) if large_tables else df
    )
    for table in compress(tables, broadcast_flags):
        joined = joined.join(broadcast(table), _shared_columns(df, table), "left")
    return joined


def salted_lookup(
    df: DataFrame, *tables: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Perform a `lookup` with shuffle joins, salting hot keys to avoid skew.

    A single pass finds keys frequent enough to overload a partition, such as the most common tokens;
    there can be only a few per partition. Their rows are salted by `spread_by`, which should vary
    within a key, and only the lookup rows for those keys are replicated across salts.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    num_salts = min(num_partitions, _MAX_SALTS)
    hot_key_fraction = max(_MIN_HOT_KEY_FRACTION, 1 / (4 * num_partitions))
    join_keys = [_shared_columns(df, table) for table in tables]
    key_hashes = df.select(
        *(
            xxhash64(*join_key).alias(f"key_{index}")
            for index, join_key in enumerate(join_keys)
        )
    )
    for table, join_key, hot_key_hashes in zip(
        tables,
        join_keys,
        key_hashes.freqItems(key_hashes.columns, hot_key_fraction).first(),
    ):
        is_hot_key = xxhash64(*join_key).isin(hot_key_hashes)
        salted = df.withColumn(
            "_salt",
            when(is_hot_key, pmod(F.hash(*spread_by), lit(num_salts))).otherwise(0),
        )
        replicated = table.withColumn(
            "_salt",
            explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))),
        )
        df = salted.join(replicated, [*join_key, "_salt"], "left").drop("_salt")
    return df


def _shared_columns(df: DataFrame, table: DataFrame) -> list[str]:
    return [name for name in table.columns if name in df.columns]
