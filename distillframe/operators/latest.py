"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest(rows: DataFrame, per: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest `by` values for each `per` key. Nulls sort lowest.

    Uses an aggregate instead of a window so each task shuffles only one row per key, even for hot keys.
    """
    other_columns = [name for name in rows.columns if name not in (*per, *by)]
    latest_rows = rows.groupBy(*per).agg(
        F.max(struct(*by, *other_columns)).alias("_newest")
    )
    return latest_rows.select(*per, "_newest.*").select(*rows.columns)
