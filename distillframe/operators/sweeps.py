"""Parameter sweeps that compare several settings in a single pass over the data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def aggregate_per_setting(
    df: DataFrame, settings: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per setting, where a setting maps column names to literals and aggregates.

    All settings share one aggregation, so input rows are not duplicated, and every setting produces
    a row even if the input is empty.
    """
    results = [
        struct(*(value.alias(name) for name, value in setting.items()))
        for setting in settings
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))
