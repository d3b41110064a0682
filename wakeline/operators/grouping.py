"""Aggregation helper for dynamically generated, named columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Group by `keys` and return one row per group with the named aggregates."""
    return df.groupBy(*keys).agg(*aggregates.values()).toDF(*keys, *aggregates)
