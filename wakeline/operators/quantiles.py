"""Exact, linearly interpolated quantiles of groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. Here only groups known to be small are
sorted in memory; the target ranks of larger groups are found by counting, in a few distributed passes.
Values must be finite or null.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wakeline.operators import skew
from wakeline.operators.grouping import aggregate
from wakeline.operators.skew import join_lookup, split_by_group_size
from wakeline.runtime import materialize

# Each pass narrows the range containing a target rank to one of this many buckets.
NUM_BUCKETS = 4096


class Quantile(NamedTuple):
    column: str
    share: float


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile], salt: str
) -> DataFrame:
    """Return one row per group with the named quantiles. The SQL expression `salt` spreads large groups across tasks."""
    small_df, large_df = split_by_group_size(
        df.selectExpr(*keys, *_distinct_columns(quantiles), f"{salt} AS salt"),
        keys,
        "salt",
    )
    small_quantiles = _quantiles_by_sorting(
        small_df.drop("salt").repartition(*keys), keys, quantiles
    )
    return (
        small_quantiles
        if large_df is None
        else small_quantiles.unionByName(
            quantiles_by_counting(large_df, keys, quantiles)
        )
    )


def quantiles_by_counting(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute quantiles without sorting whole groups. The input is scanned once to compute value counts.

    Each search targets one rank in one column of one group. It tracks the value range containing that rank, the number
    of distinct values in it (`levels`) and the number of values below it, and ends when the range is a single value.
    """
    columns = _distinct_columns(quantiles)
    series_keys = [*keys, "measure"]
    unpivot_expr = f"posexplode(array({', '.join(f'double({column})' for column in columns)})) AS (measure, value)"
    value_counts = materialize(
        df.selectExpr(*keys, unpivot_expr)
        .groupBy(*series_keys, "value")
        .agg(count("value").alias("n"))
    )
    quantile_structs = ", ".join(
        f"struct('{name}' AS name, {columns.index(column)} AS wanted_of, {probability}D AS share)"
        for name, (column, probability) in quantiles.items()
    )
    searches = materialize(
        value_counts.groupBy(*series_keys)
        .agg(
            *map(
                expr,
                [
                    "sum(n) AS n",
                    "min(value) AS low",
                    "max(value) AS high",
                    "count(value) AS levels",
                ],
            )
        )
        .selectExpr("*", f"inline(array({quantile_structs}))")
        .filter("measure = wanted_of")
        .selectExpr(
            *series_keys,
            "name",
            "(n - 1) * share AS exact_rank",
            "low",
            "high",
            "levels",
            "0L AS below",
        )
        .withColumn(
            "rank", expr("explode(sequence(floor(exact_rank), ceil(exact_rank)))")
        )
    )
    while not searches.filter("low < high").isEmpty():
        narrowed_searches = _narrow_search_ranges(
            searches.filter("low < high"), value_counts, series_keys
        )
        searches = materialize(
            searches.filter("low <=> high").unionByName(narrowed_searches)
        )
    interpolated_df = searches.groupBy(*keys, "name").agg(
        expr(f"{_interpolate('min(low)', 'max(low)', 'min(exact_rank)')} AS value")
    )
    return aggregate(
        interpolated_df,
        keys,
        {
            name: expr(f"max(value) FILTER (WHERE name = '{name}')")
            for name in quantiles
        },
    )


def _distinct_columns(quantiles: Mapping[str, Quantile]) -> list[str]:
    return list(dict.fromkeys(quantile.column for quantile in quantiles.values()))


def _quantiles_by_sorting(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    def quantile_sql(array_col: str, probability: float) -> str:
        rank = f"((size({array_col}) - 1) * {probability}D)"
        return _interpolate(
            f"get({array_col}, int(floor({rank})))",
            f"get({array_col}, int(ceil({rank})))",
            rank,
        )

    sorted_values = aggregate(
        df,
        keys,
        {
            c: expr(f"sort_array(collect_list({c}))")
            for c in _distinct_columns(quantiles)
        },
    )
    return sorted_values.selectExpr(
        *keys,
        *(
            f"{quantile_sql(*quantile)} AS {name}"
            for name, quantile in quantiles.items()
        ),
    )


def _narrow_search_ranges(
    searches: DataFrame, value_counts: DataFrame, series_keys: list[str]
) -> DataFrame:
    ranges = searches.groupBy(*series_keys).agg(
        expr("collect_set(struct(low, high, levels)) AS ranges")
    )
    # Halving avoids overflow. The maximum value gets its own bucket, so that every pass shrinks the range.
    fraction_expr = "coalesce(try_divide(value / 2 - low / 2, high / 2 - low / 2), 0)"
    bucket_expr = f"if(levels <= {skew.GROUP_ROWS}, value, if(value = high, {NUM_BUCKETS + 1}, floor({fraction_expr} * {NUM_BUCKETS})))"
    buckets = (
        join_lookup(value_counts, ranges, series_keys, "inner", "value")
        .selectExpr(*series_keys, "value", "n", "inline(ranges)")
        .filter("value BETWEEN low AND high")
        .groupBy(*series_keys, "low", "high", expr(f"{bucket_expr} AS slice"))
        .agg(
            F.sum("n").alias("n"),
            expr(
                "struct(min(value) AS low, max(value) AS high, count(*) AS levels) AS next"
            ),
        )
        .withColumn(
            "through",
            F.sum("n").over(
                Window.partitionBy(*series_keys, "low", "high").orderBy("slice")
            ),
        )
    )
    return (
        searches.join(buckets, [*series_keys, "low", "high"])
        .filter("rank >= below + through - n AND rank < below + through")
        .selectExpr(
            *series_keys,
            "name",
            "exact_rank",
            "next.*",
            "below + through - n AS below",
            "rank",
        )
    )


def _interpolate(lower: str, upper: str, rank: str) -> str:
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"
