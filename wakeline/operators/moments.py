"""Compute statistical moments incrementally by merging partial summaries (Pebay, SAND2008-6212).

A summary is a struct of the count `n`, minimum, maximum, mean, and the sums of squared and cubed deviations.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, sqrt, try_divide, when

_EMPTY_MOMENTS = "struct(0D AS n, double(NULL) AS low, double(NULL) AS high, 0D AS mean, 0D AS m2, 0D AS m3)"


def partial_moments(value: str) -> Column:
    """Aggregate the `value` column into a summary struct with the same column name."""
    n = f"double(count({value}))"
    variance = f"var_pop({value})"
    return expr(
        f"struct({n} AS n, min({value}) AS low, max({value}) AS high, zeroifnull(avg({value})) AS mean,"
        f" zeroifnull({n} * {variance}) AS m2, zeroifnull({n} * skewness({value}) * pow({variance}, 1.5)) AS m3)"
    ).alias(value)


def merge_moments(summary: str) -> Column:
    """Aggregate partial summaries into one. They are collected into an array, so each group should have only a few."""
    n = "greatest(a.n + b.n, 1)"
    delta = "(b.mean - a.mean)"
    merge_expr = (
        f"struct(a.n + b.n AS n, least(a.low, b.low) AS low, greatest(a.high, b.high) AS high,"
        f" a.mean + {delta} * (b.n / {n}) AS mean, a.m2 + b.m2 + pow({delta}, 2) * a.n * b.n / {n} AS m2,"
        f" a.m3 + b.m3 + pow({delta}, 3) * a.n * b.n * (a.n - b.n) / pow({n}, 2)"
        f" + 3 * {delta} * (a.n * b.m2 - b.n * a.m2) / {n} AS m3)"
    )
    return expr(
        f"aggregate(collect_list({summary}), {_EMPTY_MOMENTS}, (a, b) -> {merge_expr})"
    ).alias(summary)


def moment_statistics(summary: str) -> list[Column]:
    """Return `<summary>_max`, `_min`, `_mean`, `_std` and `_skew`, with the same semantics as `functions.statistics`."""
    n, low, high, mean, m2, m3 = (
        col(summary)[field] for field in ("n", "low", "high", "mean", "m2", "m3")
    )
    skew = sqrt(n * (n - 1)) / (n - 2) * try_divide(m3 / n, (m2 / n) ** 1.5)
    statistics = {
        "max": high,
        "min": low,
        "mean": when(n > 0, mean),
        "std": when(n > 1, when(low == high, 0.0).otherwise(sqrt(m2 / (n - 1)))),
        "skew": when(n > 2, when(low == high, 0.0).otherwise(skew)),
    }
    return [column.alias(f"{summary}_{name}") for name, column in statistics.items()]
