"""Sample statistics that handle the short and constant series produced by moored vessels.

A series is constant when its min equals its max. Variance is not a reliable check, because merging
partial aggregates introduces floating-point error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

# Replaces a divisor of exactly zero when computing slopes and step directions.
ZERO_DIVISOR = 0.001


def guarded_ratio(dividend: str, divisor: str) -> Column:
    """Return `dividend / divisor`, substituting `ZERO_DIVISOR` when the divisor is zero."""
    return expr(f"({dividend}) / if(({divisor}) = 0, {ZERO_DIVISOR}D, {divisor})")


def truncate_to_bits(value: str, bits: int = 14) -> Column:
    """Round the value down to about `bits` significant binary digits.

    This preserves ordering at any scale and bounds the cardinality.
    """
    step_size = f"pow(2, greatest(floor(log2(abs({value}))) - {bits - 1}, -1000))"
    is_finite_nonzero = f"{value} != 0 AND abs({value}) < double('inf')"
    return expr(
        f"if({is_finite_nonzero}, floor({value} / {step_size}) * {step_size}, {value})"
    )


def total(value: str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return expr(f"coalesce(sum({value}), 0)")


def sample_std(value: str) -> Column:
    """Aggregate: return the sample standard deviation (divisor n - 1), or null for fewer than two values."""
    return expr(
        f"CASE WHEN count({value}) < 2 THEN NULL WHEN {_is_constant_sql(value)} THEN 0 ELSE stddev_samp({value}) END"
    )


def sample_skew(value: str) -> Column:
    """Aggregate: return bias-corrected skewness (Spark's is uncorrected), or null for fewer than three values."""
    n = f"double(count({value}))"
    corrected = f"skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    return expr(
        f"CASE WHEN {n} < 3 THEN NULL WHEN {_is_constant_sql(value)} THEN 0 ELSE {corrected} END"
    )


def covariance(a: str, b: str) -> Column:
    """Aggregate: return the sample covariance over pairwise-complete rows, or null for fewer than two such rows."""
    a, b = _pairwise_complete_sql(a, b)
    return expr(
        f"CASE WHEN count({a}) < 2 THEN NULL WHEN {_is_constant_sql(a)} OR {_is_constant_sql(b)} THEN 0"
        f" ELSE covar_samp({a}, {b}) END"
    )


def correlation(a: str, b: str) -> Column:
    """Aggregate: return the Pearson correlation over pairwise-complete rows, or null if either series is constant."""
    a, b = _pairwise_complete_sql(a, b)
    pearson = f"try_divide(covar_samp({a}, {b}), stddev_samp({a}) * stddev_samp({b}))"
    clamped = f"sign({pearson}) * least(1, abs({pearson}))"
    return expr(
        f"CASE WHEN NOT ({_is_constant_sql(a)} OR {_is_constant_sql(b)}) THEN {clamped} END"
    )


MOMENTS = {
    "max": F.max,
    "min": F.min,
    "mean": avg,
    "std": sample_std,
    "skew": sample_skew,
    "sum": total,
    "count": count,
}


def _is_constant_sql(value: str) -> str:
    return f"min({value}) = max({value})"


def _pairwise_complete_sql(a: str, b: str) -> tuple[str, str]:
    return f"if({b} IS NULL, NULL, {a})", f"if({a} IS NULL, NULL, {b})"
