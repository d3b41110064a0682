"""Speed statistics: per-vessel speed profiles and hourly activity per class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hour

from wakeline.functions.clock import parse_time
from wakeline.functions.gear import first_known_gear
from wakeline.functions.readings import (
    STATIONARY_SPEED_THRESHOLD,
    MAX_SPEED,
    prevent_filter_pushdown,
)
from wakeline.operators.ordering import vessel_keys

# One band per knot; the last band includes all higher speeds.
SPEED_BANDS = 12


def speed_profiles(fixes: DataFrame) -> DataFrame:
    """Return each vessel's `gear` and `profile` (share of valid speeds per band). Drop vessels with no valid speed."""
    band = expr(
        f"CASE WHEN v BETWEEN 0 AND {MAX_SPEED} THEN least(floor(v), {SPEED_BANDS - 1}) END"
    )
    band_shares = ", ".join(
        f"try_divide(count_if(band = {i}), count(band))" for i in range(SPEED_BANDS)
    )
    return (
        fixes.withColumn("band", band)
        .groupBy(*vessel_keys(fixes))
        .agg(first_known_gear().alias("gear"), expr(f"array({band_shares}) AS profile"))
        .filter("profile[0] IS NOT NULL")
    )


def hourly_activity(fixes: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the stationary share and the fix- and vessel-weighted mean speeds per class and hour of day."""
    per_vessel = (
        fixes.filter(f"v BETWEEN 0 AND {MAX_SPEED}")
        .withColumn("hour", prevent_filter_pushdown(hour(parse_time())))
        .filter("hour IS NOT NULL")
        .groupBy("ship", "hour")
        .agg(
            count("*").alias("n"),
            F.sum("v").alias("v_sum"),
            expr(f"count_if(v < {STATIONARY_SPEED_THRESHOLD}) AS still"),
        )
    )
    return (
        per_vessel.join(labels, "ship")
        .groupBy("type", "hour")
        .agg(
            F.sum("n").alias("fixes"),
            count("*").alias("vessels"),
            expr("sum(v_sum) / sum(n) AS v_mean"),
            expr("sum(still) / sum(n) AS still_share"),
            expr("avg(v_sum / n) AS vessel_v_mean"),
        )
    )
