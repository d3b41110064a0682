"""Port-to-port trip detection. Fixes are aggregated into periods per vessel and day, then merged into trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    when,
    zeroifnull,
)

from wakeline.functions.clock import DAY, seconds_between
from wakeline.functions.geo import great_circle_metres
from wakeline.functions.readings import UNDER_WAY_SPEED_RANGE

# A longer signal gap ends a trip. The limit is at least a day, so a gap never splits fixes from the same date.
MAX_SIGNAL_GAP = DAY

_AXES = ("lat", "lon")
_CUMULATIVE_FRAME = (Window.unboundedPreceding, 0)


def detect_trips(cleaned_df: DataFrame, port_stays: DataFrame) -> DataFrame:
    """Sessionize `clean_fixes` output into trips: continuous runs at sea in which the vessel got under way.

    `port_stays` holds the stops in port, with `start_time`, `end_time` and the port key (`anchor_ship`, `anchor_time`).
    Trips are numbered per vessel in time order. A trip's origin and destination are the ports of the fixes
    immediately before and after it, or null across a signal gap.
    """
    vessel_window = Window.partitionBy("ship").orderBy("start_time")
    lag_cols = {
        f"prev_{c}": lag(c).over(vessel_window)
        for c in ("end_time", "last_lat", "last_lon", "port")
    }
    lead_cols = {
        f"next_{c}": lead(c).over(vessel_window) for c in ("start_time", "port")
    }
    prev_is_contiguous = coalesce(
        seconds_between("prev_end_time", "start_time") <= MAX_SIGNAL_GAP, lit(False)
    )
    continues_trip = prev_is_contiguous & isnull("prev_port")
    overnight_metres = great_circle_metres(
        "prev_last_lat", "prev_last_lon", "first_lat", "first_lon"
    )
    next_is_contiguous = (
        seconds_between("end_time", "next_start_time") <= MAX_SIGNAL_GAP
    )
    runs = (
        _build_daily_periods(cleaned_df, port_stays)
        .withColumns(lag_cols | lead_cols)
        .filter("port IS NULL")
        .withColumn(
            "run",
            count_if(~continues_trip).over(
                vessel_window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
        )
        .groupBy("ship", "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("fixes").alias("fixes"),
            F.sum(
                col("metres") + when(continues_trip, overnight_metres).otherwise(0)
            ).alias("metres"),
            F.max("v_max").alias("v_max"),
            F.max(when(prev_is_contiguous, col("prev_port"))).alias("origin"),
            F.max(when(next_is_contiguous, col("next_port"))).alias("destination"),
        )
    )
    port_exprs = [
        f"{port_col}.{field} AS {prefix}_{field}"
        for prefix, port_col in (("from", "origin"), ("to", "destination"))
        for field in ("anchor_ship", "anchor_time")
    ]
    trips = runs.filter(f"v_max >= {UNDER_WAY_SPEED_RANGE[0]}").withColumn(
        "trip", row_number().over(vessel_window).cast("bigint")
    )
    return trips.selectExpr(
        "ship", "trip", "start_time", "end_time", "fixes", "metres", *port_exprs
    )


def _build_daily_periods(cleaned_df: DataFrame, port_stays: DataFrame) -> DataFrame:
    """Aggregate fixes per vessel and day into stays (with their `port`) and periods at sea. Few can fit in a day."""
    daily_stays = port_stays.selectExpr(
        "ship",
        "start_time AS fix_time",
        "end_time AS stay_end",
        "anchor_ship",
        "anchor_time",
        "explode(sequence(date(start_time), date(end_time))) AS day",
    )
    day_window = Window.partitionBy("ship", "day").orderBy(
        "fix_time", asc_nulls_last("stay_end")
    )
    forward_fill_cols = {
        c: last(c, True).over(day_window.rowsBetween(*_CUMULATIVE_FRAME))
        for c in ("stay_end", "anchor_ship", "anchor_time")
    }
    leg_metres = great_circle_metres("prev_lat", "prev_lon", "lat", "lon")
    endpoint_exprs = [
        f"{agg_fn}({c}, fix_time) AS {prefix}_{c}"
        for prefix, agg_fn in (("first", "min_by"), ("last", "max_by"))
        for c in _AXES
    ]
    return (
        cleaned_df.selectExpr("ship", "fix_time", *_AXES, "v", "date(fix_time) AS day")
        .unionByName(daily_stays, allowMissingColumns=True)
        .withColumns(
            forward_fill_cols
            | {f"prev_{c}": lag(c).over(day_window) for c in ("fix_time", *_AXES)}
        )
        .filter("lat IS NOT NULL")
        .groupBy(
            "ship", "day", *forward_fill_cols, expr("fix_time <= stay_end AS in_port")
        )
        .agg(
            F.min("fix_time").alias("start_time"),
            F.max("fix_time").alias("end_time"),
            count("*").alias("fixes"),
            zeroifnull(
                F.sum(
                    when(
                        expr("stay_end IS NULL OR prev_fix_time > stay_end"), leg_metres
                    )
                )
            ).alias("metres"),
            F.max("v").alias("v_max"),
            *map(expr, endpoint_exprs),
        )
        .withColumn("port", expr("if(in_port, struct(anchor_ship, anchor_time), NULL)"))
    )
