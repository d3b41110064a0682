"""Vessel movement metrics computed from `clean_fixes` output. Windows over fixes span at most one vessel-day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    unix_date,
    when,
)

from wakeline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from wakeline.functions.geo import NAUTICAL_MILE, great_circle_metres, turn_angle
from wakeline.functions.readings import (
    READING_COLUMNS,
    STATIONARY_SPEED_THRESHOLD,
    MAX_SPEED,
)
from wakeline.operators.ordering import BLOCK, TIME_ORDER, vessel_keys, with_previous
from wakeline.operators.skew import repartition_by_row_count

# A longer gap between consecutive fixes is treated as signal loss.
MAX_GAP = HOUR
MIN_STOP = 30 * MINUTE
RESAMPLE_INTERVAL = 10 * MINUTE
# A turn of at least this many degrees is a reversal.
REVERSAL_DEGREES = 150

_AXES = ("lat", "lon")
_LEG_START_COLUMNS = ("fix_time", "seq", *READING_COLUMNS)


def with_legs(fixes: DataFrame) -> DataFrame:
    """Add the vessel's previous fix as `prev_*`, plus the elapsed `seconds` and great-circle distance in `metres`."""
    return _measure_legs(with_previous(fixes, TIME_ORDER, _LEG_START_COLUMNS))


def with_continuous_legs(fixes: DataFrame) -> DataFrame:
    """Add the `with_legs` columns and an `unbroken` flag, true if the previous fix is within `MAX_GAP`.

    This needs one fewer pass than `with_legs`, but the leg columns are valid only where `unbroken` is true.
    """
    day_window = Window.partitionBy(*vessel_keys(fixes), BLOCK).orderBy("fix_time")
    lagged = _with_previous_day_overlap(fixes).withColumns(
        {f"prev_{c}": lag(c).over(day_window) for c in _LEG_START_COLUMNS}
    )
    return _measure_legs(_drop_day_overlap(lagged)).withColumn(
        "unbroken", expr(f"coalesce(seconds <= {MAX_GAP}, false)")
    )


def turn_statistics(fixes: DataFrame) -> DataFrame:
    """Compute each vessel's turn count, mean turn angle, reversals and heading concentration (mean resultant length)."""
    turns = with_previous(fixes, TIME_ORDER, ["d"]).withColumn(
        "turn", turn_angle("prev_d", "d")
    )
    return turns.groupBy("ship").agg(
        count("turn").alias("turns"),
        avg("turn").alias("turn_mean"),
        expr(f"count_if(turn >= {REVERSAL_DEGREES}) AS reversals"),
        expr(
            "if(count(d) = 0, NULL, least(1, hypot(avg(sin(radians(d))), avg(cos(radians(d)))))) AS heading_focus"
        ),
    )


def detect_position_jumps(fixes: DataFrame, max_knots: float = MAX_SPEED) -> DataFrame:
    """Return the fixes whose implied speed from the previous fix exceeds `max_knots`."""
    legs = with_legs(fixes).withColumn(
        "knots", expr(f"metres / seconds * {HOUR} / {NAUTICAL_MILE}")
    )
    return legs.filter(f"knots > {max_knots}").select(
        "ship", "fix_time", "seq", "prev_seq", "seconds", "metres", "knots"
    )


def daily_summaries(fixes: DataFrame) -> DataFrame:
    """Compute fix count, speed, bounding box and distance per vessel-day, summing the continuous legs ending that day."""
    vessel_days = with_continuous_legs(fixes).groupBy("ship", BLOCK)
    return vessel_days.agg(
        count("*").alias("fixes"),
        avg("v").alias("v_mean"),
        F.max("v").alias("v_max"),
        *(
            expr(f"{agg_fn}({axis}) AS {axis}_{agg_fn}")
            for axis in _AXES
            for agg_fn in ("min", "max")
        ),
        expr("sum(if(unbroken, metres, 0)) AS metres"),
    ).withColumnRenamed(BLOCK, "fix_date")


def trailing_speed(fixes: DataFrame, row_count: int | None = None) -> DataFrame:
    """Compute each vessel's rolling one-hour count, mean, maximum and standard deviation of speed at every fix.

    Spark recomputes a sliding frame for every row, which is quadratic for a vessel that reports every second.
    Instead, split the trailing hour into a prefix of the current clock hour and a suffix of the previous one. Each
    fix is replicated into the next hourly bucket, and two running aggregates are combined at the same offset.
    `row_count` determines the number of partitions and may be an estimate. If omitted, `fixes` is counted.
    """
    daily_blocks = _with_previous_day_overlap(fixes.select("ship", "fix_time", "v"))
    replicated = (
        repartition_by_row_count(
            daily_blocks,
            2 * (fixes.count() if row_count is None else row_count),
            "ship",
            BLOCK,
        )
        .withColumn(
            "second", epoch_seconds("fix_time") - unix_date(BLOCK).cast("long") * DAY
        )
        .selectExpr("*", "explode(array(false, true)) AS own")
        .withColumn("hour", expr(f"floor(second / {HOUR}) + if(own, 0, 1)"))
        .filter("hour BETWEEN 0 AND 23")
    )
    hour_window = Window.partitionBy("ship", BLOCK, "hour")
    second_of_hour = expr(f"pmod(second, {HOUR})")
    for part, speed_expr, window in (
        ("start", "if(own, v, NULL)", hour_window.orderBy(second_of_hour)),
        ("rest", "if(own, NULL, v)", hour_window.orderBy(second_of_hour.desc())),
    ):
        agg_fns = ("count", "avg", "var_pop", "min", "max")
        replicated = replicated.withColumns(
            {
                f"{part}_{agg_fn}": expr(f"{agg_fn}({speed_expr})").over(window)
                for agg_fn in agg_fns
            }
        )
    combined_stats = replicated.filter("own").selectExpr(
        "ship",
        "fix_time",
        "start_count + rest_count AS n",
        "zeroifnull(start_count * start_avg) + zeroifnull(rest_count * rest_avg) AS total",
        "zeroifnull(start_count * start_var_pop) + zeroifnull(rest_count * rest_var_pop) AS within",
        "zeroifnull(pow(start_avg - rest_avg, 2)) * start_count * rest_count AS apart",
        "least(start_min, rest_min) AS v_min",
        "greatest(start_max, rest_max) AS v_max",
    )
    stddev_expr = "CASE WHEN n < 2 THEN NULL WHEN v_min = v_max THEN 0 ELSE sqrt((within + apart / n) / (n - 1)) END"
    return combined_stats.selectExpr(
        "ship",
        "fix_time",
        "n",
        "try_divide(total, n) AS v_mean",
        "v_max",
        f"{stddev_expr} AS v_std",
    )


def segment_tracks(fixes: DataFrame) -> DataFrame:
    """Split each track into numbered segments at gaps longer than `MAX_GAP`, and report the gap before each segment."""
    endpoints = {
        f"{end}_{axis}": (agg_fn, axis)
        for end, agg_fn in (("first", "min_by"), ("last", "max_by"))
        for axis in _AXES
    }
    daily_runs = _aggregate_daily_runs(
        with_continuous_legs(fixes).withColumn("opens", ~col("unbroken")),
        expr("sum(if(opens, 0, metres)) AS metres"),
        *(
            expr(f"{agg_fn}({axis}, fix_time) AS {name}")
            for name, (agg_fn, axis) in endpoints.items()
        ),
    )
    segments = _merge_daily_runs(
        daily_runs,
        F.sum("metres").alias("metres"),
        *(
            expr(f"{agg_fn}({name}, start_time) AS {name}")
            for name, (agg_fn, _) in endpoints.items()
        ),
    )
    segment_window = Window.partitionBy("ship").orderBy("run")
    previous_end = {
        f"prev_{c}": lag(c).over(segment_window)
        for c in ("end_time", "last_lat", "last_lon")
    }
    return segments.withColumns(previous_end).select(
        "ship",
        col("run").alias("segment"),
        "start_time",
        "end_time",
        "fixes",
        "metres",
        seconds_between("prev_end_time", "start_time").alias("gap_seconds"),
        great_circle_metres(
            "prev_last_lat", "prev_last_lon", "first_lat", "first_lon"
        ).alias("gap_metres"),
    )


def detect_stops(fixes: DataFrame, min_seconds: int = MIN_STOP) -> DataFrame:
    """Return continuous runs of stationary fixes lasting at least `min_seconds`, each with its first position."""
    stationary_fixes = (
        with_continuous_legs(fixes)
        .filter(f"v < {STATIONARY_SPEED_THRESHOLD}")
        .withColumn(
            "opens",
            expr(
                f"NOT coalesce(unbroken AND prev_v < {STATIONARY_SPEED_THRESHOLD}, false)"
            ),
        )
    )
    duration = seconds_between("start_time", "end_time")
    daily_runs = _aggregate_daily_runs(
        stationary_fixes,
        *(expr(f"min_by({axis}, fix_time) AS {axis}") for axis in _AXES),
    )
    # Keep a short run only if it may be part of a run that crosses midnight.
    candidate_runs = daily_runs.filter(
        (duration >= min_seconds)
        | expr("run_of_day = 0")
        | _near_end_of_day("end_time")
    )
    runs = _merge_daily_runs(
        candidate_runs,
        *(expr(f"min_by({axis}, start_time) AS {axis}") for axis in _AXES),
    )
    return (
        runs.withColumn("seconds", duration)
        .filter(f"seconds >= {min_seconds}")
        .select("ship", "start_time", "end_time", "seconds", "fixes", "lat", "lon")
    )


def resample(fixes: DataFrame, interval: int = RESAMPLE_INTERVAL) -> DataFrame:
    """Resample positions at multiples of `interval` seconds, interpolating linearly along continuous legs."""
    legs = (
        with_continuous_legs(fixes)
        .withColumn("second", epoch_seconds("fix_time"))
        .selectExpr(
            "*",
            f"floor((second - if(unbroken, seconds, 1)) / {interval}) + 1 AS first_tick",
            f"floor(second / {interval}) AS last_tick",
        )
        .filter("first_tick <= last_tick")
    )
    samples = legs.withColumn(
        "at",
        expr(
            f"explode(sequence(first_tick * {interval}, last_tick * {interval}, {interval}))"
        ),
    )
    leg_fraction = "(at - second + seconds) / seconds"
    return samples.select(
        "ship",
        from_epoch_seconds("at").alias("tick"),
        *(
            expr(
                f"if(at = second, {c}, prev_{c} + ({c} - prev_{c}) * ({leg_fraction})) AS {c}"
            )
            for c in _AXES
        ),
        expr("at = second AS observed"),
    )


def _measure_legs(lagged: DataFrame) -> DataFrame:
    return lagged.withColumns(
        {
            "seconds": seconds_between("prev_fix_time", "fix_time"),
            "metres": great_circle_metres("prev_lat", "prev_lon", "lat", "lon"),
        }
    )


def _near_end_of_day(timestamp_col: str) -> Column:
    return expr(
        f"to_date({timestamp_col} + INTERVAL {MAX_GAP} SECONDS) > to_date({timestamp_col})"
    )


def _with_previous_day_overlap(fixes: DataFrame) -> DataFrame:
    """Assign each fix to its day's block, replicating those within `MAX_GAP` before midnight into the next day's."""
    day = expr(TIME_ORDER.block)
    days = when(_near_end_of_day("fix_time"), array(day, day + 1)).otherwise(array(day))
    return fixes.withColumn(BLOCK, explode(days))


def _drop_day_overlap(df: DataFrame) -> DataFrame:
    return df.filter(f"{BLOCK} <= {TIME_ORDER.block}")


def _aggregate_daily_runs(fixes: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate runs per vessel-day, starting a new run where `opens` is true. Run 0 continues from an earlier day."""
    cumulative_window = TIME_ORDER.within_block().rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        fixes.withColumn("run_of_day", count_if("opens").over(cumulative_window))
        .groupBy("ship", BLOCK, "run_of_day")
        .agg(
            F.min("fix_time").alias("start_time"),
            F.max("fix_time").alias("end_time"),
            count("*").alias("fixes"),
            *aggregates,
        )
    )


def _merge_daily_runs(daily_runs: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge daily runs across midnight into numbered runs. The date range bounds the number of rows per vessel."""
    cumulative_window = (
        Window.partitionBy("ship")
        .orderBy("start_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_runs.withColumn(
            "run", expr("count_if(run_of_day > 0)").over(cumulative_window)
        )
        .groupBy("ship", "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("fixes").alias("fixes"),
            *aggregates,
        )
    )
