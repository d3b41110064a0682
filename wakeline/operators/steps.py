"""Fix preprocessing and steps (deltas between consecutive lines of a track file)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, to_date

from wakeline.functions.clock import parse_time, seconds_between, time_parts
from wakeline.functions.geo import MERCATOR
from wakeline.functions.readings import READING_COLUMNS, finite_readings
from wakeline.functions.statistics import guarded_ratio
from wakeline.operators.ordering import (
    FILE_ORDER,
    Order,
    table_order,
    with_previous,
    with_previous_across_series,
)
from wakeline.runtime import materialize

MEASURES = (*READING_COLUMNS, "x", "y")
CHANGES = ("diff_lon", "diff_lat", "diff_v", "diff_d")
RATES = tuple(f"{delta_col}_time_seconds" for delta_col in ("diff_dis", *CHANGES))
LEAD_IN = "_lead_in"


def with_fix_time(fixes: DataFrame) -> DataFrame:
    """Add the `fix_time` column if it is missing."""
    return (
        fixes
        if "fix_time" in fixes.columns
        else fixes.withColumn("fix_time", parse_time())
    )


def with_measures(fixes: DataFrame) -> DataFrame:
    """Null out non-finite readings, add Mercator `x` and `y`, and add `fix_time` if it is missing."""
    return with_fix_time(fixes.withColumns({**finite_readings(), **MERCATOR.columns()}))


def with_time_parts(fixes: DataFrame) -> DataFrame:
    """Add the date, day of the month, hour, minute and second of `fix_time`."""
    return fixes.withColumns({"fix_date": to_date("fix_time"), **time_parts()})


def with_steps(
    fixes: DataFrame, order: Order = FILE_ORDER, time_col: str = "fix_time"
) -> DataFrame:
    """Add deltas from the vessel's previous line to the output of `with_measures`. A vessel's first fix gets nulls.

    Elapsed time is computed from `time_col`, which holds timestamps or intervals from a common origin.
    """
    return _compute_step_deltas(
        with_previous(fixes, order, (*MEASURES, time_col)), time_col
    )


def with_carried_steps(fixes: DataFrame, order: Order = FILE_ORDER) -> DataFrame:
    """Compute deltas across the whole table, ordered by ship and line, with the previous row's ship in `prev_ship`.

    A vessel's first fix is therefore compared with the previous vessel's last fix. This reproduces features
    built by differencing a table of concatenated files; prefer `with_steps` otherwise.
    Keys of `order` that precede the ship, such as the split, define partitions that steps never cross.
    """
    key_copies = {f"_from_{key}": col(key) for key in order.keys}
    lag_cols = [*MEASURES, "fix_time", *key_copies]
    lagged_df = with_previous_across_series(
        fixes.withColumns(key_copies), order, lag_cols
    )
    for partition_key in order.keys[:-1]:
        masked_lags = {
            f"prev_{c}": expr(
                f"if(prev__from_{partition_key} = {partition_key}, prev_{c}, NULL)"
            )
            for c in lag_cols
        }
        lagged_df = lagged_df.withColumns(masked_lags).drop(
            f"prev__from_{partition_key}"
        )
    return _compute_step_deltas(
        lagged_df.withColumnRenamed("prev__from_ship", "prev_ship").drop(*key_copies)
    )


def with_lead_ins(fixes: DataFrame, order: Order = FILE_ORDER) -> DataFrame:
    """Prepend a copy of the previous vessel's last fix to each track, flagged in the `LEAD_IN` column.

    For the original fixes, `with_steps` then produces the same steps as `with_carried_steps`, while only one row per
    vessel needs a global sort.
    """
    fixes = with_fix_time(fixes)
    lag_cols = (*READING_COLUMNS, "fix_time")
    lead_in_seq = expr(f"try_subtract(min({order.by}), 1) AS {order.by}")
    last_fixes = materialize(
        fixes.groupBy(*order.keys).agg(
            lead_in_seq, *(max_by(c, order.by).alias(c) for c in lag_cols)
        )
    )
    partition_keys = order.keys[:-1]
    lagged_df = with_previous(
        *table_order(last_fixes, *order.keys), (*partition_keys, *lag_cols)
    )
    for partition_key in partition_keys:
        lagged_df = lagged_df.filter(f"prev_{partition_key} = {partition_key}")
    lead_ins = lagged_df.selectExpr(
        *order.keys,
        order.by,
        *(f"prev_{c} AS {c}" for c in lag_cols),
        f"true AS {LEAD_IN}",
    )
    return fixes.withColumn(LEAD_IN, lit(False)).unionByName(
        materialize(lead_ins), allowMissingColumns=True
    )


def without_lead_ins(fixes: DataFrame) -> DataFrame:
    """Drop the rows and flag column added by `with_lead_ins`, if present."""
    return (
        fixes.filter(f"NOT {LEAD_IN}").drop(LEAD_IN)
        if LEAD_IN in fixes.columns
        else fixes
    )


def has_steps(fixes: DataFrame) -> bool:
    """Return whether the fixes already have the columns added by `with_steps`."""
    return set(RATES) <= set(fixes.columns)


def _compute_step_deltas(lagged_df: DataFrame, time_col: str = "fix_time") -> DataFrame:
    # Heading deltas do not wrap around: 350 to 10 is -340. Rates take the sign of the elapsed time.
    deltas_df = lagged_df.selectExpr(
        "*", *(f"{measure} - prev_{measure} AS diff_{measure}" for measure in MEASURES)
    )
    steps_df = deltas_df.withColumns(
        {
            "time_seconds": seconds_between(f"prev_{time_col}", time_col),
            "diff_dis": expr("sqrt(diff_lon * diff_lon + diff_lat * diff_lat)"),
            "dis": expr("sqrt(diff_x * diff_x + diff_y * diff_y)"),
            "diff_lon_per_lat": guarded_ratio("diff_lon", "diff_lat"),
        }
    )
    rate_to_delta = {
        **dict(zip(RATES, ("diff_dis", *CHANGES))),
        "x_sec": "diff_x",
        "y_sec": "diff_y",
    }
    return steps_df.selectExpr(
        "*",
        *(
            f"try_divide(abs({delta}), time_seconds) AS {rate}"
            for rate, delta in rate_to_delta.items()
        ),
    )
