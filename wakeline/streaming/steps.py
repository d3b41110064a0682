"""Incremental step features that handle late reports and corrections without reprocessing full tracks.

Steps are aggregated per vessel and day. Each batch recomputes only the affected days, from their date partitions
of the report log. A vessel's features combine its daily aggregates with the steps that cross day boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, to_date

from wakeline.functions.readings import READING_COLUMNS, finite_readings
from wakeline.operators.feed import latest_reports
from wakeline.operators.ordering import Order, with_previous
from wakeline.operators.skew import join_lookup
from wakeline.runtime import materialize
from wakeline.sources.table import Table
from wakeline.streaming.runner import RunningJob, start

_SHIP_DAY_KEYS = ["ship", "fix_date"]
_INTRADAY_ORDER = Order(tuple(_SHIP_DAY_KEYS), "fix_at", "hour(fix_at)")
_STEP_LENGTH_EXPR = (
    "sqrt((lon - prev_lon) * (lon - prev_lon) + (lat - prev_lat) * (lat - prev_lat))"
)


def track_step_features(
    reports: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain `step_features`: step length statistics and fractions of unchanged readings per vessel."""
    spark = reports.sparkSession
    report_log = Table(spark, f"{output}/report_log", partition_by="fix_date")
    daily_table = Table(spark, f"{output}/vessel_days", key=_SHIP_DAY_KEYS)
    features_table = Table(spark, f"{output}/step_features", key=["ship"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(
            latest_reports(batch).withColumn("fix_date", to_date("fix_at"))
        )
        fixes = batch
        if report_log.exists():
            history = report_log.read(partitions_of=batch)
            affected_reports = join_lookup(
                history,
                batch.select(_SHIP_DAY_KEYS).distinct(),
                _SHIP_DAY_KEYS,
                "semi",
                "report_id",
            )
            fixes = latest_reports(batch.unionByName(affected_reports))
        report_log.append(batch, batch_id)
        daily_stats = daily_table.upsert(_aggregate_daily_steps(fixes), batch_id).read()
        features_table.upsert(
            _compute_vessel_features(
                daily_stats.join(batch.select("ship").distinct(), "ship", "semi")
            ),
            batch_id,
        )

    return start(reports, features_table, output, interval, process_batch)


def _aggregate_daily_steps(fixes: DataFrame) -> DataFrame:
    steps = with_previous(
        fixes.withColumns(finite_readings()), _INTRADAY_ORDER, READING_COLUMNS
    )
    return steps.groupBy(_SHIP_DAY_KEYS).agg(
        count("*").alias("fixes"),
        *(
            expr(f"{agg_func}({_STEP_LENGTH_EXPR}) AS length_{agg_func}")
            for agg_func in ("count", "sum", "max")
        ),
        *(expr(f"count_if({c} = prev_{c}) AS same_{c}") for c in READING_COLUMNS),
        *(expr(f"min_by({c}, fix_at) AS {c}") for c in READING_COLUMNS),
        *(expr(f"max_by({c}, fix_at) AS last_{c}") for c in READING_COLUMNS),
    )


def _compute_vessel_features(daily_stats: DataFrame) -> DataFrame:
    # Each row holds the day's first readings, so adding the previous day's last as `prev_*` gives the overnight step.
    date_window = Window.partitionBy("ship").orderBy("fix_date")
    lagged = daily_stats.withColumns(
        {f"prev_{c}": lag(f"last_{c}").over(date_window) for c in READING_COLUMNS}
    )
    total_length_expr = (
        f"zeroifnull(sum(length_sum)) + zeroifnull(sum({_STEP_LENGTH_EXPR}))"
    )
    step_count_expr = f"sum(length_count) + count({_STEP_LENGTH_EXPR})"
    return lagged.groupBy("ship").agg(
        F.sum("fixes").alias("fixes"),
        expr(f"try_divide({total_length_expr}, {step_count_expr}) AS diff_dis_mean"),
        expr(f"max(greatest(length_max, {_STEP_LENGTH_EXPR})) AS diff_dis_max"),
        *(
            expr(
                f"(sum(same_{c}) + count_if({c} = prev_{c})) / sum(fixes) AS diff_{c}_zero_mean"
            )
            for c in ("lon", "lat", "v", "d")
        ),
    )
