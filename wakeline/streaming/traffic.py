"""Streaming traffic aggregates by grid cell, vessel class and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    to_date,
    when,
)

from wakeline.functions.clock import HOUR, period_start
from wakeline.functions.geo import CELL_COLUMNS, cell_columns
from wakeline.functions.readings import (
    UNDER_WAY_SPEED_RANGE,
    plausible_speed,
    is_valid_position,
)
from wakeline.runtime import materialize
from wakeline.sources.table import Table
from wakeline.streaming.landing import filter_new_reports
from wakeline.streaming.runner import RunningJob, first_deliveries, start

# Reports whose event time differs from their receipt time by more than this are not counted as live traffic.
CLOCK_TOLERANCE_HOURS = 6
WINDOW_HOURS = 6


def count_cell_traffic(
    reports: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain `cell_traffic`: report count, exact distinct vessel count and mean speed per hour and cell.

    Each report is written exactly once to `counted_reports` or `rejected_reports`, regardless of file arrival order.
    The query holds no per-hour streaming state: each batch recomputes the affected hours from their date partitions.
    """
    spark = reports.sparkSession
    key_columns = ["hour_start", *CELL_COLUMNS]
    counted_table = Table(spark, f"{output}/counted_reports", partition_by="fix_date")
    rejected_table = Table(
        spark, f"{output}/rejected_reports", partition_by="received_date"
    )
    traffic_table = Table(
        spark, f"{output}/cell_traffic", key_columns, partition_by="fix_date"
    )
    tolerance = f"INTERVAL {CLOCK_TOLERANCE_HOURS} HOURS"
    rejection_reason = (
        when(isnull("fix_at"), "no_time")
        .when(expr(f"fix_at < received_at - {tolerance}"), "too_late")
        .when(expr(f"fix_at > received_at + {tolerance}"), "too_early")
        .when(~is_valid_position(), "bad_position")
    )
    grouping_columns = {
        "fix_date": to_date("fix_at"),
        "hour_start": period_start("fix_at", HOUR),
        **cell_columns(),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(
            batch.distinct().withColumns(
                {"received_date": to_date("received_at"), "reason": rejection_reason}
            )
        )
        rejected_table.append(
            filter_new_reports(rejected_table, batch.filter("reason IS NOT NULL")),
            batch_id,
        )
        valid_reports = batch.filter("reason IS NULL").withColumns(grouping_columns)
        valid_reports = valid_reports.select(
            "report_id", "ship", *grouping_columns, plausible_speed().alias("v")
        )
        history = counted_table.append(
            filter_new_reports(counted_table, valid_reports), batch_id
        ).read(partitions_of=valid_reports)
        # Small enough to broadcast: at most one row per calendar hour.
        affected_reports = history.join(
            broadcast(valid_reports.select("hour_start").distinct()),
            "hour_start",
            "semi",
        )
        counts = affected_reports.groupBy(*key_columns, "fix_date").agg(
            count("*").alias("reports"),
            count_distinct("ship").alias("vessels"),
            avg("v").alias("v_mean"),
        )
        traffic_table.upsert(counts, batch_id)

    return start(
        reports,
        traffic_table,
        output,
        interval,
        process_batch,
        bookkeeping=["fix_date"],
    )


def watch_class_activity(
    reports: DataFrame, labels: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain `class_activity`: counts of reports, vessels and vessels under way per class, in windows sliding hourly.

    `labels` maps vessels to their `type`; unlabeled vessels are 'unknown'. Late reports are always counted. Each
    batch is pre-aggregated into `vessel_hours`, from which the affected windows are recomputed.
    """
    spark = reports.sparkSession
    hourly_table = Table(spark, f"{output}/vessel_hours", partition_by="fix_date")
    activity_table = Table(
        spark, f"{output}/class_activity", key=["window_start", "type"]
    )
    vessel_types = materialize(labels.select("ship", "type"))
    max_offset = f"INTERVAL {WINDOW_HOURS - 1} HOURS"
    window_start = expr(
        f"explode(sequence(hour - {max_offset}, hour, INTERVAL 1 HOUR))"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        vessel_hours = (
            first_deliveries(batch.filter("fix_at IS NOT NULL"), output, batch_id)
            .groupBy(period_start("fix_at", HOUR).alias("hour"), "ship")
            .agg(
                count("*").alias("reports"),
                (count_if(col("v").between(*UNDER_WAY_SPEED_RANGE)) > 0).alias(
                    "under_way"
                ),
            )
            .withColumn("fix_date", to_date("hour"))
        )
        labeled_hours = materialize(
            vessel_hours.join(vessel_types, "ship", "left").fillna({"type": "unknown"})
        )
        partition_dates = expr(
            f"explode(sequence(date(hour - {max_offset}), date(hour + {max_offset}))) AS fix_date"
        )
        hourly_stats = hourly_table.append(labeled_hours, batch_id).read(
            partitions_of=labeled_hours.select(partition_dates)
        )
        # Small enough to broadcast: at most one row per calendar hour.
        affected_windows = broadcast(
            labeled_hours.select(window_start.alias("window_start")).distinct()
        )
        per_vessel = (
            hourly_stats.withColumn("window_start", window_start)
            .join(affected_windows, "window_start", "semi")
            .groupBy("window_start", "type", "ship")
            .agg(
                F.sum("reports").alias("reports"),
                bool_or("under_way").alias("under_way"),
            )
        )
        activity = per_vessel.groupBy("window_start", "type").agg(
            F.sum("reports").alias("reports"),
            count("*").alias("vessels"),
            count_if("under_way").alias("under_way"),
        )
        activity_table.upsert(activity, batch_id)

    return start(reports, activity_table, output, interval, process_batch)
