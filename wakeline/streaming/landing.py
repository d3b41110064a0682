"""Streaming ingestion of live reports and delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    current_date,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from wakeline.functions.clock import epoch_seconds
from wakeline.functions.readings import finite_or_null, is_valid_position
from wakeline.runtime import materialize
from wakeline.sources.table import Table
from wakeline.sources.track_files import (
    parse_valid_fixes,
    get_rejected_lines,
    split_lines,
)
from wakeline.streaming.runner import RunningJob, start, union_with_existing


def ingest_reports(
    reports: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Deduplicate reports and append valid ones to `reports` and the rest to `rejected_reports`.

    Both tables are partitioned by `received_date`. A redelivered report keeps its original `received_at`, so checking
    that one partition detects the duplicate however late it arrives. The stream itself is stateless.
    """
    spark = reports.sparkSession
    reports_table = Table(spark, f"{output}/reports", partition_by="received_date")
    rejected_table = Table(
        spark, f"{output}/rejected_reports", partition_by="received_date"
    )
    reason = when(isnull("fix_at"), "no_time").when(
        ~is_valid_position(), "bad_position"
    )
    delay = epoch_seconds("received_at") - epoch_seconds("fix_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(
            batch_df.distinct().withColumns(
                {"received_date": to_date("received_at"), "reason": reason}
            )
        )
        valid_df = batch_df.filter("reason IS NULL").drop("reason")
        valid_df = valid_df.withColumns(
            {"v": finite_or_null("v"), "d": finite_or_null("d"), "delay_seconds": delay}
        )
        rejected_table.append(
            filter_new_reports(rejected_table, batch_df.filter("reason IS NOT NULL")),
            batch_id,
        )
        reports_table.append(filter_new_reports(reports_table, valid_df), batch_id)

    return start(reports, reports_table, output, interval, process_batch)


def summarize_files(
    files: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain `vessel_summaries` with the delivery count and a summary of the latest delivery per folder and vessel.

    Malformed lines are appended to the `rejected_lines` table.
    """
    spark = files.sparkSession
    key_cols = ["folder", "ship"]
    summaries_table = Table(spark, f"{output}/vessel_summaries", key=key_cols)
    rejected_table = Table(
        spark, f"{output}/rejected_lines", partition_by="rejected_on"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = split_lines(batch_df)
        rejected_table.append(
            get_rejected_lines(lines).withColumn("rejected_on", current_date()),
            batch_id,
        )
        deliveries = (
            parse_valid_fixes(lines)
            .groupBy(*key_cols, "delivered_at", "path")
            .agg(
                count("*").alias("fixes"),
                min_by("type", "seq").alias("type"),
                *(
                    expr(f"{agg}({axis}) AS {axis}_{agg}")
                    for axis in ("lat", "lon")
                    for agg in ("min", "max")
                ),
                avg("v").alias("v_mean"),
            )
        )
        summary = struct(*deliveries.drop(*key_cols).columns)
        deliveries = union_with_existing(
            deliveries.withColumn("deliveries", lit(1).cast("long")), summaries_table
        )
        latest_df = deliveries.groupBy(key_cols).agg(
            F.sum("deliveries").alias("deliveries"), F.max(summary).alias("latest")
        )
        summaries_table.upsert(
            latest_df.select(*key_cols, "deliveries", "latest.*"), batch_id
        )

    return start(files, summaries_table, output, interval, process_batch)


def filter_new_reports(table: Table, reports: DataFrame) -> DataFrame:
    """Return the reports whose `report_id` is not yet in the date-partitioned `table`."""
    if not table.exists():
        return reports
    return reports.join(table.read(partitions_of=reports), "report_id", "anti")
