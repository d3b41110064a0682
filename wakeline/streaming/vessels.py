"""Streaming per-vessel state: latest position, statistics, reporting sessions and predicted gear."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, struct, to_date

from wakeline.functions.clock import epoch_micros, epoch_seconds, period_start
from wakeline.functions.readings import (
    READING_COLUMNS,
    finite_readings,
    is_valid_position,
)
from wakeline.learning.ensemble import Ensemble
from wakeline.operators.features import build_features
from wakeline.operators.feed import (
    filter_fixes_by_vessel,
    latest_reports,
    deduplicate_reports,
)
from wakeline.operators.moments import merge_moments, moment_statistics, partial_moments
from wakeline.operators.movement import MAX_GAP
from wakeline.operators.ordering import Order
from wakeline.runtime import materialize
from wakeline.sources.table import Table
from wakeline.streaming.runner import (
    RunningJob,
    deduplicate_across_batches,
    first_deliveries,
    ship_bucket,
    start,
    union_with_existing,
)

# Live tracks derive sequence numbers from event time in microseconds and are split into blocks of about a day.
_LIVE_ORDER = Order(("ship",), "seq", "shiftright(seq, 36)")


def track_latest_positions(
    reports: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain `latest_positions`: each vessel's latest report with a valid position, excluding future-dated ones."""
    recency = struct("fix_at", "received_at", "report_id", *READING_COLUMNS)
    latest = (
        reports.filter(is_valid_position() & expr("fix_at <= received_at"))
        .groupBy("ship")
        .agg(F.max(recency).alias("latest"))
        .select(
            "ship",
            *(
                f"latest.{column}"
                for column in ("report_id", *READING_COLUMNS, "fix_at", "received_at")
            ),
        )
    )
    return start(
        latest,
        Table(reports.sparkSession, f"{output}/latest_positions", ["ship"]),
        output,
        interval,
    )


def track_moments(
    reports: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain `vessel_moments`: min, max, mean, dispersion and skewness of each reading over deduplicated reports."""
    moments_table = Table(
        reports.sparkSession, f"{output}/vessel_moments", key=["ship"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_reports = first_deliveries(batch, output, batch_id).withColumns(
            finite_readings()
        )
        batch_moments = new_reports.groupBy("ship").agg(
            count("*").alias("reports"), *map(partial_moments, READING_COLUMNS)
        )
        merged = union_with_existing(batch_moments, moments_table).groupBy("ship")
        merged = merged.agg(
            F.sum("reports").alias("reports"), *map(merge_moments, READING_COLUMNS)
        )
        moments_table.upsert(
            merged.select(
                "*",
                *(column for c in READING_COLUMNS for column in moment_statistics(c)),
            ),
            batch_id,
        )

    return start(
        reports,
        moments_table,
        output,
        interval,
        process_batch,
        bookkeeping=READING_COLUMNS,
    )


def track_sessions(
    reports: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain `sessions`: each vessel's reporting sessions, split at gaps longer than `MAX_GAP`.

    Spark's session windows are finalized once the watermark passes, but here an arbitrarily late report may extend
    a session or merge two. New timestamps are therefore merged with each vessel's stored sessions.
    """
    seen_table = Table(
        reports.sparkSession, f"{output}/seen_times", partition_by="fix_date"
    )
    sessions_table = Table(
        reports.sparkSession, f"{output}/sessions", key=["ship"], partition_by="bucket"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        event_times = batch.select(
            "ship",
            period_start("fix_at", 1).alias("at"),
            to_date("fix_at").alias("fix_date"),
        )
        # Timestamps in one MAX_GAP period always share a session, so pre-aggregate to one row per vessel and period.
        new_intervals = (
            deduplicate_across_batches(
                event_times.dropna(), ["ship", "at"], seen_table, batch_id
            )
            .groupBy("ship", floor(epoch_seconds("at") / MAX_GAP).alias("period"))
            .agg(
                F.min("at").alias("start_at"),
                F.max("at").alias("end_at"),
                count("*").alias("fixes"),
            )
            .withColumn("bucket", ship_bucket())
        )
        merged_sessions = _merge_intervals(
            union_with_existing(new_intervals.drop("period"), sessions_table)
        )
        sessions_table.upsert(
            merged_sessions.withColumn("bucket", ship_bucket()), batch_id
        )

    return start(
        reports, sessions_table, output, interval, process_batch, bookkeeping=["bucket"]
    )


def track_gear(
    reports: DataFrame, models: str, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain `predictions` by scoring vessels with the saved `models`.

    The models are copied to the output directory on the first run, so a restarted stream scores with the same ones.
    Exact quartiles require full tracks, so reports are stored in `report_log` and each affected vessel's history is
    read back from its bucket.
    """
    spark = reports.sparkSession
    pinned_models = Table(spark, f"{output}/models")
    if not pinned_models.exists():
        pinned_models.replace(Table(spark, models).read())
    ensemble = Ensemble.load(spark, pinned_models.path)
    if ensemble.carry:
        raise ValueError(
            "Models of steps down a whole table cannot score vessels one at a time."
        )
    report_log = Table(spark, f"{output}/report_log", partition_by="bucket")
    predictions_table = Table(spark, f"{output}/predictions", key=["ship"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bucketed_reports = materialize(
            latest_reports(batch).withColumn("bucket", ship_bucket())
        )
        history = report_log.append(
            bucketed_reports.hint("rebalance", "bucket"), batch_id
        ).read(partitions_of=bucketed_reports)
        tracks = build_live_tracks(
            filter_fixes_by_vessel(history, bucketed_reports, "report_id")
        )
        vessel_features = build_features(
            tracks, ("fixes", *ensemble.features), _LIVE_ORDER
        )
        predictions_table.upsert(ensemble.predict(vessel_features), batch_id)

    return start(reports, predictions_table, output, interval, process_batch)


def build_live_tracks(reports: DataFrame) -> DataFrame:
    """Build tracks from the latest report per vessel and timestamp, sequenced newest first like most track files."""
    fixes = deduplicate_reports(reports)
    return fixes.select(
        "ship",
        (-epoch_micros("fix_at")).alias("seq"),
        *READING_COLUMNS,
        col("fix_at").alias("fix_time"),
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    time_window = Window.partitionBy("ship").orderBy("start_at", "end_at")
    prev_max_end = F.max("end_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens",
            col("start_at") > prev_max_end + expr(f"INTERVAL {MAX_GAP} SECONDS"),
        )
        .withColumn(
            "session",
            count_if("opens").over(
                time_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("ship", "session")
        .agg(
            F.min("start_at").alias("start_at"),
            F.max("end_at").alias("end_at"),
            F.sum("fixes").alias("fixes"),
        )
        .drop("session")
    )
