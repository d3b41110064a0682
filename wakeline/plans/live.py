"""Queries that run a streaming job over all available input in a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.classification import train_models
from wakeline.operators.labels import training_labels
from wakeline.runtime import scratch_folder
from wakeline.sources.inputs import stream_input, train_fixes
from wakeline.streaming import landing, steps, traffic, vessels


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid live reports exactly once and return them with their delay."""
    return (
        landing.ingest_reports(*_job_arguments(spark, data_dir))
        .result()
        .drop("received_date")
    )


def stream_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest delivered file for each vessel."""
    return (
        landing.summarize_files(*_job_arguments(spark, data_dir, "track_files"))
        .result()
        .drop("delivered_at")
    )


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's last known position."""
    return vessels.track_latest_positions(*_job_arguments(spark, data_dir)).result()


def stream_vessel_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's running statistics for position, speed and heading."""
    return vessels.track_moments(*_job_arguments(spark, data_dir)).result()


def stream_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's step features, updated for late-arriving reports and corrections."""
    return steps.track_step_features(*_job_arguments(spark, data_dir)).result()


def stream_track_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's sessions of continuous reporting."""
    return vessels.track_sessions(*_job_arguments(spark, data_dir)).result()


def stream_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report count, vessel count and mean speed per cell and hour."""
    return traffic.count_cell_traffic(*_job_arguments(spark, data_dir)).result()


def stream_class_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting vessels and vessels under way per class, over six-hour sliding windows."""
    reports, output_dir = _job_arguments(spark, data_dir)
    return traffic.watch_class_activity(
        reports, training_labels(train_fixes(spark, data_dir)), output_dir
    ).result()


def stream_classify_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models, then return the current gear prediction for each vessel in the feed."""
    reports, output_dir = _job_arguments(spark, data_dir)
    return vessels.track_gear(
        reports, train_models(train_fixes(spark, data_dir), output_dir), output_dir
    ).result()


def _job_arguments(
    spark: SparkSession, data_dir: str, table: str = "fix_feed"
) -> tuple[DataFrame, str]:
    return stream_input(spark, data_dir, table), scratch_folder(spark, "stream")
