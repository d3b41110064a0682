"""Queries for track ingestion, data quality checks and maintenance."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import tracks
from wakeline.operators import quality
from wakeline.runtime import scratch_folder
from wakeline.sources.inputs import all_fixes, read_input, train_fixes
from wakeline.sources.track_files import split_lines


def ingest_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV files into one typed fix table in line order, excluding malformed lines."""
    lines = split_lines(read_input(spark, data_dir, "track_files"))
    return tracks.ingest_lines(lines, scratch_folder(spark, "ingest")).drop(
        "delivered_at"
    )


def audit_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's lines by outcome, and flag misnamed and duplicate files."""
    return quality.audit_files(read_input(spark, data_dir, "track_files"))


def fix_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vessel's invalid values, duplicate lines, conflicting labels and timestamp order reversals."""
    return quality.quality_report(all_fixes(spark, data_dir))


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled tracks in time order, with invalid and duplicate fixes removed."""
    return tracks.clean(train_fixes(spark, data_dir), scratch_folder(spark, "clean"))


def merge_feed_into_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert live reports into the stored tracks and return the result."""
    feed = read_input(spark, data_dir, "fix_feed")
    return tracks.merge_feed(
        train_fixes(spark, data_dir), feed, scratch_folder(spark, "merge")
    )


def refresh_vessel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute model features for vessels in the live feed and return the full stored feature table."""
    feed = read_input(spark, data_dir, "fix_feed")
    return tracks.refresh_features(
        train_fixes(spark, data_dir), feed, scratch_folder(spark, "refresh")
    )
