"""Single-vessel and multi-vessel movement queries over the cleaned tracks."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.tracks import write_trips, summarize_days
from wakeline.operators import movement, proximity
from wakeline.operators.density import cluster_stops
from wakeline.operators.labels import training_labels
from wakeline.operators.quality import clean_fixes
from wakeline.operators.speeds import hourly_activity
from wakeline.runtime import scratch_folder
from wakeline.sources.inputs import train_fixes


def vessel_turn_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turn statistics per vessel, treating heading as a circular quantity."""
    return movement.turn_statistics(_load_clean_fixes(spark, data_dir))


def vessel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fix count, speed, spatial extent and distance sailed per vessel and day."""
    return summarize_days(train_fixes(spark, data_dir), scratch_folder(spark, "daily"))


def rolling_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each fix's speed over a trailing one-hour window to distinguish steady towing from stop-and-go work."""
    return movement.trailing_speed(
        _load_clean_fixes(spark, data_dir), train_fixes(spark, data_dir).count()
    )


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each track into segments at reporting gaps longer than one hour."""
    return movement.segment_tracks(_load_clean_fixes(spark, data_dir))


def track_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops where a vessel was stationary for at least 30 minutes."""
    return movement.detect_stops(_load_clean_fixes(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible jumps, which indicate faulty positions or ids shared by several vessels."""
    return movement.detect_position_jumps(_load_clean_fixes(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks onto a common ten-minute time grid."""
    return movement.resample(_load_clean_fixes(spark, data_dir))


def class_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed and stationary activity by class and hour of day."""
    fixes = train_fixes(spark, data_dir)
    return hourly_activity(fixes, training_labels(fixes))


def vessel_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vessels that were repeatedly under way close together, such as pair trawlers."""
    return proximity.find_encounters(_load_clean_fixes(spark, data_dir))


def vessel_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vessels into fleets linked directly or transitively by encounters."""
    return proximity.assign_fleets(
        train_fixes(spark, data_dir), vessel_encounters(spark, data_dir)
    )


def anchorages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop to its harbour or anchorage cluster."""
    return cluster_stops(track_stops(spark, data_dir))


def fishing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's port-to-port trips with origin, destination, times and distance sailed."""
    return write_trips(train_fixes(spark, data_dir), scratch_folder(spark, "trips"))


def _load_clean_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_fixes(train_fixes(spark, data_dir))
