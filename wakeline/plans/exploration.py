"""Fix-level queries and source tables for exploratory plots."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.clock import TIME_PARTS
from wakeline.jobs.exploration import explore
from wakeline.operators import paths, profiling
from wakeline.operators.labels import get_first_fixes
from wakeline.operators.ordering import first_rows
from wakeline.operators.steps import (
    CHANGES,
    MEASURES,
    RATES,
    with_measures,
    with_carried_steps,
    with_steps,
    with_time_parts,
)
from wakeline.runtime import scratch_folder
from wakeline.sources.inputs import FIX_COLUMNS, train_fixes


def first_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's first line, which supplies its label."""
    return get_first_fixes(train_fixes(spark, data_dir))


def track_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of each vessel's file."""
    preview = first_rows(train_fixes(spark, data_dir), ["ship"], ["seq"], 5, "place")
    return preview.select("ship", "place", *FIX_COLUMNS[1:])


def fix_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fix's parsed timestamp with its date, day, hour, minute and second."""
    return with_time_parts(_load_measured_fixes(spark, data_dir)).select(
        "ship", "seq", "fix_time", "fix_date", *TIME_PARTS
    )


def project_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each fix to Mercator coordinates in metres."""
    return _load_measured_fixes(spark, data_dir).select("ship", "seq", "x", "y")


def track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fix's deltas from the vessel's previous line, with step length, direction and rates."""
    steps = with_steps(_load_measured_fixes(spark, data_dir))
    return steps.select(
        "ship", "seq", *CHANGES, "time_seconds", "diff_dis", "diff_lon_per_lat", *RATES
    )


def track_steps_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas across the whole table, comparing each vessel's first fix with the previous vessel's last."""
    steps = with_carried_steps(_load_measured_fixes(spark, data_dir))
    return steps.select(
        "ship", "seq", "prev_ship", *CHANGES, "time_seconds", "diff_dis"
    )


def track_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's path in degrees and metres, in chunks of 1,000 points."""
    return paths.chunk_paths(train_fixes(spark, data_dir))


def simplify_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each path with a tolerance of 500 Mercator metres and return the remaining points."""
    return paths.simplify(track_paths(spark, data_dir))


def vessel_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-vessel correlations between position, speed, heading and projected position."""
    return profiling.correlation_matrices(
        _load_measured_fixes(spark, data_dir), MEASURES
    )


def speed_heading_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms of speed and heading over each vessel's own value range."""
    return profiling.histograms(_load_measured_fixes(spark, data_dir), ("v", "d"))


def time_part_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms of the day, hour, minute and second of each vessel's fixes."""
    return profiling.histograms(
        with_time_parts(_load_measured_fixes(spark, data_dir)), TIME_PARTS
    )


def explore_class_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one projected, time-parsed example track per gear, and save its correlations, histograms and path."""
    return explore(train_fixes(spark, data_dir), scratch_folder(spark, "exploration"))


def _load_measured_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_measures(train_fixes(spark, data_dir))
