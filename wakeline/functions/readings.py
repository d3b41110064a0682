"""Validation expressions for position, speed and heading readings."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

READING_COLUMNS = ("lat", "lon", "v", "d")

# Speeds in knots.
MAX_SPEED = 50
STATIONARY_SPEED_THRESHOLD = 0.5
UNDER_WAY_SPEED_RANGE = (1, MAX_SPEED)
WORKING_SPEED_RANGE = (1, 6)


def finite_or_null(value: str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def finite_readings() -> dict[str, Column]:
    """Return `withColumns` expressions that replace non-finite readings with null."""
    return {column: finite_or_null(column) for column in READING_COLUMNS}


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check coordinate bounds, excluding the poles and (0, 0), which terminals send without a GPS lock. Never null."""
    return expr(
        f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} > -90 AND {lat} < 90"
        f" AND {lon} >= -180 AND {lon} <= 180 AND ({lat} != 0 OR {lon} != 0)"
    )


def plausible_speed(speed: str = "v") -> Column:
    """Return the speed if it is between 0 and `MAX_SPEED`, otherwise null."""
    return expr(f"CASE WHEN {speed} BETWEEN 0 AND {MAX_SPEED} THEN {speed} END")


def plausible_heading(heading: str = "d") -> Column:
    """Return the heading if it is between 0 and 360 degrees, otherwise null."""
    return expr(f"CASE WHEN {heading} BETWEEN 0 AND 360 THEN {heading} END")


def prevent_filter_pushdown(value: Column) -> Column:
    """Return `value` unchanged, but block predicate pushdown so a downstream filter does not recompute it."""
    return explode(array(value))
