"""Helpers for TIMESTAMP_NTZ values. All are independent of the session time zone."""

from calendar import monthrange, timegm

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MINUTE = 60
HOUR = 3600
DAY = 86400
TIME_PARTS = ("day", "hour", "minute", "second")

# Timestamps in track files have no year, so parsing assumes this one.
DEFAULT_YEAR = 1900

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(time_str: str = "time", year: int = DEFAULT_YEAR) -> Column:
    """Strictly parse `MMdd HH:mm:ss`. Return null for malformed input or a date that does not exist in `year`."""
    is_well_formed = f"length({time_str}) = 13 AND {time_str} RLIKE '^[0-9]{{4}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"
    iso_str = (
        f"concat('{year:04d}-', substr({time_str}, 1, 2), '-', substr({time_str}, 3))"
    )
    return expr(
        f"CASE WHEN {is_well_formed} THEN try_cast({iso_str} AS timestamp_ntz) END"
    )


def with_time_since_epoch(
    df: DataFrame, output_col: str, time_str: str = "time", year: int = DEFAULT_YEAR
) -> DataFrame:
    """Add the `parse_time` timestamp as an interval since the Unix epoch. Parsing and subtraction need only arithmetic."""
    fields = f"substr({time_str}, 1, 4), substr({time_str}, 6, 2), substr({time_str}, 9, 2), substr({time_str}, 12, 2)"
    has_separators = f"substr({time_str}, 5, 1) = ' ' AND substr({time_str}, 8, 1) = ':' AND substr({time_str}, 11, 1) = ':'"
    # Wrap the fields in sentinel digits so that the cast rejects signs and whitespace.
    digits = f"if(octet_length({time_str}) = 13 AND {has_separators}, try_cast(concat('1', {fields}, '1') AS bigint), NULL)"
    month, day, hour, minute, second = (
        f"int({output_col} div {10**exponent} % 100)" for exponent in (9, 7, 5, 3, 1)
    )
    month_starts = ", ".join(
        f"{timegm((year, month_num, 1, 0, 0, 0))}L" for month_num in range(1, 13)
    )
    month_lengths = ", ".join(
        str(monthrange(year, month_num)[1]) for month_num in range(1, 13)
    )
    is_valid = f"{day} BETWEEN 1 AND get(array({month_lengths}), {month} - 1) AND {hour} < 24 AND {minute} < 60 AND {second} < 60"
    seconds_into_month = (
        f"({day} - 1) * {DAY} + {hour} * {HOUR} + {minute} * {MINUTE} + {second}"
    )
    elapsed = f"CASE WHEN {is_valid} THEN cast(get(array({month_starts}), {month} - 1) + {seconds_into_month} AS interval second) END"
    return df.withColumn(output_col, expr(digits)).withColumn(output_col, expr(elapsed))


def format_time(timestamp: str) -> Column:
    """Format a timestamp as `MMdd HH:mm:ss`. `date_format` would shift times in a DST gap of the session time zone."""
    return expr(
        f"replace(regexp_extract(string({timestamp}), '(..-.. ..:..:..)'), '-', '')"
    )


def format_month_day(timestamp: str) -> Column:
    """Return the `MMdd` prefix of `format_time` without the cost of formatting the full timestamp."""
    return expr(f"lpad(string(month({timestamp}) * 100 + day({timestamp})), 4, '0')")


def time_parts(timestamp: str = "fix_time") -> dict[str, Column]:
    """Return day-of-month, hour, minute and second expressions for `withColumns`."""
    return {part: expr(f"{part}({timestamp})") for part in TIME_PARTS}


def seconds_between(start: str, end: str) -> Column:
    """Return whole seconds from `start` to `end`, negative if `end` is earlier."""
    return expr(f"bigint({end} - {start})")


def epoch_seconds(timestamp: str) -> Column:
    """Return seconds since the Unix epoch, rounded down, without time zone conversion."""
    return expr(_epoch_seconds(timestamp))


def epoch_micros(timestamp: str) -> Column:
    """Return microseconds since the Unix epoch, without time zone conversion."""
    return expr(f"bigint(cast({timestamp} - {_EPOCH} AS decimal(19, 6)) * 1000000)")


def from_epoch_seconds(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `epoch_seconds`."""
    return expr(f"{_EPOCH} + cast({seconds} AS interval second)")


def period_start(timestamp: str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    return from_epoch_seconds(
        f"floor({_epoch_seconds(timestamp)} / {window_seconds}) * {window_seconds}"
    )


def _epoch_seconds(timestamp: str) -> str:
    # Measure from year 1 so that truncating fractional seconds also rounds down for timestamps before 1970.
    origin = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    return f"(bigint({timestamp} - {origin}) - bigint({_EPOCH} - {origin}))"
