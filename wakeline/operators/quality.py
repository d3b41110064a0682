"""Data quality checks for delivered files and loaded fixes, and the cleaning that movement analysis builds on."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    sha2,
    when,
)

from wakeline.functions.clock import parse_time
from wakeline.functions.readings import (
    READING_COLUMNS,
    prevent_filter_pushdown,
    plausible_heading,
    plausible_speed,
    is_valid_position,
)
from wakeline.operators.ordering import SPLIT_FILE_ORDER, vessel_keys, with_previous
from wakeline.operators.skew import repartition_by_row_count, join_lookup
from wakeline.runtime import materialize
from wakeline.sources.track_files import REJECTION_REASONS, validate_lines, split_lines


def audit_files(files: DataFrame) -> DataFrame:
    """Report per file: line counts by outcome, vessel count, whether its name matches its vessel, and duplicate count."""
    outcomes = {
        "lines": "true",
        "accepted": "reason IS NULL",
        **{r: f"reason = '{r}'" for r in REJECTION_REASONS},
    }
    file_stats = (
        validate_lines(split_lines(files))
        .groupBy(
            "path",
            expr(
                "if(reason IS NULL, bigint(substring_index(line, ',', 1)), NULL) AS ship"
            ),
        )
        .agg(
            *(
                expr(f"count_if({condition}) AS {outcome}")
                for outcome, condition in outcomes.items()
            )
        )
        .groupBy("path")
        .agg(
            *(F.sum(outcome).alias(outcome) for outcome in outcomes),
            count("ship").alias("ships"),
            expr(
                "count(ship) = 1 AND substring_index(path, '/', -1) = concat(min(ship), '.csv') AS name_ok"
            ),
        )
    )
    digests = files.select("path", sha2("content", 256).alias("digest"))
    duplicate_counts = (
        digests.groupBy("digest")
        .agg(expr("count(*) - 1 AS copies"))
        .filter("copies > 0")
    )
    audit_df = join_lookup(digests, duplicate_counts, ["digest"], "left", "path").join(
        file_stats, "path", "left"
    )
    return audit_df.select(*file_stats.columns, "copies").fillna(0).fillna(False)


def keep_latest_deliveries(fixes: DataFrame) -> DataFrame:
    """Keep only the fixes from the most recently delivered file for each folder and vessel.

    The anti join looks up only superseded files, so a large number of vessels does not force a shuffle of the fixes.
    """
    join_keys = ["folder", "ship", "path"]
    deliveries = materialize(
        fixes.groupBy(join_keys).agg(F.max("delivered_at").alias("delivered_at"))
    )
    latest_files = deliveries.groupBy("folder", "ship").agg(
        expr("max(struct(delivered_at, path)).path AS path")
    )
    superseded_files = deliveries.select(join_keys).join(
        latest_files, join_keys, "anti"
    )
    return join_lookup(
        fixes.dropna(subset=join_keys), superseded_files, join_keys, "anti", "seq"
    )


def quality_report(fixes: DataFrame) -> DataFrame:
    """Count invalid values, duplicate rows, distinct labels and forward and backward time steps per split and vessel."""
    keys = list(SPLIT_FILE_ORDER.keys)
    error_flags = {
        "bad_position": ~is_valid_position(),
        "bad_speed": plausible_speed().isNull(),
        "bad_heading": plausible_heading().isNull(),
    }
    flagged_df = fixes.withColumns({**error_flags, "fix_time": parse_time()}).select(
        *keys, "seq", "fix_time", *error_flags
    )
    counts = (
        with_previous(flagged_df, SPLIT_FILE_ORDER, ["fix_time"])
        .groupBy(*keys)
        .agg(
            count("*").alias("fixes"),
            *(count_if(flag).alias(flag) for flag in error_flags),
            expr("count_if(fix_time IS NULL) AS bad_time"),
            expr("count_if(fix_time > prev_fix_time) AS forward"),
            expr("count_if(fix_time < prev_fix_time) AS backward"),
        )
    )
    distinct_counts = (
        fixes.drop("seq")
        .distinct()
        .groupBy(*keys)
        .agg(count("*").alias("different"), count_distinct("type").alias("labels"))
    )
    return counts.join(distinct_counts, keys).selectExpr(
        *keys,
        "fixes",
        *error_flags,
        "bad_time",
        "fixes - different AS repeated",
        "labels",
        "forward",
        "backward",
    )


def clean_fixes(fixes: DataFrame) -> DataFrame:
    """Drop fixes without a valid time and position, then deduplicate by vessel and time, keeping the first in the file.

    Implausible speeds and headings become null. Duplicates are combined before the shuffle; `lines` counts the input rows.
    """
    first_readings = (expr(f"min_by({c}, seq) AS {c}") for c in READING_COLUMNS)
    return (
        fixes.filter(is_valid_position())
        .withColumns(
            {
                "v": plausible_speed(),
                "d": plausible_heading(),
                "fix_time": prevent_filter_pushdown(parse_time()),
            }
        )
        .filter("fix_time IS NOT NULL")
        .groupBy(*vessel_keys(fixes), "fix_time")
        .agg(F.min("seq").alias("seq"), *first_readings, count("*").alias("lines"))
    )


def dropped_fixes(fixes: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return the fixes missing from `clean_df`, each with its `reason`. Only duplicated timestamps are looked up."""
    duplicate_keys = clean_df.filter("lines > 1").selectExpr(
        "ship", "fix_time", "seq AS kept_seq"
    )
    joined_df = join_lookup(
        fixes.withColumn("fix_time", parse_time()),
        duplicate_keys,
        ["ship", "fix_time"],
        "left",
        "seq",
    )
    return joined_df.select(*fixes.columns, _drop_reason().alias("reason")).filter(
        "reason IS NOT NULL"
    )


def validate_short_tracks(fixes: DataFrame) -> DataFrame:
    """Validate tracks with a single shuffle and sort. Each track must fit in one task.

    Rows that `clean_fixes` would keep get a row number by time (`place`); those in `dropped_fixes` get a `reason`.
    """
    parsed_df = repartition_by_row_count(fixes, fixes.count(), "ship").withColumn(
        "fix_time", parse_time()
    )
    track_window = Window.partitionBy("ship").orderBy("moment", asc_nulls_last("seq"))
    duplicate_window = Window.partitionBy("ship", "moment")
    is_first_occurrence = col("moment").isNotNull() & ~lag("moment").over(
        track_window
    ).eqNullSafe(col("moment"))
    flagged_df = (
        parsed_df.withColumn("moment", when(is_valid_position(), col("fix_time")))
        .withColumn("opens", is_first_occurrence)
        .withColumn(
            "place",
            count_if("opens").over(
                track_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "lines": count("*").over(duplicate_window),
                "kept_seq": F.min("seq").over(duplicate_window),
            }
        )
        .withColumns(
            {"reason": _drop_reason(), "place": when(col("opens"), col("place"))}
        )
    )
    cleaned_cols = {
        "lat": col("lat"),
        "lon": col("lon"),
        "v": plausible_speed(),
        "d": plausible_heading(),
    }
    # As in `clean_fixes`, a retained row with a null `seq` gets null readings.
    readings = {
        c: when(~col("opens"), col(c)).when(isnotnull("seq"), cleaned_cols[c])
        for c in READING_COLUMNS
    }
    return flagged_df.withColumns(readings).drop("moment", "opens", "kept_seq")


def _drop_reason() -> Column:
    return (
        when(isnull("fix_time"), "bad_time")
        .when(~is_valid_position(), "bad_position")
        .when(expr("seq != kept_seq"), "repeated_time")
    )
