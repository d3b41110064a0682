"""Deduplicate live reports and upsert them into stored tracks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from wakeline.functions.clock import format_month_day, format_time
from wakeline.functions.readings import READING_COLUMNS
from wakeline.operators.ordering import Order, with_position
from wakeline.operators.skew import join_lookup, sieve, with_bloom_filter_flag
from wakeline.runtime import materialize, stage_as_parquet
from wakeline.sources.inputs import FIX_COLUMNS

_ARRIVAL_ORDER = ("received_at", "report_id")


def latest_reports(
    reports: DataFrame, keys: Sequence[str] = ("ship", "fix_at")
) -> DataFrame:
    """Return the last report received per key, breaking ties by highest `report_id`. Rows without `fix_at` are dropped."""
    value_columns = [
        column for column in reports.columns if column not in (*keys, *_ARRIVAL_ORDER)
    ]
    latest = (
        reports.filter("fix_at IS NOT NULL")
        .groupBy(*keys)
        .agg(F.max(struct(*_ARRIVAL_ORDER, *value_columns)).alias("last"))
    )
    return latest.select(*keys, "last.*").select(reports.columns)


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per vessel and time, like `latest_reports`. The input should be cheap to rescan.

    Most keys are unique, so duplicates are identified by a count and only their full rows are sorted and shuffled.
    """
    timestamped = reports.filter("fix_at IS NOT NULL")
    duplicate_keys = materialize(
        timestamped.groupBy("ship", "fix_at").count().filter("count > 1")
    )
    possible_duplicates, unique_reports = sieve(
        timestamped, duplicate_keys, "ship, fix_at"
    )
    return unique_reports.unionByName(latest_reports(possible_duplicates))


def compute_track_changes(fixes: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the fixes that the reports update or insert, each with its `action`.

    A report overwrites the readings of all fixes matching its ship and time string ('updated'). If none match, it is
    appended to the vessel's track ('inserted'). `fixes` is scanned once.
    """
    join_keys = ["ship", "time"]
    track_summary = stage_as_parquet(_summarize_tracks_for_merge(fixes, reports))
    candidate_fixes = track_summary.filter("time IS NOT NULL")
    existing_keys = (
        candidate_fixes.select(join_keys).distinct().withColumn("known", lit(True))
    )
    latest = latest_reports(
        reports.withColumn("time", format_time("fix_at")), join_keys
    )
    # The latest reports are already partitioned by the join keys, so separating updates from inserts does not reshuffle them.
    flagged_reports = materialize(
        latest.select(*join_keys, "fix_at", *READING_COLUMNS).join(
            existing_keys, join_keys, "left"
        )
    )
    corrections = flagged_reports.filter("known").select(*join_keys, *READING_COLUMNS)
    corrected = join_lookup(candidate_fixes, corrections, join_keys, "inner", "seq")
    updated = corrected.withColumn("copy", expr("explode(sequence(1, lines))"))
    inserted = _assign_next_seq(flagged_reports.filter("known IS NULL"), track_summary)
    changes = updated.withColumn("action", lit("updated")).unionByName(
        inserted.withColumn("action", lit("inserted")), allowMissingColumns=True
    )
    return changes.select(*FIX_COLUMNS, "action")


def merge_reports(fixes: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert reports into the tracks by applying the output of `compute_track_changes`."""
    changes = stage_as_parquet(compute_track_changes(fixes, reports))
    # Inserted fixes get a `seq` above the stored maximum, so only updates replace existing rows.
    updated = changes.filter("action = 'updated'")
    candidate_fixes, unchanged_fixes = sieve(
        fixes.select(*FIX_COLUMNS), updated, "bigint(ship)"
    )
    return unchanged_fixes.unionByName(
        candidate_fixes.join(updated, ["ship", "seq"], "anti")
    ).unionByName(changes.drop("action"))


def filter_fixes_by_vessel(
    fixes: DataFrame, vessels: DataFrame, salt: str = "seq"
) -> DataFrame:
    """Return the fixes whose `ship` appears in `vessels`."""
    return join_lookup(fixes, vessels.select("ship").distinct(), ["ship"], "semi", salt)


def _summarize_tracks_for_merge(fixes: DataFrame, reports: DataFrame) -> DataFrame:
    """Reduce the tracks to the columns a merge needs: `ship`, `seq`, `time`, `type` and the row count `lines`.

    Individual fixes are kept only for vessel-days that may have reports. A vessel's remaining fixes are aggregated
    into one row with a null time and their maximum `seq`.
    """
    detail_columns = ("seq", "time", "type")
    report_days = reports.filter("fix_at IS NOT NULL").select(
        "ship", format_month_day("fix_at").alias("time")
    )
    flagged_fixes = with_bloom_filter_flag(
        fixes.select("ship", *detail_columns),
        report_days,
        "bigint(ship), left(time, 4)",
        "reported",
    )
    group_columns = (
        when(col("reported"), col(name)).alias(f"listed_{name}")
        for name in detail_columns
    )
    summary = flagged_fixes.groupBy("ship", *group_columns).agg(
        F.max("seq").alias("seq"), count("*").alias("lines")
    )
    return summary.selectExpr(
        "ship", "seq", "listed_time AS time", "listed_type AS type", "lines"
    )


def _assign_next_seq(new_fixes: DataFrame, fixes: DataFrame) -> DataFrame:
    numbered = with_position(
        new_fixes, Order(("ship",), "fix_at", "to_date(fix_at)"), "place"
    )
    last_seqs = (
        fixes.groupBy("ship")
        .agg(F.max("seq").alias("last_seq"))
        .join(new_fixes.select("ship").distinct(), "ship", "semi")
    )
    joined = join_lookup(numbered, last_seqs, ["ship"], "left", "fix_at")
    return joined.withColumn("seq", expr("coalesce(last_seq, 0) + place"))
