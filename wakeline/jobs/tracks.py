"""Jobs that ingest tracks and incrementally update tracks, features and labels."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, to_date, when

from wakeline.functions.clock import parse_time
from wakeline.functions.readings import READING_COLUMNS
from wakeline.operators import labels, sketches
from wakeline.operators.density import cluster_stops
from wakeline.operators.feature_sets import GEOGRAPHIC
from wakeline.operators.features import build_features
from wakeline.operators.feed import (
    filter_fixes_by_vessel,
    merge_reports,
    compute_track_changes,
)
from wakeline.operators.movement import daily_summaries, detect_stops
from wakeline.operators.ordering import TIME_ORDER, with_position
from wakeline.operators.quality import clean_fixes, dropped_fixes, validate_short_tracks
from wakeline.operators.skew import split_by_group_size
from wakeline.operators.trips import detect_trips
from wakeline.runtime import materialize, run_concurrently, stage_as_parquet
from wakeline.sources.inputs import FIX_COLUMNS
from wakeline.sources.table import Table
from wakeline.sources.track_files import (
    parse_valid_fixes,
    read_lines,
    get_rejected_lines,
)


def ingest_folders(
    spark: SparkSession, folders: Mapping[str, str | Sequence[str]], output: str
) -> DataFrame:
    """Ingest CSV files via `ingest_lines`. `folders` maps a name, such as 'train', to a folder or a list of files."""
    lines = reduce(
        DataFrame.unionByName,
        (read_lines(spark, paths, name) for name, paths in folders.items()),
    )
    return ingest_lines(stage_as_parquet(lines), output)


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write well-formed lines to `fixes`, partitioned by folder, and malformed lines to `rejected_lines`."""
    spark = lines.sparkSession
    fixes_table = Table(spark, f"{output}/fixes", partition_by="folder")
    rejected_table = Table(spark, f"{output}/rejected_lines")
    run_concurrently(
        spark,
        partial(fixes_table.replace, parse_valid_fixes(lines)),
        partial(rejected_table.replace, get_rejected_lines(lines)),
    )
    return fixes_table.read()


def clean(fixes: DataFrame, output: str) -> DataFrame:
    """Write valid fixes, numbered in time order, to `clean_fixes` and the rest to `dropped_fixes`."""
    spark = fixes.sparkSession
    columns = "ship", "fix_time", "place", "seq", *READING_COLUMNS, "lines"
    short_tracks, long_tracks = split_by_group_size(fixes, ["ship"], "seq")
    # The remaining columns, such as the raw text, are only needed for dropped fixes.
    dropped_only_columns = {
        name: when(isnotnull("reason"), col(name))
        for name in fixes.columns
        if name not in columns
    }
    validated_df = stage_as_parquet(
        validate_short_tracks(short_tracks).withColumns(dropped_only_columns)
    )
    valid_df = validated_df.filter("place IS NOT NULL").select(*columns)
    dropped_df = validated_df.filter("reason IS NOT NULL").select(
        *fixes.columns, "reason"
    )
    if long_tracks is not None:
        clean_long_tracks = stage_as_parquet(clean_fixes(long_tracks))
        valid_df = valid_df.union(
            with_position(clean_long_tracks, TIME_ORDER, "place").select(*columns)
        )
        dropped_df = dropped_df.unionByName(
            dropped_fixes(long_tracks, clean_long_tracks)
        )
    stored_df = Table(spark, f"{output}/clean_fixes").replace(valid_df).read()
    Table(spark, f"{output}/dropped_fixes").replace(dropped_df)
    return stored_df.drop("lines")


def merge_feed(initial: DataFrame, reports: DataFrame, output: str) -> DataFrame:
    """Upsert live reports into the `tracks` table, initializing it from `initial` if it does not exist.

    Only changed and new fixes are written. Returns the table with this merge's `action` for each fix:
    'updated', 'inserted' or 'kept'. Reports without a timestamp are written to `rejected_reports`.
    """
    spark = reports.sparkSession
    tracks_table = Table(spark, f"{output}/tracks", key=["ship", "seq"])
    if not tracks_table.exists():
        tracks_table.replace(
            initial.selectExpr(*FIX_COLUMNS, "'kept' AS action", "0 AS merge"), batch=0
        )
    batch_id = tracks_table.last_batch() + 1
    rejected_reports = (
        reports.filter("fix_at IS NULL").distinct().withColumn("reason", lit("no_time"))
    )
    run_concurrently(
        spark,
        lambda: tracks_table.upsert(
            compute_track_changes(tracks_table.read(), reports).withColumn(
                "merge", lit(batch_id)
            ),
            batch_id,
        ),
        lambda: Table(spark, f"{output}/rejected_reports", key=["report_id"]).upsert(
            rejected_reports
        ),
    )
    return tracks_table.read().selectExpr(
        *FIX_COLUMNS, f"if(merge = {batch_id}, action, 'kept') AS action"
    )


def refresh_features(tracks: DataFrame, reports: DataFrame, output: str) -> DataFrame:
    """Incrementally refresh the `features` table, recomputing and writing only the vessels affected by live reports.

    If the table does not exist, it is first built from `tracks`. `tracks` must include all earlier feeds, as the
    output of `merge_feed` does, and may or may not already include these reports. Returns the table with a
    `refreshed` flag marking the vessels updated by this run.
    """
    feature_names = ("fixes", *GEOGRAPHIC)
    features_table = Table(tracks.sparkSession, f"{output}/features", key=["ship"])
    batch_id = (features_table.last_batch() or 0) + 1

    def create_table_if_missing() -> None:
        if not features_table.exists():
            features_table.replace(
                build_features(tracks, feature_names).withColumn("refresh", lit(0)),
                batch=0,
            )

    def build_feature_updates() -> DataFrame:
        affected_tracks = filter_fixes_by_vessel(
            tracks, reports.filter("fix_at IS NOT NULL")
        )
        # Stage the merge so that it is not recomputed by each of the passes that build the features.
        merged_tracks = stage_as_parquet(
            merge_reports(stage_as_parquet(affected_tracks), reports)
        )
        return build_features(merged_tracks, feature_names).withColumn(
            "refresh", lit(batch_id)
        )

    _, updates = run_concurrently(
        tracks.sparkSession, create_table_if_missing, build_feature_updates
    )
    features = features_table.upsert(updates, batch_id).read()
    return features.selectExpr(
        "ship", "fixes", f"refresh = {batch_id} AS refreshed", *GEOGRAPHIC
    )


def apply_label_reports(
    tracks: DataFrame, reports: DataFrame, output: str
) -> DataFrame:
    """Upsert gear reports into the `labels` table, initializing it from `tracks` if it does not exist.

    Invalid reports are written to `rejected_labels`.
    """
    spark = tracks.sparkSession
    labels_table = Table(spark, f"{output}/labels", key=["ship"])
    if not labels_table.exists():
        labels_table.replace(labels.initial_label_table(tracks))
    validated_reports = labels.validate_label_reports(reports)
    rejected_table = Table(spark, f"{output}/rejected_labels", key=["label_id"])
    run_concurrently(
        spark,
        lambda: labels_table.upsert(
            labels.compute_label_upserts(
                labels_table.read(), validated_reports.filter("reason IS NULL")
            )
        ),
        lambda: rejected_table.upsert(
            validated_reports.filter("reason IS NOT NULL").distinct()
        ),
    )
    return labels.label_changes(labels_table.read())


def summarize_days(
    fixes: DataFrame, output: str, dates: Sequence[date] = ()
) -> DataFrame:
    """Write the per-vessel `daily_summary` table, partitioned by date. With `dates`, overwrite only those partitions."""
    table = Table(
        fixes.sparkSession,
        f"{output}/daily_summary",
        key=["fix_date"],
        partition_by="fix_date",
    )
    if not dates:
        return table.replace(
            daily_summaries(clean_fixes(fixes)).hint("rebalance", "fix_date")
        ).read()
    # Include the previous day, since a date's first leg may start there.
    input_fixes = fixes.filter(
        to_date(parse_time()).isin(
            [*dates, *(day - timedelta(days=1) for day in dates)]
        )
    )
    is_target_date = col("fix_date").isin(list(dates))
    updates = materialize(
        daily_summaries(clean_fixes(input_fixes)).filter(is_target_date)
    )
    if (
        table.exists()
        and not table.read()
        .filter(is_target_date)
        .select("fix_date")
        .subtract(updates.select("fix_date"))
        .isEmpty()
    ):
        # An upsert cannot delete the rows of a date that no longer has any fixes.
        return table.replace(
            table.read().filter(~is_target_date).unionByName(updates)
        ).read()
    return table.upsert(updates).read()


def write_trips(fixes: DataFrame, output: str) -> DataFrame:
    """Write each vessel's trips to `trips`. Ports are the anchorages found by clustering all vessels' stops."""
    valid_fixes = stage_as_parquet(clean_fixes(fixes))
    stops = materialize(detect_stops(valid_fixes))
    port_stays = stops.join(
        cluster_stops(stops).filter("role != 'noise'"), ["ship", "start_time"]
    )
    return (
        Table(fixes.sparkSession, f"{output}/trips")
        .replace(detect_trips(valid_fixes, port_stays))
        .read()
    )


def count_cell_vessels(fixes: DataFrame, output: str) -> DataFrame:
    """Write a mergeable sketch per cell and month to `cell_summaries`, and estimate vessel counts from the sketches."""
    summaries_table = Table(
        fixes.sparkSession, f"{output}/cell_summaries", partition_by="month"
    )
    return sketches.vessel_counts(
        summaries_table.replace(sketches.cell_month_summaries(fixes)).read()
    )
