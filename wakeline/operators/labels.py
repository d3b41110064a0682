"""Extract vessel labels from tracks, encode them, and update them from later reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, min_by, struct, when

from wakeline.functions.gear import GEARS, first_known_gear, known_gear
from wakeline.operators.ordering import with_table_position
from wakeline.operators.skew import join_lookup, sieve
from wakeline.runtime import materialize


def get_first_fixes(fixes: DataFrame) -> DataFrame:
    """Return each vessel's first fix by `seq`, exactly as stored.

    Spark falls back to sort-based aggregation when a buffer holds strings. To keep that sort small, first compute
    the minimum `seq` per vessel, which needs no sort, and use it to filter out nearly all other rows.
    """
    first_seqs = fixes.groupBy("ship").agg(F.min("seq").alias("seq"))
    candidates, _ = sieve(fixes, first_seqs, "seq")
    candidates, _ = sieve(candidates, first_seqs, "ship, seq")
    row_struct = struct(*(column for column in fixes.columns if column != "ship"))
    return (
        candidates.groupBy("ship")
        .agg(min_by(row_struct, "seq").alias("first"))
        .select("ship", "first.*")
    )


def vessel_labels(fixes: DataFrame) -> DataFrame:
    """Return `ship` and the raw `type` label from each vessel's first fix."""
    return get_first_fixes(fixes.select("ship", "seq", "type")).drop("seq")


def training_labels(fixes: DataFrame) -> DataFrame:
    """Return `ship` and `type` for vessels whose label exactly matches a known gear type."""
    return (
        fixes.groupBy("ship")
        .agg(first_known_gear().alias("type"))
        .filter("type IS NOT NULL")
    )


def relabel(vessels: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each vessel's `type` with the one in `labels`, dropping vessels without a known gear type there."""
    return vessels.drop("type").join(
        labels.filter(known_gear().isNotNull()).select("ship", "type"), "ship"
    )


def label_dictionary(labels: DataFrame) -> DataFrame:
    """Map each distinct non-null `type` to a zero-based `code`, ordered by the label's minimum ship ID."""
    distinct_labels = (
        labels.filter("type IS NOT NULL")
        .groupBy("type")
        .agg(F.min("ship").alias("first_ship"))
    )
    return with_table_position(distinct_labels, "place", "first_ship").selectExpr(
        "type", "int(place - 1) AS code"
    )


def encode(labels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the `code` of each vessel's `type`."""
    return join_lookup(labels, dictionary, ["type"], "left", "ship").select(
        *labels.columns, "code"
    )


def decode(
    codes: DataFrame, dictionary: DataFrame, output_col: str = "type"
) -> DataFrame:
    """Add the label for each vessel's `code` as `output_col`."""
    label_lookup = dictionary.withColumnRenamed("type", output_col)
    return join_lookup(codes, label_lookup, ["code"], "left", "ship").select(
        *codes.columns, output_col
    )


def class_shares(vessels: DataFrame, label_col: str = "type") -> DataFrame:
    """Return the vessel count, share and rank of each non-null label, with the largest class ranked first."""
    class_counts = materialize(
        vessels.filter(f"{label_col} IS NOT NULL")
        .groupBy(label_col)
        .agg(count("*").alias("vessels"))
    )
    ranked = with_table_position(class_counts, "rank", "-vessels", label_col)
    share = col("vessels") / class_counts.agg(F.sum("vessels")).scalar()
    return ranked.select(
        label_col, "vessels", share.alias("share"), col("rank").cast("int")
    )


def gear_shares(vessels: DataFrame, label_col: str) -> DataFrame:
    """Return the vessel count and share per gear type in one pass, unranked. `label_col` must hold only known gears."""
    map_entries = ", ".join(
        f"'{gear}', count_if({label_col} = '{gear}')" for gear in GEARS
    )
    gear_counts = vessels.selectExpr(
        f"map({map_entries}) AS sizes", "count(*) AS total"
    )
    return gear_counts.selectExpr(
        "explode(sizes) AS (type, vessels)", "total"
    ).selectExpr("type", "vessels", "try_divide(vessels, total) AS share")


def validate_label_reports(reports: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each report, or null if the report is valid."""
    reason = when(isnull("reported_at"), "no_time").when(
        known_gear().isNull(), "unknown_gear"
    )
    return reports.withColumn("reason", reason)


def initial_label_table(fixes: DataFrame) -> DataFrame:
    """Build the label table from each vessel's track label, before any reports are applied."""
    return vessel_labels(fixes).selectExpr(
        "ship",
        "true AS has_track",
        "type AS old_type",
        "type",
        "bigint(NULL) AS label_id",
        "cast(NULL AS timestamp_ntz) AS reported_at",
    )


def compute_label_upserts(label_table: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the label table rows to insert or update, given valid `reports`.

    Each row records the last report applied and is overwritten only by a later one. The upsert is therefore
    idempotent, and batches can be applied in any order.
    """
    latest = reports.groupBy("ship").agg(
        expr("max(struct(reported_at, label_id, type)) AS report")
    )
    return (
        latest.join(label_table, "ship", "left")
        .filter("label_id IS NULL OR report > struct(reported_at, label_id, type)")
        .selectExpr(
            "ship", "coalesce(has_track, false) AS has_track", "old_type", "report.*"
        )
        .select(label_table.columns)
    )


def label_changes(label_table: DataFrame) -> DataFrame:
    """Return each label with an `action` ('inserted', 'kept' or 'changed') relative to the vessel's track label."""
    action = "CASE WHEN NOT has_track THEN 'inserted' WHEN type <=> old_type THEN 'kept' ELSE 'changed' END"
    return label_table.selectExpr(
        "ship", "old_type", "type", "label_id", f"{action} AS action"
    )
