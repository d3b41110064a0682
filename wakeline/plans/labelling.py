"""Queries for vessel labels: encoding, class distribution, folds and updates."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.gear import known_gear
from wakeline.jobs import tracks
from wakeline.learning.folds import fold_roles
from wakeline.learning.metrics import class_scores
from wakeline.operators import labels
from wakeline.runtime import materialize, scratch_folder
from wakeline.sources.inputs import read_input, train_fixes
from wakeline.sources.results import read_result, write_result
from wakeline.sources.table import Table


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's label, its class index, and that index decoded with the stored dictionary."""
    labels_df = materialize(labels.vessel_labels(train_fixes(spark, data_dir)))
    dictionary_table = Table(spark, scratch_folder(spark, "label_dictionary"))
    dictionary_df = dictionary_table.replace(labels.label_dictionary(labels_df)).read()
    return labels.decode(
        labels.encode(labels_df, dictionary_df), dictionary_df, "decoded"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of vessels per label, ranked by count."""
    return labels.class_shares(labels.vessel_labels(train_fixes(spark, data_dir)))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation vessels for five shuffled, stratified folds."""
    return fold_roles(labels.training_labels(train_fixes(spark, data_dir)))


def export_vessel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vessel labels to a result file and read them back."""
    path = scratch_folder(spark, "result")
    write_result(
        labels.vessel_labels(train_fixes(spark, data_dir)).withColumnRenamed(
            "type", "pred"
        ),
        path,
    )
    return read_result(spark, path)


def apply_label_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's label after applying the latest valid gear report."""
    reports = read_input(spark, data_dir, "label_reports")
    return tracks.apply_label_reports(
        train_fixes(spark, data_dir), reports, scratch_folder(spark, "labels")
    )


def label_source_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source's reported gear against the track labels with per-class F1 and macro-F1."""
    report_counts = (
        read_input(spark, data_dir, "label_reports")
        .filter(known_gear().isNotNull())
        .selectExpr(
            "label_id", "ship", "type AS pred", "coalesce(source, 'unknown') AS source"
        )
        .distinct()
        .groupBy("ship", "source", "pred")
        .count()
    )
    joined_df = report_counts.join(
        labels.training_labels(train_fixes(spark, data_dir)), "ship"
    )
    return class_scores(joined_df, "source", times="count")
