"""Spatial queries over a grid of 0.1-degree cells."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.tracks import count_cell_vessels
from wakeline.operators import waters
from wakeline.operators.labels import training_labels
from wakeline.operators.paths import cell_sentences
from wakeline.operators.quality import clean_fixes
from wakeline.operators.sketches import frequent_positions
from wakeline.runtime import scratch_folder
from wakeline.sources.inputs import all_fixes, train_fixes


def cell_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each track as sentences of cell tokens for training track embeddings."""
    sentences = cell_sentences(all_fixes(spark, data_dir))
    return sentences.selectExpr(
        "split",
        "ship",
        "piece",
        "size(words) AS tokens",
        "array_join(words, ' ') AS sentence",
    )


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cell transitions across all tracks to show the main routes and each cell's likely next cell."""
    return waters.compute_cell_transitions(clean_fixes(train_fixes(spark, data_dir)))


def cell_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vessel, compute the class distribution of the other labelled vessels in the cells it visits."""
    return waters.neighbour_class_shares(
        all_fixes(spark, data_dir), training_labels(train_fixes(spark, data_dir))
    )


def fishing_effort_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate time spent at working speed by class, cell and month."""
    fixes = train_fixes(spark, data_dir)
    return waters.effort_grid(clean_fixes(fixes), training_labels(fixes))


def fishing_grounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-activity cells into fishing grounds."""
    return waters.find_fishing_grounds(train_fixes(spark, data_dir))


def cell_vessel_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vessel count of each cell, per month and overall (as month 0)."""
    return count_cell_vessels(
        train_fixes(spark, data_dir), scratch_folder(spark, "cells")
    )


def frequent_positions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently reported exact coordinates, such as berths and terminal default values."""
    return frequent_positions(train_fixes(spark, data_dir))
