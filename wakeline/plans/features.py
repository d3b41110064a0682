"""Queries for vessel feature groups, full feature tables and feature statistics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.readings import READING_COLUMNS
from wakeline.operators import feature_sets as sets
from wakeline.operators import profiling
from wakeline.operators.features import (
    build_features,
    build_split_matrix,
    build_training_matrix,
)
from wakeline.operators.ordering import SPLIT_FILE_ORDER
from wakeline.operators.sketches import approximate_quartiles
from wakeline.operators.steps import with_measures
from wakeline.sources.inputs import all_fixes, train_fixes

log = logging.getLogger(__name__)


def vessel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table for both splits, with positions in degrees."""
    return build_features(
        all_fixes(spark, data_dir), sets.GEOGRAPHIC_TABLE, SPLIT_FILE_ORDER
    )


def vessel_features_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table for both splits, with positions in Mercator metres."""
    return build_features(
        all_fixes(spark, data_dir), sets.PROJECTED_TABLE, SPLIT_FILE_ORDER
    )


def vessel_features_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full training feature table, computing each first step from the previous vessel's last fix."""
    return build_features(
        train_fixes(spark, data_dir), sets.GEOGRAPHIC_TABLE, carry=True
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main model's 36 input features, with the target for training vessels."""
    log.info("%d features: %s", len(sets.GEOGRAPHIC), ", ".join(sets.GEOGRAPHIC))
    return build_split_matrix(all_fixes(spark, data_dir), sets.GEOGRAPHIC)


def vessel_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, dispersion, skewness, sum and count of each reading per vessel."""
    return build_features(train_fixes(spark, data_dir), sets.ALL_MOMENTS)


def vessel_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of each reading per vessel."""
    return build_features(train_fixes(spark, data_dir), sets.ALL_QUARTILES)


def vessel_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vessel's quartiles in a single pass with bounded memory."""
    return approximate_quartiles(
        with_measures(train_fixes(spark, data_dir)), READING_COLUMNS
    )


def vessel_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of each vessel's two coordinates, in degrees and in metres."""
    return build_features(
        train_fixes(spark, data_dir), (*sets.COMOVEMENT, *sets.PROJECTED_COMOVEMENT)
    )


def vessel_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extents, slope and area of each vessel's bounding box, in degrees and in metres."""
    return build_features(
        train_fixes(spark, data_dir), (*sets.BOUNDING_BOX, *sets.PROJECTED_BOUNDING_BOX)
    )


def vessel_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's most frequent hour, active days of the month and time span."""
    return build_features(train_fixes(spark, data_dir), sets.TIME_PROFILE)


def vessel_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vessel's step lengths, step directions and rates of change."""
    return build_features(train_fixes(spark, data_dir), sets.STEP_STATS)


def vessel_step_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of each vessel's fixes where a reading was unchanged and where it increased."""
    return build_features(train_fixes(spark, data_dir), sets.STEP_SHARES)


def vessel_step_stats_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vessel's steps in Mercator metres: lengths, rates, and increased and unchanged shares."""
    feature_names = (
        *sets.PROJECTED_STEP_LENGTHS,
        *sets.PROJECTED_STEP_RATES,
        *sets.PROJECTED_STEP_SHARES,
    )
    return build_features(train_fixes(spark, data_dir), feature_names)


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model feature's distribution per class to identify discriminative features."""
    return profiling.class_profiles(
        build_training_matrix(train_fixes(spark, data_dir), sets.GEOGRAPHIC),
        sets.GEOGRAPHIC,
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of model features across vessels to identify redundant features."""
    features_df = build_features(train_fixes(spark, data_dir), sets.GEOGRAPHIC)
    return profiling.column_correlations(features_df, sets.GEOGRAPHIC).toDF(
        "name_a", "name_b", "n", "corr"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's distribution drift between the training and test vessels."""
    return profiling.compute_feature_drift(
        build_split_matrix(all_fixes(spark, data_dir), sets.GEOGRAPHIC), sets.GEOGRAPHIC
    )
