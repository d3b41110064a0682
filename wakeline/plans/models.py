"""Queries for vessel gear classification and model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.functions.gear import PROBABILITY_COLUMNS
from wakeline.jobs import blending, classification, promotion, selection
from wakeline.jobs.classification import (
    CARRY_CONFIG,
    DEFAULT_CONFIG,
    PROJECTED_CONFIG,
    ClassificationResult,
    cross_validate,
)
from wakeline.jobs.tracks import ingest_lines
from wakeline.jobs.unsupervised import embed_tracks
from wakeline.learning.ensemble import Ensemble
from wakeline.learning.metrics import fold_scores, macro_f1
from wakeline.learning.mismatches import gear_mismatches
from wakeline.operators.features import build_features
from wakeline.runtime import materialize, scratch_folder
from wakeline.sources.inputs import read_input, train_fixes, read_test_fixes
from wakeline.sources.track_files import split_lines


def classify_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled vessel's gear and class probabilities with five cross-validated boosted-tree models."""
    result = classification.classify_tracks(*_job_arguments(spark, data_dir))
    return _with_held_out_f1(result).select(
        "ship", "pred", *PROBABILITY_COLUMNS, "oof_macro_f1"
    )


def classify_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the delivered 'train' files and predict the gear of each vessel in the delivered 'test' files."""
    output_dir = scratch_folder(spark, "classification")
    fixes = ingest_lines(
        split_lines(read_input(spark, data_dir, "track_files")), output_dir
    )
    return _with_held_out_f1(
        classification.classify_delivery(fixes, output_dir)
    ).select("ship", "pred", "oof_macro_f1")


def classify_vessels_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and test predictions from the 73 features with positions in metres."""
    result = classification.classify_tracks(
        *_job_arguments(spark, data_dir), PROJECTED_CONFIG
    )
    return result.both_splits().select(
        "split", "ship", "type", "pred", *PROBABILITY_COLUMNS
    )


def classify_vessels_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and test predictions using deltas across each whole split, plus three of those features."""
    train_df, test_df, output_dir = _job_arguments(spark, data_dir)
    features_df = materialize(CARRY_CONFIG.matrix(train_df, test_df))
    result = classification.classify_matrix(
        features_df, output_dir, CARRY_CONFIG, result_file=f"{output_dir}/result.csv"
    )
    step_features_df = features_df.select(
        "split",
        "ship",
        "diff_dis_mean",
        "diff_v_time_seconds_mean",
        "diff_lat_pos_mean",
    )
    return (
        result.both_splits()
        .select("split", "ship", "type", "pred", *PROBABILITY_COLUMNS)
        .join(step_features_df, ["split", "ship"])
    )


def classify_with_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and test predictions from the 36 statistical features combined with track embeddings."""
    result = classification.classify_with_embeddings(*_job_arguments(spark, data_dir))
    return result.both_splits().select(
        "split", "ship", "type", "pred", *PROBABILITY_COLUMNS
    )


def classify_second_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and test predictions from random forests with 30-fold cross-validation."""
    return classification.classify_with_estimator(*_job_arguments(spark, data_dir))


def blend_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and test predictions from boosted trees, random forests on the same folds, and their blend."""
    return blending.blend_learners(*_job_arguments(spark, data_dir))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether models retrained on the latest position and gear reports beat current ones on held-out vessels."""
    reports = (
        read_input(spark, data_dir, name) for name in ("fix_feed", "label_reports")
    )
    return promotion.retrain_and_promote(
        train_fixes(spark, data_dir), *reports, scratch_folder(spark, "promotion")
    )


def flag_gear_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vessels whose predicted gear differs from their declared gear, alongside reports from other sources."""
    return gear_mismatches(
        oof_predictions(spark, data_dir), read_input(spark, data_dir, "label_reports")
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's signed contribution to the predicted gear of each unlabelled vessel."""
    ensemble, _ = cross_validate(train_fixes(spark, data_dir))
    return ensemble.explain(
        materialize(build_features(read_test_fixes(spark, data_dir), ensemble.features))
    )


def nearest_centroid_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's gear from the nearest class-average speed profile, as a baseline for the tree models."""
    return classification.classify_by_speed(*_job_arguments(spark, data_dir))


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold class probabilities for each unlabelled vessel, using saved and reloaded models."""
    train_df, test_df, output_dir = _job_arguments(spark, data_dir)
    scored_df = classification.score_tracks(
        test_df, classification.train_models(train_df, output_dir), output_dir
    )
    return scored_df.select("ship", "fold", *PROBABILITY_COLUMNS, "pred")


def oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold prediction for each training vessel."""
    _, oof_df = cross_validate(train_fixes(spark, data_dir))
    return oof_df


def cross_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's confusion counts, per-class F1 and macro-F1, per fold and pooled (as fold -1)."""
    return fold_scores(oof_predictions(spark, data_dir))


def early_stopping_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's training and validation loss per boosting round, up to early stopping."""
    model_path = classification.train_models(
        train_fixes(spark, data_dir), scratch_folder(spark, "training")
    )
    boosting_config = DEFAULT_CONFIG.boosting
    stopping_cols = {
        "max_rounds": lit(boosting_config.max_rounds),
        "patience": lit(boosting_config.patience),
    }
    return Ensemble.load(spark, model_path).loss_curves().withColumns(stopping_cols)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 73 projected features by split count across the fold models."""
    ensemble, _ = cross_validate(train_fixes(spark, data_dir), PROJECTED_CONFIG)
    return ensemble.importance()


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 34 projected features and report the ten-fold macro-F1 before and after dropping the rest."""
    return selection.eliminate_features(
        train_fixes(spark, data_dir), scratch_folder(spark, "elimination")
    )


def compare_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the out-of-fold macro-F1 of both feature sets at two learning rates, and flag the best setting."""
    return selection.compare_settings(
        train_fixes(spark, data_dir), scratch_folder(spark, "settings")
    )


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding for each track from its sequence of grid cells."""
    return embed_tracks(*_job_arguments(spark, data_dir))


def _job_arguments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, str]:
    return (
        train_fixes(spark, data_dir),
        read_test_fixes(spark, data_dir),
        scratch_folder(spark, "classification"),
    )


def _with_held_out_f1(result: ClassificationResult) -> DataFrame:
    return result.predicted.withColumn(
        "oof_macro_f1", lit(macro_f1(result.held_out)).cast("double")
    )
