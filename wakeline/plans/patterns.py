"""Unsupervised vessel similarity queries: clustering, activity states and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.unsupervised import cluster_by_speed
from wakeline.learning import behaviour
from wakeline.learning.neighbours import nearest_neighbours, standardize
from wakeline.operators.feature_sets import GEOGRAPHIC
from wakeline.operators.features import build_features
from wakeline.operators.labels import vessel_labels
from wakeline.operators.ordering import SPLIT_FILE_ORDER
from wakeline.operators.overlap import find_top_k_overlaps
from wakeline.operators.quality import clean_fixes
from wakeline.operators.skew import join_lookup
from wakeline.runtime import scratch_folder
from wakeline.sources.inputs import all_fixes, train_fixes


def cluster_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster speed profiles with k-means (k=3) and attach labels to show how well behaviour reflects gear type."""
    return cluster_by_speed(
        train_fixes(spark, data_dir), scratch_folder(spark, "clusters")
    )


def fix_activity_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's shares of moored, fishing, searching and steaming fixes; null if it has no valid fix."""
    fixes = all_fixes(spark, data_dir)
    shares = behaviour.activity_shares(
        behaviour.with_activity_states(clean_fixes(fixes))
    )
    return (
        fixes.select("split", "ship")
        .distinct()
        .join(shares, ["split", "ship"], "left")
        .fillna({"fixes": 0})
    )


def track_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track a shape: 'straight', 'back_and_forth', 'circling', or 'stationary' if never under way."""
    fixes = train_fixes(spark, data_dir)
    shapes = (
        fixes.select("ship")
        .distinct()
        .join(behaviour.cluster_by_shape(clean_fixes(fixes)), "ship", "left")
    )
    return shapes.fillna({"shape": "stationary", "legs": 0}).select(
        "ship", "shape", "cluster", "legs", "straightness", "axiality", "distance"
    )


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five training tracks with the highest cell overlap for each test vessel."""
    matches = find_top_k_overlaps(all_fixes(spark, data_dir))
    return _with_label(matches, train_fixes(spark, data_dir))


def similar_vessels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test vessel's five approximate nearest neighbours in the training set, by standardised features."""
    vessels = standardize(
        build_features(all_fixes(spark, data_dir), GEOGRAPHIC, SPLIT_FILE_ORDER),
        GEOGRAPHIC,
    )
    matches = nearest_neighbours(
        vessels.filter("split = 'test'"), vessels.filter("split = 'train'")
    )
    return _with_label(
        matches.select("ship", "rank", "train_ship", "distance"),
        train_fixes(spark, data_dir),
    )


def _with_label(matches: DataFrame, train: DataFrame) -> DataFrame:
    labels = vessel_labels(train).withColumnRenamed("ship", "train_ship")
    return join_lookup(matches, labels, ["train_ship"], "left", "ship").select(
        *matches.columns, "type"
    )
