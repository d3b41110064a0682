"""K-means clustering and nearest-centroid classification of vessels by numeric profile."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    col,
    count,
    expr,
    lit,
    sqrt,
    struct,
    zip_with,
)

from wakeline.operators.skew import repartition_deterministically
from wakeline.runtime import materialize, create_small_table

_NUM_RESTARTS = 10


class ClusteringResult(NamedTuple):
    """`members` are the vessels with `cluster` and `distance`; `centres` has `cluster, vessels, centre`."""

    members: DataFrame
    centres: DataFrame


def k_means(vessels: DataFrame, k: int, seed: int = 42) -> ClusteringResult:
    """Group vessels by their `profile` array into k clusters, or one per distinct profile if there are fewer than k.

    Clusters are numbered in order of their lowest ship ID. The result does not depend on the input's partitioning.
    """
    vessels = materialize(vessels)
    points = materialize(
        repartition_deterministically(vessels.groupBy("profile").count(), "profile")
    )
    num_distinct = points.count()
    vector = array_to_vector(col("profile"))
    assignments = vessels.withColumn("prediction", lit(0))
    for attempt in range(_NUM_RESTARTS):
        if min(k, num_distinct) > 1:
            estimator = KMeans(
                k=min(k, num_distinct),
                seed=seed + attempt,
                weightCol="count",
                maxIter=300,
                tol=1e-7,
            )
            model = estimator.fit(points.withColumn("features", vector))
            assignments = model.transform(vessels.withColumn("features", vector))
        centroids = sorted(
            _compute_centroids(assignments, "prediction"),
            key=lambda centroid: centroid.lowest_ship,
        )
        # K-means occasionally leaves a cluster empty; if so, retry with a different seed.
        if len(centroids) == min(k, num_distinct):
            break
    centroids_df = create_small_table(
        vessels.sparkSession,
        [
            (centroid.prediction, cluster_id, centroid.vessels, centroid.centre)
            for cluster_id, centroid in enumerate(centroids)
        ],
        "prediction int, cluster int, vessels bigint, centre array<double>",
    )
    members = assignments.join(broadcast(centroids_df), "prediction").withColumn(
        "distance", _euclidean_distance(col("centre"))
    )
    return ClusteringResult(
        members.select(*vessels.columns, "cluster", "distance"),
        centroids_df.drop("prediction"),
    )


def predict_nearest_centroid(vessels: DataFrame) -> DataFrame:
    """Add `pred`, the class with the nearest centroid (mean `profile` per `type`), and the `distance` to it."""
    vessels = materialize(vessels)
    candidates = [
        struct(
            _euclidean_distance(lit(centroid.centre)).alias("distance"),
            lit(centroid.type).alias("pred"),
        )
        for centroid in _compute_centroids(vessels.filter("type IS NOT NULL"), "type")
    ]
    nearest = (
        array_min(array(*candidates))
        if candidates
        else lit(None).cast("struct<distance: double, pred: string>")
    )
    return vessels.withColumn("nearest", nearest).select(
        *vessels.columns, "nearest.pred", "nearest.distance"
    )


def _compute_centroids(vessels: DataFrame, group_column: str) -> Sequence[Row]:
    # Decimal sums are exact, so the means do not depend on summation order.
    return (
        vessels.selectExpr(group_column, "ship", "posexplode(profile) AS (i, value)")
        .groupBy(group_column, "i")
        .agg(
            expr("double(sum(cast(value AS decimal(28, 18)))) / count(*) AS mean"),
            count("*").alias("vessels"),
            F.min("ship").alias("lowest_ship"),
        )
        .groupBy(group_column, "vessels", "lowest_ship")
        .agg(expr("sort_array(collect_list(struct(i, mean))).mean AS centre"))
        .collect()
    )


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
