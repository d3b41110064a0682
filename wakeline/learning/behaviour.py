"""Unsupervised models of vessel behaviour: the activity at each fix and the shape of each track."""

from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from wakeline.functions.clock import HOUR
from wakeline.functions.geo import NAUTICAL_MILE, turn_angle
from wakeline.functions.readings import UNDER_WAY_SPEED_RANGE
from wakeline.learning.clustering import k_means
from wakeline.operators.movement import with_continuous_legs
from wakeline.operators.ordering import vessel_keys
from wakeline.runtime import create_small_table, stage_as_parquet

# Typical speed (knots) and turn (degrees) per activity. These initialize the mixture components and so name them.
ACTIVITIES = {
    "moored": (0.1, 45),
    "fishing": (3, 25),
    "searching": (6.5, 45),
    "steaming": (9, 6),
}
# The straightness and axiality of each reference shape.
SHAPES = {"straight": (1, 1), "back_and_forth": (0, 1), "circling": (0, 0)}

_SPEED_BIN_WIDTH = 0.1
_TURN_BIN_WIDTH = 5
_MISSING_TURN_BIN = -1
_MIN_STD = 0.15


def with_activity_states(clean_fixes: DataFrame) -> DataFrame:
    """Add a `state` column to clean fixes: one of `ACTIVITIES`, or null if the speed is missing.

    A mixture model is fitted to a 2D histogram of speed and turn, and each bin's state is joined back to its
    fixes. The histogram has at most 20,000 bins regardless of the number of fixes.
    """
    turn = when(col("unbroken"), turn_angle("prev_d", "d"))
    bin_columns = {
        "speed_bin": expr(f"int(v / {_SPEED_BIN_WIDTH}D)"),
        "turn_bin": coalesce(
            (turn / _TURN_BIN_WIDTH).cast("int"), lit(_MISSING_TURN_BIN)
        ),
    }
    binned_fixes = stage_as_parquet(
        with_continuous_legs(clean_fixes)
        .withColumns(bin_columns)
        .select(*clean_fixes.columns, *bin_columns)
    )
    histogram = sorted(
        binned_fixes.filter("speed_bin IS NOT NULL")
        .groupBy(*bin_columns)
        .count()
        .collect()
    )
    states = _fit_activities(*np.array(histogram, float).T) if histogram else []
    activity_names = list(ACTIVITIES)
    lookup = create_small_table(
        clean_fixes.sparkSession,
        [
            (row.speed_bin, row.turn_bin, activity_names[state])
            for row, state in zip(histogram, states)
        ],
        "speed_bin int, turn_bin int, state string",
    )
    return binned_fixes.join(broadcast(lookup), list(bin_columns), "left").select(
        *clean_fixes.columns, "state"
    )


def activity_shares(states: DataFrame) -> DataFrame:
    """Return each vessel's number of `fixes` with a state and the fraction of them in each activity."""
    shares = [
        expr(f"try_divide(count_if(state = '{name}'), count(state)) AS {name}_share")
        for name in ACTIVITIES
    ]
    return states.groupBy(*vessel_keys(states)).agg(
        count("state").alias("fixes"), *shares
    )


def shape_descriptors(clean_fixes: DataFrame) -> DataFrame:
    """Compute two descriptors in [0, 1] per vessel, invariant to location, orientation, scale and sampling rate.

    They are the first two circular moments of its courses under way, weighted by distance. `straightness` is 1
    if all legs point the same way; `axiality` is 1 if all lie along one axis, in either direction.
    """
    knots = expr(f"metres / seconds * {HOUR} / {NAUTICAL_MILE}")
    east_offset_sql = (
        "(pmod(lon - prev_lon + 180, 360) - 180) * cos(radians((lat + prev_lat) / 2))"
    )
    legs = with_continuous_legs(clean_fixes).withColumns(
        {
            "sailed": when(
                col("unbroken") & knots.between(*UNDER_WAY_SPEED_RANGE), col("metres")
            ),
            "course": expr(f"atan2({east_offset_sql}, lat - prev_lat)"),
        }
    )
    moments = [
        expr(
            f"hypot(sum(sailed * sin({n} * course)), sum(sailed * cos({n} * course))) / sum(sailed) AS {name}"
        )
        for n, name in ((1, "straightness"), (2, "axiality"))
    ]
    return legs.groupBy("ship").agg(count("sailed").alias("legs"), *moments)


def cluster_by_shape(clean_fixes: DataFrame, seed: int = 42) -> DataFrame:
    """Cluster moving vessels by `shape_descriptors` and label the clusters with the best-matching `SHAPES`."""
    moving_vessels = (
        shape_descriptors(clean_fixes)
        .filter("legs > 0")
        .withColumn("profile", array("straightness", "axiality"))
    )
    members, centroids_df = k_means(moving_vessels, len(SHAPES), seed)
    centroids = np.array(
        [row.centre for row in centroids_df.orderBy("cluster").collect()]
    )
    shape_names = min(
        permutations(SHAPES, len(centroids)),
        key=lambda order: np.square(centroids - [SHAPES[name] for name in order]).sum(),
    )
    return members.withColumn(
        "shape", lit(list(shape_names)).cast("array<string>")[col("cluster")]
    ).drop("profile")


def _fit_activities(
    speed_bin: np.ndarray, turn_bin: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a mixture model by expectation-maximisation and return the most likely state for each bin.

    Within a state, the square root of the speed is normal and the turn is exponential. The initial values act as a
    weak prior, so a state that is absent from the data stays near its initial values instead of splitting another.
    """
    sqrt_speed = np.sqrt((speed_bin[:, None] + 0.5) * _SPEED_BIN_WIDTH)
    has_turn = turn_bin[:, None] != _MISSING_TURN_BIN
    turn = has_turn * (turn_bin[:, None] + 0.5) * _TURN_BIN_WIDTH
    prior_speed, prior_turn = np.array(list(ACTIVITIES.values()), float).T
    prior_weight = 0.02 * counts.sum()

    def smoothed_mean(
        weight: np.ndarray, value: np.ndarray, prior: np.ndarray | float
    ) -> np.ndarray:
        return ((weight * value).sum(axis=0) + prior_weight * prior) / (
            weight.sum(axis=0) + prior_weight
        )

    mixture_weights = np.ones(len(ACTIVITIES))
    mean = np.sqrt(prior_speed)
    std = 2 * _MIN_STD
    mean_turn = prior_turn
    for _ in range(50):
        log_probs = (
            np.log(mixture_weights / std) - np.square((sqrt_speed - mean) / std) / 2
        )
        log_probs -= has_turn * np.log(mean_turn) + turn / mean_turn
        scaled_probs = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        expected_counts = (
            counts[:, None] * scaled_probs / scaled_probs.sum(axis=1, keepdims=True)
        )
        mixture_weights = expected_counts.sum(axis=0) + prior_weight
        mean = smoothed_mean(expected_counts, sqrt_speed, np.sqrt(prior_speed))
        std = np.sqrt(
            smoothed_mean(expected_counts, np.square(sqrt_speed - mean), _MIN_STD**2)
        ).clip(_MIN_STD)
        mean_turn = smoothed_mean(expected_counts * has_turn, turn, prior_turn)
    return log_probs.argmax(axis=1)
