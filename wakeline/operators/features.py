"""Build feature tables with one row per vessel.

Every feature is a named aggregate, so any selection of them compiles to a single aggregation. Typical tracks need
one shuffle in total; longer ones are split into blocks so that no single task processes the whole track.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, min_by, percentile

from wakeline.functions.clock import DAY, seconds_between, with_time_since_epoch
from wakeline.functions.gear import encode_gear, decode_gear
from wakeline.functions.statistics import (
    MOMENTS,
    correlation,
    covariance,
    guarded_ratio,
)
from wakeline.operators.grouping import aggregate
from wakeline.operators.ordering import FILE_ORDER, SPLIT_FILE_ORDER, Order
from wakeline.operators.quantiles import (
    Quantile,
    exact_quantiles,
    quantiles_by_counting,
)
from wakeline.operators.skew import split_by_group_size
from wakeline.operators.steps import (
    CHANGES,
    LEAD_IN,
    MEASURES,
    RATES,
    has_steps,
    with_measures,
    with_fix_time,
    with_lead_ins,
    with_steps,
    without_lead_ins,
)
from wakeline.session import configure_codegen_max_fields

FeatureRegistry = dict[str, Callable[[], Column]]


def _lazy_expr(expression: str) -> Callable[[], Column]:
    return partial(expr, expression)


def _bounding_box_features(y_col: str, x_col: str, prefix: str) -> FeatureRegistry:
    height = f"max({y_col}) - min({y_col})"
    width = f"max({x_col}) - min({x_col})"
    return {
        # The two cross-axis differences encode the box's position along the diagonal coastline.
        **{
            f"{max_col}_max_{min_col}_min": _lazy_expr(
                f"max({max_col}) - min({min_col})"
            )
            for max_col in (y_col, x_col)
            for min_col in (y_col, x_col)
        },
        f"{prefix}slope": partial(guarded_ratio, height, width),
        f"{prefix}area": _lazy_expr(f"({height}) * ({width})"),
    }


def _time_span() -> Column:
    return seconds_between("min(_clock)", "max(_clock)")


FIX_FEATURES: FeatureRegistry = {
    "fixes": _lazy_expr("count(*)"),
    "gear": lambda: decode_gear(min_by("_gear", "seq")),
    **{
        column: _lazy_expr(f"min_by({column}, seq)")
        for column in (*MEASURES, "time", "type")
    },
    **{
        f"{measure}_{name}": partial(agg_fn, measure)
        for measure in MEASURES
        for name, agg_fn in MOMENTS.items()
    },
    "lon_lat_cov": partial(covariance, "lon", "lat"),
    "lon_lat_corr": partial(correlation, "lon", "lat"),
    "xy_cov": partial(covariance, "x", "y"),
    "xy_corr": partial(correlation, "x", "y"),
    **_bounding_box_features("lat", "lon", prefix="lat_lon_"),
    **_bounding_box_features("y", "x", prefix=""),
    "mode_hour": _lazy_expr("mode(hour(fix_time), true)"),
    # Count distinct days of the month with a bitmask to avoid the extra shuffle of count(DISTINCT).
    "day_nunique": _lazy_expr(
        "bigint(coalesce(bit_count(bit_or(shiftleft(1L, day(fix_time)))), 0))"
    ),
    "dif_time": _time_span,
    "dif_second": lambda: _time_span() % DAY,
}

STEP_FEATURES: FeatureRegistry = {
    **{
        f"{column}_{name}": partial(MOMENTS[name], column)
        for column in ("diff_dis", "diff_lon_per_lat", *RATES, "dis", "x_sec", "y_sec")
        for name in ("mean", "max", "min")
    },
    # Fractions of all fixes.
    **{
        f"{diff_col}_zero_mean": _lazy_expr(f"count_if({diff_col} = 0) / count(*)")
        for diff_col in CHANGES
    },
    **{
        f"{diff_col}_pos_mean": _lazy_expr(f"count_if({diff_col} > 0) / count(*)")
        for diff_col in CHANGES
    },
    # Fractions of all steps (one fewer than the number of fixes).
    **{
        f"{c}_zero_mean": _lazy_expr(
            f"try_divide(count_if(diff_{c} = 0), count(*) - 1)"
        )
        for c in MEASURES
    },
    **{
        f"{c}_pos_mean": _lazy_expr(f"try_divide(count_if(diff_{c} > 0), count(*) - 1)")
        for c in MEASURES
    },
}

_SHARES = (0.25, 0.5, 0.75)
QUARTILES = {
    f"{measure}_{probability * 100:.0f}": Quantile(measure, probability)
    for measure in MEASURES
    for probability in _SHARES
}

# These features use string or map aggregation buffers. A single such buffer disables codegen for the whole aggregation.
_OBJECT_FEATURES = ("time", "type", "mode_hour")


def build_features(
    fixes: DataFrame,
    feature_names: Sequence[str],
    order: Order = FILE_ORDER,
    carry: bool = False,
) -> DataFrame:
    """Compute the requested features per `order.keys`. No fixes are filtered out; non-finite readings count as null.

    With `carry`, each vessel's first step starts at the previous vessel's last fix (see `with_carried_steps`).
    """
    registry = FIX_FEATURES | STEP_FEATURES
    if unknown := [
        name for name in feature_names if name not in registry and name not in QUARTILES
    ]:
        raise ValueError(f"Unknown features: {', '.join(unknown)}")
    aggregates = {name: registry[name]() for name in feature_names if name in registry}
    quartiles = {name: QUARTILES[name] for name in feature_names if name in QUARTILES}
    if not aggregates:
        return exact_quantiles(with_measures(fixes), order.keys, quartiles, order.by)
    configure_codegen_max_fields(fixes.sparkSession)
    if carry:
        fixes = with_lead_ins(fixes, order)
    if not quartiles:
        return _aggregate_tracks(
            _prepare_tracks(_with_numeric_encodings(fixes), order), order, aggregates
        )

    short_tracks, long_tracks = split_by_group_size(fixes, order.keys, order.by)
    features = _short_track_features(
        _with_numeric_encodings(short_tracks), order.unblocked(), aggregates, quartiles
    )
    if long_tracks is not None:
        long_quartiles = quantiles_by_counting(
            with_measures(without_lead_ins(long_tracks)), order.keys, quartiles
        )
        long_aggregates = _aggregate_tracks(
            _prepare_tracks(_with_numeric_encodings(long_tracks), order),
            order,
            aggregates,
        )
        features = features.unionByName(
            long_aggregates.join(long_quartiles, list(order.keys))
        )
    return features.select(*order.keys, *feature_names)


def build_training_matrix(
    fixes: DataFrame, feature_names: Sequence[str], carry: bool = False
) -> DataFrame:
    """Return `ship`, `type` and the requested features for vessels labelled with a known gear type."""
    features = build_features(fixes, ("gear", *feature_names), carry=carry)
    return features.withColumnRenamed("gear", "type").filter("type IS NOT NULL")


def build_split_matrix(
    fixes: DataFrame, feature_names: Sequence[str], carry: bool = False
) -> DataFrame:
    """Return `split`, `ship`, `type` and the requested features per vessel; `type` is null outside the train split."""
    features = build_features(fixes, ("gear", *feature_names), SPLIT_FILE_ORDER, carry)
    return features.selectExpr(
        "split", "ship", "if(split = 'train', gear, NULL) AS type", *feature_names
    )


def _with_numeric_encodings(fixes: DataFrame) -> DataFrame:
    """Encode times and labels as numbers, so the strings are shuffled and sorted only if a feature outputs them.

    Elapsed times come from `_clock`, so only calendar features require timestamp parsing.
    """
    if "fix_time" in fixes.columns:
        fixes = fixes.withColumn("_clock", col("fix_time"))
    else:
        fixes = with_time_since_epoch(fixes, "_clock")
    return (
        with_fix_time(fixes).withColumn("_gear", encode_gear())
        if "type" in fixes.columns
        else with_fix_time(fixes)
    )


def _prepare_tracks(fixes: DataFrame, order: Order) -> DataFrame:
    """Apply `with_measures`. Lead-in rows, if present, are used to compute each track's first step and then dropped."""
    tracks = with_measures(fixes)
    return (
        without_lead_ins(with_steps(tracks, order, "_clock"))
        if LEAD_IN in fixes.columns
        else tracks
    )


def _short_track_features(
    fixes: DataFrame,
    order: Order,
    aggregates: dict[str, Column],
    quartiles: dict[str, Quantile],
) -> DataFrame:
    """Compute all features with one shuffle and one sort, using a window for aggregates with non-numeric buffers."""
    # Sorting is fast only with a high-cardinality leading key, so put `ship` before `split`.
    order = replace(order, keys=order.keys[::-1])
    track_window = order.within_block().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_aggs = {
        name: aggregates[name].over(track_window)
        for name in _OBJECT_FEATURES
        if name in aggregates
    }
    quartile_arrays = {
        f"quartiles_{c}": percentile(c, list(_SHARES)).over(track_window)
        for c, _ in quartiles.values()
    }
    tracks = _prepare_tracks(fixes.repartition(*order.keys), order).withColumns(
        window_aggs | quartile_arrays
    )
    numeric_aggs = {
        name: column for name, column in aggregates.items() if name not in window_aggs
    }
    quartile_aggs = {
        name: expr(f"max(quartiles_{c}[{_SHARES.index(probability)}])")
        for name, (c, probability) in quartiles.items()
    }
    return _aggregate_tracks(
        tracks, order, numeric_aggs | quartile_aggs, constants=list(window_aggs)
    )


def _aggregate_tracks(
    tracks: DataFrame,
    order: Order,
    aggregates: dict[str, Column],
    constants: Sequence[str] = (),
) -> DataFrame:
    if aggregates.keys() & STEP_FEATURES.keys() and not has_steps(tracks):
        tracks = with_steps(tracks, order, "_clock")
    return aggregate(tracks, [*order.keys, *constants], aggregates)
