"""Exact DBSCAN clustering of vessel stops into harbours and anchorages, avoiding all-pairs joins in dense areas.

Following Gan and Tao (SIGMOD 2015), stops are assigned to grid cells (`patch`) small enough that any two stops in a
cell are neighbours. All stops in a cell with enough vessels are core, and clusters are connected components of
cells rather than of stops. A *location* is a distinct (lat, lon) among the stops.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wakeline.functions.geo import EARTH_RADIUS, great_circle_metres
from wakeline.operators.components import connected_components
from wakeline.operators.ordering import first_rows
from wakeline.operators.proximity import join_near
from wakeline.operators.skew import join_in_tiles, join_lookup
from wakeline.runtime import materialize

_LOCATION_KEYS = ["lat", "lon"]
_LOCATION_KEYS_SQL = ", ".join(_LOCATION_KEYS)
_CARTESIAN_AXES = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}


def cluster_stops(
    stops: DataFrame, metres: float = 500, min_ships: int = 3
) -> DataFrame:
    """Assign each stop a DBSCAN `role` and, unless it is noise, a cluster label (`anchor_ship`, `anchor_time`).

    A stop is 'core' if the stops within `metres` belong to `min_ships` or more vessels, 'border' if it is near a
    core stop, and 'noise' otherwise. A cluster's label is the minimum (ship, start_time) of its core stops. A border
    stop takes the minimum label among its core neighbours.
    """
    stops = materialize(stops.select("ship", "start_time", *_LOCATION_KEYS))
    locations = materialize(_classify_locations(stops, metres, min_ships))
    core = materialize(_label_core_locations(locations.filter("core"), metres))
    border = (
        join_near(locations.filter("NOT core").select(_LOCATION_KEYS), core, metres)
        .groupBy(_LOCATION_KEYS)
        .agg(F.min("other_name").alias("name"))
    )
    labelled = core.withColumn("role", lit("core")).unionByName(
        border.withColumn("role", lit("border"))
    )
    return join_lookup(stops, labelled, _LOCATION_KEYS, "left", "ship").selectExpr(
        "ship",
        "start_time",
        "coalesce(role, 'noise') AS role",
        "name.ship AS anchor_ship",
        "name.start_time AS anchor_time",
    )


def _grid_cell_id(metres: float) -> Column:
    cell_degrees = 0.7 * math.degrees(metres / EARTH_RADIUS)
    lat_band = f"floor(lat / {cell_degrees}D)"
    cells_in_band = f"ceil(360 * cos(radians(greatest({lat_band}, -{lat_band} - 1) * {cell_degrees}D)) / {cell_degrees}D)"
    return expr(
        f"shiftleft({lat_band}, 32) + floor((lon + 180) / 360 * {cells_in_band})"
    )


def _classify_locations(stops: DataFrame, metres: float, min_ships: int) -> DataFrame:
    """Return each location with its grid cell, its minimum (ship, start_time) and a `core` flag."""
    ship_locations = stops.groupBy(*_LOCATION_KEYS, "ship").agg(
        F.min("start_time").alias("start_time")
    )
    # Keeping only the lowest `min_ships` ship IDs per location is enough to test the density threshold.
    ship_locations = materialize(
        first_rows(ship_locations, _LOCATION_KEYS, ["ship"], min_ships).withColumn(
            "patch", _grid_cell_id(metres)
        )
    )
    cell_density = ship_locations.groupBy("patch").agg(
        expr(f"count(DISTINCT ship) >= {min_ships} AS crowded")
    )
    locations = join_lookup(
        ship_locations.filter("rank = 1"),
        cell_density,
        ["patch"],
        "inner",
        _LOCATION_KEYS_SQL,
    )
    neighbour_density = (
        join_near(
            locations.filter("NOT crowded").select(_LOCATION_KEYS),
            ship_locations.select(*_LOCATION_KEYS, "ship"),
            metres,
        )
        .groupBy(_LOCATION_KEYS)
        .agg(expr(f"count(DISTINCT other_ship) >= {min_ships} AS surrounded"))
    )
    return locations.join(neighbour_density, _LOCATION_KEYS, "left").selectExpr(
        *_LOCATION_KEYS,
        "patch",
        "struct(ship, start_time) AS lowest_stop",
        "crowded OR surrounded AS core",
    )


def _label_core_locations(core: DataFrame, metres: float) -> DataFrame:
    core_xyz = core.withColumns(
        {
            axis: expr(f"{EARTH_RADIUS} * {unit_expr}")
            for axis, unit_expr in _CARTESIAN_AXES.items()
        }
    )
    cells = materialize(
        core_xyz.groupBy("patch").agg(
            F.min("lowest_stop").alias("lowest_stop"),
            *(
                expr(f"(min({axis}) + max({axis})) / 2 AS {axis}")
                for axis in _LOCATION_KEYS
            ),
            expr(
                f"struct({', '.join(f'min({a}) AS {a}_low, max({a}) AS {a}_high' for a in _CARTESIAN_AXES)}) AS box"
            ),
        )
    )
    components = connected_components(_build_cell_edges(core_xyz, cells, metres)).toDF(
        "patch", "component"
    )
    cell_clusters = materialize(
        cells.join(components, "patch", "left").selectExpr(
            "patch", "lowest_stop", "coalesce(component, patch) AS anchorage"
        )
    )
    cluster_labels = cell_clusters.groupBy("anchorage").agg(
        F.min("lowest_stop").alias("name")
    )
    cell_labels = cell_clusters.join(cluster_labels, "anchorage").select(
        "patch", "name"
    )
    return join_lookup(
        core, cell_labels, ["patch"], "inner", _LOCATION_KEYS_SQL
    ).select(*_LOCATION_KEYS, "name")


def _build_cell_edges(core: DataFrame, cells: DataFrame, metres: float) -> DataFrame:
    """Return the cell pairs `a, b` where a core location in `a` is within `metres` of a core location in `b`."""
    neighbours = (
        join_near(
            cells.select("patch", *_LOCATION_KEYS),
            cells.select("patch", *_LOCATION_KEYS, "box"),
            2 * metres,
        )
        .filter("patch != other_patch")
        .groupBy("patch")
        # The collected list is bounded: only a few dozen cells fit within the search radius.
        .agg(expr("collect_list(struct(other_patch, other_box AS box)) AS neighbours"))
    )
    # The Euclidean distance to the other cell's bounding box is a lower bound on the distance to any of its locations.
    squared_distance = " + ".join(
        f"pow(greatest(box.{axis}_low - {axis}, 0, {axis} - box.{axis}_high), 2)"
        for axis in _CARTESIAN_AXES
    )
    candidates = materialize(
        join_lookup(core, neighbours, ["patch"], "inner", _LOCATION_KEYS_SQL)
        .selectExpr("patch", *_LOCATION_KEYS, *_CARTESIAN_AXES, "inline(neighbours)")
        .selectExpr(
            "least(patch, other_patch) AS a",
            "greatest(patch, other_patch) AS b",
            "patch < other_patch AS in_a",
            f"struct(sqrt({squared_distance}) AS gap, lat, lon) AS spot",
        )
        .filter(f"spot.gap <= {metres}")
    )
    within_radius = (
        great_circle_metres("one.lat", "one.lon", "other.lat", "other.lon") <= metres
    )
    # First compare the location in each cell that is closest to the other cell's bounding box. This is nearly always
    # sufficient; the remaining candidates are compared only if that pair is too far apart.
    closest_aggs = expr("min(spot) FILTER (WHERE in_a) AS one"), expr(
        "min(spot) FILTER (WHERE NOT in_a) AS other"
    )
    initial_pairs = materialize(candidates.groupBy("a", "b").agg(*closest_aggs))
    unresolved = candidates.join(
        initial_pairs.filter(~within_radius), ["a", "b"], "semi"
    )
    candidates_a = unresolved.filter("in_a").selectExpr("a", "b", "spot AS one")
    candidates_b = unresolved.filter("NOT in_a").selectExpr("a", "b", "spot AS other")
    return (
        initial_pairs.unionByName(join_in_tiles(candidates_a, candidates_b, ["a", "b"]))
        .filter(within_radius)
        .select("a", "b")
        .distinct()
    )
