"""Compare spatial and graph operators with brute-force reference implementations."""

import math
import random
from datetime import datetime, timedelta

import pytest

from tests.compare import index_by_key, parametrize_queries, run_reference_query
from tests.made_up import create_df
from wakeline.functions.geo import EARTH_RADIUS
from wakeline.operators import skew
from wakeline.operators.components import connected_components
from wakeline.operators.density import cluster_stops
from wakeline.operators.proximity import join_near

STOPS_SCHEMA = "ship bigint, start_time timestamp_ntz, lat double, lon double"
DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS)


def distance_metres(a, b) -> float:
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def generate_positions(
    rng: random.Random, count: int, spread_metres: float
) -> list[tuple[float, float]]:
    """Generate random positions around the equator, the antimeridian, high latitudes and both poles."""
    positions = []
    for _ in range(count):
        lat, lon = rng.choice(
            [(0, 0), (-40, 180), (80, -20), (89.97, 179), (90, 0), (-90, 0)]
        )
        north, east = (
            rng.uniform(-spread_metres, spread_metres) * DEGREES_PER_METRE
            for _ in range(2)
        )
        if abs(lat) == 90:
            positions.append(
                (math.copysign(90 - abs(north), lat), rng.uniform(-180, 180))
            )
        else:
            positions.append(
                (
                    lat + north,
                    (lon + east / math.cos(math.radians(lat)) + 180) % 360 - 180,
                )
            )
    return positions


def reference_connected_components(neighbours: dict) -> dict:
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


@pytest.mark.parametrize("reach", [500, 3_000_000])
def test_distance_join_has_no_missing_or_duplicate_pairs(spark, reach):
    positions = generate_positions(random.Random(reach), 400, 1500) + [
        (-40, 180),
        (-40, -180),
    ]
    points_df = create_df(
        spark,
        [(i, *position) for i, position in enumerate(positions)],
        "id int, lat double, lon double",
    )
    actual = index_by_key(join_near(points_df, points_df, reach), "id", "other_id")
    indexed = list(enumerate(positions))
    assert set(actual) == {
        (i, j) for i, a in indexed for j, b in indexed if distance_metres(a, b) <= reach
    }


@pytest.mark.parametrize("small_enough", [0, 60, 10_000])
def test_connected_components_of_path_star_and_random_graphs(
    spark, monkeypatch, small_enough
):
    monkeypatch.setattr(skew, "GROUP_ROWS", small_enough)
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(-150, 0)] + [
        (2**60, n) for n in range(1000, 1100)
    ]
    edges += [tuple(rng.sample(range(1, 200), 2)) for _ in range(110)]
    neighbours = {}
    for a, b in edges + [edge[::-1] for edge in edges]:
        neighbours.setdefault(a, []).append(b)
    actual = connected_components(
        create_df(spark, edges + edges[:5], "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_connected_components(neighbours).items()
    )


def test_density_clusters_match_brute_force(spark):
    rng = random.Random(5)
    positions = generate_positions(rng, 700, 2200)
    positions += [(5.0, 5.0)] * 50
    stops = {
        (rng.randrange(5), datetime(1900, 1, 1) + timedelta(hours=n)): pos
        for n, pos in enumerate(positions)
    }
    neighbours = {
        stop: [
            other
            for other in stops
            if distance_metres(stops[stop], stops[other]) <= 500
        ]
        for stop in stops
    }
    core = {stop for stop in stops if len({ship for ship, _ in neighbours[stop]}) >= 3}
    labels = reference_connected_components(
        {stop: core.intersection(neighbours[stop]) for stop in core}
    )

    rows = [(*stop, *pos) for stop, pos in stops.items()]
    clustered_df = cluster_stops(create_df(spark, rows, STOPS_SCHEMA))
    actual = {
        row[:2]: row[2:]
        for row in (tuple(row.values()) for row in clustered_df.toArrow().to_pylist())
    }
    assert len(actual) == len(stops) and {role for role, *_ in actual.values()} == {
        "core",
        "border",
        "noise",
    }
    for stop in stops:
        label = min(
            (labels[other] for other in neighbours[stop] if other in core), default=None
        )
        assert actual[stop] == (
            ("core" if stop in core else "border", *label)
            if label
            else ("noise", None, None)
        )


def test_cells_are_linked_when_only_non_facing_points_are_within_radius(spark):
    # Offsets in metres (north, east). The points nearest the other cell are 573 m apart; only the southern two are in range.
    offsets = [(340, 340), (5, 330), (5, 805), (340, 900)]
    rows = [
        (
            ship,
            datetime(1900, 1, day),
            north * DEGREES_PER_METRE,
            east * DEGREES_PER_METRE,
        )
        for day, (north, east) in enumerate(offsets, start=1)
        for ship in range(3)
    ]
    assert set(
        cluster_stops(create_df(spark, rows, STOPS_SCHEMA))
        .select("role", "anchor_time")
        .collect()
    ) == {("core", datetime(1900, 1, 1))}


def douglas_peucker(points: list[dict]) -> list[dict]:
    if len(points) < 3:
        return points
    (ax, ay), (bx, by) = ((point["x"], point["y"]) for point in (points[0], points[-1]))

    def distance_to_segment(point: dict) -> float:
        px = point["x"] - ax
        py = point["y"] - ay
        dx = bx - ax
        dy = by - ay
        fraction = (
            min(1, max(0, (px * dx + py * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        )
        return math.hypot(px - fraction * dx, py - fraction * dy)

    distances = [distance_to_segment(point) for point in points[1:-1]]
    max_distance = max(distances)
    if max_distance <= 500:
        return [points[0], points[-1]]
    split_index = 1 + next(
        i for i, distance in enumerate(distances) if distance >= max_distance - 1e-6
    )
    return (
        douglas_peucker(points[: split_index + 1])
        + douglas_peucker(points[split_index:])[1:]
    )


@parametrize_queries("simplify_paths", on=("sample_dir", "awkward_dir", "empty_dir"))
def test_simplified_paths_match_recursive_douglas_peucker(result, data_dir):
    chunks = run_reference_query("track_paths", data_dir).to_pylist()
    expected = [
        (c["ship"], point["seq"], c["piece"])
        for c in chunks
        for point in douglas_peucker(c["points"])
    ]
    assert sorted(
        (row["ship"], row["seq"], row["piece"]) for row in result.to_pylist()
    ) == sorted(expected)
