"""Tests that encounter detection prunes isolated vessels before the join. All vessels and positions are synthetic."""

import random
from datetime import datetime
from itertools import combinations

import pytest

from tests.compare import index_by_key
from tests.made_up import NAN, create_df
from tests.test_spatial import distance_metres, generate_positions
from wakeline.operators import proximity, skew
from wakeline.operators.quality import clean_fixes


def make_track(
    ship: int | None, lat: float | None, lon: float, hours=(1, 2, 3)
) -> list[tuple]:
    return [
        (ship, hour, lat, lon, 5.0, 0.0, f"0101 0{hour}:05:00", None) for hour in hours
    ]


def run_encounters(spark, fixes: list[tuple], **kwargs) -> dict:
    return index_by_key(
        proximity.find_encounters(clean_fixes(create_df(spark, fixes)), **kwargs),
        "ship_a",
        "ship_b",
    )


@pytest.fixture
def joined(monkeypatch):
    """Capture the positions passed to the distance join."""
    positions = []
    original_join_near = proximity.join_near

    def spy_join_near(left, *args, **kwargs):
        positions.extend(left.collect())
        return original_join_near(left, *args, **kwargs)

    monkeypatch.setattr(proximity, "join_near", spy_join_near)
    return positions


def test_isolated_vessels_are_pruned_before_distance_join(spark, joined):
    isolated_fixes = [
        fix
        for ship in range(10, 60)
        for fix in make_track(ship, 31 + ship % 5 / 10, 120 + ship // 5 / 10)
    ]
    assert set(
        run_encounters(
            spark,
            make_track(1, 30.0, 120.0)
            + make_track(2, 30.001, 120.001)
            + isolated_fixes,
        )
    ) == {(1, 2)}
    assert sorted(position.ship for position in joined) == [1, 1, 1, 2, 2, 2]


@pytest.mark.parametrize(
    ("reach", "spread"), [(500, 3000), (500, 300), (3_000_000, 3000)]
)
def test_encounters_match_brute_force_worldwide(spark, reach, spread):
    positions = list(
        enumerate(
            [
                *generate_positions(random.Random(spread), 300, spread),
                (10.0, 180.0),
                (10.0, -180.0),
            ]
        )
    )
    fixes = [
        fix
        for ship, position in positions
        for fix in make_track(ship, *position, hours=[1])
    ]
    expected_pairs = {
        (a, b)
        for (a, pos_a), (b, pos_b) in combinations(positions, 2)
        if distance_metres(pos_a, pos_b) <= reach
    }
    assert (
        set(run_encounters(spark, fixes, metres=reach, min_slots=1)) == expected_pairs
    )


def test_oversized_time_slot_is_joined_without_pruning(spark, joined, monkeypatch):
    monkeypatch.setattr(skew, "GROUP_ROWS", 10)
    hot_slot_fixes = [
        fix
        for ship in range(10, 30)
        for fix in make_track(ship, float(ship), 100.0, hours=[2])
    ]
    encounters = run_encounters(
        spark,
        make_track(1, 30.0, 120.0)
        + make_track(2, 30.001, 120.0)
        + make_track(3, 40.0, 120.0)
        + hot_slot_fixes,
    )
    assert {pair: row.slots for pair, row in encounters.items()} == {(1, 2): 3}
    assert (
        sorted(position.slot.hour for position in joined)
        == [1] * 2 + [2] * 23 + [3] * 2
    )


def test_skewed_time_slot_is_not_sorted_in_single_task(spark, joined, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    hot_slot_fixes = [
        fix
        for ship in range(10, 30)
        for fix in make_track(ship, float(ship), 100.0, hours=[2])
    ]
    sparse_fixes = [
        (1, n, 1.0, 1.0, 5.0, 0.0, f"02{n // 10 + 1:02d} 0{n % 10}:00:00", None)
        for n in range(180)
    ]
    assert run_encounters(spark, hot_slot_fixes + sparse_fixes) == {}
    assert sorted(position.ship for position in joined) == list(range(10, 30))


def test_deduplicates_to_earliest_valid_fix_per_vessel_and_slot(spark):
    fixes = [
        fix for ship in (1, 1, 2, 3, 4, None) for fix in make_track(ship, 30.0, 120.0)
    ]
    fixes += make_track(5, None, 120.0) + make_track(6, NAN, 120.0)
    fixes += [
        (2, 4, 35.0, 120.0, 0.0, 0.0, "0101 01:00:00", None),
        (2, 5, 35.0, 120.0, None, 0.0, "0101 02:00:00", None),
        (2, 6, 35.0, 120.0, 5.0, 0.0, None, None),
        (2, None, 35.0, 120.0, 5.0, 0.0, "0101 03:00:00", None),
        # Ship 3 is far away at the start of the slot, and ship 4 is stationary in its lowest-seq record.
        (3, 4, 35.0, 120.0, 5.0, 0.0, "0101 01:00:00", None),
        (4, 0, 30.0, 120.0, 0.0, 0.0, "0101 01:05:00", None),
    ]
    first_slot = datetime(1900, 1, 1, 1)
    last_slot = datetime(1900, 1, 1, 3)
    assert list(run_encounters(spark, fixes).values()) == [
        (1, 2, 3, first_slot, last_slot, 0.0)
    ]
    assert run_encounters(spark, []) == {}
