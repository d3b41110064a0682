"""Boundary tests with hand-computed results, using synthetic tracks that sit exactly on each rule's thresholds."""

import math
from datetime import datetime, timedelta

import pytest

from tests.made_up import GILLNET, SEINE, TRAWL, write_tables
from wakeline.cli import QUERIES

NOON = datetime(1900, 6, 1, 12)
SECONDS_TO_MIDNIGHT = 12 * 3600
DAY = 24 * 3600
# Length of one degree of latitude, in metres.
METRES_PER_DEGREE = math.radians(6371000)


def time_after_noon(offset_seconds: int) -> datetime:
    return NOON + timedelta(seconds=offset_seconds)


def make_track(
    ship: int, *fixes: tuple[int, float, float | None], gear: str | None = TRAWL
) -> list[tuple]:
    """Build fix rows at a constant longitude from (seconds after noon, latitude, speed) tuples."""
    return [
        (
            ship,
            seq,
            lat,
            120.05,
            speed,
            0.0,
            f"{time_after_noon(offset_seconds):%m%d %H:%M:%S}",
            gear,
        )
        for seq, (offset_seconds, lat, speed) in enumerate(fixes, start=1)
    ]


def make_track_through_cells(
    ship: int, *cells: int, gear: str | None = TRAWL
) -> list[tuple]:
    return make_track(
        ship,
        *((600 * step, cell / 10 + 0.05, 3.0) for step, cell in enumerate(cells)),
        gear=gear,
    )


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a query runner that returns the selected columns as sorted rows, with floats rounded to three decimals."""

    def run_query(
        query: str, columns: str, train: list[tuple], test: list[tuple] = ()
    ) -> list[tuple]:
        rows = QUERIES[query](
            spark, write_tables(tmp_path, train_fixes=train, test_fixes=test)
        )
        rows = (
            rows.select(columns.split()).orderBy(columns.split()).toArrow().to_pylist()
        )
        return [
            tuple(round(v, 3) if isinstance(v, float) else v for v in row.values())
            for row in rows
        ]

    return run_query


def test_new_segment_requires_gap_over_one_hour(answer):
    fixes = make_track(
        1,
        (SECONDS_TO_MIDNIGHT - 1, 30.0, 5.0),
        (SECONDS_TO_MIDNIGHT + 3599, 31.0, 5.0),
        (SECONDS_TO_MIDNIGHT + 7200, 33.0, 5.0),
    )
    assert answer(
        "track_segments", "segment fixes metres gap_seconds gap_metres", fixes
    ) == [
        (1, 2, round(METRES_PER_DEGREE, 3), None, None),
        (2, 1, 0, 3601, round(2 * METRES_PER_DEGREE, 3)),
    ]


def test_stop_requires_half_an_hour_below_half_a_knot(answer):
    fixes = [
        *make_track(1, (0, 30.0, 0.49), (1800, 30.0, 0.0)),
        *make_track(2, (0, 30.0, 0.0), (1799, 30.0, 0.0)),
        *make_track(3, (0, 30.0, 0.0), (900, 30.0, 0.5), (1800, 30.0, 0.0)),
        *make_track(
            4,
            (SECONDS_TO_MIDNIGHT - 900, 31.0, 0.0),
            (SECONDS_TO_MIDNIGHT + 900, 32.0, 0.0),
        ),
        *make_track(5, (0, 30.0, 0.0), (3600, 30.0, 0.0), (7201, 30.0, 0.0)),
    ]
    assert answer("track_stops", "ship seconds lat", fixes) == [
        (1, 1800, 30),
        (4, 1800, 31),
        (5, 3600, 30),
    ]


def test_resampling_interpolates_gaps_up_to_one_hour(answer):
    fixes = make_track(
        1,
        (SECONDS_TO_MIDNIGHT - 1800, 30.0, 5.0),
        (SECONDS_TO_MIDNIGHT + 1800, 36.0, 5.0),
        (SECONDS_TO_MIDNIGHT + 5401, 40.0, 5.0),
    )
    expected = [
        (
            time_after_noon(SECONDS_TO_MIDNIGHT - 1800 + 600 * step),
            30 + step,
            step in (0, 6),
        )
        for step in range(7)
    ]
    assert answer("resample_tracks", "tick lat observed", fixes) == expected


def test_rolling_window_start_is_inclusive(answer):
    fixes = make_track(
        1,
        (SECONDS_TO_MIDNIGHT - 10, 30.0, 8.0),
        (SECONDS_TO_MIDNIGHT + 3590, 30.0, 2.0),
        (SECONDS_TO_MIDNIGHT + 3591, 30.0, 4.0),
    )
    rolling_stats = [
        row[1:]
        for row in answer("rolling_speed", "fix_time n v_mean v_max v_std", fixes)
    ]
    assert rolling_stats == [(1, 8, 8, None), (2, 5, 8, 4.243), (2, 3, 4, 1.414)]


def test_position_jump_requires_speed_over_fifty_knots(answer):
    # At fifty knots, covering one degree of latitude takes 4322.9 seconds.
    fixes = make_track(1, (0, 30.0, 5.0), (4323, 31.0, 5.0), (4323 + 4322, 32.0, 5.0))
    assert answer("position_jumps", "prev_seq seq seconds knots", fixes) == [
        (2, 3, 4322, 50.011)
    ]


def test_cell_transitions_exclude_gaps_over_one_hour(answer):
    fixes = make_track(1, (0, 30.05, 5.0), (3600, 30.15, 5.0), (7201, 30.25, 5.0))
    fixes += make_track_through_cells(2, 300, 300, 301) + make_track_through_cells(
        3, 300, 305
    )
    transitions = answer(
        "cell_transitions", "from_lat to_lat moves vessels share", fixes
    )
    assert transitions == [(300, 301, 2, 2, 0.667), (300, 305, 1, 1, 0.333)]


def test_class_shares_are_leave_one_out(answer):
    train = (
        make_track_through_cells(1, 300, 300, 301)
        + make_track_through_cells(2, 300, gear=SEINE)
        + make_track_through_cells(3, 301, 302, gear=GILLNET)
    )
    train += make_track_through_cells(4, 300, gear=None) + make_track_through_cells(
        5, 309
    )
    shares = answer(
        "cell_class_shares",
        "split ship share_trawl share_seine",
        train,
        make_track_through_cells(7, 300),
    )
    assert shares == [
        ("test", 7, 0.5, 0.5),
        ("train", 1, 0, 0.5),
        ("train", 2, 1, 0),
        ("train", 3, 1, 0),
        ("train", 4, 0.5, 0.5),
        ("train", 5, None, None),
    ]


def test_fishing_effort_counts_one_to_six_knots_inclusive(answer):
    speeds = {1: 0.99, 2: 1.0, 3: 6.0, 4: 6.01}
    fixes = [
        fix
        for ship, speed in speeds.items()
        for fix in make_track(ship, *((t, 30.05, speed) for t in (0, 3600, 7201)))
    ]
    assert answer(
        "fishing_effort_grid", "cell_lat month type vessels seconds", fixes
    ) == [(300, 6, TRAWL, 2, 7200)]


def test_hourly_bucket_end_is_exclusive(answer):
    fixes = make_track(
        1, (0, 30.0, 0.49), (3599, 30.0, 0.5), (3600, 30.0, 50.0), (3601, 30.0, 50.1)
    )
    assert answer("class_hourly_activity", "hour v_mean still_share", fixes) == [
        (12, 0.495, 0.5),
        (13, 50, 0),
    ]


def test_drift_ks_statistic_handles_ties(answer):
    def make_single_fix_tracks(*latitudes: float) -> list[tuple]:
        return [
            fix
            for ship, lat in enumerate(latitudes)
            for fix in make_track(ship, (0, lat, 1.0))
        ]

    drift = dict(
        answer(
            "feature_drift",
            "name ks",
            make_single_fix_tracks(1.0, 2.0, 2.0, 3.0),
            make_single_fix_tracks(2.0, 4.0),
        )
    )
    assert (drift["lat"], drift["lon"], drift["v_std"]) == (0.5, 0, None)


def test_similarity_ties_are_broken_by_ship_id(answer):
    # Ships 9 and 8 tie on Jaccard similarity, at 1/2 and 2/4. The other overlapping ships all score 1/3.
    train = (
        make_track_through_cells(9, 300)
        + make_track_through_cells(8, 300, 301, 302, 303)
        + make_track_through_cells(10, 350)
    )
    train += [
        fix
        for ship in range(7, 0, -1)
        for fix in make_track_through_cells(ship, 300, 310 + ship)
    ]
    ranked = answer(
        "similar_tracks",
        "rank train_ship shared jaccard",
        train,
        make_track_through_cells(1, 300, 301, 301),
    )
    assert ranked == [
        (1, 8, 2, 0.5),
        (2, 9, 1, 0.5),
        (3, 1, 1, 0.333),
        (4, 2, 1, 0.333),
        (5, 3, 1, 0.333),
    ]


def test_trips_end_in_port_or_after_gap_over_one_day(answer):
    def make_stop(start_seconds: int, lat: float) -> list[tuple]:
        return [(start_seconds, lat, 0.0), (start_seconds + 1800, lat, 0.0)]

    fixes = [
        fix
        for ship in (2, 3)
        for fix in make_track(ship, *make_stop(0, 30.0), *make_stop(9000, 33.0))
    ]
    outbound_fixes = [(3600, 31.0, 1.0), (3600 + DAY, 32.0, None)]
    slow_fix = (3 * DAY, 34.0, 0.99)
    fix_after_gap = (4 * DAY + 1, 35.0, 2.0)
    fixes += make_track(
        1,
        *make_stop(0, 30.0),
        *outbound_fixes,
        *make_stop(2 * DAY, 33.0),
        slow_fix,
        fix_after_gap,
    )
    columns = "ship trip start_time fixes metres from_anchor_time to_anchor_time"
    assert answer("fishing_trips", columns, fixes) == [
        (
            1,
            1,
            time_after_noon(3600),
            2,
            round(METRES_PER_DEGREE, 3),
            time_after_noon(0),
            time_after_noon(2 * DAY),
        ),
        (1, 2, time_after_noon(4 * DAY + 1), 1, 0, None, None),
    ]
