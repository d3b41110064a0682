import math
from datetime import datetime

import pytest
from pyspark.sql.functions import array

from tests.made_up import INF, NAN, create_df
from wakeline.functions import clock, geo, readings, statistics


def evaluate(spark, expression, schema, *rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        create_df(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_parse_time_returns_null_for_invalid_or_malformed_input(spark):
    invalid_times = [
        "0229 11:58:19",
        "1131 00:00:00",
        "1110 24:00:00",
        "1110 11:58:60",
        "1110 11:58:19 ",
        "",
        None,
    ]
    parsed = evaluate(
        spark, clock.parse_time(), "time string", "1110 11:58:19", *invalid_times
    )
    assert parsed == [datetime(1900, 11, 10, 11, 58, 19)] + [None] * len(invalid_times)


def test_parse_time_accepts_leap_year(spark):
    parsed = evaluate(
        spark, clock.parse_time(year=2024), "time string", "0229 01:02:03"
    )
    assert parsed == [datetime(2024, 2, 29, 1, 2, 3)]


def test_clock_functions_ignore_daylight_saving_and_round_down_before_1970(spark):
    inputs = (
        "at timestamp_ntz",
        datetime(2026, 3, 8, 2, 35, 7, 500),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    )
    assert evaluate(spark, clock.format_time("at"), *inputs) == [
        "0308 02:35:07",
        "1231 23:59:59",
    ]
    assert evaluate(spark, clock.epoch_seconds("at"), *inputs) == [1772937307, -1]
    assert evaluate(spark, clock.epoch_micros("at"), *inputs) == [
        1772937307000500,
        -500_000,
    ]
    expected_starts = [datetime(2026, 3, 8, 2, 30), datetime(1969, 12, 31, 23, 50)]
    assert evaluate(spark, clock.period_start("at", 600), *inputs) == expected_starts


def test_mercator_matches_known_points(spark):
    point = array(geo.MERCATOR.x(), geo.MERCATOR.y())
    projected = evaluate(
        spark,
        point,
        "lat double, lon double",
        (0, 0),
        (30, 120),
        (-45, -73.5),
        (90, INF),
    )
    assert projected[0] == pytest.approx([0, 0], abs=1e-6)
    assert projected[1] == pytest.approx([13358338.895193, 3482189.085364], abs=1e-6)
    assert projected[2] == pytest.approx([-8181982.573306, -5591295.918490], abs=1e-6)
    assert projected[3] == [None, None]


def test_mercator_is_true_to_scale_at_standard_parallel(spark):
    projection = geo.Mercator(true_scale_lat=60, central_lon=10)
    assert evaluate(spark, projection.x(), "lon double", 10, 11) == pytest.approx(
        [0, 55800.0], abs=0.1
    )


def test_great_circle_distance(spark):
    distance = geo.great_circle_metres("a", "b", "c", "d")
    legs = (0, 179.5, 0, -179.5), (8, 0, -8, 180), (5, 5, 5, 5), (None, 0, 0, 0)
    half_circumference = math.pi * geo.EARTH_RADIUS
    metres = evaluate(spark, distance, "a double, b double, c double, d double", *legs)
    assert metres == [
        pytest.approx(half_circumference / 180),
        pytest.approx(half_circumference),
        0,
        None,
    ]


def test_turn_angle_wraps_at_360_degrees(spark):
    headings = (350, 10), (360, 0), (0, 180), (None, 5)
    assert evaluate(
        spark, geo.turn_angle("a", "b"), "a double, b double", *headings
    ) == [20, 0, 180, None]


def test_cell_indices_round_down_and_ids_round_trip(spark):
    df = create_df(
        spark, [(27.45, -0.02), (-89.99, -180), (89.99, 180)], "lat double, lon double"
    )
    cells = (
        df.withColumn("id", geo.cell_id())
        .select(geo.cell_token(), *geo.decode_cell_id("id"), "id")
        .collect()
    )
    assert [row[:3] for row in cells] == [
        ("274_-1", 274, -1),
        ("-900_-1800", -900, -1800),
        ("899_1800", 899, 1800),
    ]
    assert all(0 <= row.id < geo.NUM_CELL_IDS for row in cells)


def test_position_validity_is_never_null(spark):
    positions = (
        (0, 1),
        (89.9, -180),
        (0, -0.0),
        (90, 0),
        (1, 181),
        (NAN, 1),
        (1, NAN),
        (None, 1),
    )
    assert (
        evaluate(
            spark, readings.is_valid_position(), "lat double, lon double", *positions
        )
        == [True] * 2 + [False] * 6
    )


def test_constant_series_has_exactly_zero_variance_across_partitions(spark):
    constant_df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "124.026D AS a", "double(id) AS b"
    )
    aggregates = (
        statistics.sample_std("a"),
        statistics.sample_skew("a"),
        statistics.covariance("a", "b"),
    )
    assert tuple(
        constant_df.agg(*aggregates, statistics.correlation("a", "b")).first()
    ) == (0, 0, 0, None)


def test_truncate_to_bits_preserves_order_and_approximate_value(spark):
    values = [
        -INF,
        -1e300,
        -124.026,
        -1e-7,
        0.0,
        5e-324,
        0.999999999,
        1.0,
        124.026,
        124.04,
        1e300,
    ]
    truncated = evaluate(spark, statistics.truncate_to_bits("x"), "x double", *values)
    assert truncated == sorted(truncated)
    assert truncated == pytest.approx(values, rel=2**-13)
