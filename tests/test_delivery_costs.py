"""Tests that selecting each vessel's latest file does not shuffle the fixes. All deliveries are synthetic."""

import pytest

from tests.test_scale import get_query_plan
from wakeline.operators import skew
from wakeline.operators.quality import keep_latest_deliveries

SCHEMA = "folder string, ship bigint, path string, delivered_at int, seq bigint"


def test_no_shuffle_when_vessel_count_exceeds_broadcast_limit(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    latest_rows = [
        ("train", ship, f"{ship}.csv", 2, seq) for ship in range(50) for seq in (1, 2)
    ]
    fixes_df = keep_latest_deliveries(
        spark.createDataFrame([*latest_rows, ("train", 7, "old.csv", 1, 1)], SCHEMA)
    )
    assert ") Exchange" not in get_query_plan(fixes_df, capsys)
    assert sorted(fixes_df.collect()) == latest_rows


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_multi_vessel_file_is_superseded_per_vessel(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    expected_rows = [
        ("test", 1, "c", None, 1),
        ("train", 1, "b", 1, 1),
        ("train", 2, "a", 1, 2),
        ("train", 2, "a", 1, 2),
    ]
    dropped_rows = [
        ("train", 1, "a", 1, 1),
        ("train", 2, "z", None, 1),
        ("train", None, "a", 1, 3),
        (None, 3, "d", 1, 1),
    ]
    assert (
        sorted(
            keep_latest_deliveries(
                spark.createDataFrame(expected_rows + dropped_rows, SCHEMA)
            ).collect()
        )
        == expected_rows
    )
