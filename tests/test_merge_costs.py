"""Merging reports requires few scans of the tracks. All fixes and reports are synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.made_up import create_df
from tests.test_scale import get_query_plan
from wakeline.functions import clock
from wakeline.jobs import tracks
from wakeline.operators import feed, skew
from wakeline.sources.inputs import FIX_FEED_SCHEMA
from wakeline.sources.table import Table


def make_fix(
    ship: int | None, seq: int | None, time: str | None, gear: str | None = None
) -> tuple:
    return ship, seq, 1.0, 1.0, 1.0, 1.0, time, gear


def make_report(
    report_id: int, ship: int | None, day: int | None, lat: float | None = 2.0
) -> tuple:
    return (
        report_id,
        ship,
        lat,
        2.0,
        2.0,
        2.0,
        day and datetime(2020, 1, day),
        datetime(2020, 2, 1),
    )


def with_read_count(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that is incremented each time a row is read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.sparkSession.createDataFrame(
            df.rdd.map(lambda row: read_count.add(1) or row), df.schema
        ),
        read_count,
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_change_detection_scans_tracks_once(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        make_fix(ship, day, f"010{day} 00:00:00")
        for ship in range(10)
        for day in (1, 2, 3)
    ]
    fixes_df, read_count = with_read_count(create_df(spark, rows))
    changes_df = feed.compute_track_changes(
        fixes_df,
        create_df(spark, [make_report(1, 7, 2), make_report(2, 7, 9)], FIX_FEED_SCHEMA),
    )
    assert sorted(changes_df.select("ship", "seq", "action").collect()) == [
        (7, 2, "updated"),
        (7, 4, "inserted"),
    ]
    assert read_count.value == len(rows)


def test_read_after_single_upsert_avoids_self_join(spark, output, capsys):
    table = Table(spark, output, key=["ship", "seq"])
    schema = "ship bigint, seq bigint, note string"
    table.replace(create_df(spark, [(1, 1, "old"), (1, 2, "old")], schema)).upsert(
        create_df(spark, [(1, 2, "new")], schema)
    )
    assert "LeftSemi" not in get_query_plan(table.read(), capsys)
    assert sorted(table.read().collect()) == [(1, 1, "old"), (1, 2, "new")]
    table.upsert(create_df(spark, [(1, 2, "newer")], schema))
    assert sorted(table.read().collect()) == [(1, 1, "old"), (1, 2, "newer")]


def test_merge_handles_null_keys_and_duplicate_rows(spark, output):
    jan_1, jan_2 = "0101 00:00:00", "0102 00:00:00"
    rows = [
        make_fix(1, 1, jan_1, "a"),
        make_fix(1, 1, jan_1, "a"),
        make_fix(1, 2, jan_1),
        make_fix(1, None, jan_1),
        make_fix(1, 9, None),
    ]
    rows += [make_fix(2, 5, ""), make_fix(2, 3, "0102 cut"), make_fix(None, 1, jan_1)]
    reports = [
        make_report(1, 1, 1),
        make_report(2, 1, 1, None),
        make_report(2, 1, 1, None),
        make_report(3, 1, 2),
        make_report(4, 2, 2),
    ]
    reports += [make_report(5, None, 1), make_report(6, 3, 1), make_report(7, 4, None)]
    merged_df = tracks.merge_feed(
        create_df(spark, rows), create_df(spark, reports, FIX_FEED_SCHEMA), output
    )
    assert Counter(
        merged_df.select("ship", "seq", "lat", "time", "type", "action").collect()
    ) == {
        (1, 1, None, jan_1, "a", "updated"): 2,
        (1, 2, None, jan_1, None, "updated"): 1,
        (1, None, 1.0, jan_1, None, "kept"): 1,
        (1, 9, 1.0, None, None, "kept"): 1,
        (1, 10, 2.0, jan_2, None, "inserted"): 1,
        (2, 3, 1.0, "0102 cut", None, "kept"): 1,
        (2, 5, 1.0, "", None, "kept"): 1,
        (2, 6, 2.0, jan_2, None, "inserted"): 1,
        (3, 1, 2.0, jan_1, None, "inserted"): 1,
        (None, 1, 1.0, jan_1, None, "kept"): 1,
    }


def test_formatted_month_day_is_prefix_of_formatted_time(spark):
    hourly_df = spark.range(366 * 24).selectExpr(
        "TIMESTAMP_NTZ '2020-01-01 00:59:59.9' + id * INTERVAL 1 HOUR AS at"
    )
    assert (
        hourly_df.filter(
            clock.format_month_day("at") == clock.format_time("at").substr(1, 4)
        ).count()
        == 366 * 24
    )
