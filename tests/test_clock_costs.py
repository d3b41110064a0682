"""Tests that features compute time deltas arithmetically. All tracks and times, including malformed ones, are synthetic."""

import pytest
from pyspark.sql.functions import expr

from tests.test_feature_costs import create_tracks_df
from tests.test_scale import get_query_plan
from wakeline.functions import clock
from wakeline.operators.feature_sets import GEOGRAPHIC
from wakeline.operators.features import build_split_matrix


def test_feature_plan_has_no_regex_or_timestamp_parsing(spark, capsys):
    plan = get_query_plan(
        build_split_matrix(create_tracks_df(spark), GEOGRAPHIC), capsys
    )
    assert "RLIKE" not in plan and "timestamp" not in plan


@pytest.mark.parametrize(("year", "days"), [(1900, 365), (2024, 366)])
def test_time_since_epoch_matches_parsed_timestamp(spark, year, days):
    valid_time = "1110 11:58:19"
    time_strings = [
        f"{month:02d}{day:02d} 01:02:03" for month in range(14) for day in range(33)
    ]
    time_strings += [
        valid_time[:pos] + f"{number:02d}" + valid_time[pos + 2 :]
        for pos in (5, 8, 11)
        for number in range(100)
    ]
    time_strings += [
        valid_time[:pos] + char + valid_time[pos + num_removed :]
        for pos in range(14)
        for char in " +-.:e\n\0é１"
        for num_removed in range(4)
    ]
    df = spark.createDataFrame(
        [(text,) for text in (*time_strings, "", None)], "time string"
    )
    parsed_df = clock.with_time_since_epoch(df, "elapsed", year=year).withColumn(
        "at", clock.parse_time(year=year)
    )
    rows = parsed_df.select(
        "time", expr("bigint(elapsed)"), clock.epoch_seconds("at")
    ).collect()
    assert [text for text, elapsed, parsed in rows if elapsed != parsed] == []
    assert (
        sum(
            elapsed is not None and text.endswith("01:02:03")
            for text, elapsed, _ in rows
        )
        == days
    )
