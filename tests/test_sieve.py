from datetime import datetime

import pytest

from tests.made_up import create_df
from wakeline.operators import feed, skew
from wakeline.sources.inputs import FIX_FEED_SCHEMA


@pytest.mark.parametrize("words", [1, 2**19])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    df = spark.range(1000).selectExpr("id", "nullif(id, 0) AS ship")
    split_dfs = skew.sieve(df, df.filter("id < 30"), "ship")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in split_dfs
    )
    assert set(range(30)) <= set(candidate_ids) and len(candidate_ids) < 500
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))


def test_fixes_are_filtered_to_reported_days_before_join(spark, monkeypatch):
    join_input_counts = []

    def join_spy(df, *args):
        join_input_counts.append(df.count())
        return skew.join_lookup(df, *args)

    monkeypatch.setattr(feed, "join_lookup", join_spy)
    rows = [
        (ship, day, 1.0, 1.0, 1.0, 1.0, f"010{day} 00:00:00", None)
        for ship in range(50)
        for day in (1, 2)
    ]
    reports_df = create_df(
        spark,
        [(1, 7, 2.0, 2.0, 2.0, 2.0, datetime(2020, 1, 2), datetime(2020, 1, 2))],
        FIX_FEED_SCHEMA,
    )
    changes_df = feed.compute_track_changes(create_df(spark, rows), reports_df).select(
        "ship", "seq", "lat", "action"
    )
    assert (
        changes_df.collect() == [(7, 2, 2.0, "updated")] and max(join_input_counts) == 1
    )
