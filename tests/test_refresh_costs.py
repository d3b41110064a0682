"""Features are refreshed without recomputing the merge. All fixes and reports are synthetic."""

from tests.made_up import create_df
from tests.test_merge_costs import make_fix, make_report, with_read_count
from tests.test_scale import get_query_plan
from wakeline.jobs import tracks
from wakeline.operators import feed, skew
from wakeline.operators.features import build_features
from wakeline.sources.inputs import FIX_FEED_SCHEMA

START_TIME = "0101 00:00:00"


def test_refresh_builds_features_without_recomputing_merge(
    spark, output, capsys, monkeypatch
):
    input_dfs = []
    monkeypatch.setattr(
        tracks,
        "build_features",
        lambda df, names: input_dfs.append(df) or build_features(df, names),
    )
    tracks.refresh_features(
        create_df(spark, [make_fix(1, 1, START_TIME)]),
        create_df(spark, [make_report(1, 1, 1)], FIX_FEED_SCHEMA),
        output,
    )
    assert len(input_dfs) == 2 and not any(
        "Join" in get_query_plan(df, capsys) for df in input_dfs
    )


def test_group_sizes_are_computed_once(spark, monkeypatch):
    monkeypatch.setattr(skew, "GROUP_ROWS", 5)
    fixes_df, read_count = with_read_count(
        create_df(spark, [make_fix(min(seq, 2), seq, START_TIME) for seq in range(10)])
    )
    regular_df, skewed_df = skew.split_by_group_size(fixes_df, ["ship"], "seq")
    # One scan computes the group sizes, and another materializes the oversized group.
    assert read_count.value == 2 * 10
    assert (regular_df.count(), skewed_df.count()) == (2, 8)


def test_only_updates_are_looked_up_in_tracks(spark, monkeypatch):
    lookup_counts = []
    monkeypatch.setattr(
        feed,
        "sieve",
        lambda *args: lookup_counts.append(args[1].count()) or skew.sieve(*args),
    )
    reports_df = create_df(
        spark,
        [make_report(1, 1, 1), make_report(2, 1, 2), make_report(3, 2, 2)],
        FIX_FEED_SCHEMA,
    )
    merged_df = feed.merge_reports(
        create_df(spark, [make_fix(1, 1, START_TIME), make_fix(2, 1, START_TIME)]),
        reports_df,
    )
    assert sorted(merged_df.select("ship", "seq", "lat").collect()) == [
        (1, 1, 2.0),
        (1, 2, 2.0),
        (2, 1, 1.0),
        (2, 2, 2.0),
    ]
    assert lookup_counts == [1]


def test_refresh_handles_null_keys_and_duplicate_rows(spark, output):
    rows = [
        make_fix(1, 1, START_TIME),
        make_fix(1, 1, START_TIME),
        make_fix(1, 2, None),
        make_fix(2, 1, ""),
        make_fix(3, None, START_TIME),
        make_fix(None, 1, ""),
    ]
    reports = [
        make_report(1, 1, 1),
        make_report(1, 1, 1),
        make_report(2, 1, 2),
        make_report(3, 2, None),
        make_report(4, 3, 1),
    ]
    reports += [make_report(5, 4, 1, None), make_report(6, None, 1)]
    features_df = tracks.refresh_features(
        create_df(spark, rows), create_df(spark, reports, FIX_FEED_SCHEMA), output
    )
    assert features_df.select("ship", "fixes", "refreshed", "lat_sum").orderBy(
        "ship"
    ).collect() == [
        (None, 1, False, 1.0),
        (1, 4, True, 7.0),
        (2, 1, False, 1.0),
        (3, 2, True, 3.0),
        (4, 1, True, 0.0),
    ]
