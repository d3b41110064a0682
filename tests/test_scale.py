"""Tests for the query plan properties needed to scale to very large and heavily skewed input."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from wakeline.cli import QUERIES
from wakeline.functions.readings import READING_COLUMNS
from wakeline.operators import density, overlap, sketches, skew
from wakeline.operators.movement import with_legs
from wakeline.operators.ordering import FILE_ORDER, with_position, with_previous
from wakeline.operators.quality import clean_fixes


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_share(df) -> float:
    # Hash every column so that column pruning cannot optimise away the plan under test.
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash("*"))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def one_long_track(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    time_expr = "date_format(timestamp_seconds(id * 20), 'MMdd HH:mm:ss') AS time"
    reading_exprs = [f"1D AS {column}" for column in READING_COLUMNS]
    return session.range(500_000).selectExpr(
        "id div 1000000 AS ship", "id AS seq", *reading_exprs, time_expr
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: with_previous(df.drop("time"), FILE_ORDER, ["seq"]), id="lag"
        ),
        pytest.param(
            lambda df: with_position(df.drop("time"), FILE_ORDER, "place"),
            id="numbering",
        ),
        pytest.param(lambda df: with_legs(clean_fixes(df)), id="legs"),
    ],
)
@pytest.mark.parametrize("spacing", [1, 20_000])
def test_long_track_is_distributed_across_partitions(one_long_track, operator, spacing):
    assert (
        largest_partition_share(
            operator(one_long_track.withColumn("seq", col("seq") * spacing))
        )
        < 0.3
    )


@pytest.mark.parametrize("spacing", [20_000, 2**44])
def test_sparse_sequence_numbers_preserve_order(one_long_track, spacing):
    fixes_df = one_long_track.filter("seq < 50000").selectExpr(
        "ship", "seq AS line", f"(seq - 9) * {spacing} AS seq"
    )
    numbered_df = with_position(
        with_previous(fixes_df, FILE_ORDER, ["line"]), FILE_ORDER, "place"
    )
    assert (
        numbered_df.filter(
            "place = line + 1 AND coalesce(prev_line, -1) = line - 1"
        ).count()
        == 50_000
    )


def test_frequent_positions_are_merged_in_parallel(one_long_track):
    assert (
        largest_partition_share(
            sketches.frequent_positions(
                one_long_track.selectExpr("lat", "seq % 999 AS lon")
            )
        )
        < 0.3
    )


def test_single_hot_cell_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    pair_counts, original_best = [], overlap._best
    monkeypatch.setattr(
        overlap,
        "_best",
        lambda df, *args: pair_counts.append(df.count()) or original_best(df, *args),
    )
    vessels_df = spark.range(1500).selectExpr(
        "if(id < 1000, 'train', 'test') AS split", "id AS ship"
    )
    fixes_df = vessels_df.selectExpr(
        "*", "stack(2, 1D, 1D, 2D, ship / 10 + 0.05D) AS (lat, lon)"
    )
    assert dict(
        overlap.find_top_k_overlaps(fixes_df).groupBy("train_ship").count().collect()
    ) == dict.fromkeys(range(5), 500)
    assert max(pair_counts) < 50 * 500


def test_dense_clusters_just_outside_radius_are_compared_in_parallel(
    one_long_track, monkeypatch
):
    partition_shares = []

    def join_spy(*args):
        partition_shares.append(
            largest_partition_share(joined_df := skew.join_in_tiles(*args))
        )
        return joined_df

    monkeypatch.setattr(skew, "TILE_ROWS", 50)
    monkeypatch.setattr(density, "join_in_tiles", join_spy)
    # Two parallel lines of stops run north-east, 525 m apart. Their bounding boxes are only 423 m apart.
    position_exprs = [
        "0.0001D + seq * 3.5e-7 AS lat",
        "0.0017D + seq * 3.5e-7 + seq % 2 * 0.0066 AS lon",
    ]
    stops_df = one_long_track.filter("seq < 8000").selectExpr(
        "seq AS ship", "localtimestamp() AS start_time", *position_exprs
    )
    assert dict(
        density.cluster_stops(stops_df).groupBy("anchor_ship").count().collect()
    ) == {0: 4000, 1: 4000}
    assert partition_shares[0] < 0.3


def test_split_by_group_size_isolates_hot_key_but_not_uniform_groups(one_long_track):
    fixes_df = one_long_track.selectExpr(
        "if(seq % 3 = 0, -1, seq % 100) AS ship", "seq % 6 AS even", "seq"
    )
    regular_df, skewed_df = skew.split_by_group_size(fixes_df, ["ship"], "seq")
    assert (
        regular_df.filter("ship >= 0").count(),
        skewed_df.filter("ship = -1").count(),
    ) == (333_333, 166_667)
    assert skew.split_by_group_size(fixes_df, ["even"], "seq")[1] is None


def test_large_lookup_is_salted_instead_of_broadcast(
    one_long_track, capsys, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    fixes_df = one_long_track.select("ship", "seq")
    joined_df = skew.join_lookup(
        fixes_df, fixes_df.groupBy("ship").count(), ["ship"], "inner", "seq"
    )
    assert "SortMergeJoin" in get_query_plan(joined_df, capsys)
    assert largest_partition_share(joined_df) < 0.3


def test_feature_table_uses_one_shuffle_and_no_join(spark, sample_dir, capsys):
    plan = get_query_plan(QUERIES["vessel_features"](spark, sample_dir), capsys)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert not re.search("Join|Python|Arrow", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    time_profile_plan = get_query_plan(
        QUERIES["vessel_time_profile"](spark, sample_dir), capsys
    )
    assert "ReadSchema: struct<ship:bigint,time:string>" in time_profile_plan
    assert "LessThan(lat,90.0)" in get_query_plan(
        QUERIES["rolling_speed"](spark, sample_dir), capsys
    )
