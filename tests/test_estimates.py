"""Tests that approximate results stay within their error bounds relative to exact results."""

import numpy as np
import pytest

from tests.compare import (
    assert_same_rows,
    index_by_key,
    parametrize_queries,
    run_reference_query,
)
from tests.made_up import create_df
from wakeline.functions.readings import READING_COLUMNS
from wakeline.learning import neighbours
from wakeline.operators import sketches
from wakeline.operators.feature_sets import GEOGRAPHIC


@pytest.fixture
def fixes(data_dir):
    return (
        run_reference_query("measured_fixes", data_dir)
        .to_pandas()
        .query("split == 'train'")
    )


@parametrize_queries("vessel_quartiles_approx")
def test_approx_quartiles_are_within_one_percent_rank_error(result, fixes):
    tracks = dict(list(fixes.groupby("ship")))
    assert len(result) == len(tracks) * len(READING_COLUMNS)
    for row in result.to_pylist():
        values = tracks[row["ship"]][row["measure"]].dropna().to_numpy()
        assert row["n"] == len(values) and (row["q50"] is None) == (row["n"] == 0)
        for quantile in (0.25, 0.5, 0.75) if row["n"] else ():
            estimate = row[f"q{quantile * 100:.0f}"]
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


@parametrize_queries("cell_vessel_counts_approx")
def test_vessel_counts_are_exact_in_low_cardinality_cells(result, fixes):
    valid_fixes = fixes[fixes.valid & fixes.fix_time.notna()]
    expected = {}
    for month in (valid_fixes.fix_time.dt.month, valid_fixes.ship * 0):
        groups = valid_fixes.groupby(
            [np.floor(valid_fixes.lat * 10), np.floor(valid_fixes.lon * 10), month]
        ).ship
        expected |= dict(zip(groups.size().index, zip(groups.size(), groups.nunique())))
    assert {
        tuple(row[:3]): tuple(row[3:]) for row in result.to_pandas().to_numpy()
    } == expected


def test_high_cardinality_vessel_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    fixes_df = spark.range(60_000).selectExpr(
        "id % 40000 AS ship",
        "1D AS lat",
        "1D AS lon",
        "if(id < 30000, '1101 00:00:00', '1201 00:00:00') AS time",
    )
    duplicated_df = fixes_df.union(fixes_df).repartition(3)
    counts_df, duplicated_counts_df = (
        sketches.vessel_counts(sketches.cell_month_summaries(df))
        for df in (fixes_df, duplicated_df)
    )
    estimates = dict(counts_df.select("month", "vessels").collect())
    assert estimates == pytest.approx({0: 40_000, 11: 30_000, 12: 30_000}, rel=0.05)
    assert_same_rows(duplicated_counts_df.drop("fixes"), counts_df.drop("fixes"))


@parametrize_queries("frequent_positions_approx")
def test_frequent_positions_are_within_error_bounds(result, fixes):
    exact = (fixes[["lat", "lon"]].dropna() + 0.0).value_counts()
    estimates = {(row["lat"], row["lon"]): row for row in result.to_pylist()}
    total = exact.sum()
    assert (
        set(exact[exact >= total / 5000].index)
        <= set(estimates)
        <= set(exact[exact >= total / 10_000].index)
    )
    assert all(
        row["total"] == total and abs(row["fixes"] - exact[position]) <= total / 10_000
        for position, row in estimates.items()
    )


def test_frequent_positions_when_cardinality_exceeds_sketch_capacity(spark):
    # Of 400,000 fixes, 500 positions occur 80 times each, 500 occur 39 times each, and all others are unique.
    lon_expr = "CASE WHEN id < 40000 THEN id % 500 WHEN id < 59500 THEN 500 + id % 500 ELSE id END / 1e4 AS lon"
    fixes_df = (
        spark.range(400_000).repartition(4, "id").selectExpr("1D AS lat", lon_expr)
    )
    rows = sketches.frequent_positions(fixes_df).collect()
    assert sorted(row.lon for row in rows) == [n / 1e4 for n in range(500)]
    assert all(abs(row.fixes - 80) <= 40 for row in rows)


def assert_neighbour_recall(
    matches: list[dict], query_vectors: dict, train_vectors: dict, k: int = 5
) -> None:
    points = np.array(list(train_vectors.values()))
    hits = 0
    assert (
        len({(row["ship"], row["train_ship"]) for row in matches})
        == len(matches)
        == len(query_vectors) * min(k, len(train_vectors))
    )
    for row in matches:
        query = query_vectors[row["ship"]]
        assert row["distance"] == pytest.approx(
            np.linalg.norm(query - train_vectors[row["train_ship"]]), abs=1e-6
        )
        hits += (
            row["distance"]
            <= np.sort(np.linalg.norm(points - query, axis=1))[:k][-1] + 1e-6
        )
    assert hits >= 0.93 * len(matches)


@parametrize_queries("similar_vessels_approx")
def test_similar_vessels_meet_recall_threshold(result, data_dir):
    matrix = (
        run_reference_query("design_matrix", data_dir)
        .to_pandas()
        .set_index(["split", "ship"])
    )
    values = matrix[list(GEOGRAPHIC)].astype(float)
    z_scores = (
        (values - values.loc["train"].mean()) / values.loc["train"].std()
    ).fillna(0)
    test, train = (
        dict(zip(z_scores.loc[split].index, z_scores.loc[split].to_numpy()))
        for split in ("test", "train")
    )
    assert_neighbour_recall(result.to_pylist(), test, train)


@pytest.mark.parametrize("vessels", [3, 900])
def test_neighbour_recall_on_random_vectors_with_many_duplicates(
    spark, monkeypatch, vessels
):
    monkeypatch.setattr(neighbours, "TILE_VESSELS", 40)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(vessels + 100, 20)) * (
        rng.random((vessels + 100, 1)) > 1 / 3
    )
    train_vectors = dict(enumerate(vectors[:vessels]))
    query_vectors = dict(enumerate(vectors[vessels:]))
    tables = (
        create_df(
            spark, list(vectors_by_ship.items()), "ship bigint, vector array<double>"
        )
        for vectors_by_ship in (query_vectors, train_vectors)
    )
    matches = index_by_key(neighbours.nearest_neighbours(*tables), "ship", "rank")
    assert_neighbour_recall(
        [row.asDict() for row in matches.values()], query_vectors, train_vectors
    )
