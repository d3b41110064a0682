"""Tests for unsupervised learning: embeddings, clustering, activity states and track shapes."""

import cmath
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.compare import (
    assert_same_rows,
    index_by_key,
    parametrize_queries,
    run_reference_query,
)
from tests.made_up import create_df
from wakeline.cli import QUERIES
from wakeline.jobs.unsupervised import embed_tracks
from wakeline.learning import behaviour, skipgram
from wakeline.learning.clustering import k_means
from wakeline.operators.paths import cell_sentences
from wakeline.operators.quality import clean_fixes
from wakeline.sources.inputs import union_splits


def format_step_time(step: int) -> str:
    return f"{datetime(1900, 6, 1) + timedelta(minutes=10 * step):%m%d %H:%M:%S}"


@parametrize_queries(
    "blend_learners",
    "cell_vessel_counts_approx",
    "classify_second_learner",
    "classify_vessels_carry",
    "cluster_vessels",
    "explain_predictions",
    "fix_activity_states",
    "flag_gear_mismatches",
    "frequent_positions_approx",
    "retrain_and_promote",
    "similar_vessels_approx",
    "stratified_folds",
    "track_embeddings",
    "track_shape_clusters",
    on=("empty_dir",),
)
def test_empty_tables_give_empty_results(result):
    assert len(result) == 0


@parametrize_queries("track_embeddings", "cluster_vessels", on=("sample_dir",))
def test_results_are_deterministic(spark, result, query, sample_dir):
    assert_same_rows(QUERIES[query](spark, sample_dir), result, tolerance=0)


@parametrize_queries("track_embeddings", on=("sample_dir",))
def test_vessels_with_shared_cells_have_similar_embeddings(result, sample_dir):
    result_pdf = result.to_pandas().set_index(["split", "ship"])
    cells_pdf = (
        run_reference_query("vessel_cells", sample_dir).to_pandas().assign(visited=1)
    )
    visits = cells_pdf.pivot(
        index=["split", "ship"], columns=["cell_lat", "cell_lon"], values="visited"
    ).fillna(0)
    vectors = np.stack(result_pdf.loc[visits.index].vector)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.triu_indices(len(unit_vectors), 1)
    cosine = (unit_vectors @ unit_vectors.T)[pairs]
    shares_cell = (visits @ visits.T).to_numpy()[pairs] > 0
    assert cosine[shares_cell].mean() > cosine[~shares_cell].mean() + 0.1


def test_word_vectors_cluster_by_topic_regardless_of_partitioning(spark, monkeypatch):
    rng = random.Random(0)
    corpus = [
        ([f"{topic}{rng.randrange(10)}" for _ in range(12)],) for topic in "abcde" * 40
    ] + [(["z"],)]
    sentences_df = spark.createDataFrame(corpus, "words array<string>").selectExpr(
        "words", "0 AS repeated"
    )
    config = skipgram.SkipGramConfig(dimensions=8, seed=1)
    embeddings = skipgram.learn_vectors(sentences_df, config).toArrow().sort_by("word")
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in embeddings["vector"].to_pylist()]
    )
    cosine = (unit_vectors @ unit_vectors.T)[:50, :50]
    same_topic = np.kron(np.eye(5), np.ones((10, 10))) > 0
    assert len(unit_vectors) == 51 and np.isfinite(unit_vectors).all()
    assert cosine[same_topic].min() > 0.9 and cosine[~same_topic].max() < 0.5

    monkeypatch.setattr(skipgram, "_POINTS_AT_ONCE", 1)
    assert_same_rows(
        skipgram.learn_vectors(sentences_df.repartition(3), config),
        embeddings,
        tolerance=0,
    )


@pytest.mark.parametrize("piece", [2, 7, 1000])
def test_pairs_are_counted_across_sentence_chunks(spark, piece):
    rng = random.Random(piece)
    rows = [
        (1, seq, rng.randrange(1, 9) + 0.05, 1.05, *[None] * 4) for seq in range(28)
    ]
    fixes_df = union_splits(create_df(spark, rows), create_df(spark, []))
    words = cell_sentences(fixes_df).first().words
    expected = Counter()
    for i, word in enumerate(words):
        for j, context in enumerate(words):
            expected[word, context] += max(0, 4 - abs(i - j)) * (i != j)
    pairs_df = skipgram.count_pairs(
        cell_sentences(fixes_df, piece, overlap=3), window=3
    )
    assert (
        Counter(
            {(word, context): weight for word, context, weight in pairs_df.collect()}
        )
        == expected
    )


def test_track_embedding_is_mean_of_cell_embeddings(spark, output):
    tracks = {
        1: [10, 10, 20],
        2: [20, 10, 10, 10, 20, 10],
        3: [10],
        4: [20],
        5: [None, 91],
    }
    rows = [
        (ship, seq, lat, 1.0, *[None] * 4)
        for ship, lats in tracks.items()
        for seq, lat in enumerate(lats)
    ]
    fixes_df = create_df(spark, rows)
    actual = index_by_key(embed_tracks(fixes_df, create_df(spark, []), output), "ship")
    assert [actual[ship].tokens for ship in tracks] == [3, 6, 1, 1, 0]
    assert (
        actual[1].vector
        == actual[2].vector
        == pytest.approx((2 * np.array(actual[3].vector) + actual[4].vector) / 3)
    )
    assert actual[5].vector == [0] * 16


@parametrize_queries("cluster_vessels")
def test_speed_clusters_are_a_k_means_solution(result, data_dir):
    fixes_pdf = (
        run_reference_query("all_fixes", data_dir)
        .to_pandas()
        .query("split == 'train' and 0 <= v <= 50")
    )
    profiles = (
        np.floor(fixes_pdf.v)
        .clip(upper=11)
        .groupby(fixes_pdf.ship)
        .value_counts(normalize=True)
        .unstack(fill_value=0)
    )
    result_pdf = result.to_pandas().set_index("ship").sort_index()
    assert list(result_pdf.index) == list(profiles.index) and list(
        result_pdf.cluster.unique()
    ) == [0, 1, 2]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None]
        - profiles.groupby(result_pdf.cluster).mean().to_numpy(),
        axis=2,
    )
    assert np.allclose(
        result_pdf.distance, distances[np.arange(len(result_pdf)), result_pdf.cluster]
    )
    assert np.allclose(result_pdf.distance, distances.min(axis=1))


@pytest.mark.parametrize("rare", [[], [[0.0, 1.0]], [[0.0, 1.0], [0.999, 0.001]]])
def test_rare_profiles_form_separate_clusters(spark, rare):
    vessels_df = create_df(
        spark,
        list(enumerate([[1.0, 0.0]] * 500 + rare)),
        "ship bigint, profile array<double>",
    )
    assignments_df, centroids_df = k_means(vessels_df, k=3)
    assert [row.vessels for row in centroids_df.orderBy("cluster").collect()] == [
        500
    ] + [1] * len(rare)
    assert assignments_df.where("distance > 1e-12").isEmpty()


def test_recovers_activity_states_of_simulated_trip(spark):
    rng = random.Random(0)
    heading = 0
    fixes = []
    expected = []
    state_params = {
        "moored": (0.1, 0.1, 90),
        "steaming": (10, 0.8, 3),
        "searching": (6, 0.7, 60),
        "fishing": (2.5, 0.5, 20),
    }
    for step in range(1200):
        expected.append(list(state_params)[step // 50 % 4])
        speed_mean, speed_std, turn_std = state_params[expected[-1]]
        heading = (heading + rng.gauss(0, turn_std)) % 360
        fixes.append(
            (
                1,
                step,
                30.0,
                120.0,
                abs(rng.gauss(speed_mean, speed_std)),
                heading,
                format_step_time(step),
                None,
            )
        )
    fixes.append((2, 0, 30.0, 120.0, None, None, format_step_time(0), None))
    states_df = behaviour.with_activity_states(clean_fixes(create_df(spark, fixes)))
    assert (
        np.mean(
            [
                row.state == expected[row.seq]
                for row in states_df.where("ship = 1").collect()
            ]
        )
        > 0.95
    )
    shares = index_by_key(behaviour.activity_shares(states_df), "ship")
    assert shares[1][1:] == pytest.approx((1200, 0.25, 0.25, 0.25, 0.25), abs=0.02)
    assert shares[2][1:] == (0, None, None, None, None)


def test_shape_clustering_is_invariant_to_location_rotation_and_length(spark):
    heading_fns = {
        "straight": lambda step: 0,
        "back_and_forth": lambda step: math.pi * (step // 8),
        "circling": lambda step: step * math.pi / 8,
    }
    rng = random.Random(0)
    fixes = []
    expected = dict(enumerate(list(heading_fns) * 8))
    for ship, shape in expected.items():
        lat = rng.uniform(-60, 60)
        lon = rng.choice([179.99, 20])
        rotation = rng.uniform(0, math.tau)
        step_size = rng.uniform(0.005, 0.03)
        for step in range(rng.choice([32, 64, 160])):
            delta = cmath.rect(
                step_size, rotation + heading_fns[shape](step) + rng.gauss(0, 0.1)
            )
            lat, lon = (
                lat + delta.real,
                (lon + delta.imag / math.cos(math.radians(lat)) + 180) % 360 - 180,
            )
            fixes.append(
                (ship, step, lat, lon, None, None, format_step_time(step), None)
            )
    shapes_df = behaviour.cluster_by_shape(clean_fixes(create_df(spark, fixes)))
    assert dict(shapes_df.select("ship", "shape").collect()) == expected


@parametrize_queries("fix_activity_states")
def test_every_vessel_has_activity_shares(result, data_dir):
    result_pdf = result.to_pandas()
    assert len(result_pdf) == len(run_reference_query("fix_quality_report", data_dir))
    assert np.allclose(
        result_pdf.filter(like="_share").sum(axis=1), result_pdf.fixes > 0
    )


@parametrize_queries("track_shape_clusters")
def test_every_track_has_a_shape(result, data_dir):
    result_pdf = result.to_pandas()
    assert len(result_pdf) == len(run_reference_query("labels", data_dir))
    assert set(result_pdf["shape"]) == {*behaviour.SHAPES, "stationary"}
