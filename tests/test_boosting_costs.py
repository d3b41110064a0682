"""Memory and compute cost tests for tree training and inference. All vessel data is synthetic."""

import tracemalloc
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from wakeline.learning import boosting, growing, trees
from wakeline.learning.growing import (
    FIXED_POINT_UNIT,
    BoostingConfig,
    generate_boosted_trees,
)
from wakeline.learning.matrices import as_list_array
from wakeline.learning.trees import FoldModel, Trees

UNTRAINED_MODEL = FoldModel(0, np.zeros(3), Trees.unsplit(0, 4, 3), np.zeros((0, 2)))


def vessels(count: int, features: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.random.default_rng(0).normal(size=(count, features)).astype(np.float32)
    return np.where(values < -2, np.nan, values), values[:, :3].argmax(axis=1)


def make_batches(values: np.ndarray, labels: np.ndarray) -> list[pa.RecordBatch]:
    ships = np.arange(len(labels))
    columns = {
        "ship": ships,
        "model": ships * 0,
        "fold": ships % 5,
        "label": labels,
        "features": as_list_array(values),
    }
    return pa.table(columns).to_batches(10_000)


def fit_model(values: np.ndarray, labels: np.ndarray, depth: int = 4) -> FoldModel:
    rounds = generate_boosted_trees(
        values, labels, np.zeros((len(labels), 3)), BoostingConfig(depth=depth)
    )
    return FoldModel(
        0, np.zeros(3), Trees.joined(list(islice(rounds, 3))), np.zeros((0, 2))
    )


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_histograms_do_not_copy_weights_per_feature():
    values, _ = vessels(100_000, 30)
    binned = growing._BinnedFeatures(values, 255)
    rows = np.arange(100_000)
    weights = np.ones((3, 100_000))
    assert (
        measure_peak_memory(lambda: binned.left_sums(rows, weights)) < values.nbytes / 3
    )


@pytest.mark.parametrize("step", [1, 3, 50])
@pytest.mark.parametrize("thresholds", [255, 400])
def test_histograms_are_exact_across_blocks(monkeypatch, step, thresholds):
    monkeypatch.setattr(growing, "VALUES_AT_ONCE", 64)
    values, _ = vessels(1000, 7)
    binned = growing._BinnedFeatures(values, thresholds)
    rows = np.arange(0, 1000, step)
    weights = (
        np.random.default_rng(1).integers(-(2**24), 2**24, (3, 1000)) * FIXED_POINT_UNIT
    )
    left_mask = ~(values[rows, :, None] > binned.edges)
    assert (
        binned.left_sums(rows, weights)
        == np.einsum("wr,rft->wft", weights[:, rows], left_mask)
    ).all()


@pytest.mark.parametrize("depth", [1, 4, 5])
def test_shallow_trees_are_scored_without_path_traversal(monkeypatch, depth):
    values, labels = vessels(300, 5)
    model = fit_model(values, labels, depth)
    leaf_indices = [
        model.trees.path(tree, values)[-1] - (2**depth - 1) for tree in range(3)
    ]
    expected = sum(
        model.trees.leaves[tree][leaf].astype(float)
        for tree, leaf in enumerate(leaf_indices)
    )
    monkeypatch.delattr(Trees, "path")
    monkeypatch.setattr(trees, "VESSELS_AT_ONCE", 70)
    assert (model.scores(values) == expected).all()
    final_losses = next(
        boosting._compute_partition_losses({0: model}, make_batches(values, labels))
    ).to_pylist()[-1]
    assert (
        final_losses["training"] + final_losses["held_out"]
        == growing.fixed_point_log_losses(expected, labels).sum()
    )


def test_training_task_has_bounded_peak_memory():
    values, labels = vessels(60_000, 60)
    batches = make_batches(values, labels)
    config = BoostingConfig(max_rounds=2)
    assert (
        measure_peak_memory(
            lambda: list(
                boosting._grow_fold_trees({0: UNTRAINED_MODEL}, config, batches)
            )
        )
        < 2.5 * values.nbytes
    )
    forward_result, reversed_result = (
        next(boosting._grow_fold_trees({0: UNTRAINED_MODEL}, config, batches[::step]))
        for step in (1, -1)
    )
    assert forward_result == reversed_result


def test_contributions_are_looked_up_by_leaf(monkeypatch):
    values, labels = vessels(300, 5)
    model = fit_model(values, labels)
    expected = np.zeros((300, 5, 3))
    for tree in range(3):
        means = model.trees.node_means(tree)
        path = model.trees.path(tree, values)
        for node, child in zip(path, path[1:]):
            expected[np.arange(300), model.trees.feature[tree][node]] += (
                means[child] - means[node]
            )
    monkeypatch.delattr(Trees, "path")
    monkeypatch.setattr(trees, "VESSELS_AT_ONCE", 70)
    assert (model.explain(values)[1] == expected).all()


def count_exp_evaluations(monkeypatch, func) -> int:
    sizes, original_exp = [], np.exp
    with monkeypatch.context() as patch:
        patch.setattr(np, "exp", lambda x: sizes.append(x.size) or original_exp(x))
        func()
    return sum(sizes)


@pytest.mark.parametrize("kinds", [1, 3, 5])
@pytest.mark.parametrize("units", [2**24, -(2**24), 2**24 - 2**12, 2**12 + 1 - 2**24])
def test_single_pass_sums_are_exact_for_extreme_weights_in_large_bins(
    monkeypatch, kinds, units
):
    values = np.sign(vessels(5000, 3)[0])
    binned = growing._BinnedFeatures(values, 255)
    weights = np.full((kinds, 5000), units * FIXED_POINT_UNIT)
    monkeypatch.delattr(np, "bincount")
    for rows in np.arange(5000), np.arange(0, 5000, 2):
        left_counts = (~(values[rows, :, None] > binned.edges)).sum(axis=0)
        assert np.array_equal(
            binned.left_sums(rows, weights),
            [left_counts * units * FIXED_POINT_UNIT] * kinds,
        )


@pytest.mark.parametrize("step", [1, 3, 50])
@pytest.mark.parametrize("thresholds", [255, 400])
def test_packed_histograms_are_exact_across_blocks(monkeypatch, step, thresholds):
    monkeypatch.setattr(growing, "PACKED_FROM", 0)
    test_histograms_are_exact_across_blocks(monkeypatch, step, thresholds)


def test_boosting_rounds_avoid_per_vessel_exp_evaluations(monkeypatch):
    values, labels = vessels(5000, 4)
    rounds = generate_boosted_trees(
        values, labels, np.zeros((5000, 3)), BoostingConfig()
    )
    assert (
        count_exp_evaluations(monkeypatch, lambda: list(islice(rounds, 30))) < 30 * 5000
    )


@pytest.mark.parametrize("step", [0.05, 200.0])
def test_incremental_weights_match_weights_recomputed_from_scores(step):
    rng = np.random.default_rng(2)
    labels = np.arange(5000) % 3
    scores = np.zeros((5000, 3))
    state = growing._BoostingState(scores, labels)
    for _ in range(80):
        leaf_values = rng.normal(0, step, (16, 3)).astype(np.float32)
        leaf_indices = rng.integers(0, 16, 5000)
        state.add(leaf_values, leaf_indices)
        p = np.exp(trees.log_softmax(scores := scores + leaf_values[leaf_indices]))
        expected = np.vstack([(p * (1 - p)).sum(axis=1) / 2, (np.eye(3)[labels] - p).T])
        assert np.array_equal(
            state.weights(), np.rint(expected / FIXED_POINT_UNIT) * FIXED_POINT_UNIT
        )
