"""Large tree ensembles score rank-encoded feature values. All vessels and trees are synthetic."""

import numpy as np
import pytest

from tests.test_boosting_costs import vessels
from wakeline.learning.trees import NO_SPLIT, Trees


def random_trees(
    num_trees: int, thresholds: np.ndarray, leaf_std: float = 0.05
) -> Trees:
    rng = np.random.default_rng(3)
    trees = Trees.unsplit(num_trees, 4, 3)
    trees.feature[:] = rng.integers(NO_SPLIT, 3, trees.feature.shape)
    trees.threshold[:] = np.where(
        trees.feature == NO_SPLIT, np.inf, rng.choice(thresholds, trees.feature.shape)
    )
    trees.leaves[:] = rng.normal(0, leaf_std, trees.leaves.shape)
    return trees


@pytest.mark.parametrize(("cuts", "width"), [(50, 1), (900, 2)])
def test_large_ensemble_uses_compact_ranks_without_changing_scores(
    monkeypatch, cuts, width
):
    values, _ = vessels(1000, 4)
    values[:2] = [[np.inf], [-np.inf]]
    trees = random_trees(
        200, np.where(np.isnan(values[:cuts, 0]), -np.inf, values[:cuts, 0])
    )
    expected = sum(trees.score(tree, values).astype(float) for tree in range(200))
    item_sizes = set()
    original_descend = Trees.descend
    monkeypatch.setattr(
        Trees,
        "descend",
        lambda *args: item_sizes.add(args[2].itemsize) or original_descend(*args),
    )
    assert np.array_equal(trees.add_to(np.zeros((1000, 3)), values), expected)
    assert item_sizes == {width}
