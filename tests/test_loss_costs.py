"""Each boosting round's loss is computed efficiently and only once. All vessels and trees are synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from tests.test_boosting_costs import (
    UNTRAINED_MODEL,
    make_batches,
    count_exp_evaluations,
    vessels,
)
from tests.test_scoring_costs import random_trees
from wakeline.learning import boosting
from wakeline.learning.growing import fixed_point_log_losses

VALUES, LABELS = vessels(2000, 4)


def compute_losses(model) -> list[dict]:
    return next(
        boosting._compute_partition_losses({0: model}, make_batches(VALUES, LABELS))
    ).to_pylist()


def test_losses_avoid_exp_evaluation_per_vessel_per_round(monkeypatch):
    model = replace(UNTRAINED_MODEL, trees=random_trees(40, np.linspace(-1, 1, 9)))
    assert count_exp_evaluations(monkeypatch, lambda: compute_losses(model)) < 40 * len(
        LABELS
    )


@pytest.mark.parametrize("step", [0.05, 500.0])
def test_losses_match_log_loss_for_small_and_large_scores(step):
    model = replace(
        UNTRAINED_MODEL, trees=random_trees(40, np.linspace(-1, 1, 9), step)
    )
    scores = np.zeros((2000, 3))
    for tree, row in zip(range(40), compute_losses(model), strict=True):
        scores += model.trees.score(tree, VALUES)
        sample_losses = fixed_point_log_losses(scores, LABELS)
        assert (row["training"] + row["held_out"], row["held_out"]) == (
            sample_losses.sum(),
            sample_losses[::5].sum(),
        )


def test_resumed_training_computes_losses_for_new_rounds_only():
    model = replace(UNTRAINED_MODEL, trees=random_trees(40, np.linspace(-1, 1, 9)))
    assert (
        compute_losses(replace(model, losses=np.zeros((30, 2))))
        == compute_losses(model)[30:]
    )
