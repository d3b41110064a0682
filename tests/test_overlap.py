import numpy as np
import pytest

from tests.made_up import create_df
from wakeline.operators import overlap


@pytest.mark.parametrize("shards", [1, 3])
def test_dense_cells_give_exact_top_k_with_few_candidate_pairs(
    spark, monkeypatch, shards
):
    rng = np.random.default_rng(0)
    cell_sets = [
        {*rng.integers(0, 30, 8).tolist(), *rng.integers(30, 400, ship % 4).tolist()}
        for ship in range(700)
    ]
    cell_sets[0], cell_sets[600], cell_sets[601] = (
        set(range(400)),
        set(range(300)),
        {999},
    )
    splits = ["train"] * 600 + ["test"] * 100
    rows = [
        (splits[ship], ship, 1.05, cell / 10 + 0.05)
        for ship, cells in enumerate(cell_sets)
        for cell in cells
    ]
    expected = set()
    for ship, cells in enumerate(cell_sets[600:], start=600):
        scored = sorted(
            (-len(cells & other) / len(cells | other), n, len(cells & other))
            for n, other in enumerate(cell_sets[:600])
        )
        expected |= {
            (ship, rank, n, shared, -score)
            for rank, (score, n, shared) in enumerate(scored[:5], 1)
            if shared
        }

    pair_counts, original_best = [], overlap._best
    monkeypatch.setattr(
        overlap,
        "_best",
        lambda df, *args: pair_counts.append(df.count()) or original_best(df, *args),
    )
    if shards > 1:
        monkeypatch.setattr(
            overlap, "SHARD_CELLS", sum(map(len, cell_sets[:600])) // shards + 1
        )
        monkeypatch.setattr(overlap, "QUERIES_PER_TASK", (1, 50))
    actual_df = overlap.find_top_k_overlaps(
        create_df(spark, rows, "split string, ship bigint, lat double, lon double")
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
    assert max(pair_counts) <= 5 * 100 * shards
