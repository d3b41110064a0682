"""Rescoring live vessels avoids redundant computation. All reports and trees are synthetic."""

import numpy as np

from tests.test_boosting_costs import vessels as made_up_vessels
from tests.test_scoring_costs import random_trees
from wakeline.learning.trees import Trees
from wakeline.operators import feed
from wakeline.streaming import vessels


def test_only_reports_with_duplicate_keys_are_sorted(spark, monkeypatch):
    row_counts = []
    original_latest = feed.latest_reports
    for module in (feed, vessels):
        monkeypatch.setattr(
            module,
            "latest_reports",
            lambda df: row_counts.append(df.count()) or original_latest(df),
        )
    reports_df = spark.range(1011).selectExpr(
        "id AS report_id",
        "id % 10 AS ship",
        *(f"double(id) AS {column}" for column in ("lat", "lon", "v", "d")),
        "TIMESTAMP_NTZ '2020-01-01' + cast(nullif(id, 1010) % 1000 AS interval second) AS fix_at",
        "TIMESTAMP_NTZ '2020-01-02' AS received_at",
    )
    assert sorted(
        fix.v for fix in vessels.build_live_tracks(reports_df).collect()
    ) == list(range(10, 1010))
    assert row_counts == [20]


def test_class_scores_are_batched_and_summed_in_tree_order(monkeypatch):
    values = made_up_vessels(12_000, 4)[0]
    trees = random_trees(30, np.linspace(-1, 1, 9))
    initial_scores = np.random.default_rng(4).normal(size=(len(values), 3))
    expected = sum((trees.score(tree, values) for tree in range(30)), initial_scores)
    monkeypatch.delattr(Trees, "score")
    assert np.array_equal(trees.add_to(initial_scores, values), expected)
