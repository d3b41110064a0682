from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_same_rows, index_by_key
from tests.made_up import GILLNET, SEINE, TRAWL, create_df
from wakeline.functions.gear import (
    GEARS,
    PROBABILITY_COLUMNS,
    PROBABILITY_COLUMN_BY_GEAR,
)
from wakeline.learning import boosting, cross_validation
from wakeline.learning.cross_validation import TrainingSet, train_folds
from wakeline.learning.ensemble import Ensemble
from wakeline.learning.folds import fold_roles, with_folds
from wakeline.learning.growing import BoostingConfig, find_early_stopping_round
from wakeline.learning.matrices import as_matrix
from wakeline.learning.metrics import fold_scores, macro_f1, most_probable_gear

FEATURES = ("a", "b", "gap", "constant", "empty")
FAST_CONFIG = BoostingConfig(learning_rate=0.1, max_rounds=35, patience=10, depth=3)
SAMPLED_CONFIG = BoostingConfig(
    learning_rate=0.5,
    max_rounds=300,
    patience=5,
    depth=2,
    min_leaf_weight=0.01,
    l2=0.01,
    max_fitted=30,
)


@pytest.fixture(scope="module")
def vessels(spark):
    """Generate vessels where a null `gap` marks gillnetters, and high `a` and `b` separate seiners from trawlers."""
    rng, rows = np.random.default_rng(0), []
    for ship, (a, b, gap) in enumerate(rng.random((450, 3)).tolist()):
        gear = GILLNET if gap < 0.2 else SEINE if min(a, b) > 0.4 else TRAWL
        rows.append(
            (ship, gear, a, b, None if gear == GILLNET else rng.normal(), 1.0, None)
        )
    return create_df(
        spark,
        rows,
        "ship bigint, type string, " + ", ".join(f"{name} double" for name in FEATURES),
    )


@pytest.fixture(scope="module")
def training(vessels):
    return TrainingSet.deal(vessels, FEATURES, folds=3)


@pytest.fixture(scope="module")
def ensemble(training):
    return train_folds(training, FAST_CONFIG)


def test_folds_are_stratified_shuffled_and_deterministic(vessels):
    folds_df = with_folds(vessels).select("ship", "type", "fold")
    sizes = Counter((row.type, row.fold) for row in folds_df.collect())
    assert all(np.ptp([sizes[gear, fold] for fold in range(5)]) <= 1 for gear in GEARS)
    held_out_df = (
        fold_roles(vessels.repartition(3))
        .where("role = 'valid'")
        .select(folds_df.columns)
    )
    assert_same_rows(held_out_df, folds_df)
    assert (
        folds_df.intersect(with_folds(vessels, seed=7).select(folds_df.columns)).count()
        < 0.3 * vessels.count()
    )
    assert fold_roles(vessels).count() == 5 * vessels.count()


def test_early_stopping_ignores_improvement_after_patience_is_exhausted():
    assert find_early_stopping_round([0.9, 0.7, 0.8, 0.75, 0.6], patience=2) == (2, 4)
    assert find_early_stopping_round([0.9, 0.7, 0.8, 0.75, 0.6], patience=3) == (
        5,
        None,
    )
    assert find_early_stopping_round([0.5, 0.5, 0.5], patience=2) == (1, 3)


def test_macro_f1_does_not_weight_classes(spark):
    rows = [
        (GEARS[label], GEARS[pred], 0)
        for label, pred in zip([0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 1, 0])
    ]
    predictions = create_df(spark, rows, "type string, pred string, fold int")
    assert macro_f1(predictions) == pytest.approx(0.488889, abs=1e-6)
    scores = index_by_key(fold_scores(predictions), "fold", "type")
    assert [scores[-1, gear][2:5] for gear in GEARS] == [
        (2, 1, 1),
        (2, 1, 0),
        (0, 0, 1),
    ]


def test_probability_ties_are_broken_by_class_order(spark):
    tied_df = create_df(
        spark,
        [(0.5, 0.5, 0.0)],
        ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS),
    )
    assert tuple(
        tied_df.select(
            most_probable_gear(GEARS), most_probable_gear(GEARS[::-1])
        ).first()
    ) == (TRAWL, SEINE)


def test_interactions_and_missing_values_are_learned(training, ensemble):
    assert macro_f1(ensemble.predict_held_out(training.examples)) > 0.96
    importances = {
        row.name: row.mean_score for row in ensemble.ranked_features().collect()
    }
    assert (
        importances["constant"]
        == importances["empty"]
        == 0
        < min(importances["a"], importances["b"], importances["gap"])
    )


def test_each_round_fits_previous_round_residuals(training, ensemble):
    rows = training.examples.where("fold != 0").toArrow()
    model = ensemble.models[0]
    values = as_matrix(rows["features"].combine_chunks())
    one_hot_labels = np.eye(3)[rows["label"].to_numpy()]
    assert len(model.trees) > 20
    for tree in range(len(model.trees)):
        previous_probs = replace(model, trees=model.trees[:tree]).probabilities(values)
        leaves = model.trees.descend(tree, values)
        for leaf in np.unique(leaves):
            p = previous_probs[leaves == leaf]
            targets = one_hot_labels[leaves == leaf]
            newton_step = (targets - p).sum(axis=0) / (
                (p * (1 - p)).sum() / 2 + FAST_CONFIG.l2
            )
            assert model.trees.leaves[tree, leaf] == pytest.approx(
                FAST_CONFIG.learning_rate * newton_step, abs=1e-6
            )


def test_leaf_values_scale_with_learning_rate(training):
    slow, fast = (
        train_folds(training, BoostingConfig(rate, max_rounds=1)).models[0].trees
        for rate in (0.03, 0.073683)
    )
    assert slow.leaves.any() and fast.leaves == pytest.approx(
        slow.leaves * 0.073683 / 0.03, rel=1e-5
    )


def test_split_maximizes_gain_over_all_features_and_thresholds(vessels):
    training = TrainingSet.deal(vessels.where("gap IS NOT NULL"), FEATURES, folds=2)
    model = train_folds(training, BoostingConfig(max_rounds=1, depth=1)).models[0]
    rows = training.examples.where("fold != 0").toArrow()
    values = as_matrix(rows["features"].combine_chunks())
    p = np.exp(model.prior)
    residuals = np.eye(3)[rows["label"].to_numpy()] - p

    def score_split(feature: int, threshold: float) -> float:
        sides = (
            residuals[(values[:, feature] > threshold) == is_right]
            for is_right in (False, True)
        )
        return sum(
            np.square(side.sum(axis=0)).sum()
            / (len(side) * (p * (1 - p)).sum() / 2 + 1)
            for side in sides
        )

    best_score = max(
        score_split(feature, value)
        for feature in range(len(FEATURES))
        for value in values[:, feature]
    )
    assert score_split(
        model.trees.feature[0, 0], model.trees.threshold[0, 0]
    ) == pytest.approx(best_score)


def test_seed_affects_splits_only_with_feature_subsampling(training):
    def get_split_features(feature_share: float, seed: int) -> list:
        settings = replace(
            FAST_CONFIG, max_rounds=5, feature_share=feature_share, seed=seed
        )
        return train_folds(training, settings).models[0].trees.feature.tolist()

    assert get_split_features(1.0, seed=1) == get_split_features(
        1.0, seed=2
    ) and get_split_features(0.4, seed=1) != get_split_features(0.4, seed=2)


def test_contributions_sum_to_score_and_identify_top_feature(vessels, ensemble):
    rows = ensemble.explain(vessels).toPandas()
    totals = rows.groupby(
        ["ship", "pred", "score", "base"], as_index=False
    ).contribution.sum()
    assert len(totals) == 450 and np.allclose(
        totals.base + totals.contribution, totals.score
    )
    assert dict(zip(totals.ship, totals.pred)) == dict(
        ensemble.predict(vessels).select("ship", "pred").collect()
    )
    assert (rows[rows.name.isin(["constant", "empty"])].contribution == 0).all()
    assert set(rows[(rows.pred == GILLNET) & (rows["rank"] == 1)].name) == {"gap"}


@pytest.mark.parametrize(
    "settings", [FAST_CONFIG, SAMPLED_CONFIG], ids=["all", "sample"]
)
def test_recorded_losses_match_best_models_on_all_vessels(vessels, training, settings):
    ensemble = train_folds(training, settings)
    fold_by_ship = dict(training.examples.select("ship", "fold").collect())
    predictions = ensemble.predict_by_fold(vessels).collect()
    for model in ensemble.models:
        losses = {False: [], True: []}
        for row in (row for row in predictions if row.fold == model.fold):
            losses[fold_by_ship[row.ship] == model.fold].append(
                -np.log(row[PROBABILITY_COLUMN_BY_GEAR[row.type]])
            )
        assert model.losses[len(model.trees) - 1] == pytest.approx(
            [np.mean(losses[False]), np.mean(losses[True])]
        )
        assert len(model.trees) == model.losses[:, 1].argmin() + 1
        assert len(model.losses) == min(
            len(model.trees) + settings.patience, settings.max_rounds
        )
        assert model.trees.vessels.sum(axis=1).max() <= settings.max_fitted


def test_models_do_not_depend_on_partitioning(training, ensemble, monkeypatch):
    monkeypatch.setattr(boosting, "VESSELS_PER_TASK", (1, 130))
    repartitioned = train_folds(
        replace(training, examples=training.examples.repartition(5)), FAST_CONFIG
    )
    assert_same_rows(repartitioned.as_table(), ensemble.as_table(), tolerance=0)


def test_validation_data_affects_only_early_stopping(training, ensemble):
    perturbations = {
        "label": expr("if(fold = 0, 2, label)"),
        "features": expr("if(fold = 0, reverse(features), features)"),
    }
    perturbed_model = train_folds(
        replace(training, examples=training.examples.withColumns(perturbations)),
        FAST_CONFIG,
    ).models[0]
    n_rounds = len(perturbed_model.losses)
    assert n_rounds >= FAST_CONFIG.patience
    assert (
        perturbed_model.losses[:, 0] == ensemble.models[0].losses[:n_rounds, 0]
    ).all()


def test_loaded_ensemble_reproduces_predictions_and_validates_features(
    spark, vessels, ensemble, output
):
    ensemble.save(output)
    loaded = Ensemble.load(spark, output)
    assert_same_rows(
        loaded.predict_by_fold(vessels), ensemble.predict_by_fold(vessels), tolerance=0
    )
    with pytest.raises(ValueError, match="gap"):
        loaded.predict(vessels.drop("gap"))


def test_resumed_run_trains_only_missing_folds(training, ensemble, output, monkeypatch):
    requested_folds = []

    def interrupt_after_first_fold(examples, class_counts, folds, settings):
        requested_folds.append(folds)
        folds_to_train = folds[:1] if len(requested_folds) == 1 else folds
        yield from boosting.boost_folds(
            examples, class_counts, folds_to_train, settings
        )
        if len(requested_folds) == 1:
            raise InterruptedError

    monkeypatch.setattr(cross_validation, "boost_folds", interrupt_after_first_fold)
    with pytest.raises(InterruptedError):
        train_folds(training, FAST_CONFIG, progress=output)
    assert_same_rows(
        train_folds(training, FAST_CONFIG, progress=output).as_table(),
        ensemble.as_table(),
        tolerance=0,
    )
    train_folds(training, replace(FAST_CONFIG, max_rounds=1), progress=output)
    assert requested_folds == [[0, 1, 2], [1, 2], [0, 1, 2]]


def test_fingerprint_changes_when_data_changes(vessels, training):
    modified_training = TrainingSet.deal(
        vessels.withColumn("a", expr("if(ship = 9, 0, a)")), FEATURES, folds=3
    )
    assert modified_training.fingerprint(FAST_CONFIG) != training.fingerprint(
        FAST_CONFIG
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_empty_or_tiny_training_set_yields_valid_probabilities(vessels, count):
    training = TrainingSet.deal(vessels.where(f"ship < {count}"), FEATURES)
    ensemble = train_folds(training, replace(FAST_CONFIG, max_rounds=3, depth=1))
    rows = ensemble.predict(vessels).collect()
    assert len(rows) == 450 and all(
        sum(row[name] for name in PROBABILITY_COLUMNS) == pytest.approx(1)
        for row in rows
    )
    fold_sizes = training.class_counts.sum(axis=1)
    assert {row.fold for row in ensemble.loss_curves().collect()} == {
        f for f in range(5) if 0 < fold_sizes[f] < count
    }


def test_config_rejects_zero_learning_rate():
    with pytest.raises(ValueError, match="learning_rate"):
        BoostingConfig(learning_rate=0)
