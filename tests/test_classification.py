"""Held-out accuracy tests for the classification queries with production settings, and tests for the underlying jobs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import avg, expr, lit, spark_partition_id

from tests.compare import assert_same_rows, parametrize_queries, run_reference_query
from tests.made_up import GILLNET, SEINE, TRAWL, create_df
from wakeline.functions.gear import GEARS, PROBABILITY_COLUMNS
from wakeline.jobs import classification, promotion, selection
from wakeline.jobs.classification import Recipe
from wakeline.learning.cross_validation import TrainingSet
from wakeline.learning.forest import cross_val_predict, random_forest
from wakeline.learning.growing import BoostingConfig
from wakeline.learning.mismatches import gear_mismatches
from wakeline.operators.feature_sets import GEOGRAPHIC, PROJECTED
from wakeline.sources.inputs import read_input, train_fixes, read_test_fixes
from wakeline.sources.results import read_result
from wakeline.sources.table import Table

SAMPLE_FIXTURES = ("sample_dir",)
MIN_F1 = 0.8
FAST_CONFIG = Recipe(boosting=BoostingConfig(max_rounds=4, depth=2), folds=2)


@pytest.fixture(scope="module")
def labels(sample_dir) -> pd.Series:
    return (
        run_reference_query("training_labels", sample_dir)
        .to_pandas()
        .set_index("ship")
        .type.sort_index()
    )


@pytest.fixture(scope="module")
def unlabelled(sample_dir) -> list[int]:
    return sorted(set(pd.read_parquet(f"{sample_dir}/test_fixes.parquet").ship))


def macro_f1(y_true: pd.Series, y_pred: pd.Series) -> float:
    return np.mean(
        [
            2
            * ((y_true == g) & (y_pred == g)).sum()
            / ((y_true == g).sum() + (y_pred == g).sum())
            for g in GEARS
        ]
    )


def assert_pred_is_argmax(pdf: pd.DataFrame) -> None:
    probabilities = pdf[list(PROBABILITY_COLUMNS)].to_numpy()
    assert (probabilities >= 0).all() and np.allclose(
        probabilities.sum(axis=1), 1, rtol=0, atol=1e-12
    )
    assert (
        probabilities[np.arange(len(pdf)), pdf.pred.map(GEARS.index)]
        == probabilities.max(axis=1)
    ).all()


@parametrize_queries(
    "oof_predictions",
    "classify_vessels_projected",
    "classify_vessels_carry",
    "classify_with_embeddings",
    "classify_second_learner",
    on=SAMPLE_FIXTURES,
)
def test_held_out_predictions_are_complete_and_accurate(result, labels, unlabelled):
    pdf = result.to_pandas()
    assert_pred_is_argmax(pdf)
    held_out = pdf[pdf.type.notna()].set_index("ship").sort_index()
    assert held_out.type.equals(labels)
    assert macro_f1(labels, held_out.pred) >= MIN_F1
    if "split" in pdf:
        assert sorted(pdf[pdf.split == "test"].ship) == unlabelled
    if "fold" in pdf:
        assert (
            np.ptp(pd.crosstab(held_out.type, held_out.fold).to_numpy(), axis=1).max()
            <= 1
        )


@parametrize_queries("classify_vessels", on=SAMPLE_FIXTURES)
def test_every_unlabelled_vessel_is_classified(result, unlabelled):
    pdf = result.to_pandas()
    assert_pred_is_argmax(pdf)
    assert sorted(pdf.ship) == unlabelled
    assert pdf.oof_macro_f1.nunique() == 1 and pdf.oof_macro_f1[0] >= MIN_F1


@parametrize_queries(
    "classify_track_files", on=("sample_dir", "awkward_dir", "empty_dir")
)
def test_every_ingested_test_vessel_is_classified(result, data, data_dir):
    pdf = result.to_pandas()
    fixes = run_reference_query("ingest_track_files", data_dir).to_pandas()
    assert sorted(pdf.ship) == sorted(set(fixes[fixes.folder == "test"].ship))
    assert pdf.pred.isin(GEARS).all()
    assert data != "sample_dir" or pdf.oof_macro_f1[0] >= 0.7


@parametrize_queries("score_with_saved_models", on=SAMPLE_FIXTURES)
def test_saved_models_predict_from_mean_fold_probabilities(result, unlabelled):
    pdf = result.to_pandas()
    assert sorted(zip(pdf.ship, pdf.fold)) == [
        (ship, fold) for ship in unlabelled for fold in range(5)
    ]
    assert_pred_is_argmax(pdf.groupby(["ship", "pred"], as_index=False).mean())


@parametrize_queries("cross_validation_scores", on=SAMPLE_FIXTURES)
def test_pooled_scores_sum_per_fold_counts(result, labels):
    pdf = result.to_pandas()
    count_columns = ["tp", "fp", "fn"]
    pooled = pdf[pdf.fold == -1].set_index("type").sort_index()
    assert pooled[count_columns].equals(
        pdf[pdf.fold >= 0].groupby("type")[count_columns].sum()
    )
    assert dict(pooled.tp + pooled.fn) == dict(labels.value_counts())
    assert np.allclose(pooled.macro_f1, pooled.f1.mean()) and pooled.f1.mean() >= MIN_F1


@parametrize_queries("early_stopping_curves", on=SAMPLE_FIXTURES)
def test_loss_curves_end_at_early_stopping_round(result):
    pdf = result.to_pandas().sort_values("round")
    assert set(zip(pdf.fold, pdf.max_rounds, pdf.patience)) == {
        (fold, 2000, 200) for fold in range(5)
    }
    for _, curve in pdf.groupby("fold"):
        best_round = curve.valid_loss.argmin() + 1
        assert set(curve.best_round) == {best_round}
        assert list(curve["round"]) == list(range(1, min(best_round + 200, 2000) + 1))
        assert curve.valid_loss.min() < min(1, curve.valid_loss.iloc[0])


@parametrize_queries("feature_importance", on=SAMPLE_FIXTURES)
def test_features_are_ranked_by_mean_split_count(result):
    pdf = result.to_pandas()
    assert sorted(zip(pdf.name, pdf.fold)) == [
        (name, fold) for name in sorted(PROJECTED) for fold in range(5)
    ]
    assert np.allclose(pdf.mean_score, pdf.groupby("name").score.transform("mean"))
    ranked = pdf.drop_duplicates("name").sort_values(
        ["mean_score", "name"], ascending=[False, True]
    )
    assert list(ranked["rank"]) == list(range(1, 74))
    assert ranked.name.head(10).str.startswith("v_").any()


@parametrize_queries("feature_elimination", on=SAMPLE_FIXTURES)
def test_feature_elimination_keeps_most_important_features(result):
    pdf = result.to_pandas().sort_values(["score", "name"], ascending=[False, True])
    assert list(pdf.kept) == [True] * 34 + [False] * 39
    assert min(*pdf.f1_all, *pdf.f1_kept) >= MIN_F1


@parametrize_queries("compare_model_settings", on=SAMPLE_FIXTURES)
def test_best_config_is_flagged(result, labels):
    pdf = result.to_pandas().sort_values(
        ["macro_f1", "features", "learning_rate"], ascending=[False, True, True]
    )
    assert (
        list(pdf.best) == [True, False, False, False] and pdf.macro_f1.min() >= MIN_F1
    )
    assert set(zip(pdf.feature_set, pdf.features, pdf.vessels)) == {
        ("geographic", 36, len(labels)),
        ("projected", 73, len(labels)),
    }


@parametrize_queries("classify_vessels_carry")
def test_carry_computes_diffs_across_vessels_within_each_split(result, data_dir):
    fixes = (
        run_reference_query("measured_fixes", data_dir)
        .to_pandas()
        .sort_values(["split", "ship", "seq"])
    )
    diffs = fixes.groupby("split")[["lat", "lon", "v", "fix_time"]].diff()
    expected = fixes[["split", "ship"]].assign(
        diff_dis_mean=np.hypot(diffs.lat, diffs.lon),
        diff_v_time_seconds_mean=diffs.v.abs()
        / diffs.fix_time.dt.total_seconds().replace(0, np.nan),
        diff_lat_pos_mean=diffs.lat > 0,
    )
    pdf = result.to_pandas().set_index(["split", "ship"])
    expected = expected.groupby(["split", "ship"]).mean()
    assert np.allclose(pdf[expected.columns], expected.loc[pdf.index], equal_nan=True)


@parametrize_queries("blend_learners", on=SAMPLE_FIXTURES)
def test_blend_uses_largest_weight_with_best_f1(result, labels, unlabelled):
    pdf = result.to_pandas().sort_values(["split", "ship"])
    assert_pred_is_argmax(pdf)
    main, second, blend = (
        pdf[pdf.model == model] for model in ("main", "second", "blend")
    )
    assert list(blend.ship) == unlabelled + list(labels.index)

    def blend_probabilities(weight: float) -> np.ndarray:
        return (
            weight * main[list(PROBABILITY_COLUMNS)].to_numpy()
            + (1 - weight) * second[list(PROBABILITY_COLUMNS)].to_numpy()
        )

    f1_by_weight = {
        k
        / 10: macro_f1(
            labels,
            np.take(
                GEARS, blend_probabilities(k / 10)[len(unlabelled) :].argmax(axis=1)
            ),
        )
        for k in range(11)
    }
    best_weight = max(f1_by_weight, key=lambda weight: (f1_by_weight[weight], weight))
    assert set(pdf.weight) == {best_weight} and np.allclose(
        blend[list(PROBABILITY_COLUMNS)], blend_probabilities(best_weight)
    )
    for model, weight in ((main, 1), (second, 0), (blend, best_weight)):
        assert (
            np.allclose(model.macro_f1, f1_by_weight[weight])
            and f1_by_weight[weight] >= MIN_F1
        )


@parametrize_queries("retrain_and_promote", on=SAMPLE_FIXTURES)
def test_current_and_candidate_are_evaluated_on_stratified_holdout(result, sample_dir):
    pdf = result.to_pandas()
    updated_labels = (
        run_reference_query("apply_label_reports", sample_dir)
        .to_pandas()
        .query("type in @GEARS")
    )
    updated_labels = updated_labels[
        updated_labels.ship.isin(
            run_reference_query("merge_feed_into_tracks", sample_dir)["ship"].to_numpy()
        )
    ]
    assert dict(zip(pdf.ship, pdf.type)) == dict(
        zip(updated_labels.ship, updated_labels.type)
    )
    held_out = pdf[pdf.held_out]
    assert dict(held_out.type.value_counts()) == dict(pdf.type.value_counts() // 5)
    for model in ("current", "candidate"):
        assert pdf[f"pred_{model}"].notna().equals(pdf.held_out)
        assert np.allclose(
            pdf[f"f1_{model}"], macro_f1(held_out.type, held_out[f"pred_{model}"])
        )
        assert pdf[f"f1_{model}"][0] >= 0.65
    assert pdf.promoted.equals(pdf.f1_candidate > pdf.f1_current)


@parametrize_queries("explain_predictions", on=SAMPLE_FIXTURES)
def test_contributions_cover_every_vessel_and_feature(result, sample_dir, unlabelled):
    pdf = (
        result.to_pandas()
        .assign(size=lambda df: -df.contribution.abs())
        .sort_values(["ship", "size", "name"])
    )
    assert list(pdf["rank"]) == list(range(1, 37)) * len(unlabelled)
    assert np.allclose(
        pdf.base + pdf.groupby("ship").contribution.transform("sum"),
        pdf.score,
        rtol=0,
        atol=1e-9,
    )
    assert set(pdf.groupby("pred").base.nunique()) == {1}
    matrix = (
        run_reference_query("design_matrix", sample_dir)
        .to_pandas()
        .query("split == 'test'")
        .set_index("ship")
    )
    values = pdf.pivot(index="ship", columns="name", values="value")[list(GEOGRAPHIC)]
    assert np.allclose(
        values, matrix.loc[values.index, values.columns].astype(float), equal_nan=True
    )


@parametrize_queries("flag_gear_mismatches", on=SAMPLE_FIXTURES)
def test_gear_mismatch_rate_is_low(result, labels):
    pdf = result.to_pandas()
    assert sorted(pdf.ship) == list(labels.index) and 0 < pdf.suspect.mean() < 0.1
    assert sorted(pdf["rank"].dropna()) == list(range(1, pdf.suspect.sum() + 1))


def test_mismatch_is_flagged_when_other_gear_probability_reaches_threshold(spark):
    predictions = [
        (1, SEINE, SEINE, 0.5, 0.5, 0.0),
        (2, SEINE, SEINE, 0.0, 1.0, 0.0),
        (3, TRAWL, SEINE, 0.25, 0.75, 0.0),
        (4, TRAWL, SEINE, 0.26, 0.74, 0.0),
        (5, TRAWL, GILLNET, 0.0, 0.0, 1.0),
        (6, TRAWL, SEINE, 0.125, 0.75, 0.125),
        (7, TRAWL, SEINE, 0.125, 0.875, 0.0),
    ]
    schema = "ship bigint, type string, pred string, " + ", ".join(
        f"{name} double" for name in PROBABILITY_COLUMNS
    )
    report_rows = [
        (1, 3, TRAWL),
        (1, 3, TRAWL),
        (2, 3, SEINE),
        (3, 3, GILLNET),
        (4, 3, f"{TRAWL} "),
        (5, 9, TRAWL),
    ]
    reports_df = create_df(
        spark, report_rows, "label_id bigint, ship bigint, type string"
    )
    flagged = (
        gear_mismatches(create_df(spark, predictions, schema), reports_df)
        .orderBy("ship")
        .toArrow()
        .to_pydict()
    )
    assert flagged["threshold"] == [0.75, 0.75, 0.75, 0.75, None, 0.75, 0.75]
    assert flagged["rank"] == [None, None, 3, None, None, 1, 2]
    assert flagged["suspect"] == [rank is not None for rank in flagged["rank"]]
    assert (flagged["reports_for"], flagged["reports_against"]) == (
        [0, 0, 1, 0, 0, 0, 0],
        [0, 0, 2, 0, 0, 0, 0],
    )


def test_promotion_excludes_holdout_from_training_and_publishes_best_model(
    spark, awkward_dir, output, monkeypatch
):
    training_ships = set()
    original_train = Recipe.train

    def spy_train(config, training, progress):
        training_ships.update(row.ship for row in training.examples.collect())
        return original_train(config, training, progress)

    monkeypatch.setattr(Recipe, "train", spy_train)
    tables = (
        read_input(spark, awkward_dir, name)
        for name in ("train_fixes", "fix_feed", "label_reports")
    )
    pdf = promotion.retrain_and_promote(*tables, output, FAST_CONFIG).toPandas()
    assert pdf.held_out.any() and pdf.ship.isin(training_ships).equals(~pdf.held_out)
    best_model = "candidate" if pdf.promoted[0] else "current"
    assert_same_rows(
        Table(spark, f"{output}/models").read(),
        Table(spark, f"{output}/{best_model}/models").read(),
    )


def test_saved_models_persist_carry_setting(spark, awkward_dir, tmp_path, output):
    test_df = read_test_fixes(spark, awkward_dir)
    run = classification.classify_tracks(
        train_fixes(spark, awkward_dir),
        test_df,
        output,
        replace(FAST_CONFIG, carry=True),
    )
    scored_df = classification.score_tracks(
        test_df, f"{output}/models", str(tmp_path / "scored")
    )
    assert run.ensemble.carry and run.ensemble.load(spark, f"{output}/models").carry
    means_df = scored_df.groupBy("ship").agg(avg("p_trawl").alias("p_trawl"))
    assert_same_rows(means_df, run.predicted.select("ship", "p_trawl"))


def test_scoring_preserves_parallelism_with_small_training_set(spark):
    labelled_df = create_df(
        spark,
        [(n, GEARS[n % 3], float(n % 3)) for n in range(30)],
        "ship bigint, type string, a double",
    )
    unlabelled_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "id AS ship", "id % 3 AS a"
    )
    scored_df = cross_val_predict(
        TrainingSet.deal(labelled_df, ["a"], folds=2),
        unlabelled_df,
        random_forest(trees=5),
    )
    partition_counts_df = (
        scored_df.withColumn("task", spark_partition_id())
        .where("split = 'test'")
        .groupBy("task")
        .count()
    )
    assert [row["count"] for row in partition_counts_df.collect()] == [5000] * 12


def test_held_out_tracks_are_classified_accurately(spark, sample_dir, labels, output):
    fixes_df = train_fixes(spark, sample_dir)
    is_held_out = expr("pmod(hash(ship), 3) = 0")
    mislabelled_df = fixes_df.where(is_held_out).withColumn("type", lit(GEARS[0]))
    run = classification.classify_tracks(
        fixes_df.where(~is_held_out), mislabelled_df, output
    )
    assert_same_rows(
        read_result(spark, f"{output}/result"), run.predicted.select("ship", "pred")
    )
    assert (
        macro_f1(
            *labels.align(run.predicted.toPandas().set_index("ship").pred, join="inner")
        )
        >= MIN_F1
    )


def test_reports_cover_every_vessel_in_edge_case_data(spark, awkward_dir, output):
    split_dfs = train_fixes(spark, awkward_dir), read_test_fixes(spark, awkward_dir)
    run = classification.classify_with_embeddings(*split_dfs, output, FAST_CONFIG)
    vessels = run_reference_query("design_matrix", awkward_dir).to_pandas()
    excluded = vessels[(vessels.split == "train") & vessels.type.isna()]
    assert_pred_is_argmax(run.both_splits().toPandas())
    assert run.both_splits().count() == len(vessels) - len(excluded)

    def read_report(name: str) -> pd.DataFrame:
        return Table(spark, f"{output}/reports/{name}").read().toPandas()

    assert sorted(read_report("left_out").ship) == sorted(excluded.ship)
    assert set(read_report("scores").fold) == {-1, 0, 1}
    assert dict(read_report("true_shares").set_index("type").vessels) == dict(
        vessels.type.value_counts()
    )
    assert read_report("predicted_shares").share.sum() == pytest.approx(1)
    assert len(read_report("ranked_features")) == 36 + 16


@pytest.mark.parametrize(
    "learner",
    [random_forest, lambda: LogisticRegression(maxIter=3)],
    ids=["forest", "linear"],
)
def test_cross_validation_supports_any_probabilistic_classifier(
    spark, awkward_dir, output, learner
):
    no_gillnets_df = train_fixes(spark, awkward_dir).where(f"type != '{GEARS[-1]}'")
    unlabelled_df = read_test_fixes(spark, awkward_dir)
    scored_df = classification.classify_with_estimator(
        no_gillnets_df, unlabelled_df, output, learner(), folds=3
    )
    assert_pred_is_argmax(scored_df.toPandas())
    assert scored_df.where("split = 'test'").count() == 6


def test_training_can_use_revised_labels(spark, awkward_dir, output):
    revised_labels = run_reference_query("apply_label_reports", awkward_dir)
    classification.train_models(
        train_fixes(spark, awkward_dir),
        output,
        FAST_CONFIG,
        spark.createDataFrame(revised_labels),
    )
    pooled_df = (
        Table(spark, f"{output}/reports/scores")
        .read()
        .where("fold = -1")
        .selectExpr("type", "tp + fn")
    )
    expected = (
        revised_labels.to_pandas()
        .query("action != 'inserted' and type in @GEARS")
        .type.value_counts()
    )
    assert dict(pooled_df.collect()) == dict(expected)


def test_already_evaluated_configs_are_skipped(spark, awkward_dir, output, monkeypatch):
    fixes_df = train_fixes(spark, awkward_dir)
    trained_params = []
    original_train_folds = selection.train_folds

    def spy_train_folds(training, settings):
        trained_params.append((settings.learning_rate, settings.depth))
        return original_train_folds(training, settings)

    monkeypatch.setattr(selection, "train_folds", spy_train_folds)
    shallow_config = replace(
        FAST_CONFIG, boosting=replace(FAST_CONFIG.boosting, depth=1)
    )
    for learning_rates, config in (
        ([0.1], FAST_CONFIG),
        ([0.1, 0.2], FAST_CONFIG),
        ([0.1], shallow_config),
    ):
        assert selection.compare_settings(
            fixes_df, output, {"speed": ["v_std"]}, learning_rates, config
        ).count() == len(learning_rates)
    assert trained_params == [(0.1, 2), (0.2, 2), (0.1, 1)]
