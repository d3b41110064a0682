"""Jobs for feature selection and hyperparameter tuning by cross-validation."""

import threading
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain, product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from wakeline.jobs.classification import DEFAULT_CONFIG, PROJECTED_CONFIG, Recipe
from wakeline.learning.cross_validation import TrainingSet, train_folds
from wakeline.learning.growing import BoostingConfig
from wakeline.learning.metrics import macro_f1
from wakeline.operators.feature_sets import MODEL_INPUTS
from wakeline.operators.features import build_training_matrix
from wakeline.runtime import run_concurrently, create_small_table
from wakeline.sources.table import Table

ELIMINATION_CONFIG = replace(PROJECTED_CONFIG, folds=10)
NUM_SELECTED_FEATURES = 34
LEARNING_RATES = (0.03, 0.073683)

_SCORE_SCHEMA = "run string, feature_set string, learning_rate double, features int, vessels bigint, macro_f1 double"


def eliminate_features(
    train: DataFrame,
    output: str,
    keep: int = NUM_SELECTED_FEATURES,
    recipe: Recipe = ELIMINATION_CONFIG,
) -> DataFrame:
    """Select the top features by split importance, write them to `kept_features`, and retrain.

    Returns each feature's mean split count and whether it was selected, with the out-of-fold macro-F1 of both runs.
    """
    training_set = recipe.deal(
        build_training_matrix(train, recipe.features, recipe.carry)
    )
    ensemble = train_folds(training_set, recipe.boosting)
    ranked_features = ensemble.ranked_features()
    selected_features = (
        Table(train.sparkSession, f"{output}/kept_features")
        .replace(ranked_features.filter(f"rank <= {keep}"))
        .read()
    )
    reduced_set = training_set.using(
        [row.name for row in selected_features.orderBy("rank").collect()]
    )
    f1_all, f1_selected = run_concurrently(
        train.sparkSession,
        lambda: macro_f1(ensemble.predict_held_out(training_set.examples)),
        lambda: _held_out_f1(reduced_set, recipe.boosting),
    )
    return ranked_features.selectExpr(
        "name", "mean_score AS score", f"rank <= {keep} AS kept"
    ).withColumns(
        {
            "f1_all": lit(f1_all).cast("double"),
            "f1_kept": lit(f1_selected).cast("double"),
        }
    )


def compare_settings(
    train: DataFrame,
    output: str,
    feature_sets: Mapping[str, Sequence[str]] = MODEL_INPUTS,
    learning_rates: Sequence[float] = LEARNING_RATES,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Run a grid search over feature sets and learning rates on the same folds, and flag the `best` combination.

    Each score is appended to `setting_scores` as soon as it is computed, and is reused as long as the data and
    settings are unchanged. Ties are broken by fewer features, then by lower learning rate.
    """
    spark = train.sparkSession
    all_features = tuple(dict.fromkeys(chain(*feature_sets.values())))
    training_set = replace(recipe, features=all_features).deal(
        build_training_matrix(train, all_features, recipe.carry)
    )
    scores_table = Table(spark, f"{output}/setting_scores")
    write_lock = threading.Lock()

    def evaluate_run(
        run_id: str, name: str, subset: TrainingSet, settings: BoostingConfig
    ) -> None:
        row = (
            run_id,
            name,
            settings.learning_rate,
            len(subset.features),
            subset.vessels,
            _held_out_f1(subset, settings),
        )
        with write_lock:
            scores_table.append(create_small_table(spark, [row], _SCORE_SCHEMA))

    runs = {}
    # Start the slowest runs first so that the faster ones fill the remaining cores.
    grid = sorted(
        product(feature_sets.items(), learning_rates),
        key=lambda pair: (pair[1], -len(pair[0][1])),
    )
    for (name, features), rate in grid:
        subset, settings = training_set.using(features), replace(
            recipe.boosting, learning_rate=rate
        )
        runs[f"{name}-{subset.fingerprint(settings)}"] = name, subset, settings
    completed_runs = (
        {row.run for row in scores_table.read().select("run").collect()}
        if scores_table.exists()
        else set()
    )
    run_concurrently(
        spark,
        *(
            partial(evaluate_run, run_id, *args)
            for run_id, args in runs.items()
            if run_id not in completed_runs
        ),
    )

    rank = row_number().over(
        Window.orderBy(desc("macro_f1"), "features", "learning_rate")
    )
    return (
        scores_table.read()
        .filter(col("run").isin(list(runs)))
        .drop("run")
        .withColumn("best", rank == 1)
    )


def _held_out_f1(training_set: TrainingSet, settings: BoostingConfig) -> float | None:
    return macro_f1(
        train_folds(training_set, settings).predict_held_out(training_set.examples)
    )
