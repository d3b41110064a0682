"""Jobs that train gear classifiers on labelled tracks and predict the gear of other vessels.

The output folder receives the fold `models`, the `result` as CSV, and `reports` with per-fold and pooled macro-F1,
class distributions and feature rankings. If `result_file` is given, the result is also written there as a single file.
To resume an interrupted run, restart it with the same output folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.jobs.reports import publish_reports
from wakeline.jobs.tracks import ingest_folders
from wakeline.jobs.unsupervised import embed_tracks
from wakeline.learning.clustering import predict_nearest_centroid
from wakeline.learning.cross_validation import TrainingSet, train_folds
from wakeline.learning.embeddings import vector_features
from wakeline.learning.ensemble import Ensemble
from wakeline.learning.forest import cross_val_predict, random_forest
from wakeline.learning.growing import BoostingConfig
from wakeline.learning.metrics import class_scores, fold_scores
from wakeline.learning.skipgram import SkipGramConfig
from wakeline.operators.feature_sets import GEOGRAPHIC, PROJECTED
from wakeline.operators.features import (
    build_features,
    build_split_matrix,
    build_training_matrix,
)
from wakeline.operators.labels import gear_shares, relabel
from wakeline.operators.quality import keep_latest_deliveries
from wakeline.operators.speeds import speed_profiles
from wakeline.runtime import materialize, run_concurrently
from wakeline.sources.inputs import union_splits
from wakeline.sources.results import write_result
from wakeline.sources.table import Table


@dataclass(frozen=True)
class Recipe:
    """Feature and training settings. With `carry`, steps are computed across each whole table instead of per vessel."""

    features: Sequence[str] = GEOGRAPHIC
    boosting: BoostingConfig = BoostingConfig()
    folds: int = 5
    fold_seed: int = 42
    carry: bool = False

    def deal(self, vessels: DataFrame) -> TrainingSet:
        return TrainingSet.deal(vessels, self.features, self.folds, self.fold_seed)

    def matrix(self, train: DataFrame, test: DataFrame) -> DataFrame:
        return build_split_matrix(union_splits(train, test), self.features, self.carry)

    def train(self, training_set: TrainingSet, progress: str | None = None) -> Ensemble:
        return replace(
            train_folds(training_set, self.boosting, progress), carry=self.carry
        )


DEFAULT_CONFIG = Recipe()
CARRY_CONFIG = Recipe(carry=True)
PROJECTED_CONFIG = Recipe(PROJECTED, BoostingConfig(max_rounds=1000, patience=100))


@dataclass(frozen=True)
class ClassificationResult:
    """The fold models, their out-of-fold predictions for the training set, and their predictions for the test set."""

    ensemble: Ensemble
    held_out: DataFrame
    predicted: DataFrame

    def both_splits(self) -> DataFrame:
        return self.held_out.withColumn("split", lit("train")).unionByName(
            self.predicted.withColumn("split", lit("test")), allowMissingColumns=True
        )


def cross_validate(
    train: DataFrame, recipe: Recipe = DEFAULT_CONFIG
) -> tuple[Ensemble, DataFrame]:
    """Train fold models on labelled fixes and return them with their out-of-fold predictions. Nothing is saved."""
    training_set = recipe.deal(
        build_training_matrix(train, recipe.features, recipe.carry)
    )
    ensemble = recipe.train(training_set)
    return ensemble, ensemble.predict_held_out(training_set.examples)


def train_models(
    train: DataFrame,
    output: str,
    recipe: Recipe = DEFAULT_CONFIG,
    labels: DataFrame | None = None,
) -> str:
    """Train and save the fold models, and return their path for `score_tracks`.

    If given, `labels` (such as the output of `apply_label_reports`) override the labels in the tracks.
    """
    if labels is None:
        training_set = recipe.deal(
            build_training_matrix(train, recipe.features, recipe.carry)
        )
    else:
        training_set = recipe.deal(
            relabel(build_features(train, recipe.features, carry=recipe.carry), labels)
        )
    ensemble = recipe.train(training_set, progress=f"{output}/progress")
    run_concurrently(
        train.sparkSession,
        lambda: ensemble.save(f"{output}/models"),
        lambda: publish_reports(
            output,
            {"scores": fold_scores(ensemble.predict_held_out(training_set.examples))},
        ),
    )
    return f"{output}/models"


def score_tracks(
    fixes: DataFrame, models: str, output: str, result_file: str | None = None
) -> DataFrame:
    """Score tracks with saved models and write the per-fold `probabilities` and the ensemble's `result`."""
    spark = fixes.sparkSession
    ensemble = Ensemble.load(spark, models)
    fold_predictions = ensemble.predict_by_fold(
        build_features(fixes, ensemble.features, carry=ensemble.carry)
    )
    probabilities = (
        Table(spark, f"{output}/probabilities").replace(fold_predictions).read()
    )
    write_result(
        probabilities.filter(f"fold = {ensemble.models[0].fold}"),
        f"{output}/result",
        result_file,
    )
    return probabilities


def classify_tracks(
    train: DataFrame,
    test: DataFrame,
    output: str,
    recipe: Recipe = DEFAULT_CONFIG,
    result_file: str | None = None,
) -> ClassificationResult:
    """Run the end-to-end classification pipeline on train and test fixes."""
    return classify_matrix(recipe.matrix(train, test), output, recipe, result_file)


def classify_folders(
    spark: SparkSession,
    train_folder: str,
    test_folder: str,
    output: str,
    recipe: Recipe = DEFAULT_CONFIG,
    result_file: str | None = None,
) -> ClassificationResult:
    """Run the end-to-end classification pipeline on train and test folders of CSV track files."""
    ingested_fixes = ingest_folders(
        spark, {"train": train_folder, "test": test_folder}, output
    )
    return classify_delivery(ingested_fixes, output, recipe, result_file)


def classify_delivery(
    ingested_fixes: DataFrame,
    output: str,
    recipe: Recipe = DEFAULT_CONFIG,
    result_file: str | None = None,
) -> ClassificationResult:
    """Train on the ingested 'train' folder and classify the 'test' folder, using each vessel's latest file."""
    fixes = keep_latest_deliveries(
        ingested_fixes.filter("folder IN ('train', 'test')")
    ).withColumnRenamed("folder", "split")
    return classify_matrix(
        build_split_matrix(fixes, recipe.features, recipe.carry),
        output,
        recipe,
        result_file,
    )


def classify_with_embeddings(
    train: DataFrame,
    test: DataFrame,
    output: str,
    recipe: Recipe = DEFAULT_CONFIG,
    result_file: str | None = None,
    embedding: SkipGramConfig = SkipGramConfig(),
) -> ClassificationResult:
    """Classify as in `classify_tracks`, using each vessel's track embedding as additional features."""
    embedding_features, vessels = run_concurrently(
        train.sparkSession,
        lambda: vector_features(
            embed_tracks(train, test, output, embedding), embedding.dimensions
        ),
        lambda: materialize(recipe.matrix(train, test)),
    )
    extended_recipe = replace(
        recipe,
        features=(*recipe.features, *embedding_features.drop("split", "ship").columns),
    )
    return classify_matrix(
        vessels.join(embedding_features, ["split", "ship"]),
        output,
        extended_recipe,
        result_file,
    )


def classify_matrix(
    vessels: DataFrame, output: str, recipe: Recipe, result_file: str | None = None
) -> ClassificationResult:
    """Train, predict and publish reports for a feature matrix from `build_split_matrix`."""
    vessels = materialize(vessels)
    training_set = recipe.deal(vessels.filter("type IS NOT NULL"))
    ensemble = recipe.train(training_set, progress=f"{output}/progress")
    oof_predictions, test_predictions, _ = run_concurrently(
        vessels.sparkSession,
        lambda: materialize(ensemble.predict_held_out(training_set.examples)),
        lambda: materialize(
            ensemble.predict(vessels.filter("split = 'test'").drop("split", "type"))
        ),
        lambda: ensemble.save(f"{output}/models"),
    )
    reports = {
        "vessels": vessels.selectExpr(
            "count(type) AS trained_on",
            "count_if(split = 'train' AND type IS NULL) AS without_valid_label",
            "count_if(split = 'test') AS classified",
        ),
        "left_out": vessels.filter("split = 'train' AND type IS NULL").select("ship"),
        "scores": fold_scores(oof_predictions),
        "true_shares": gear_shares(oof_predictions, "type"),
        "predicted_shares": gear_shares(test_predictions, "pred"),
        "ranked_features": ensemble.ranked_features(),
    }
    run_concurrently(
        vessels.sparkSession,
        lambda: write_result(test_predictions, f"{output}/result", result_file),
        lambda: publish_reports(output, reports),
    )
    return ClassificationResult(ensemble, oof_predictions, test_predictions)


def classify_with_estimator(
    train: DataFrame,
    test: DataFrame,
    output: str,
    estimator: Estimator | None = None,
    folds: int = 30,
    fold_seed: int = 12306,
    result_file: str | None = None,
) -> DataFrame:
    """Cross-validate an MLlib classifier (a random forest by default) and return predictions for both splits."""
    vessels = materialize(build_split_matrix(union_splits(train, test), GEOGRAPHIC))
    training_set = TrainingSet.deal(
        vessels.filter("type IS NOT NULL"), GEOGRAPHIC, folds, fold_seed
    )
    predictions = materialize(
        cross_val_predict(
            training_set, vessels.filter("split = 'test'"), estimator or random_forest()
        )
    )
    run_concurrently(
        train.sparkSession,
        lambda: write_result(
            predictions.filter("split = 'test'"), f"{output}/result", result_file
        ),
        lambda: publish_reports(
            output, {"scores": fold_scores(predictions.filter("split = 'train'"))}
        ),
    )
    return predictions


def classify_by_speed(train: DataFrame, test: DataFrame, output: str) -> DataFrame:
    """Classify vessels with a nearest-centroid baseline on their speed profiles."""
    profiles = speed_profiles(union_splits(train, test))
    labelled_profiles = profiles.selectExpr(
        "split", "ship", "if(split = 'train', gear, NULL) AS type", "profile"
    )
    predictions = predict_nearest_centroid(labelled_profiles)
    publish_reports(
        output,
        {"scores": class_scores(predictions.filter("type IS NOT NULL"), "split")},
    )
    return predictions.drop("profile")
