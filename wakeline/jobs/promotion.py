"""Retrain after new reports and promote the candidate models only if they outperform the current ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wakeline.jobs.classification import DEFAULT_CONFIG, Recipe
from wakeline.jobs.reports import publish_reports
from wakeline.jobs.tracks import apply_label_reports
from wakeline.learning.ensemble import Ensemble
from wakeline.learning.folds import with_held_out
from wakeline.learning.metrics import class_scores, macro_f1
from wakeline.operators.features import build_features, build_training_matrix
from wakeline.operators.feed import merge_reports
from wakeline.operators.labels import relabel
from wakeline.runtime import materialize, run_concurrently, stage_as_parquet


def retrain_and_promote(
    tracks: DataFrame,
    reports: DataFrame,
    label_reports: DataFrame,
    output: str,
    recipe: Recipe = DEFAULT_CONFIG,
    held_out_one_in: int = 5,
) -> DataFrame:
    """Compare models trained on the existing tracks with models trained on the updated tracks and labels.

    Both are evaluated on the updated features and labels of `held_out` vessels that neither was trained on. They are
    saved with their scores under `current` and `candidate`. The `models` table used for scoring is then atomically
    replaced with the candidate if its macro-F1 is higher, and with the current models otherwise.
    """
    spark = tracks.sparkSession
    features, labels = run_concurrently(
        spark,
        lambda: build_features(
            stage_as_parquet(merge_reports(tracks, reports)),
            recipe.features,
            carry=recipe.carry,
        ),
        lambda: apply_label_reports(tracks, label_reports, output),
    )
    vessels = materialize(
        with_held_out(
            materialize(relabel(features, labels)), held_out_one_in, recipe.fold_seed
        )
    )
    held_out = vessels.filter("held_out")

    def train_and_evaluate(
        name: str, examples: DataFrame
    ) -> tuple[Ensemble, DataFrame, float | None]:
        ensemble = recipe.train(
            recipe.deal(examples), progress=f"{output}/{name}/progress"
        )
        ensemble.save(f"{output}/{name}/models")
        predictions = materialize(
            ensemble.predict(held_out).withColumn("model", lit(name))
        )
        publish_reports(
            f"{output}/{name}", {"scores": class_scores(predictions, "model")}
        )
        return (
            ensemble,
            predictions.selectExpr("ship", f"pred AS pred_{name}"),
            macro_f1(predictions),
        )

    current_examples = build_training_matrix(
        tracks, recipe.features, recipe.carry
    ).join(held_out, "ship", "anti")
    (current, current_predictions, f1_current), (
        candidate,
        candidate_predictions,
        f1_candidate,
    ) = run_concurrently(
        spark,
        partial(train_and_evaluate, "current", current_examples),
        partial(train_and_evaluate, "candidate", vessels.filter("NOT held_out")),
    )
    promoted = f1_current is not None and f1_candidate > f1_current
    (candidate if promoted else current).save(f"{output}/models")
    comparison = vessels.select("ship", "type", "held_out").join(
        current_predictions.join(candidate_predictions, "ship"), "ship", "left"
    )
    score_columns = {
        "f1_current": lit(f1_current).cast("double"),
        "f1_candidate": lit(f1_candidate).cast("double"),
    }
    return comparison.withColumns(score_columns | {"promoted": lit(promoted)})
