"""Ensemble of per-fold models: scoring, persistence, explanations and training diagnostics."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    avg,
    col,
    dense_rank,
    desc,
    lit,
    posexplode,
)

from wakeline.functions.gear import GEARS, PROBABILITY_COLUMNS
from wakeline.learning.matrices import as_list_array, as_matrix
from wakeline.learning.metrics import most_probable_gear
from wakeline.learning.trees import NO_SPLIT, TREES_SCHEMA, FoldModel, Trees
from wakeline.runtime import create_small_table
from wakeline.sources.table import Table

_MODEL_SCHEMA = (
    "fold int, features array<string>, carry boolean, classes array<string>, preference array<string>,"
    f" prior array<double>, losses array<double>, {TREES_SCHEMA}"
)


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the features into one array. Single precision also masks rounding noise from distributed sums."""
    return F.expr(
        f"array({', '.join(f'nanvl(float({name}), float(NULL))' for name in features)})"
    )


@dataclass(frozen=True)
class Ensemble:
    """Per-fold models trained on `features`. `preference` lists the gears in tie-break order.

    `carry` means that the features must be built from steps (row-to-row differences) across the whole table. The
    models are serialized with the scoring tasks. Their size depends only on the settings: by default, a third of a
    kilobyte per round and fold.
    """

    spark: SparkSession
    features: tuple[str, ...]
    preference: tuple[str, ...]
    models: tuple[FoldModel, ...]
    carry: bool = False

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        rows = sorted(Table(spark, path).read().collect(), key=lambda row: row.fold)
        if tuple(rows[0].classes) != GEARS:
            raise ValueError(
                f"The models at {path} know other classes: {rows[0].classes}"
            )
        models = tuple(map(_model_from_row, rows))
        return cls(
            spark,
            tuple(rows[0].features),
            tuple(rows[0].preference),
            models,
            rows[0].carry,
        )

    def save(self, path: str) -> None:
        """Save the models with their feature list and class labels, overwriting any existing models at `path`."""
        Table(self.spark, path).replace(self.as_table())

    def as_table(self) -> DataFrame:
        """Return a DataFrame with one row per model."""
        metadata = list(self.features), self.carry, list(GEARS), list(self.preference)
        rows = [
            (
                m.fold,
                *metadata,
                m.prior,
                m.losses.ravel(),
                *m.trees.as_record().values(),
            )
            for m in self.models
        ]
        return create_small_table(self.spark, rows, _MODEL_SCHEMA)

    def predict(self, vessels: DataFrame) -> DataFrame:
        """Replace the feature columns with the models' mean probabilities and the most probable gear, `pred`."""
        return self._score_by_all(vessels).drop("_scored", *self.features)

    def predict_by_fold(self, vessels: DataFrame) -> DataFrame:
        """Return each model's probabilities, one row per vessel and `fold`. `pred` is the ensemble prediction."""
        folds = posexplode(lit([model.fold for model in self.models])).alias(
            "_model", "fold"
        )
        fold_columns = {
            name: F.expr(f"_scored[_model * {len(GEARS)} + {i}]")
            for i, name in enumerate(PROBABILITY_COLUMNS)
        }
        scored_df = self._score_by_all(vessels)
        return (
            scored_df.select("*", folds)
            .withColumns(fold_columns)
            .drop("_scored", "_model", *self.features)
        )

    def predict_held_out(self, examples: DataFrame) -> DataFrame:
        """Return out-of-fold predictions, scoring each example with the model that was not trained on it."""
        models = self.models

        @arrow_udf("array<double>")
        def predict_proba(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for features, folds in batches:
                values = as_matrix(features)
                probabilities = np.empty((len(folds), len(GEARS)))
                for model in models:
                    fold_mask = folds.to_numpy() == model.fold
                    probabilities[fold_mask] = model.probabilities(values[fold_mask])
                yield as_list_array(probabilities)

        scored_df = examples.select(
            "ship", "type", "fold", predict_proba("features", "fold").alias("_scored")
        )
        return self._decide(
            scored_df, [f"_scored[{i}]" for i in range(len(GEARS))]
        ).drop("_scored")

    def explain(self, vessels: DataFrame) -> DataFrame:
        """Return the `contribution` to the predicted gear's raw `score` per `ship` and feature (`name`, `value`).

        A ship's contributions sum to its score minus `base`, the expected score when no features are known. They
        are ranked by descending absolute value, then by name.
        """
        models = self.models

        @arrow_udf("array<double>")
        def compute_contributions(features: pa.Array, gears: pa.Array) -> pa.Array:
            values = as_matrix(features)
            rows = np.arange(len(gears))
            gear = gears.to_numpy()
            total = np.zeros((len(values), 2 + values.shape[1]))
            for model in models:
                base, contributions = model.explain(values)
                total += np.column_stack(
                    [
                        model.scores(values)[rows, gear],
                        base[gear],
                        contributions[rows, :, gear],
                    ]
                )
            return as_list_array(total / len(models))

        gear_index = array_position(lit(list(GEARS)), col("pred")) - 1
        structs_sql = ", ".join(
            f"struct(-abs(_parts[{i}]) AS order, '{name}' AS name, double({name}) AS value, _parts[{i}] AS amount)"
            for i, name in enumerate(self.features, start=2)
        )
        ranked_df = (
            self._score_by_all(vessels)
            .withColumn(
                "_parts",
                compute_contributions(feature_vector(self.features), gear_index),
            )
            .selectExpr(
                "ship",
                "pred",
                "_parts[0] AS score",
                "_parts[1] AS base",
                f"sort_array(array({structs_sql})) AS all",
            )
            .select("*", posexplode("all").alias("at", "part"))
        )
        output_exprs = [
            "part.name",
            "part.value",
            "pred",
            "score",
            "base",
            "part.amount AS contribution",
            "at + 1 AS rank",
        ]
        return ranked_df.selectExpr("ship", *output_exprs)

    def loss_curves(self) -> DataFrame:
        """Return the training and validation loss per fold and round, with each fold's best round."""
        rows = [
            (model.fold, round_number, train_loss, valid_loss, len(model.trees))
            for model in self.models
            for round_number, (train_loss, valid_loss) in enumerate(
                model.losses, start=1
            )
        ]
        schema = (
            "fold int, round int, train_loss double, valid_loss double, best_round int"
        )
        return create_small_table(self.spark, rows, schema)

    def importance(self) -> DataFrame:
        """Return the split count (`score`) per feature and fold, with each feature's mean score and rank."""
        rows = []
        for model in self.models:
            split_features = model.trees.feature[model.trees.feature != NO_SPLIT]
            split_counts = np.bincount(split_features, minlength=len(self.features))
            rows += [
                (name, model.fold, score)
                for name, score in zip(self.features, split_counts)
            ]
        return (
            create_small_table(self.spark, rows, "name string, fold int, score bigint")
            .withColumn("mean_score", avg("score").over(Window.partitionBy("name")))
            .withColumn(
                "rank", dense_rank().over(Window.orderBy(desc("mean_score"), "name"))
            )
        )

    def ranked_features(self) -> DataFrame:
        """Return `rank, name, mean_score` for each feature, in descending order of importance."""
        return (
            self.importance()
            .select("rank", "name", "mean_score")
            .distinct()
            .orderBy("rank")
        )

    def _score_by_all(self, vessels: DataFrame) -> DataFrame:
        if missing_features := [
            name for name in self.features if name not in vessels.columns
        ]:
            raise ValueError(
                f"The models need features that the input lacks: {', '.join(missing_features)}"
            )
        models = self.models

        @arrow_udf("array<double>")
        def predict_proba(features: pa.Array) -> pa.Array:
            values = as_matrix(features)
            return as_list_array(
                np.hstack([model.probabilities(values) for model in models])
            )

        scored_df = vessels.withColumn(
            "_scored", predict_proba(feature_vector(self.features))
        )
        score_indices = np.arange(len(models) * len(GEARS)).reshape(
            len(models), len(GEARS)
        )
        mean_exprs = [
            f"({' + '.join(f'_scored[{i}]' for i in indices)}) / {len(models)}"
            for indices in score_indices.T
        ]
        return self._decide(scored_df, mean_exprs)

    def _decide(
        self, scored_df: DataFrame, probability_exprs: Sequence[str]
    ) -> DataFrame:
        columns = {
            name: F.expr(expr)
            for name, expr in zip(PROBABILITY_COLUMNS, probability_exprs)
        }
        return scored_df.withColumns(columns).withColumn(
            "pred", most_probable_gear(self.preference)
        )


def _model_from_row(row: Mapping) -> FoldModel:
    losses = np.array(row["losses"]).reshape(-1, 2)
    return FoldModel(
        row["fold"], np.array(row["prior"]), Trees.from_record(row), losses
    )
