"""Cross-validation for any probabilistic MLlib classifier, with a random forest as the default comparison model."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, transform

from wakeline.functions.gear import GEARS, PROBABILITY_COLUMNS
from wakeline.learning.cross_validation import TrainingSet
from wakeline.learning.ensemble import feature_vector
from wakeline.learning.metrics import most_probable_gear
from wakeline.operators.skew import repartition_deterministically
from wakeline.runtime import materialize, run_concurrently

# MLlib's trees reject missing values. A sentinel below every real value still lets a split isolate them.
_MISSING_SENTINEL = -1e30


def random_forest(
    trees: int = 30, depth: int = 8, min_leaf: int = 2, seed: int = 2020
) -> RandomForestClassifier:
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=min_leaf, seed=seed
    )
    # Cache node IDs to avoid traversing from the root at every level. The resulting trees are the same.
    return forest.setCacheNodeIds(True)


def cross_val_predict(
    training: TrainingSet, unlabelled_df: DataFrame, estimator: Estimator
) -> DataFrame:
    """Fit `estimator` once per fold and return `split, ship, type, fold`, the probabilities and `pred`.

    Training vessels get out-of-fold predictions. Unlabelled vessels get the mean over all models, computed within
    their existing partitions without a shuffle.
    """
    examples = _with_vectors(repartition_deterministically(training.examples, "ship"))
    examples = materialize(
        examples.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": len(GEARS)}}
        )
    )

    def fit_fold(fold: int) -> tuple[Model | None, DataFrame]:
        has_training_rows = training.vessels > training.class_counts[fold].sum()
        model = (
            estimator.copy().fit(examples.filter(f"fold != {fold}"))
            if has_training_rows
            else None
        )
        return model, materialize(
            _mean_probabilities(examples.filter(f"fold = {fold}"), [model])
        )

    models, held_out_dfs = zip(
        *run_concurrently(
            examples.sparkSession,
            *(partial(fit_fold, k) for k in range(training.folds)),
        )
    )
    test_df = _with_vectors(
        unlabelled_df.select(
            "ship", feature_vector(training.features).alias("features")
        )
    )
    return (
        reduce(DataFrame.union, held_out_dfs)
        .selectExpr("'train' AS split", "ship", "type", "fold", *PROBABILITY_COLUMNS)
        .unionByName(
            _mean_probabilities(test_df, models).withColumn("split", lit("test")),
            allowMissingColumns=True,
        )
        .withColumn("pred", most_probable_gear(training.preference))
    )


def _with_vectors(vessels: DataFrame) -> DataFrame:
    imputed_features = transform(
        "features", lambda value: coalesce(value.cast("double"), lit(_MISSING_SENTINEL))
    )
    return vessels.withColumn("features", array_to_vector(imputed_features))


def _mean_probabilities(
    vessels: DataFrame, models: Sequence[Model | None]
) -> DataFrame:
    """Replace `features` with mean class probabilities. A fold without a model contributes a uniform distribution."""
    for i, model in enumerate(models):
        probabilities = (
            vector_to_array(col("probability"))
            if model
            else lit([1 / len(GEARS)] * len(GEARS))
        )
        vessels = (model.transform(vessels) if model else vessels).withColumn(
            f"_model_{i}", probabilities
        )
        vessels = vessels.drop("rawPrediction", "probability", "prediction")
    model_columns = [f"_model_{i}" for i in range(len(models))]
    sum_exprs = (
        " + ".join(f"{column}[{gear_index}]" for column in model_columns)
        for gear_index in range(len(GEARS))
    )
    mean_columns = {
        name: expr(sum_expr) / len(models)
        for name, sum_expr in zip(PROBABILITY_COLUMNS, sum_exprs)
    }
    return vessels.withColumns(mean_columns).drop("features", *model_columns)
