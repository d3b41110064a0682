"""Resumable cross-validation that trains one gradient-boosted model per fold."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from wakeline.functions.gear import GEARS
from wakeline.learning.boosting import boost_folds
from wakeline.learning.ensemble import Ensemble, feature_vector
from wakeline.learning.folds import with_folds
from wakeline.learning.growing import BoostingConfig
from wakeline.runtime import materialize
from wakeline.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled vessels assigned to stratified folds.

    `examples` has columns `ship, type, label, features, place, fold`; `class_counts` counts them by fold and label.
    `preference` is the tie-break order of the gears, sorted by minimum ship ID. `checksum` changes whenever an
    example does.
    """

    examples: DataFrame
    features: tuple[str, ...]
    class_counts: np.ndarray
    preference: tuple[str, ...]
    checksum: int

    @classmethod
    def deal(
        cls, vessels: DataFrame, features: Sequence[str], folds: int = 5, seed: int = 42
    ) -> "TrainingSet":
        """Assign `vessels` to folds. Requires `ship`, the feature columns and a `type` that is one of `GEARS`."""
        if folds < 2:
            raise ValueError("Cross-validation needs at least two folds.")
        label = (array_position(lit(list(GEARS)), col("type")) - 1).cast("int")
        labelled_df = vessels.select(
            "ship",
            "type",
            label.alias("label"),
            feature_vector(features).alias("features"),
        )
        examples = materialize(with_folds(materialize(labelled_df), folds, seed))
        fold_stats_df = examples.groupBy("fold", "label").agg(
            F.count("*"),
            F.min("ship"),
            expr("bit_xor(xxhash64(ship, fold, label, string(features)))"),
        )
        class_counts = np.zeros((folds, len(GEARS)), np.int64)
        min_ship_by_gear = {}
        checksum = 0
        for fold, label, count, ship, digest in fold_stats_df.collect():
            class_counts[fold, label] = count
            min_ship_by_gear[GEARS[label]] = min(
                ship, min_ship_by_gear.get(GEARS[label], ship)
            )
            checksum ^= digest
        preference = sorted(
            GEARS, key=lambda gear: min_ship_by_gear.get(gear, float("inf"))
        )
        return cls(examples, tuple(features), class_counts, tuple(preference), checksum)

    @property
    def folds(self) -> int:
        return len(self.class_counts)

    @property
    def vessels(self) -> int:
        return int(self.class_counts.sum())

    def using(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy restricted to `features`, with the same vessels and fold assignments."""
        feature_sql = ", ".join(
            f"features[{self.features.index(name)}]" for name in features
        )
        examples = self.examples.withColumn("features", expr(f"array({feature_sql})"))
        return replace(self, examples=examples, features=tuple(features))

    def fingerprint(self, settings: BoostingConfig) -> str:
        """Return a hash of the data and settings that matches only for runs that produce the same models."""
        run_key = self.checksum, self.class_counts.tolist(), self.features, settings
        return hashlib.sha256(repr(run_key).encode()).hexdigest()[:16]


def train_folds(
    training: TrainingSet,
    settings: BoostingConfig = BoostingConfig(),
    progress: str | None = None,
) -> Ensemble:
    """Train one model per fold.

    If a `progress` directory is given, each model is checkpointed as soon as it finishes, and a later run with the
    same data and settings trains only the missing folds.
    """
    spark = training.examples.sparkSession
    ensemble = Ensemble(spark, training.features, training.preference, ())
    checkpoint = (
        Table(spark, f"{progress}/{training.fingerprint(settings)}")
        if progress
        else None
    )
    models = (
        list(Ensemble.load(spark, checkpoint.path).models)
        if checkpoint and checkpoint.exists()
        else []
    )
    missing_folds = sorted(
        set(range(training.folds)) - {model.fold for model in models}
    )
    log.info(
        "Training folds %s on %d features: %s",
        missing_folds,
        len(training.features),
        ", ".join(training.features),
    )
    for finished_models in boost_folds(
        training.examples, training.class_counts, missing_folds, settings
    ):
        for model in finished_models:
            log.info(
                "Fold %d keeps %d of %d rounds",
                model.fold,
                len(model.trees),
                len(model.losses),
            )
        if checkpoint:
            checkpoint.append(
                replace(ensemble, models=tuple(finished_models)).as_table()
            )
        models += finished_models
    return replace(ensemble, models=tuple(sorted(models, key=lambda model: model.fold)))
