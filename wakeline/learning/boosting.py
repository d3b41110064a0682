"""Multiclass gradient boosting with early stopping, training all folds in parallel.

MLlib's gradient-boosted trees support only binary classification, lack patience-based early stopping, and run several
jobs per tree, which makes thousands of rounds impractical. Here each fold's trees are grown in a single task, on a
sample of labelled vessels with a configurable maximum size. Spark then computes each round's loss over all vessels,
and those losses determine whether a fold stops or continues training.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode

from wakeline.learning.growing import (
    FIXED_POINT_UNIT,
    BoostingConfig,
    generate_boosted_trees,
    losses_by_round,
    find_early_stopping_round,
    fixed_point_log_losses,
)
from wakeline.learning.matrices import as_matrix
from wakeline.learning.trees import TREES_SCHEMA, FoldModel, Trees
from wakeline.runtime import materialize, register_pickle_by_value, task_count

register_pickle_by_value(__name__)

# Below the lower bound, per-tree overhead outweighs the time a task spends processing vessels.
VESSELS_PER_TASK = (2_000, 250_000)


def boost_folds(
    examples: DataFrame,
    class_counts: np.ndarray,
    folds: Sequence[int],
    settings: BoostingConfig,
) -> Iterator[list[FoldModel]]:
    """Train a model for each of `folds` on the examples of the other folds, yielding models as they finish.

    `examples` are materialized rows of `ship, fold, label, features` and `place`, a random rank within the label.
    `class_counts` holds their counts by fold and label. Held-out examples are used only for early stopping.
    """
    split_sizes = np.column_stack(
        [class_counts.sum() - class_counts.sum(axis=1), class_counts.sum(axis=1)]
    )
    models = {fold: _init_fold_model(fold, class_counts, settings) for fold in folds}
    if untrainable_folds := [fold for fold in folds if not split_sizes[fold][0]]:
        yield [models.pop(fold) for fold in untrainable_folds]
    if not models:
        return
    sample = materialize(
        _stratified_sample(examples, class_counts.sum(axis=0), settings.max_fitted)
    )
    while models:
        models = _grow_folds_in_parallel(sample, models, settings)
        finished_models = []
        for fold, loss_sums in _aggregate_losses(
            examples, int(class_counts.sum()), models
        ).items():
            losses = np.vstack(
                [
                    models[fold].losses,
                    loss_sums * FIXED_POINT_UNIT / np.maximum(split_sizes[fold], 1),
                ]
            )
            model = models[fold] = replace(models[fold], losses=losses)
            best_round, stop_round = find_early_stopping_round(
                model.losses[:, 1], settings.patience
            )
            if not split_sizes[fold][1]:
                finished_models.append(
                    replace(models.pop(fold), losses=model.losses[:0])
                )
            elif stop_round or len(model.trees) == settings.max_rounds:
                finished_models.append(
                    replace(
                        models.pop(fold),
                        trees=model.trees[:best_round],
                        losses=model.losses[:stop_round],
                    )
                )
        if finished_models:
            yield finished_models


def _init_fold_model(
    fold: int, class_counts: np.ndarray, settings: BoostingConfig
) -> FoldModel:
    counts = class_counts.sum(axis=0) - class_counts[fold] + 0.5
    empty_trees = Trees.unsplit(0, settings.depth, len(counts))
    return FoldModel(fold, np.log(counts / counts.sum()), empty_trees, np.zeros((0, 2)))


def _stratified_sample(
    examples: DataFrame, class_sizes: np.ndarray, max_samples: int
) -> DataFrame:
    quotas = [
        size * max_samples // int(class_sizes.sum()) for size in class_sizes.tolist()
    ]
    return examples.where(col("place") <= get(lit(quotas), "label")).select(
        "ship", "fold", "label", "features"
    )


def _grow_folds_in_parallel(
    sample: DataFrame, models: Mapping[int, FoldModel], settings: BoostingConfig
) -> dict[int, FoldModel]:
    replicated_df = sample.select(
        "*", posexplode(lit(list(models))).alias("task", "model")
    )
    grow_trees = partial(_grow_fold_trees, models, settings)
    trees_df = replicated_df.repartitionById(len(models), "task").mapInArrow(
        grow_trees, f"fold bigint, {TREES_SCHEMA}"
    )
    new_trees = {
        row["fold"]: Trees.from_record(row)
        for row in trees_df.toArrow().to_pandas().to_dict("records")
    }
    return {
        fold: replace(model, trees=Trees.joined([model.trees, new_trees[fold]]))
        for fold, model in models.items()
    }


def _grow_fold_trees(
    models: Mapping[int, FoldModel],
    settings: BoostingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Grow one model's next trees. On the first pass, early stopping on the sample's held-out vessels sets how many."""
    fold, train_data, (held_out_features, held_out_labels) = _load_fold_data(batches)
    model = models[fold]
    round_limit = settings.max_rounds
    if len(model.trees):
        round_limit = min(
            round_limit,
            find_early_stopping_round(model.losses[:, 1], settings.patience)[0]
            + settings.patience,
        )
    tree_iterator = generate_boosted_trees(
        *train_data, model.scores(train_data[0]), settings, len(model.trees)
    )
    del train_data
    scores = model.scores(held_out_features)
    trees = []
    losses = []
    for tree in islice(tree_iterator, round_limit - len(model.trees)):
        scores += tree.score(0, held_out_features)
        trees.append(tree)
        losses.append(fixed_point_log_losses(scores, held_out_labels).sum())
        if find_early_stopping_round(losses, settings.patience)[1]:
            break
    yield pa.RecordBatch.from_pylist(
        [{"fold": model.fold, **Trees.joined(trees).as_record()}]
    )


def _load_fold_data(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Return a task's fold and the features and labels of its training and held-out sets. Row order is not guaranteed."""
    train_chunks, held_out_chunks = [], []
    for batch in batches:
        fold = batch["model"][0].as_py()
        features = as_matrix(batch["features"])
        labels = batch["label"].to_numpy()
        is_held_out = batch["fold"].to_numpy() == fold
        for chunks, mask in (
            (train_chunks, ~is_held_out),
            (held_out_chunks, is_held_out),
        ):
            chunks.append((np.asfortranarray(features[mask]), labels[mask]))
    return fold, *(
        tuple(map(np.concatenate, zip(*chunks)))
        for chunks in (train_chunks, held_out_chunks)
    )


def _aggregate_losses(
    examples: DataFrame, vessels: int, models: Mapping[int, FoldModel]
) -> dict[int, np.ndarray]:
    """Sum `fixed_point_log_losses` over the full training and held-out sets for each fold and unevaluated round."""
    tasks_per_model = task_count(examples.sparkSession, vessels, *VESSELS_PER_TASK)
    replicated_df = examples.select(
        "*", posexplode(lit(list(models))).alias("copy", "model")
    )
    partitioned_df = replicated_df.repartitionById(
        len(models) * tasks_per_model,
        expr(f"int(copy * {tasks_per_model} + pmod(hash(ship), {tasks_per_model}))"),
    )
    schema = "model bigint, round bigint, training double, held_out double"
    partial_sums = partitioned_df.select(
        "model", "fold", "label", "features"
    ).mapInArrow(partial(_compute_partition_losses, models), schema)
    totals = (
        partial_sums.groupBy("model", "round")
        .sum("training", "held_out")
        .toArrow()
        .to_pandas()
        .sort_values("round")
    )
    return {fold: totals[totals.model == fold].to_numpy()[:, 2:] for fold in models}


def _compute_partition_losses(
    models: Mapping[int, FoldModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model, loss_sums = None, 0
    for batch in batches:
        model = models[batch["model"][0].as_py()]
        features = as_matrix(batch["features"])
        labels = batch["label"].to_numpy()
        evaluated_rounds = len(model.losses)
        scores = replace(model, trees=model.trees[:evaluated_rounds]).scores(features)
        held_out_indices = np.flatnonzero(batch["fold"].to_numpy() == model.fold)
        losses = []
        for example_losses in losses_by_round(
            model.trees[evaluated_rounds:], scores, features, labels
        ):
            held_out_loss = example_losses.take(held_out_indices).sum()
            losses.append((example_losses.sum() - held_out_loss, held_out_loss))
        loss_sums = loss_sums + np.array(losses)
    if model is not None:
        columns = [
            np.full(len(loss_sums), model.fold),
            np.arange(len(model.losses), len(model.trees)),
            *loss_sums.T,
        ]
        yield pa.record_batch(columns, names=["model", "round", "training", "held_out"])
