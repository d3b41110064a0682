"""Class prediction from probabilities, and classification metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, expr, lit

from wakeline.functions.gear import PROBABILITY_COLUMNS, PROBABILITY_COLUMN_BY_GEAR

# Sentinel `fold` value for metrics pooled across all folds.
POOLED_FOLD = -1


def most_probable_gear(tie_break_order: Sequence[str]) -> Column:
    """Return the gear with the highest probability. Ties go to the earliest gear in `tie_break_order`."""
    when_clauses = " ".join(
        f"WHEN {PROBABILITY_COLUMN_BY_GEAR[gear]} THEN '{gear}'"
        for gear in tie_break_order
    )
    return expr(f"CASE greatest({', '.join(PROBABILITY_COLUMNS)}) {when_clauses} END")


def class_scores(
    predictions: DataFrame, *group_columns: str, times: str = "1"
) -> DataFrame:
    """Compute confusion counts and F1 per group and class from `type` and `pred`, weighting rows by `times`.

    `macro_f1` is the unweighted mean over the classes that occur as a label or prediction in the group. MLlib's
    F1 would weight the classes by support.
    """
    confusion_df = predictions.groupBy(*group_columns, "type", "pred").agg(
        expr(f"sum({times}) AS count")
    )
    outcomes_df = confusion_df.selectExpr(
        *group_columns,
        "type = pred AS hit",
        "count",
        "stack(2, type, true, pred, false) AS (type, is_truth)",
    )
    return (
        outcomes_df.groupBy(*group_columns, "type")
        .agg(
            expr("sum(if(hit AND is_truth, count, 0)) AS tp"),
            expr("sum(if(NOT hit AND NOT is_truth, count, 0)) AS fp"),
            expr("sum(if(NOT hit AND is_truth, count, 0)) AS fn"),
        )
        .withColumn("f1", expr("2 * tp / (2 * tp + fp + fn)"))
        .withColumn("macro_f1", avg("f1").over(Window.partitionBy(*group_columns)))
    )


def fold_scores(held_out_df: DataFrame, *group_columns: str) -> DataFrame:
    """Compute `class_scores` of out-of-fold predictions per fold, and across all folds as fold `POOLED_FOLD`."""
    exploded_df = held_out_df.selectExpr(
        *group_columns, "type", "pred", f"explode(array(fold, {POOLED_FOLD})) AS fold"
    )
    return class_scores(exploded_df, *group_columns, "fold")


def macro_f1(predictions: DataFrame) -> float | None:
    """Return the macro-F1 over all predictions, or None if there are none."""
    f1_rows = (
        class_scores(predictions.withColumn("fold", lit(POOLED_FOLD)), "fold")
        .select("f1")
        .collect()
    )
    return sum(sorted(row.f1 for row in f1_rows)) / len(f1_rows) if f1_rows else None
