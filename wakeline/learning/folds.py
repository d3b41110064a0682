"""Shuffled, stratified k-fold and holdout splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.operators.ordering import Order, with_position
from wakeline.operators.skew import join_lookup

# Shuffle each class by sorting on a hash; the hash's leading bits split the class into evenly sized blocks.
_SHUFFLE_ORDER = Order(("type",), "draw", "shiftright(draw.hash, 50)")


def shuffle_within_classes(vessels: DataFrame, seed: int = 42) -> DataFrame:
    """Add `place`, a 1-based shuffled position within each `type` that depends only on the ship IDs and the seed."""
    hashed_df = vessels.withColumn(
        "draw", expr(f"struct(xxhash64(ship, {seed}L) AS hash, ship)")
    )
    return with_position(hashed_df, _SHUFFLE_ORDER, "place").drop("draw")


def with_folds(vessels: DataFrame, num_folds: int = 5, seed: int = 42) -> DataFrame:
    """Add each vessel's shuffled `place` and validation `fold`. Within a class, fold sizes differ by at most one."""
    # Offset the starting fold per class so that the remainders do not all end up in the first folds.
    return shuffle_within_classes(vessels, seed).withColumn(
        "fold", expr(f"int((place + crc32(type)) % {num_folds})")
    )


def with_held_out(
    vessels: DataFrame, holdout_divisor: int = 5, seed: int = 42
) -> DataFrame:
    """Add a `held_out` flag for a random 1/`holdout_divisor` of each gear's vessels, rounded down."""
    quotas_df = vessels.groupBy("type").agg(
        expr(f"count(*) div {holdout_divisor} AS quota")
    )
    shuffled_df = join_lookup(
        shuffle_within_classes(vessels, seed), quotas_df, ["type"], "inner", "ship"
    )
    return shuffled_df.select(*vessels.columns, expr("place <= quota AS held_out"))


def fold_roles(vessels: DataFrame, num_folds: int = 5, seed: int = 42) -> DataFrame:
    """Return one row per vessel and fold, with `role` 'valid' in its validation fold and 'train' otherwise."""
    return (
        with_folds(vessels, num_folds, seed)
        .selectExpr(
            "ship",
            "type",
            "fold AS held_out",
            f"explode(sequence(0, {num_folds - 1})) AS fold",
        )
        .selectExpr(
            "ship", "fold", "type", "if(fold = held_out, 'valid', 'train') AS role"
        )
    )
