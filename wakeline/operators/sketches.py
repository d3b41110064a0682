"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    lit,
    month,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from wakeline.functions.clock import parse_time
from wakeline.functions.geo import CELL_COLUMNS, cell_columns
from wakeline.functions.readings import (
    prevent_filter_pushdown,
    finite_or_null,
    is_valid_position,
)
from wakeline.runtime import materialize

# Sentinel `month` value for a rollup row that covers all months.
ALL_MONTHS = 0


def approximate_quartiles(
    fixes: DataFrame, measures: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Return, per vessel and measure, the exact count and quartiles with a relative rank error of at most `rank_error`."""
    summary_exprs = [
        f"struct('{m}' AS measure, count({m}) AS n,"
        f" percentile_approx({m}, array(0.25D, 0.5D, 0.75D), {round(1 / rank_error)}) AS q)"
        for m in measures
    ]
    return (
        fixes.groupBy("ship")
        .agg(expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .selectExpr("ship", "inline(summaries)")
        .selectExpr("ship", "measure", "n", "q[0] AS q25", "q[1] AS q50", "q[2] AS q75")
    )


def cell_month_summaries(fixes: DataFrame) -> DataFrame:
    """Return the fix count and a theta sketch of ship ids per cell and month.

    A sketch keeps the 4096 lowest hashes, so it is exact for low-cardinality cells and has about 1.6% relative error
    for the others. It is unaffected by row order and duplicate fixes.
    """
    return (
        fixes.filter(is_valid_position())
        .withColumns(
            {**cell_columns(), "month": prevent_filter_pushdown(month(parse_time()))}
        )
        .filter("month IS NOT NULL")
        .groupBy(*CELL_COLUMNS, "month")
        .agg(count("*").alias("fixes"), theta_sketch_agg("ship", 12).alias("ships"))
    )


def vessel_counts(summaries: DataFrame) -> DataFrame:
    """Count fixes and estimate distinct vessels per cell, by month and overall. `summaries` may span several loads."""
    return (
        summaries.withColumn("month", expr(f"explode(array(month, {ALL_MONTHS}))"))
        .groupBy(*CELL_COLUMNS, "month")
        .agg(
            F.sum("fixes").alias("fixes"),
            theta_sketch_estimate(theta_union_agg("ships", 12)).alias("vessels"),
        )
    )


def frequent_positions(fixes: DataFrame, inverse_support: int = 5000) -> DataFrame:
    """Return every exact position found in at least `1 / inverse_support` of all fixes, and none below half that rate.

    Each partition builds its own frequent-items sketch, and the estimates are then summed by position, so no single
    task has to merge them all. Relative to the frequency threshold, a sum overestimates by at most a sixth, and
    underestimates by at most a third where sketches have omitted a position.
    """
    # Adding zero normalises -0.0 to 0.0, and doubles round-trip through strings without loss.
    positions = fixes.select(
        concat(finite_or_null("lat + 0D"), lit(","), finite_or_null("lon + 0D")).alias(
            "position"
        )
    )
    summaries = materialize(
        positions.dropna()
        .groupBy(spark_partition_id())
        .agg(
            expr(
                f"approx_top_k(position, {16 * inverse_support}, {16 * inverse_support}) AS top"
            ),
            count("*").alias("total"),
        )
    )
    return (
        summaries.selectExpr("inline(top) AS (position, fixes)")
        .groupBy("position")
        .agg(F.sum("fixes").alias("fixes"))
        .withColumn("total", summaries.agg(F.sum("total")).scalar())
        .filter(f"3 * fixes * {inverse_support} >= 2 * total")
        .selectExpr(
            "cast(split(position, ',') AS array<double>) AS position", "fixes", "total"
        )
        .selectExpr("position[0] AS lat", "position[1] AS lon", "fixes", "total")
    )
