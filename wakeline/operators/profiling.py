"""Descriptive statistics of tracks and of feature tables: histograms, correlations, class profiles and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, expr

from wakeline.functions.statistics import correlation, truncate_to_bits, sample_std
from wakeline.operators.grouping import aggregate
from wakeline.operators.ordering import BLOCK, FILE_ORDER, Order, with_running_totals
from wakeline.operators.quantiles import Quantile, exact_quantiles
from wakeline.runtime import materialize


def histograms(fixes: DataFrame, measures: Sequence[str], bins: int = 10) -> DataFrame:
    """Count each vessel's values in equal-width bins over its own range, including empty bins.

    The last bin includes its upper edge, and the range of a constant measure is widened by 0.5 on each side.
    """
    blocked_df = FILE_ORDER.cut(fixes).selectExpr(
        "ship", BLOCK, *(f"double({m}) AS {m}" for m in measures)
    )
    # Replicate each track's ranges per block and add the block to the join key, so long tracks do not skew the join.
    vessel_window = Window.partitionBy("ship")
    range_aggs = [(measure, agg) for measure in measures for agg in ("min", "max")]
    ranges = (
        blocked_df.groupBy("ship", BLOCK)
        .agg(*(expr(f"{agg}({m}) AS {m}_{agg}") for m, agg in range_aggs))
        .withColumns(
            {
                f"{m}_{agg}": expr(f"{agg}({m}_{agg})").over(vessel_window)
                for m, agg in range_aggs
            }
        )
    )
    measure_structs = ", ".join(
        f"struct({i} AS i, {m} AS value, {m}_min AS a, {m}_max AS b)"
        for i, m in enumerate(measures)
    )
    values = (
        blocked_df.join(ranges, ["ship", BLOCK])
        .selectExpr("ship", f"inline(array({measure_structs}))")
        .filter("value IS NOT NULL")
        .selectExpr(
            "ship",
            "i",
            "value",
            "if(a = b, a - 0.5D, a) AS low",
            "if(a = b, b + 0.5D, b) AS high",
        )
    )

    def bin_edge_sql(index: int | str) -> str:
        return f"if({index} = {bins}, high, low + ({index}) * ((high - low) / {bins}))"

    counts_at_or_above = [
        "count(*)",
        *(f"count_if(value >= {bin_edge_sql(i)})" for i in range(1, bins)),
        "0L",
    ]
    return (
        values.groupBy("ship", "i", "low", "high")
        .agg(expr(f"array({', '.join(counts_at_or_above)}) AS reaching"))
        .withColumns(
            {
                "measure": _name_at("i", measures),
                "bin": expr(f"explode(sequence(0, {bins - 1}))"),
            }
        )
        .selectExpr(
            "ship",
            "measure",
            "bin",
            f"{bin_edge_sql('bin')} AS lo",
            f"{bin_edge_sql('bin + 1')} AS hi",
            "reaching[bin] - reaching[bin + 1] AS n",
        )
    )


def column_correlations(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    diagonal: bool = False,
) -> DataFrame:
    """Return the pairwise non-null count and correlation per group and column pair (`col_a` sorts before `col_b`)."""
    columns = sorted(columns)
    num_cols = len(columns)
    pairs = [
        i * num_cols + j
        for i in range(num_cols)
        for j in range(i if diagonal else i + 1, num_cols)
    ]
    return (
        df.selectExpr(*keys, f"{double_array_sql(columns)} AS values")
        .selectExpr("*", f"explode(array({', '.join(map(str, pairs))})) AS pair")
        .selectExpr(
            *keys,
            "pair",
            f"values[pair div {num_cols}] AS a",
            f"values[pair % {num_cols}] AS b",
        )
        .groupBy(*keys, "pair")
        .agg(expr("count(a, b) AS n"), correlation("a", "b").alias("corr"))
        .withColumns(
            {
                "col_a": _name_at(f"pair div {num_cols}", columns),
                "col_b": _name_at(f"pair % {num_cols}", columns),
            }
        )
        .select(*keys, "col_a", "col_b", "n", "corr")
    )


def correlation_matrices(fixes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each vessel's full correlation matrix by computing the upper triangle and mirroring it."""
    upper_triangle = column_correlations(fixes, measures, ["ship"], diagonal=True)
    return upper_triangle.selectExpr(
        "ship",
        "inline(array_distinct(array(struct(col_a, col_b), struct(col_b AS col_a, col_a AS col_b))))",
        "n",
        "if(col_a = col_b, round(corr), corr) AS corr",
    )


def class_profiles(vessels: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the count, mean, standard deviation, exact median, min and max of each feature per class."""
    values = materialize(vessels).selectExpr(
        "ship", "type", f"posexplode({double_array_sql(features)}) AS (i, amount)"
    )
    aggregations = {
        "n": count("amount"),
        "mean": avg("amount"),
        "std": sample_std("amount"),
        "min": F.min("amount"),
        "max": F.max("amount"),
    }
    medians = exact_quantiles(
        values, ["type", "i"], {"median": Quantile("amount", 0.5)}, "ship"
    )
    profile = aggregate(values, ["type", "i"], aggregations).join(
        medians, ["type", "i"]
    )
    return profile.select(
        "type",
        _name_at("i", features).alias("name"),
        "n",
        "mean",
        "std",
        "median",
        "min",
        "max",
    )


def compute_feature_drift(
    vessels: DataFrame, features: Sequence[str], decimals: int = 9
) -> DataFrame:
    """Return, per feature, each split's count and mean and the exact Kolmogorov-Smirnov distance between the splits.

    Values are rounded first, so that floating-point error does not separate mathematically equal values.
    """
    splits = ("train", "test")
    value_stats = materialize(
        vessels.selectExpr(
            "split", f"posexplode({double_array_sql(features)}) AS (i, value)"
        )
        .groupBy("i", F.round("value", decimals).alias("level"))
        .agg(
            *(
                expr(f"count(value) FILTER (WHERE split = '{split}') AS at_{split}")
                for split in splits
            ),
            *(
                expr(f"sum(value) FILTER (WHERE split = '{split}') AS sum_{split}")
                for split in splits
            ),
        )
    )
    totals = value_stats.groupBy("i").agg(
        *(expr(f"sum(at_{split}) AS n_{split}") for split in splits),
        *(
            expr(f"try_divide(sum(sum_{split}), sum(at_{split})) AS mean_{split}")
            for split in splits
        ),
    )
    # A null `level` has zero counts; keep it so that an all-null feature still appears in the output.
    bucketed_df = value_stats.fillna({"level": float("-inf")}).withColumn(
        "coarse", truncate_to_bits("level")
    )
    cumulative_df = with_running_totals(
        bucketed_df,
        Order(("i",), "level", "coarse"),
        {f"to_{s}": f"at_{s}" for s in splits},
    )
    # The totals have one row per feature, so they are safe to broadcast.
    return (
        cumulative_df.join(broadcast(totals), "i")
        .groupBy(totals.columns)
        .agg(
            expr(
                "max(abs(try_divide(to_train, n_train) - try_divide(to_test, n_test))) AS ks"
            )
        )
        .select(_name_at("i", features).alias("name"), *totals.columns[1:], "ks")
    )


def double_array_sql(columns: Sequence[str]) -> str:
    """Return a SQL expression for an array of the columns cast to double."""
    return f"array({', '.join(f'double({column})' for column in columns)})"


def _name_at(index: str, names: Sequence[str]) -> Column:
    # Measures are shuffled as integer indices and mapped back to their names at the end.
    return expr(f"array({', '.join(map(repr, names))})[{index}]")
