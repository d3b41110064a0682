"""Spatial aggregations by grid cell: routes, fishing effort, fishing grounds and neighbouring vessels' classes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, month, when

from wakeline.functions.gear import GEAR_NAMES
from wakeline.functions.geo import (
    CELL_COLUMNS,
    CELL_IDS_PER_ROW,
    cell_columns,
    cell_id,
    cell_index,
    decode_cell_id,
)
from wakeline.functions.readings import WORKING_SPEED_RANGE, is_valid_position
from wakeline.operators.components import with_components
from wakeline.operators.movement import with_continuous_legs
from wakeline.operators.skew import join_lookup
from wakeline.runtime import materialize


def compute_cell_transitions(cleaned_df: DataFrame) -> DataFrame:
    """Count cell transitions along continuous legs, with each route's share of all transitions from its origin cell."""
    route_cols = {
        "from_lat": "prev_lat",
        "from_lon": "prev_lon",
        "to_lat": "lat",
        "to_lon": "lon",
    }
    return (
        with_continuous_legs(cleaned_df)
        .withColumns(
            {
                index_col: cell_index(coord_col)
                for index_col, coord_col in route_cols.items()
            }
        )
        .filter("unbroken AND (from_lat != to_lat OR from_lon != to_lon)")
        .groupBy(*route_cols)
        .agg(count("*").alias("moves"), count_distinct("ship").alias("vessels"))
        .withColumn(
            "share",
            col("moves")
            / F.sum("moves").over(Window.partitionBy("from_lat", "from_lon")),
        )
    )


def effort_grid(cleaned_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum seconds at working speed per class, month and cell. Each leg is attributed to its starting cell and month."""
    per_vessel = (
        with_continuous_legs(cleaned_df)
        .filter(col("unbroken") & col("prev_v").between(*WORKING_SPEED_RANGE))
        .withColumns(
            {"month": month("prev_fix_time"), **cell_columns("prev_lat", "prev_lon")}
        )
        .groupBy("ship", "month", *CELL_COLUMNS)
        .agg(F.sum("seconds").alias("seconds"))
    )
    return (
        per_vessel.join(labels, "ship")
        .groupBy("type", "month", *CELL_COLUMNS)
        .agg(F.sum("seconds").alias("seconds"), count("*").alias("vessels"))
    )


def find_fishing_grounds(fixes: DataFrame) -> DataFrame:
    """Find cells fished by at least the mean number of vessels, and group adjacent ones into fishing grounds."""
    fished_cells = materialize(
        fixes.filter(is_valid_position() & col("v").between(*WORKING_SPEED_RANGE))
        .groupBy(cell_id().alias("cell"))
        .agg(count_distinct("ship").alias("vessels"))
    )
    cell_count, total_visits = fished_cells.agg(
        count("*"), expr("coalesce(sum(vessels), 0)")
    ).first()
    dense_cells = fished_cells.filter(f"vessels * {cell_count} >= {total_visits}")
    neighbour_ids = ", ".join(
        f"cell + {offset}"
        for offset in (1, CELL_IDS_PER_ROW - 1, CELL_IDS_PER_ROW, CELL_IDS_PER_ROW + 1)
    )
    edges = dense_cells.selectExpr(
        "cell AS a", f"explode(array({neighbour_ids})) AS b"
    ).join(dense_cells.toDF("b", "n"), "b", "semi")
    return (
        with_components(dense_cells, "cell", edges)
        .select(
            *decode_cell_id("cell"),
            "vessels",
            *decode_cell_id("component"),
            "component_size",
        )
        .toDF(*CELL_COLUMNS, "vessels", "ground_lat", "ground_lon", "ground_cells")
    )


def neighbour_class_shares(fixes: DataFrame, labels: DataFrame) -> DataFrame:
    """For each vessel in both splits, compute the class distribution of other labelled vessels that visit its cells.

    Vessels are counted once per cell and the vessel's own visit is subtracted, which avoids a pairwise self-join.
    """
    vessel_cells = materialize(
        fixes.groupBy("ship", when(is_valid_position(), cell_id()).alias("cell"))
        .agg(
            expr("bool_or(split = 'train') AS train"),
            expr("bool_or(split = 'test') AS test"),
        )
        .join(labels, "ship", "left")
        .withColumns(
            {
                f"own_{name}": expr(f"int(train AND type <=> '{gear}')")
                for gear, name in GEAR_NAMES.items()
            }
        )
    )
    class_names = GEAR_NAMES.values()
    class_counts = vessel_cells.groupBy("cell").agg(
        *(F.sum(f"own_{name}").alias(f"all_{name}") for name in class_names)
    )
    return (
        join_lookup(vessel_cells, class_counts, ["cell"], "left", "ship")
        .withColumn(
            "split",
            expr(
                "explode(array_compact(array(if(train, 'train', NULL), if(test, 'test', NULL))))"
            ),
        )
        .groupBy("split", "ship")
        .agg(
            *(
                expr(f"coalesce(sum(all_{name} - own_{name}), 0) AS {name}")
                for name in class_names
            )
        )
        .withColumn("visits", expr(" + ".join(class_names)))
        .selectExpr(
            "split",
            "ship",
            "visits",
            *(f"try_divide({name}, visits) AS share_{name}" for name in class_names),
        )
    )
