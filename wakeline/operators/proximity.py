"""Great-circle distance joins, and the encounter and fleet detection built on them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, lag, lead, radians

from wakeline.functions.clock import MINUTE, period_start
from wakeline.functions.geo import EARTH_RADIUS, great_circle_metres
from wakeline.functions.readings import UNDER_WAY_SPEED_RANGE
from wakeline.operators.components import with_components
from wakeline.operators.ordering import first_rows
from wakeline.operators.skew import join_in_tiles, split_by_group_size
from wakeline.runtime import materialize, stage_as_parquet

ENCOUNTER_METRES = 500
ENCOUNTER_SLOTS = 3
SLOT_SECONDS = 10 * MINUTE
# A time slot holding more than this fraction of a large table is a hot key, too large to sort in one task.
HOT_CELL_SHARE = 0.01


def join_near(
    left: DataFrame, right: DataFrame, metres: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join rows with equal `keys` whose `lat` and `lon` are at most `metres` apart, returning each match exactly once.

    The right side's non-key columns get the prefix `other_`, and `metres` is added. Right rows are indexed in a grid of
    latitude bands whose cells are at least twice the search radius in height and width, so a left row probes at most
    four cells. Bands have fewer columns towards the poles, and the columns wrap around at the antimeridian.
    """
    cell_degrees = 2.002 * math.degrees(metres / EARTH_RADIUS)
    poleward_edge = f"least(90, (greatest(band + 1, -band) + 0.5D) * {cell_degrees}D)"
    column_count_expr = f"greatest(1, floor(360 * cos(radians({poleward_edge})) / {cell_degrees}D)) AS columns"
    grid_x_expr = "(lon + 180) / 360 * columns"

    prefixed_cols = [
        f"{column} AS other_{column}" for column in right.columns if column not in keys
    ]
    indexed_df = (
        right.selectExpr("*", f"floor(lat / {cell_degrees}D) AS band")
        .selectExpr("*", column_count_expr)
        .selectExpr(
            *keys,
            *prefixed_cols,
            f"shiftleft(band, 32) + pmod(floor({grid_x_expr}), columns) AS _cell",
        )
    )
    probe_df = (
        left.selectExpr("*", f"floor(lat / {cell_degrees}D - 0.5D) AS south")
        .selectExpr("*", "explode(array(south, south + 1)) AS band")
        .selectExpr("*", column_count_expr)
        .selectExpr("*", f"floor({grid_x_expr} - 0.5D) AS west")
        .selectExpr(
            "*",
            "explode(if(columns = 1, array(west), array(west, west + 1))) AS column",
        )
        .selectExpr(
            *left.columns, "shiftleft(band, 32) + pmod(column, columns) AS _cell"
        )
    )
    candidates = join_in_tiles(probe_df, indexed_df, [*keys, "_cell"]).drop("_cell")
    distance = great_circle_metres("lat", "lon", "other_lat", "other_lon")
    return candidates.withColumn("metres", distance).filter(f"metres <= {metres}")


def find_encounters(
    clean_df: DataFrame,
    metres: float = ENCOUNTER_METRES,
    min_slots: int = ENCOUNTER_SLOTS,
) -> DataFrame:
    """Find pairs of vessels that were under way within `metres` of each other in `min_slots` or more time slots.

    The distance join shuffles every position five times, so positions are first deduplicated in a shuffle by slot,
    which is reused to filter out isolated ones. A slot too large for one task skips that filter and is joined in full.
    """
    under_way_fixes = clean_df.filter(col("v").between(*UNDER_WAY_SPEED_RANGE))
    slotted_df = stage_as_parquet(
        under_way_fixes.select(
            period_start("fix_time", SLOT_SECONDS).alias("slot"),
            "ship",
            "fix_time",
            "lat",
            "lon",
        )
    )
    regular_df, skewed_df = split_by_group_size(
        slotted_df, ["slot"], "ship", HOT_CELL_SHARE
    )
    candidates = _filter_proximity_candidates(
        _slot_positions(regular_df.repartition("slot")), metres
    )
    positions = stage_as_parquet(
        candidates
        if skewed_df is None
        else candidates.unionByName(_slot_positions(skewed_df))
    )
    return (
        join_near(positions, positions, metres, keys=["slot"])
        .filter("ship < other_ship")
        .groupBy(col("ship").alias("ship_a"), col("other_ship").alias("ship_b"))
        .agg(
            count("*").alias("slots"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            avg("metres").alias("mean_metres"),
        )
        .filter(f"slots >= {min_slots}")
    )


def assign_fleets(vessels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each vessel's fleet (the lowest ship id in its connected component), fleet size and partner count."""
    edges = materialize(pairs.selectExpr("ship_a AS a", "ship_b AS b"))
    partner_counts = (
        edges.selectExpr("explode(array(a, b)) AS ship").groupBy("ship").count()
    )
    members = with_components(vessels.select("ship").distinct(), "ship", edges)
    return members.join(partner_counts, "ship", "left").selectExpr(
        "ship",
        "component AS fleet",
        "component_size AS fleet_size",
        "coalesce(count, 0) AS partners",
    )


def _slot_positions(fixes: DataFrame) -> DataFrame:
    """Return each vessel's earliest position in each slot."""
    return first_rows(fixes, ["slot", "ship"], ["fix_time"], 1).select(
        "slot", "ship", "lat", "lon"
    )


def _filter_proximity_candidates(positions: DataFrame, metres: float) -> DataFrame:
    """Keep the positions that may have a neighbour within `metres` in the same slot, with no false negatives.

    Two nearby positions share a latitude band, twice the search radius in height, in one of two staggered sets of bands.
    Their distance along a Cartesian axis never exceeds their great-circle distance, even at the poles and the
    antimeridian. It is therefore enough to sort each band along such an axis and check the previous and next rows.
    """
    angular_radius = 1.001 * metres / EARTH_RADIUS

    def has_neighbour(band_offset: float) -> Column:
        band = floor(radians("lat") / (2 * angular_radius) + band_offset)
        window = Window.partitionBy("slot", band).orderBy("along")
        x = col("along")
        return (x - lag(x).over(window) <= angular_radius) | (
            lead(x).over(window) - x <= angular_radius
        )

    return (
        positions.withColumn("along", expr("cos(radians(lat)) * cos(radians(lon))"))
        .withColumn("in_band", has_neighbour(0))
        .withColumn("in_shifted_band", has_neighbour(0.5))
        .filter("in_band OR in_shifted_band")
        .select(positions.columns)
    )
