"""Lags, running totals and row numbers over series of any length.

A window partitioned by vessel alone would sort a whole track in one task, and the data is skewed: a terminal id shared
by many boats can hold a third of all fixes. Each series is therefore split into consecutive blocks. Windows run within
blocks, and one summary row per block carries state to the next. With many blocks, the summaries are split recursively.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, spark_partition_id

from wakeline.runtime import materialize

BLOCK = "_block"
# A block spans 2**_BLOCK_BITS sequence numbers, and a parent block spans the same number of child blocks.
_BLOCK_BITS = 14


@dataclass(frozen=True)
class Order:
    """Rows with equal `keys` form a series, sorted by the column `by`, which is unique within the series.

    `block` is a SQL expression, non-decreasing in `by`, that assigns a bounded number of rows to each block. It is None
    only for series that are known to be short. `levels` is the number of parent block levels. If it is None,
    `fitted_to` infers it from the data, which suits series ordered by integers with arbitrary gaps.
    """

    keys: tuple[str, ...]
    by: str
    block: str | None
    levels: int | None = 0

    def unblocked(self) -> "Order":
        return replace(self, block=None, levels=0)

    def fitted_to(self, df: DataFrame) -> "Order":
        """Infer `levels`, if unset, from the range of `by` in `df` so that every window has a bounded row count."""
        if self.levels is not None:
            return self
        low, high = df.selectExpr(
            f"zeroifnull(min({self.by}))", f"zeroifnull(max({self.by}))"
        ).first()
        return replace(
            self, levels=max(0, ((high - low).bit_length() - 1) // _BLOCK_BITS - 1)
        )

    def of_blocks(self) -> "Order":
        """Return the order for the block summary rows, which are sorted by a block id column."""
        by = f"{self.by}{BLOCK}"
        parent_order = Order(
            self.keys, by, f"shiftright({by}, {_BLOCK_BITS})", self.levels - 1
        )
        return parent_order if self.levels else parent_order.unblocked()

    def cut(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BLOCK, F.expr(self.block))

    def within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *([BLOCK] if self.block else [])).orderBy(
            self.by
        )


FILE_ORDER = Order(("ship",), "seq", f"shiftright(seq, {_BLOCK_BITS})", levels=None)
SPLIT_FILE_ORDER = replace(FILE_ORDER, keys=("split", "ship"))
# For clean tracks, which have at most one fix per second.
TIME_ORDER = Order(("ship",), "fix_time", "to_date(fix_time)")


def vessel_keys(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that identify a vessel, including `split` if present, as a ship id may occur in both splits."""
    return ("split", "ship") if "split" in df.columns else ("ship",)


def table_order(df: DataFrame, *sort_exprs: str) -> tuple[DataFrame, Order]:
    """Treat a whole table as one series, sorted by SQL expressions, with Spark's range partitions as its blocks."""
    partitioned_df = df.withColumn(
        "_rank_by", F.expr(f"struct({', '.join(sort_exprs)})")
    ).repartitionByRange("_rank_by")
    # Range bounds are sampled, so materialize the result before two branches of a plan rely on them.
    return materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    ), Order((), "_rank_by", "_range")


def with_previous(df: DataFrame, order: Order, columns: Sequence[str]) -> DataFrame:
    """Add `prev_<column>` from the previous row in the same series; null on the first row."""
    if order.block is None:
        return _lag(df, order, columns)
    order = order.fitted_to(df)
    blocked_df = order.cut(df).repartition(*order.keys, BLOCK)
    boundaries = _get_block_boundaries(blocked_df, order, columns).withColumnRenamed(
        BLOCK, order.of_blocks().by
    )
    return _lag_across_blocks(
        blocked_df,
        order,
        materialize(boundaries) if order.levels else boundaries,
        order.of_blocks(),
        columns,
    )


def with_previous_across_series(
    df: DataFrame, order: Order, columns: Sequence[str]
) -> DataFrame:
    """Like `with_previous`, but a series' first row follows the last row of the previous series in key order."""
    blocked_df = order.cut(df)
    boundaries, block_order = table_order(
        _get_block_boundaries(blocked_df, order, columns), *order.keys, BLOCK
    )
    return _lag_across_blocks(
        blocked_df, order, boundaries.drop(BLOCK), block_order, columns
    )


def with_running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Add a per-series cumulative sum for each entry in `totals`, which maps column names to integer SQL expressions."""
    running_window = order.within_block().rowsBetween(Window.unboundedPreceding, 0)
    running_sums = {
        name: F.expr(f"sum({expr})").over(running_window)
        for name, expr in totals.items()
    }
    if order.block is None:
        return df.withColumns(running_sums)
    order = order.fitted_to(df)
    blocked_df = order.cut(df)
    block_order = order.of_blocks()
    sum_exprs = (F.expr(f"sum({expr}) AS _own_{name}") for name, expr in totals.items())
    block_sums = blocked_df.groupBy(*order.keys, BLOCK).agg(*sum_exprs)
    block_sums = (
        materialize(block_sums) if order.levels else block_sums
    ).withColumnRenamed(BLOCK, block_order.by)
    offset_exprs = (
        f"_to_{name} - zeroifnull(_own_{name}) AS _before_{name}" for name in totals
    )
    offsets = (
        with_running_totals(
            block_sums, block_order, {f"_to_{name}": f"_own_{name}" for name in totals}
        )
        .selectExpr(*order.keys, f"{block_order.by} AS {BLOCK}", *offset_exprs)
        .filter(" OR ".join(f"_before_{name} != 0" for name in totals))
    )
    running_sums = {
        name: F.expr(f"coalesce(_before_{name}, 0)") + total
        for name, total in running_sums.items()
    }
    return (
        blocked_df.join(offsets, [*order.keys, BLOCK], "left")
        .withColumns(running_sums)
        .select(*df.columns, *totals)
    )


def with_position(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a 1-based row number within each series."""
    return with_running_totals(df, order, {output_col: "1"})


def with_table_position(df: DataFrame, output_col: str, *sort_exprs: str) -> DataFrame:
    """Add a global 1-based row number in ascending order of the SQL expressions `sort_exprs`."""
    partitioned_df, order = table_order(df, *sort_exprs)
    return with_position(partitioned_df, order, output_col).select(
        *df.columns, output_col
    )


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def _get_block_boundaries(
    blocked_df: DataFrame, order: Order, columns: Sequence[str]
) -> DataFrame:
    """Return each block's first row, with `_last_<column>` from its last row."""
    first_exprs = [
        f"min_by({c}, {order.by}) AS {c}"
        for c in blocked_df.columns
        if c not in (*order.keys, BLOCK)
    ]
    last_exprs = [f"max_by({c}, {order.by}) AS _last_{c}" for c in columns]
    return blocked_df.groupBy(*order.keys, BLOCK).agg(
        *map(F.expr, first_exprs + last_exprs)
    )


def _lag_across_blocks(
    blocked_df: DataFrame,
    order: Order,
    boundaries: DataFrame,
    block_order: Order,
    columns: Sequence[str],
) -> DataFrame:
    """Lag `columns` within each block, using the previous block's row in `boundaries` for each block's first row."""
    lagged_boundaries = with_previous(
        boundaries, block_order, [f"_last_{column}" for column in columns]
    )
    first_rows_df = lagged_boundaries.withColumnsRenamed(
        {f"prev__last_{column}": f"prev_{column}" for column in columns}
    )
    numbered_df = _lag(blocked_df, order, columns).withColumn(
        "_place", F.row_number().over(order.within_block())
    )
    remaining_df = numbered_df.filter("_place > 1").drop("_place", BLOCK)
    return remaining_df.union(first_rows_df.select(remaining_df.columns))


def _lag(df: DataFrame, order: Order, columns: Sequence[str]) -> DataFrame:
    window = order.within_block()
    return df.withColumns(
        {f"prev_{column}": lag(column).over(window) for column in columns}
    )
