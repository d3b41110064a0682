"""Join and partitioning utilities for skewed data, where one key may hold a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from wakeline.functions.names import unique_column_name
from wakeline.runtime import materialize, stage_as_parquet, task_count

# Maximum row count for broadcasting a narrow lookup table. Each array element counts as a row.
BROADCAST_ROWS = 1_000_000
# Maximum number of rows of a single group that a task holds in memory.
GROUP_ROWS = 1_000_000
# Smaller groups are also split if they exceed this share of the table, unless they are too small to benefit.
HOT_KEY_SHARE = 0.2
HOT_ROWS = 65_536
# Approximate number of rows per key and side that one task matches in a many-to-many join.
TILE_ROWS = 1024
# Upper bound on both the number of salted keys in a join and the number of salt buckets per key.
MAX_SALTED_KEYS = 65_536
# Rows per sort task: (minimum that justifies a task, maximum that sorts without spilling).
SORTED_ROWS = (10_000, 500_000)
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys inserted.
SIEVE_WORDS = 2**19


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions so that AQE does not coalesce small but compute-heavy data."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_row_count(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition about `count` rows by key into enough partitions to sort them with little memory.

    AQE sizes partitions by compressed bytes, which greatly underestimates the memory needed to sort narrow rows.
    """
    return df.repartition(task_count(df.sparkSession, count, *SORTED_ROWS), *keys)


def sieve(df: DataFrame, other_df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `other_df` and definite non-matches.

    Each result scans `df` separately. Use `with_bloom_filter_flag` when a single pass can serve both.
    """
    flag_col = unique_column_name(df, "sieve_mark")
    flagged_df = with_bloom_filter_flag(df, other_df, key, flag_col)
    return flagged_df.filter(flag_col).drop(flag_col), flagged_df.filter(
        f"NOT {flag_col}"
    ).drop(flag_col)


def with_bloom_filter_flag(
    df: DataFrame, other_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the boolean column `name`: true if a row's `key` may be in `other_df`, false if it definitely is not.

    `key` lists SQL expressions that have the same types in both tables. Their hashes are broadcast as a bitmap of
    bounded size, so a very large number of keys only increases the false positive rate.
    """
    word_col, bits_col = (
        unique_column_name(df, column) for column in ("sieve_word", "sieve_bits")
    )
    word_index = expr(f"pmod(shiftright(xxhash64({key}), 6), {SIEVE_WORDS})")
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap_df = other_df.groupBy(word_index.alias(word_col)).agg(
        expr(f"bit_or({bit_mask})").alias(bits_col)
    )
    joined_df = df.withColumn(word_col, word_index).join(
        broadcast(bitmap_df), word_col, "left"
    )
    return joined_df.withColumn(
        name, expr(f"(zeroifnull({bits_col}) & {bit_mask}) != 0")
    ).drop(word_col, bits_col)


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Create one sorted partition per core to make fits reproducible, since MLlib seeds its RNG per partition."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, key
    ).sortWithinPartitions(key)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, salt: str
) -> DataFrame:
    """Join a skewed DataFrame to a narrow lookup table with one row per key.

    Counts the lookup table and broadcasts it if it is small. Otherwise falls back to `join_salted`.
    """
    keys, lookup_df = list(keys), materialize(lookup_df)
    size_expr = " + ".join(
        [
            "1",
            *(
                f"size({name})"
                for name, dtype in lookup_df.dtypes
                if dtype.startswith("array")
            ),
        ]
    )
    if (
        lookup_df.selectExpr(f"zeroifnull(sum({size_expr}))").first()[0]
        <= BROADCAST_ROWS
    ):
        return df.join(broadcast(lookup_df), keys, how)
    return join_salted(df, lookup_df, keys, how, salt)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, salt: str
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table of any size and width with few rows per key. Scans `df` twice.

    Rows with hot keys are bucketed by the hash of `salt`, SQL expressions that vary within a key, and only the lookup
    rows for those keys are replicated. Unlike a random salt, a hash assigns a row to the same bucket when a task is
    retried.
    """
    keys = list(keys)
    hash_col, buckets_col, salt_col = (
        unique_column_name(df, name) for name in ("salt_key", "salt_parts", "salt_part")
    )
    hot_keys_df = broadcast(
        materialize(_find_hot_keys(df, keys)).toDF(hash_col, buckets_col)
    )
    key_hash = xxhash64(
        *(col(key).cast(df.schema[key].dataType.simpleString()) for key in keys)
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.withColumn(hash_col, key_hash).join(
            hot_keys_df, hash_col, "left"
        )
        return joined_df.withColumn(salt_col, expr(salt_expr)).drop(
            hash_col, buckets_col
        )

    salted_df = add_salt(df, f"pmod(xxhash64({salt}), coalesce({buckets_col}, 1))")
    replicated_df = add_salt(
        lookup_df, f"explode(sequence(0, coalesce({buckets_col}, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], salt: str, hot_share: float = HOT_KEY_SHARE
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and large or hot groups (None if there are none)."""
    group_sizes = materialize(df.groupBy(*keys).count())
    total_rows, largest_size = group_sizes.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(max(count))"
    ).first()
    threshold = min(GROUP_ROWS, max(HOT_ROWS, int(hot_share * total_rows)))
    if largest_size <= threshold:
        return df, None
    large_groups = group_sizes.filter(f"count > {threshold}").select(*keys)
    flagged_df = join_lookup(
        df, large_groups.withColumn("_large", lit(True)), keys, "left", salt
    )
    return flagged_df.filter("_large IS NULL").drop("_large"), stage_as_parquet(
        flagged_df.filter("_large").drop("_large")
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt: str | None = None
) -> DataFrame:
    """Run a many-to-many inner join that distributes the matches of each hot key across tasks.

    AQE splits skewed joins by input size. That handles keys with many rows on the left only, but misses keys with
    small input and large output. If the right side has hot keys, each key's matches are split into a grid of
    tiles: left rows are hashed to grid rows and right rows to grid columns. Both sides are scanned more than once,
    so they should be cheap to recompute. If `salt` is given, keys that are hot on the left only are split as in
    `join_salted`, regardless of the session configuration.
    """
    keys = list(keys)
    right_counts = right.groupBy(keys).agg(F.count("*").alias("n_right"))
    if right_counts.filter(f"n_right > {TILE_ROWS}").isEmpty():
        return (
            join_salted(left, right, keys, "inner", salt)
            if salt
            else left.join(right, keys)
        )
    key_counts = (
        left.groupBy(keys).agg(F.count("*").alias("n_left")).join(right_counts, keys)
    )
    grid_sizes = materialize(
        key_counts.selectExpr(
            *keys,
            f"ceil(n_left * least(n_right, {TILE_ROWS}) / {TILE_ROWS**2}) AS _rows",
            f"ceil(n_right / {TILE_ROWS}) AS _columns",
        ).filter("_rows * _columns > 1")
    )
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(
        side_df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        all_columns = ", ".join(side_df.columns)
        tiled_df = join_lookup(
            side_df, grid_sizes, keys, "left", all_columns
        ).selectExpr(
            *side_df.columns,
            f"pmod(xxhash64({all_columns}), coalesce({hashed_axis}s, 1)) AS {hashed_axis}",
            f"explode(sequence(0, coalesce({replicated_axis}s, 1) - 1)) AS {replicated_axis}",
        )
        return spread(tiled_df, *tile_keys)

    return (
        assign_tiles(left, "_row", "_column")
        .join(assign_tiles(right, "_column", "_row"), tile_keys)
        .drop("_row", "_column")
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hottest keys' hashes and salt bucket counts (`_parts`). Sampling error only affects load balance."""
    threshold = min(HOT_ROWS, GROUP_ROWS)
    sample_fraction = min(1.0, 50 / threshold)
    sample_counts = (
        df.sample(sample_fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("_key"))
        .count()
    )
    hot_keys_df = sample_counts.selectExpr(
        "_key", f"count / {sample_fraction * threshold}D AS heat"
    ).filter("heat > 1")
    # Salt buckets are hashed to tasks, so several per task are needed to balance the load.
    buckets_expr = f"least(ceil(8 * heat), {MAX_SALTED_KEYS}) AS _parts"
    return (
        hot_keys_df.orderBy(desc("heat"))
        .limit(MAX_SALTED_KEYS)
        .selectExpr("_key", buckets_expr)
    )
