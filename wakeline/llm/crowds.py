"""Find the remaining similarity edges in oversized buckets exactly, without enumerating all pairs.

Oversized buckets have two causes. The first is many near-duplicate documents: most are already connected through their
bucket's pivot and need no pairwise comparison. The second is documents that quote the same passage: these are pruned by
shingle frequency, because two similar sets must share one of their rarest shingles (prefix filtering; Chaudhuri, Ganti
and Kaushik, ICDE 2006). Each remaining candidate group (the `crowd` column) is compared in tiles of bounded size, and
each tile returns a spanning forest.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    xxhash64,
)

from wakeline.llm.hamming import MultiIndex
from wakeline.llm.minhash import is_similar, signature_matrix
from wakeline.llm.words import factorize
from wakeline.operators.components import connected_components
from wakeline.operators.skew import join_lookup, spread
from wakeline.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# A tile compares two blocks, each limited to roughly this many shingles or sets.
BLOCK_SHINGLES = 1 << 19
BLOCK_SETS = 1024
# When few sets lie outside a group's core (its largest component), replicating them is cheap, so the core's blocks
# shrink by up to this factor.
_FINEST_CUT = 16


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each node `b` with its bucket's pivot `a`, the minimum node. `members` has `bucket` and `node`."""
    pivots = members.groupBy("bucket").agg(F.min("node").alias("a"))
    return (
        join_lookup(members, pivots, ["bucket"], "inner", "node")
        .selectExpr("a", "node AS b")
        .filter("a < b")
    )


def find_remaining_links(
    members: DataFrame,
    sets: DataFrame,
    edges: DataFrame,
    index: MultiIndex,
    threshold_pct: int,
) -> DataFrame:
    """Return edges `a, b` that, with the known `edges`, connect all matching nodes that share a bucket.

    Nodes match if their signatures are close and their shingle sets are similar. `members` has `bucket` and `node`;
    `sets` has `node`, `signature` and `shingles`.
    """
    if members.isEmpty():
        return edges.limit(0)
    sets = join_lookup(
        sets, members.select("node").distinct(), ["node"], "inner", "node"
    )
    nodes = sets.selectExpr("node", "bigint(size(shingles)) AS size").join(
        connected_components(edges), "node", "left"
    )
    nodes = materialize(nodes.withColumn("component", coalesce("component", "node")))
    pairs = _unresolved_pivot_pairs(
        materialize(_bucket_by_rare_shingles(sets, nodes, threshold_pct)), threshold_pct
    )
    candidate_groups = connected_components(pairs).toDF("node", "crowd")
    tiles = _deal_to_tiles(materialize(nodes.join(candidate_groups, "node")), sets)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, index, threshold_pct)

    tile_keys = ["crowd", "low", "high"]
    return (
        spread(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
    )


def _bucket_by_rare_shingles(
    sets: DataFrame, nodes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Assign nodes to buckets so that similar nodes in different components always share a `bucket`.

    A bucket groups the shingles with the same document frequency and minimum node, and buckets are ordered by these
    two values. Two sets have at most `shared` shingles in common, taken from the first bucket that they share.
    """
    postings = join_lookup(sets, nodes, ["node"], "inner", "node").withColumn(
        "shingle", explode("shingles")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("node").alias("lowest"),
        expr("min(component) < max(component) AS mixed"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "lowest")
    return (
        join_lookup(
            postings.select("node", "shingle"),
            shingle_stats.filter("mixed"),
            ["shingle"],
            "inner",
            "node",
        )
        .groupBy("node", "holders", "lowest")
        .count()
        .select(
            "node",
            xxhash64("holders", "lowest").alias("bucket"),
            F.sum("count").over(frequency_window),
        )
        .toDF("node", "bucket", "shared")
        .join(nodes, "node")
        .filter(is_similar(col("shared"), col("size"), col("shared"), threshold_pct))
    )


def _unresolved_pivot_pairs(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return pivot pairs for each bucket's nodes that could meet the threshold, unless all are already connected."""
    min_sizes = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    candidates = join_lookup(members, min_sizes, ["bucket"], "inner", "node").filter(
        is_similar(col("shared"), col("size"), col("smallest"), threshold_pct)
    )
    pivots = candidates.groupBy("bucket").agg(
        expr("min(node) AS a"), expr("min(component) < max(component) AS mixed")
    )
    pairs = join_lookup(candidates, pivots.filter("mixed"), ["bucket"], "inner", "node")
    return pairs.selectExpr("a", "node AS b").distinct()


def _deal_to_tiles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Hash each set into a block and replicate it to that block's tiles, keyed by `low, high`.

    A candidate group's core, its largest component, is never compared with itself.
    """
    load = F.sum(greatest("size", lit(BLOCK_SHINGLES // BLOCK_SETS)))
    components = nodes.groupBy("crowd", "component").agg(load.alias("load"))
    core_block_size = f"least(greatest(sum(load) - max(load), {BLOCK_SHINGLES // _FINEST_CUT}), {BLOCK_SHINGLES})"
    layouts = components.groupBy("crowd").agg(
        expr("max_by(component, struct(load, component)) AS core"),
        expr(f"ceil(max(load) / {core_block_size}) AS core_blocks"),
        expr(f"ceil((sum(load) - max(load)) / {BLOCK_SHINGLES}) AS outer_blocks"),
    )
    assignments = join_lookup(nodes, layouts, ["crowd"], "inner", "node").selectExpr(
        "node",
        "crowd",
        "if(component = core, pmod(hash(node), core_blocks), core_blocks + pmod(hash(node), outer_blocks)) AS block",
        "if(component = core, core_blocks, 0) AS first_other",
        "core_blocks + outer_blocks - 1 AS last_other",
    )
    replicated = sets.join(assignments, "node").withColumn(
        "other", explode(sequence("first_other", "last_other"))
    )
    tile_exprs = [
        "crowd",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    ]
    return replicated.selectExpr(*tile_exprs, "block", "node", "signature", "shingles")


def _link_tile(tile: pa.Table, index: MultiIndex, threshold_pct: int) -> pa.Table:
    """Return a spanning forest of the similarity edges between the two blocks of a tile."""
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    signatures = signature_matrix(tile["signature"], index.length)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    codes = factorize(pc.list_flatten(tile["shingles"]).to_numpy())
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    targets = np.flatnonzero(blocks == tile["low"].to_numpy())
    roots = np.arange(len(nodes))
    probe_mask = np.zeros(len(codes), np.int8)
    edges = []
    for probe in np.flatnonzero(blocks == tile["high"].to_numpy()):
        matches = targets[
            (roots[targets] != roots[probe])
            & ((targets < probe) | (blocks[targets] != blocks[probe]))
        ]
        matches = matches[index.are_close(signatures[matches], signatures[probe])]
        if not len(matches):
            continue
        probe_mask[sets[probe]] = 1
        is_shared = probe_mask[np.concatenate([sets[other] for other in matches])]
        probe_mask[sets[probe]] = 0
        overlaps = np.add.reduceat(
            is_shared, np.cumsum(sizes[matches]) - sizes[matches], dtype=np.int64
        )
        matches = matches[
            is_similar(overlaps, sizes[matches], sizes[probe], threshold_pct)
        ]
        matched_roots, first_idx = np.unique(roots[matches], return_index=True)
        roots[np.isin(roots, matched_roots)] = roots[probe]
        edges += [(nodes[probe], other) for other in nodes[matches[first_idx]]]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
