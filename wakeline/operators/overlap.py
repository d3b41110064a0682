"""Exact top-k Jaccard similarity search between the grid cell sets of unlabelled tracks and training tracks.

In crowded waters the number of vessel pairs that share cells grows quadratically with the fleet, so pairs are never
shuffled. Training tracks are hash-partitioned into shards of bounded size, and queries into groups. Each task builds an
inverted index of one shard, counts the cells shared with each query of one group, and emits only the top k per query.
The size of a cell set is bounded by the grid, regardless of track length.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from wakeline.functions.geo import cell_id
from wakeline.functions.readings import is_valid_position
from wakeline.operators.ordering import first_rows
from wakeline.operators.skew import join_lookup
from wakeline.runtime import materialize, register_pickle_by_value, task_count

register_pickle_by_value(__name__)

# Approximate upper bound on the total number of cells across a shard's tracks.
SHARD_CELLS = 2_000_000
# Below the lower bound, a task spends more time building its index than running its queries.
QUERIES_PER_TASK = (1_000, 100_000)
# Cells visited by more than this fraction of a shard's tracks are faster to count with a dense mask than a posting list.
_DENSE_CELL_SHARE = 1 / 32


def find_top_k_overlaps(fixes: DataFrame, k: int = 5) -> DataFrame:
    """Return `ship, rank, train_ship, shared, jaccard` for the 'test' vessels in `fixes`; ties go to the lower ship id."""
    cell_sets = materialize(_cell_sets(fixes))
    # Deduplicate identical cell sets: only the k lowest ship ids can match, and identical queries share one search.
    identified_sets = cell_sets.filter("ship IS NOT NULL")
    train_sets = materialize(
        first_rows(
            identified_sets.filter("split = 'train'"), ["digest"], ["ship"], k
        ).select("ship", "cells")
    )
    queries = materialize(
        first_rows(identified_sets.filter("split = 'test'"), ["digest"], ["ship"], 1)
    )
    digests = queries.selectExpr("ship AS query", "digest")
    matches = _best(_matches_by_shard(queries, train_sets, k), k).join(digests, "query")

    matches_by_digest = matches.groupBy("digest").agg(
        expr("collect_list(struct(rank, train_ship, shared, jaccard)) AS top")
    )
    matched_df = join_lookup(
        cell_sets.filter("split = 'test'").select("ship", "digest"),
        matches_by_digest,
        ["digest"],
        "inner",
        "ship",
    )
    return matched_df.selectExpr("ship", "inline(top)")


def _cell_sets(fixes: DataFrame) -> DataFrame:
    return (
        fixes.filter(is_valid_position())
        .select("split", "ship", cell_id().cast("int").alias("cell"))
        .distinct()
        .groupBy("split", "ship")
        .agg(expr("sort_array(collect_list(cell)) AS cells"))
        .withColumn("digest", expr("unhex(sha2(string(cells), 256))"))
    )


def _matches_by_shard(queries: DataFrame, train_sets: DataFrame, k: int) -> DataFrame:
    """Return each query's top k matches in every shard of the training tracks."""
    num_shards = math.ceil(
        train_sets.selectExpr("coalesce(sum(size(cells)), 1)").first()[0] / SHARD_CELLS
    )
    num_groups = math.ceil(
        task_count(
            train_sets.sparkSession, queries.count() * num_shards, *QUERIES_PER_TASK
        )
        / num_shards
    )

    def assign_tiles(
        cell_sets: DataFrame, is_query: bool, shard_expr: str, group_expr: str
    ) -> DataFrame:
        sharded_df = cell_sets.selectExpr(
            "bigint(ship) AS ship",
            "cells",
            f"{shard_expr} AS shard",
            f"{group_expr} AS part",
        )
        return sharded_df.selectExpr(
            f"int(shard * {num_groups} + part) AS tile",
            f"{is_query} AS asks",
            "ship",
            "cells",
        )

    hash_sql = "pmod(xxhash64(ship), {})".format
    replicate_sql = "explode(sequence(0, {} - 1))".format
    return (
        assign_tiles(train_sets, False, hash_sql(num_shards), replicate_sql(num_groups))
        .union(
            assign_tiles(queries, True, replicate_sql(num_shards), hash_sql(num_groups))
        )
        .repartitionById(num_shards * num_groups, "tile")
        .sortWithinPartitions("asks")
        .mapInArrow(
            partial(_search_shard, k),
            "query bigint, train_ship bigint, shared bigint, jaccard double",
        )
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    return first_rows(matches, ["query"], [desc("jaccard"), "train_ship"], k)


def _search_shard(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index the training tracks, which must come first in the partition, then stream the queries against the index."""
    train_batches, index = [], None
    for batch in batches:
        if num_train_rows := batch["asks"].false_count:
            train_batches.append(batch[:num_train_rows])
        if train_batches and len(queries := batch[num_train_rows:]):
            index = index or _ShardIndex(pa.concat_batches(train_batches))
            matches = [
                index.best(cells.values.to_numpy(), k) for cells in queries["cells"]
            ]
            query_ids = (
                queries["ship"]
                .to_numpy()
                .repeat([len(ships) for ships, _, _ in matches])
            )
            columns = [query_ids, *map(np.concatenate, zip(*matches))]
            yield pa.record_batch(
                columns, names=["query", "train_ship", "shared", "jaccard"]
            )


class _ShardIndex:
    """Inverted index from cell to training tracks, with tracks numbered by cell count and then by ship id."""

    def __init__(self, tracks: pa.RecordBatch):
        ships = tracks["ship"].to_numpy()
        sizes = tracks["cells"].value_lengths().to_numpy()
        order = np.lexsort((ships, sizes))
        self.ships = ships[order]
        self.sizes = sizes[order]
        flat_cells = tracks["cells"].take(order).flatten().to_numpy()
        postings = np.arange(len(order), dtype=np.int32).repeat(self.sizes)[
            flat_cells.argsort(kind="stable")
        ]
        cells, counts = np.unique(flat_cells, return_counts=True)
        self.lists = dict(zip(cells.tolist(), np.split(postings, counts.cumsum())))
        self.flags = {}
        for cell in cells[counts > _DENSE_CELL_SHARE * len(order)].tolist():
            self.flags[cell] = np.bincount(
                self.lists.pop(cell), minlength=len(order)
            ).astype(np.uint8)

    def best(
        self, cells: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ship ids, shared cell counts and Jaccard similarities of the top k matches."""
        overlaps, top_k = self._shared(cells), []
        for overlap in range(int(overlaps.max()), 0, -1):
            # Stop early once the Jaccard upper bound, reached by a track with no other cells, falls below the top k.
            if top_k and len(top_k) == k and overlap / len(cells) < -top_k[-1][0]:
                break
            # For a given overlap, the tracks with the fewest cells are the most similar.
            track_indices = np.flatnonzero(overlaps == overlap)[:k]
            candidates = zip(
                self.sizes[track_indices].tolist(), self.ships[track_indices].tolist()
            )
            top_k = sorted(
                top_k
                + [
                    (-overlap / (size + len(cells) - overlap), ship, overlap)
                    for size, ship in candidates
                ]
            )[:k]
        negated_scores, ships, shared_counts = zip(*top_k) if top_k else ((), (), ())
        return (
            np.array(ships, np.int64),
            np.array(shared_counts, np.int64),
            -np.array(negated_scores, np.float64),
        )

    def _shared(self, cells: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(self.ships), np.min_scalar_type(len(cells)))
        for cell in cells.tolist():
            if cell in self.flags:
                counts += self.flags[cell]
            elif cell in self.lists:
                np.add.at(counts, self.lists[cell], counts.dtype.type(1))
        return counts
