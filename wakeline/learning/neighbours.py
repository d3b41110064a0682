"""Approximate nearest neighbour search in feature space, using an inverted file (IVF) index.

Indexed vessels are assigned to the nearest of about sqrt(n) pivots, and a query probes only the inverted lists of its
few nearest pivots. The number of probes needed depends on the data, so it is calibrated first with an exact search
for a few hundred sample queries. Large lists are split into tiles, which bounds the work per task.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    explode,
    expr,
    xxhash64,
)

from wakeline.functions.statistics import sample_std
from wakeline.learning.matrices import as_matrix
from wakeline.operators.ordering import first_rows
from wakeline.runtime import materialize, register_pickle_by_value, create_small_table

register_pickle_by_value(__name__)

MAX_PIVOTS = 65_536
NUM_CALIBRATION_QUERIES = 400
TILE_VESSELS = 8192
# Maximum number of distances that a task computes at once.
_DISTANCE_BLOCK_SIZE = 4_000_000


def standardize(vessels: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the features with a `vector` of z-scores based on the 'train' split, using 0 where undefined."""
    vessels = materialize(vessels)
    moments = (
        vessels.filter("split = 'train'")
        .agg(*map(avg, features), *map(sample_std, features))
        .first()
    )
    z_scores = [
        (
            f"coalesce(({name} - {mean!r}D) / {std!r}D, 0)"
            if std and math.isfinite(std)
            else "0D"
        )
        for name, mean, std in zip(features, moments, moments[len(features) :])
    ]
    return vessels.withColumn("vector", expr(f"array({', '.join(z_scores)})")).drop(
        *features
    )


def nearest_neighbours(
    queries: DataFrame, train: DataFrame, k: int = 5, recall: float = 0.98
) -> DataFrame:
    """Find the approximate k nearest neighbours in `train` for each query.

    Both inputs have `ship` and `vector`. Returns `ship, train_ship, distance, rank`, with exact distances. Every query
    gets k neighbours if `train` has that many rows, and a fraction of about `recall` are true nearest neighbours.
    """
    # Among vessels with duplicate vectors, only the k lowest ids can be returned as neighbours.
    train = materialize(
        first_rows(train.select("ship", "vector"), ["vector"], ["ship"], k).drop("rank")
    )
    queries = queries.select("ship", "vector")
    num_vessels = train.count()
    pivots = _sample_vectors(
        train, num_vessels, min(MAX_PIVOTS, math.isqrt(num_vessels))
    )
    sample_queries = _sample_vectors(queries, queries.count(), NUM_CALIBRATION_QUERIES)
    if not pivots.size or not sample_queries.size:
        return queries.limit(0).selectExpr(
            "ship", "ship AS train_ship", "0D AS distance", "0 AS rank"
        )

    indexed = materialize(
        train.withColumn("list", _nearest_lists(pivots, 1, np.ones(len(pivots)), 1)[0])
    )
    list_sizes = _list_sizes(indexed, len(pivots))
    num_probes = _estimate_num_probes(sample_queries, indexed, pivots, k, recall)
    probes = materialize(
        queries.withColumn(
            "list", explode(_nearest_lists(pivots, num_probes, list_sizes, k))
        )
    )
    grid_dims = (
        np.ceil(np.stack([list_sizes, _list_sizes(probes, len(pivots))]) / TILE_VESSELS)
        .clip(1)
        .astype(int)
    )
    grids = create_small_table(
        train.sparkSession,
        list(zip(range(len(pivots)), *grid_dims)),
        "list int, shards int, chunks int",
    )

    tile_keys = ["list", "shard", "chunk"]
    query_tiles = _assign_tiles(probes, grids, dealt="chunk", copied="shard").groupBy(
        tile_keys
    )
    train_tiles = _assign_tiles(indexed, grids, dealt="shard", copied="chunk").groupBy(
        tile_keys
    )

    def search(query_tile: pa.Table, train_tile: pa.Table) -> pa.Table:
        return _search_tile(query_tile, train_tile, k)

    matches = query_tiles.cogroup(train_tiles).applyInArrow(
        search, "ship bigint, train_ship bigint, distance double"
    )
    return first_rows(matches, ["ship"], ["distance", "train_ship"], k)


def _sample_vectors(vessels: DataFrame, total: int, count: int) -> np.ndarray:
    """Sample `count` vectors by hash of the vessel id. Pre-filtering avoids taking that many from each partition."""
    hashed = vessels.withColumn("lot", xxhash64("ship") / 2.0**64 + 0.5)
    sampled = (
        hashed.filter(col("lot") * total <= 2 * count + 100).orderBy("lot").limit(count)
    )
    return np.array([row.vector for row in sampled.collect()])


def _list_sizes(df: DataFrame, num_lists: int) -> np.ndarray:
    sizes = dict(df.groupBy("list").count().collect())
    return np.array([sizes.get(list_id, 0) for list_id in range(num_lists)])


def _nearest_lists(
    pivots: np.ndarray, num_probes: int, list_sizes: np.ndarray, k: int
) -> Column:
    """Return the list ids of the `num_probes` nearest pivots, adding more until the lists hold at least k vessels."""
    max_lists = min(len(pivots), max(num_probes, k + np.count_nonzero(list_sizes == 0)))

    @arrow_udf("array<int>")
    def find_nearest_lists(vectors: pa.Array) -> pa.Array:
        list_ids = []
        for distances in _squared_distances(as_matrix(vectors, np.float64), pivots):
            nearest = distances.argpartition(max_lists - 1)[:, :max_lists]
            order = np.take_along_axis(
                nearest,
                np.take_along_axis(distances, nearest, axis=1).argsort(),
                axis=1,
            )
            min_lists = (list_sizes[order].cumsum(axis=1) < k).sum(axis=1) + 1
            list_ids += [
                row[: max(num_probes, count)] for row, count in zip(order, min_lists)
            ]
        return pa.array(list_ids, pa.list_(pa.int32()))

    return find_nearest_lists("vector")


def _estimate_num_probes(
    trials: np.ndarray, indexed: DataFrame, pivots: np.ndarray, k: int, recall: float
) -> int:
    matches = indexed.mapInArrow(
        partial(_search_calibration_queries, trials, k),
        "trial bigint, list int, distance double",
    )
    ground_truth = (
        first_rows(matches, ["trial"], ["distance", "list"], k)
        .select("trial", "list")
        .collect()
    )
    ranks = np.vstack(
        [
            block.argsort(axis=1).argsort(axis=1)
            for block in _squared_distances(trials, pivots)
        ]
    )
    return (
        int(
            np.quantile(
                [ranks[query, list_id] for query, list_id in ground_truth],
                recall,
                method="higher",
            )
        )
        + 1
    )


def _assign_tiles(
    df: DataFrame, grids: DataFrame, dealt: str, copied: str
) -> DataFrame:
    """Hash-partition each list's rows along the `dealt` axis of its tile grid and replicate them along `copied`.

    `grids` has one row per pivot.
    """
    # Re-alias the columns to avoid ambiguous references when both sides of the search come from the same table.
    return df.join(broadcast(grids), "list").selectExpr(
        *(f"{column} AS {column}" for column in df.columns),
        f"int(pmod(xxhash64(ship), {dealt}s)) AS {dealt}",
        f"explode(sequence(0, {copied}s - 1)) AS {copied}",
    )


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row blocks of squared distances, omitting each query's squared norm, which does not affect ranking."""
    block_rows = max(1, _DISTANCE_BLOCK_SIZE // len(points))
    squared_norms = np.square(points).sum(axis=1)
    for start in range(0, len(queries), block_rows):
        yield squared_norms - 2 * queries[start : start + block_rows] @ points.T


def _exact_knn(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, point indices and distances for the k nearest points of each query."""
    k = min(k, len(points))
    point_idx = np.vstack(
        [
            block.argpartition(k - 1)[:, :k]
            for block in _squared_distances(queries, points)
        ]
    ).ravel()
    query_idx = np.repeat(np.arange(len(queries)), k)
    return (
        query_idx,
        point_idx,
        np.linalg.norm(queries[query_idx] - points[point_idx], axis=1),
    )


def _search_calibration_queries(
    trials: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        query_idx, point_idx, distances = _exact_knn(
            trials, as_matrix(batch["vector"], np.float64), k
        )
        yield pa.record_batch(
            {
                "trial": query_idx,
                "list": batch["list"].take(point_idx),
                "distance": distances,
            }
        )


def _search_tile(query_tile: pa.Table, train_tile: pa.Table, k: int) -> pa.Table:
    query_idx = point_idx = np.zeros(0, int)
    distances = np.zeros(0)
    if len(query_tile) and len(train_tile):
        matrices = (
            as_matrix(table["vector"].combine_chunks(), np.float64)
            for table in (query_tile, train_tile)
        )
        query_idx, point_idx, distances = _exact_knn(*matrices, k)
    id_columns = {
        "ship": query_tile["ship"].take(query_idx),
        "train_ship": train_tile["ship"].take(point_idx),
    }
    return pa.table({**id_columns, "distance": distances})
