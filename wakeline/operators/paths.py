"""Tracks as polylines and as sequences of grid cell tokens, chunked to bound row size for tracks of any length."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from wakeline.functions.geo import MERCATOR, cell_token
from wakeline.functions.readings import finite_or_null, is_valid_position
from wakeline.operators.ordering import (
    FILE_ORDER,
    SPLIT_FILE_ORDER,
    Order,
    with_position,
)
from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

POINTS_PER_CHUNK = 1000
# Distances to a segment that differ by no more than this many metres are treated as equal.
_TIE_TOLERANCE = 1e-6


def chunk_paths(fixes: DataFrame, points: int = POINTS_PER_CHUNK) -> DataFrame:
    """Split each vessel's projectable fixes, in file order, into consecutive chunks of up to `points` points."""
    projectable_fixes = fixes.filter(
        finite_or_null("lon").isNotNull() & expr("lat > -90 AND lat < 90")
    )
    return (
        _partition_by_chunk(projectable_fixes, FILE_ORDER, points)
        .withColumns(MERCATOR.columns())
        .groupBy("ship", "piece")
        .agg(
            expr("int(count(*)) AS n"),
            expr("sort_array(collect_list(struct(seq, lon, lat, x, y))) AS points"),
        )
    )


def cell_sentences(
    fixes: DataFrame, tokens: int = POINTS_PER_CHUNK, overlap: int = 0
) -> DataFrame:
    """Convert each vessel's valid positions, in file order, to cell tokens (`words`) in chunks of up to `tokens`.

    Each chunk is also prefixed with up to `overlap` tokens from the end of the previous one, counted in `repeated`.
    """
    words = expr("sort_array(collect_list(struct(seq, word))).word AS words")
    return (
        _partition_by_chunk(
            fixes.filter(is_valid_position()), SPLIT_FILE_ORDER, tokens, overlap
        )
        .withColumn("word", cell_token())
        .groupBy("split", "ship", "piece")
        .agg(words, expr(f"int(count_if(place <= piece * {tokens})) AS repeated"))
    )


def simplify(pieces: DataFrame, tolerance: float = 500.0) -> DataFrame:
    """Simplify the output of `chunk_paths` with the Douglas-Peucker algorithm, returning one row per retained point."""
    # Arrow batches are sized in rows, so explode to one row per point to bound the points a task holds in memory.
    points = pieces.select(
        "ship",
        "piece",
        F.size("points").alias("n"),
        posexplode("points").alias("at", "point"),
    )
    return points.selectExpr(
        "ship", "point.seq", "piece", "point.x", "point.y", "at = n - 1 AS closes"
    ).mapInArrow(
        partial(_simplify_batches, tolerance),
        "ship bigint, seq bigint, piece bigint, x double, y double",
    )


def _partition_by_chunk(
    fixes: DataFrame, order: Order, size: int, overlap: int = 0
) -> DataFrame:
    numbered_df = with_position(
        fixes.select(*order.keys, "seq", "lat", "lon"), order, "place"
    )
    chunk_ids = expr(
        f"explode(sequence((place - 1) div {size}, (place - 1 + {overlap}) div {size}))"
    )
    # Shuffling plain rows is cheaper than shuffling the partial lists of an aggregation.
    return numbered_df.withColumn("piece", chunk_ids).repartition(*order.keys, "piece")


def _simplify_batches(
    tolerance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Simplify the chunks that end in each batch, buffering any incomplete chunk for the next batch."""
    buffer = []
    for batch in batches:
        points = pa.concat_batches([*buffer, batch])
        chunk_ends = np.flatnonzero(points["closes"].to_numpy(zero_copy_only=False)) + 1
        chunk_ids = np.arange(len(chunk_ends)).repeat(np.diff(chunk_ends, prepend=0))
        points, buffer = points[: len(chunk_ids)], [points[len(chunk_ids) :]]
        if len(points):
            position = points["x"].to_numpy() + 1j * points["y"].to_numpy(
                zero_copy_only=False
            )
            yield points.drop_columns("closes").filter(
                _douglas_peucker(position, chunk_ids, tolerance)
            )


def _douglas_peucker(
    position: np.ndarray, owner: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep. Each iteration splits all pending segments of all chunks at once."""
    keep = (np.diff(owner, prepend=-1) != 0) | (np.diff(owner, append=-1) != 0)
    pending = np.flatnonzero(~keep)
    while pending.size:
        endpoints = np.flatnonzero(keep)
        segment_ids = np.searchsorted(endpoints, pending)
        distance = _distance_to_segment(
            position[pending],
            position[endpoints[segment_ids - 1]],
            position[endpoints[segment_ids]],
        )
        is_segment_start = np.diff(segment_ids, prepend=-1) != 0
        starts = np.flatnonzero(is_segment_start)
        segment_max = np.maximum.reduceat(distance, starts)
        segment_max_by_point = segment_max[np.cumsum(is_segment_start) - 1]
        split_indices = np.minimum.reduceat(
            np.where(
                distance >= segment_max_by_point - _TIE_TOLERANCE, pending, len(keep)
            ),
            starts,
        )
        keep[split_indices[segment_max > tolerance]] = True
        pending = pending[(segment_max_by_point > tolerance) & ~keep[pending]]
    return keep


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    segment, offset = end - start, point - start
    projection = np.divide(
        offset, segment, out=np.zeros_like(offset), where=segment != 0
    ).real
    return np.abs(offset - np.clip(projection, 0, 1) * segment)
