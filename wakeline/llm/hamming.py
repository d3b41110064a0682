"""Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012): signatures within a Hamming radius share a bucket."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    when,
)

from wakeline.llm.minhash import mix64, signature_matrix
from wakeline.operators import skew
from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class MultiIndex:
    """Splits a signature into `chunks` of `chunk_length` symbols, each indexed to tolerate `chunk_errors` mismatches.

    By the pigeonhole principle, two signatures within Hamming distance `radius` have a chunk with at most
    `chunk_errors` mismatches. Each chunk gets one key per way of omitting that many symbols, so the two signatures
    share a key. The defaults allow 63 mismatches in 160 symbols. The probability of exceeding this is 0.00002 for sets
    with a similarity of exactly 0.75, and under 0.00000001 at 0.8.
    """

    chunks: int = 32
    chunk_length: int = 5
    chunk_errors: int = 1

    def __post_init__(self):
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError(
                "There must be a chunk, and it must be longer than its allowed errors."
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the bucket keys of each signature: one hash per chunk and allowed mismatch pattern."""
        patterns = np.array(
            list(
                combinations(
                    range(self.chunk_length), self.chunk_length - self.chunk_errors
                )
            )
        )
        positions = np.concatenate(
            [patterns + chunk * self.chunk_length for chunk in range(self.chunks)]
        )
        keys = mix64(np.arange(1, len(positions) + 1, dtype=np.uint64))
        for column in positions.T:
            keys = mix64(keys + signatures[:, column])
        return np.ascontiguousarray(keys).view(np.int64)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of signatures is within Hamming distance `radius`."""
        return np.count_nonzero(left != right, axis=-1) <= self.radius


def find_candidate_buckets(
    nodes: DataFrame, index: MultiIndex, size_threshold: int
) -> DataFrame:
    """Bucket (`node`, `signature`) rows and return `bucket`, `node` and `crowded`, dropping singleton buckets.

    A bucket is flagged `crowded` if it has more than `size_threshold` nodes. Hot buckets too large for one task are
    detected by sampling and distributed across all tasks. Sampling only affects load balancing, since any bucket can
    safely be treated as crowded.
    """

    def compute_keys(signatures: pa.Array) -> pa.Array:
        matrix = index.keys(signature_matrix(signatures, index.length))
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
        )

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select(
            "node",
            explode(arrow_udf(compute_keys, "array<bigint>")("signature")).alias(
                "bucket"
            ),
        )

    sample_fraction = min(1.0, 50 / skew.HOT_ROWS)
    sizes = (
        explode_buckets(nodes.sample(sample_fraction, seed=0)).groupBy("bucket").count()
    )
    hot_buckets = sizes.filter(col("count") > sample_fraction * skew.HOT_ROWS).orderBy(
        desc("count"), "bucket"
    )
    flagged = explode_buckets(nodes).join(
        broadcast(hot_buckets.limit(skew.MAX_SALTED_KEYS)), "bucket", "left"
    )
    # Store the hot-bucket flag in the key's lowest bit to keep the largest shuffle at two numbers per row.
    flagged = flagged.selectExpr(
        "bucket & -2 | int(count IS NOT NULL) AS bucket", "node"
    )
    is_hot = expr("bucket & 1 = 1")
    with_size = flagged.withColumn(
        "size", count("*").over(Window.partitionBy("bucket", when(is_hot, col("node"))))
    )
    candidates = with_size.filter(is_hot | (col("size") > 1))
    return candidates.select(
        "bucket", "node", (is_hot | (col("size") > size_threshold)).alias("crowded")
    )


def within_radius(left_col: str, right_col: str, index: MultiIndex) -> Column:
    """Return a boolean column that is true where the two signatures are within the index's Hamming radius."""

    def check_radius(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            index.are_close(
                signature_matrix(a, index.length), signature_matrix(b, index.length)
            )
        )

    return arrow_udf(check_radius, "boolean")(left_col, right_col)
