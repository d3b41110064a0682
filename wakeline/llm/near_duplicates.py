"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

Documents with identical shingle sets collapse into one node. Nodes whose signatures are within the index's radius are
guaranteed to share a bucket, and get an edge if their full shingle sets meet the similarity threshold. Duplicate groups
are the connected components of this graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    isnull,
    monotonically_increasing_id,
)

from wakeline.functions.names import unique_column_name
from wakeline.llm.corpus import limit_arrow_batch_size, row_key, join_decisions
from wakeline.llm.crowds import pivot_pairs, find_remaining_links
from wakeline.llm.hamming import MultiIndex, find_candidate_buckets, within_radius
from wakeline.llm.minhash import is_similar, compute_shingle_sets, compute_signatures
from wakeline.llm.words import iter_chunks
from wakeline.operators.components import connected_components
from wakeline.operators.skew import join_lookup, join_salted
from wakeline.runtime import materialize, register_pickle_by_value, stage_as_parquet

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their shingles of `shingle_words` words have a Jaccard similarity of at least `percent`.

    The index must suit the threshold: a lower one needs a larger radius for the same signature length. `crowd_size` is
    the maximum bucket size for all-pairs comparison, and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    index: MultiIndex = MultiIndex()
    crowd_size: int = 8
    seed: int = 0


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's lowest id) and `kept` (the two ids match).

    Null or blank text has no shingles and matches nothing. Rows with null or duplicate ids are matched on their text
    like any other, and a group with only null ids has a null `component_id` and is kept. Other columns are ignored,
    and empty input yields empty output. Texts are never truncated, and shingles are compared as 64-bit hashes.
    """
    assignments = _with_canonical_keys(docs, likeness).selectExpr(
        "key.doc_id", "n_shingles", "keeper.doc_id AS component_id"
    )
    return assignments.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each group, with its columns unchanged. Repeated rows are deduplicated too."""
    key_counts = _with_canonical_keys(docs, likeness).groupBy("key", "keeper").count()
    decisions = materialize(
        key_counts.filter("key != keeper OR count > 1").selectExpr(
            "key", "key = keeper AS stays_once"
        )
    )
    joined, keep_one_col = join_decisions(docs, decisions)
    deduplicated = joined.filter(isnull(keep_one_col))
    if not decisions.filter("stays_once").isEmpty():
        key_col = unique_column_name(joined, "key")
        deduplicated = deduplicated.union(
            joined.filter(col(keep_one_col))
            .withColumn(key_col, row_key())
            .dropDuplicates([key_col])
            .drop(key_col)
        )
    return deduplicated.drop(keep_one_col)


def _with_canonical_keys(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with its group's canonical (lowest) key as `keeper`."""
    limit_arrow_batch_size(docs)
    texts = docs.select(col("doc_id").cast("bigint"), "text").select(
        row_key().alias("key"), "text"
    )
    schema = f"key {dict(texts.dtypes)['key']}, n_shingles bigint, digest binary, signature binary"
    sketches = stage_as_parquet(
        texts.mapInArrow(partial(_compute_signature_batches, likeness=likeness), schema)
    )
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    by_digest = by_digest.agg(
        *map(
            expr,
            ["min(key) AS key", "first(signature) AS signature", "count(*) AS copies"],
        )
    )
    nodes = stage_as_parquet(
        by_digest.withColumn("node", monotonically_increasing_id())
    )

    components = connected_components(
        _build_similarity_edges(nodes.drop("copies"), texts, likeness)
    )
    # Most documents have no duplicates, so leave them out of the lookup and default to their own key.
    duplicates = nodes.drop("signature").join(components, "node", "left")
    duplicates = materialize(duplicates.filter("copies > 1 OR component IS NOT NULL"))
    min_keys = (
        duplicates.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("key").alias("lowest"))
    )
    canonical_keys = join_lookup(duplicates, min_keys, ["component"], "left", "node")
    canonical_keys = canonical_keys.selectExpr(
        "digest", "coalesce(lowest, key) AS keeper"
    )
    joined = join_lookup(
        sketches.select("key", "n_shingles", "digest"),
        canonical_keys,
        ["digest"],
        "left",
        "key",
    )
    return joined.selectExpr("key", "n_shingles", "coalesce(keeper, key) AS keeper")


def _build_similarity_edges(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build enough edges `a, b` to connect all node pairs within the Hamming radius that meet the Jaccard threshold."""
    members = stage_as_parquet(
        find_candidate_buckets(
            nodes.select("node", "signature"), likeness.index, likeness.crowd_size
        )
    )
    large_buckets = members.filter("crowded").drop("crowded")
    # Bucket sizes were already counted by a window upstream, so each collected list is small.
    small_buckets = (
        members.filter("NOT crowded")
        .groupBy("bucket")
        .agg(array_sort(collect_list("node")).alias("nodes"))
    )
    direct_pairs = small_buckets.selectExpr("nodes", "explode(nodes) AS a").selectExpr(
        "a", "explode(filter(nodes, n -> n > a)) AS b"
    )
    candidate_pairs = materialize(
        direct_pairs.union(pivot_pairs(large_buckets)).distinct()
    )
    candidate_nodes = materialize(
        join_lookup(nodes, members.select("node").distinct(), ["node"], "inner", "node")
    )
    close_pairs = _join_pair_values(
        candidate_pairs, candidate_nodes, "signature"
    ).filter(within_radius("of_a", "of_b", likeness.index))
    close_pairs = materialize(close_pairs.select("a", "b"))

    nodes_to_verify = (
        close_pairs.selectExpr("explode(array(a, b)) AS node")
        .union(large_buckets.select("node"))
        .distinct()
    )
    shingle_sets = _load_shingle_sets(
        candidate_nodes.join(nodes_to_verify, "node"), texts, likeness
    )
    overlaps = _join_pair_values(close_pairs, shingle_sets, "shingles").selectExpr(
        "a",
        "b",
        "bigint(size(array_intersect(of_a, of_b))) AS common",
        "bigint(size(of_a)) + size(of_b) AS total",
    )
    overlaps = materialize(overlaps)
    edges = overlaps.filter(
        is_similar(col("common"), col("total"), 0, likeness.percent)
    ).select("a", "b")
    return edges.union(
        find_remaining_links(
            large_buckets, shingle_sets, edges, likeness.index, likeness.percent
        )
    )


def _join_pair_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join both nodes' `column` as `of_a` and `of_b`.

    Only the join on `a` is salted: pivots are hot keys, whereas each `b` appears in few pairs per bucket.
    """
    a_values, b_values = (
        nodes.selectExpr(f"node AS {side}", f"{column} AS of_{side}") for side in "ab"
    )
    return join_salted(pairs, a_values, ["a"], "inner", "b").join(b_values, "b")


def _load_shingle_sets(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Recompute `signature` and `shingles` for each given `node`. Rereading texts is cheaper than storing all sets."""
    node_texts = join_lookup(
        texts, nodes.select("key", "node"), ["key"], "inner", "key"
    ).select("node", "text")
    compute_shingles = partial(_compute_shingle_batches, likeness=likeness)
    schema = "node bigint, signature binary, shingles array<bigint>"
    return stage_as_parquet(
        node_texts.dropDuplicates(["node"]).mapInArrow(compute_shingles, schema)
    )


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = compute_shingle_sets(chunk["text"], likeness.shingle_words)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "signature": _compute_binary_signatures(shingle_sets, likeness),
            }
        )


def _compute_shingle_batches(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = compute_shingle_sets(chunk["text"], likeness.shingle_words)
        shingles = pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )
        yield pa.record_batch(
            {
                "node": chunk["node"],
                "signature": _compute_binary_signatures(shingle_sets, likeness),
                "shingles": shingles,
            }
        )


def _compute_binary_signatures(
    shingle_sets: list[np.ndarray], likeness: SimilarityConfig
) -> list[bytes]:
    return [
        row.tobytes()
        for row in compute_signatures(
            shingle_sets, likeness.index.length, likeness.seed
        )
    ]
