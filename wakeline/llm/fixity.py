"""Audit replicas of a WARC archive using Merkle trees.

The tree levels are: root, file buckets (by hash of the file name), files, coarse and fine offset ranges, and records.
A node's `branch` is its path from the root. Range boundaries are fixed, so corruption only changes the ancestors of the
affected records. Trees can be built where each replica is stored and then persisted, so comparing them does not
require rereading the archives.
"""

import io
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.warc import scan_extents
from wakeline.operators.skew import join_lookup, spread
from wakeline.runtime import (
    materialize,
    register_pickle_by_value,
    create_small_table,
    stage_as_parquet,
)
from wakeline.sources.files import resolve_filesystem

register_pickle_by_value(__name__)

NUM_FILE_BUCKETS = 1024
RANGE_BYTES = (1 << 24, 1 << 16)
LEAF_DEPTH = len(RANGE_BYTES) + 3
# Larger files are split into spans of this size and read by multiple tasks.
SPAN_BYTES = 1 << 27

_FILES_SCHEMA = pa.schema(
    dict.fromkeys(["replica", "folder", "file"], pa.string()) | {"size": pa.int64()}
)
_EXTENTS_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "span": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "uri": pa.string(),
    }
)


def build_merkle_trees(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Build a Merkle tree per replica, as rows of `replica`, `depth`, `branch` and `digest`, plus extents for leaves.

    Each folder is listed recursively and all files are included; those ending in `.gz` are read as gzip. An empty or
    non-WARC file yields a single extent that is not intact. An empty or missing folder yields only a root node.
    """
    replicas = create_small_table(
        spark, list(folders.items()), "replica string, folder string"
    )
    extents = _read_extents(
        replicas.mapInArrow(_list_files, from_arrow_schema(_FILES_SCHEMA))
    )
    path_exprs = [
        f"pmod(xxhash64(file), {NUM_FILE_BUCKETS})",
        *(f"offset DIV {size}" for size in (*RANGE_BYTES, 1)),
    ]
    file_bucket, *ranges = (lpad(F.hex(F.expr(expr)), 12, "0") for expr in path_exprs)
    levels = [extents.withColumn("branch", array(file_bucket, "file", *ranges))]
    for depth in reversed(range(1, LEAF_DEPTH)):
        levels.insert(0, materialize(_build_parent_nodes(levels[0], depth)))
    roots = replicas.select("replica").join(
        _build_parent_nodes(levels[0], 0), "replica", "left"
    )
    levels.insert(
        0, materialize(roots.withColumn("branch", array().cast("array<string>")))
    )
    nodes = (
        level.withColumn("depth", lit(depth)) for depth, level in enumerate(levels)
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), nodes)


def find_mismatched_branches(trees: DataFrame) -> list[DataFrame]:
    """Return the `branch` values that differ across replicas at each depth, descending only into mismatches."""
    n_replicas = trees.where("depth = 0").count()
    is_mismatch = F.expr(
        f"count(*) < {n_replicas} OR count(DISTINCT coalesce(digest, X'')) > 1"
    )
    mismatches = []
    for depth in range(LEAF_DEPTH + 1):
        nodes = trees.where(col("depth") == depth)
        if mismatches and mismatches[-1].isEmpty():
            nodes = nodes.limit(0)
        elif mismatches:
            nodes = nodes.withColumn("parent", F.slice("branch", 1, depth - 1)).join(
                mismatches[-1].toDF("parent"), "parent"
            )
        compared = nodes.groupBy("branch").agg(is_mismatch.alias("differs"))
        mismatches.append(materialize(compared.where("differs").select("branch")))
    return mismatches


def locate_corruption(trees: DataFrame) -> DataFrame:
    """Return one row per `replica`, with its `status`, for every `file` and `offset` where the replicas differ.

    'damaged' means the bytes are not a valid record. 'missing' means no extent starts at that offset, e.g. after a
    truncation or inside a larger corrupt region. An intact record is 'sound' if it matches the majority of intact
    copies, 'altered' if it differs from the majority, and 'disputed' if there is no majority. `record_id` and `uri`
    come from any replica in which they are readable. Identical replicas give an empty result.
    """
    replicas = [
        row["replica"] for row in trees.where("depth = 0").select("replica").collect()
    ]
    leaves = trees.where(col("depth") == LEAF_DEPTH).join(
        find_mismatched_branches(trees)[-1], "branch"
    )
    locations = leaves.groupBy("file", "offset").agg(
        F.expr(
            "map_from_entries(collect_list(struct(replica, struct(length, digest, intact)))) AS copies"
        ),
        F.expr("collect_list(digest) FILTER (WHERE intact) AS votes"),
        F.min("record_id").alias("record_id"),
        F.min("uri").alias("uri"),
    )
    majority = F.expr(
        "get(filter(votes, vote -> 2 * size(filter(votes, other -> other = vote)) > size(votes)), 0)"
    )
    extent = try_element_at("copies", col("replica"))
    status = (
        when(extent.isNull(), "missing")
        .when(~extent["intact"], "damaged")
        .when(isnull("majority"), "disputed")
        .when(extent["digest"] == col("majority"), "sound")
        .otherwise("altered")
    )
    per_replica = locations.withColumns(
        {"majority": majority, "replica": explode(lit(replicas).cast("array<string>"))}
    )
    details = [
        extent["length"].alias("length"),
        lower(F.hex(extent["digest"])).alias("sha256"),
        "record_id",
        "uri",
    ]
    return per_replica.select(
        "file", "offset", "replica", status.alias("status"), *details
    )


def _read_extents(files: DataFrame) -> DataFrame:
    """Read the extents of all files, scanning each span independently.

    A span may start inside a record that contains nested records, such as a crawled archive. Extents found there are
    already covered by an earlier span and are dropped.
    """
    span_keys = ["replica", "file", "span"]
    spans = files.withColumn(
        "span", F.expr(f"explode(sequence(0, greatest(size - 1, 0), {SPAN_BYTES}))")
    )
    spans = spread(spans.withColumn("stop", col("span") + SPAN_BYTES), *span_keys)
    extents = stage_as_parquet(
        spans.mapInArrow(_scan_spans, from_arrow_schema(_EXTENTS_SCHEMA))
    )
    bounds = extents.groupBy(span_keys).agg(
        F.expr("min(offset) AS first"), F.expr("max(offset + length) AS reach")
    )
    preceding = (
        Window.partitionBy("replica", "file")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlapping_spans = bounds.withColumn(
        "covered", F.max("reach").over(preceding)
    ).where("first < covered")
    overlapping_spans = materialize(overlapping_spans.select(*span_keys, "covered"))
    if not overlapping_spans.isEmpty():
        joined = join_lookup(extents, overlapping_spans, span_keys, "left", "offset")
        extents = joined.where("covered IS NULL OR offset + length > covered")
    return extents.drop("span", "covered")


def _build_parent_nodes(children: DataFrame, depth: int) -> DataFrame:
    """Build the nodes at `depth` by hashing the names and digests of their children, sorted by name."""
    entry = concat(element_at("branch", -1), lit("="), F.hex("digest"))
    by_parent = children.groupBy("replica", F.slice("branch", 1, depth).alias("branch"))
    return by_parent.agg(
        unhex(sha2(array_join(sort_array(collect_list(entry)), "\n"), 256)).alias(
            "digest"
        )
    )


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for replica in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_filesystem(replica["folder"])
        entries = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=True)
        )
        sizes = {
            entry.path.removeprefix(path).lstrip("/"): entry.size
            for entry in entries
            if entry.is_file
        }
        files = [replica | {"file": name, "size": size} for name, size in sizes.items()]
        yield pa.RecordBatch.from_pylist(files, _FILES_SCHEMA)


def _scan_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for replica, folder, name, size, start, stop in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        filesystem, path = resolve_filesystem(folder)
        with filesystem.open_input_file(f"{path}/{name}") as file:
            extents = scan_extents(
                io.BufferedReader(file, 1 << 22),
                size,
                name.endswith(".gz"),
                range(start, stop),
            )
            for chunk in batched(extents, 10_000):
                key_columns = [[value] * len(chunk) for value in (replica, name, start)]
                yield pa.record_batch(
                    [*key_columns, *zip(*chunk)], schema=_EXTENTS_SCHEMA
                )
