"""Store a corpus as one concatenated array of token ids, split into shards with Elias-Fano encoded boundaries.

A store is a directory containing `shards/` and a Parquet `manifest/` that records each shard's global offset. Each
task attempt writes to unique file names, and only attempts committed by Spark appear in the manifest. Executor loss
and speculative execution can therefore leave orphan files, but never affect what is read.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from wakeline.llm.corpus import limit_arrow_batch_size
from wakeline.llm.encoding import TextEncoder
from wakeline.llm.token_shards import ShardReader, write_shard
from wakeline.llm.words import iter_chunks
from wakeline.operators.skew import spread
from wakeline.runtime import register_pickle_by_value, stage_as_parquet
from wakeline.sources.files import resolve_filesystem

register_pickle_by_value(__name__)

MANIFEST_SCHEMA = "shard string, start bigint, n_tokens bigint, n_documents bigint, first_doc_id bigint"
_WRITTEN_SHARDS_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        **dict.fromkeys(
            ["start", "n_tokens", "n_documents", "first_doc_id", "part"], pa.int64()
        ),
    }
)
# Maximum number of documents per shard, regardless of their length.
_MAX_SHARD_DOCUMENTS = 1 << 16
# Approximate number of token ids to read from a shard per batch.
_READ_BATCH_TOKENS = 1 << 20
# Approximate bytes of text to encode per chunk. Larger chunks have a lower proportion of distinct words.
_ENCODE_CHUNK_BYTES = 4 << 20

Document = tuple[int | None, np.ndarray]


def write_token_store(
    docs: DataFrame, folder: str, encoder: TextEncoder, shard_tokens: int = 1 << 24
) -> DataFrame:
    """Encode every `text`, write the token ids in ascending `doc_id` order, and return the manifest.

    Each row becomes a document; null or empty text yields only the end token id. Null ids sort last, and ties are
    broken by a hash of the text. A shard is closed after the document that brings it to at least `shard_tokens`
    tokens, so documents never span shards. Other columns are ignored, and empty input yields an empty store.
    Raises an error if `folder` already contains a store.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(docs)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = docs.select(col("doc_id").cast("bigint"), "text").orderBy(*sort_keys)
    # Broadcast values persist across tasks, so each worker stores its encoder here to reuse the encoder's word cache.
    encoder_cache = spark.sparkContext.broadcast({})
    write_fn = partial(
        _write_partition,
        folder=folder,
        encoder=encoder,
        parked=encoder_cache,
        size=shard_tokens,
    )
    shards = stage_as_parquet(
        sorted_docs.mapInArrow(write_fn, f"{MANIFEST_SCHEMA}, part bigint")
    )

    # The unpartitioned window is safe because it processes one row per task, not per document or shard.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    base_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("base"),
    )
    manifest = shards.join(base_offsets, "part").withColumn(
        "start", col("base") + col("start")
    )
    manifest.drop("part", "base").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's manifest: one row per shard, where `start` is the global offset of its first token."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, global `start` offset, `n_tokens`, and `ids` as little-endian uint32."""
    shards = spread(read_manifest(spark, folder).select("shard", "start"), "start")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return shards.mapInArrow(partial(_read_shards, folder=folder), schema)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: TextEncoder,
    parked: Broadcast,
    size: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    start = 0
    fs, path = resolve_filesystem(f"{folder}/shards")
    fs.create_dir(path)
    encoded_docs = _encode_documents(
        batches, parked.value.setdefault("encoder", encoder)
    )
    for shard_index, documents in enumerate(_group_into_shards(encoded_docs, size)):
        name, (doc_ids, tokens) = (
            f"{partition_id:06d}-{shard_index:04d}-{attempt_id}.tokens",
            zip(*documents),
        )
        with fs.open_output_stream(f"{path}/{name}") as file:
            write_shard(file, doc_ids, tokens)
        n_tokens = sum(map(len, tokens))
        yield pa.record_batch(
            [[name], [start], [n_tokens], [len(doc_ids)], [doc_ids[0]], [partition_id]],
            schema=_WRITTEN_SHARDS_SCHEMA,
        )
        start += n_tokens


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[Document]:
    for chunk in iter_chunks(batches, "text", _ENCODE_CHUNK_BYTES):
        token_ids, end_offsets = encoder.encode(chunk["text"])
        yield from zip(
            chunk["doc_id"].to_pylist(), np.split(token_ids, end_offsets[:-1])
        )


def _group_into_shards(
    documents: Iterable[Document], size: int
) -> Iterator[list[Document]]:
    buffer, n_tokens = [], 0
    for document in documents:
        buffer.append(document)
        n_tokens += len(document[1])
        if n_tokens >= size or len(buffer) >= _MAX_SHARD_DOCUMENTS:
            yield buffer
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(f"{folder}/shards")
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['shard']}") as file:
            shard = ShardReader(file)
            splits = (
                np.flatnonzero(
                    np.diff(
                        shard.boundaries.select(np.arange(len(shard)))
                        // _READ_BATCH_TOKENS
                    )
                )
                + 1
            )
            for start, stop in pairwise([0, *splits, len(shard)]):
                token_ids, offsets = shard.read(start, stop)
                buffers = [
                    None,
                    pa.py_buffer(4 * (offsets - offsets[0])),
                    pa.py_buffer(token_ids.astype("<u4")),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, stop),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.Array.from_buffers(
                            pa.large_binary(), stop - start, buffers
                        ).cast(pa.binary()),
                    }
                )
