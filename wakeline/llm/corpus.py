"""Corpus table schemas, and helpers to key, sample and join rows that handle null and duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    isnull,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from wakeline.functions.names import unique_column_name
from wakeline.operators.skew import join_lookup
from wakeline.runtime import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and every task holds several copies of a batch off-heap.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_KEY, "2m")


def row_key() -> Column:
    """Build a document key from the id and a hash of the text. Keys are never null and sort by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL, without user info or port. Returns null if there is no host."""
    host = regexp_extract(
        lower(url_col),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)",
        1,
    )
    return nullif(host, lit(""))


def join_decisions(docs: DataFrame, decisions: DataFrame) -> tuple[DataFrame, str]:
    """Left-join `decisions` (`row_key` and one value) to `docs`. Return the result and the value column's name."""
    key_col = unique_column_name(docs, "key")
    value_col = unique_column_name(docs, "decision")
    keyed = docs.withColumn(key_col, row_key())
    return (
        join_lookup(
            keyed, decisions.toDF(key_col, value_col), [key_col], "left", key_col
        ).drop(key_col),
        value_col,
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to `max_docs` labelled documents by hash of the id, returning `doc_id`, `text` and `label`.

    `labels` has `doc_id` and `label`. Nulls are ignored. If an id has several labels or texts, the minimum is used.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Pre-filter so that the final top-k does not collect `max_docs` rows from every partition.
    id_hash = pmod(xxhash64("doc_id"), lit(1 << 53))
    candidates = doc_labels.filter(
        id_hash / (1 << 53) < (1.1 * max_docs + 100) / max(doc_labels.count(), 1)
    )
    sampled = candidates.orderBy(id_hash, "doc_id").limit(max_docs)
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
