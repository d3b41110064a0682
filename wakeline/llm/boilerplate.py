"""Detect and remove boilerplate: lines that a site repeats on a large fraction of its pages."""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    col,
    collect_list,
    count,
    explode,
    lit,
    split,
    transform,
    xxhash64,
)

from wakeline.functions.names import unique_column_name
from wakeline.llm.corpus import extract_host
from wakeline.llm.rowwise import make_rowwise_udf
from wakeline.operators.skew import join_lookup
from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_CLEANED_FIELDS = {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
_WHITE_SPACE = " \t\r\f\v"
# The seed of Spark's xxhash64, so that line hashes computed in Python match those computed by Spark.
_SPARK_SEED = 42


def find_boilerplate_lines(
    pages: DataFrame, ratio: float = 0.1, min_pages: int = 5
) -> DataFrame:
    """Find lines that appear on more than `ratio` of a host's pages (`url`, `text`) and on at least `min_pages` pages.

    Returns `host`, `line_hash`, `pages` and `share`. Lines are trimmed and counted once per page, and blank lines are
    ignored. Every row counts as a page, including duplicates and rows with null text. Pages without a host are
    excluded. Both counts use map-side partial aggregation, so a dominant host or line does not cause task skew.
    """
    host_pages = pages.select(extract_host("url").alias("host"), "text").dropna(
        subset="host"
    )
    line_hashes = transform(
        split("text", "\n"), lambda line: xxhash64(btrim(line, lit(_WHITE_SPACE)))
    )
    unique_hashes = array_remove(array_distinct(line_hashes), xxhash64(lit("")))
    counts = (
        host_pages.select("host", explode(unique_hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .count()
    )
    totals = host_pages.groupBy("host").agg(count("*").alias("total"))
    shares = join_lookup(
        counts.filter(col("count") >= min_pages), totals, ["host"], "inner", "line_hash"
    )
    shares = shares.selectExpr(
        "host", "line_hash", "count AS pages", "count / total AS share"
    )
    return shares.filter(col("share") > ratio)


def drop_boilerplate(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Remove each host's boilerplate (see `find_boilerplate_lines`) from `text`, and add `n_lines` and `n_dropped`.

    Other lines, including those at exactly the ratio, are kept unchanged and in order. Null text stays null, and null
    or empty text has zero lines. Nothing is removed from pages without a host. Long texts are not truncated, and empty
    input gives empty output. Existing columns with the output names are replaced, and all others are preserved.
    """
    host_col, hashes_col, cleaned_col = (
        unique_column_name(pages, name) for name in ("host", "hashes", "cleaned")
    )
    # The size of a host's list is bounded by its average number of lines per page divided by the ratio.
    host_hashes = (
        boilerplate.groupBy("host")
        .agg(collect_list("line_hash"))
        .toDF(host_col, hashes_col)
    )
    joined = join_lookup(
        pages.withColumn(host_col, extract_host("url")),
        host_hashes,
        [host_col],
        "left",
        "url, text",
    )
    result = joined.withColumn(
        cleaned_col,
        make_rowwise_udf(_drop_lines, pa.struct(_CLEANED_FIELDS))("text", hashes_col),
    )
    return result.withColumns(
        {name: col(cleaned_col)[name] for name in _CLEANED_FIELDS}
    ).drop(host_col, hashes_col, cleaned_col)


def _drop_lines(
    text: str | None, hashes: list[int] | None
) -> tuple[str | None, int, int]:
    if not text:
        return text, 0, 0
    boilerplate_hashes = {signed % (1 << 64) for signed in hashes or ()}
    lines = text.split("\n")
    line_hashes = (
        xxhash.xxh64_intdigest(line.strip(_WHITE_SPACE).encode(), _SPARK_SEED)
        for line in lines
    )
    content_lines = [
        line
        for line, line_hash in zip(lines, line_hashes)
        if line_hash not in boilerplate_hashes
    ]
    return "\n".join(content_lines), len(lines), len(lines) - len(content_lines)
