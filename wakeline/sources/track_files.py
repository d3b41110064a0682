"""Read and validate delivered CSV track files: a header, then unquoted lines of `ship,lat,lon,v,d,time,type`.

Files are read as text because Spark's CSV reader provides neither line numbers nor the reason a line is malformed.
Both `read_lines` and `split_lines` return `path, folder, delivered_at, seq, line`, where `seq` numbers the non-empty
lines after the header, starting at 1.
"""

from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    lit,
    posexplode,
    size,
    split,
    when,
)

from wakeline.functions.readings import prevent_filter_pushdown, finite_readings
from wakeline.operators.ordering import Order, with_position
from wakeline.operators.skew import spread
from wakeline.runtime import register_pickle_by_value, create_small_table
from wakeline.sources.files import resolve_filesystem
from wakeline.sources.folders import HadoopDirectory

register_pickle_by_value(__name__)

# Fields are mapped by position; the names in the header are ignored.
FIELD_TYPES = {
    "ship": "bigint",
    "lat": "double",
    "lon": "double",
    "v": "double",
    "d": "double",
    "time": "string",
    "type": "string",
}
REJECTION_REASONS = ("bad_fields", "bad_ship", "bad_number")

_SHIP_PATTERN = r"^[0-9]{1,18},"
_NUMBER_PATTERN = (
    r"(?:NaN|[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)?+"
)
_VALID_LINE_PATTERN = rf"{_SHIP_PATTERN}(?:{_NUMBER_PATTERN},){{4}}[^,]*+,[^,]*+\z"
_FILE_COLUMNS = ("path", "folder", "delivered_at")
# Spark's readers silently skip files whose names match these patterns.
_HIDDEN_FILE_GLOBS = ("_*", ".*", "*._COPYING_")
_DELIVERED_AT_EXPR = (
    "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, modified / 1000)"
)


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], folder: str
) -> DataFrame:
    """Read numbered lines from a directory or a list of files and tag them with `folder`.

    Hidden files that Spark would skip are included and read whole. Other large files are read in splits.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    metadata = {"folder": lit(folder), "delivered_at": expr(_DELIVERED_AT_EXPR)}
    lines = spark.read.text(paths, pathGlobFilter="[^_.]*").selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        "unix_millis(_metadata.file_modification_time) AS modified",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line",
    )
    numbered_df = with_position(
        lines.filter("line != ''"),
        Order(("path",), "read_order", "split_start"),
        "place",
    )
    lines = (
        numbered_df.filter("place > 1")
        .withColumns(metadata)
        .selectExpr(*_FILE_COLUMNS, "place - 1 AS seq", "line")
    )
    if hidden_files := _list_hidden_files(spark, paths):
        files = spread(
            create_small_table(spark, hidden_files, "path string, modified bigint"),
            "path",
        )
        file_contents = files.mapInArrow(
            _read_whole_files, "path string, modified bigint, content string"
        )
        lines = lines.union(split_lines(file_contents.withColumns(metadata)))
    return lines


def split_lines(files: DataFrame) -> DataFrame:
    """Split each file's full `content` into numbered lines. Accepts a batch or streaming DataFrame."""
    lines = array_remove(split("content", r"[\r\n]+"), "")
    numbered_df = files.select(*_FILE_COLUMNS, posexplode(lines).alias("seq", "line"))
    return numbered_df.filter("seq > 0").withColumn("seq", col("seq").cast("long"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a `reason` column with the first of `REJECTION_REASONS` that applies, or null if the line is valid."""
    line = col("line")
    reason = (
        when(line.rlike(_VALID_LINE_PATTERN), lit(None))
        .when(size(split(line, ",")) != len(FIELD_TYPES), "bad_fields")
        .when(~line.rlike(_SHIP_PATTERN), "bad_ship")
        .otherwise("bad_number")
    )
    return lines.withColumn("reason", prevent_filter_pushdown(reason))


def parse_valid_fixes(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed fixes. Empty fields and non-finite numbers become null."""
    fields = lines.filter(col("line").rlike(_VALID_LINE_PATTERN)).withColumn(
        "field", prevent_filter_pushdown(split("line", ","))
    )
    cast_exprs = [
        f"try_cast(nullif(field[{i}], '') AS {dtype}) AS {name}"
        for i, (name, dtype) in enumerate(FIELD_TYPES.items())
    ]
    return fields.selectExpr(
        "path", "seq", "folder", *cast_exprs, "delivered_at"
    ).withColumns(finite_readings())


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their source location, text and rejection reason."""
    return (
        validate_lines(lines)
        .filter("reason IS NOT NULL")
        .select("path", "seq", "folder", "line", "reason")
    )


def _list_hidden_files(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[str, int]]:
    mtimes = {}
    for folder in (HadoopDirectory(spark, path) for path in paths):
        mtimes |= folder.files(".") | folder.files(
            f"{{{','.join(_HIDDEN_FILE_GLOBS)}}}"
        )
    return [
        file
        for file in mtimes.items()
        if any(
            fnmatchcase(file[0].split("/")[-1], pattern)
            for pattern in _HIDDEN_FILE_GLOBS
        )
    ]


def _read_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_filesystem(file["path"])
        with filesystem.open_input_stream(path) as stream:
            yield pa.RecordBatch.from_pylist(
                [file | {"content": stream.read().decode("utf-8-sig", "replace")}]
            )
