"""Read and write results as `ship,label` CSV records in UTF-8 with LF line endings and no header."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.folders import HadoopDirectory
from wakeline.sources.table import Table

_CSV_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_result(
    predictions: DataFrame, path: str, result_file: str | None = None
) -> None:
    """Write `ship` and `pred` to a CSV table, overwriting any previous result.

    If `result_file` is given, also export the records as a single file at exactly that path. The file is staged in a
    temporary directory and then renamed over any existing file, so readers see each ship exactly once.
    """
    records = predictions.selectExpr("ship", "nullif(pred, '') AS pred")
    table = Table(
        predictions.sparkSession, path, file_format="csv", options=_CSV_OPTIONS
    ).replace(records)
    if result_file:
        staging_path = f"{result_file}.{uuid.uuid4().hex}.draft"
        table.read().coalesce(1).write.options(**_CSV_OPTIONS).csv(staging_path)
        staging_dir = HadoopDirectory(predictions.sparkSession, staging_path)
        try:
            staging_dir.move(staging_dir.names("part-*")[0], result_file)
        finally:
            staging_dir.discard()


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed result as `ship` and `pred`. Empty labels are null."""
    return Table(spark, path).read()
