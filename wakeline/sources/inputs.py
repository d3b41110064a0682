"""Input table schemas and readers. Each table is stored in the data directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wakeline.sources.table import Table

FIXES_SCHEMA = "ship bigint, seq bigint, lat double, lon double, v double, d double, time string, type string"
TRACK_FILES_SCHEMA = (
    "path string, folder string, delivered_at timestamp_ntz, content string"
)
FIX_FEED_SCHEMA = (
    "report_id bigint, ship bigint, lat double, lon double, v double, d double,"
    " fix_at timestamp_ntz, received_at timestamp_ntz"
)
LABEL_REPORTS_SCHEMA = "label_id bigint, ship bigint, type string, source string, reported_at timestamp_ntz"

SCHEMAS = {
    "train_fixes": FIXES_SCHEMA,
    "test_fixes": FIXES_SCHEMA,
    "track_files": TRACK_FILES_SCHEMA,
    "fix_feed": FIX_FEED_SCHEMA,
    "label_reports": LABEL_REPORTS_SCHEMA,
}
FIX_COLUMNS = ("ship", "seq", "lat", "lon", "v", "d", "time", "type")


def read_path(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `Table` at `path` if one exists, otherwise read plain Parquet with the declared schema."""
    table = Table(spark, path)
    if table.exists():
        return table.read().select(StructType.fromDDL(schema).names)
    return spark.read.schema(schema).parquet(path)


def stream_path(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under `path`, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch or 2**31 - 1)
        .parquet(path)
    )


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the data directory as a stream."""
    # A plain streaming source path must be a directory; a glob pattern also matches a single-file table.
    return stream_path(
        spark, f"{data_dir}/{{{table_name}.parquet}}", SCHEMAS[table_name]
    )


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the training and test fixes, adding a `split` column. A ship id may occur in both splits."""
    return train_df.select(lit("train").alias("split"), *FIX_COLUMNS).unionByName(
        test_df.select(lit("test").alias("split"), *FIX_COLUMNS)
    )


def train_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled training fixes."""
    return read_input(spark, data_dir, "train_fixes")


def read_test_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fixes of the test tracks to classify."""
    return read_input(spark, data_dir, "test_fixes")


def all_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training and test fixes into one DataFrame with a `split` column."""
    return union_splits(train_fixes(spark, data_dir), read_test_fixes(spark, data_dir))
