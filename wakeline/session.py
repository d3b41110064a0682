"""SparkSession setup with defaults tuned for these jobs. Every job also runs on an externally created session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wakeline.runtime import is_local

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_CODEGEN_MAX_FIELDS = "spark.sql.codegen.maxFields"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The full feature tables have more aggregation buffers than the default whole-stage codegen limit allows.
    _CODEGEN_MAX_FIELDS: "300",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has one entry per vessel and may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows the planning of wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `conf` overriding the defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("wakeline").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Streams keep one state store per shuffle partition, so the default of 200 is slow on a single machine.
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def configure_codegen_max_fields(spark: SparkSession) -> None:
    """Raise an external session's codegen field limit to fit the full feature tables, unless it is already set."""
    if spark.conf.get(_CODEGEN_MAX_FIELDS, None) is None:
        spark.conf.set(_CODEGEN_MAX_FIELDS, DEFAULT_SPARK_CONF[_CODEGEN_MAX_FIELDS])
