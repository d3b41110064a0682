"""Spark runtime utilities: shared scratch space, durable intermediate results and concurrent actions."""

import math
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.sources.folders import HadoopDirectory


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wakeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/wakeline/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that later passes over a large result benefit from column pruning.

    Each call creates its own staging directory, which is deleted when the application exits.
    """
    path = scratch_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    HadoopDirectory(df.sparkSession, path).discard_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame for data whose size is bounded by config, such as models and their scores."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def task_count(spark: SparkSession, num_rows: int, min_rows: int, max_rows: int) -> int:
    """Choose a task count: up to one per core with at least `min_rows` each, but enough to cap each at `max_rows`."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, num_rows // min_rows),
        math.ceil(num_rows / max_rows),
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value with its tasks, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
