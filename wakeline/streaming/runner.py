"""Run streaming queries that write each micro-batch to tables exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from wakeline.runtime import materialize
from wakeline.sources.table import Table

# Number of hash partitions for tables that are looked up by vessel and grow over time.
NUM_SHIP_BUCKETS = 64


@dataclass(frozen=True)
class RunningJob:
    """A running streaming query and its target table. `bookkeeping` lists internal columns omitted from the result."""

    query: StreamingQuery
    table: Table
    bookkeeping: Sequence[str] = ()

    def result(self) -> DataFrame:
        """Wait for the query to terminate and read its target table."""
        self.query.awaitTermination()
        return self.table.read().drop(*self.bookkeeping)


def start(
    stream_df: DataFrame,
    table: Table,
    output: str,
    interval: str | None,
    batch_handler: Callable[[DataFrame, int], object] | None = None,
    bookkeeping: Sequence[str] = (),
) -> RunningJob:
    """Pass each micro-batch of new or updated rows to `batch_handler`, which defaults to upserting into `table`.

    `batch_handler` must write `table` last and pass the batch id to every write. A batch replayed after a restart
    then updates only the tables that have not yet committed it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id + 1):
            raise RuntimeError(
                f"{table.path} is ahead of the stream's checkpoint; start in a new output folder."
            )
        if table.has_batch(batch_id):
            # The batch is already committed, but must still be consumed to update the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            (batch_handler or table.upsert)(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    return RunningJob(
        writer.foreachBatch(process_batch).trigger(**trigger).start(),
        table,
        bookkeeping,
    )


def deduplicate_across_batches(
    df: DataFrame, key_cols: Sequence[str], seen_table: Table, batch_id: int
) -> DataFrame:
    """Return the distinct rows whose key appeared in no earlier batch, and record their keys in `seen_table`.

    Rows with the same key must be identical. Replaying a batch returns the same rows.
    """
    df = materialize(df.distinct())
    if seen_table.exists():
        df = materialize(
            df.join(
                seen_table.read(partitions_of=df).filter(f"batch < {batch_id}"),
                list(key_cols),
                "anti",
            )
        )
    seen_table.append(
        df.select(
            *key_cols,
            seen_table.partition_by,
            lit(batch_id).cast("bigint").alias("batch"),
        ),
        batch_id,
    )
    return df


def first_deliveries(reports: DataFrame, output: str, batch_id: int) -> DataFrame:
    """Deduplicate reports by `report_id` across batches. A redelivered report keeps its original `received_at`."""
    seen_table = Table(
        reports.sparkSession, f"{output}/seen_reports", partition_by="received_date"
    )
    return deduplicate_across_batches(
        reports.withColumn("received_date", to_date("received_at")),
        ["report_id"],
        seen_table,
        batch_id,
    )


def union_with_existing(df: DataFrame, table: Table) -> DataFrame:
    """Union `df` with the existing rows of a keyed table that match its keys."""
    if not table.exists():
        return df
    df = materialize(df)
    existing_df = table.read(partitions_of=df if table.partition_by else None)
    return df.unionByName(
        existing_df.join(df, list(table.key), "semi").select(df.columns)
    )


def ship_bucket() -> Column:
    """Return the hash bucket of `ship`, used to partition rows by vessel."""
    return expr(f"int(pmod(xxhash64(ship), {NUM_SHIP_BUCKETS}))")
