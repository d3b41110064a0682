"""Versioned output tables with atomic commits, on any Hadoop-compatible file system.

Every write is an ordinary Spark write to a new directory, `table_version=N`. It is committed by publishing the
manifest `_commits/<n>.json`, which lists the active version directories of each partition. A failed job therefore
leaves the previous table intact, readers see a consistent snapshot, and a job can read the table it is overwriting.
Nothing is ever deleted; `Table.superseded` lists the directories that a retention policy may remove.
Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.operators.skew import sieve
from wakeline.sources.folders import HadoopDirectory

log = logging.getLogger(__name__)

VERSION_COLUMN = "table_version"
# A partition with more than this many versions is compacted into one directory to keep reads cheap.
COMPACT_AFTER = 16

# Maps each partition directory name ('' for an unpartitioned table) to its active versions, oldest first.
Versions = dict[str, list[int]]


@dataclass(frozen=True)
class Table:
    """A versioned table at `path`. Only writers need the other arguments; readers load them from the commit.

    All rows with the same `key` must have the same `partition_by` value. Write methods accept a streaming `batch`
    id for idempotency and do nothing if that batch is already committed.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return self._last_commit() is not None

    def last_batch(self) -> int | None:
        commit = self._last_commit()
        return commit["batch"] if commit else None

    def has_batch(self, batch: int | None) -> bool:
        last_batch_id = None if batch is None else self.last_batch()
        return last_batch_id is not None and last_batch_id >= batch

    def read(self, partitions_of: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        If `partitions_of` is given, list and read only its partitions. The partition column must be a date or integer.
        """
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        if partitions_of is None:
            return self._read(commit, commit["versions"])
        column = commit["partition_by"]
        return self._read(
            commit,
            {
                f"{column}={row[0]}"
                for row in partitions_of.select(column).distinct().collect()
            },
        )

    def replace(self, df: DataFrame, batch: int | None = None) -> "Table":
        """Overwrite the whole table with `df`."""
        if not self.has_batch(batch):
            self._commit(df, batch, self._write(df))
        return self

    def append(self, df: DataFrame, batch: int | None = None) -> "Table":
        """Append `df` to a table without a key."""
        if self.key:
            raise ValueError("A table with a key is changed by upsert, not by append.")
        return self._add(df, batch)

    def upsert(self, df: DataFrame, batch: int | None = None) -> "Table":
        """Insert or replace all rows for the keys in `df`, writing only `df` (merge-on-read). Keys must not be null."""
        if not self.key:
            raise ValueError("An upsert needs a table with a key.")
        return self._add(df, batch)

    def compact(self) -> "Table":
        """Rewrite the table into a single version directory that other tools can read directly."""
        df, commit = self.read(), self._last_commit()
        layout = (
            commit["key"],
            commit["partition_by"],
            commit["format"],
            commit["options"],
        )
        return Table(self.spark, self.path, *layout).replace(df)

    def folders(self) -> list[str]:
        """List the version directories of the current snapshot."""
        return [self._folder(version) for version in self._current_versions()]

    def superseded(self) -> list[str]:
        """List the directories left by replaced versions and aborted writes, excluding any write in progress."""
        active = set(self._current_versions())
        stale = (
            version
            for version in range(1, max(active, default=0))
            if version not in active
        )
        return [
            self._folder(version)
            for version in stale
            if self._files.exists(f"{VERSION_COLUMN}={version}")
        ]

    def _add(self, df: DataFrame, batch: int | None) -> "Table":
        if self.has_batch(batch):
            return self
        versions = (self._last_commit() or {}).get("versions", {})
        versions |= {
            name: versions.get(name, []) + new_ids
            for name, new_ids in self._write(df).items()
        }
        commit = self._commit(df, batch, versions)
        if partitions_to_compact := {
            name for name, ids in versions.items() if len(ids) > COMPACT_AFTER
        }:
            retained_versions = {
                name: ids
                for name, ids in versions.items()
                if name not in partitions_to_compact
            }
            self._commit(
                df,
                batch,
                retained_versions
                | self._write(self._read(commit, partitions_to_compact)),
            )
        return self

    def _read(self, commit: dict, partitions: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        key_cols = commit["key"]
        versions = {
            name: ids for name, ids in commit["versions"].items() if name in partitions
        }

        def scan_versions(selection: slice) -> DataFrame:
            paths = [
                f"{self._folder(version)}/{name}"
                for name, ids in versions.items()
                for version in ids[selection]
            ]
            reader = self.spark.read.format(commit["format"]).options(
                basePath=self.path, **commit["options"]
            )
            return reader.schema(
                StructType(list(schema)).add(VERSION_COLUMN, "long")
            ).load(paths)

        if not key_cols or all(len(ids) == 1 for ids in versions.values()):
            return scan_versions(slice(None)).select(schema.names)
        delta_df = scan_versions(slice(1, None))
        latest_versions = delta_df.groupBy(*key_cols).agg(
            F.max(VERSION_COLUMN).alias(VERSION_COLUMN)
        )
        if len(key_cols) > 1:
            # Avoid shuffling base rows whose leading key value (e.g. the vessel) does not appear in any delta.
            candidate_df, unmatched_df = sieve(
                scan_versions(slice(1)), delta_df, f"`{key_cols[0]}`"
            )
            unchanged_df = unmatched_df.unionByName(
                candidate_df.join(latest_versions, key_cols, "anti")
            )
        else:
            unchanged_df = scan_versions(slice(1)).join(
                latest_versions, key_cols, "anti"
            )
        if len({version for ids in versions.values() for version in ids[1:]}) > 1:
            upserted_df = delta_df.join(
                latest_versions, [*key_cols, VERSION_COLUMN], "semi"
            )
        else:
            # A single delta is already the latest version of all its keys. Drop null keys, as the join would.
            upserted_df = delta_df.filter(
                " AND ".join(f"`{column}` IS NOT NULL" for column in key_cols)
            )
        return unchanged_df.unionByName(upserted_df).select(schema.names)

    def _write(self, df: DataFrame) -> Versions:
        version = max(self._current_versions(), default=0) + 1
        while self._files.exists(f"{VERSION_COLUMN}={version}"):
            version += 1
        writer = df.write.format(self.file_format).options(**self.options)
        writer.save(self._folder(version), partitionBy=self.partition_by)
        log.info("Stored %s", self._folder(version))
        partition_names = (
            self._files.names(f"{VERSION_COLUMN}={version}/*=*")
            if self.partition_by
            else [""]
        )
        return {name: [version] for name in partition_names}

    def _commit(self, df: DataFrame, batch: int | None, versions: Versions) -> dict:
        previous_commit = self._last_commit()
        commit = {
            "number": previous_commit["number"] + 1 if previous_commit else 1,
            "versions": versions,
            "batch": (
                previous_commit["batch"] if previous_commit and batch is None else batch
            ),
            "key": list(self.key),
            "partition_by": self.partition_by,
            "format": self.file_format,
            "options": dict(self.options),
            "schema": df.schema.jsonValue(),
        }
        self._files.publish(f"_commits/{commit['number']}.json", json.dumps(commit))
        return commit

    def _last_commit(self) -> dict | None:
        # Commit numbers are contiguous, so exponential search needs few probes even for a long-running stream.
        last_number, step = 0, 1
        while step:
            if self._files.exists(f"_commits/{last_number + step}.json"):
                last_number, step = last_number + step, step * 2
            else:
                step //= 2
        return (
            json.loads(self._files.read(f"_commits/{last_number}.json"))
            if last_number
            else None
        )

    def _current_versions(self) -> list[int]:
        return sorted(
            {
                version
                for ids in (self._last_commit() or {}).get("versions", {}).values()
                for version in ids
            }
        )

    @cached_property
    def _files(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, self.path)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={version}"
