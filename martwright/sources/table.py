"""Parquet tables with atomic commits.

Overwriting Parquet in place corrupts the table if a job is interrupted, and fails if the job reads what it overwrites.
Instead, every write goes to a new folder, and a small commit file then lists the folders that make up the table:

    fact_orders/_commits/00000002.json
    fact_orders/write=w5f0c.../year_month=201809/part-....parquet

Readers see the latest commit. This module never deletes data; `Table.unused_folders` lists what a retention job can
remove. Concurrent writers to the same table are not supported.
"""

import json
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.session import create_local_dataframe
from martwright.sources import files

Partition = int | date | str | None

# The folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# These tables are mostly hex keys. Zstandard halves their size, which Spark's default codec does not.
CODEC = "zstd"


@dataclass(frozen=True)
class _Commit:
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    properties: dict = field(default_factory=dict)

    def folders_of(self, partitions: Iterable[Partition]) -> list[str]:
        partition_values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in self.folders
            if partition_of(folder) in partition_values
        ]


def partition_of(folder: str) -> str:
    """Extract the partition value from a folder path."""
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table, optionally partitioned by one date or integer column.

    Every write accepts `properties`: JSON values that are committed atomically with the data. Jobs record their
    progress there, which keeps it consistent with the data.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def version(self) -> int:
        """Return the latest commit number, or 0 if the table has never been written."""
        latest_commit_file = files.find_last_matching_name(
            self.spark, f"{self.path}/_commits/*.json"
        )
        return (
            int(latest_commit_file.removesuffix(".json")) if latest_commit_file else 0
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it has no rows."""
        return self.version() > 0

    def properties(self) -> dict:
        """Return the table properties as of the latest commit."""
        return self._commit(self.version()).properties

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        commit = self._commit(self.version())
        if commit.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema = StructType.fromJson(commit.schema).toNullable()
        folders = (
            commit.folders if partitions is None else commit.folders_of(partitions)
        )
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).to(
            schema
        )

    def replace(
        self, df: DataFrame, properties: dict | None = None, is_clustered: bool = False
    ) -> None:
        """Overwrite the table with `df`. Existing properties are discarded because they describe the old data."""
        version = self.version()
        folders = self._write_folders(df if is_clustered else self.clustered(df))
        self._publish(
            version + 1, _Commit(df.schema.jsonValue(), folders, properties or {})
        )

    def append(self, df: DataFrame, properties: dict | None = None) -> None:
        """Append `df` to the table."""
        self._write(self.clustered(df), [], properties)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None,
        properties: dict | None = None,
        is_clustered: bool = False,
    ) -> None:
        """Overwrite `partitions` (all if None) with `df`. A listed partition with no rows in `df` is dropped.

        Set `is_clustered` to skip the shuffle when `df` is already clustered by partition (e.g. read from this table)
        or its tasks are already large. Each task then writes one file per table partition that it has rows for.
        """
        self._write(df if is_clustered else self.clustered(df), partitions, properties)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` so that a small partition becomes one file and a large one is split across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def compact(self, min_folders: int) -> None:
        """Compact partitions with at least `min_folders` folders, except the latest, which still receives appends."""
        folder_counts = Counter(map(partition_of, self._commit(self.version()).folders))
        fragmented_partitions = [
            name
            for name in sorted(folder_counts)[:-1]
            if folder_counts[name] >= min_folders
        ]
        if fragmented_partitions:
            self.replace_partitions(
                self.read(fragmented_partitions), fragmented_partitions
            )

    def restore(self, version: int) -> None:
        """Roll back to an earlier version, including its recorded job progress, by committing it again."""
        self._publish(self.version() + 1, self._commit(version))

    def folders(self) -> list[str]:
        """Return the paths of the Parquet folders in the latest commit."""
        return [
            f"{self.path}/{folder}" for folder in self._commit(self.version()).folders
        ]

    def unused_folders(self) -> list[str]:
        """List paths the latest commit does not reference: replaced data, uncommitted writes and older commit files."""
        write_dirs = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("write=")
        ]
        paths = {
            f"{self.path}/{folder}"
            for name in write_dirs
            for folder in self._partition_folders(name) or [name]
        }
        commits = [
            name
            for name in files.list_names(self.spark, f"{self.path}/_commits")
            if name.endswith(".json")
        ]
        return [f"{self.path}/_commits/{name}" for name in commits[:-1]] + sorted(
            paths.difference(self.folders())
        )

    def _write(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None,
        properties: dict | None,
    ) -> None:
        version = self.version()
        previous = self._commit(version)
        retained_folders = (
            set()
            if partitions is None
            else set(previous.folders) - set(previous.folders_of(partitions))
        )
        if (
            retained_folders
            and StructType.fromJson(previous.schema).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"{df.schema.simpleString()} differs from the columns stored at {self.path}"
            )
        folders = sorted([*retained_folders, *self._write_folders(df)])
        self._publish(
            version + 1,
            _Commit(
                df.schema.jsonValue(), folders, previous.properties | (properties or {})
            ),
        )

    def _write_folders(self, df: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid4().hex}"
        if self.partition_by is None:
            df.write.parquet(f"{self.path}/{write_dir}", compression=CODEC)
            return [write_dir]
        df.write.partitionBy(self.partition_by).parquet(
            f"{self.path}/{write_dir}", compression=CODEC
        )
        return self._partition_folders(write_dir)

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{write_dir}")
            if "=" in name
        ]

    def _commit(self, version: int) -> _Commit:
        if version == 0:
            return _Commit()
        return _Commit(
            **json.loads(files.read_text(self.spark, self._commit_path(version)))
        )

    def _publish(self, version: int, commit: _Commit) -> None:
        files.publish_text(
            self.spark, self._commit_path(version), json.dumps(asdict(commit), indent=1)
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"
