"""Parquet tables with atomic commits, so failed or retried jobs cannot corrupt them.

Data is always written to a new folder and then committed with a single rename. Nothing is
overwritten or deleted, so a job that fails midway leaves the table unchanged.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from airwarden.sources import storage
from airwarden.sources.tables import conform_to_schema, empty_table

# Partition numbers wrap around, so faulty sensor clocks cannot create unbounded partition counts.
MAX_PARTITIONS = 2**16


def list_folder_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Return the sorted numeric suffixes of the subfolders of `folder`. Each must have one."""
    return sorted(
        int(re.search(r"-?\d+$", name)[0]) for name in storage.list_names(spark, folder)
    )


@dataclass(frozen=True)
class LoadMarkers:
    """Marker files, one per load id, that record the commit number each load last attempted.

    That commit alone shows whether the load succeeded, so no full load history is needed.
    """

    spark: SparkSession
    folder: str

    def mark(self, load_id: str, commit_no: int) -> None:
        """Record a commit attempt. Call this immediately before committing."""
        storage.write_text(self.spark, self._file(load_id), str(commit_no))

    def attempt_of(self, load_id: str) -> int | None:
        """Return the commit number that `load_id` last attempted, or None."""
        marker_path = self._file(load_id)
        content = storage.exists(self.spark, marker_path) and storage.read_text(
            self.spark, marker_path
        )
        return int(content) if content else None

    def _file(self, load_id: str) -> str:
        return f"{self.folder}/{hashlib.sha256(load_id.encode()).hexdigest()}"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one subfolder per numbered batch. Appends are idempotent.

    Each batch is partitioned by the `partition_by` columns, which must come last in the schema.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def has(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        return storage.exists(self.spark, self.folder_of(batch_no))

    def batch_numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return list_folder_numbers(self.spark, self.path)

    def last_batch_no(self) -> int:
        """Return the highest batch number, or -1 if the table is empty."""
        return max(self.batch_numbers(), default=-1)

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append `df` as batch `batch_no` unless already committed. Usable with `foreachBatch`."""
        if not self.has(batch_no):
            staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
            conform_to_schema(df, self.schema).write.partitionBy(
                *self.partition_by
            ).parquet(staging_path)
            storage.move(self.spark, staging_path, self.folder_of(batch_no))
        else:
            # A replayed micro-batch must still be computed, or its state would not be saved.
            df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        """Read all rows, including their `batch_no`."""
        schema = f"{self.schema}, batch_no bigint"
        if not storage.exists(self.spark, self.path):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read one batch without listing the others. An uncommitted batch returns no rows."""
        if not self.has(batch_no):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder_of(batch_no))

    def folder_of(self, batch_no: int) -> str:
        """Return the path that a batch is committed to."""
        return f"{self.path}/batch_no={batch_no}"


class ChangeTable:
    """A keyed merge-on-read table for frequent small upserts, which write only the changed rows.

    `resolve` reduces rows to one per key. Reads apply it to the latest snapshot and all later
    changes. Changes are compacted into a new snapshot every `compact_after` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
        compact_after: int = 100,
    ) -> None:
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self.copies = BatchTable(spark, f"{path}/copies", schema)
        self._resolve = resolve
        self._compact_after = compact_after

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Upsert `df` unless the batch is already committed. Usable with `foreachBatch`."""
        self.changes.append(self._resolve(df), batch_no)
        if batch_no - self.copies.last_batch_no() >= self._compact_after:
            self.copies.append(self.read(), batch_no)

    def read(self) -> DataFrame:
        """Read the current rows."""
        spark = self.changes.spark
        schema = self.changes.schema
        if not (folders := self._current_folders()):
            return empty_table(spark, schema)
        return conform_to_schema(
            self._resolve(spark.read.schema(schema).parquet(*folders)), schema
        )

    def unused_folders(self) -> list[str]:
        """List the folders superseded by the latest snapshot, for a retention job to remove."""
        snapshot_no = self.copies.last_batch_no()
        return [
            *(
                self.copies.folder_of(n)
                for n in self.copies.batch_numbers()
                if n < snapshot_no
            ),
            *(
                self.changes.folder_of(n)
                for n in self.changes.batch_numbers()
                if n <= snapshot_no
            ),
        ]

    def _current_folders(self) -> list[str]:
        snapshot_no = self.copies.last_batch_no()
        change_folders = [
            self.changes.folder_of(n)
            for n in self.changes.batch_numbers()
            if n > snapshot_no
        ]
        return (
            change_folders
            if snapshot_no < 0
            else [self.copies.folder_of(snapshot_no), *change_folders]
        )


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folder_of_partition: dict[str, str] = field(default_factory=dict)
    load_id: str | None = None


class UpsertTable:
    """A copy-on-write table in which a merge rewrites only the affected partitions.

    `partition_expr` must give each row a non-null integer, such as its day, that depends only on
    the row's key. A commit file maps every partition to its current folder. If two writers
    conflict, the second commit fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: Column
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition = pmod(partition_expr, lit(MAX_PARTITIONS)).cast("string")
        self._markers = LoadMarkers(spark, f"{path}/loads")
        self._known = _Commit()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to `partitions`."""
        folders = [
            f"{self.path}/{folder}"
            for partition, folder in self._head().folder_of_partition.items()
            if partitions is None or partition in partitions
        ]
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, changes: DataFrame, key_columns: Sequence[str]) -> set[str]:
        """Upsert `changes`, replacing existing rows that match on `key_columns`.

        Returns the partitions that were rewritten.
        """
        return self._rewrite(
            changes,
            lambda existing, new: existing.join(
                new, list(key_columns), "left_anti"
            ).unionByName(new),
        )

    def merge(
        self,
        changes: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
        is_held: bool = False,
    ) -> set[str]:
        """Union `changes` with the existing rows and reduce them to one per key with `resolve`.

        Pass a `load_id` for idempotency if `resolve` counts or sums: an already committed load is
        skipped. `changes` is read twice, so it is cached unless `is_held` indicates that its source
        is already cached. Returns the partitions that were rewritten.
        """
        if load_id is not None and self._has_load(load_id):
            return set()
        return self._rewrite(
            changes,
            lambda existing, new: resolve(existing.unionByName(new)),
            load_id,
            is_held,
        )

    def unused_folders(self) -> list[str]:
        """List data folders not used by the current version, for a retention job to remove."""
        referenced = set(self._head().folder_of_partition.values())
        folders = [
            f"data/{write_id}/{partition}"
            for write_id in storage.list_names(self.spark, f"{self.path}/data")
            for partition in storage.list_names(
                self.spark, f"{self.path}/data/{write_id}"
            )
        ]
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in referenced
        ]

    def _rewrite(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: str | None = None,
        is_held: bool = False,
    ) -> set[str]:
        head = self._head()
        changes = conform_to_schema(changes, self.schema)
        affected_partitions = set()
        with ExitStack() as stack:
            if head.folder_of_partition:
                if not is_held:
                    stack.enter_context(storage.held(changes))
                partitions = changes.select(self._partition).distinct()
                affected_partitions = {
                    partition for (partition,) in partitions.collect()
                }
            new_folders = self._write(merge_fn(self.read(affected_partitions), changes))
        self._commit(
            _Commit(head.version + 1, head.folder_of_partition | new_folders, load_id)
        )
        return set(new_folders)

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        output_df = conform_to_schema(df, self.schema).withColumn(
            "part", self._partition
        )
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        writer = output_df.hint("rebalance", col("part")).write.partitionBy("part")
        writer.parquet(f"{self.path}/{folder}")
        names = storage.list_names(self.spark, f"{self.path}/{folder}")
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names}

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _head(self) -> _Commit:
        version = self._known.version
        if version == 0:
            names = storage.list_names(self.spark, f"{self.path}/commits")
            version = int(names[-1].removesuffix(".json")) if names else 0
        while storage.exists(self.spark, self._commit_file(version + 1)):
            version += 1
        if version != self._known.version:
            self._known = self._read_commit(version)
        return self._known

    def _read_commit(self, version: int) -> _Commit:
        return _Commit(
            **json.loads(storage.read_text(self.spark, self._commit_file(version)))
        )

    def _has_load(self, load_id: str) -> bool:
        version = self._markers.attempt_of(load_id)
        version_exists = version is not None and version <= self._head().version
        return version_exists and self._read_commit(version).load_id == load_id

    def _commit(self, commit: _Commit) -> None:
        if commit.load_id is not None:
            self._markers.mark(commit.load_id, commit.version)
        commit_json = json.dumps(asdict(commit))
        storage.create_text(self.spark, self._commit_file(commit.version), commit_json)
        self._known = commit
