"""Hive-style partitioned Parquet tables at a fixed path, readable without this library::

    <table>/event_day=2026-10-01/w3f9a...-00000.parquet

Rows are first written to a staging folder. A journal then records the files to add and remove, and the files are moved.
If a commit is interrupted, the next writer completes it. A scan during the moves may miss rows; if that matters, use a
:class:`lakepipe.sinks.table.Table`.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakepipe.errors import LakepipeError, SchemaDriftError
from lakepipe.filesystem import Location
from lakepipe.frames import map_in_parallel, union_all
from lakepipe.functions.text import column
from lakepipe.operators.schema import diff_schemas
from lakepipe.sinks.documents import VersionedDocument
from lakepipe.sinks.table import Table, StagedWrite, is_own, write_id

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 * 1024 * 1024
# Target size of a compacted file, as a multiple of the small-file threshold.
_COMPACTION_TARGET_FACTOR = 8
# Maximum compacted files per core in one write, which keeps the query plan small regardless of table size.
_BUNDLES_PER_CORE = 8
_UNION_PARTITIONING_CONF = "spark.sql.unionOutputPartitioning"
RETIRED_FOLDER = "_retired"


@dataclass(frozen=True)
class CommitEntry:
    """A journal entry holding the table state and the pending file moves needed to reach it."""

    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    rejected: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)
    arriving: dict[str, str] = field(default_factory=dict)
    leaving: list[str] = field(default_factory=list)


class PlainTable:
    """A table partitioned into folders by its ``partition_by`` columns. Concurrent writers are not supported.

    Files that the table did not write are never modified. Superseded files are deleted if this process wrote them,
    and otherwise moved to ``_retired``, which scans ignore.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str]
    ) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.partition_by = list(partition_by)
        self._journal = VersionedDocument(spark, f"{self.root.uri}/_journal")
        self._staging = Table(spark, f"{self.root.uri}/_staging")

    def exists(self) -> bool:
        return self._journal.latest_number() > 0

    def entry(self) -> CommitEntry:
        version = self._journal.latest_number()
        return CommitEntry(**self._journal.read(version)) if version else CommitEntry()

    def read(self) -> DataFrame:
        """Read the table with a plain Parquet scan, preserving the column order and types it was written with."""
        if not self.exists():
            raise LakepipeError(f"there is no table at {self.root.uri}")
        schema = StructType.fromJson(self.entry().schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.root.uri)
            .select(*map(column, schema.names))
        )

    def row_count(self) -> int:
        return self.read().count()

    def rejected(self, write: StagedWrite | None = None) -> DataFrame:
        """Return the rejected lines of one write, or of all writes that contributed rows to the table."""
        return self._staging.read_rejects(
            write.rejected_folders if write else self.entry().rejected
        )

    def files(self) -> dict[str, int]:
        """Return the path and size of each active data file written by the table."""
        folders = [""]
        for _ in self.entry().partition_by:
            folders = [
                f"{parent}{name}/"
                for parent in folders
                for name in (self.root / parent).children()
                if "=" in name
            ]
        listing = (
            (folder, *file)
            for folder in folders
            for file in (self.root / folder).file_sizes().items()
        )
        return {
            folder + name: size
            for folder, name, size in listing
            if name.startswith(f"{write_id(name)}-")
        }

    def stage(self, df: DataFrame) -> StagedWrite:
        return self._staging.stage(df, self.partition_by)

    def discard(self, write: StagedWrite) -> None:
        self._staging.discard(write)

    def commit_append(
        self, write: StagedWrite, properties: Mapping[str, Any] | None = None
    ) -> StagedWrite:
        """Append a staged write, recording ``properties`` in the same commit."""
        self.finish()
        return self._commit(write, [], properties)

    def commit_partitions(self, write: StagedWrite) -> StagedWrite:
        """Overwrite the partitions present in a staged write and keep all others (dynamic partition overwrite)."""
        self.finish()
        partitions = set(map(_parent_folder, self._arrivals(write).values()))
        files = self.files()
        partitioning_changed = self.entry().partition_by != self.partition_by
        files_to_remove = [
            file
            for file in files
            if partitioning_changed or _parent_folder(file) in partitions
        ]
        return self._commit(
            write, files_to_remove, is_whole=len(files_to_remove) == len(files)
        )

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact files under ``small_file_bytes`` until each partition has at most one. Others are not rewritten."""
        self.finish()
        batch_size = _BUNDLES_PER_CORE * self.spark.sparkContext.defaultParallelism
        # Merged rows may compress better, so a compacted file can still be under the threshold.
        while file_groups := _plan_compaction_groups(self.files(), small_file_bytes):
            for start in range(0, len(file_groups), batch_size):
                self._merge(file_groups[start : start + batch_size])

    def finish(self) -> None:
        """Apply the pending file moves recorded in the journal. This is idempotent."""
        entry = self.entry()
        for file in entry.leaving:
            if is_own(file):
                (self.root / file).remove()
            elif (self.root / file).exists():
                (self.root / file).move(self.root / f"{RETIRED_FOLDER}/{file}")
        if not all(map(is_own, entry.leaving)):
            log.warning(
                "superseded files of earlier runs are kept under %s/%s",
                self.root.uri,
                RETIRED_FOLDER,
            )
        for staged_file, file in entry.arriving.items():
            if not (self.root / file).exists():
                (self._staging.root / staged_file).move(self.root / file)
        if entry.arriving or entry.leaving:
            self._record(replace(entry, arriving={}, leaving=[]))

    def _merge(self, file_groups: Sequence[Sequence[str]]) -> None:
        """Compact each group into one file. One task per group streams its rows to the new file without a shuffle."""
        schema = StructType.fromJson(self.entry().schema)

        def read_group(files: Sequence[str]) -> DataFrame:
            reader = self.spark.read.schema(schema).option("basePath", self.root.uri)
            return reader.parquet(*((self.root / file).uri for file in files)).coalesce(
                1
            )

        compacted_df = union_all(
            map_in_parallel(self.spark, read_group, file_groups)
        ).select(*map(column, schema.names))
        with _disable_union_output_partitioning(self.spark):
            write = self.stage(compacted_df)
        self._commit(write, [file for files in file_groups for file in files])

    def _commit(
        self,
        write: StagedWrite,
        files_to_remove: Collection[str],
        properties: Mapping | None = None,
        is_whole: bool = False,
    ) -> StagedWrite:
        base_entry = CommitEntry() if is_whole else self.entry()
        if base_entry.schema and (
            changes := diff_schemas(
                StructType.fromJson(base_entry.schema), write.schema
            )
        ):
            self.discard(write)
            raise SchemaDriftError(self.root.uri, changes)
        rejected = base_entry.rejected + write.rejected_folders
        properties = base_entry.properties | dict(properties or {})
        schema = write.schema.jsonValue()
        self._record(
            CommitEntry(
                schema,
                self.partition_by,
                rejected,
                properties,
                self._arrivals(write),
                list(files_to_remove),
            )
        )
        self.finish()
        self.discard(replace(write, rejected_folders=[]))
        return write

    def _arrivals(self, write: StagedWrite) -> dict[str, str]:
        """Map each staged file to its destination path in the table."""
        listing = (
            (segment.folder, (self._staging.root / segment.folder).children())
            for segment in write.segments
        )
        staged_files = [
            f"{folder}/{name}"
            for folder, names in listing
            for name in names
            if name.endswith(".parquet")
        ]
        return {
            file: f"{_parent_folder(file.split('/', 2)[2])}/{write_id(file)}-{index:05d}.parquet"
            for index, file in enumerate(staged_files)
        }

    def _record(self, entry: CommitEntry) -> None:
        self._journal.write(self._journal.latest_number() + 1, asdict(entry))


@contextmanager
def _disable_union_output_partitioning(spark: SparkSession) -> Iterator[None]:
    """Temporarily stop Spark from running a union of single-partition DataFrames as one task."""
    previous_value = spark.conf.get(_UNION_PARTITIONING_CONF)
    spark.conf.set(_UNION_PARTITIONING_CONF, "false")
    try:
        yield
    finally:
        spark.conf.set(_UNION_PARTITIONING_CONF, previous_value)


def _parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def _plan_compaction_groups(
    file_sizes: Mapping[str, int], small_file_bytes: int
) -> list[list[str]]:
    """Group the small files within each partition, with one group per compacted output file."""
    file_groups, group_bytes = [], 0
    for file in sorted(
        file for file in file_sizes if file_sizes[file] < small_file_bytes
    ):
        if (
            not file_groups
            or _parent_folder(file) != _parent_folder(file_groups[-1][0])
            or group_bytes >= _COMPACTION_TARGET_FACTOR * small_file_bytes
        ):
            file_groups.append([])
            group_bytes = 0
        file_groups[-1].append(file)
        group_bytes += file_sizes[file]
    return [group for group in file_groups if len(group) > 1]
