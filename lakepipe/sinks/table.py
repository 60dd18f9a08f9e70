"""Versioned Parquet tables with atomic commits.

Each batch is written to a new folder. A small version manifest then lists the folders
that make up the table, so a write becomes visible atomically and a failed write is never visible::

    <table>/_versions/0000000002.json
    <table>/_write=w3f9a.../part-00000.parquet
    <table>/_rejected/w3f9a...-_rejected/part-00000.parquet
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from lakepipe.errors import LakepipeError, SchemaDriftError
from lakepipe.filesystem import Location
from lakepipe.frames import (
    collect_at_most,
    create_local_frame,
    union_all,
    unique_column_name,
)
from lakepipe.functions.text import column
from lakepipe.functions.times import from_micros
from lakepipe.operators.schema import common_schema, diff_schemas
from lakepipe.sinks.documents import VersionedDocument, KeyValueStore
from lakepipe.sources.rejects import (
    REJECTED,
    REJECTED_TYPE,
    is_rejected,
    find_reject_columns,
)

SMALL_SEGMENT_ROWS = 1_000_000
MAX_PARTITIONS = 100_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_ID = re.compile("w[0-9a-f]{32}")
# IDs of the writes made by this process. Only these writes are ever deleted.
_own_writes: set[str] = set()


def write_id(folder: str) -> str | None:
    """Extract the write ID from a folder or file path relative to the table root."""
    return (match := _WRITE_ID.search(folder)) and match[0]


def is_own(folder: str) -> bool:
    return write_id(folder) in _own_writes


@dataclass(frozen=True)
class Segment:
    """A folder of Parquet files. ``rows`` and ``bounds`` are only recorded for unpartitioned segments."""

    folder: str
    rows: int | None = None
    bounds: dict[str, list] = field(default_factory=dict)
    partition: list[str | None] = field(default_factory=list)


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 represents a table with no commits.

    ``marks`` holds the high-water mark of each tracked column since the table was last overwritten.
    """

    number: int = 0
    table_id: str = ""
    schema: StructType = field(default_factory=StructType)
    segments: list[Segment] = field(default_factory=list)
    rejected: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written to storage but is not part of any version until committed."""

    folder: str
    schema: StructType
    segments: list[Segment]
    rows: int
    rejected: int
    marks: dict[str, Any]
    rejected_folders: list[str]


class Table:
    """A table stored in a folder. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self._versions = VersionedDocument(spark, f"{self.root.uri}/_versions")
        self._last_attempt = KeyValueStore(spark, f"{self.root.uri}/_last_attempt")

    def exists(self) -> bool:
        return self._versions.latest_number() > 0

    def version(self, number: int | None = None) -> TableVersion:
        """Load a version, by default the latest. A corrupt manifest raises instead of reading as an empty table."""
        number = self._versions.latest_number() if number is None else number
        if not number:
            return TableVersion()
        manifest = self._versions.read(number)
        segments = [Segment(**segment) for segment in manifest["segments"]]
        return TableVersion(
            **manifest
            | {"schema": StructType.fromJson(manifest["schema"]), "segments": segments}
        )

    def read(self, if_missing: StructType | str | None = None) -> DataFrame:
        """Read the latest version. A missing table reads as empty if ``if_missing`` provides a schema."""
        version = self.version()
        if version.number:
            return self.read_segments(version.schema, version.segments)
        if if_missing is None:
            raise LakepipeError(f"there is no table at {self.root.uri}")
        return create_local_frame(self.spark, [], if_missing)

    def read_segments(
        self, schema: StructType, segments: Sequence[Segment]
    ) -> DataFrame:
        if not segments:
            return create_local_frame(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        folders = [f"{self.root.uri}/{segment.folder}" for segment in segments]
        if not segments[0].partition:
            return reader.parquet(*folders)
        return (
            reader.option("basePath", self.root.uri)
            .parquet(*folders)
            .select(*map(column, schema.names))
        )

    def rejected(self, write: StagedWrite | None = None) -> DataFrame:
        """Return the rejected lines and files of one write, or of the latest version and the last attempt since."""
        if write:
            return self.read_rejects(write.rejected_folders)
        version = self.version()
        return self.read_rejects(version.rejected + self._attempted(version))

    def read_rejects(self, folders: Sequence[str]) -> DataFrame:
        """Read rejected records from ``folders``. Each folder name ends with the name of its reject column."""
        dfs = [create_local_frame(self.spark, [], REJECTED_TYPE)]
        for name, folder_group in itertools.groupby(
            sorted(folders, key=_reject_column_name), _reject_column_name
        ):
            rejects_df = self.read_segments(
                StructType().add(name, REJECTED_TYPE), list(map(Segment, folder_group))
            )
            dfs.append(rejects_df.select(f"{name}.*"))
        return union_all(dfs)

    def row_count(self) -> int:
        counts = [segment.rows for segment in self.version().segments]
        return self.read().count() if None in counts else sum(counts)

    def high_water(self, column_name: str) -> Any:
        """Return a column's high-water mark, or None if it has no values. Tracked columns need no table scan."""
        version = self.version()
        if column_name not in version.schema.names:
            return None
        if column_name in version.marks:
            max_value = version.marks[column_name]
        else:
            max_value = (
                self.read()
                .agg(F.max(_to_json_safe(version.schema[column_name])))
                .first()[0]
            )
        return (
            from_micros(max_value)
            if _is_timestamp(version.schema[column_name])
            else max_value
        )

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> StagedWrite:
        """Overwrite the table with ``rows``."""
        return self.commit_replace(self.stage(rows, partition_by))

    def stage(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        track: str | None = None,
    ) -> StagedWrite:
        """Write rows without committing, collecting row counts and the min/max of ``track`` in the same pass.

        Rejected rows (see :mod:`lakepipe.sources.rejects`) are written to a separate folder.
        """
        new_write_id = f"w{uuid.uuid4().hex}"
        folder = f"{unique_column_name('_write', rows.columns)}={new_write_id}"
        valid_column = unique_column_name("_kept", rows.columns)
        reject_columns = find_reject_columns(rows)
        reject_condition = is_rejected(rows)
        schema = rows.drop(*reject_columns).schema.toNullable()
        metric_exprs = [
            F.count_if(~reject_condition).alias("rows"),
            F.count_if(reject_condition).alias("rejected"),
        ]
        if track in schema.names:
            metric_exprs += [
                F.min(_to_json_safe(schema[track])).alias("low"),
                F.max(_to_json_safe(schema[track])).alias("high"),
            ]
        observation = Observation()
        is_partitioned = bool(partition_by or reject_columns)
        if is_partitioned:
            rows = rows.withColumn(valid_column, ~reject_condition)
        writer = rows.observe(observation, *metric_exprs).write.partitionBy(
            [valid_column, *partition_by] if is_partitioned else []
        )
        _own_writes.add(new_write_id)
        try:
            writer.parquet(f"{self.root.uri}/{folder}")
        except Exception:
            self._remove_own([folder])
            raise

        metrics = observation.get
        # Move rejects to a hidden folder that a direct scan of the table folder skips.
        rejected_folders = [
            f"{REJECTED}/{new_write_id}-{name}"
            for name in reject_columns
            if metrics["rejected"]
        ]
        for rejected_folder in rejected_folders:
            (self.root / f"{folder}/{valid_column}=false").move(
                self.root / rejected_folder
            )
        bounds = {track: [metrics["low"], metrics["high"]]} if "high" in metrics else {}
        data_folder = f"{folder}/{valid_column}=true" if is_partitioned else folder
        if partition_by:
            segments = self._partitions(data_folder, len(partition_by))
        else:
            segments = (
                [Segment(data_folder, metrics["rows"], bounds)]
                if metrics["rows"]
                else []
            )
        high_water_marks = {name: max_value for name, (_, max_value) in bounds.items()}
        return StagedWrite(
            folder,
            schema,
            segments,
            metrics["rows"],
            metrics["rejected"],
            high_water_marks,
            rejected_folders,
        )

    def commit_replace(
        self, write: StagedWrite, properties: Mapping[str, Any] | None = None
    ) -> StagedWrite:
        """Commit a staged write, overwriting the table's data and schema."""
        self._commit(
            self.version(),
            schema=write.schema,
            segments=write.segments,
            rejected=write.rejected_folders,
            marks=write.marks,
            properties=dict(properties or {}),
        )
        return write

    def commit_append(
        self,
        write: StagedWrite,
        properties: Mapping[str, Any] | None = None,
        instead_of: Collection[Segment] = (),
        merge_columns: bool = False,
        retract: Collection[str] = (),
    ) -> StagedWrite:
        """Append a staged write that matches the table's schema, replacing the segments in ``instead_of``.

        With ``merge_columns``, the schemas are merged and columns missing from either side read as null.
        ``retract`` lists the folders of earlier writes whose rows and rejects are all dropped from the table.
        """
        base = self.version()
        if not base.number:
            return self.commit_replace(write, properties)
        schema_changes = diff_schemas(base.schema, write.schema)
        if any(
            change.change == "retyped" or not merge_columns for change in schema_changes
        ):
            self.discard(write)
            raise SchemaDriftError(self.root.uri, schema_changes)
        retracted_ids = set(map(write_id, retract))
        superseded = {segment.folder for segment in instead_of}
        superseded |= {
            segment.folder
            for segment in base.segments
            if write_id(segment.folder) in retracted_ids
        }
        self._commit(
            base,
            schema=common_schema([*base.schema, *write.schema]),
            segments=[
                segment for segment in base.segments if segment.folder not in superseded
            ]
            + write.segments,
            rejected=[
                folder
                for folder in base.rejected
                if write_id(folder) not in retracted_ids
            ]
            + write.rejected_folders,
            marks={
                name: _max_non_null(base.marks[name], max_value)
                for name, max_value in write.marks.items()
                if name in base.marks
            },
            properties=base.properties | dict(properties or {}),
        )
        return write

    def commit_partitions(self, write: StagedWrite) -> StagedWrite:
        """Commit a dynamic partition overwrite, replacing only the partitions present in the staged write."""
        written_partitions = {tuple(segment.partition) for segment in write.segments}
        segments = self.version().segments
        superseded = [
            segment
            for segment in segments
            if tuple(segment.partition) in written_partitions
        ]
        if len(superseded) == len(segments):
            return self.commit_replace(write)
        return self.commit_append(write, instead_of=superseded)

    def merge(
        self,
        changes_df: DataFrame,
        partition_column: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        properties: Mapping[str, Any] | None = None,
        touched: DataFrame | None = None,
    ) -> StagedWrite:
        """Rewrite the affected partitions by applying ``merge_fn`` to their existing rows and ``changes_df``.

        Partition values come from the single column of ``touched``, or else ``changes_df``. No others are read or written.
        """
        touched = changes_df.select(partition_column) if touched is None else touched
        superseded = self.segments_in(touched)
        merged_df = merge_fn(
            self.read_segments(changes_df.schema, superseded), changes_df
        )
        # Rebalancing writes one file per small partition while still splitting large partitions across tasks.
        write = self.stage(
            merged_df.hint("rebalance", partition_column), [partition_column]
        )
        return self.commit_append(write, properties, superseded)

    def segments_in(self, partitions_df: DataFrame) -> list[Segment]:
        """Return the segments whose partition value appears in the single column of ``partitions_df``."""
        if not (segments := self.version().segments):
            return []
        values_df = partitions_df.select(partitions_df[0].cast("string")).distinct()
        partition_values = {
            row[0] for row in collect_at_most(values_df, MAX_PARTITIONS, "partitions")
        }
        return [
            segment for segment in segments if segment.partition[0] in partition_values
        ]

    def compact(self, small_rows: int = SMALL_SEGMENT_ROWS, at_least: int = 2) -> None:
        """Compact the small segments left by frequent appends once a table or partition has ``at_least`` of them.

        Rows, high-water marks and properties are unchanged.
        """
        version = self.version()
        candidates = [
            segment
            for segment in version.segments
            if segment.partition or segment.rows < small_rows
        ]
        segment_counts = Counter(tuple(segment.partition) for segment in candidates)
        if candidates := [
            segment
            for segment in candidates
            if segment_counts[tuple(segment.partition)] >= at_least
        ]:
            partition_columns = [
                unquote(part.partition("=")[0])
                for part in candidates[0].folder.split("/")[2:]
            ]
            df = self.read_segments(version.schema, candidates).hint(
                "rebalance", *partition_columns
            )
            self.commit_append(
                self.stage(df, partition_columns, next(iter(version.marks), None)),
                instead_of=candidates,
            )

    def discard(self, write: StagedWrite) -> None:
        """Remove a staged write that will not be committed."""
        self._remove_own([write.folder, *write.rejected_folders])

    def keep_only_rejects(self, write: StagedWrite) -> None:
        """Discard a staged write's data, but expose its rejects through :meth:`rejected` until the next commit."""
        self._remove_own([write.folder])
        version = self.version()
        if write.rejected or self._attempted(version):
            self._last_attempt.replace({str(version.number): write.rejected_folders})

    def unreferenced(self, versions: int = 1) -> list[str]:
        """List the write, partition and reject folders that the latest ``versions`` do not reference."""
        latest = self.version()
        retained = [
            latest,
            *map(
                self.version, range(max(latest.number - versions + 1, 1), latest.number)
            ),
        ]
        rejected_folders = {
            *self._attempted(latest),
            *(folder for version in retained for folder in version.rejected),
        }
        referenced = rejected_folders | {
            segment.folder for version in retained for segment in version.segments
        }
        ancestors = {
            folder[: slash.start()]
            for folder in referenced
            for slash in re.finditer("/", folder)
        }
        unreferenced = {
            f"{REJECTED}/{name}" for name in (self.root / REJECTED).children()
        } - referenced
        pending_folders = [
            name
            for name in self.root.children()
            if name.startswith("_write") and write_id(name)
        ]
        for folder in pending_folders:
            if folder in ancestors:
                pending_folders += [
                    f"{folder}/{name}"
                    for name in (self.root / folder).children()
                    if "=" in name
                ]
            elif folder not in referenced:
                unreferenced.add(folder)
        return sorted(unreferenced)

    def purge(self, versions: int = 1) -> list[str]:
        """Delete the :meth:`unreferenced` folders written by this process and return the remaining ones."""
        unreferenced = self.unreferenced(versions)
        self._remove_own(unreferenced)
        return [folder for folder in unreferenced if not is_own(folder)]

    def _attempted(self, version: TableVersion) -> list[str]:
        return self._last_attempt.get(str(version.number)) or []

    def _remove_own(self, folders: Collection[str]) -> None:
        for folder in filter(is_own, folders):
            (self.root / folder).remove()

    def _partitions(self, folder: str, depth: int) -> list[Segment]:
        segments = [Segment(folder)]
        for _ in range(depth):
            segments = [
                Segment(
                    f"{parent.folder}/{name}",
                    partition=[*parent.partition, _parse_partition_value(name)],
                )
                for parent in segments
                for name in (self.root / parent.folder).children()
            ]
        return segments

    def _commit(self, base: TableVersion, **changes: Any) -> None:
        manifest = (
            vars(base)
            | changes
            | {"number": base.number + 1, "table_id": base.table_id or uuid.uuid4().hex}
        )
        manifest["schema"] = manifest["schema"].jsonValue()
        manifest["segments"] = [asdict(segment) for segment in manifest["segments"]]
        self._versions.write(manifest["number"], manifest)


def _reject_column_name(folder: str) -> str:
    return folder.rpartition("-")[2] if folder.startswith(f"{REJECTED}/") else REJECTED


def _is_timestamp(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)


def _to_json_safe(field: StructField) -> Column:
    """Return the column in a JSON-serializable form that preserves its sort order."""
    return (
        F.unix_micros(column(field.name))
        if _is_timestamp(field)
        else column(field.name)
    )


def _max_non_null(*values: Any) -> Any:
    return max((value for value in values if value is not None), default=None)


def _parse_partition_value(folder_name: str) -> str | None:
    value = folder_name.partition("=")[2]
    return None if value == _NULL_PARTITION else unquote(value)
