"""Table specifications for a load: data sources and write modes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from lakepipe.errors import SettingsError, require_choice
from lakepipe.functions.times import TimestampLike, utc_or_none
from lakepipe.mappings import EventMapping
from lakepipe.operators.schema import union_permissive
from lakepipe.operators.selection import current_snapshot
from lakepipe.plans.events import get_mapping_table
from lakepipe.plans.lists import flatten_list
from lakepipe.plans.manifest import Manifest
from lakepipe.sinks.table import Table
from lakepipe.sources.blobs import filter_drop_folder_files, read_drop_folder
from lakepipe.sources.folders import FileTree, with_content
from lakepipe.sources.pages import PagedList

log = logging.getLogger(__name__)

WRITE_MODES = (
    "replace",
    "strict_replace",
    "append",
    "strict_append",
    "snapshot",
    "strict_snapshot",
)
DEFAULT_SCHEMA = "Extract"


class SourceParts(NamedTuple):
    """The immutable segments of a source: their ``names`` and a function to ``read`` a subset of them."""

    names: list[str]
    read: Callable[[Collection[str]], DataFrame]


class SourceBatch(NamedTuple):
    """Rows to load, with the snapshot time if applicable. Also implements :class:`TableSource`."""

    rows: DataFrame
    time: datetime | None = None
    parts: SourceParts | None = None

    def open(self, spark: SparkSession, table_name: str) -> SourceBatch:
        return self


class TableSource(Protocol):
    def open(self, spark: SparkSession, table_name: str) -> SourceBatch | None:
        """Return the current batch to load, or log a warning and return None if the source is missing."""


@dataclass(frozen=True)
class TableSpec:
    """Load configuration for one table.

    ``mode``: 'replace' overwrites the table on every run; 'append' adds rows above the high-water mark of
    ``increment_field`` and rebuilds the table when the schema changes; 'snapshot' overwrites it when the
    source has a later snapshot time. Each has a 'strict_' variant that rejects schema changes.
    ``keep_when_empty``: leave the table unchanged if the source is empty, as append mode always does.
    ``keep_late_rows``: append all rows added to the mappings' tables since the last load, including late-arriving ones.
    ``retention_days``: after an append, delete rows older than this many days.
    """

    name: str
    mode: str = "replace"
    source: TableSource | None = None
    schema: str = DEFAULT_SCHEMA
    increment_field: str | None = None
    keep_when_empty: bool = False
    retention_days: float | None = None
    keep_late_rows: bool = False

    def __post_init__(self) -> None:
        require_choice(f"the write mode of {self.name}", self.mode, WRITE_MODES)
        if not self.name or not self.schema or "." in self.schema:
            raise SettingsError(
                f"{self.full_name!r} needs a name, and a schema without dots"
            )
        if self.strategy == "append" and not self.increment_field:
            raise SettingsError(
                f"{self.name} is appended to and so needs an increment_field"
            )
        if self.strategy != "append" and self.retention_days is not None:
            raise SettingsError(
                f"{self.name} is not appended to and so cannot have retention_days"
            )
        if self.keep_late_rows and not (
            self.strategy == "append" and _is_append_only(self.source)
        ):
            raise SettingsError(
                f"{self.name} can only keep late rows if it is appended to from incremental mappings"
            )

    @property
    def full_name(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def strategy(self) -> str:
        return self.mode.removeprefix("strict_")

    @property
    def is_strict(self) -> bool:
        return self.mode.startswith("strict_")


@dataclass(frozen=True)
class FromMappings:
    """Source that unions the mappings' output tables under ``folder`` by column name."""

    folder: str
    mappings: tuple[EventMapping, ...]

    def open(self, spark: SparkSession, table_name: str) -> SourceBatch | None:
        tables = [
            get_mapping_table(spark, mapping, mapping.path_under(self.folder))
            for mapping in self.mappings
        ]
        for table in tables:
            if not table.exists():
                log.warning(
                    "%s is skipped: nothing was transformed to %s",
                    table_name,
                    table.root.uri,
                )
                return None
        if not _is_append_only(self):
            return SourceBatch(union_permissive([table.read() for table in tables]))
        versions = [table.version() for table in tables]

        def read_parts(segment_names: Collection[str]) -> DataFrame:
            selected_segments = (
                [
                    segment
                    for segment in version.segments
                    if segment.folder in segment_names
                ]
                for version in versions
            )
            return union_permissive(
                list(
                    map(
                        Table.read_segments,
                        tables,
                        (v.schema for v in versions),
                        selected_segments,
                    )
                )
            )

        segment_names = [
            segment.folder for version in versions for segment in version.segments
        ]
        return SourceBatch(
            read_parts(set(segment_names)), parts=SourceParts(segment_names, read_parts)
        )


def _is_append_only(source: TableSource | None) -> bool:
    return isinstance(source, FromMappings) and all(
        mapping.incremental for mapping in source.mappings
    )


@dataclass(frozen=True)
class FromManifest:
    """Source that reads the table of the same name from a folder of transformed snapshots or lists."""

    folder: str

    def open(self, spark: SparkSession, table_name: str) -> SourceBatch | None:
        manifest = Manifest(spark, self.folder)
        entry = manifest.entries().get(table_name)
        table = manifest.table(table_name)
        if entry is None:
            log.warning(
                "%s is skipped: the manifest of %s has no entry for it",
                table_name,
                self.folder,
            )
            return None
        version = table.version(entry.version) if table.exists() else None
        if version is None or not all(
            (table.root / segment.folder).exists() for segment in version.segments
        ):
            log.warning(
                "%s is skipped: its data in %s is gone", table_name, self.folder
            )
            return None
        return SourceBatch(
            table.read_segments(version.schema, version.segments), entry.time
        )


@dataclass(frozen=True)
class FromDropFolder:
    """Source that reads a folder's Parquet and CSV files non-recursively. ``columns`` (DDL) defaults to all columns."""

    folder: str
    columns: str | None = None

    def open(self, spark: SparkSession, table_name: str) -> SourceBatch | None:
        files = filter_drop_folder_files(
            FileTree(spark, self.folder).files(enter=lambda folder: False)
        )
        if files.isEmpty():
            log.warning(
                "%s is skipped: there is no file in %s", table_name, self.folder
            )
            return None
        return SourceBatch(
            read_drop_folder(with_content(files, self.folder), schema=self.columns)
        )


@dataclass(frozen=True)
class FromSnapshotRows:
    """Source that reads each site's latest snapshot from landed rows, without an intermediate table."""

    rows: DataFrame
    before: TimestampLike | None = None

    def open(self, spark: SparkSession, table_name: str) -> SourceBatch:
        snapshot = current_snapshot(self.rows, self.before)
        return SourceBatch(snapshot.rows, snapshot.time)


@dataclass(frozen=True)
class FromPages:
    """Source that reads the latest pull of a paginated list from landed pages, without an intermediate table."""

    pages: DataFrame
    entity: PagedList

    def open(self, spark: SparkSession, table_name: str) -> SourceBatch | None:
        flattened = flatten_list(self.pages, self.entity)
        if flattened is None:
            log.warning(
                "%s is skipped: there is no pull of %s", table_name, self.entity.name
            )
            return None
        return SourceBatch(flattened.rows, utc_or_none(flattened.snapshot_time))


def upstream_mappings(specs: Iterable[TableSpec]) -> list[EventMapping]:
    """Return the distinct mappings that the tables depend on."""
    sources = (spec.source for spec in specs if isinstance(spec.source, FromMappings))
    return list(
        dict.fromkeys(mapping for source in sources for mapping in source.mappings)
    )


def required_types(specs: Iterable[TableSpec]) -> tuple[str, ...] | None:
    """Return the event types to extract for the tables, or None if any table accepts all types."""
    types_per_mapping = [mapping.event_types for mapping in upstream_mappings(specs)]
    return (
        None
        if None in types_per_mapping
        else tuple(sorted(set().union(*types_per_mapping)))
    )
