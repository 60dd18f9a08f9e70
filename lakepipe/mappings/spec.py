"""Immutable dataclasses that define a mapping, validated on construction."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError, require_choice
from lakepipe.filesystem import folder_name, resolve_path
from lakepipe.functions import paths
from lakepipe.functions.text import WHITESPACE
from lakepipe.functions.values import COLUMN_TYPES, column_type
from lakepipe.sources.pages import SITES, USERS, PagedList

SELECTIONS = ("all", "latest")


@dataclass(frozen=True)
class FilePattern:
    """A filter on folder and file name; see :func:`paths.in_folder` and :func:`paths.matches_file_name`."""

    folder: str | None = None
    name: str = "*"
    recursive: bool = True

    def matches(self, path: Column | str) -> Column:
        return paths.matches_file_name(path, self.name) & paths.in_folder(
            path, self.folder or "*", self.recursive
        )


@dataclass(frozen=True)
class Field:
    """An output column and its source: a key path in the record, the file's event type, or null."""

    name: str
    type: str = "string"
    keys: tuple[str, ...] = ()
    is_file_type: bool = False

    def __post_init__(self) -> None:
        require_choice(f"the type of field {self.name}", self.type, COLUMN_TYPES)

    @classmethod
    def parse(
        cls,
        name: str,
        type_name: str | None,
        source: str | None,
        type_field: str = "eventType",
    ) -> Field:
        """Parse a user-supplied field definition. The source is a dotted path, ``$eventType``, or blank for null."""
        data_type = column_type(type_name)
        if source in ("$eventType", f"${type_field}"):
            return cls(name, data_type, is_file_type=True)
        return cls(
            name,
            data_type,
            tuple(source.split(".")) if source and source.strip(WHITESPACE) else (),
        )

    @property
    def source(self) -> str:
        return "$eventType" if self.is_file_type else ".".join(self.keys)


@dataclass(frozen=True)
class Input:
    """A set of source files and the mapping from their records to output columns.

    Without a folder pattern, selects the files of ``event_type``, or of every type if that is None. With
    a folder pattern, ``event_type`` is only the fallback for files whose path has no event type.
    """

    event_type: str | None = None
    fields: tuple[Field, ...] = ()
    files: FilePattern = FilePattern()

    @property
    def is_by_type(self) -> bool:
        return self.event_type is not None and self.files.folder is None

    @property
    def clue(self) -> str:
        """A substring that every file path matching this input must contain."""
        return (
            paths.type_clue(self.event_type)
            if self.is_by_type
            else paths.required_folder_substring(self.files.folder or "")
        )

    def matches(self, path: Column | str) -> Column:
        return (
            paths.has_type(path, [self.event_type]) if self.is_by_type else F.lit(True)
        ) & self.files.matches(path)


@dataclass(frozen=True)
class EventMapping:
    """A table built from the union of its inputs' records.

    ``column_order``: the output column order; defaults to the order of the inputs' fields.
    ``discover``: infer the schema instead of declaring it, from 'all' records or the 'first' of each type.
    ``time_fields``: the inferred columns to parse as timestamps; defaults to those containing only timestamps.
    ``select``: read 'all' files, or only the 'latest' delivered hour of each type.
    ``type_field``: the path segment holding a file's event type; also its column name if the schema is inferred.
    ``snapshot_time_field``: a string column populated with the hour of each row's source folder.
    ``incremental``: append only unprocessed files on each run instead of doing a full refresh.
    ``folder``: the output folder, relative to the run's transform folder unless absolute.
    """

    name: str
    inputs: tuple[Input, ...]
    column_order: tuple[str, ...] = ()
    discover: str | None = None
    time_fields: tuple[str, ...] | None = None
    select: str = "all"
    type_field: str = "eventType"
    snapshot_time_field: str | None = None
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    incremental: bool = False
    folder: str = "events"

    def __post_init__(self) -> None:
        require_choice(
            f"discover of mapping {self.name}", self.discover, (None, "all", "first")
        )
        require_choice(f"select of mapping {self.name}", self.select, SELECTIONS)
        require_choice(
            f"format of mapping {self.name}", self.format, ("parquet", "csv")
        )
        if not self.inputs:
            raise SettingsError(f"mapping {self.name} has no input")
        types_are_fixed = not self.discover or (
            self.discover == "all" and self.time_fields is not None
        )
        if self.incremental and not (types_are_fixed and self.select == "all"):
            raise SettingsError(
                f"incremental mapping {self.name} must read all records, and name its time fields"
            )
        if not self.discover and not self.columns:
            raise SettingsError(
                f"mapping {self.name} neither declares nor discovers columns"
            )
        if not self.discover and (
            missing_columns := set(self.partition_by)
            - {*self.columns, self.snapshot_time_field}
        ):
            raise SettingsError(
                f"mapping {self.name} is partitioned by columns that it lacks: {sorted(missing_columns)}"
            )

    @classmethod
    def catch_all(
        cls, name: str, event_types: Iterable[str], file_name: str = "*"
    ) -> EventMapping:
        """Build a mapping with an inferred schema and one input per event type."""
        files = FilePattern(name=file_name)
        inputs = tuple(Input(event_type, files=files) for event_type in event_types)
        return cls(name, inputs or (Input(files=files),), discover="all")

    def path_under(self, root: str) -> str:
        return f"{resolve_path(root, self.folder)}/{folder_name(self.name)}"

    @functools.cached_property
    def fields_by_column(self) -> dict[str, dict[Field, list[int]]]:
        """The distinct field definitions for each column, with the indices of the inputs that use each one."""
        definitions: dict[str, dict[Field, list[int]]] = {
            name: {} for name in self.column_order
        }
        for input_index, source in enumerate(self.inputs):
            for field in source.fields:
                definitions.setdefault(field.name, {}).setdefault(field, []).append(
                    input_index
                )
        return definitions

    @property
    def columns(self) -> dict[str, str]:
        """The name and type of each column. Conflicting input types are widened to a common type."""
        types_by_column = {
            name: {field.type for field in fields}
            for name, fields in self.fields_by_column.items()
        }
        return {
            name: (
                min(types)
                if len(types) == 1
                else "double" if types == {"bigint", "double"} else "string"
            )
            for name, types in types_by_column.items()
        }

    @property
    def event_types(self) -> set[str] | None:
        """The event types to extract for this mapping, or None if it accepts any type."""
        types = {source.event_type for source in self.inputs}
        return None if None in types else types

    def warnings(self) -> list[str]:
        """Return a warning for each non-string column mapped from different source fields, as some values may not parse."""
        messages = []
        for name, definitions in self.fields_by_column.items():
            fields = [field for field in definitions if field.keys]
            sources = sorted({field.source for field in fields})
            if len(sources) > 1 and any(field.type != "string" for field in fields):
                messages.append(
                    f"{self.name}.{name} is not text, yet is fed by different fields: {', '.join(sources)}"
                )
        return messages


@dataclass(frozen=True)
class SnapshotMapping:
    """One table per entity type under ``folder``, built from 'all' matching files or each site's 'latest'.

    If ``split_by`` is set, there is one table per value of that path segment instead.
    """

    name: str = "snapshots"
    select: str = "latest"
    files: tuple[FilePattern, ...] = (FilePattern(),)
    folder: str = "snapshots"
    split_by: str | None = None

    def __post_init__(self) -> None:
        require_choice(f"select of mapping {self.name}", self.select, SELECTIONS)
        if not self.files:
            raise SettingsError(f"mapping {self.name} has no input")

    def matches(self, path: Column | str) -> Column:
        return functools.reduce(
            operator.or_, (pattern.matches(path) for pattern in self.files)
        )


@dataclass(frozen=True)
class ListMapping:
    """One table per paginated list under ``folder``, built from that list's latest extract."""

    name: str = "lists"
    lists: tuple[PagedList, ...] = (SITES, USERS)
    folder: str = "reference"


AnyMapping = EventMapping | SnapshotMapping | ListMapping
