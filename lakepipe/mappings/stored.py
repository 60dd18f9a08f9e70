"""Load and serialize mappings stored in a table or in YAML or JSON documents, so new mappings need no code."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Row

from lakepipe.errors import SettingsError, require_choice
from lakepipe.frames import collect_at_most
from lakepipe.mappings.spec import (
    AnyMapping,
    EventMapping,
    Field,
    FilePattern,
    Input,
    ListMapping,
    SnapshotMapping,
)
from lakepipe.sources.pages import LISTS, PagedList

log = logging.getLogger(__name__)

MAX_MAPPING_ROWS = 100_000
_SELECT_MODES = {"all": "all", "latest_per_partition": "latest"}
_SERIALIZED_TYPE_NAMES = {"bigint": "int64"}


def mappings_from_table(mapping_rows: DataFrame) -> list[EventMapping]:
    """Build mappings from a table with one row per ``mapping_name``, ``event_type`` and ``field_name``."""
    rows_by_name: dict[str, list[Row]] = {}
    rows = collect_at_most(mapping_rows, MAX_MAPPING_ROWS, "mapping rows")
    for row in sorted(
        rows,
        key=lambda row: (
            row.mapping_name,
            row.field_no,
            row.field_name,
            row.event_type,
        ),
    ):
        rows_by_name.setdefault(row.mapping_name, []).append(row)
    return [
        _mapping_from_rows(name, group_rows)
        for name, group_rows in rows_by_name.items()
    ]


def _mapping_from_rows(name: str, rows: list[Row]) -> EventMapping:
    fields: dict[str, dict[str, Field]] = {}
    for row in rows:
        fields.setdefault(row.event_type, {})[row.field_name] = Field.parse(
            row.field_name, row.field_type, row.source_spec
        )
    inputs = tuple(
        Input(event_type, tuple(event_fields.values()))
        for event_type, event_fields in sorted(fields.items())
    )
    return EventMapping(
        name, inputs, column_order=tuple(dict.fromkeys(row.field_name for row in rows))
    )


def mapping_from_document(document: Mapping[str, Any]) -> AnyMapping:
    """Build a mapping from a parsed document. See ``examples/mappings`` for the supported keys."""
    if not document.get("output_filename"):
        raise SettingsError("a mapping needs an output_filename")
    # Output settings may be nested under "output" or set at the top level.
    config = {**document, **(document.get("output") or {})}
    output_kwargs = {"name": config["output_filename"]} | (
        {"folder": config["target_path"]} if config.get("target_path") else {}
    )
    if config.get("reference_mode"):
        return ListMapping(
            lists=tuple(
                map(_list_from_document, config.get("reference_entities") or ())
            ),
            **output_kwargs,
        )

    requested_mode = config.get("select") or "all"
    if requested_mode not in _SELECT_MODES:
        log.warning(
            "select mode %r of %s reads all files",
            requested_mode,
            output_kwargs["name"],
        )
    select_mode = _SELECT_MODES.get(requested_mode, "all")
    inputs = config.get("inputs") or ()
    if config.get("passthrough"):
        patterns = tuple(_file_pattern(entry, "*.parquet") for entry in inputs)
        split_by = config.get("split_by") or config.get("partition_field") or None
        return SnapshotMapping(
            select=select_mode, files=patterns, split_by=split_by, **output_kwargs
        )

    infer_schema = config.get("schema", "auto") == "auto"
    field_types = (
        {}
        if infer_schema
        else {entry["field"]: entry.get("type") for entry in config["schema"]}
    )
    type_field = config.get("partition_field") or "eventType"
    return EventMapping(
        inputs=tuple(
            _input_from_document(entry, field_types, type_field) for entry in inputs
        ),
        discover=(config.get("discover") or "all") if infer_schema else None,
        time_fields=(
            None if config.get("time_fields") is None else tuple(config["time_fields"])
        ),
        select=select_mode,
        type_field=type_field,
        snapshot_time_field=config.get("snapshot_time_field"),
        partition_by=tuple(config.get("partition_by") or ()),
        format=(config.get("format") or "parquet").lower(),
        incremental=bool(config.get("incremental")),
        **output_kwargs,
    )


def _list_from_document(entry: Mapping[str, Any]) -> PagedList:
    require_choice("the name of a list", entry.get("name"), LISTS)
    defaults = LISTS[entry["name"]]
    items_key = entry.get("items_key") or defaults.items_key
    table = entry.get("table_name") or defaults.table
    return replace(defaults, items_key=items_key, table=table)


def _input_from_document(
    entry: Mapping[str, Any], field_types: Mapping[str, str | None], type_field: str
) -> Input:
    sources = entry.get("mappings") or {}
    fields = tuple(
        Field.parse(name, dtype, sources.get(name), type_field)
        for name, dtype in field_types.items()
    )
    event_type = entry.get(type_field) or entry.get("eventType") or None
    pattern = _file_pattern(entry, "*.json")
    is_type_only_pattern = (
        event_type
        and pattern.recursive
        and pattern.folder == f"**/eventType={event_type}"
    )
    is_by_type = is_type_only_pattern and "*" not in event_type
    return Input(
        event_type, fields, replace(pattern, folder=None) if is_by_type else pattern
    )


def _file_pattern(entry: Mapping[str, Any], default_name: str) -> FilePattern:
    source = entry.get("source") or {}
    name = source.get("file_pattern") or default_name
    return FilePattern(
        source.get("folder_pattern") or "*", name, source.get("recursive", True)
    )


def mapping_to_document(mapping: EventMapping) -> dict[str, Any]:
    """Serialize a mapping to a document. Reloading it with :func:`mapping_from_document` yields the same table."""
    schema = [
        {"field": name, "type": _SERIALIZED_TYPE_NAMES.get(dtype, dtype)}
        for name, dtype in mapping.columns.items()
    ]
    return {
        "output_filename": mapping.name,
        "partition_field": mapping.type_field,
        "select": next(
            serialized
            for serialized, mode in _SELECT_MODES.items()
            if mode == mapping.select
        ),
        "incremental": mapping.incremental,
        "discover": mapping.discover,
        "time_fields": mapping.time_fields,
        "snapshot_time_field": mapping.snapshot_time_field,
        "output": {
            "format": mapping.format,
            "target_path": mapping.folder,
            "partition_by": list(mapping.partition_by),
            "schema": "auto" if mapping.discover else schema,
        },
        "inputs": [
            {
                mapping.type_field: source.event_type,
                "source": {
                    "folder_pattern": _folder_pattern(source, mapping.type_field),
                    "file_pattern": source.files.name,
                    "recursive": source.files.recursive,
                },
                "mappings": {field.name: field.source for field in source.fields},
            }
            for source in mapping.inputs
        ],
    }


def _folder_pattern(source: Input, type_field: str) -> str:
    return (
        f"**/{type_field}={source.event_type}"
        if source.is_by_type
        else source.files.folder or "*"
    )
