"""Parse run configuration from YAML or JSON files. See ``examples/run.yml`` for all supported keys."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any

import yaml
from pyspark.sql import SparkSession

from lakepipe.errors import SettingsError, require_choice
from lakepipe.filesystem import Location, folder_name, resolve_path
from lakepipe.functions.paths import DATE_FIRST, TYPE_FIRST
from lakepipe.functions.times import TimestampLike
from lakepipe.mappings import AnyMapping, EventMapping
from lakepipe.mappings.builtin import BUILTIN_MAPPINGS
from lakepipe.mappings.stored import mapping_from_document
from lakepipe.operators.windows import TimeWindow
from lakepipe.plans.extract import ExtractJob
from lakepipe.plans.settings import ExportSettings, LoadSettings, RunSettings, Storage
from lakepipe.plans.tables import (
    FromDropFolder,
    FromManifest,
    FromMappings,
    TableSource,
    TableSpec,
    required_types,
)
from lakepipe.sources.folders import RawFolder
from lakepipe.sources.landing import Landing, Source
from lakepipe.sources.pages import LISTS, PagedList

log = logging.getLogger(__name__)

Entry = Mapping[str, Any]

SECTIONS = (
    "version",
    "source",
    "storage",
    "strict",
    "extraction",
    "transform",
    "load",
    "destinations",
)
SOURCE_KINDS = {"folder": RawFolder, "tables": Landing}
LAYOUTS = {
    "date-first": DATE_FIRST,
    "type-first": TYPE_FIRST,
    "schema-first": TYPE_FIRST,
}
TABLE_SOURCES = ("transformer_mappings", "source_file_path", "snapshot_source_dir")

# Map config keys to the settings they populate.
_EXTRACT_KEYS = {"scope": "scope", "overwrite": "overwrite"}
_LOG_KEYS = _EXTRACT_KEYS | {"lookback_days": "days"}
_SNAPSHOT_KEYS = _EXTRACT_KEYS | {
    "lookback_intervals": "intervals",
    "selection": "selection",
    "cadence": "cadence",
    "gap_action": "gap_action",
}
_TABLE_KEYS = {
    "schema": "schema",
    "write_mode": "mode",
    "increment_field": "increment_field",
    "retention_days": "retention_days",
    "keep_late_rows": "keep_late_rows",
}
_EXPORT_KEYS = {"mode": "mode", "database": "database"}


class RunDocument:
    """A run's config file. Relative paths in it, and in the files it references, resolve against its directory."""

    def __init__(
        self, spark: SparkSession, path: str, now: TimestampLike | None = None
    ) -> None:
        file = Location(spark, path)
        self.spark, self.folder = spark, file.parent.uri
        self.now = now or datetime.now(UTC)
        self.content = self._read(file.uri)
        self.storage = Storage(
            resolve_path(
                self.folder,
                _get_required(self.content.get("storage") or {}, "path", "storage"),
            )
        )
        for section in sorted(self.content.keys() - SECTIONS):
            log.warning("the section %r of %s is not used", section, file.uri)

    def source(self) -> Source | None:
        """Return the source to extract from, or None if the config only covers transforms and loads."""
        if not (entry := self.content.get("source")):
            return None
        kind = entry.get("kind", "folder")
        require_choice("the kind of source", kind, SOURCE_KINDS)
        return SOURCE_KINDS[kind](
            self.spark, self._path(_get_required(entry, "path", "source"))
        )

    def settings(self) -> RunSettings:
        """Return the validated settings. Omitted phases default to those of :meth:`RunSettings.bundle`."""
        defaults = RunSettings.bundle(self.storage, self.now)
        loads = (
            tuple(
                self._load(name, entry) for name, entry in self._section("load").items()
            )
            or defaults.loads
        )
        mapping_specs = (
            _get_required(job, "mapping", f"transform {name}")
            for name, job in self._section("transform").items()
        )
        phases = {
            "loads": loads,
            "transforms": tuple(map(self._mapping, mapping_specs))
            or defaults.transforms,
        }
        if jobs := self._section("extraction"):
            reference_jobs = {
                name: entry
                for name, entry in jobs.items()
                if entry.get("data") == "reference"
            }
            phases["pulls"] = tuple(
                dict.fromkeys(
                    entity
                    for entry in reference_jobs.values()
                    for entity in _parse_lists(entry)
                )
            )
            phases["extracts"] = tuple(
                self._extract(name, jobs[name], loads)
                for name in jobs
                if name not in reference_jobs
            )
        return replace(defaults, strict=bool(self.content.get("strict")), **phases)

    def _extract(
        self, name: str, entry: Entry, loads: Collection[LoadSettings]
    ) -> ExtractJob:
        require_choice(
            f"data of extraction {name}",
            entry.get("data"),
            ("event_logs", "snapshots", "reference"),
        )
        if entry["data"] == "event_logs":
            create_job = ExtractJob.recent_logs
            key_map = _LOG_KEYS
            types_key = "event_types"
        else:
            create_job = ExtractJob.recent_snapshots
            key_map = _SNAPSHOT_KEYS
            types_key = "entity_types"
        other_keys = [
            "data",
            "sites",
            "start_time",
            "end_time",
            "folder_layout",
            types_key,
        ]
        layout = entry.get("folder_layout") or "date-first"
        require_choice(f"folder_layout of extraction {name}", layout, LAYOUTS)
        settings = _parse_settings(entry, key_map, other_keys, f"extraction {name}") | {
            "layout": LAYOUTS[layout]
        }
        needed_types = required_types(spec for load in loads for spec in load.tables)
        types = (
            needed_types
            if entry.get(types_key) == "needed"
            else _parse_names(entry.get(types_key))
        )
        job = create_job(
            name,
            entry.get("end_time") or self.now,
            sites=_parse_names(entry.get("sites")),
            types=types,
            **settings,
        )
        start = entry.get("start_time") or job.window.start
        return replace(job, window=TimeWindow.between(start, job.window.end))

    def _mapping(self, mapping_spec: str | Entry) -> AnyMapping:
        """Resolve a mapping from a built-in name, a file path or an inline definition."""
        if isinstance(mapping_spec, Mapping):
            return mapping_from_document(mapping_spec)
        mapping = BUILTIN_MAPPINGS.get(mapping_spec) or mapping_from_document(
            self._read(self._path(mapping_spec))
        )
        return replace(mapping, folder=self._expanded(mapping.folder))

    def _load(self, name: str, entry: Entry) -> LoadSettings:
        load_config = (
            self._read(self._path(entry["mapping"])) if entry.get("mapping") else entry
        )
        tables = tuple(
            map(self._table, _get_required(load_config, "tables", f"load {name}"))
        )
        export_name = entry.get("name") or name
        exports = (
            self._export(destination, export_name)
            for destination in _parse_names(entry.get("destination")) or ()
        )
        return LoadSettings(name, tables, tuple(exports))

    def _export(self, destination: str, export_name: str) -> ExportSettings:
        require_choice(
            f"the destination of {export_name}",
            destination,
            self._section("destinations"),
        )
        entry = self._section("destinations")[destination]
        label = f"destination {destination}"
        path = f"{self._path(_get_required(entry, 'path', label))}/{folder_name(export_name)}"
        return ExportSettings(
            destination, path, **_parse_settings(entry, _EXPORT_KEYS, ["path"], label)
        )

    def _table(self, entry: Entry) -> TableSpec:
        name = _get_required(entry, "table", "a table")
        settings = _parse_settings(
            entry, _TABLE_KEYS, ["table", "columns", *TABLE_SOURCES], f"table {name}"
        )
        if sum(bool(entry.get(key)) for key in TABLE_SOURCES) != 1:
            raise SettingsError(
                f"table {name} needs exactly one of {', '.join(TABLE_SOURCES)}"
            )
        source = self._table_source(entry)
        return TableSpec(
            name,
            source=source,
            keep_when_empty=isinstance(source, FromDropFolder),
            **settings,
        )

    def _table_source(self, entry: Entry) -> TableSource:
        if entry.get("snapshot_source_dir"):
            return FromManifest(self._path(entry["snapshot_source_dir"]))
        if entry.get("source_file_path"):
            return FromDropFolder(
                self._path(entry["source_file_path"]), entry.get("columns")
            )
        mapping_specs = entry["transformer_mappings"]
        mappings = tuple(
            map(
                self._mapping,
                mapping_specs if isinstance(mapping_specs, list) else [mapping_specs],
            )
        )
        if not all(isinstance(mapping, EventMapping) for mapping in mappings):
            raise SettingsError(
                f"table {entry['table']} takes snapshots and lists by snapshot_source_dir"
            )
        return FromMappings(self.storage.transform, mappings)

    def _section(self, name: str) -> dict[str, Entry]:
        section = self.content.get(name) or {}
        if not isinstance(section, dict) or not all(
            isinstance(entry, dict) for entry in section.values()
        ):
            raise SettingsError(
                f"{name} must give each of its entries a name and settings"
            )
        return section

    def _expanded(self, path: str) -> str:
        return path.replace("{storage_path}", self.storage.root)

    def _path(self, path: str) -> str:
        return resolve_path(self.folder, self._expanded(path))

    def _read(self, path: str) -> dict[str, Any]:
        file = Location(self.spark, path)
        if not file.exists():
            raise SettingsError(f"there is no document at {file.uri}")
        try:
            content = yaml.safe_load(file.read_bytes())
        except yaml.YAMLError as error:
            raise SettingsError(f"cannot read {file.uri}: {error}") from error
        if not isinstance(content, dict):
            raise SettingsError(f"{file.uri} holds no settings")
        return content


def _get_required(entry: Entry, key: str, label: str) -> Any:
    if not entry.get(key):
        raise SettingsError(f"{label} needs the key {key!r}")
    return entry[key]


def _parse_settings(
    entry: Entry, key_map: Mapping[str, str], other_keys: Collection[str], label: str
) -> dict[str, Any]:
    """Parse an entry's settings. Unknown keys raise an error so that typos do not silently fall back to defaults."""
    for key in entry:
        require_choice(f"a key of {label}", key, [*other_keys, *key_map])
    return {
        setting: entry[key]
        for key, setting in key_map.items()
        if entry.get(key) is not None
    }


def _parse_names(value: str | Collection[str] | None) -> tuple[str, ...] | None:
    """Parse one or more names into a tuple. Returns None for 'all' (the default) and an empty tuple for 'none'."""
    if not value or value == "all":
        return None
    if isinstance(value, str):
        return () if value == "none" else (value,)
    return tuple(map(str, value))


def _parse_lists(entry: Entry) -> list[PagedList]:
    names = _parse_names(entry.get("entities")) or LISTS
    for name in names:
        require_choice("the name of a list", name, LISTS)
    return [LISTS[name] for name in names]
