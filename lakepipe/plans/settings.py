"""Pipeline run settings, validated on construction before any work starts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from lakepipe.errors import SettingsError, require_choice
from lakepipe.filesystem import folder_name, resolve_path
from lakepipe.functions.times import TimestampLike, format_iso
from lakepipe.mappings import (
    AnyMapping,
    EventMapping,
    ListMapping,
    SnapshotMapping,
    builtin,
)
from lakepipe.plans.export import EXPORT_MODES
from lakepipe.plans.extract import ExtractJob
from lakepipe.plans.load import validate_specs
from lakepipe.plans.tables import (
    FromManifest,
    FromMappings,
    TableSpec,
    required_types,
    upstream_mappings,
)
from lakepipe.sources.pages import SITES, USERS, PagedList

ALL_TABLES = "*"
# The name of the job that extracts the paginated lists.
LISTS_EXTRACT = "lists"


class Storage:
    """The directory layout of a run. Each storage root must contain data for only one tenant."""

    def __init__(self, root: str) -> None:
        self.root = str(root).rstrip("/")
        self.extract = f"{self.root}/extract"
        self.transform = f"{self.root}/transform"
        self.reports = f"{self.root}/state/reports"
        self.jobs = f"{self.root}/state/jobs"
        self.problem_files = f"{self.root}/state/problem_files"
        self.inventory = f"{self.root}/state/inventory"
        self.layouts = f"{self.root}/state/layouts"
        self.foreign_snapshots = f"{self.root}/state/foreign_snapshots"

    def output_of(self, mapping: AnyMapping) -> str:
        """Return the mapping's output path: a single table for event mappings, otherwise a directory of tables."""
        is_table = isinstance(mapping, EventMapping)
        return (
            mapping.path_under(self.transform)
            if is_table
            else resolve_path(self.transform, mapping.folder)
        )

    def target(self, load_name: str) -> str:
        return f"{self.root}/target/{folder_name(load_name)}"


@dataclass(frozen=True)
class ExportSettings:
    """Settings for publishing to a destination after a load; see :func:`lakepipe.plans.publish.publish`."""

    name: str
    path: str
    mode: str = "upsert"
    database: str | None = None

    def __post_init__(self) -> None:
        require_choice(f"mode of export {self.name}", self.mode, EXPORT_MODES)


@dataclass(frozen=True)
class LoadSettings:
    """The tables to load into one target. The wildcard '*' expands to all tables in its :class:`FromManifest` source."""

    name: str
    tables: tuple[TableSpec, ...]
    exports: tuple[ExportSettings, ...] = ()

    def __post_init__(self) -> None:
        validate_specs(self.tables)
        _require_distinct("export name", (export.name for export in self.exports))
        if any(
            spec.name == ALL_TABLES and not isinstance(spec.source, FromManifest)
            for spec in self.tables
        ):
            raise SettingsError(
                f"only a manifest can be the source of the table name {ALL_TABLES!r}"
            )


@dataclass(frozen=True)
class RunSettings:
    """The complete configuration of a pipeline run.

    ``pulls`` are the paginated lists to extract. Upstream mappings of the tables in ``loads`` always run,
    even if not listed in ``transforms``. With ``strict``, a malformed line or a snapshot type with no readable
    file fails the run instead of degrading it. ``strict_snapshots`` applies this to the snapshot case only.
    """

    storage: Storage
    now: TimestampLike | None = None
    extracts: tuple[ExtractJob, ...] = ()
    pulls: tuple[PagedList, ...] = ()
    transforms: tuple[AnyMapping, ...] = ()
    loads: tuple[LoadSettings, ...] = ()
    strict: bool = False
    strict_snapshots: bool = False

    def __post_init__(self) -> None:
        for kind, items in {
            "extract": self.extracts,
            "mapping": self.mappings,
            "load": self.loads,
        }.items():
            _require_distinct(f"{kind} name", (item.name for item in items))
        if self.pulls:
            _require_distinct(
                "extract name", [LISTS_EXTRACT, *(job.name for job in self.extracts)]
            )
        _require_distinct("output", map(self.storage.output_of, self.mappings))
        _require_distinct(
            "export path",
            (export.path for load in self.loads for export in load.exports),
        )
        if len({(job.dataset, job.layout) for job in self.extracts}) > len(
            {job.dataset for job in self.extracts}
        ):
            raise SettingsError("all extracts of a dataset must use the same layout")

    @property
    def mappings(self) -> list[AnyMapping]:
        specs = (spec for load in self.loads for spec in load.tables)
        return list(dict.fromkeys([*self.transforms, *upstream_mappings(specs)]))

    def steps(self) -> Iterator[str]:
        """Yield a one-line description of each planned job."""
        for job in self.extracts:
            window = (
                f"from {format_iso(job.window.start)} to {format_iso(job.window.end)}"
                if job.window
                else "of any time"
            )
            types = "all types" if job.types is None else ", ".join(job.types)
            yield f"extract {job.name}: {job.selection} {job.dataset} files {window}; scope {job.scope}; {types}"
        yield from (f"extract {entity.name}: the newest pull" for entity in self.pulls)
        yield from (
            f"transform {mapping.name}: to {self.storage.output_of(mapping)}"
            for mapping in self.mappings
        )
        for load in self.loads:
            yield from (
                f"load {load.name}: {spec.full_name} by {spec.mode}"
                for spec in load.tables
            )
            yield from (
                f"export {load.name}: to {export.path} by {export.mode}"
                for export in load.exports
            )

    @classmethod
    def bundle(cls, storage: Storage, now: TimestampLike) -> RunSettings:
        """Build settings for all source datasets: two days of logs in one wide table, all snapshots and both lists."""
        snapshots = SnapshotMapping()
        lists = ListMapping()
        events = FromMappings(storage.transform, (builtin.ACTIVITY_LOG,))
        tables = (
            TableSpec(
                "ActivityLog",
                "append",
                events,
                increment_field="eventTime",
                keep_late_rows=True,
            ),
            TableSpec(
                ALL_TABLES,
                "snapshot",
                FromManifest(storage.output_of(snapshots)),
                "snapshots",
            ),
            TableSpec(
                ALL_TABLES,
                "snapshot",
                FromManifest(storage.output_of(lists)),
                "reference",
            ),
        )
        extracts = (
            ExtractJob.recent_logs("logs", now, scope="both"),
            ExtractJob.recent_snapshots("snapshots", now, selection="current"),
        )
        return cls(
            storage,
            now,
            extracts,
            (SITES, USERS),
            (snapshots, lists),
            (LoadSettings("bundle", tables),),
        )

    @classmethod
    def for_tables(
        cls, storage: Storage, name: str, tables: Sequence[TableSpec]
    ) -> RunSettings:
        """Build settings that load ``tables`` and extract only the event types their upstream mappings read."""
        logs = ExtractJob("logs", scope="both", types=required_types(tables))
        return cls(
            storage, extracts=(logs,), loads=(LoadSettings(name, tuple(tables)),)
        )


def _require_distinct(label: str, values: Iterable[str]) -> None:
    values = list(values)
    if duplicates := sorted({value for value in values if values.count(value) > 1}):
        raise SettingsError(f"the {label} {duplicates[0]} is used more than once")
