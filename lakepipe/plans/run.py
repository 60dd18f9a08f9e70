"""Orchestrate extract, transform and load. Phases communicate only through storage, so each can run independently."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError, require_choice
from lakepipe.filesystem import folder_name
from lakepipe.frames import map_in_parallel, materialize, union_all
from lakepipe.functions import paths
from lakepipe.mappings import AnyMapping, ListMapping, SnapshotMapping
from lakepipe.operators.layout import require_layout
from lakepipe.operators.selection import with_path_metadata, keep_max_per_group
from lakepipe.operators.sites import active_sites, named_sites
from lakepipe.plans.events import EventsResult, transform_all_files, transform_new_files
from lakepipe.plans.export import Destination
from lakepipe.plans.extract import ExtractJob, copy_pages, run_extract
from lakepipe.plans.inventory import Inventory
from lakepipe.plans.lists import refresh_lists
from lakepipe.plans.load import JOB_ERRORS, LoadResult, Target, run_load
from lakepipe.plans.manifest import Manifest
from lakepipe.plans.publish import publish
from lakepipe.plans.report import FAILED, JobReport, raise_on_failure, report
from lakepipe.plans.settings import (
    ALL_TABLES,
    LISTS_EXTRACT,
    ExportSettings,
    LoadSettings,
    RunSettings,
)
from lakepipe.plans.snapshots import union_files
from lakepipe.session import configure
from lakepipe.sinks.documents import KeyValueStore
from lakepipe.sinks.table import Table
from lakepipe.sources.folders import FileTree, is_snapshot
from lakepipe.sources.landing import SNAPSHOTS, Source
from lakepipe.sources.pages import LISTS, SITES, newest_pull

PHASES = ("extract", "transform", "load")

Job = Callable[[], list[JobReport]]


class JobOutcome(NamedTuple):
    phase: str
    name: str
    seconds: float
    reports: list[JobReport]


class Run:
    """A single pipeline run for the given settings. Job results are collected in its attributes.

    Jobs within a phase run in parallel. A failed job aborts the run once its phase has finished;
    a degraded job does not. Reruns are idempotent, even after an abort: no data is duplicated or lost.

    Transforms use the persisted file ``inventory``, which extracts update. The extract directory is listed only
    to initialize the inventory, after an aborted extract, and when the run has no source (files arrive externally).
    """

    def __init__(
        self, spark: SparkSession, settings: RunSettings, source: Source | None = None
    ) -> None:
        self.spark = configure(spark)
        self.settings = settings
        self.storage = settings.storage
        self.source = source
        self.targets = {
            load.name: Target(spark, self.storage.target(load.name))
            for load in settings.loads
        }
        self.inventory = Inventory(
            spark, self.storage.inventory, FileTree(spark, self.storage.extract)
        )
        self.jobs: list[JobOutcome] = []
        self.extracted: dict[str, DataFrame] = {}
        self.transformed: dict[str, EventsResult] = {}
        self.loaded: dict[str, list[LoadResult]] = {}
        self._layouts = KeyValueStore(spark, self.storage.layouts)
        self._inventory_state = KeyValueStore(spark, f"{self.storage.inventory}/_state")

    @property
    def reports(self) -> list[JobReport]:
        return [job_report for job in self.jobs for job_report in job.reports]

    def run(self, phases: Sequence[str] = PHASES) -> Run:
        """Run the given phases in ETL order. Raises :class:`JobFailedError` if a job fails."""
        for phase in phases:
            require_choice("phase", phase, PHASES)
        mappings = self.settings.mappings
        loads = self.settings.loads
        is_inventory_current = (
            self._inventory_state.get("is_complete") and self.source is not None
        )
        if (
            {"extract", "transform"} & set(phases)
            and not is_inventory_current
            and self.inventory.tree.root.exists()
        ):
            self.inventory.refresh()
        if "extract" in phases:
            jobs = self._extract_jobs()
            # If the run aborts between copying files and updating the inventory, the next run relists the directory.
            self._inventory_state.replace({"is_complete": False})
            self._run_jobs("extract", jobs)
            self._record_extracted()
        if "transform" in phases:
            self._run_jobs(
                "transform",
                {
                    mapping.name: partial(self._transform, mapping)
                    for mapping in mappings
                },
            )
        if "load" in phases:
            self._run_jobs(
                "load", {load.name: partial(self._load, load) for load in loads}
            )
            exports = [(load, export) for load in loads for export in load.exports]
            self._run_jobs(
                "export",
                {
                    _export_name(*pair): partial(self._publish, *pair)
                    for pair in exports
                },
            )
        return self

    def _run_jobs(self, phase: str, jobs: Mapping[str, Job]) -> None:
        def run_job(name: str) -> JobOutcome:
            start = time.monotonic()
            try:
                reports = jobs[name]()
            except JOB_ERRORS as error:
                reports = [report(f"{phase} {name}", FAILED, [str(error)])]
            return JobOutcome(phase, name, time.monotonic() - start, reports)

        outcomes = map_in_parallel(self.spark, run_job, jobs)
        self.jobs += outcomes
        raise_on_failure(job_report for job in outcomes for job_report in job.reports)

    def _extract_jobs(self) -> dict[str, Job]:
        settings = self.settings
        if self.source is None:
            raise SettingsError("the extract phase needs a source")
        site_dfs = {
            names: self._sites(names)
            for names in {job.sites for job in settings.extracts}
        }
        jobs = {
            job.name: partial(self._extract, job, site_dfs[job.sites])
            for job in settings.extracts
        }
        return jobs | ({LISTS_EXTRACT: self._extract_lists} if settings.pulls else {})

    def _extract_lists(self) -> list[JobReport]:
        pages_df = union_all(
            newest_pull(self.source.pages, entity) for entity in self.settings.pulls
        )
        self.extracted[LISTS_EXTRACT], job_report = copy_pages(
            pages_df, self.storage.extract
        )
        return [job_report]

    def _record_extracted(self) -> None:
        is_stored = F.col("status").isin("copied", "present")
        path_col = F.col("local_path").alias("path")
        if self.extracted:
            self.inventory.record(
                union_all(
                    df.filter(is_stored).select(path_col)
                    for df in self.extracted.values()
                )
            )
        self._inventory_state.replace({"is_complete": True})

    def _sites(self, names: Sequence[str] | None) -> DataFrame | None:
        """Return the named sites, defaulting to the active sites.

        If the run does not pull the site list, inactive sites cannot be identified and the default is None (no filter).
        """
        if names is not None:
            return named_sites(self.source.pages, names)
        return (
            materialize(active_sites(self.source.pages), "active-sites")
            if SITES in self.settings.pulls
            else None
        )

    def _extract(self, job: ExtractJob, sites_df: DataFrame | None) -> list[JobReport]:
        # Validate existing files only when a layout is first selected. All later files are written by the pipeline.
        if self._layouts.get(job.dataset) != job.layout:
            partition_key = "entityType" if job.dataset == SNAPSHOTS else "eventType"
            require_layout(self.inventory.files(), job.layout, partition_key)
            self._layouts.merge({job.dataset: job.layout})
        files_df, job_report = run_extract(
            self.source, job, self.storage.extract, sites_df
        )
        self.extracted[job.name] = files_df
        if job.dataset == SNAPSHOTS:
            stored_df = files_df.filter(F.col("status").isin("copied", "present"))
            site_mismatch_df = stored_df.filter(
                F.col("site_luid") != paths.site("path")
            )
            if not site_mismatch_df.isEmpty():
                table = self._foreign_snapshots(job)
                table.commit_append(
                    table.stage(
                        site_mismatch_df.select(
                            F.col("local_path").alias("path"), "site_luid"
                        )
                    )
                )
        return [job_report]

    def _foreign_snapshots(self, job: ExtractJob) -> Table:
        """Return the table of snapshot files whose path does not match the site they were extracted for."""
        return Table(
            self.spark, f"{self.storage.foreign_snapshots}/{folder_name(job.name)}"
        )

    def _transform(self, mapping: AnyMapping) -> list[JobReport]:
        output_path = self.storage.output_of(mapping)
        strict = self.settings.strict
        inventory = self.inventory
        if isinstance(mapping, ListMapping):
            latest_files_df = union_all(
                newest_pull(inventory.files(), entity) for entity in LISTS.values()
            )
            pages_df = materialize(inventory.tree.pages(latest_files_df), "pages")
            return refresh_lists(
                pages_df, Manifest(self.spark, output_path), mapping.lists
            )
        if isinstance(mapping, SnapshotMapping):
            files_df = self._snapshot_paths(mapping)
            latest_only = mapping.select == "latest"
            strict = strict or self.settings.strict_snapshots
            return [
                union_files(
                    files_df,
                    output_path,
                    latest_only,
                    strict,
                    mapping.split_by,
                    inventory.tree,
                ).report
            ]
        if mapping.incremental:
            return [
                transform_new_files(
                    inventory, mapping, output_path, strict=strict
                ).report
            ]
        self.transformed[mapping.name] = transform_all_files(
            inventory, mapping, output_path, strict=strict
        )
        return [self.transformed[mapping.name].report]

    def _snapshot_paths(self, mapping: SnapshotMapping) -> DataFrame:
        """Return the mapping's snapshot paths. 'latest' is resolved from paths alone, so older files are never read."""
        files_df = self.inventory.files().filter(
            is_snapshot(F.col("path")) & mapping.matches("path")
        )
        files_df = with_path_metadata(files_df, mapping.split_by)
        if mapping.select == "latest":
            tables = map(self._foreign_snapshots, self.settings.extracts)
            if site_override_dfs := [
                table.read() for table in tables if table.exists()
            ]:
                files_df = files_df.join(union_all(site_override_dfs), "path", "left")
                files_df = files_df.withColumn("site", F.coalesce("site_luid", "site"))
            files_df = keep_max_per_group(files_df, ["type_name", "site"], "date_tuple")
        return files_df.select("path").distinct()

    def _load(self, load: LoadSettings) -> list[JobReport]:
        specs_by_name = {
            spec.full_name: spec for spec in load.tables if spec.name != ALL_TABLES
        }
        for spec in load.tables:
            if spec.name == ALL_TABLES:
                for name in Manifest(self.spark, spec.source.folder).entries():
                    specs_by_name.setdefault(
                        f"{spec.schema}.{name}", replace(spec, name=name)
                    )
        self.loaded[load.name] = run_load(
            self.targets[load.name], list(specs_by_name.values()), self.settings.now
        )
        return [result.report for result in self.loaded[load.name]]

    def _publish(self, load: LoadSettings, export: ExportSettings) -> list[JobReport]:
        destination = Destination(self.spark, export.name, export.path)
        result = publish(
            self.targets[load.name], destination, export.mode, export.database
        )
        return [
            report(
                f"export {_export_name(load, export)}",
                rows_sent=result.export.rows_sent,
            )
        ]


def _export_name(load: LoadSettings, export: ExportSettings) -> str:
    return f"{load.name} to {export.name}"
