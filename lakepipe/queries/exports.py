"""Jobs that load tables, then export them to downstream destinations or publish them for analysts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.filesystem import folder_name
from lakepipe.frames import create_local_frame, union_all
from lakepipe.functions.times import END_OF_TIME, TimestampLike
from lakepipe.mappings import Input, builtin
from lakepipe.operators.mapping import map_events
from lakepipe.plans.export import Destination, export
from lakepipe.plans.load import Target, run_load
from lakepipe.plans.publish import publish, write_catalog
from lakepipe.plans.report import raise_on_failure
from lakepipe.plans.tables import FromPages, FromSnapshotRows, SourceBatch, TableSpec
from lakepipe.plans.verify import compare_copy
from lakepipe.queries.common import (
    delivered_records,
    output_folder,
    prepare_runs,
    filter_delivered_before,
)
from lakepipe.sources.landing import Landing
from lakepipe.sources.pages import SITES, USERS
from lakepipe.sources.records import filter_by_type

EVENT_FIELDS = {
    "eventTime": "timestamp",
    "siteLuid": "string",
    "actorUserLuid": "string",
}
VIEWS = TableSpec("views", "append", increment_field="eventTime")
OVERWRITE_RUNS = (
    ("2026-09-28", ("main",)),
    ("2026-09-28", ("main",)),
    ("2026-09-28", ("audit",)),
    (END_OF_TIME, ("main", "audit")),
    (END_OF_TIME, ("main", "audit")),
)


def _load(target: Target, *specs: TableSpec) -> None:
    raise_on_failure(result.report for result in run_load(target, specs))


def _destination(spark: SparkSession, folder: str, name: str) -> Destination:
    return Destination(spark, name, f"{folder}/copies/{folder_name(name)}")


def export_delta_only(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = (
        "2026-09-26",
        "2026-10-01",
        "2026-10-08",
        "2026-10-08",
    ),
    out: str | None = None,
) -> DataFrame:
    """Load downloads and projects, and replicate them incrementally using only each run's change batch."""
    landing = Landing(spark, data_dir)
    folder = output_folder(spark, out, "export")
    target = Target(spark, f"{folder}/target")
    destination = Destination(spark, "copy", f"{folder}/copy")
    downloads = delivered_records(
        filter_by_type(landing.lines, "Download"), runs, **EVENT_FIELDS
    )
    projects = landing.snapshot_rows("projects")
    snapshots = prepare_runs(
        spark,
        lambda cutoff: FromSnapshotRows(projects, cutoff).open(spark, "projects"),
        runs,
    )
    rows = []
    for run, (cutoff, snapshot) in enumerate(zip(runs, snapshots), 1):
        _load(
            target,
            TableSpec(
                "downloads",
                "append",
                SourceBatch(filter_delivered_before(downloads, cutoff)),
                increment_field="eventTime",
            ),
            TableSpec("projects", "snapshot", snapshot, keep_when_empty=True),
        )
        for action in export(target, destination, "delta").actions:
            name = action.table.partition(".")[2]
            rows.append(
                (
                    run,
                    name,
                    action.action,
                    action.rows,
                    destination.table(action.table).row_count(),
                )
            )
    schema = "run int, table_name string, action string, batch_rows bigint, destination_rows bigint"
    return create_local_frame(spark, rows, schema)


def export_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[tuple[TimestampLike, Sequence[str]]] = OVERWRITE_RUNS,
    out: str | None = None,
) -> DataFrame:
    """Load views and export a full copy to each run's destinations, skipping those that are up to date."""
    lines = Landing(spark, data_dir).lines
    folder = output_folder(spark, out, "export")
    views = delivered_records(
        filter_by_type(lines, "View"), [cutoff for cutoff, _ in runs], **EVENT_FIELDS
    )
    target = Target(spark, f"{folder}/target")
    rows = []
    for run, (cutoff, names) in enumerate(runs, 1):
        target.load(VIEWS, filter_delivered_before(views, cutoff))
        for name in names:
            destination = _destination(spark, folder, name)
            exported = export(target, destination, "overwrite").kind != "none"
            rows.append(
                (run, name, exported, destination.table(VIEWS.full_name).row_count())
            )
    return create_local_frame(
        spark,
        rows,
        "run int, destination string, exported boolean, destination_rows bigint",
    )


def export_verification(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[tuple[TimestampLike, Sequence[str]]] = (
        ("2026-09-28", ("main", "audit")),
        (END_OF_TIME, ("main",)),
    ),
    out: str | None = None,
) -> DataFrame:
    """Load and export views, then reconcile each destination with the target using daily row counts and checksums."""
    folder = output_folder(spark, out, "export")
    export_overwrite(spark, data_dir, runs=runs, out=folder)
    target = Target(spark, f"{folder}/target")

    def compare_destination(name: str) -> DataFrame:
        comparison = compare_copy(
            target,
            _destination(spark, folder, name),
            {VIEWS.full_name: VIEWS.increment_field},
        )
        return comparison.select(F.lit(name).alias("destination"), "*")

    return union_all(
        map(compare_destination, sorted({name for _, names in runs for name in names}))
    )


def field_catalog(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load all events and the current workbooks, and build a catalog of their columns for analysts."""
    landing = Landing(spark, data_dir)
    target = Target(spark, output_folder(spark, out, "target"))
    events = map_events(landing.lines, replace(builtin.ACTIVITY_LOG, inputs=(Input(),)))
    _load(
        target,
        TableSpec("ActivityLog", "replace", SourceBatch(events)),
        TableSpec(
            "workbooks",
            "snapshot",
            FromSnapshotRows(landing.snapshot_rows("workbooks")),
            "snapshots",
        ),
    )
    return (
        write_catalog(target)
        .read()
        .withColumn("table_name", F.substring_index("table_name", ".", -1))
    )


def publish_data_source(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Load events, users, workbooks and the site and user reference lists, and publish them with their field catalog.

    The data source is created at ``<out>/published`` on the first run and updated in place afterwards.
    If ``database`` is set, it is also registered in the Spark catalog. Returns one row per published table.
    """
    landing = Landing(spark, data_dir)
    folder = output_folder(spark, out, "data-source")
    target = Target(spark, f"{folder}/target")
    destination = Destination(spark, "published", f"{folder}/published")
    events = SourceBatch(map_events(landing.lines, builtin.EVENT_SUMMARY))
    snapshots = {
        name: FromSnapshotRows(landing.snapshot_rows(name))
        for name in ("users", "workbooks")
    }
    _load(
        target,
        TableSpec("ActivityLog", "append", events, increment_field="eventTime"),
        *(
            TableSpec(name, "snapshot", source, "snapshots")
            for name, source in snapshots.items()
        ),
        *(
            TableSpec(e.name, "snapshot", FromPages(landing.pages, e), "reference")
            for e in (SITES, USERS)
        ),
    )
    publication = publish(target, destination, database=database)
    fields_by_table = publication.catalog.read().groupBy("table_name")
    field_counts = fields_by_table.agg(
        F.count("*").alias("field_count"),
        F.count_if(F.col("role") == "measure").alias("measures"),
    )
    rows = [
        (table.name, publication.outcome, table.row_count, table.mark)
        for table in target.summaries()
    ]
    tables = create_local_frame(
        spark,
        rows,
        "table_name string, outcome string, row_count bigint, mark timestamp",
    )
    return tables.join(field_counts, "table_name")
