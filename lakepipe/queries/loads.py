"""Load jobs that write to a target folder, one per write mode.

Most are backfills: they run once per cutoff in ``runs`` and read only the data delivered before
it. With a single cutoff and a fixed ``out``, each can be run as a scheduled job.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.frames import (
    map_in_parallel,
    create_local_frame,
    materialize,
    unique_column_name,
)
from lakepipe.functions import paths
from lakepipe.functions.text import column
from lakepipe.functions.times import END_OF_TIME, TimestampLike, timestamp_literal, utc
from lakepipe.mappings.builtin import ACTIVITY_KEYS, JOB_TYPES, VIEW_REQUEST
from lakepipe.operators import increments
from lakepipe.operators.discovery import get_fields_first_seen
from lakepipe.operators.mapping import map_events
from lakepipe.operators.schema import conform_to_schema, normalize
from lakepipe.plans.load import LoadResult, Target, run_load
from lakepipe.plans.manifest import Manifest, ManifestEntry
from lakepipe.plans.report import raise_on_failure
from lakepipe.plans.snapshots import union_snapshots, write_current_snapshot
from lakepipe.plans.tables import (
    FromManifest,
    FromPages,
    FromSnapshotRows,
    SourceBatch,
    TableSource,
    TableSpec,
)
from lakepipe.queries.common import (
    DELIVERED_AT,
    ROW_ENTITIES,
    delivered_records,
    output_folder,
    prepare_runs,
    filter_delivered_before,
)
from lakepipe.queries.snapshots import parquet_files
from lakepipe.session import new_work_folder
from lakepipe.sources.blobs import read_drop_folder, read_files
from lakepipe.sources.landing import Landing
from lakepipe.sources.pages import SITES, USERS, extract_pull_id
from lakepipe.sources.records import (
    event_type,
    is_record,
    filter_by_type,
    read_records,
    build_parse_schema,
    typed_fields,
    with_record,
)

log = logging.getLogger(__name__)

CHARGES_FOLDER = "external/charges"
# One example of each format a stored watermark can have.
MARK_FORMS = {
    "iso": "2026-10-01T02:00:00.000000999+02:00",
    "seconds": 1790985600,
    "millis": 1791158400000,
    "future": "2030-01-01",
    "junk": "soon",
    "none": None,
}


def _target(spark: SparkSession, out: str | None) -> Target:
    return Target(spark, output_folder(spark, out, "target"))


class _WideRecords:
    """Records with one column per key, parsed once for all runs. ``helpers`` holds collision-free metadata column names."""

    def __init__(self, lines: DataFrame, time_fields: Sequence[str] = ()) -> None:
        self.first_delivered = get_fields_first_seen(lines)
        fields = {
            key: "timestamp" if key in time_fields else "string"
            for key in self.first_delivered
        }
        metadata_columns = ("path", "line_no", "delivered_at")
        self.helpers = {
            name: unique_column_name(f"_{name}", fields)
            for name in (*metadata_columns, "loaded_by_run")
        }
        exprs = {
            self.helpers[name]: F.col(name) for name in metadata_columns
        } | typed_fields(F.col("record"), fields)
        records = with_record(lines, build_parse_schema(fields)).filter(is_record())
        self.records = materialize(
            records.select(*(expr.alias(name) for name, expr in exprs.items())),
            "records",
        )

    def before(self, cutoff: TimestampLike, *metadata_columns: str) -> DataFrame:
        """Return records delivered before ``cutoff``, with the fields seen by then and the given metadata columns."""
        known_columns = [
            column(key)
            for key, first_seen in self.first_delivered.items()
            if first_seen < utc(cutoff)
        ]
        # Parquet requires at least one column.
        columns = [
            *(self.helpers[name] for name in metadata_columns),
            *known_columns,
        ] or [self.helpers["line_no"]]
        return self.records.filter(
            F.col(self.helpers["delivered_at"]) < timestamp_literal(cutoff)
        ).select(columns)


def _raise_on_unexpected_failure(result: LoadResult) -> LoadResult:
    """Raise if the load failed. A rejected load is an expected outcome and is returned for reporting."""
    if result.outcome == "failed":
        raise_on_failure([result.report])
    return result


def _changed_columns(result: LoadResult, *change_types: str) -> list[str]:
    return [change.name for change in result.changes if change.change in change_types]


def load_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    first_until: TimestampLike = "2026-09-28",
    second_from: TimestampLike = "2026-10-01",
    out: str | None = None,
) -> DataFrame:
    """Load an initial batch of logins, then overwrite it with a later batch that has an extra column."""
    logins = filter_by_type(Landing(spark, data_dir).lines, "Login")
    target = _target(spark, out)
    spec = TableSpec("logins", "replace")
    fields = {"eventTime": "timestamp", "userId": "string", "siteId": "string"}
    for delivery_filter, columns in (
        (F.col("delivered_at") < timestamp_literal(first_until), fields),
        (
            F.col("delivered_at") >= timestamp_literal(second_from),
            fields | {"mfaUsed": "boolean"},
        ),
    ):
        target.load(
            spec,
            read_records(logins.filter(delivery_filter), **columns).select(*columns),
        )
    return target.table(spec.full_name).read()


def load_strict_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = (
        "2026-09-26",
        "2026-09-29",
        "2026-10-03",
        "2026-10-08",
    ),
    out: str | None = None,
) -> DataFrame:
    """Overwrite the logins table on each run, rejecting the load on schema drift."""
    logins = filter_by_type(Landing(spark, data_dir).lines, "Login")
    target = _target(spark, out)
    spec = TableSpec("logins", "strict_replace", keep_when_empty=True)
    records, rows = _WideRecords(logins), []
    for run, cutoff in enumerate(runs, 1):
        result = _raise_on_unexpected_failure(
            target.attempt(spec, SourceBatch(records.before(cutoff)))
        )
        outcome = "written" if result.outcome == "replaced" else result.outcome
        removed = [
            key
            for key in _changed_columns(result, "removed")
            if key in records.first_delivered
        ]
        rows.append(
            (run, outcome, _changed_columns(result, "added"), removed, result.row_count)
        )
    schema = "run int, outcome string, added array<string>, removed array<string>, row_count bigint"
    return create_local_frame(spark, rows, schema)


def load_append(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = ("2026-09-26", "2026-10-01", END_OF_TIME),
    out: str | None = None,
) -> DataFrame:
    """Incrementally append job events newer than the table's event-time high watermark."""
    jobs = filter_by_type(Landing(spark, data_dir).lines, *JOB_TYPES)
    records = delivered_records(
        jobs, runs, eventTime="timestamp", jobLuid="string", eventState="string"
    )
    target = _target(spark, out)
    spec = TableSpec("job_events", "append", increment_field="eventTime")
    for run, cutoff in enumerate(runs, 1):
        target.load(
            spec,
            filter_delivered_before(records, cutoff).withColumn(
                "loaded_by_run", F.lit(run)
            ),
        )
    schema = "path string, line_no bigint, eventTime timestamp, jobLuid string, eventState string, loaded_by_run int"
    return conform_to_schema(
        target.table(spec.full_name).read(if_missing=schema), schema
    )


def load_append_by_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = ("2026-09-26", "2026-10-01", END_OF_TIME),
    out: str | None = None,
) -> DataFrame:
    """Append job events by delivery time, so late-arriving events and those with no event time are not lost.

    The watermark filter is pushed down to the landing zone scan, so each run parses only new lines.
    """
    jobs = filter_by_type(Landing(spark, data_dir).lines, *JOB_TYPES)
    records = read_records(
        jobs, eventTime="timestamp", jobLuid="string", eventState="string"
    ).drop("line", "site_luid")
    target = _target(spark, out)
    spec = TableSpec("job_events", "append", increment_field="delivered_at")
    for run, cutoff in enumerate(runs, 1):
        target.load(
            spec,
            records.filter(
                F.col("delivered_at") < timestamp_literal(cutoff)
            ).withColumn("loaded_by_run", F.lit(run)),
        )
    schema = f"{records.schema.toDDL()}, loaded_by_run int"
    return conform_to_schema(
        target.table(spec.full_name).read(if_missing=schema), schema
    )


def load_append_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = (
        "2026-09-26",
        "2026-09-29",
        "2026-10-03",
        END_OF_TIME,
    ),
    out: str | None = None,
) -> DataFrame:
    """Append view requests with all their fields, rebuilding the table when the source adds a field."""
    requests = filter_by_type(Landing(spark, data_dir).lines, VIEW_REQUEST)
    target = _target(spark, out)
    spec = TableSpec("view_requests", "append", increment_field="eventTime")
    records = _WideRecords(requests, ["eventTime"])
    path_col, line_no_col, run_col = (
        records.helpers[name] for name in ("path", "line_no", "loaded_by_run")
    )
    for run, cutoff in enumerate(runs, 1):
        target.load(
            spec,
            records.before(cutoff, "path", "line_no").withColumn(run_col, F.lit(run)),
        )
    schema = f"{path_col} string, {line_no_col} bigint, eventTime timestamp, clientRegion string, {run_col} int"
    df = conform_to_schema(target.table(spec.full_name).read(if_missing=schema), schema)
    return df.toDF("path", "line_no", "eventTime", "clientRegion", "loaded_by_run")


def load_strict_append(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = (
        "2026-09-26",
        "2026-09-26",
        "2026-09-29",
        "2026-10-03",
        END_OF_TIME,
    ),
    out: str | None = None,
) -> DataFrame:
    """Append logins, rejecting the load on schema drift without advancing the watermark."""
    logins = filter_by_type(Landing(spark, data_dir).lines, "Login")
    target = _target(spark, out)
    spec = TableSpec("logins", "strict_append", increment_field="eventTime")
    sources = map(_WideRecords(logins, ["eventTime"]).before, runs)
    results = [
        _raise_on_unexpected_failure(target.attempt(spec, SourceBatch(source)))
        for source in sources
    ]
    rows = [
        (run, r.outcome, r.rows_written, r.row_count, r.mark)
        for run, r in enumerate(results, 1)
    ]
    return create_local_frame(
        spark,
        rows,
        "run int, outcome string, rows_written bigint, row_count bigint, mark timestamp",
    )


def retention_window(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = ("2026-09-29", "2026-10-03", "2026-10-07"),
    days: float = 7,
    out: str | None = None,
) -> DataFrame:
    """Append view requests and delete those older than the ``days`` retention period on each run."""
    requests = delivered_records(
        filter_by_type(Landing(spark, data_dir).lines, VIEW_REQUEST),
        runs,
        eventTime="timestamp",
    )
    folder = output_folder(spark, out, "target")
    spec = TableSpec(
        "recent_requests", "append", increment_field="eventTime", retention_days=days
    )
    for run, now in enumerate(runs, 1):
        batch_df = filter_delivered_before(requests, now).filter(
            F.col("eventTime").isNotNull()
        )
        Target(spark, folder).load(
            spec, batch_df.withColumn("loaded_by_run", F.lit(run)), now=now
        )
    schema = "path string, line_no bigint, eventTime timestamp, loaded_by_run int"
    return conform_to_schema(
        Target(spark, folder).table(spec.full_name).read(if_missing=schema), schema
    )


def load_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = (
        "2026-10-01",
        "2026-09-26",
        "2026-10-01",
        "2026-10-06T23:00",
        "2026-10-08",
    ),
    out: str | None = None,
) -> DataFrame:
    """Overwrite the workbooks table only when the run's manifest has a newer snapshot than the one loaded."""
    workbooks = Landing(spark, data_dir).snapshot_rows("workbooks")
    target = _target(spark, out)
    spec = TableSpec("workbooks", "snapshot", schema="snapshots", keep_when_empty=True)

    def stage_snapshot(cutoff: TimestampLike) -> tuple[FromManifest, ManifestEntry]:
        manifest = Manifest(spark, new_work_folder(spark, "snapshots"))
        return FromManifest(manifest.folder), write_current_snapshot(
            workbooks, manifest, spec.name, before=cutoff
        )

    rows, site_count = [], None
    for run, (source, entry) in enumerate(prepare_runs(spark, stage_snapshot, runs), 1):
        result = _raise_on_unexpected_failure(
            target.attempt(replace(spec, source=source))
        )
        if site_count is None or result.outcome == "replaced":
            site_count = (
                target.table(spec.full_name)
                .read("siteLuid string")
                .select("siteLuid")
                .distinct()
                .count()
            )
        rows.append(
            (run, entry.time, result.outcome, result.mark, result.row_count, site_count)
        )
    schema = "run int, snapshot_time timestamp, outcome string, mark timestamp, row_count bigint, site_count bigint"
    return create_local_frame(spark, rows, schema)


def load_strict_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = ("2026-09-27", END_OF_TIME, END_OF_TIME),
    types: Sequence[str] = ("tasks", "datasources"),
    out: str | None = None,
) -> DataFrame:
    """Overwrite tables with newer snapshots. Loads with schema drift are rejected and retried on the next run."""
    files = filter_by_type(Landing(spark, data_dir).snapshot_files, *types)
    target = _target(spark, out)

    def stage_snapshots(cutoff: TimestampLike) -> FromManifest:
        return FromManifest(
            union_snapshots(
                files, new_work_folder(spark, "snapshots"), before=cutoff
            ).manifest.folder
        )

    rows = []
    for run, source in enumerate(prepare_runs(spark, stage_snapshots, runs), 1):
        specs = [
            TableSpec(name, "strict_snapshot", source, "snapshots") for name in types
        ]
        for name, result in zip(
            types, map(_raise_on_unexpected_failure, run_load(target, specs))
        ):
            drifted_columns = _changed_columns(result, "added", "removed", "retyped")
            rows.append(
                (
                    run,
                    name,
                    result.outcome,
                    drifted_columns,
                    result.row_count,
                    result.mark,
                )
            )
    schema = "run int, table_name string, outcome string, drifted array<string>, row_count bigint, mark timestamp"
    return create_local_frame(spark, rows, schema)


def _bundle_tables(
    landing: Landing, events: DataFrame, cutoff: TimestampLike | None
) -> list[TableSpec]:
    """Build specs that append events and overwrite snapshots and lists, as of ``cutoff`` (all data if None)."""
    spark, pages = landing.spark, landing.pages
    if cutoff is not None:
        pages = pages.filter(
            paths.parse_pull_time(extract_pull_id("path")) < timestamp_literal(cutoff)
        )

    def build_snapshot_spec(schema: str, name: str, source: TableSource) -> TableSpec:
        return TableSpec(
            name,
            "snapshot",
            source.open(spark, name) or source,
            schema,
            keep_when_empty=True,
        )

    sources = [
        *(
            ("snapshots", name, FromSnapshotRows(landing.snapshot_rows(name), cutoff))
            for name in ROW_ENTITIES
        ),
        *(
            ("reference", entity.table, FromPages(pages, entity))
            for entity in (SITES, USERS)
        ),
    ]
    event_batch = SourceBatch(filter_delivered_before(events, cutoff or END_OF_TIME))
    append_spec = TableSpec(
        "ActivityLog", "append", event_batch, increment_field="eventTime"
    )
    return [
        append_spec,
        *map_in_parallel(spark, lambda source: build_snapshot_spec(*source), sources),
    ]


def load_bundle(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike | None] = ("2026-10-02", "2026-10-02", None),
    out: str | None = None,
) -> DataFrame:
    """Load events, snapshots and lists into one target. A cutoff of None reads all data, including undated data."""
    landing = Landing(spark, data_dir)
    target = _target(spark, out)
    events = materialize(
        map_events(
            landing.lines, ACTIVITY_KEYS, F.col("delivered_at").alias(DELIVERED_AT)
        ),
        "events",
    )
    rows = []
    for run, specs in enumerate(
        prepare_runs(
            spark, lambda cutoff: _bundle_tables(landing, events, cutoff), runs
        ),
        1,
    ):
        results = run_load(target, specs)
        raise_on_failure(result.report for result in results)
        for result in results:
            action = (
                "insert"
                if result.outcome == "appended"
                else "replace" if result.rows_written else "skip"
            )
            rows.append(
                (
                    run,
                    result.table,
                    action,
                    result.rows_written,
                    result.row_count,
                    result.mark,
                )
            )
    for summary in target.summaries():
        log.info("%s", summary)
    schema = "run int, table_name string, action string, rows_written bigint, row_count bigint, mark timestamp"
    return create_local_frame(spark, rows, schema)


def load_folder_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = CHARGES_FOLDER,
    out: str | None = None,
) -> DataFrame:
    """Overwrite the charges table with the Parquet and CSV files in a drop folder, skipping corrupt files."""
    schema = "entryId bigint, siteLuid string, costCenter string, amount double, bookedAt timestamp, note string"
    files = Landing(spark, data_dir).drop_files
    target = _target(spark, out)
    spec = TableSpec("charges", "replace", keep_when_empty=True)
    target.load(spec, read_drop_folder(files, folder, schema))
    return target.table(spec.full_name).read(if_missing=schema)


def load_folder_append(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = ("2026-09-26", "2026-10-01", END_OF_TIME),
    folder: str = CHARGES_FOLDER,
    out: str | None = None,
) -> DataFrame:
    """Incrementally append charges from the drop folder, using ``bookedAt`` as the watermark column."""
    source_schema = "entryId bigint, amount double, bookedAt timestamp"
    files = Landing(spark, data_dir).drop_files
    target = _target(spark, out)
    spec = TableSpec("charges", "append", increment_field="bookedAt")
    for run, cutoff in enumerate(runs, 1):
        batch_df = read_drop_folder(
            files.filter(F.col("delivered_at") < timestamp_literal(cutoff)),
            folder,
            source_schema,
        )
        target.load(spec, batch_df.withColumn("loaded_by_run", F.lit(run)))
    schema = f"{source_schema}, loaded_by_run int"
    return conform_to_schema(
        target.table(spec.full_name).read(if_missing=schema), schema
    )


def bulk_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Bulk load the task files for all sites and hours into one table."""
    schema = (
        "id bigint, obj_luid string, task_type string, priority bigint, active boolean"
    )
    files = filter_by_type(parquet_files(spark, data_dir), "tasks")
    target = _target(spark, out)
    spec = TableSpec("tasks", "replace")
    target.load(spec, read_files(files, schema))
    return target.table(spec.full_name).read()


def normalize_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize workbook snapshots to the scalar types used in target tables."""
    workbooks = normalize(Landing(spark, data_dir).snapshot_rows("workbooks"))
    converted_columns = [
        "revision",
        "load_score",
        "updated_at",
        "created_on",
        "quota_share",
        "tags",
        "extract_info",
    ]
    return workbooks.select("path", "id", "name", *converted_columns)


def new_rows_since_mark(
    spark: SparkSession,
    data_dir: str,
    *,
    watermarks: Mapping[str, increments.Watermark] = MARK_FORMS,
) -> DataFrame:
    """Count events newer than each stored watermark, which may be a string, an epoch value, invalid or missing."""
    records = read_records(Landing(spark, data_dir).lines, eventTime="timestamp")
    return increments.summarize_new_rows_by_watermark(records, "eventTime", watermarks)


def late_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events a daily append would drop because they arrive late or have no event time."""
    records = read_records(Landing(spark, data_dir).lines, eventTime="timestamp")
    events = records.select(
        F.to_date("delivered_at").alias("delivery_day"),
        event_type().alias("event_type"),
        F.col("eventTime").alias("time"),
    )
    return increments.late_row_loss(events)


def delivery_lag(
    spark: SparkSession, data_dir: str, *, hours: Sequence[int] = (1, 24, 48)
) -> DataFrame:
    """Measure the lag from event time to delivery time, which indicates when a day's data is complete."""
    records = read_records(Landing(spark, data_dir).lines, eventTime="timestamp")
    events = records.select(
        event_type().alias("event_type"),
        F.col("eventTime").alias("time"),
        "delivered_at",
    )
    return increments.delivery_lag(events, hours)
