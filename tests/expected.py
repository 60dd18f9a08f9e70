"""Expected results, computed in plain Python, for jobs that SQL cannot express. Each is named after its job."""

import re
from itertools import groupby
from types import SimpleNamespace

from tests import plain
from tests.helpers import time
from tests.plain import (
    as_text,
    as_time,
    filter_latest_snapshot,
    greatest,
    newest_hour,
    readable,
)

MAX_CUTOFF = time("9999-01-01")
JOBS = ("background_job", "bridge_job")
RESULTS = {}


def result(function):
    RESULTS[function.__name__] = function
    return function


def enumerate_run_cutoffs(*days):
    return enumerate((time(f"2026-{day}") if day else MAX_CUTOFF for day in days), 1)


class AppendTable:
    """An in-memory table that appends rows newer than its high-water mark, stored as (run, row) pairs."""

    def __init__(self):
        self.rows = []

    @property
    def mark(self):
        return greatest(row.time for _, row in self.rows)

    def new(self, source_rows):
        watermark = self.mark
        return [
            row
            for row in source_rows
            if watermark is None or (row.time and row.time > watermark)
        ]

    def load(self, run, source_rows):
        """Load the new rows and return the action taken and the number of rows written."""
        new_rows = self.new(source_rows)
        is_initial_load = self.mark is None
        if new_rows:
            self.rows = ([] if is_initial_load else self.rows) + [
                (run, row) for row in new_rows
            ]
        return (
            "skip" if not new_rows else "replace" if is_initial_load else "insert"
        ), len(new_rows)


class SnapshotTable:
    """An in-memory table that is overwritten only by newer snapshots."""

    def __init__(self):
        self.mark, self.size = None, 0

    def is_older_than(self, snapshot_time):
        return not (snapshot_time and self.mark and snapshot_time <= self.mark)

    def load(self, snapshot_time, size):
        if not size or not self.is_older_than(snapshot_time):
            return False
        self.mark, self.size = snapshot_time or self.mark, size
        return True


def keys(records):
    return {key for record in records for key in record.fields}


def texts(record, *field_names):
    return [as_text(record.fields.get(name)) for name in field_names]


def cells(rows, column_names):
    return [tuple(map(row.get, column_names.split())) for row in rows]


@result
def declared_mappings_run(tenant):
    parsers = {
        "bigint": (("int", "int64", "integer"), plain.as_integer),
        "double": (("float", "float64", "double"), plain.as_double),
        "boolean": (("bool", "boolean"), plain.as_boolean),
        "timestamp": (("timestamp", "datetime", "datetime64"), as_time),
    }

    def extract_value(record, source_spec):
        if source_spec == "$eventType":
            return record.type
        value = record.fields if source_spec.strip(plain.WHITESPACE) else None
        for key in source_spec.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return value

    for field in tenant.table("field_mappings"):
        matches = (
            (dtype, parse)
            for dtype, (aliases, parse) in parsers.items()
            if (field.field_type or "").lower() in aliases
        )
        dtype, parse = next(matches, ("string", as_text))
        values = [
            extract_value(record, field.source_spec or "")
            for record in tenant.records(field.event_type)
        ]
        n_present = sum(v is not None for v in values)
        n_parsed = sum(parse(v) is not None for v in values)
        yield field.mapping_name, field.event_type, field.field_name, dtype, len(
            values
        ), n_parsed, n_present - n_parsed


@result
def parquet_integrity_check(tenant):
    for file in tenant.snapshot_files:
        checks = {
            "too_short": len(file.content) < 8,
            "bad_header": not file.content.startswith(b"PAR1"),
            "bad_footer": not file.content.endswith(b"PAR1"),
            "unreadable": file.table is None,
        }
        status = next((name for name, failed in checks.items() if failed), "ok")
        size_matches = (
            None
            if file.declared_bytes is None
            else file.declared_bytes == len(file.content)
        )
        yield file.path, len(file.content), status, size_matches, (
            file.table.num_rows if status == "ok" else None
        )


@result
def bulk_load(tenant):
    return cells(
        plain.file_rows(tenant.files_of("tasks")),
        "id obj_luid task_type priority active",
    )


@result
def datasources_table(tenant):
    rows = plain.file_rows(filter_latest_snapshot(tenant.files_of("datasources")))
    widened_rows = [
        row | {"size_mb": plain.as_double(row.get("size_mb"))} for row in rows
    ]
    return cells(
        widened_rows,
        "id luid name revision size_mb updated_at db_class certified siteLuid",
    )


@result
def snapshot_union_latest(tenant):
    for entity_type in tenant.entity_types:
        files = filter_latest_snapshot(tenant.files_of(entity_type))
        valid_files = readable(files)
        columns = plain.merge_column_types(valid_files)
        status = "no_valid_file" if not valid_files else "ok" if columns else "conflict"
        stats = (
            len(plain.file_rows(valid_files)),
            sorted(columns or ()),
            plain.format_iso(newest_hour(files)),
        )
        yield entity_type, status, len(valid_files), len(files) - len(valid_files), *(
            stats if status == "ok" else [None] * 3
        )


@result
def snapshot_union_all(tenant):
    for entity_type in tenant.entity_types:
        valid_files = readable(tenant.files_of(entity_type))
        rows = (
            plain.file_rows(valid_files)
            if plain.merge_column_types(valid_files)
            else []
        )
        for site in {row["siteLuid"] for row in rows}:
            ids = [row.get("id") for row in rows if row["siteLuid"] == site]
            yield entity_type, site, len(ids), len(set(ids) - {None}), plain.format_iso(
                newest_hour(valid_files)
            )


@result
def snapshot_schema_drift(tenant):
    files = sorted(
        (
            file.type,
            plain.site(file.path),
            plain.date_tuple(file.path),
            file.path,
            plain.column_types(file.table),
        )
        for file in readable(tenant.snapshot_files)
        if file.type
    )
    for group_key, group_files in groupby(files, lambda file: file[:2]):
        schemas = [file[-1] for file in group_files]
        for name in schemas[0] | schemas[-1]:
            old = schemas[0].get(name)
            new = schemas[-1].get(name)
            if old != new:
                yield *group_key, name, (
                    "added" if not old else "removed" if not new else "retyped"
                ), old, new


@result
def reference_manifest_merge(tenant):
    entries = {}
    for run, entities, cutoff in (
        (1, ("tenant_sites", "tenant_users"), "2026-10-02"),
        (2, ("tenant_sites",), "~"),
    ):
        for entity in entities:
            pull_id, n_rows = tenant.newest_pull(entity, cutoff.__gt__)
            if n_rows:
                entries[entity] = (
                    entity,
                    pull_id,
                    plain.pull_id_to_iso(pull_id),
                    run,
                    n_rows,
                )
    return entries.values()


@result
def load_append(tenant):
    table = AppendTable()
    for run, cutoff in enumerate_run_cutoffs("09-26", "10-01", None):
        table.load(run, tenant.records(*JOBS, before=cutoff))
    return [
        (r.path, r.line_no, r.time, *texts(r, "jobLuid", "eventState"), run)
        for run, r in table.rows
    ]


@result
def load_append_rebuild(tenant):
    table, columns = AppendTable(), None
    for run, cutoff in enumerate_run_cutoffs("09-26", "09-29", "10-03", None):
        records = tenant.records("view_http_request", before=cutoff)
        if table.new(records) and keys(records) != columns:
            table, columns = AppendTable(), keys(records)
        table.load(run, records)
    return [
        (r.path, r.line_no, r.time, *texts(r, "clientRegion"), run)
        for run, r in table.rows
    ]


@result
def load_strict_append(tenant):
    table, columns = AppendTable(), None
    outcomes = {"skip": "unchanged", "replace": "first_load", "insert": "appended"}
    for run, cutoff in enumerate_run_cutoffs("09-26", "09-26", "09-29", "10-03", None):
        records = tenant.records("Login", before=cutoff)
        columns = columns if table.mark else keys(records)
        action, n_written = (
            ("refused", 0)
            if table.new(records) and keys(records) != columns
            else table.load(run, records)
        )
        yield run, outcomes.get(action, action), n_written, len(table.rows), table.mark


@result
def load_strict_replace(tenant):
    columns, n_rows = None, 0
    for run, cutoff in enumerate_run_cutoffs("09-26", "09-29", "10-03", "10-08"):
        records = tenant.records("Login", before=cutoff)
        if not records:
            yield run, "skipped", [], [], n_rows
        elif columns in (None, keys(records)):
            columns, n_rows = keys(records), len(records)
            yield run, "written", [], [], n_rows
        else:
            yield run, "refused", sorted(keys(records) - columns), sorted(
                columns - keys(records)
            ), n_rows


@result
def retention_window(tenant):
    history = AppendTable()
    for run, now in enumerate_run_cutoffs("09-29", "10-03", "10-07"):
        history.load(
            run,
            [
                record
                for record in tenant.records("view_http_request", before=now)
                if record.time
            ],
        )
    return [
        (r.path, r.line_no, r.time, run)
        for run, r in history.rows
        if r.time >= time("2026-09-30")
    ]


@result
def stream_append_high_water(tenant):
    table = AppendTable()
    views = tenant.records("View")
    for day in sorted({view.delivered_at.date() for view in views}):
        table.rows += [
            (day, view) for view in table.new(views) if view.delivered_at.date() == day
        ]
    return [
        (r.path, r.line_no, r.time, *texts(r, "resourceId"), day)
        for day, r in table.rows
    ]


@result
def load_snapshot(tenant):
    table, sites = SnapshotTable(), set()
    for run, cutoff in enumerate_run_cutoffs(
        "10-01", "09-26", "10-01", "10-06T23", "10-08"
    ):
        rows = filter_latest_snapshot(tenant.table("snap_workbooks"), cutoff)
        if is_replaced := table.load(newest_hour(rows), len(rows)):
            sites = {plain.site(row.path) for row in rows}
        yield run, newest_hour(rows), (
            "replaced" if is_replaced else "skipped"
        ), table.mark, table.size, len(sites)


@result
def load_strict_snapshot(tenant):
    for name in ("tasks", "datasources"):
        table, target_schema = SnapshotTable(), {}
        for run, cutoff in enumerate_run_cutoffs("09-27", None, None):
            files = filter_latest_snapshot(tenant.files_of(name, suffix=""), cutoff)
            outcome, drifted_columns = "skipped", []
            if readable(files) and table.is_older_than(newest_hour(files)):
                schema = plain.merge_column_types(readable(files))
                drifted_columns = sorted(
                    {
                        column
                        for column, _ in schema.items()
                        ^ (target_schema or schema).items()
                    }
                )
                outcome = "refused" if drifted_columns else "replaced"
                if not drifted_columns:
                    target_schema, table.mark, table.size = (
                        schema,
                        newest_hour(files),
                        len(plain.file_rows(files)),
                    )
            yield run, name, outcome, drifted_columns, table.size, table.mark


def _bundle_sources(tenant, cutoff):
    """Yield (name, timestamp, row count) per snapshot and reference table. Include undated files if cutoff is None."""
    for name in ("users", "workbooks", "projects", "group_users", "permissions"):
        rows = filter_latest_snapshot(tenant.table(f"snap_{name}"), cutoff)
        yield f"snapshots.{name}", newest_hour(rows), len(rows)
    for name in ("tenant_sites", "tenant_users"):
        pull_id, n_rows = tenant.newest_pull(
            name,
            lambda p: not cutoff
            or (as_time(plain.pull_id_to_iso(p)) or MAX_CUTOFF) < cutoff,
        )
        yield f"reference.{name}", as_time(plain.pull_id_to_iso(pull_id)), n_rows


@result
def load_bundle(tenant):
    events, tables = AppendTable(), {}
    for run, cutoff in enumerate([time("2026-10-02"), time("2026-10-02"), None], 1):
        records = [
            record
            for record in tenant.records(before=cutoff)
            if plain.clean(record.path).endswith(".txt")
        ]
        yield run, "Extract.ActivityLog", *events.load(run, records), len(
            events.rows
        ), events.mark
        for name, timestamp, n_rows in _bundle_sources(tenant, cutoff):
            table = tables.setdefault(name, SnapshotTable())
            yield run, name, *(
                ("replace", n_rows) if table.load(timestamp, n_rows) else ("skip", 0)
            ), table.size, table.mark


def _charges(tenant, cutoff=MAX_CUTOFF):
    for file in tenant.table("folder_files"):
        folder, _, name = plain.clean(file.path).rpartition("/")
        if folder != "external/charges" or file.delivered_at >= cutoff:
            continue
        rows = []
        if name.endswith(".csv"):
            rows = plain.read_csv(file.content)
            for row in rows:
                row.update(
                    entryId=plain.as_integer(row.get("entryId")),
                    bookedAt=as_time(row.get("bookedAt")),
                )
        elif name.endswith(".parquet") and (table := plain.read_parquet(file.content)):
            rows = table.to_pylist()
        yield from (
            row | {"amount": plain.as_double(row.get("amount"))} for row in rows
        )


@result
def load_folder_replace(tenant):
    return cells(_charges(tenant), "entryId siteLuid costCenter amount bookedAt note")


@result
def load_folder_append(tenant):
    table = AppendTable()
    for run, cutoff in enumerate_run_cutoffs("09-26", "10-01", None):
        source_rows = cells(_charges(tenant, cutoff), "entryId amount bookedAt")
        table.load(
            run, [SimpleNamespace(cells=row, time=row[-1]) for row in source_rows]
        )
    return [(*row.cells, run) for run, row in table.rows]


@result
def export_delta_only(tenant):
    downloads = AppendTable()
    projects = SnapshotTable()
    for run, cutoff in enumerate_run_cutoffs("09-26", "10-01", "10-08", "10-08"):
        action, n_written = downloads.load(
            run, tenant.records("Download", before=cutoff)
        )
        if n_written:
            yield run, "downloads", action, n_written, len(downloads.rows)
        rows = filter_latest_snapshot(tenant.table("snap_projects"), cutoff)
        if projects.load(newest_hour(rows), len(rows)):
            yield run, "projects", "replace", len(rows), len(rows)


@result
def export_overwrite(tenant):
    views, exported_counts = AppendTable(), {}
    targets_by_run = {
        1: ["main"],
        2: ["main"],
        3: ["audit"],
        4: ["main", "audit"],
        5: ["main", "audit"],
    }
    for run, cutoff in enumerate_run_cutoffs("09-28", "09-28", "09-28", None, None):
        _, n_written = views.load(run, tenant.records("View", before=cutoff))
        for target in targets_by_run[run]:
            if is_exported := n_written > 0 or target not in exported_counts:
                exported_counts[target] = len(views.rows)
            yield run, target, is_exported, exported_counts[target]


@result
def field_catalog(tenant):
    dtypes = dict.fromkeys(
        "id project_id owner_id size_bytes revision".split(), "integer"
    ) | {"load_score": "real"}
    dtypes |= dict.fromkeys(["updated_at", "created_on"], "datetime")
    dtypes |= dict.fromkeys(
        "siteLuid luid name quota_share tags extract_info description".split(), "string"
    )
    columns = [("workbooks", *column) for column in dtypes.items()]
    for name in keys(tenant.records()) | {"eventType"}:
        columns.append(
            (
                "ActivityLog",
                name,
                "datetime" if name in ("eventTime", "eventProcessedTime") else "string",
            )
        )
    roles = {"datetime": ("dimension", "ordinal"), "string": ("dimension", "nominal")}
    for table, name, dtype in columns:
        spaced_name = re.sub(
            "([A-Z])([A-Z][a-z])", r"\1 \2", re.sub("([a-z0-9])([A-Z])", r"\1 \2", name)
        )
        caption = " ".join(
            word[0].upper() + word[1:] for word in re.findall("[^ _-]+", spaced_name)
        )
        yield table, name, caption, dtype, *roles.get(
            dtype, ("measure", "quantitative")
        )


@result
def publish_data_source(tenant):
    records = tenant.records()
    if records:
        yield "Extract.ActivityLog", "created", len(records), greatest(
            record.time for record in records
        ), 6, 0
    field_counts = {"users": (7, 1), "workbooks": (15, 6), "tenant_users": (16, 1)}
    has_extra = any('"extra"' in page.body for page in tenant.table("reference_pages"))
    field_counts["tenant_sites"] = (17, 6) if has_extra else (16, 5)
    for name, timestamp, n_rows in _bundle_sources(tenant, None):
        was_never_pulled = name.startswith("reference.") and timestamp is None
        if (
            counts := field_counts.get(name.partition(".")[2])
        ) and not was_never_pulled:
            yield name, "created", n_rows, timestamp, *counts


def _active_sites(tenant):
    pull_id, _ = tenant.newest_pull("tenant_sites")
    for page in tenant.table("reference_pages"):
        if page.path.startswith(f"reference/tenant_sites/pulled={pull_id}/"):
            for site in plain.filter_objects(
                (plain.parse_object(page.body) or {}).get("sites")
            ):
                status = (
                    (as_text(site.get("status")) or "").strip(plain.WHITESPACE).lower()
                )
                if not as_text(site.get("suspendedDateTime")) and status in (
                    "",
                    "active",
                    "unknown",
                ):
                    yield as_text(site.get("siteUUID"))


@result
def full_run(tenant):
    sites = set(_active_sites(tenant)) - {None}
    now = time("2026-10-07")

    def list_source_files(dataset, since, site_luids):
        rows = (
            row
            for row in tenant.table("source_listing")
            if row.dataset == dataset and row.site_luid in site_luids
        )
        recent = (row for row in rows if time(since) <= (row.delivered_at or now) < now)
        return [
            row for row in recent if row.path and not plain.is_unsafe_path(row.path)
        ]

    log_paths = {
        plain.clean(row.path)
        for row in list_source_files("activitylog", "2026-10-05", sites | {None})
    }
    events = [
        record
        for record in tenant.records()
        if record.path in log_paths and record.path.endswith(".txt")
    ]
    tables = [
        ("Extract.ActivityLog", len(events), greatest(event.time for event in events))
    ]

    listing = list_source_files("snapshots", "2026-10-06T20", sites)
    latest = plain.newest(
        listing,
        lambda r: (r.site_luid, plain.file_type(r.path)),
        lambda r: plain.date_tuple(r.path),
    )
    latest_paths = {plain.clean(row.path) for row in latest}
    verified_paths = {
        path
        for path, _, status, size_matches, _ in parquet_integrity_check(tenant)
        if status in ("ok", "unreadable") and size_matches is not False
    }
    for entity_type in tenant.entity_types:
        files = [
            file
            for file in tenant.files_of(entity_type, suffix="")
            if file.path in latest_paths & verified_paths
        ]
        if plain.merge_column_types(readable(files)):
            watermark = greatest(plain.folder_hour(file.path) for file in files)
            tables.append(
                (f"snapshots.{entity_type}", len(plain.file_rows(files)), watermark)
            )
    reference_tables = (
        source
        for source in _bundle_sources(tenant, None)
        if source[0].startswith("reference.")
    )
    tables += [
        (name, n_rows, timestamp) for name, timestamp, n_rows in reference_tables
    ]
    return [table for table in tables if table[1]]


@result
def snapshot_split_tables(tenant):
    for entity_type in ("datasources", "subscriptions"):
        for pod in {
            plain.get_partition_value(file.path, "pod")
            for file in tenant.files_of(entity_type)
        } - {None}:
            files = filter_latest_snapshot(
                [
                    file
                    for file in tenant.files_of(entity_type)
                    if plain.get_partition_value(file.path, "pod") == pod
                ]
            )
            valid_files = readable(files)
            columns = plain.merge_column_types(valid_files)
            status = (
                "no_valid_file" if not valid_files else "ok" if columns else "conflict"
            )
            stats = (
                len(plain.file_rows(valid_files)),
                sorted(columns or ()),
                newest_hour(files),
            )
            yield entity_type, pod, status, len(valid_files), *(
                stats if status == "ok" else [None] * 3
            )


@result
def transform_incremental(tenant):
    lines = tenant.table("activity_lines")
    delivery_times = {
        line.path: line.delivered_at
        for line in sorted(lines, key=lambda line: line.delivered_at)
    }
    malformed_line_paths = [
        line.path
        for line in lines
        if line.line.strip(" \t\r\n") and plain.parse_object(line.line) is None
    ]
    paths = set()
    for run, cutoff in enumerate_run_cutoffs("09-26", "10-01", "10-01", "10-03", None):
        previous_paths, paths = set() if run in (1, 4) else paths, {
            path for path, timestamp in delivery_times.items() if timestamp < cutoff
        }
        new_paths, rows = paths - previous_paths, [
            record for record in tenant.records() if record.path in paths
        ]
        action = "rebuild" if run in (1, 4) else "append" if new_paths else "skip"
        n_with_user = sum(
            row.fields.get("actorUserLuid" if run < 4 else "initiatingUserLuid")
            is not None
            for row in rows
        )
        run_counts = (
            len(new_paths),
            sum(path in new_paths for path in malformed_line_paths),
            sum(row.path in new_paths for row in rows),
        )
        yield run, action, *run_counts, len(rows), n_with_user, greatest(
            row.time for row in rows
        )


@result
def table_compaction(tenant):
    for run, cutoff in enumerate_run_cutoffs("09-26", "10-01", None, None):
        records_by_day = {}
        for record in tenant.records(before=cutoff):
            records_by_day.setdefault(record.time and record.time.date(), []).append(
                record
            )
        for day, rows in records_by_day.items():
            yield run, day, len(rows), len({row.path for row in rows}), greatest(
                row.time for row in rows
            )
