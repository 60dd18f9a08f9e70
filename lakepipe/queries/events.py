"""Jobs that build typed tables from the event logs and check their data quality.

Jobs with a ``strict`` option fail on malformed lines when it is enabled, and quarantine them otherwise.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.analytics.sketches import estimate_field_cardinality
from lakepipe.filesystem import folder_name
from lakepipe.frames import map_in_parallel, create_local_frame, materialize, union_all
from lakepipe.functions.times import (
    END_OF_TIME,
    TimestampLike,
    timestamp_literal,
    from_micros,
)
from lakepipe.mappings import EventMapping, Field, Input, builtin
from lakepipe.mappings.stored import mappings_from_table
from lakepipe.operators import audits, discovery
from lakepipe.operators.mapping import map_events
from lakepipe.plans.daily_events import append_deliveries, describe_days
from lakepipe.plans.events import profile_columns, transform_events, transform_new_files
from lakepipe.queries.common import output_folder
from lakepipe.session import new_work_folder
from lakepipe.sinks.csv import read_csv
from lakepipe.sinks.plain_table import SMALL_FILE_BYTES, PlainTable
from lakepipe.sinks.table import Table
from lakepipe.sources.landing import LandedLogs, Landing
from lakepipe.sources.records import event_type, filter_by_type

log = logging.getLogger(__name__)

USER_FIELD_RUNS = (
    ("2026-09-26", "actorUserLuid"),
    ("2026-10-01", "actorUserLuid"),
    ("2026-10-01", "actorUserLuid"),
    ("2026-10-03", "initiatingUserLuid"),
    (END_OF_TIME, "initiatingUserLuid"),
)


def _table(
    spark: SparkSession,
    data_dir: str,
    mapping: EventMapping,
    strict: bool,
    out: str | None,
) -> Table:
    lines = Landing(spark, data_dir).lines
    return transform_events(
        lines, mapping, output_folder(spark, out, mapping.name), strict=strict
    ).table


def audit_events_table(
    spark: SparkSession, data_dir: str, *, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Build one audit table of login, logout, view and download events, normalizing their field names."""
    return _table(spark, data_dir, builtin.AUDIT_EVENTS, strict, out).read()


def background_jobs_table(
    spark: SparkSession, data_dir: str, *, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Build one wide table of background and bridge job events, coercing inconsistent JSON types."""
    return _table(spark, data_dir, builtin.BACKGROUND_JOBS, strict, out).read()


def view_requests_table(
    spark: SparkSession, data_dir: str, *, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Build a typed table of view interactions, the highest-volume event type, for performance and usage monitoring."""
    return _table(spark, data_dir, builtin.VIEW_REQUESTS, strict, out).read()


def login_analytics_table(
    spark: SparkSession, data_dir: str, *, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Build a table with the time, user and site of each login in ``*.json`` files."""
    return _table(spark, data_dir, builtin.LOGIN_ANALYTICS, strict, out).read()


def permission_changes_table(
    spark: SparkSession, data_dir: str, *, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Build a table of capability grants and denials, with actor and grantee, for access reviews."""
    return _table(spark, data_dir, builtin.PERMISSION_CHANGES, strict, out).read()


def activity_log_auto_table(
    spark: SparkSession, data_dir: str, *, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Write all event types to one table with an inferred schema, and return a profile of its columns."""
    return profile_columns(
        _table(spark, data_dir, builtin.ACTIVITY_LOG_AUTO, strict, out).read()
    )


def events_csv_export(
    spark: SparkSession, data_dir: str, *, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Export job events as CSV partitioned by event type, and read the exported data back."""
    return read_csv(
        spark,
        f"{_table(spark, data_dir, builtin.JOB_EVENTS_CSV, strict, out).root.uri}/csv",
    )


def unified_events_partitioned(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: TimestampLike = "2026-10-01",
    out: str | None = None,
) -> DataFrame:
    """Write logins and views as of ``first_run``, partitioned by event type, then overwrite only the view partition."""
    lines = Landing(spark, data_dir).lines
    folder = output_folder(spark, out, "unified_events")
    transform_events(
        lines.filter(F.col("delivered_at") < timestamp_literal(first_run)),
        builtin.UNIFIED_EVENTS,
        folder,
    )
    return transform_events(
        filter_by_type(lines, "View"), builtin.UNIFIED_EVENTS, folder
    ).table.read()


def transform_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[tuple[TimestampLike, str]] = USER_FIELD_RUNS,
    out: str | None = None,
) -> DataFrame:
    """Transform only unprocessed log files, and rebuild the table when its mapping changes.

    Each entry in ``runs`` pairs an exclusive delivery cutoff with the source field that identifies the event's user.
    """
    landing = Landing(spark, data_dir)
    folder = output_folder(spark, out, "user_events")
    rows = []
    for run, (cutoff, user_field) in enumerate(runs, 1):
        fields = (
            Field.parse("eventTime", "timestamp", "eventTime"),
            Field.parse("user_luid", "string", user_field),
        )
        mapping = EventMapping("user_events", (Input(fields=fields),), incremental=True)
        action, report = transform_new_files(
            LandedLogs(landing, cutoff), mapping, folder, keep=["path", "line_no"]
        )
        aggregates = (
            F.count("*"),
            F.count("user_luid"),
            F.unix_micros(F.max("eventTime")),
        )
        *table_counts, max_time_micros = (
            Table(spark, folder).read().agg(*aggregates).first()
        )
        run_metrics = (
            report.counts[name] for name in ("files_read", "bad_lines", "rows_written")
        )
        rows.append(
            (run, action, *run_metrics, *table_counts, from_micros(max_time_micros))
        )
    return create_local_frame(
        spark,
        rows,
        "run int, action string, files_read bigint, bad_lines bigint, rows_written bigint, row_count bigint,"
        " user_rows bigint, max_time timestamp",
    )


def table_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    runs: Sequence[TimestampLike] = ("2026-09-26", "2026-10-01", END_OF_TIME),
    small_bytes: int = SMALL_FILE_BYTES,
    out: str | None = None,
) -> DataFrame:
    """Append records to a plain Parquet table partitioned by day, then compact the resulting small files.

    Each run appends the records delivered between the previous cutoff and its own. Returns per-day statistics
    from a direct scan of the table after each run and after compaction.
    """
    lines = Landing(spark, data_dir).lines
    folder = output_folder(spark, out, "events_by_day")
    daily_stats = []
    for run, cutoff in enumerate([*runs, None], 1):
        table = PlainTable(spark, folder, ["event_day"])
        if cutoff is None:
            table.compact(small_bytes)
        else:
            append_deliveries(table, lines, cutoff)
        daily_stats.append(
            materialize(
                describe_days(table, small_bytes).select(F.lit(run).alias("run"), "*"),
                "days",
            )
        )
    return union_all(daily_stats)


def declared_mappings_run(
    spark: SparkSession, data_dir: str, *, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Write a table for each user-defined mapping, and return per-field counts of populated and lost values."""
    landing = Landing(spark, data_dir)
    folder = output_folder(spark, out, "mappings")
    mappings = mappings_from_table(landing.mapping_rows)
    # Scan the logs once. Each mapping then reads only the partitions for its own event types.
    required_lines = filter_by_type(
        landing.lines,
        *(type_name for mapping in mappings for type_name in mapping.event_types),
    )
    by_type = materialize(
        required_lines.select("path", "line_no", "line", event_type().alias("type")),
        "lines",
        ["type"],
    )

    def run_mapping(mapping: EventMapping) -> list[tuple]:
        path = f"{folder}/{folder_name(mapping.name)}"
        lines = by_type.filter(F.col("type").isin(mapping.event_types))
        result = transform_events(
            lines, mapping, path, strict=strict, count_fields=True
        )
        return [(mapping.name, *counts) for counts in result.yields]

    results = map_in_parallel(spark, run_mapping, mappings)
    return create_local_frame(
        spark,
        [row for rows in results for row in rows],
        "mapping_name string, event_type string, field_name string, column_type string,"
        " row_count bigint, filled bigint, lost bigint",
    )


def nested_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return content change events with their nested objects flattened into typed columns."""
    return map_events(
        Landing(spark, data_dir).lines, builtin.CONTENT_CHANGES, "path", "line_no"
    )


def latest_hour_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from each event type's latest delivered hour, with that hour as a column."""
    return map_events(
        Landing(spark, data_dir).lines, builtin.LATEST_HOUR, "path", "line_no"
    )


def log_line_audit(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Return data quality metrics for each log file, and write malformed lines to a quarantine table at ``out``."""
    findings = Table(spark, new_work_folder(spark, "line-findings"))
    findings.replace(audits.audit_lines(Landing(spark, data_dir).lines))
    quarantine = Table(spark, output_folder(spark, out, "quarantine"))
    write_result = quarantine.replace(
        findings.rejected().withColumnRenamed("detail", "line")
    )
    log.info("set %d bad lines aside at %s", write_result.rows, quarantine.root.uri)
    return audits.audit_files(findings.read(), quarantine.read())


def first_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a schema from one sample record per event type, and report the fields that the sample misses."""
    lines = Landing(spark, data_dir).lines.filter(builtin.TEXT_FILES.matches("path"))
    return discovery.sample_coverage(lines).filter(F.col("field_name") != "eventType")


def field_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field's JSON types to detect conflicts before they cause data loss in a mapping."""
    return discovery.profile_field_types(
        Landing(spark, data_dir).lines, event_type().alias("event_type")
    )


def field_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality to distinguish identifiers from categorical fields."""
    return estimate_field_cardinality(Landing(spark, data_dir).lines)


def log_field_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when fields were added to or removed from each event type.

    These schema changes cause a load to rebuild its table or reject the batch.
    """
    return discovery.field_delivery_stats(
        Landing(spark, data_dir).lines, event_type=event_type()
    )
