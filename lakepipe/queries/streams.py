"""Streaming jobs, each backfilled from the landing tables in delivery order.

Each delivery is a separate micro-batch, and the job is stopped and restarted between them. When rerun
with the same ``out``, a job resumes where it stopped and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.functions import paths
from lakepipe.mappings.builtin import JOB_TYPES
from lakepipe.operators.schema import conform_to_schema
from lakepipe.queries.common import output_folder
from lakepipe.sinks.table import Table
from lakepipe.sources.landing import Landing
from lakepipe.sources.records import filter_by_type, read_records
from lakepipe.streaming import jobs
from lakepipe.streaming.inbox import StreamJob, backfill


def _run_stream_to_table(
    job: StreamJob, df: DataFrame, batch_key: Column, out: str | None, schema: str
) -> DataFrame:
    table = Table(df.sparkSession, output_folder(df.sparkSession, out, job.__name__))
    backfill(job, table, df, batch_key)
    return conform_to_schema(table.read(if_missing=schema), schema)


def stream_event_ingest(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Ingest log lines into a typed event table with exactly-once semantics."""
    schema = (
        "path string, line_no bigint, eventType string, eventTime timestamp, eventProcessedTime timestamp,"
        " siteLuid string, actorUserLuid string, eventOutcome string, folder_hour timestamp"
    )
    return _run_stream_to_table(
        jobs.ingest_events,
        Landing(spark, data_dir).lines,
        F.trunc("delivered_at", "week"),
        out,
        schema,
    )


def stream_append_high_water(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Append each day's view events above the table's event-time high-water mark, and count the late events."""
    views_df = read_records(
        filter_by_type(Landing(spark, data_dir).lines, "View"),
        eventTime="timestamp",
        resourceId="string",
    )
    schema = "path string, line_no bigint, eventTime timestamp, resourceId string, batch_day date"
    daily_views_df = conform_to_schema(
        views_df.withColumn("batch_day", F.to_date("delivered_at")), schema
    )
    return _run_stream_to_table(
        jobs.append_above_mark, daily_views_df, F.col("batch_day"), out, schema
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain hourly counts of deduplicated events per site and event type."""
    schema = (
        "hour_start timestamp, site_luid string, event_type string, events bigint, failures bigint,"
        " last_event timestamp"
    )
    return _run_stream_to_table(
        jobs.hourly_activity,
        Landing(spark, data_dir).lines,
        F.trunc("delivered_at", "week"),
        out,
        schema,
    )


def stream_job_status(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain each job's latest state, handling late, duplicate and out-of-order events."""
    lines_df = filter_by_type(Landing(spark, data_dir).lines, *JOB_TYPES)
    schema = "job_luid string, first_seen timestamp, last_seen timestamp, last_state string, is_finished boolean"
    return _run_stream_to_table(
        jobs.job_status, lines_df, F.trunc("delivered_at", "week"), out, schema
    )


def stream_snapshot_refresh(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain the table of current projects, overwriting a site's rows only when a newer snapshot arrives."""
    projects_df = Landing(spark, data_dir).snapshot_rows("projects")
    schema = (
        "id bigint, luid string, name string, parent_project_id bigint, owner_id bigint, siteLuid string,"
        " snapshot_hour timestamp"
    )
    return _run_stream_to_table(
        jobs.refresh_snapshot,
        projects_df,
        F.trunc(paths.folder_hour("path"), "week"),
        out,
        schema,
    )
