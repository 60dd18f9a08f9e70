"""Streaming job definitions.

Each takes a stream, a table and a checkpoint folder, and returns a writer for the caller to start
with a trigger of their choice. No job drops late-arriving rows unless that is its purpose.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lakepipe.analytics.activity import is_failure
from lakepipe.analytics.jobs import TERMINAL_STATE_KEYWORDS, get_job_events
from lakepipe.frames import (
    collect_at_most,
    create_local_frame,
    union_all,
    with_columns_once,
)
from lakepipe.functions import paths
from lakepipe.functions.paths import SITE_KEY
from lakepipe.functions.text import contains_any, null_to_empty
from lakepipe.mappings import EventMapping, builtin
from lakepipe.operators.increments import is_above_watermark
from lakepipe.operators.mapping import MappedLines
from lakepipe.sinks.table import MAX_PARTITIONS, Segment, Table
from lakepipe.sources.records import event_type, line_digest, read_records
from lakepipe.streaming.batches import (
    Progress,
    cached,
    build_idempotent_writer,
    compact_and_vacuum,
)

log = logging.getLogger(__name__)


def ingest_events(
    lines: DataFrame,
    table: Table,
    checkpoint: str,
    mapping: EventMapping = builtin.EVENT_SUMMARY,
) -> DataStreamWriter:
    """Map and append every record with its path, line number and folder hour, and quarantine bad lines."""
    lines_with_date = with_columns_once(lines, {"date_tuple": paths.date_tuple("path")})
    folder_hour = paths.partition_hour(F.col("date_tuple")).alias("folder_hour")

    def append_batch(batch: DataFrame, progress: Progress) -> None:
        write_result = table.commit_append(table.stage(batch), progress)
        log.info(
            "ingested %d records and set %d bad lines aside",
            write_result.rows,
            write_result.rejected,
        )

    rows = MappedLines(lines_with_date, mapping).rows_and_rejects(
        "path", "line_no", folder_hour
    )
    return build_idempotent_writer(rows, table, checkpoint, append_batch)


def append_above_mark(
    rows: DataFrame, table: Table, checkpoint: str, field: str = "eventTime"
) -> DataStreamWriter:
    """Run the append load as a stream: each batch appends the rows above the table's high watermark for ``field``.

    All other rows are dropped and counted in the ``dropped_rows`` table property.
    """

    def append_batch(batch: DataFrame, progress: Progress) -> None:
        input_metrics = Observation()
        new_rows = batch.observe(input_metrics, F.count("*").alias("rows")).filter(
            is_above_watermark(batch, field, table.high_water(field))
        )
        staged_write = table.stage(new_rows, track=field)
        dropped_count = input_metrics.get["rows"] - staged_write.rows
        previous_dropped_count = table.version().properties.get("dropped_rows", 0)
        table.commit_append(
            staged_write,
            progress | {"dropped_rows": previous_dropped_count + dropped_count},
        )
        log.info(
            "appended %d rows and dropped %d that were not above the mark",
            staged_write.rows,
            dropped_count,
        )

    return build_idempotent_writer(rows, table, checkpoint, append_batch)


def hourly_activity(
    lines: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Maintain deduplicated event and failure counts and the latest event time per hour, site and event type.

    A duplicate can arrive arbitrarily late but has the original's event time. All event digests are therefore stored
    in a separate table partitioned by day, and a batch reads only the days it has events for. The stream is stateless.
    """
    dedup_table = Table(table.spark, f"{table.root.uri}/_seen")
    records = read_records(lines, eventTime="timestamp", eventOutcome="string").filter(
        F.col("eventTime").isNotNull()
    )
    derived_columns = {
        "event_type": event_type(),
        "digest": line_digest(),
        "failed": is_failure(),
        "day": F.to_date("eventTime"),
    }
    events = records.withColumns(derived_columns).select(
        F.struct("site_luid").alias("site"), "eventTime", *derived_columns
    )

    def aggregate_counts(*counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("events", "failures"))
        hourly_groups = union_all(counts).groupBy(
            "day", "hour_start", "site_luid", "event_type"
        )
        return hourly_groups.agg(*sums, F.max("last_event").alias("last_event"))

    def write_new_events(batch: DataFrame, progress: Progress) -> list[Segment]:
        """Append unseen events to the dedup table and return their segments. A replay reuses the committed ones."""
        if not progress.items() <= dedup_table.version().properties.items():
            compact_and_vacuum(dedup_table)
            with cached(batch.distinct()) as distinct_events:
                existing_events = dedup_table.read_segments(
                    batch.schema, dedup_table.segments_in(distinct_events.select("day"))
                )
                new_events = distinct_events.join(
                    existing_events, ["site", "event_type", "digest"], "left_anti"
                )
                staged_write = dedup_table.stage(
                    new_events.hint("rebalance", "day"), ["day"]
                )
            dedup_table.commit_append(
                staged_write, progress | {"newest": staged_write.folder}
            )
        version = dedup_table.version()
        return [
            segment
            for segment in version.segments
            if segment.folder.startswith(version.properties["newest"])
        ]

    def merge_batch(batch: DataFrame, progress: Progress) -> None:
        segments = write_new_events(batch, progress)
        counts = dedup_table.read_segments(batch.schema, segments).select(
            "day",
            F.date_trunc("hour", "eventTime").alias("hour_start"),
            null_to_empty("site.site_luid").alias("site_luid"),
            "event_type",
            F.lit(1).cast("bigint").alias("events"),
            F.col("failed").cast("bigint").alias("failures"),
            F.col("eventTime").alias("last_event"),
        )
        affected_days = create_local_frame(
            table.spark, [segment.partition for segment in segments], "day string"
        )
        table.merge(counts, "day", aggregate_counts, progress, affected_days)

    return build_idempotent_writer(events, table, checkpoint, merge_batch)


def job_status(lines: DataFrame, table: Table, checkpoint: str) -> DataStreamWriter:
    """Upsert one row per job with its first and last event times, its latest state, and whether it is finished.

    The table is partitioned by the day of each job's first event. Spark's keyed state tracks every day a job has
    events on, and thus the partitions its row may be in. A batch reads and rewrites only those, never the full table.
    """
    latest_event = F.max(F.struct("eventTime", "eventState"))
    events_by_job = get_job_events(lines).groupBy("job_luid")
    statuses = events_by_job.agg(
        F.min("eventTime").alias("first_seen"),
        latest_event["eventTime"].alias("last_seen"),
        latest_event["eventState"].alias("last_state"),
        contains_any(
            null_to_empty(latest_event["eventState"]), *TERMINAL_STATE_KEYWORDS
        ).alias("is_finished"),
        F.to_date(F.min("eventTime")).alias("day"),
        F.collect_set(F.to_date("eventTime")).alias("days"),
    )

    def upsert_batch(batch: DataFrame, progress: Progress) -> None:
        def merge_statuses(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, "job_luid", "left_anti").unionByName(
                updates_df
            )

        with cached(batch):
            table.merge(
                batch.drop("days"),
                "day",
                merge_statuses,
                progress,
                batch.select(F.explode("days")),
            )

    return build_idempotent_writer(
        statuses, table, checkpoint, upsert_batch
    ).outputMode("update")


def refresh_snapshot(
    rows: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Maintain each site's latest snapshot: a newer one replaces it, and rows with the same date are appended.

    Each snapshot is a partition keyed by site and date, so partition values alone determine which rows to write
    and which partitions to drop. No stored rows are read or joined, and a large site is written by many tasks.
    """
    rows_with_date = with_columns_once(
        rows, {SITE_KEY: paths.site("path"), "date_tuple": paths.date_tuple("path")}
    )
    date_key = F.format_string(
        "%09d-%09d-%09d-%09d", *(F.col("date_tuple")[index] for index in range(4))
    )
    snapshot_rows = rows_with_date.withColumns(
        {
            "snapshot_hour": paths.partition_hour(F.col("date_tuple")),
            "snapshot": F.concat_ws("_", F.sha1(SITE_KEY), date_key),
        }
    ).drop("path", "date_tuple")

    def write_latest_snapshots(batch: DataFrame, progress: Progress) -> None:
        segments = table.version().segments
        incoming_snapshots = collect_at_most(
            batch.groupBy(SITE_KEY).agg(F.max("snapshot")),
            MAX_PARTITIONS,
            "sites in a batch",
        )
        snapshot_names = sorted(
            [
                *(name for _, name in incoming_snapshots),
                *(segment.partition[0] for segment in segments),
            ]
        )
        latest_snapshots = set(
            {name.partition("_")[0]: name for name in snapshot_names}.values()
        )
        latest_rows = batch.filter(
            F.col("snapshot").isin(
                [name for _, name in incoming_snapshots if name in latest_snapshots]
            )
        )
        stale_segments = [
            segment
            for segment in segments
            if segment.partition[0] not in latest_snapshots
        ]
        table.commit_append(
            table.stage(latest_rows.hint("rebalance", "snapshot"), ["snapshot"]),
            progress,
            stale_segments,
        )

    return build_idempotent_writer(
        snapshot_rows, table, checkpoint, write_latest_snapshots
    )
