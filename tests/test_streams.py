"""Tests for streaming jobs across restarts and batch replays."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakepipe.sinks.table import Table
from lakepipe.sources.folders import stream_lines
from lakepipe.sources.landing import SCHEMAS
from lakepipe.sources.records import read_records
from lakepipe.streaming import jobs
from lakepipe.streaming.batches import process_available
from lakepipe.streaming.inbox import backfill, read_inbox
from tests.helpers import assert_rows, log_lines, time, write_tree


class CrashAfterWrite(Table):
    """A table that fails the stream after rows are committed but before Spark checkpoints the batch."""

    def commit_append(self, *args, **kwargs):
        super().commit_append(*args, **kwargs)
        raise OSError("stopped")


def make_event(state, at):
    return {"jobLuid": "j", "eventState": state, "eventTime": at}


def above_mark(lines, table, checkpoint):
    return jobs.append_above_mark(
        read_records(lines, eventTime="timestamp"), table, checkpoint
    )


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (jobs.ingest_events, ["line_no"], [(1,), (1,), (2,), (3,)]),
        (
            above_mark,
            ["eventTime"],
            [(time("2026-10-02"),), (time("2026-10-02T00:05"),)],
        ),
        (
            jobs.hourly_activity,
            ["hour_start", "events"],
            [(time("2026-10-02"), 2), (time("2026-09-01"), 1)],
        ),
        (
            jobs.job_status,
            ["first_seen", "last_state", "is_finished"],
            [(time("2026-09-01"), "Success", True)],
        ),
        (jobs.refresh_snapshot, ["line_no"], [(1,), (1,), (2,), (3,)]),
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, job, columns, expected):
    inbox, table_path, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "table", "checkpoint")
    )

    def deliver_events(name, *events):
        log_lines(spark, {f"eventType=bridge_job/{name}": events}).write.parquet(
            f"{inbox}/{name}"
        )
        return read_inbox(spark, inbox, SCHEMAS["activity_lines"])

    started = make_event("Started", "2026-10-02")
    process_available(
        job(deliver_events("first", started), Table(spark, table_path), checkpoint)
    )
    stream = deliver_events(
        "second",
        started,
        make_event("Success", "2026-10-02T00:05"),
        make_event("Queued", "2026-09-01"),
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        process_available(job(stream, CrashAfterWrite(spark, table_path), checkpoint))
    process_available(job(stream, Table(spark, table_path), checkpoint))
    assert_rows(Table(spark, table_path).read().select(columns), expected)


def test_raw_log_files_are_ingested_exactly_once_on_arrival(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    logs = tmp_path / "logs"
    for name in ("a", "b"):
        # The second line is intentionally malformed.
        write_tree(
            logs,
            {
                f"eventType=View/{name}.txt": json.dumps({"siteLuid": name}) + "\n{",
                f"{name}.parquet": "x",
            },
        )
        # Backdate the second file so its modification time is years before the first file's.
        os.utime(logs / f"eventType=View/{name}.txt", (0, {"a": 1e9, "b": 1e8}[name]))
        process_available(
            jobs.ingest_events(
                stream_lines(spark, str(logs)), table, str(tmp_path / "checkpoint")
            )
        )
    assert_rows(
        table.read().select("eventType", "siteLuid"), [("View", "a"), ("View", "b")]
    )
    assert_rows(
        table.rejected(), [(f"eventType=View/{name}.txt", 2, "{") for name in "ab"]
    )


def test_backfill_resumes_after_failure_and_ingests_new_files(spark, tmp_path):
    first, second, late = (
        log_lines(spark, {name: [{}]}, delivered=day)
        for name, day in (
            ("first", "2026-10-01"),
            ("second", "2026-10-02"),
            ("late", "2026-10-01"),
        )
    )
    table = Table(spark, str(tmp_path))
    day = F.to_date("delivered_at")
    with pytest.raises(StreamingQueryException, match="stopped"):
        backfill(
            jobs.ingest_events,
            CrashAfterWrite(spark, str(tmp_path)),
            first.union(second),
            day,
        )
    assert [
        backfill(jobs.ingest_events, table, first.union(second).union(late), day)
        for _ in range(2)
    ] == [2, 0]
    assert_rows(table.read().select("path"), [("first",), ("second",), ("late",)])


def feed_events(job, table, path, *events):
    backfill(job, table, log_lines(table.spark, {path: events}), F.lit(1))


def corrupt_files(folder, pattern):
    """Overwrite matching files with invalid data so that any attempt to read them fails."""
    files = list(folder.rglob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"spoilt on purpose")


@pytest.mark.parametrize(
    ("job", "column", "value"),
    [(jobs.hourly_activity, "events", 2), (jobs.job_status, "last_state", "B")],
)
def test_batch_reads_only_affected_partitions_and_deduplicates_late_events(
    spark, tmp_path, job, column, value
):
    table = Table(spark, str(tmp_path))
    early_event = make_event("A", "2026-09-01")
    feed_events(
        job,
        table,
        "eventType=bridge_job/1",
        early_event,
        make_event("A", "2026-10-20") | {"jobLuid": "other"},
    )
    corrupt_files(tmp_path, "day=2026-10-20/*.parquet")
    feed_events(
        job, table, "eventType=bridge_job/2", early_event, make_event("B", "2026-09-01")
    )
    assert_rows(table.read().filter("day = '2026-09-01'").select(column), [(value,)])


def test_newer_snapshot_overwrites_site_without_reading_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    initial_files = {f"siteLuid={site}/y=1/f": ["old"] for site in "ab"}
    backfill(jobs.refresh_snapshot, table, log_lines(spark, initial_files), F.lit(1))
    old_segments = table.version().segments
    corrupt_files(tmp_path, "snapshot=*/*.parquet")
    feed_events(jobs.refresh_snapshot, table, "siteLuid=a/y=2/f", "new")
    (new_segment,) = (
        segment for segment in table.version().segments if segment not in old_segments
    )
    assert_rows(
        table.read_segments(table.version().schema, [new_segment]).select(
            "siteLuid", "line"
        ),
        [("a", "new")],
    )
    assert len(table.version().segments) == len(list(tmp_path.rglob("snapshot=*"))) == 2


def test_stream_compacts_table_and_backfill_cleans_up_inbox(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakepipe.streaming.batches.COMPACT_AT", 3)
    table = Table(spark, str(tmp_path))
    assert (
        backfill(
            jobs.ingest_events,
            table,
            log_lines(spark, {"a": [{}] * 4}),
            F.col("line_no"),
        )
        == 4
    )
    assert [segment.rows for segment in table.version().segments] == [3, 1]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("_write=*/**/*.parquet")
        )
        == 4
    )
    assert not list(tmp_path.glob("_stream/inbox/*"))
