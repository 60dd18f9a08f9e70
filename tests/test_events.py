"""Tests for transforming log lines into typed tables. The malformed lines are synthetic."""

import csv
import json
import os
from dataclasses import replace

import pytest

from lakepipe import queries
from lakepipe.errors import BadLinesError, SettingsError
from lakepipe.mappings import EventMapping, Field, FilePattern, Input, builtin
from lakepipe.mappings.stored import mapping_from_document, mapping_to_document
from lakepipe.operators.mapping import map_events
from lakepipe.plans.events import profile_columns, transform_events, transform_new_files
from lakepipe.sinks.documents import KeyValueStore
from lakepipe.sinks.table import Table
from lakepipe.sources.folders import FileTree
from lakepipe.sources.landing import Landing
from lakepipe.sources.records import read_records
from tests import plain, samples
from tests.helpers import assert_rows, log_lines, rows, time, write_tree

FIELDS = (Field("kind", is_file_type=True), Field.parse("n", "int", "n"))
NUMBERS = EventMapping("numbers", (Input(fields=FIELDS),))
AUTO = EventMapping("auto", (Input(),), discover="all")
INTERNAL_COLUMN_NAMES = [
    "_kept",
    "_rejected",
    "_write",
    "__end_of_text__",
    "_path",
    "_line_no",
    "_run",
    "_delivered_at",
]


def test_read_records_accepts_only_valid_json_objects(spark):
    valid = [
        '{"n": 1}',
        ' {"n": 0, "n": 2}\r',
        '{"n": 3, "other": {"n": [4]}}',
        '{"n": 5, "n": null}',
    ]
    malformed = [
        '{"n": 1} x',
        '{"n": 1},{"n": 1}',
        '{"n": 1}]}',
        '{"n": 1,}',
        '{"n": 1, "x": 01}',
        '{"n": 1, "x": "\t"}',
    ]
    lines_df = log_lines(
        spark, {"a": [*valid, *malformed, '{"n": 1', '[{"n": 1}]', "null", "", " "]}
    )
    assert_rows(
        read_records(lines_df, n="bigint").select("n"), [(1,), (2,), (3,), (None,)]
    )


def test_long_value_is_not_truncated(spark):
    note = "é" * 21_000_000
    lines_df = log_lines(spark, {"a": [f'{{"note": "{note}"}}']})
    assert rows(read_records(lines_df, note="string").select("note")) == [(note,)]


def test_malformed_lines_are_counted_and_quarantined(spark, tmp_path):
    lines_df = log_lines(
        spark, {"eventType=A/1": [{"n": 1}, "", "{oops"], "eventType=B/2": [{"n": "x"}]}
    )
    result = transform_events(lines_df, NUMBERS, str(tmp_path))
    assert_rows(result.table.read(), [("A", 1), ("B", None)])
    assert_rows(result.table.rejected(), [("eventType=A/1", 3, "{oops")])
    assert result.report.status == "degraded"
    assert result.report.counts == {"files_read": 2, "rows_written": 2, "bad_lines": 1}


def test_strict_mode_fails_on_malformed_line_and_preserves_existing_table(
    spark, tmp_path
):
    table = transform_events(
        log_lines(spark, {"a": [{"n": 1}, " "]}), NUMBERS, str(tmp_path), strict=True
    ).table
    with pytest.raises(BadLinesError, match="first at b:2"):
        transform_events(
            log_lines(spark, {"b": [{"n": 2}, "oops"]}),
            NUMBERS,
            str(tmp_path),
            strict=True,
        )
    assert_rows(table.read(), [("", 1)])
    assert table.unreferenced() == []


def test_file_counts_as_read_without_its_first_line(spark, tmp_path):
    lines_df = log_lines(spark, {"a": [{"n": 1}, {"n": 2}]}).filter("line_no > 1")
    assert (
        transform_events(lines_df, NUMBERS, str(tmp_path)).report.counts["files_read"]
        == 1
    )


def test_rerun_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    mapping = replace(NUMBERS, partition_by=("kind",))
    initial_files = {
        "eventType=a b%/1": [{"n": 1}, "{oops"],
        "eventType=007/1": [{"n": 2}],
        "untyped": [{"n": 3}],
    }
    transform_events(log_lines(spark, initial_files), mapping, str(tmp_path))
    result = transform_events(
        log_lines(spark, {"eventType=a b%/2": [{"n": 4}]}), mapping, str(tmp_path)
    )
    for df in (
        result.table.read(),
        spark.read.parquet(str(tmp_path)).select("kind", "n"),
    ):
        assert_rows(df, [("a b%", 4), ("007", 2), (None, 3)])


def test_incremental_transform_reads_only_new_files_and_batches_with_changed_files(
    spark, tmp_path
):
    mapping = replace(AUTO, time_fields=(), incremental=True)
    path = str(tmp_path / "table")

    def ingest_and_count_files(files, mtime, mapping=mapping):
        root = write_tree(tmp_path / "logs", files)
        for name in files:
            os.utime(f"{root}/{name}", (mtime, mtime))
        return transform_new_files(FileTree(spark, root), mapping, path).report.counts[
            "files_read"
        ]

    initial_files = {"first": '{"a": 1}\n{oops', "beside it": "{}"}
    assert [ingest_and_count_files(initial_files, mtime=10) for _ in range(2)] == [2, 0]
    assert (
        ingest_and_count_files({"back-dated, with a new field": '{"b": 2}'}, mtime=5)
        == 1
    )
    assert_rows(
        Table(spark, path).read().select("a", "b"),
        [("1", None), (None, None), (None, "2")],
    )
    assert ingest_and_count_files({"first": '{"a": 4}'}, mtime=30) == 2
    assert_rows(Table(spark, path).read().select("a"), [("4",), (None,), (None,)])
    assert Table(spark, path).rejected().isEmpty()
    assert (
        ingest_and_count_files(
            {"last": '{"a": 5}'}, mtime=40, mapping=replace(mapping, type_field="kind")
        )
        == 4
    )
    assert_rows(
        Table(spark, path).read().select("a"), [("4",), (None,), (None,), ("5",)]
    )


def test_any_json_key_can_be_stored_as_column(spark, tmp_path):
    keys = sorted(
        [
            "",
            " ",
            "a b",
            "a,b;{}()=",
            "a\nb",
            "path",
            "line",
            "record",
            "_type",
            "*",
            "ü",
            *INTERNAL_COLUMN_NAMES,
        ]
    )
    table = transform_events(
        log_lines(spark, {"a": [dict(zip(keys, keys)), "{oops"]}), AUTO, str(tmp_path)
    ).table
    assert_rows(table.rejected(), [("a", 2, "{oops")])
    assert_rows(table.read(), [("", *keys)])
    profile_df = profile_columns(table.read()).select("column_name", "filled_rows")
    assert_rows(profile_df, [(key, 1) for key in ["eventType", *keys]])


def test_wide_load_columns_match_record_keys(spark, tmp_path):
    record = {name: name for name in INTERNAL_COLUMN_NAMES} | {
        "eventTime": "2026-09-25"
    }
    line = {
        "line_no": 1,
        "line": json.dumps(record),
        "delivered_at": time("2026-09-25"),
    }
    lines = [
        line | {"path": f"eventType={event_type}/a"}
        for event_type in ("Login", "view_http_request")
    ]
    folder = samples.write_tables(tmp_path, {"activity_lines": lines})
    runs = ["2026-09-26"]
    for job in (queries.load_strict_replace, queries.load_strict_append):
        job(spark, folder, runs=runs, out=str(tmp_path / job.__name__))
        stored_df = Table(spark, str(tmp_path / job.__name__ / "Extract/logins")).read()
        assert stored_df.drop("eventTime").first().asDict() == {
            name: name for name in INTERNAL_COLUMN_NAMES
        }
    rebuilt_df = queries.load_append_rebuild(spark, folder, runs=runs)
    assert_rows(rebuilt_df, [(lines[1]["path"], 1, time("2026-09-25"), None, 1)])


def test_csv_output_round_trips_through_standard_reader(spark, tmp_path):
    note = ' a,"b"\\\r\nc '
    event = {
        "eventTime": "2026-10-01T00:00:00.123456789-05:00",
        "duration": 3.9,
        "notes": note,
    }
    transform_events(
        log_lines(spark, {"eventType=bridge_job/a": [event]}),
        builtin.JOB_EVENTS_CSV,
        str(tmp_path),
    )
    (csv_path,) = tmp_path.glob("csv/*/by_eventType=bridge_job/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [
            [
                "eventTime",
                "eventType",
                "jobLuid",
                "eventState",
                "objName",
                "duration",
                "notes",
            ],
            [event["eventTime"], "bridge_job", "", "", "", "3", note],
        ]


def test_schema_discovery_treats_keys_literally_and_scans_all_records(spark):
    first_record = {
        "id": 1,
        "Id": 2,
        "a.b": "x",
        "at": "2026-10-01T00:00Z",
        "day": "2026-10-01",
        "eventType": "other",
    }
    lines_df = log_lines(
        spark, {"eventType=A/1": [first_record, {"at": " ", "`late`": True}]}
    )
    mapped_df = map_events(lines_df, AUTO)
    assert mapped_df.columns == ["eventType", "Id", "`late`", "a.b", "at", "day", "id"]
    expected = [
        ("A", "2", None, "x", time("2026-10-01"), "2026-10-01", "1"),
        ("A", None, "true", *[None] * 4),
    ]
    assert_rows(mapped_df, expected)
    assert "`late`" not in map_events(lines_df, replace(AUTO, discover="first")).columns


def test_event_type_defaults_to_input_type_when_missing_from_path(spark):
    mapping = EventMapping(
        "m", (Input("Assumed", FIELDS, FilePattern("old")),), type_field="topic"
    )
    lines_df = log_lines(
        spark, {"old/1": [{"n": 1}], "old/topic=T/2": [{"n": 2}], "new/3": [{"n": 3}]}
    )
    assert_rows(map_events(lines_df, mapping), [("Assumed", 1), ("T", 2)])


def test_line_produces_one_row_per_matching_input(spark):
    typed_inputs = [Input(f"T{i}", FIELDS) for i in range(50)]
    overlapping_inputs = [
        Input("T1", FIELDS),
        Input("T1", FIELDS, FilePattern(name="b")),
        Input(None, FIELDS, FilePattern("x")),
    ]
    paths = ["eventType=T1/a", "x/eventType=T1/b", "eventType=T49/a", "eventType=T50/a"]
    lines_df = log_lines(spark, {path: [{"n": i}] for i, path in enumerate(paths)})
    mapped_df = map_events(
        lines_df, EventMapping("m", (*typed_inputs, *overlapping_inputs))
    )
    assert_rows(mapped_df, [("T1", 0)] * 2 + [("T1", 1)] * 4 + [("T49", 2)])


def test_warns_when_typed_column_has_different_sources():
    (warning,) = builtin.AUDIT_EVENTS.warnings()
    assert "event_time" in warning and "created_at, eventTime, timestamp" in warning
    assert builtin.BACKGROUND_JOBS.warnings() == []


@pytest.mark.parametrize(
    "change",
    [
        {"inputs": ()},
        {"format": "xml"},
        {"select": "x"},
        {"partition_by": ("x",)},
        {"incremental": True, "discover": "all"},
    ],
)
def test_invalid_mappings_are_rejected(change):
    with pytest.raises(SettingsError):
        replace(NUMBERS, **change)


def test_mapping_serialization_round_trip(spark, odd_tables):
    lines_df = Landing(spark, odd_tables).lines
    mapping = builtin.CONTENT_CHANGES
    deserialized = mapping_from_document(mapping_to_document(mapping))
    assert_rows(map_events(lines_df, deserialized), rows(map_events(lines_df, mapping)))


def test_coverage_report_writes_mapping_for_all_stored_event_types(
    spark, odd_tables, tmp_path
):
    event_types = sorted(
        row[0]
        for row in rows(
            queries.event_type_coverage(spark, odd_tables, out=str(tmp_path))
        )
    )
    mapping = mapping_from_document(KeyValueStore(spark, str(tmp_path)).entries())
    assert (
        mapping.discover == "all"
        and [source.event_type for source in mapping.inputs] == event_types
    )


def test_line_audit_quarantines_exactly_the_malformed_lines(
    spark, odd_tables, tmp_path
):
    queries.log_line_audit(spark, odd_tables, out=str(tmp_path))
    non_blank = (
        line
        for line in plain.tenant(odd_tables).table("activity_lines")
        if line.line.strip()
    )
    malformed = [
        (line.path, line.line_no, line.line)
        for line in non_blank
        if plain.parse_object(line.line) is None
    ]
    assert_rows(Table(spark, str(tmp_path)).read(), malformed)
