"""Tests for write modes, watermarks, retention, exports and publishing."""

import logging
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakepipe.errors import ExportError, SchemaDriftError, SettingsError
from lakepipe.frames import create_local_frame
from lakepipe.mappings import builtin
from lakepipe.plans.export import Destination, export
from lakepipe.plans.load import Target, run_load
from lakepipe.plans.manifest import Manifest, ManifestEntry
from lakepipe.plans.publish import publish
from lakepipe.plans.tables import (
    FromDropFolder,
    FromManifest,
    FromMappings,
    SourceBatch,
    TableSpec,
    required_types,
)
from lakepipe.plans.verify import compare_copy
from lakepipe.sources.blobs import read_drop_folder
from tests.helpers import assert_rows, parquet_bytes, time, write_tree

APPEND = TableSpec("events", "append", increment_field="id")
SNAPSHOT = TableSpec("users", "snapshot")


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture
def copy(spark, tmp_path):
    return Destination(spark, "copy", str(tmp_path / "copy"))


def with_region_column(df):
    return df.withColumn("region", F.lit("north"))


def summary(result):
    return result.outcome, result.rows_written, result.row_count, result.mark


@pytest.mark.parametrize(
    "change",
    [
        {"mode": "merge"},
        {"increment_field": None},
        {"schema": "a.b"},
        {"mode": "replace", "retention_days": 1},
    ],
)
def test_rejects_invalid_table_specs(change):
    with pytest.raises(SettingsError):
        replace(APPEND, **change)


def test_append_resumes_from_table_watermark_and_is_idempotent(spark, target):
    assert summary(target.load(APPEND, spark.range(3))) == ("first_load", 3, 3, 2)
    reopened_target = Target(spark, target.root.uri)
    assert summary(reopened_target.load(APPEND, spark.range(5))) == (
        "appended",
        2,
        5,
        4,
    )
    assert summary(reopened_target.load(APPEND, spark.range(5))) == (
        "unchanged",
        0,
        5,
        4,
    )
    assert target.table(APPEND.full_name).version().number == 2


def test_schema_drift_rebuilds_on_append_and_fails_on_strict_append(
    spark, target, caplog
):
    target.load(APPEND, spark.range(3))
    with pytest.raises(SchemaDriftError, match=r"region \(added\)"):
        target.load(
            replace(APPEND, mode="strict_append"), with_region_column(spark.range(5))
        )
    assert target.mark(APPEND) == 2
    assert summary(target.load(APPEND, with_region_column(spark.range(5)))) == (
        "rebuilt",
        5,
        5,
        4,
    )
    assert "region (added)" in caplog.text


def test_type_change_is_schema_drift_but_width_change_is_not(spark, target):
    spec = TableSpec("t", "strict_replace")
    results = [
        target.attempt(
            spec, SourceBatch(spark.range(1).select(F.col("id").cast(dtype)))
        )
        for dtype in ("bigint", "smallint", "string")
    ]
    assert [result.outcome for result in results] == ["replaced", "replaced", "refused"]


def test_strict_replace_validates_schema_before_any_table_is_written(spark, target):
    strict_spec = TableSpec(
        "strict", "strict_replace", SourceBatch(with_region_column(spark.range(1)))
    )
    target.load(strict_spec, spark.range(1))
    with pytest.raises(SchemaDriftError):
        run_load(
            target,
            [TableSpec("other", source=SourceBatch(spark.range(1))), strict_spec],
        )
    assert target.table_names() == ["Extract.strict"]


def test_failed_load_preserves_rows_and_watermark_without_blocking_other_tables(
    spark, target
):
    target.load(SNAPSHOT, spark.range(2), time("2026-10-01"))
    bad_batch = SourceBatch(
        spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
        time("2026-10-02"),
    )
    results = run_load(
        target,
        [
            replace(SNAPSHOT, source=bad_batch),
            replace(APPEND, source=SourceBatch(spark.range(1))),
        ],
    )
    assert list(map(summary, results)) == [
        ("failed", 0, 2, time("2026-10-01")),
        ("first_load", 1, 1, 0),
    ]
    assert target.summaries() == [
        ("Extract.events", {"id": "bigint"}, 1, 0),
        ("Extract.users", {"id": "bigint"}, 2, time("2026-10-01")),
    ]


def test_snapshot_without_timestamp_loads_and_preserves_watermark(spark, target):
    watermark = time("2026-10-01")
    target.load(SNAPSHOT, spark.range(1), watermark)
    assert summary(target.load(SNAPSHOT, spark.range(2), watermark)) == (
        "skipped",
        0,
        1,
        watermark,
    )
    assert summary(target.load(SNAPSHOT, spark.range(3))) == (
        "replaced",
        3,
        3,
        watermark,
    )


def test_missing_sources_are_skipped_with_a_warning(spark, target, tmp_path, caplog):
    folder = str(tmp_path / "transformed")
    Manifest(spark, folder).merge({"gone": ManifestEntry(1, "2026-10-01T00:00:00Z", 5)})
    sources = {
        "gone": FromManifest(folder),
        "unlisted": FromManifest(folder),
        "unmapped": FromMappings(folder, (builtin.AUDIT_EVENTS,)),
        "undropped": FromDropFolder(f"{folder}/drop"),
    }
    with caplog.at_level(logging.WARNING):
        results = run_load(
            target, [TableSpec(name, source=source) for name, source in sources.items()]
        )
    assert [result.outcome for result in results] == ["skipped"] * 4
    assert all(f"{name} is skipped" in caplog.text for name in sources)


def test_drop_folder_files_are_unioned_by_name(spark, target, tmp_path, caplog):
    files = {
        "a.parquet": parquet_bytes(id=[1], amount=[2]),
        "b.csv": "amount,note\n2.5,x\n",
        "deep/c.csv": "id\n9\n",
    }
    # short.csv is intentionally malformed.
    folder = write_tree(tmp_path / "drop", files | {"short.csv": "id,amount\n1\n"})
    result = target.attempt(TableSpec("charges", source=FromDropFolder(folder)))
    assert_rows(
        target.table(result.table).read().select("id", "amount", "note"),
        [(1, 2.0, None), (None, 2.5, "x")],
    )
    assert result.report.status == "degraded" and "skipped short.csv" in caplog.text


@pytest.mark.parametrize("spec", [TableSpec("charges", keep_when_empty=True), APPEND])
def test_skipped_files_are_logged_and_recorded_even_when_no_rows_load(
    spark, target, caplog, spec
):
    # These Parquet files are intentionally corrupt.
    files_df = create_local_frame(
        spark,
        [(f"{n}.parquet", b"PAR1") for n in range(151)],
        "path string, content binary",
    )
    result = target.load(spec, read_drop_folder(files_df, schema="id bigint"))
    assert all(f"skipped {n}.parquet" in caplog.text for n in range(151))
    assert Target(spark, target.root.uri).table(result.table).rejected().count() == 151
    assert target.table_names() == []


def test_uncastable_values_become_null_without_rejecting_the_file(spark):
    content = parquet_bytes(
        id=["1", "x"],
        at=["2026-10-01 10:00:00", "soon"],
        amount=[[1], [2]],
        _rejected=[1, 2],
    )
    files_df = create_local_frame(
        spark, [("a.parquet", content)], "path string, content binary"
    )
    actual_df = read_drop_folder(
        files_df, schema="id bigint, at timestamp, amount double, _rejected bigint"
    )
    assert_rows(
        actual_df,
        [(1, time("2026-10-01T10"), None, 1, None), (None, None, None, 2, None)],
    )


def test_target_stores_only_scalar_types(spark, target):
    schema = "a tinyint, b decimal(20,10), c map<string, int>, d binary"
    result = target.load(
        TableSpec("t"),
        create_local_frame(spark, [(1, Decimal("1e-9"), [("k", 1)], b"x")], schema),
    )
    assert_rows(
        target.table(result.table).read(), [(1, "0.0000000010", '{"k":1}', b"x")]
    )


def test_expired_rows_are_purged_and_never_reloaded(spark, target, tmp_path):
    spec = TableSpec("recent", "append", increment_field="at", retention_days=2)
    events_df = create_local_frame(
        spark, [(time(f"2026-10-0{day}"),) for day in (1, 2, 3)], "at timestamp"
    )
    run_times = ("2026-10-04", "2026-10-09", "2026-10-01")
    results = [
        Target(spark, target.root.uri).load(spec, events_df, now=now)
        for now in run_times
    ]
    counts = [
        (result.rows_written, result.report.counts["rows_removed"], result.row_count)
        for result in results
    ]
    assert counts == [(3, 1, 2), (0, 2, 0), (0, 0, 0)]
    assert not list(tmp_path.rglob("*.parquet"))


def test_expired_rows_from_previous_process_mark_run_as_degraded(
    spark, target, new_process
):
    spec = TableSpec("recent", "append", increment_field="at", retention_days=2)
    events_df = create_local_frame(
        spark, [(time(f"2026-10-0{day}"),) for day in (1, 2, 3)], "at timestamp"
    )
    target.load(spec, events_df, now="2026-10-03")
    new_process()
    result = target.load(spec, events_df, now="2026-10-05")
    counts = [
        result.report.counts[f"rows_{name}"]
        for name in ("expired", "removed", "left_behind")
    ]
    assert (result.report.status, result.row_count, counts) == (
        "degraded",
        1,
        [2, 0, 2],
    )


def test_retention_requires_timestamp_increment_field(spark, target):
    result = target.attempt(
        replace(APPEND, retention_days=1), SourceBatch(spark.range(3))
    )
    assert (result.outcome, result.row_count) == ("failed", 3)


def test_required_event_types_are_derived_from_mappings():
    def make_specs(*mappings):
        return [TableSpec("t", source=FromMappings("folder", mappings))]

    assert required_types(
        make_specs(builtin.UNIFIED_EVENTS, builtin.LOGIN_ANALYTICS)
    ) == ("Login", "View")
    assert (
        required_types(make_specs(builtin.UNIFIED_EVENTS, builtin.ACTIVITY_LOG)) is None
    )


def test_replaying_batches_rebuilds_replica_idempotently(spark, target, copy, tmp_path):
    batches = []
    for row_count in (2, 5):
        target.load(APPEND, spark.range(row_count))
        batches.append(export(target, copy, "delta").batch)
    second_replica = Destination(spark, "second", str(tmp_path / "second"))
    applied = [
        [(a.action, a.rows) for a in second_replica.apply_batch(batch)]
        for batch in batches * 2
    ]
    assert applied == [[("replace", 2)], [("insert", 3)], [], []]
    assert_rows(
        second_replica.table(APPEND.full_name).read(),
        [(number,) for number in range(5)],
    )


def test_missing_replica_fails_delta_export_and_triggers_full_export_on_upsert(
    spark, target, copy, tmp_path
):
    target.load(APPEND, spark.range(2))
    export(target, copy)
    target.load(APPEND, spark.range(5))
    empty_destination = Destination(spark, copy.name, str(tmp_path / "emptied"))
    with pytest.raises(ExportError, match="lacks the copy"):
        export(target, empty_destination, "delta")
    results = [export(target, empty_destination), export(target, empty_destination)]
    assert [(result.kind, result.rows_sent) for result in results] == [
        ("full", 5),
        ("none", 0),
    ]


def test_upsert_cleans_up_only_its_own_batches(spark, target, copy, tmp_path):
    empty_destination = Destination(spark, copy.name, str(tmp_path / "emptied"))
    results = []
    for row_count, destination, mode in [
        (2, copy, "delta"),
        (3, copy, "upsert"),
        (4, empty_destination, "upsert"),
    ]:
        target.load(APPEND, spark.range(row_count))
        results.append(export(target, destination, mode))
    assert [result.kind for result in results] == ["delta", "delta", "full"]
    assert (target.root / "_batches").children() == [
        results[0].batch.rpartition("/")[2]
    ]
    assert_rows(copy.table(APPEND.full_name).read(), [(0,), (1,), (2,)])


def test_compare_copy_reconciles_rows_by_day(spark, target, copy):
    assert_rows(compare_copy(target, copy), [])
    cases = [
        (None, [("a", "b"), ("c", None)], [("c", None), ("a", "b")], "equal"),
        (time("2026-10-01"), [("a", "b")], [("a", "B")], "different"),
        (time("2026-10-02"), [("a", None)], [(None, "a")], "different"),
        (time("2026-10-03"), [("a", "a")] * 2, [("b", "b")] * 2, "different"),
        (time("2026-10-04"), [("a", "b")], [], "missing"),
        (time("2026-10-05"), [], [("a", "b")], "extra"),
    ]
    for store, rows_index, columns in [
        (target, 1, ["at", "day", "hash"]),
        (copy, 2, ["hash", "at", "day"]),
    ]:
        rows = [(case[0], *row) for case in cases for row in case[rows_index]]
        store.table("s.t").replace(
            create_local_frame(
                spark, rows, "at timestamp, day string, hash string"
            ).select(columns)
        )
        store.table("s.renamed").replace(spark.range(2).toDF(columns[0]))
    expected = [
        ("s.t", ts and ts.date(), len(target_rows), len(replica_rows), status)
        for ts, target_rows, replica_rows, status in cases
    ]
    assert_rows(
        compare_copy(target, copy, {"s.t": "at"}),
        [*expected, ("s.renamed", None, 2, 2, "different")],
    )


def test_published_tables_can_be_queried_by_name_and_are_updated_in_place(
    spark, target, copy
):
    outcomes = []
    for row_count in (2, 3, 3):
        target.load(
            APPEND, spark.range(row_count).withColumn("siteName", F.lit("it's"))
        )
        outcomes.append(publish(target, copy, database="published").outcome)
    assert outcomes == ["created", "updated", "unchanged"]
    assert_rows(spark.sql("SELECT sum(id) FROM published.extract_events"), [(3,)])
    comments = [
        column.description
        for column in spark.catalog.listColumns("published.extract_events")
    ]
    assert comments == ["Id (measure)", "Site Name (dimension)"]
