"""Tests for copying files and reading directory trees. The corrupt files are synthetic."""

import gzip
from dataclasses import replace
from types import SimpleNamespace

import pytest

from lakepipe import queries
from lakepipe.errors import DeliveryGapError, SettingsError
from lakepipe.filesystem import get_task_folder
from lakepipe.frames import create_local_frame
from lakepipe.operators.sites import named_sites
from lakepipe.operators.windows import TimeWindow
from lakepipe.plans.extract import ExtractJob, run_extract
from lakepipe.plans.inventory import Inventory, Scope
from lakepipe.sinks.files import write_binary_files, write_line_files
from lakepipe.sources.folders import FileTree, RawFolder, with_content
from lakepipe.sources.landing import Landing
from lakepipe.sources.line_files import read_lines
from tests import plain, samples
from tests.helpers import (
    assert_rows,
    log_lines,
    parquet_bytes,
    read_tree,
    rows,
    time,
    write_tree,
)

PARTITION_PATH = "siteLuid=s/y=2026/m=10/d=06/h=23"
LOGS = ExtractJob("logs")


def read_landed_texts(folder):
    texts = {}
    for line in sorted(
        plain.tenant(folder).table("activity_lines"), key=lambda line: line.line_no
    ):
        texts[line.path] = texts.get(line.path, b"") + f"{line.line}\n".encode()
    return texts


def test_logs_are_copied_unchanged_and_only_once(spark, odd_tables, tmp_path):
    first_run, second_run = (
        rows(queries.extract_site_logs(spark, odd_tables, out=str(tmp_path)))
        for _ in range(2)
    )
    texts = read_landed_texts(odd_tables)
    assert (
        read_tree(tmp_path)
        == {path: texts[path] for _, path, status, _ in first_run if status == "copied"}
        != {}
    )
    assert sorted(row[:3] for row in second_run) == sorted(
        (*row[:2], row[2].replace("copied", "present")) for row in first_run
    )


def test_relayout_preserves_all_lines_in_order(spark, odd_tables, tmp_path):
    queries.relayout_type_first(spark, odd_tables, out=str(tmp_path))
    relocated_files = {
        plain.type_first(path): text
        for path, text in read_landed_texts(odd_tables).items()
    }
    assert read_tree(tmp_path) == {
        path: text
        for path, text in relocated_files.items()
        if path and not plain.is_unsafe_path(path)
    }


def test_existing_files_are_replaced_only_when_overwrite_is_set(spark, tmp_path):
    path = f"{PARTITION_PATH}/eventType=A/a.txt"
    source = RawFolder(spark, write_tree(tmp_path / "source", {path: b"new\r\n\xff"}))
    folder = write_tree(tmp_path / "extract", {path: "old"})
    assert run_extract(source, LOGS, folder).report.counts["present"] == 1
    assert read_tree(folder) == {path: b"old"}
    run_extract(source, replace(LOGS, overwrite=True), folder)
    assert read_tree(folder) == {path: b"new\r\n\xff"}


def test_only_verified_snapshots_are_written(spark, tmp_path):
    valid_files = {
        f"{PARTITION_PATH}/entityType=users/a.parquet": parquet_bytes(id=[1])
    }
    truncated_files = {f"{PARTITION_PATH}/entityType=users/b.parquet": "PAR1 cut"}
    source = RawFolder(
        spark, write_tree(tmp_path / "source", valid_files | truncated_files)
    )
    result = run_extract(
        source, ExtractJob("snapshots", "snapshots"), str(tmp_path / "extract")
    )
    assert_rows(result.files.select("status"), [("copied",), ("corrupt",)])
    assert (
        result.report.status == "degraded"
        and read_tree(tmp_path / "extract") == valid_files
    )


def test_failed_fetch_is_retried(spark, tmp_path):
    class FlakySource(RawFolder):
        requests = 0

        def fetch(self, dataset, requested_df):
            self.requests += 1
            return super().fetch(
                dataset,
                (
                    requested_df.filter("path LIKE '%a.txt'")
                    if self.requests == 1
                    else requested_df
                ),
            )

    files = {f"{PARTITION_PATH}/eventType=A/{name}.txt": b"{}" for name in "ab"}
    result = run_extract(
        FlakySource(spark, write_tree(tmp_path / "source", files)),
        LOGS,
        str(tmp_path / "extract"),
    )
    assert (
        result.report.status == "success" and read_tree(tmp_path / "extract") == files
    )


def test_writer_rejects_paths_outside_root_and_leaves_no_partial_files(spark, tmp_path):
    write_tree(tmp_path, {"root/taken/x": "x"})
    paths = ["ok", "../escaped", f"{tmp_path}/absolute", "taken", "taken/x/below"]
    files_df = create_local_frame(
        spark, [(path, b"1") for path in paths], "path string, content binary"
    )
    assert write_binary_files(files_df, str(tmp_path / "root")).figures == {
        "written": 1,
        "failed": 4,
    }
    assert read_tree(tmp_path) == {"root/ok": b"1", "root/taken/x": b"x"}


def test_files_larger_than_one_batch_round_trip_in_order(
    spark, session_settings, tmp_path
):
    session_settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.files.maxPartitionBytes": "500",
        }
    )
    files = {
        "a [1]*/big+%41.txt": [f"line {i}\r" for i in range(200)],
        "small": ["", "x", ""],
    }
    lines_df = log_lines(spark, files).select("path", "line_no", "line")
    source_dir = str(tmp_path / "first")
    target_dir = str(tmp_path / "second")
    write_line_files(lines_df.orderBy("line"), source_dir)
    write_binary_files(
        with_content(FileTree(spark, source_dir).files(), source_dir, piece_bytes=64),
        target_dir,
    )
    assert read_tree(source_dir) == read_tree(target_dir)
    assert_rows(FileTree(spark, target_dir).lines(), rows(lines_df))


@pytest.mark.parametrize("block_bytes", [1, 7, 100, 10**6])
def test_read_lines_is_independent_of_block_size_and_parallelism(
    spark, session_settings, tmp_path, block_bytes
):
    lines = ["first", "", "é" * 150, *(f"line {i}\r" for i in range(40)), "", "last"]
    text = "\n".join(lines).encode()
    files = {
        "plain": text,
        "ended": text + b"\n",
        "marked": b"\xef\xbb\xbf" + text,
        "packed.gz": gzip.compress(text),
    }
    tree = FileTree(spark, write_tree(tmp_path, files | {"empty": b""}))
    actual_df = read_lines(tree.files(), tree.root.uri, block_bytes)
    session_settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "7",
        }
    )
    assert_rows(
        actual_df, [(path, *line) for path in files for line in enumerate(lines, 1)]
    )


def test_listing_is_complete_with_few_folders_per_task(spark, tmp_path):
    files = {
        f"{parent}/{child}/{name}": b"x"
        for parent in ("_a", ".b")
        for child in "cde"
        for name in ("f:1", "g/_h")
    }
    tree = FileTree(spark, write_tree(tmp_path, files | {"_a/.draft-1": b"unfinished"}))
    assert_rows(
        tree.files(folders_per_task=2).select("path", "size_bytes"),
        [(path, 1) for path in files],
    )


def test_inventory_refresh_lists_and_updates_only_files_in_scope(spark, tmp_path):
    def build_path(event_type, day, name):
        return f"siteLuid=s/eventType={event_type}/y=2026/m=10/d={day}/h=0/{name}"

    class PruningCheckScope(Scope):
        def may_hold(self, folder):
            assert "eventType=B/" not in folder and "d=04/" not in folder
            return Scope.may_hold(self, folder)

    old_files = {
        build_path("A", 5, "stays"): "confirmed",
        build_path("A", "05", "goes"): "removed",
        build_path("B", 5, "goes"): "untouched",
    }
    new_files = [
        build_path("A", "5", "stays"),
        build_path("A", "6", "deep/.comes"),
        build_path("A", "04", "comes"),
        build_path("B", "5", "comes"),
    ]
    scope = PruningCheckScope(("A",), TimeWindow.between("2026-10-05", "2026-10-07"))
    inventory_path = str(tmp_path / "inventory")
    Inventory(
        spark,
        inventory_path,
        FileTree(spark, write_tree(tmp_path / "old", dict.fromkeys(old_files, "x"))),
    ).refresh()
    inventory = Inventory(
        spark,
        inventory_path,
        FileTree(spark, write_tree(tmp_path / "new", dict.fromkeys(new_files, "x"))),
    )
    assert_rows(
        inventory.refresh(scope).drop("size_bytes"),
        [*old_files.items(), (new_files[1], "added")],
    )
    inventory.refresh(scope)
    assert_rows(
        inventory.files().select("path"),
        [(new_files[0],), (new_files[1],), (build_path("B", "5", "goes"),)],
    )


def test_task_folder_resolves_bucket_endpoint_and_credentials():
    # Dummy configuration values.
    hadoop_conf = {
        "fs.s3a.endpoint": "store.test",
        "fs.s3a.access.key": "any",
        "fs.s3a.bucket.logs.access.key": "own",
    }
    session = SimpleNamespace(
        _jsc=SimpleNamespace(hadoopConfiguration=lambda: hadoop_conf)
    )
    assert get_task_folder(session, "s3a://logs/raw").options == {
        "endpoint_override": "store.test",
        "access_key": "own",
    }
    assert get_task_folder(session, "hdfs://logs/raw").options == {}


def test_long_files_are_written_in_parts_and_reassembled(spark, tmp_path):
    files = {
        "a/long": [str(i) for i in range(120)],
        "a/short": ["x"] * 10,
        "../long": ["x"] * 11,
    }
    results_df, metrics = write_line_files(
        log_lines(spark, files).orderBy("line"), str(tmp_path / "root"), part_lines=10
    )
    assert_rows(
        results_df.drop("error"), [("a/long", 120), ("a/short", 10), ("../long", 0)]
    )
    assert metrics == {"written": 2, "failed": 1}
    expected = {
        f"root/{path}": "".join(f"{line}\n" for line in files[path]).encode()
        for path in ("a/long", "a/short")
    }
    assert read_tree(tmp_path) == expected


def test_large_file_is_complete_when_aqe_splits_skewed_join(
    spark, session_settings, tmp_path
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    lines_df = spark.range(5_000).selectExpr(
        "if(id = 0, 'small', 'hot') AS path", "id AS line_no", "string(id) AS line"
    )
    write_line_files(
        lines_df.join(
            create_local_frame(spark, [("hot",), ("other",)], "path string"), "path"
        ),
        str(tmp_path),
    )
    assert read_tree(tmp_path) == {
        "hot": "".join(f"{i}\n" for i in range(1, 5_000)).encode()
    }


def test_delivery_gaps_follow_configured_action(spark, odd_tables, caplog):
    queries.delivery_gaps(spark, odd_tables, action="ignore")
    assert "flows" not in caplog.text
    daily_gaps_df = queries.delivery_gaps(spark, odd_tables, cadence="daily")
    assert "no site delivered flows" in caplog.text
    assert_rows(daily_gaps_df, [("missing", "flows", None, None)])
    with pytest.raises(DeliveryGapError, match="is stale"):
        queries.delivery_gaps(spark, odd_tables, action="error")


def test_extract_of_all_types_detects_type_with_no_recent_delivery(spark, tmp_path):
    deliveries = {
        "users": "2026-10-06T23:10",
        "flows": "2026-10-01",
        "future": "2026-10-08",
    }
    listing = [
        {
            "path": f"{PARTITION_PATH}/entityType={entity_type}/f",
            "site_luid": "s",
            "dataset": "snapshots",
            "delivered_at": time(delivered_at),
        }
        for entity_type, delivered_at in deliveries.items()
    ]
    source = Landing(spark, samples.write_tables(tmp_path, {"source_listing": listing}))
    job = ExtractJob.recent_snapshots("snapshots", "2026-10-07", gap_action="error")
    with pytest.raises(DeliveryGapError, match="^no site delivered flows$"):
        run_extract(source, job, str(tmp_path / "extract"))


def test_requested_sites_must_exist_but_may_be_inactive(spark, odd_tables):
    pages_df = Landing(spark, odd_tables).pages
    assert_rows(named_sites(pages_df, ["central", "team-3"]), [(samples.SITES[0],)])
    with pytest.raises(SettingsError, match=r"nowhere \(unknown\), team-10 \(bad_id\)"):
        named_sites(pages_df, ["central", "nowhere", "team-10"])
