"""Tests for unioning snapshot files and flattening lists. All corrupt files and pages are synthetic."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

from lakepipe.errors import SchemaConflictError
from lakepipe.frames import create_local_frame
from lakepipe.mappings.stored import mapping_from_document
from lakepipe.operators.schema import union_permissive, widen_types
from lakepipe.plans.lists import refresh_lists
from lakepipe.plans.manifest import Manifest
from lakepipe.plans.snapshots import union_snapshots, union_files
from lakepipe.sinks.table import Table
from lakepipe.sources.blobs import WHOLE_FILE_BYTES, inspect_files, read_files
from lakepipe.sources.folders import FileTree
from lakepipe.sources.landing import SCHEMAS
from lakepipe.sources.pages import SITES
from tests.helpers import assert_rows, parquet_bytes, time, write_tree


def snapshot_files(spark, *files):
    """Build a DataFrame of snapshot files from (site, hour, entity type, content) tuples."""
    paths = (
        f"siteLuid={site}/y=2026/m=10/d=6/h={hour}/entityType={kind}/f.parquet"
        for site, hour, kind, _ in files
    )
    return create_local_frame(
        spark, zip(paths, (file[-1] for file in files)), "path string, content binary"
    )


@pytest.mark.parametrize(
    ("one", "other", "both"),
    [
        ("smallint", "int", "int"),
        ("bigint", "float", "double"),
        ("decimal(5,4)", "decimal(6,1)", "decimal(9,4)"),
        ("void", "date", "date"),
        ("date", "timestamp", "timestamp"),
        ("array<struct<a:int>>", "array<struct<a:double>>", "array<struct<a:double>>"),
    ],
)
def test_widen_types_returns_common_type(spark, one, other, both):
    one, other, both = map(DataType.fromDDL, (one, other, both))
    assert widen_types(one, other) == widen_types(other, one) == both


def test_union_matches_columns_by_name_and_rejects_string_numeric_conflict(spark):
    old = spark.sql("SELECT 1 AS n, struct(1 AS a) AS s")
    new = spark.sql("SELECT struct('x' AS b, 2 AS a) AS s")
    assert_rows(
        union_permissive([old, new]).select("n", "s.*"), [(1, 1, None), (None, 2, "x")]
    )
    with pytest.raises(SchemaConflictError, match="n: int and string"):
        union_permissive([old, spark.sql("SELECT '2' AS n")])


def test_union_snapshots_isolates_failures_by_entity_type(spark, tmp_path, caplog):
    files_df = snapshot_files(
        spark,
        ("a", 9, "users", parquet_bytes(id=[0])),
        (
            "a",
            10,
            "users",
            parquet_bytes(
                id=pa.array([1], pa.uint8()), seen=pa.array([1_999], pa.timestamp("ns"))
            ),
        ),
        (
            "b",
            2,
            "users",
            parquet_bytes(
                seen=[None], id=[2.5], role=pa.array(["x"]).dictionary_encode()
            ),
        ),
        ("a", 1, "tasks", parquet_bytes(id=[1])),
        ("b", 1, "tasks", parquet_bytes(id=["1"])),
        ("a", 1, "flows", parquet_bytes(id=[1])),
        ("a", 2, "flows", b"PAR1 cut"),
    )
    manifest, entities, report = union_snapshots(files_df, str(tmp_path))
    assert [entity.status for entity in entities] == ["no_valid_file", "conflict", "ok"]
    assert (
        report.status == "failed"
        and "h=2/entityType=flows/f.parquet: bad_footer" in caplog.text
    )
    users_df = manifest.table("users").read().select("id", "seen", "role", "siteLuid")
    assert_rows(
        users_df,
        [(1.0, time("1970-01-01T00:00:00.000001"), None, "a"), (2.5, None, "x", "b")],
    )
    ((name, entry),) = manifest.entries().items()
    assert (name, entry.snapshot_time, entry.row_count) == (
        "users",
        "2026-10-06T10:00:00Z",
        2,
    )
    assert (
        Table(spark, entry.source_files).read().filter("type_name = 'users'").count()
        == 2
    )


def test_union_files_splits_by_custom_key_and_prefers_native_reader(
    spark, tmp_path, monkeypatch
):
    contents = {
        "pod=1/siteLuid=a/narrow.parquet": parquet_bytes(
            id=pa.array([1], pa.int16()), at=[time("2026-10-01")]
        ),
        "pod=1/siteLuid=b/wide [1].parquet": parquet_bytes(id=[2.5], siteLuid=["own"]),
        "pod=1/siteLuid=c/_hidden:1.parquet": parquet_bytes(id=[3]),
        "pod=2/siteLuid=a/unsigned.parquet": parquet_bytes(
            id=pa.array([4], pa.uint8())
        ),
        "no pod.parquet": parquet_bytes(id=[5]),
    }
    tree = FileTree(spark, write_tree(tmp_path / "files", contents))
    native_paths = []
    monkeypatch.setattr(
        tree,
        "read_parquet",
        lambda *a: native_paths.extend(a[0]) or FileTree.read_parquet(tree, *a),
    )
    mapping = mapping_from_document(
        {"output_filename": "m", "passthrough": True, "split_by": "pod", "inputs": [{}]}
    )
    manifest = union_files(
        tree.files(), str(tmp_path / "out"), split_by=mapping.split_by, tree=tree
    ).manifest
    pod1_df = manifest.table("1").read().select("id", "siteLuid", "at")
    assert_rows(
        pod1_df, [(1.0, "a", time("2026-10-01")), (2.5, "own", None), (3.0, "c", None)]
    )
    assert_rows(manifest.table("2").read(), [(4, "a")])
    assert sorted(native_paths) == list(contents)[:2]


def test_large_file_is_fully_read_or_fully_rejected(spark):
    valid = parquet_bytes(id=np.random.default_rng(1).integers(2**62, size=2_200_000))
    last_group_offset = (
        pq.ParquetFile(pa.BufferReader(valid))
        .metadata.row_group(2)
        .column(0)
        .data_page_offset
    )
    corrupt = valid[:last_group_offset] + bytes(100) + valid[last_group_offset + 100 :]
    assert len(valid) > WHOLE_FILE_BYTES
    files_df = snapshot_files(
        spark, ("a", 1, "users", valid), ("b", 1, "users", corrupt)
    )
    assert_rows(
        inspect_files(files_df).select("verdict", "row_count"),
        [("ok", 2_200_000), ("unreadable", None)],
    )
    assert_rows(
        read_files(files_df, "id bigint").selectExpr("count(id)", "count(_rejected)"),
        [(2_200_000, 1)],
    )


def make_site_pages(spark, pulled_at, *bodies):
    paths = (
        f"reference/tenant_sites/pulled={pulled_at}/page-{number}.json"
        for number in range(len(bodies))
    )
    return create_local_frame(spark, zip(paths, bodies), SCHEMAS["reference_pages"])


def test_refresh_lists_keeps_unknown_attributes_and_retains_data_after_empty_pull(
    spark, tmp_path, caplog
):
    manifest = Manifest(spark, str(tmp_path))
    sites = [
        {"siteUUID": "a", "n": 1, "x": 1, "on": True, "tags": ["t"]},
        {"siteLuid": "b", "x": 0.5, "n": None},
    ]
    refresh_lists(
        make_site_pages(
            spark, "2026-10-01T06-30-00Z", json.dumps({"sites": sites}), "{"
        ),
        manifest,
        [SITES],
    )
    assert "page-1.json" in caplog.text
    (report,) = refresh_lists(
        make_site_pages(spark, "2026-10-02T06-30-00Z", '{"sites": []}'),
        manifest,
        [SITES],
    )
    assert report.status == "degraded"
    assert manifest.entries()[SITES.table].snapshot_time == "2026-10-01T06:30:00Z"
    sites_df = (
        manifest.table(SITES.table).read().select("siteLuid", "n", "x", "on", "tags")
    )
    assert_rows(sites_df, [("a", 1, 1.0, True, '["t"]'), ("b", None, 0.5, None, None)])
