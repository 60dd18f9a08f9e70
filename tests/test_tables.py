"""Tests for table and document storage."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakepipe.errors import (
    ConcurrentWriteError,
    LakepipeError,
    SchemaDriftError,
    CorruptDocumentError,
)
from lakepipe.filesystem import Location, folder_name
from lakepipe.plans.load import JOB_ERRORS
from lakepipe.sinks.documents import VersionedDocument, KeyValueStore
from lakepipe.sinks.plain_table import PlainTable
from lakepipe.sinks.table import Table
from tests.helpers import assert_rows, parquet_bytes, get_physical_plan, write_tree


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def id_rows(*values):
    return [(value,) for value in values]


def test_reading_missing_table_raises_without_fallback_schema(table):
    assert table.read(if_missing="id bigint").count() == table.row_count() == 0
    with pytest.raises(LakepipeError, match="no table"):
        table.read()


def test_staged_write_is_visible_only_after_commit(spark, table):
    table.replace(spark.range(2))
    pre_commit_df = table.read()
    staged_write = table.stage(spark.range(5, 6))
    assert_rows(table.read(), id_rows(0, 1))
    table.commit_replace(staged_write)
    assert_rows(Table(spark, table.root.uri).read(), id_rows(5))
    assert_rows(pre_commit_df, id_rows(0, 1))


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(JOB_ERRORS):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert_rows(table.read(), id_rows(0, 1))


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    write = table.replace(
        spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert write.rows == table.read().count() == 100


def test_append_maintains_watermark_and_rejects_schema_drift(spark, table):
    for start in (10, 0):
        table.commit_append(table.stage(spark.range(start, start + 2), track="id"))
    assert (table.high_water("id"), table.high_water("other"), table.row_count()) == (
        11,
        None,
        4,
    )
    table.commit_append(table.stage(spark.range(20, 21)))
    assert table.high_water("id") == 20
    with pytest.raises(SchemaDriftError, match=r"id \(retyped\)"):
        table.commit_append(
            table.stage(spark.range(1).select(F.col("id").cast("string")))
        )


def test_compaction_merges_segments_and_preserves_rows_and_metadata(spark, table):
    for start, end in ((0, 3), (3, 4), (4, 5)):
        table.commit_append(
            table.stage(spark.range(start, end), track="id"), {"batch": start}
        )
    table.compact(small_rows=2)
    assert [segment.rows for segment in table.version().segments] == [3, 2]
    assert (table.high_water("id"), table.version().properties) == (4, {"batch": 4})
    assert_rows(table.read(), id_rows(*range(5)))


def test_purge_removes_only_folders_written_by_current_process(
    spark, table, new_process
):
    other_process_write = table.replace(spark.range(1))
    new_process()
    for size in (2, 3):
        Table(spark, table.root.uri).replace(spark.range(size))
    assert table.purge() == table.unreferenced() == [other_process_write.folder]


def make_parity_df(spark, *bounds):
    return spark.range(*bounds).withColumn("odd", F.col("id") % 2)


def test_overwritten_partitions_are_unreferenced_and_purged(spark, table):
    first_write = table.replace(make_parity_df(spark, 4), ["odd"])
    table.commit_partitions(table.stage(make_parity_df(spark, 5, 6), ["odd"]))
    assert table.unreferenced() == [first_write.segments[1].folder]
    table.purge()
    assert_rows(spark.read.parquet(table.root.uri).select("id"), id_rows(0, 2, 5))


def test_compacts_only_partitions_with_multiple_segments(spark, table):
    writes = [
        table.commit_append(table.stage(make_parity_df(spark, *bounds), ["odd"]))
        for bounds in ((0, 2), (3, 4))
    ]
    table.compact()
    assert (
        len(table.version().segments) == 2
        and writes[0].segments[0] in table.version().segments
    )
    assert_rows(table.read(), [(0, 0), (1, 1), (3, 1)])


@pytest.mark.parametrize("moves_before_stop", [0, 1, 2])
def test_interrupted_compaction_resumes_and_preserves_unrelated_files(
    spark, tmp_path, monkeypatch, new_process, moves_before_stop
):
    plain_table = PlainTable(spark, str(tmp_path), ["odd"])
    for bounds in ((0, 2), (3, 4)):
        plain_table.commit_append(plain_table.stage(make_parity_df(spark, *bounds)))
    write_tree(tmp_path, {"odd=1/theirs.parquet": parquet_bytes(id=[7])})
    even_files = {file for file in plain_table.files() if file.startswith("odd=0")}
    new_process()
    moves = iter([Location.move] * moves_before_stop)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(Location, "move", lambda *locations: next(moves)(*locations))
        plain_table.compact()
    plain_table.compact()
    assert_rows(spark.read.parquet(str(tmp_path)), [(0, 0), (1, 1), (3, 1), (7, 1)])
    assert len(plain_table.files()) == len(
        list(tmp_path.glob("_retired/*/*.parquet"))
    ) == 2 and even_files < set(plain_table.files())


def test_compaction_uses_one_task_per_output_file_without_shuffle(
    spark, tmp_path, monkeypatch
):
    plain_table = PlainTable(spark, str(tmp_path), ["odd"])
    writes = []
    for bounds in ((0, 4), (4, 8)):
        plain_table.commit_append(plain_table.stage(make_parity_df(spark, *bounds)))

    def spy_on_stage(df):
        writes.append(("Exchange" in get_physical_plan(df), df.rdd.getNumPartitions()))
        return PlainTable.stage(plain_table, df)

    monkeypatch.setattr(plain_table, "stage", spy_on_stage)
    plain_table.compact()
    assert writes == [(False, 2)] and len(plain_table.files()) == 2
    assert_rows(plain_table.read(), [(n, n % 2) for n in range(8)])


def test_compacts_all_partitions_when_count_exceeds_batch_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lakepipe.sinks.plain_table._BUNDLES_PER_CORE", 1)
    plain_table = PlainTable(spark, str(tmp_path), ["day"])
    num_days = spark.sparkContext.defaultParallelism + 1
    for _ in range(2):
        plain_table.commit_append(
            plain_table.stage(
                spark.range(num_days).withColumn("day", F.nullifzero("id"))
            )
        )
    plain_table.compact()
    assert len(plain_table.files()) == num_days
    assert_rows(plain_table.read(), [(n, n or None) for n in range(num_days)] * 2)


def test_corrupt_version_raises_instead_of_reading_as_empty_table(spark, table):
    table.replace(spark.range(1))
    # The JSON is intentionally truncated.
    (table.root / "_versions/0000000002.json").create(b'{"number": ')
    with pytest.raises(CorruptDocumentError):
        table.high_water("id")


def test_concurrent_write_to_same_version_is_rejected(spark, tmp_path):
    VersionedDocument(spark, str(tmp_path)).write(1, {"writer": 1})
    with pytest.raises(ConcurrentWriteError):
        VersionedDocument(spark, str(tmp_path)).write(1, {"writer": 2})
    assert KeyValueStore(spark, str(tmp_path)).entries() == {"writer": 1}


def test_key_value_store_merges_entries_and_resets_when_corrupt(spark, tmp_path):
    store = KeyValueStore(spark, str(tmp_path))
    store.merge({"a": 1, "b": 1})
    assert store.get("b") == 1
    KeyValueStore(spark, str(tmp_path)).merge({"b": 2})
    assert store.entries() == {"a": 1, "b": 2}
    store.document.edition(3).create(b"[]")
    store.merge({"c": 3})
    assert store.entries() == {"c": 3}


def test_folder_name_escapes_unsafe_characters_and_hidden_prefixes():
    assert list(map(folder_name, ["users", "../x", "_a_b", "é*"])) == [
        "users",
        "%2E.%2Fx",
        "%5Fa_b",
        "%C3%A9%2A",
    ]
