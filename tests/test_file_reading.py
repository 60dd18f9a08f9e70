"""Tests that file readers limit memory use by yielding small batches."""

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from lakepipe.sources.folders import FileTree, with_content
from lakepipe.sources.line_files import read_lines
from tests.helpers import write_tree


@pytest.mark.parametrize(
    "read, column, size", [(read_lines, "line", 999), (with_content, "content", 1000)]
)
def test_readers_yield_small_batches(
    spark, session_settings, tmp_path, monkeypatch, read, column, size
):
    session_settings({"spark.sql.shuffle.partitions": "1"})
    write_tree(tmp_path, {f"{n}.txt": (b"x" * 999 + b"\n") * 100 for n in range(100)})
    tree = FileTree(spark, str(tmp_path))
    batch_sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    files_df = tree.files()
    original_map_in_arrow = type(files_df).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def record_batch_sizes(batches):
            for batch in func(batches):
                batch_sizes.add((batch.nbytes,))
                yield batch

        return original_map_in_arrow(df, record_batch_sizes, schema)

    monkeypatch.setattr(type(files_df), "mapInArrow", map_in_arrow_spy)
    assert (
        read(files_df, tree.root.uri).agg(F.sum(F.length(column))).first()[0]
        == 10_000 * size
    )
    assert max(batch_sizes.value) < 2_000_000
