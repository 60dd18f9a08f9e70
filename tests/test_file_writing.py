"""Tests that file writers limit memory use by processing small batches."""

import pyarrow as pa
from pyspark.sql import functions as F

from lakepipe.sinks.files import write_line_files
from tests.helpers import assert_rows, read_tree

MEGABYTE = 1024 * 1024


def test_tasks_receive_file_contents_in_small_batches(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"files": [len(batch)], "size": [batch.nbytes]})

    files_df = spark.range(300, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 100_000, "x").cast("binary")
    )
    file_count, max_bytes = (
        files_df.mapInArrow(measure_batches, "files long, size long")
        .agg(F.sum("files"), F.max("size"))
        .first()
    )
    assert file_count == 300 and max_bytes < 9 * MEGABYTE


def test_large_parts_are_concatenated_without_truncation(spark, tmp_path):
    line_col = F.rpad(F.col("id").cast("string"), 10_000, "x").alias("line")
    lines_df = spark.range(1, 501).select(
        F.lit("long.txt").alias("path"), F.col("id").alias("line_no"), line_col
    )
    assert_rows(
        write_line_files(lines_df, str(tmp_path), part_lines=300).frame,
        [("long.txt", 500, None)],
    )
    assert read_tree(tmp_path) == {
        "long.txt": "".join(f"{n:x<10000}\n" for n in range(1, 501)).encode()
    }
