"""Write raw files to exact paths, which Spark's built-in writers cannot do.

Tasks write each file under a hidden temporary name and then rename it. Partial files are never visible,
and writes are idempotent if a task is retried after an executor is lost.
"""

from __future__ import annotations

import contextlib
import itertools
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.filesystem import TEMP_FILE_PREFIX, Location, get_task_folder
from lakepipe.frames import (
    MaterializedFrame,
    materialize_lookup,
    repartition_for_parallelism,
    materialize_with_metrics,
)
from lakepipe.operators.schema import conform_to_schema
from lakepipe.session import new_work_folder

PART_LINES = 100_000
_COPY_BUFFER_BYTES = 1024 * 1024
_WRITE_RESULT_SCHEMA = "path string, pieces bigint, error string"
_WRITE_RESULT_ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("pieces", pa.int64()), ("error", pa.string())]
)


def write_line_files(
    lines_df: DataFrame, root: str, part_lines: int = PART_LINES
) -> MaterializedFrame:
    """Reassemble rows of ``path``, ``line_no`` and ``line`` into text files under ``root``.

    No task sorts more than ``part_lines`` lines of one file. Larger files are written as part files in parallel,
    so the single task that writes the final file only has to concatenate their bytes.

    Returns the same results as :func:`write_binary_files`, with ``pieces`` holding each file's line count.
    """
    large_paths_df = (
        lines_df.filter(F.col("line_no") > part_lines).select("path").distinct()
    )
    if not large_paths_df.count():
        return write_binary_files(_lines_to_binary(lines_df), root)

    large_paths_lookup = materialize_lookup(large_paths_df, "long-files")
    staging_dir = Location(
        lines_df.sparkSession, new_work_folder(lines_df.sparkSession, "parts")
    )
    part_path = F.format_string(
        "%s/%019d", "path", F.floor(F.greatest("line_no", F.lit(0)) / part_lines)
    )
    part_results_df = _write(
        _lines_to_binary(
            lines_df.join(large_paths_lookup, "path", "left_semi").withColumn(
                "path", part_path
            )
        ),
        staging_dir.uri,
    )
    small_file_results_df = _write(
        _lines_to_binary(lines_df.join(large_paths_lookup, "path", "left_anti")), root
    )
    try:
        return _store_write_results(
            small_file_results_df.unionByName(
                _concat_parts(part_results_df, staging_dir.uri, root)
            )
        )
    finally:
        staging_dir.remove()


def write_binary_files(files_df: DataFrame, root: str) -> MaterializedFrame:
    """Write each ``content`` to its ``path`` under ``root``, concatenating consecutive rows with the same path.

    Returns one result row per file, whose ``error`` is null on success, and the metrics ``written``
    and ``failed``. A path that escapes the root is reported as an error for that file. An input file that
    already has an ``error`` is reported but not written.
    """
    return _store_write_results(_write(files_df, root))


def _store_write_results(results_df: DataFrame) -> MaterializedFrame:
    return materialize_with_metrics(
        results_df,
        "receipts",
        written=F.count_if(F.col("error").isNull()),
        failed=F.count("error"),
    )


def _lines_to_binary(lines_df: DataFrame) -> DataFrame:
    # After a join on the path, Spark would optimize away a plain repartition by path and might then split a file.
    partitioned_df = lines_df.select(
        F.xxhash64("path").alias("file"), "path", "line_no", "line"
    ).repartition("file")
    sorted_df = partitioned_df.sortWithinPartitions("file", "path", "line_no")
    return sorted_df.select(
        "path", F.concat("line", F.lit("\n")).cast("binary").alias("content")
    )


def _write(files_df: DataFrame, root: str) -> DataFrame:
    folder = get_task_folder(
        files_df.sparkSession, Location(files_df.sparkSession, root).uri
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = folder.open()
        results = (
            (
                _failure_result(path, error)
                if error
                else _write_file(filesystem, base_path, path, chunks)
            )
            for (path, error), chunks in itertools.groupby(
                _iter_file_chunks(batches), key=lambda chunk: (chunk.path, chunk.error)
            )
        )
        while result_batch := list(itertools.islice(results, 10_000)):
            yield pa.RecordBatch.from_pylist(result_batch, _WRITE_RESULT_ARROW_SCHEMA)

    return conform_to_schema(
        files_df, "path string, content binary, error string"
    ).mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)


def _concat_parts(part_results_df: DataFrame, staging_dir: str, root: str) -> DataFrame:
    """Concatenate the part files at ``<staging_dir>/<path>/<number>`` into each ``path``, given their write results."""
    spark = part_results_df.sparkSession
    source = get_task_folder(spark, staging_dir)
    target = get_task_folder(spark, Location(spark, root).uri)

    def read_parts(parts: list[dict]) -> Iterator[_FileChunk]:
        filesystem, base_path = source.open()
        for part in parts:
            with filesystem.open_input_file(f"{base_path}/{part['path']}") as file:
                yield _FileChunk(**part, content=file.read_buffer(_COPY_BUFFER_BYTES))
                while content := file.read_buffer(_COPY_BUFFER_BYTES):
                    yield _FileChunk(part["path"], None, 0, content)

    def concat_file_parts(table: pa.Table) -> pa.Table:
        path = table["file"][0].as_py()
        parts = table.drop_columns("file").sort_by("path").to_pylist()
        errors = [part["error"] for part in parts if part["error"]]
        result = (
            _failure_result(path, errors[0])
            if errors
            else _write_file(*target.open(), path, read_parts(parts))
        )
        return pa.Table.from_pylist([result], _WRITE_RESULT_ARROW_SCHEMA)

    parts_df = repartition_for_parallelism(
        part_results_df.withColumn("file", F.regexp_replace("path", r"/\d+\z", "")),
        "file",
    )
    return parts_df.groupBy("file").applyInArrow(
        concat_file_parts, _WRITE_RESULT_SCHEMA
    )


class _FileChunk(NamedTuple):
    """The concatenated content of consecutive rows with the same path in a batch."""

    path: str
    error: str | None
    pieces: int
    content: pa.Buffer


def _iter_file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_FileChunk]:
    for batch in batches:
        offsets = [0, *pc.run_end_encode(batch["path"]).run_ends.to_pylist()]
        grouped_content = pa.ListArray.from_arrays(offsets, batch["content"])
        concatenated = pc.binary_join(
            grouped_content, pa.scalar(b"", batch["content"].type)
        )
        for start, end, content in zip(offsets, offsets[1:], concatenated):
            yield _FileChunk(
                batch["path"][start].as_py(),
                batch["error"][start].as_py(),
                end - start,
                content.as_buffer(),
            )


def _write_file(
    filesystem: FileSystem, base_path: str, path: str, chunks: Iterable[_FileChunk]
) -> dict:
    if not path or path.startswith("/") or ".." in path.split("/"):
        return _failure_result(path, "the path leaves the root")
    folder = f"{base_path}/{path}".rpartition("/")[0]
    temp_path = f"{folder}/{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
    row_count = 0
    try:
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk.content)
                row_count += chunk.pieces
        filesystem.move(temp_path, f"{base_path}/{path}")
    except (OSError, pa.ArrowInvalid) as error:
        with contextlib.suppress(OSError, pa.ArrowInvalid):
            filesystem.delete_file(temp_path)
        return _failure_result(path, str(error))
    return {"path": path, "pieces": row_count, "error": None}


def _failure_result(path: str, error: str) -> dict:
    return {"path": path, "pieces": 0, "error": error}
