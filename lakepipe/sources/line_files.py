"""Read text files of any size as numbered lines.

Files are split into blocks at fixed byte offsets, so the splits are deterministic. Each line belongs to the block
it starts in. A block's first line number is computed by counting the newlines in the preceding blocks.
"""

from __future__ import annotations

import codecs
import io
import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.filesystem import TaskFolder, get_task_folder
from lakepipe.frames import repartition_for_parallelism

BLOCK_BYTES = 128 * 1024 * 1024
COMPRESSED_SUFFIX = ".gz"
# Target size of each output batch. A task holds several copies of a batch in memory while splitting and converting it.
_READ_BYTES = 1024 * 1024
_LINES_SCHEMA = pa.schema(
    [("path", pa.string()), ("line_no", pa.int64()), ("line", pa.binary())]
)


def read_lines(
    files: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read files under the URI ``root`` into ``path``, ``line_no`` and ``line`` columns.

    ``files`` must have ``path`` and ``size_bytes`` columns. LF is the only line terminator, and a byte order mark
    is stripped. A ``.gz`` file is not splittable, so it is decompressed as a single block.
    """
    folder = get_task_folder(files.sparkSession, root)
    effective_size = F.when(F.col("path").endswith(COMPRESSED_SUFFIX), 1).otherwise(
        F.greatest("size_bytes", F.lit(1))
    )
    last_block = F.floor((effective_size - 1) / block_bytes)
    blocks = files.select(
        "path",
        last_block.alias("last"),
        F.explode(F.sequence(F.lit(0), last_block)).alias("block"),
    )
    subsequent_blocks = _with_line_offsets(
        blocks.filter(F.col("block") > 0), folder, block_bytes
    )
    blocks = (
        blocks.filter(F.col("block") == 0)
        .withColumn("before", F.lit(0))
        .unionByName(subsequent_blocks)
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = folder.open()
        file_paths = []
        line_numbers = []
        buffered_lines = []
        buffered_bytes = 0
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["block"] * block_bytes
            line_offset = block["before"]
            end = math.inf if block["block"] == block["last"] else start + block_bytes
            for chunk in _read_line_chunks(
                filesystem, f"{base_path}/{block['path']}", start, end
            ):
                lines = chunk.removesuffix(b"\n").split(b"\n")
                file_paths += [block["path"]] * len(lines)
                line_numbers += range(line_offset + 1, line_offset + len(lines) + 1)
                buffered_lines += lines
                line_offset = line_offset + len(lines)
                buffered_bytes = (
                    buffered_bytes + len(chunk) + len(lines) * len(block["path"])
                )
                if buffered_bytes >= _READ_BYTES:
                    yield pa.record_batch(
                        [file_paths, line_numbers, buffered_lines], _LINES_SCHEMA
                    )
                    file_paths = []
                    line_numbers = []
                    buffered_lines = []
                    buffered_bytes = 0
        yield pa.record_batch([file_paths, line_numbers, buffered_lines], _LINES_SCHEMA)

    lines = repartition_for_parallelism(blocks, "path", "block").mapInArrow(
        read_blocks, "path string, line_no bigint, line binary"
    )
    return lines.withColumn("line", F.col("line").cast("string"))


def _with_line_offsets(
    blocks: DataFrame, folder: TaskFolder, block_bytes: int
) -> DataFrame:
    """Add ``before``, the number of lines that start in earlier blocks. Expects every block but each file's first."""

    def count_previous_block_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = folder.open()
        for batch in batches:
            counts = [
                _count_line_starts(
                    filesystem,
                    f"{base_path}/{path}",
                    (block - 1) * block_bytes,
                    block * block_bytes,
                )
                for path, block in zip(
                    batch["path"].to_pylist(), batch["block"].to_pylist()
                )
            ]
            yield batch.append_column("before", pa.array(counts, pa.int64()))

    line_counts = repartition_for_parallelism(blocks, "path", "block").mapInArrow(
        count_previous_block_lines, f"{blocks.schema.toDDL()}, before bigint"
    )
    return line_counts.withColumn(
        "before", F.sum("before").over(Window.partitionBy("path").orderBy("block"))
    )


def _count_line_starts(filesystem: FileSystem, path: str, start: int, end: int) -> int:
    """Count the lines that start in a byte range, which must not be the file's last block."""
    with filesystem.open_input_file(path) as file:
        offsets = range(max(start - 1, 0), end - 1, _READ_BYTES)
        return (start == 0) + sum(
            file.read_at(min(_READ_BYTES, end - 1 - offset), offset).count(b"\n")
            for offset in offsets
        )


def _read_line_chunks(
    filesystem: FileSystem, path: str, start: int, end: float
) -> Iterator[bytes]:
    """Yield the lines that start in a byte range, in chunks of complete lines."""
    is_compressed = path.endswith(COMPRESSED_SUFFIX)
    raw = (
        filesystem.open_input_stream(path, compression="gzip")
        if is_compressed
        else filesystem.open_input_file(path)
    )
    with io.BufferedReader(raw) as stream:
        position = stream.seek(start - 1) + len(stream.readline()) if start else 0
        while position < end and (
            chunk := stream.read(min(_READ_BYTES, end - position))
        ):
            chunk += b"" if chunk.endswith(b"\n") else stream.readline()
            yield chunk if position else chunk.removeprefix(codecs.BOM_UTF8)
            position += len(chunk)
