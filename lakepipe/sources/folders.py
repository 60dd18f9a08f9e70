"""Read filesystem folder trees as DataFrames, with paths relative to the root.

Listing and reading are distributed across tasks. Spark's built-in file sources hold the whole listing on the driver,
skip names that start with a dot or underscore, and fail on names that contain a colon.
"""

from __future__ import annotations

import errno
import itertools
import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType, StructField, StructType

from lakepipe.filesystem import TEMP_FILE_PREFIX, Location, get_task_folder
from lakepipe.frames import (
    create_local_frame,
    materialize,
    repartition_for_parallelism,
    materialize_with_metrics,
    union_all,
)
from lakepipe.functions import paths
from lakepipe.session import configure
from lakepipe.sources.landing import LOGS, SCHEMAS, SNAPSHOTS
from lakepipe.sources.line_files import read_lines
from lakepipe.sources.pages import PAGES_FOLDER

# Target batch size for file contents. A task holds several copies of a batch while serializing and sending it.
BATCH_BYTES = 1024 * 1024
LOG_CHUNK_BYTES = 16 * 1024 * 1024
# Number of folders each task lists. Any further folders it discovers are deferred to a follow-up job.
FOLDERS_PER_TASK = 5_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST = r"\A[^/]*:(?://[^/]*)?"


class FileTree:
    """The files under a root folder. A missing root is treated as an empty tree."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = Location(spark, root)

    def files(
        self,
        enter: Callable[[str], bool] = bool,
        folders_per_task: int = FOLDERS_PER_TASK,
    ) -> DataFrame:
        """Eagerly list the ``path``, ``size_bytes`` and ``modified_at`` of every file without reading its content.

        A subfolder is only traversed if ``enter`` returns true for its relative path.
        """
        if not self.root.exists():
            return create_local_frame(self.spark, [], SCHEMAS["stored_files"])
        root = get_task_folder(self.spark, self.root.uri)

        def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = root.open()
            pending_folders = deque(
                f"{base_path}/{path}"
                for batch in batches
                for path in batch["path"].to_pylist()
            )
            file_infos: list[FileInfo] = []
            for _ in range(max(folders_per_task, len(pending_folders))):
                if not pending_folders:
                    break
                for entry in filesystem.get_file_info(
                    FileSelector(pending_folders.popleft(), allow_not_found=True)
                ):
                    if entry.type == FileType.Directory and enter(
                        entry.path[len(base_path) + 1 :]
                    ):
                        pending_folders.append(entry.path)
                    elif entry.is_file and not entry.base_name.startswith(
                        TEMP_FILE_PREFIX
                    ):
                        file_infos.append(entry)
                if len(file_infos) >= 10_000:
                    yield _to_listing_batch(file_infos, base_path)
                    file_infos = []
            yield _to_listing_batch(
                [*file_infos, *map(FileInfo, pending_folders)], base_path
            )

        is_folder = F.col("size_bytes").isNull()
        listings = []
        folders_df = create_local_frame(self.spark, [("",)], "path string")
        while True:
            listing_df, metrics = materialize_with_metrics(
                folders_df.mapInArrow(walk_folders, SCHEMAS["stored_files"]),
                "listing",
                n=F.count_if(is_folder),
            )
            listings.append(listing_df.filter(~is_folder))
            if not metrics["n"]:
                return union_all(listings)
            folders_df = repartition_for_parallelism(
                listing_df.filter(is_folder).select("path"), "path"
            )

    def look_up(self, requested_df: DataFrame) -> DataFrame:
        """Return the :meth:`files` metadata for each requested ``path`` that exists, without listing folders."""
        if not self.root.exists():
            return create_local_frame(self.spark, [], SCHEMAS["stored_files"])
        root = get_task_folder(self.spark, self.root.uri)

        def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = root.open()
            for batch in batches:
                entries = (
                    _get_file_info(filesystem, f"{base_path}/{path}")
                    for path in batch["path"].to_pylist()
                )
                yield _to_listing_batch(
                    [entry for entry in entries if entry.is_file], base_path
                )

        safe_paths_df = repartition_for_parallelism(
            requested_df.select("path").filter(paths.is_safe("path")), "path"
        ).distinct()
        return safe_paths_df.mapInArrow(stat_files, SCHEMAS["stored_files"])

    def log_files(self) -> DataFrame:
        return self.files().filter(is_log(F.col("path")))

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Read ``path``, ``line_no`` and ``line`` from a subset of :meth:`files`, by default all log files."""
        return read_lines(self.log_files() if files is None else files, self.root.uri)

    def pages(self, files: DataFrame | None = None) -> DataFrame:
        """Read the ``path`` and ``body`` of the list pages in a subset of :meth:`files`, by default all pages."""
        if files is None:
            files = self.files(lambda folder: folder.partition("/")[0] == PAGES_FOLDER)
        contents_df = with_content(
            files.filter(is_page(F.col("path"))).select("path"), self.root.uri
        )
        return contents_df.select("path", F.col("content").cast("string").alias("body"))

    def read_parquet(
        self, files: Sequence[str], schema: StructType
    ) -> tuple[DataFrame, Column]:
        """Read Parquet files that pass :func:`spark_can_open`. Return the rows and an expression for their source path."""
        uris = [_escape_glob((self.root / path).uri) for path in files]
        return self.spark.read.schema(schema).parquet(*uris), _relative_path(self.root)


def _get_file_info(filesystem: FileSystem, path: str) -> FileInfo:
    """Return file metadata, treating an invalid path (such as one that is too long) as a missing file."""
    try:
        return filesystem.get_file_info(path)
    except pa.ArrowInvalid:
        return FileInfo(path)
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return FileInfo(path)


def _to_listing_batch(entries: list[FileInfo], base_path: str) -> pa.RecordBatch:
    mtime_micros = [entry.mtime_ns and entry.mtime_ns // 1000 for entry in entries]
    return pa.record_batch(
        {
            "path": pa.array(
                [entry.path[len(base_path) + 1 :] for entry in entries], pa.string()
            ),
            "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            "modified_at": pa.array(mtime_micros, pa.timestamp("us", "UTC")),
        }
    )


def new_files_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a recursive stream reader that processes each file once, in micro-batches of about ``batch_bytes``."""
    # The default maxFileAge would skip late files modified more than a week before the newest file.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def stream_lines(
    spark: SparkSession, root: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the rows of :meth:`FileTree.lines`, reading each log file once, in full, when it appears.

    Uses Spark's file source, so names that start with a dot or underscore are treated as incomplete and skipped.
    """
    folder = Location(spark, root)
    files_df = new_files_reader(spark, batch_bytes).load(
        _escape_glob(folder.uri), "binaryFile", _BINARY_FILE_SCHEMA
    )
    return _read_numbered_lines(files_df.filter(is_log(_relative_path(folder))), folder)


def with_content(
    files: DataFrame, root: str, piece_bytes: int | None = None
) -> DataFrame:
    """Add each file's ``content``. Every file is opened, so filter ``files`` first.

    With ``piece_bytes``, each file is split into consecutive rows of at most that many bytes.
    """
    folder = get_task_folder(files.sparkSession, Location(files.sparkSession, root).uri)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = folder.open()
        for batch in batches:
            yield from _read_contents(filesystem, base_path, batch, piece_bytes)

    schema = StructType([*files.schema, StructField("content", BinaryType())])
    return repartition_for_parallelism(files, "path").mapInArrow(read_batches, schema)


def _read_contents(
    filesystem: FileSystem,
    base_path: str,
    files: pa.RecordBatch,
    piece_bytes: int | None,
) -> Iterator[pa.RecordBatch]:
    """Add file contents to the input rows, yielding a batch whenever :data:`BATCH_BYTES` are buffered."""
    row_indices, chunks, buffered_bytes = [], [], 0
    for row_index, path in enumerate(files["path"].to_pylist()):
        with filesystem.open_input_stream(
            f"{base_path}/{path}", compression=None
        ) as stream:
            # An empty file still produces one empty chunk.
            for chunk in itertools.chain(
                [stream.read(piece_bytes)], iter(lambda: stream.read(piece_bytes), b"")
            ):
                row_indices.append(row_index)
                chunks.append(chunk)
                buffered_bytes += len(chunk)
                if buffered_bytes >= BATCH_BYTES:
                    yield files.take(row_indices).append_column(
                        "content", pa.array(chunks, pa.binary())
                    )
                    row_indices, chunks, buffered_bytes = [], [], 0
    if row_indices:
        yield files.take(row_indices).append_column(
            "content", pa.array(chunks, pa.binary())
        )


class RawFolder:
    """An extract source backed by a folder tree of log files, snapshot files and list pages.

    A file's modification time is used as its delivery time. The tree is listed on first use.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = str(root)
        self._tree = FileTree(spark, root)

    @cached_property
    def listing(self) -> DataFrame:
        path = F.col("path")
        files_df = self._tree.files().filter(~is_page(path))
        return files_df.select(
            "path",
            paths.partition_value("path", paths.SITE_KEY).alias("site_luid"),
            F.when(is_snapshot(path), SNAPSHOTS).otherwise(LOGS).alias("dataset"),
            "size_bytes",
            F.col("modified_at").alias("delivered_at"),
        )

    @cached_property
    def pages(self) -> DataFrame:
        return materialize(self._tree.pages(), "pages")

    def fetch(self, dataset: str, requested_df: DataFrame) -> DataFrame:
        sizes_df = self.listing.select(
            "path", F.col("size_bytes").alias("declared_bytes")
        )
        return with_content(
            requested_df.join(sizes_df, "path"),
            self.root,
            LOG_CHUNK_BYTES if dataset == LOGS else None,
        )


def spark_can_open(path: Column) -> Column:
    return ~path.rlike(r"(?:\A|/)[._]|:|\._COPYING_\z")


def is_page(path: Column) -> Column:
    return path.startswith(f"{PAGES_FOLDER}/")


def is_snapshot(path: Column) -> Column:
    return path.contains("entityType=") | path.endswith(".parquet")


def is_log(path: Column) -> Column:
    """Return whether a file can be read as JSON Lines. This includes snapshots delivered as text."""
    return ~is_page(path) & ~path.endswith(".parquet")


def _read_numbered_lines(files: DataFrame, root: Location) -> DataFrame:
    has_trailing_newline = F.substring("content", -1, 1) == F.lit(b"\n")
    text = F.substring(
        "content", 1, F.length("content") - has_trailing_newline.cast("int")
    ).cast("string")
    lines_df = files.select(_relative_path(root), text.alias("text")).select(
        "path", F.posexplode(F.split("text", "\n"))
    )
    return lines_df.select(
        "path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.col("col").alias("line"),
    )


def _escape_glob(uri: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", uri)


def _relative_path(root: Location) -> Column:
    """Return the file path relative to ``root``. Uses ``_metadata`` so that filters are pushed down to file listing."""
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    prefix = re.sub(_SCHEME_AND_HOST, "", root.uri).rstrip("/") + "/"
    return F.substr(
        F.regexp_replace(decoded_path, _SCHEME_AND_HOST, ""), F.lit(len(prefix) + 1)
    ).alias("path")
