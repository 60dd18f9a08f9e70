"""The landing zone for one tenant's raw data, stored as Parquet tables in a single folder."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.frames import materialize_lookup
from lakepipe.functions.times import TimestampLike, timestamp_literal, from_micros
from lakepipe.session import configure

LOGS = "activitylog"
SNAPSHOTS = "snapshots"

SCHEMAS = {
    "activity_lines": "path string, line_no bigint, site_luid string, delivered_at timestamp, line string",
    "source_listing": "path string, site_luid string, dataset string, size_bytes bigint, delivered_at timestamp",
    "stored_files": "path string, size_bytes bigint, modified_at timestamp",
    "snapshot_files": "path string, delivered_at timestamp, declared_bytes bigint, content binary",
    "reference_pages": "path string, body string",
    "folder_files": "path string, delivered_at timestamp, content binary",
    "field_mappings": (
        "mapping_name string, event_type string, field_name string, field_type string, field_no int, source_spec string"
    ),
}


class Source(Protocol):
    """The input to an extract. Its DataFrames follow the schemas in :data:`SCHEMAS`."""

    listing: DataFrame
    pages: DataFrame

    def fetch(self, dataset: str, requested_df: DataFrame) -> DataFrame | None:
        """Join ``requested_df`` (one row per ``path``) with the file contents. Return None if no files match.

        Logs are returned as ``line_no`` and ``line`` rows, or as consecutive ``content`` chunks. Snapshots
        are returned as one row each, with ``content`` and ``declared_bytes``.
        """


class LogFiles(Protocol):
    """The log file input to a transform."""

    def log_files(self) -> DataFrame:
        """List each log's ``path``, ``size_bytes`` and ``modified_at``. At least one changes whenever the file does."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Read ``path``, ``line_no`` and ``line`` from a subset of :meth:`log_files`."""


class Landing:
    """A :class:`Source` backed by tables at ``<folder>/<name>.parquet``. Configures the Spark session."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            reader = (
                self.spark.read.schema(SCHEMAS[name])
                if name in SCHEMAS
                else self.spark.read
            )
            self._tables[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._tables[name]

    def fetch(self, dataset: str, requested_df: DataFrame) -> DataFrame | None:
        """Fetch the requested files, computing their delivery time range first to limit the content scan to it."""
        files_df = self.snapshot_files if dataset == SNAPSHOTS else self.lines
        requested_df = materialize_lookup(requested_df, "wanted")
        delivered_micros = F.unix_micros("delivered_at")
        min_micros, max_micros = (
            files_df.join(requested_df, "path", "left_semi")
            .agg(F.min(delivered_micros), F.max(delivered_micros))
            .first()
        )
        if min_micros is None:
            return None
        in_range = F.col("delivered_at").between(
            timestamp_literal(from_micros(min_micros)),
            timestamp_literal(from_micros(max_micros)),
        )
        return files_df.filter(in_range).join(requested_df, "path")

    @property
    def lines(self) -> DataFrame:
        """All log file lines. ``site_luid`` is the requested site, or null for tenant-level logs."""
        return self.table("activity_lines")

    @property
    def listing(self) -> DataFrame:
        """The available files, as listed by the source."""
        return self.table("source_listing")

    @property
    def stored(self) -> DataFrame:
        """The inventory of files extracted by earlier runs, one row per path."""
        return self.table("stored_files")

    @property
    def snapshot_files(self) -> DataFrame:
        """Snapshot files as downloaded, with the size declared by the source."""
        return self.table("snapshot_files")

    @property
    def pages(self) -> DataFrame:
        """The pages of the tenant's site and user lists, from every pull."""
        return self.table("reference_pages")

    @property
    def drop_files(self) -> DataFrame:
        """Parquet and CSV files delivered to drop folders by other teams."""
        return self.table("folder_files")

    @property
    def mapping_rows(self) -> DataFrame:
        """User-defined field mappings, one row per mapping, input and output field."""
        return self.table("field_mappings")

    def snapshot_rows(self, entity_type: str) -> DataFrame:
        """Return the rows of all snapshots of an entity type, each with its source file ``path``."""
        return self.table(f"snap_{entity_type}")


class LandedLogs:
    """A :class:`LogFiles` view of the landed logs that were fully delivered ``before`` a cutoff time."""

    def __init__(self, landing: Landing, before: TimestampLike) -> None:
        self.landing, self.before = landing, before

    def log_files(self) -> DataFrame:
        """List the logs whose last line arrived before the cutoff. Sizes are null, as they require reading the lines."""
        delivery_times_df = self.landing.lines.groupBy("path").agg(
            F.max("delivered_at").alias("modified_at")
        )
        complete_df = delivery_times_df.filter(
            F.col("modified_at") < timestamp_literal(self.before)
        )
        return complete_df.select(
            "path", F.lit(None).cast("bigint").alias("size_bytes"), "modified_at"
        )

    def lines(self, files: DataFrame) -> DataFrame:
        lines_df = self.landing.fetch(LOGS, files.select("path"))
        return self.landing.lines.limit(0) if lines_df is None else lines_df
