"""Manifest for a directory of snapshot or list tables, tracking each table's snapshot timestamp."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakepipe.filesystem import folder_name
from lakepipe.frames import create_local_frame
from lakepipe.functions.times import utc_or_none
from lakepipe.sinks.documents import KeyValueStore
from lakepipe.sinks.table import Table

_COLUMNS = (
    "table_name string, version bigint, snapshot_time string, row_count bigint, source_files string,"
    " pulled string, written_by_run int"
)


@dataclass(frozen=True)
class ManifestEntry:
    """Manifest metadata for one table.

    ``version`` pins the table version that was written. ``snapshot_time`` is an ISO 8601 string, or '' if unknown.
    ``source_files`` names a separate table that lists the input files, since there may be millions.
    """

    version: int
    snapshot_time: str
    row_count: int
    source_files: str | None = None
    pulled: str | None = None
    written_by_run: int | None = None

    @property
    def time(self) -> datetime | None:
        return utc_or_none(self.snapshot_time)


class Manifest:
    """Tracks a transform's output tables for the load phase. A missing or corrupt manifest is treated as empty."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.register = KeyValueStore(spark, f"{folder}/_manifest")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{folder_name(name)}")

    def entries(self) -> dict[str, ManifestEntry]:
        return {
            name: ManifestEntry(**entry)
            for name, entry in sorted(self.register.entries().items())
        }

    def merge(self, entries: Mapping[str, ManifestEntry]) -> None:
        """Upsert ``entries`` by table name, leaving all other entries unchanged."""
        self.register.merge({name: asdict(entry) for name, entry in entries.items()})

    def replace(self, entries: Mapping[str, ManifestEntry]) -> None:
        """Overwrite the manifest with ``entries``."""
        self.register.replace({name: asdict(entry) for name, entry in entries.items()})

    def to_frame(self) -> DataFrame:
        return create_local_frame(
            self.spark,
            [(name, *astuple(entry)) for name, entry in self.entries().items()],
            _COLUMNS,
        )
