"""Time-based retention for append tables."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.types import StructField, StructType, TimestampType

from lakepipe.errors import SettingsError
from lakepipe.functions.text import column
from lakepipe.functions.times import timestamp_literal, from_micros
from lakepipe.sinks.table import Segment, Table, is_own

log = logging.getLogger(__name__)


class RetentionResult(NamedTuple):
    """Row counts from a retention pass.

    ``rows_expired`` counts logically deleted rows and ``rows_removed`` the subset that was also physically deleted.
    ``rows_left_behind`` counts all expired rows still in storage, including those from earlier passes.
    """

    rows_expired: int
    rows_removed: int
    rows_left_behind: int


def expire_rows(table: Table, time_column: str, cutoff: datetime) -> RetentionResult:
    """Delete rows older than ``cutoff`` from the table.

    Appends are time-ordered, so whole segments are dropped without a scan and at most one is rewritten.
    Rows with a null timestamp expire with the oldest rows in their segment. The watermark is preserved, which
    prevents deleted rows from being reloaded. Only directories written by this process are physically deleted.
    Those from earlier processes are logged, and their expired rows counted, until they are removed manually.
    """
    version = table.version()
    rows_before = table.row_count()
    if (
        version.number
        and StructField(time_column, TimestampType()) not in version.schema
    ):
        raise SettingsError(
            f"rows of {table.root.uri} cannot expire by {time_column}, which is no time"
        )

    def get_bounds(segment: Segment) -> list[datetime | None]:
        return [
            from_micros(micros)
            for micros in segment.bounds.get(time_column, (None, None))
        ]

    def count_expired(folders: list[str]) -> int:
        reader = table.spark.read.schema(StructType().add(time_column, TimestampType()))
        uris = [(table.root / folder).uri for folder in folders]
        return (
            reader.parquet(*uris, recursiveFileLookup=True).filter(is_expired).count()
            if uris
            else 0
        )

    is_expired = column(time_column) < timestamp_literal(cutoff)
    affected_segments = [
        segment
        for segment in version.segments
        if not (min_ts := get_bounds(segment)[0]) or min_ts < cutoff
    ]
    if affected_segments:
        to_rewrite = [
            segment
            for segment in affected_segments
            if not (max_ts := get_bounds(segment)[1]) or max_ts >= cutoff
        ]
        retained_df = table.read_segments(version.schema, to_rewrite).filter(
            ~is_expired
        )
        table.commit_append(
            table.stage(retained_df, track=time_column), instead_of=affected_segments
        )
    if orphaned_dirs := table.purge():
        log.warning(
            "%s no longer needs these folders of earlier runs: %s",
            table.root.uri,
            ", ".join(orphaned_dirs),
        )
    expired_count = rows_before - table.row_count()
    unpurged_count = count_expired(
        [segment.folder for segment in affected_segments if not is_own(segment.folder)]
    )
    return RetentionResult(
        expired_count, expired_count - unpurged_count, count_expired(orphaned_dirs)
    )
