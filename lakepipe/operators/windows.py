"""Time windows over a file listing: extract lookback, chunking and delivery gap detection."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.errors import DeliveryGapError, SettingsError, require_choice
from lakepipe.frames import collect_at_most, create_local_frame
from lakepipe.functions import paths
from lakepipe.functions.times import TimestampLike, timestamp_literal, utc
from lakepipe.operators.selection import MAX_TYPES, with_path_metadata
from lakepipe.sources.landing import SNAPSHOTS

log = logging.getLogger(__name__)

# Maximum time range that the source supports in a single listing request.
MAX_CHUNK_HOURS = 168
# Snapshot delivery intervals, the number of intervals an extract looks back, and the number of
# missed deliveries after which a snapshot is stale.
CADENCES = {"hourly": timedelta(hours=1), "daily": timedelta(days=1)}
LOOKBACK_INTERVALS = 4
STALE_INTERVALS = 2
GAP_ACTIONS = ("warn", "error", "ignore")

_MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class TimeWindow:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def between(cls, start: TimestampLike, end: TimestampLike) -> TimeWindow:
        if utc(start) > utc(end):
            raise SettingsError(
                f"the window from {start} to {end} ends before it starts"
            )
        return cls(utc(start), utc(end))

    @classmethod
    def ending(cls, end: TimestampLike, duration: timedelta) -> TimeWindow:
        return cls.between(utc(end) - duration, end)

    def holds(self, time_col: Column | str) -> Column:
        time_col = F.col(time_col) if isinstance(time_col, str) else time_col
        return (time_col >= timestamp_literal(self.start)) & (
            time_col < timestamp_literal(self.end)
        )


def time_chunks(
    spark: SparkSession, window: TimeWindow, hours: int = MAX_CHUNK_HOURS
) -> DataFrame:
    """Split the window into consecutive chunks numbered from 1. The last chunk may be shorter."""
    duration = _chunk_length(hours)
    num_chunks = -((window.start - window.end) // duration)
    start = timestamp_literal(window.start) + F.col("id") * F.lit(duration)
    end = F.least(start + F.lit(duration), timestamp_literal(window.end))
    return spark.range(num_chunks, numPartitions=1).select(
        (F.col("id") + 1).cast("int").alias("chunk_no"),
        start.alias("chunk_start"),
        end.alias("chunk_end"),
        ((F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_HOUR).alias(
            "span_hours"
        ),
    )


def chunk_number(
    time_col: str, window: TimeWindow, hours: int = MAX_CHUNK_HOURS
) -> Column:
    """Compute the chunk number of a timestamp in the window, using arithmetic to avoid a range join."""
    elapsed_micros = F.unix_micros(time_col) - F.unix_micros(
        timestamp_literal(window.start)
    )
    chunk_micros = _chunk_length(hours) // timedelta(microseconds=1)
    return (F.call_function("div", elapsed_micros, F.lit(chunk_micros)) + 1).cast("int")


def _chunk_length(hours: int) -> timedelta:
    return timedelta(hours=min(max(hours, 1), MAX_CHUNK_HOURS))


def chunk_workload(
    listing_df: DataFrame, window: TimeWindow, hours: int = MAX_CHUNK_HOURS
) -> DataFrame:
    """For each chunk, count the listing rows and the files not seen in an earlier chunk."""
    chunked_df = listing_df.filter(window.holds("delivered_at")).select(
        chunk_number("delivered_at", window, hours).alias("chunk_no"),
        paths.clean_path("path").alias("path"),
    )
    row_counts_df = chunked_df.groupBy("chunk_no").agg(
        F.count("*").alias("listed_rows")
    )
    first_seen_df = (
        chunked_df.filter(F.col("path") != "")
        .groupBy("path")
        .agg(F.min("chunk_no").alias("chunk_no"))
    )
    file_counts_df = first_seen_df.groupBy("chunk_no").agg(
        F.count("*").alias("new_files")
    )
    chunks_df = time_chunks(listing_df.sparkSession, window, hours)
    return (
        chunks_df.join(row_counts_df, "chunk_no", "left")
        .join(file_counts_df, "chunk_no", "left")
        .fillna(0, ["listed_rows", "new_files"])
    )


def delivery_gaps(
    listing_df: DataFrame,
    window: TimeWindow,
    types: Sequence[str] | None = None,
    cadence: str = "hourly",
) -> DataFrame:
    """Find the snapshots that are overdue at the end of the window.

    A type is 'stale' for a site if its latest hour is more than two delivery intervals old, and 'missing' if
    no site delivered it within the window. ``types`` defaults to all types delivered before the window's end.
    """
    require_choice("cadence", cadence, CADENCES)
    type_filter = (
        paths.file_type("path").isNotNull()
        if types is None
        else paths.has_type("path", types)
    )
    files_df = listing_df.filter(
        (F.col("dataset") == SNAPSHOTS)
        & (F.col("delivered_at") < timestamp_literal(window.end))
        & type_filter
    )
    if types is None:
        expected_df = files_df.select(
            paths.file_type("path").alias("entity_type")
        ).distinct()
    else:
        expected_df = create_local_frame(
            listing_df.sparkSession,
            [(name,) for name in sorted(set(types))],
            "entity_type string",
        )
    recent_df = with_path_metadata(
        files_df.filter(window.holds("delivered_at"))
    ).withColumnRenamed("type_name", "entity_type")
    latest_df = recent_df.groupBy("entity_type", "site_luid").agg(
        F.max("hour").alias("newest_hour")
    )
    stale_df = latest_df.filter(
        F.col("newest_hour")
        < timestamp_literal(window.end - STALE_INTERVALS * CADENCES[cadence])
    )
    missing_df = expected_df.join(
        recent_df.select("entity_type").distinct(), "entity_type", "left_anti"
    )
    return stale_df.select(F.lit("stale").alias("gap"), "*").unionByName(
        missing_df.withColumn("gap", F.lit("missing")), allowMissingColumns=True
    )


def handle_gaps(gaps_df: DataFrame, action: str = "warn") -> int:
    """Log, raise on or ignore the gaps from :func:`delivery_gaps`. Returns the number of gaps reported."""
    require_choice("gap action", action, GAP_ACTIONS)
    if action == "ignore":
        return 0
    summary_df = gaps_df.groupBy("gap", "entity_type").agg(
        F.count("*").alias("gaps"), F.min("site_luid").alias("example")
    )
    summary_rows = sorted(
        collect_at_most(summary_df, MAX_TYPES, "entity types"),
        key=lambda row: (row.gap, row.entity_type),
    )
    messages = [
        (
            f"no site delivered {row.entity_type}"
            if row.gap == "missing"
            else f"{row.entity_type} is stale for {row.gaps} site(s), such as {row.example}"
        )
        for row in summary_rows
    ]
    if messages and action == "error":
        raise DeliveryGapError("; ".join(messages))
    for message in messages:
        log.warning("snapshot gap: %s", message)
    return sum(row.gaps for row in summary_rows)
