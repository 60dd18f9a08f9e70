"""High watermarks: identify new rows, and the late-arriving rows that an incremental load would drop."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from lakepipe.frames import materialize_lookup, materialize
from lakepipe.functions.text import column
from lakepipe.functions.times import timestamp_literal, from_epoch, parse_time

Watermark = datetime | str | int | float | None


def cast_watermark(watermark: Watermark, dtype: DataType = TimestampType()) -> Column:
    """Cast a stored watermark to the column's type, returning null if it is missing or invalid.

    Timestamps may be stored as datetimes, ISO strings, or epoch seconds or milliseconds.
    """
    if watermark is None or dtype != TimestampType():
        return F.lit(watermark).try_cast(dtype)
    if isinstance(watermark, datetime):
        return timestamp_literal(watermark)
    return (
        parse_time(F.lit(watermark))
        if isinstance(watermark, str)
        else from_epoch(F.lit(watermark))
    )


def is_above_watermark(df: DataFrame, field: str, watermark: Watermark) -> Column:
    """Return whether a row is strictly above the watermark. Without a valid watermark, every row is new.

    The watermark is constant-folded, so the predicate is pushed down to the Parquet reader.
    """
    if field not in df.columns:
        return F.lit(watermark is None)
    lower_bound = cast_watermark(watermark, df.schema[field].dataType)
    return lower_bound.isNull() | (column(field) > lower_bound)


def summarize_new_rows_by_watermark(
    df: DataFrame, field: str, watermarks: Mapping[str, Watermark]
) -> DataFrame:
    """For each named watermark, return the new row count, the minimum new value and the watermark after loading."""

    def build_summary(name: str, watermark: Watermark) -> Column:
        is_new = is_above_watermark(df, field, watermark)
        return F.struct(
            F.lit(name).alias("mark_name"),
            cast_watermark(watermark, df.schema[field].dataType).alias("mark"),
            F.count_if(is_new).alias("new_rows"),
            F.min(F.when(is_new, column(field))).alias("first_new"),
            F.max(column(field)).alias("incoming_max"),
        )

    summaries = F.array(
        *(build_summary(name, watermark) for name, watermark in watermarks.items())
    )
    return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def late_row_loss(events: DataFrame) -> DataFrame:
    """Count the rows a daily incremental load would keep and drop, per ``delivery_day`` and ``event_type``.

    ``events`` must have those two columns and ``time``. A day's watermark is the maximum time over all earlier days.
    """
    events = materialize(events, "event-times")
    daily_max = events.groupBy("delivery_day").agg(F.max("time").alias("greatest"))
    # There is only one row per calendar day, so an unpartitioned window is safe.
    earlier_days = Window.orderBy("delivery_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = materialize_lookup(
        daily_max.select(
            "delivery_day", F.max("greatest").over(earlier_days).alias("mark")
        ),
        "daily-marks",
    )
    event_time = F.col("time")
    watermark = F.col("mark")
    return (
        events.join(watermarks, "delivery_day")
        .groupBy("delivery_day", "event_type", "mark")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(watermark.isNull() | (event_time > watermark)).alias("kept"),
            F.count_if(event_time <= watermark).alias("dropped_late"),
            F.count_if(watermark.isNotNull() & event_time.isNull()).alias(
                "dropped_untimed"
            ),
            F.min(F.when(event_time <= watermark, event_time)).alias("oldest_late"),
        )
    )


def delivery_lag(events: DataFrame, threshold_hours: Sequence[int]) -> DataFrame:
    """Return the number of events delivered within each lag threshold, and the maximum lag, per ``event_type``.

    ``events`` must have ``event_type``, ``time`` and ``delivered_at`` columns.
    """
    lag_seconds = F.unix_seconds("delivered_at") - F.unix_seconds("time")
    return events.groupBy("event_type").agg(
        F.count("time").alias("timed"),
        F.count_if(F.col("time").isNull()).alias("untimed"),
        *(
            F.count_if(lag_seconds <= hours * 3600).alias(f"within_{hours}h")
            for hours in threshold_hours
        ),
        F.max(lag_seconds).alias("max_lag_s"),
    )
