"""Archive raw records by event date, as plain Parquet that other tools can read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.functions.times import TimestampLike, timestamp_literal, parse_time, utc
from lakepipe.sinks.plain_table import PlainTable
from lakepipe.sources.records import (
    is_bad_line,
    is_record,
    build_parse_schema,
    with_record,
)
from lakepipe.sources.rejects import build_reject_column

COLUMNS = (
    "path string, line_no bigint, eventTime timestamp, line string, event_day date"
)


def append_deliveries(
    table: PlainTable, lines: DataFrame, until: TimestampLike
) -> None:
    """Append records delivered from the last watermark up to ``until`` (exclusive), quarantining malformed lines.

    ``until`` is committed with the rows as the new watermark, so repeated calls are idempotent.
    """
    table.finish()
    watermark = table.entry().properties.get("delivered_until")
    if watermark and utc(watermark) >= utc(until):
        return
    delivered_at = F.col("delivered_at")
    new_df = lines.filter(
        (delivered_at < timestamp_literal(until))
        & (delivered_at >= timestamp_literal(watermark) if watermark else True)
    )
    parsed_df = with_record(
        new_df, build_parse_schema({"eventTime": "timestamp"})
    ).filter(is_record() | is_bad_line())
    events_df = parsed_df.withColumn("eventTime", parse_time(F.col("record.eventTime")))
    reject_col = build_reject_column(~is_record(), F.col("line"), F.col("line_no"))
    output_df = events_df.select(
        "path",
        "line_no",
        "eventTime",
        "line",
        F.to_date("eventTime").alias("event_day"),
        reject_col,
    )
    table.commit_append(
        table.stage(output_df), {"delivered_until": utc(until).isoformat()}
    )


def describe_days(table: PlainTable, small_file_bytes: int) -> DataFrame:
    """Return row and file statistics per event date from a direct Parquet scan of the table directory."""
    events_df = table.spark.read.schema(COLUMNS).parquet(table.root.uri)
    file_stats_df = events_df.groupBy(
        "event_day", "path", "_metadata.file_name", "_metadata.file_size"
    ).agg(F.count("*").alias("rows"), F.max("eventTime").alias("last_event"))
    return file_stats_df.groupBy("event_day").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("path").alias("source_files"),
        F.max("last_event").alias("last_event"),
        F.count_distinct("file_name").alias("data_files"),
        F.count_distinct(
            F.when(F.col("file_size") < small_file_bytes, F.col("file_name"))
        ).alias("small_files"),
    )
