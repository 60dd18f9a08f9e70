"""Schema discovery: infer field names and types from raw records."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from lakepipe.frames import collect_at_most
from lakepipe.functions import paths
from lakepipe.functions.text import is_blank
from lakepipe.functions.times import from_micros, looks_like_timestamp
from lakepipe.functions.values import json_type
from lakepipe.sources.records import (
    ALL_AS_JSON,
    ALL_AS_TEXT,
    is_record,
    read_records,
    with_record,
)

MAX_COLUMNS = 10_000
_SAMPLE_LINES = 1_000


def explode_fields(
    lines: DataFrame,
    *keep_cols: Column | str,
    shape: MapType = ALL_AS_TEXT,
    but: Collection[str] = (),
) -> DataFrame:
    """Explode records into one row per top-level key, with its ``field_name`` and last ``value``.

    Keys listed in ``but`` are excluded.
    """
    records = with_record(lines.select(*keep_cols, "line"), shape)
    fields = (
        F.map_filter("record", lambda name, _: ~name.isin(list(but)))
        if but
        else F.col("record")
    )
    # The parser preserves duplicate keys; calling map_concat on a single map deduplicates them.
    entries = F.explode(F.map_concat(fields)).alias("field_name", "value")
    return records.select(*records.drop("line", "record").columns, entries)


def _aggregate_by_key_list(
    lines: DataFrame, agg_exprs: Sequence[Column], group_cols: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``agg_exprs`` per group and distinct key list, then explode to one row per ``field_name``.

    Key lists have low cardinality, so aggregating first leaves few rows to explode.
    """
    records = with_record(lines, ALL_AS_TEXT).filter(is_record())
    key_list_stats = records.groupBy(
        *group_cols, F.map_keys("record").alias("names")
    ).agg(*agg_exprs)
    return key_list_stats.withColumn(
        "field_name", F.explode(F.array_distinct("names"))
    ).drop("names")


def count_records_by_field(lines: DataFrame) -> DataFrame:
    """Return the ``record_count`` per ``field_name``, including records where the key is present but null."""
    counts = _aggregate_by_key_list(lines, [F.count("*").alias("records")])
    return counts.groupBy("field_name").agg(F.sum("records").alias("record_count"))


def field_delivery_stats(lines: DataFrame, **group_cols: Column) -> DataFrame:
    """Return the first and last delivery times and the record count per group and ``field_name``."""
    agg_exprs = [
        F.min("delivered_at").alias("first"),
        F.max("delivered_at").alias("last"),
        F.count("*").alias("records"),
    ]
    stats = _aggregate_by_key_list(
        lines, agg_exprs, [expr.alias(name) for name, expr in group_cols.items()]
    )
    return stats.groupBy(*group_cols, "field_name").agg(
        F.min("first").alias("first_delivered"),
        F.max("last").alias("last_delivered"),
        F.sum("records").alias("record_count"),
    )


def get_fields_first_seen(lines: DataFrame) -> dict[str, datetime]:
    """Return the first delivery time of each top-level field, sorted by name."""
    first_seen = field_delivery_stats(lines).select(
        "field_name", F.unix_micros("first_delivered")
    )
    return {
        name: from_micros(micros)
        for name, micros in sorted(collect_at_most(first_seen, MAX_COLUMNS, "fields"))
    }


def infer_field_types(lines: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """Return the ``record_count`` and inferred ``column_type`` for each ``field_name`` not in ``but``.

    A field is a 'timestamp' if it has at least one non-blank value and all such values look like timestamps.
    Every other field is a 'string', so that inference never loses a value.
    """
    column_type = F.when(F.bool_and(_is_timestamp()), "timestamp").otherwise("string")
    return (
        explode_fields(lines, but=but)
        .groupBy("field_name")
        .agg(F.count("*").alias("record_count"), column_type.alias("column_type"))
    )


def _is_timestamp() -> Column:
    """Return whether ``value`` looks like a timestamp, or null if it is blank."""
    return F.when(~is_blank(F.col("value")), looks_like_timestamp(F.col("value")))


def discover_columns(
    lines: DataFrame, time_fields: Sequence[str] | None = None
) -> dict[str, str]:
    """Return the name and type of every top-level field, sorted by name.

    Passing ``time_fields`` avoids inspecting values. Otherwise, a single non-timestamp value makes a field
    a string, so fields identified as strings in an initial sample are skipped in the full scan.
    """
    string_fields = {}
    if time_fields is None:
        non_timestamps = (
            explode_fields(lines.select("line").limit(_SAMPLE_LINES))
            .filter(~_is_timestamp())
            .select("field_name")
        )
        string_fields = {
            name: "string"
            for (name,) in collect_at_most(
                non_timestamps.distinct(), MAX_COLUMNS, "fields"
            )
        }
        fields = infer_field_types(lines, but=string_fields)
    else:
        is_time_field = F.col("field_name").isin(list(time_fields))
        fields = count_records_by_field(lines).withColumn(
            "column_type", F.when(is_time_field, "timestamp").otherwise("string")
        )
    field_rows = collect_at_most(fields, MAX_COLUMNS, "fields")
    return dict(
        sorted(
            [
                *string_fields.items(),
                *((row.field_name, row.column_type) for row in field_rows),
            ]
        )
    )


def sample_first_records(lines: DataFrame) -> DataFrame:
    """Sample one line per type: the first record of the first file, in path order, that starts with a valid record.

    Only the first non-blank line of each file is parsed.
    """
    first_lines = (
        lines.filter(~is_blank("line"))
        .groupBy("path")
        .agg(F.min_by("line", "line_no").alias("line"))
    )
    samples = (
        read_records(first_lines)
        .groupBy(paths.file_type("path"))
        .agg(F.min(F.struct("path", "line")).alias("first"))
    )
    return samples.select("first.*")


def sample_coverage(lines: DataFrame) -> DataFrame:
    """Return each field's total record count, with its count and inferred type from :func:`sample_first_records`."""
    sample_stats = infer_field_types(sample_first_records(lines)).withColumnsRenamed(
        {"record_count": "sample_count", "column_type": "sampled_type"}
    )
    return (
        count_records_by_field(lines)
        .join(sample_stats, "field_name", "left")
        .fillna(0, ["sample_count"])
    )


def profile_field_types(lines: DataFrame, group_col: Column) -> DataFrame:
    """Count records per group, field and JSON type, and flag fields with conflicting non-null types."""
    values = explode_fields(lines, group_col, shape=ALL_AS_JSON)
    keys = values.drop("value").columns
    # Only the outermost type matters. It is mapped to a JSON type name once per group rather than per value.
    outer_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    variant_counts = values.groupBy(*keys, outer_type.alias("kind")).agg(
        F.count("*").alias("records")
    )
    counts = variant_counts.groupBy(*keys, json_type("kind").alias("json_type")).agg(
        F.sum("records").alias("record_count")
    )
    non_null_type = F.nullif("json_type", F.lit("null"))
    window = Window.partitionBy("field_name")
    return counts.withColumn(
        "conflict",
        ~F.min(non_null_type)
        .over(window)
        .eqNullSafe(F.max(non_null_type).over(window)),
    )
