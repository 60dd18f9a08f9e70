"""Parse log lines into records.

A *record* is a line that is exactly one valid JSON object. A line that is neither a record nor
blank is *bad*. DataFrames of lines have at least the columns ``path``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakepipe.frames import unique_column_name, with_columns_once
from lakepipe.functions.paths import file_type, has_type
from lakepipe.functions.text import is_blank, null_to_empty, trim_whitespace
from lakepipe.functions.values import is_parsed_from_text, read_text, read_value

ALL_AS_TEXT = MapType(StringType(), StringType())
ALL_AS_JSON = MapType(StringType(), VariantType())

_END_MARKER = "__end_of_text__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
    "maxStringLen": str(2**31 - 1),
}


def with_record(
    df: DataFrame, schema: StructType | MapType, text: str = "line"
) -> DataFrame:
    """Parse the ``text`` column with ``schema`` into ``record``, which is null unless the text is one JSON object.

    Each value is parsed once. Fields outside ``schema`` are validated but never materialized.
    """
    marker = _END_MARKER
    if isinstance(schema, StructType):
        marker = unique_column_name(marker, schema.names)
        schema = StructType([*schema, StructField(marker, StringType())])
    # Spark stops parsing after the first value, so it would accept '{"a":1} junk'. Wrap the text in
    # an array and append an end marker: it is valid only if the marker parses as the second element.
    wrapped_json = F.concat(
        F.lit('{"values":['), F.col(text), F.lit(f',{{"{marker}":""}}]}}')
    )
    envelope_schema = (
        StructType().add("values", ArrayType(schema)).add("unparsed", StringType())
    )
    parsed = with_columns_once(
        df, {"record": F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)}
    )
    values = F.col("record.values")
    is_valid = (
        F.col("record.unparsed").isNull()
        & (F.size(values) == 2)
        & F.get(values, 1)[marker].isNotNull()
    )
    return parsed.withColumn("record", F.when(is_valid, F.get(values, 0)))


def build_parse_schema(fields: Mapping[str, str]) -> StructType:
    """Build the cheapest schema for parsing ``fields``, a mapping of field name to column type."""
    return StructType(
        [
            StructField(
                name, StringType() if is_parsed_from_text(data_type) else VariantType()
            )
            for name, data_type in fields.items()
        ]
    )


def typed_fields(parsed: Column, fields: Mapping[str, str]) -> dict[str, Column]:
    """Extract typed columns from a struct parsed with a schema from :func:`build_parse_schema`."""
    return {
        name: (read_text if is_parsed_from_text(data_type) else read_value)(
            parsed[name], data_type
        )
        for name, data_type in fields.items()
    }


def read_records(lines: DataFrame, /, **fields: str) -> DataFrame:
    """Filter to valid records and add the given top-level fields as typed columns of the same name.

    For example ``read_records(lines, eventTime="timestamp", duration="bigint")``.
    """
    records = with_record(lines, build_parse_schema(fields)).filter(is_record())
    return with_columns_once(records, typed_fields(F.col("record"), fields)).drop(
        "record"
    )


def filter_by_type(files: DataFrame, *types: str) -> DataFrame:
    """Filter to rows whose path matches one of the file types. Apply this before parsing."""
    return files.filter(has_type("path", types))


def is_record() -> Column:
    return F.col("record").isNotNull()


def is_bad_line() -> Column:
    return F.col("record").isNull() & ~is_blank("line")


def event_type() -> Column:
    """Return the event type derived from a line's path, or '' if there is none."""
    return null_to_empty(file_type("path"))


def line_digest() -> Column:
    """Return the trimmed line's 32-byte SHA-256 digest, used to deduplicate without shuffling the text."""
    line = F.col("line")
    text = F.when(line.startswith("{") & line.endswith("}"), line).otherwise(
        trim_whitespace(line)
    )
    return F.unhex(F.sha2(text, 256))


def deduplicate_events(lines: DataFrame, /, **fields: str) -> DataFrame:
    """Return ``site_luid``, ``event_type`` and the given fields for each distinct event.

    Each task deduplicates its rows before the shuffle, so heavily duplicated events do not cause skew.
    """
    records = read_records(lines, **fields)
    events = records.select(
        "site_luid",
        event_type().alias("event_type"),
        line_digest().alias("digest"),
        *fields,
    )
    return events.distinct().drop("digest")
