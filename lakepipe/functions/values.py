"""Cast loosely typed values to their column type. Values that cannot be cast become null.

JSON values are stored as VARIANT because the cast depends on the source type: as an integer, the number
3.75 becomes 3, while the string "3.75" becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from lakepipe.functions.text import padded_pattern
from lakepipe.functions.times import parse_time

# Case-insensitive type aliases accepted in mappings. Any other name defaults to string.
TYPE_NAMES = {
    "bigint": ("int", "int64", "integer"),
    "double": ("float", "float64", "double"),
    "boolean": ("bool", "boolean"),
    "timestamp": ("timestamp", "datetime", "datetime64"),
}
COLUMN_TYPES = ("string", *TYPE_NAMES)

# Strings parsed as booleans, ignoring case.
TRUE_VALUES = ("true", "1", "yes")
FALSE_VALUES = ("false", "0", "no")

NUMBER_PATTERNS = {
    "bigint": padded_pattern(r"[+-]?\d++"),
    "double": padded_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"),
}


def column_type(type_name: str | None) -> str:
    """Resolve a user-supplied type name to its SQL column type."""
    normalized = (type_name or "").lower()
    return next(
        (sql_type for sql_type, aliases in TYPE_NAMES.items() if normalized in aliases),
        "string",
    )


def read_text(text: Column, sql_type: str) -> Column:
    """Parse a string, such as a CSV field, as one of :data:`COLUMN_TYPES`."""
    if sql_type == "string":
        return text
    if sql_type == "timestamp":
        return parse_time(text)
    if sql_type == "boolean":
        is_true, is_false = (
            text.rlike(rf"(?i)\A(?:{'|'.join(values)})\z")
            for values in (TRUE_VALUES, FALSE_VALUES)
        )
        return F.when(is_true, True).when(is_false, False)
    return F.when(text.rlike(NUMBER_PATTERNS[sql_type]), text.try_cast(sql_type))


def read_value(value: Column, sql_type: str) -> Column:
    """Cast a JSON value to one of :data:`COLUMN_TYPES`.

    Integer casts truncate toward zero, booleans cast to 1 and 0, and any nonzero number is true.
    Only strings can become timestamps, and objects and arrays can only become JSON strings.
    """
    from_text = read_text(value.try_cast("string"), sql_type)
    if is_parsed_from_text(sql_type):
        return from_text
    return F.when(is_string(value), from_text).otherwise(value.try_cast(sql_type))


def is_parsed_from_text(sql_type: str) -> bool:
    """Check whether casting to this type depends only on the value's string representation."""
    return sql_type in ("string", "timestamp")


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def json_type(variant_schema: Column | str) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    base_type = F.substring_index(variant_schema, "<", 1)
    return (
        F.when(base_type == "STRING", "string")
        .when(base_type == "BOOLEAN", "boolean")
        .when(base_type == "OBJECT", "object")
        .when(base_type == "ARRAY", "array")
        .when(base_type.isNull() | (base_type == "VOID"), "null")
        .otherwise("number")
    )


def get_nested_field(value: Column, keys: Sequence[str]) -> Column:
    """Extract a nested field by its literal keys. Return null if a key is missing or its parent is not an object."""
    schema: DataType = VariantType()
    for key in reversed(keys):
        schema = StructType().add(key, schema)
    field = value.try_cast(schema) if keys else value
    for key in keys:
        field = field[key]
    return field
