"""Column metadata for analysts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakepipe.frames import create_local_frame
from lakepipe.functions.text import caption
from lakepipe.operators.schema import target_type

# Maps each target column type to the (data type, role, kind) used by analytics tools.
FIELD_ROLES = {
    "bigint": ("integer", "measure", "quantitative"),
    "double": ("real", "measure", "quantitative"),
    "timestamp": ("datetime", "dimension", "ordinal"),
    "boolean": ("boolean", "dimension", "nominal"),
    "string": ("string", "dimension", "nominal"),
}


def describe_columns(
    spark: SparkSession, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return one row per table and column, with a readable caption and the column's analytical role."""
    rows = [
        (
            table,
            field.name,
            *FIELD_ROLES.get(
                target_type(field.dataType).simpleString(), FIELD_ROLES["string"]
            ),
        )
        for table, schema in schemas.items()
        for field in schema
    ]
    output_schema = "table_name string, column_name string, datatype string, role string, kind string"
    return create_local_frame(spark, rows, output_schema).select(
        "table_name",
        "column_name",
        caption("column_name").alias("caption"),
        "datatype",
        "role",
        "kind",
    )
