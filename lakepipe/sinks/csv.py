"""CSV exports that round-trip losslessly through any RFC 4180 reader."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lakepipe.errors import LakepipeError
from lakepipe.functions.text import column, null_to_empty
from lakepipe.sinks.documents import KeyValueStore

# Spark's defaults escape with backslashes and NULs, trim whitespace and infer line endings, all of which alter values.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Export a DataFrame to a new subfolder, record it as the current export, and return its path.

    Nulls are written as empty fields. Each value of a ``partition_by`` column gets a partition folder
    ``by_<column>=<value>``, and the column itself is retained in the files.
    """
    export_name = f"export-{uuid.uuid4().hex}"
    partition_cols = {f"by_{key}": column(key) for key in partition_by}
    writer = (
        df.withColumns(partition_cols)
        .write.partitionBy(*partition_cols)
        .options(**_DIALECT, quoteAll="true", emptyValue="")
    )
    writer.csv(f"{folder}/{export_name}")
    KeyValueStore(df.sparkSession, f"{folder}/_current").replace(
        {"export": export_name, "columns": df.columns}
    )
    return f"{folder}/{export_name}"


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export with all columns as strings. Empty fields are returned as ''."""
    metadata = KeyValueStore(spark, f"{folder}/_current").entries()
    if not metadata:
        raise LakepipeError(f"there is no CSV export in {folder}")
    schema = StructType(
        [StructField(name, StringType()) for name in metadata["columns"]]
    )
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine="true", mode="FAILFAST"
    )
    df = reader.csv(f"{folder}/{metadata['export']}", recursiveFileLookup=True)
    return df.select(
        *(null_to_empty(column(name)).alias(name) for name in schema.names)
    )
