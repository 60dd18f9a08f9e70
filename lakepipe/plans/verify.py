"""Reconcile a downstream copy with the load target it was exported from.

An export relies on the version it recorded for a destination. This check reads the data on both sides instead, so it
also detects a copy that was modified, restored from a backup or lost.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.frames import create_local_frame, union_all
from lakepipe.functions.text import column
from lakepipe.plans.load import Target

_ROW_HASH_SCHEMA = "table_name string, day date, is_copy boolean, hash decimal(20, 0)"


def compare_copy(
    target: Target, copy: Target, time_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``target_rows``, ``copy_rows`` and a comparison ``status`` for each ``table_name`` and ``day``.

    ``status`` is 'equal', 'different', 'missing' (rows only in the target) or 'extra' (rows only in the copy).
    ``time_columns`` maps each table to the column that ``day`` is derived from; rows without a date are grouped under
    a null day. The comparison ignores row and column order, but not column names, column types or duplicate counts.

    Each side is scanned once. Only counts and sums of 64-bit row hashes are shuffled.
    """
    hashed = [
        _hash_rows(
            side.table(name).read(), name, (time_columns or {}).get(name), is_copy
        )
        for side, is_copy in ((target, False), (copy, True))
        for name in side.table_names()
    ]
    by_day = union_all(
        [create_local_frame(target.spark, [], _ROW_HASH_SCHEMA), *hashed]
    ).groupBy("table_name", "day")
    totals = by_day.agg(
        F.count_if(~F.col("is_copy")).alias("target_rows"),
        F.count_if("is_copy").alias("copy_rows"),
        F.sum(F.when(F.col("is_copy"), -F.col("hash")).otherwise(F.col("hash"))).alias(
            "balance"
        ),
    )
    status = (
        F.when(F.col("copy_rows") == 0, "missing")
        .when(F.col("target_rows") == 0, "extra")
        .when(
            (F.col("target_rows") == F.col("copy_rows")) & (F.col("balance") == 0),
            "equal",
        )
        .otherwise("different")
    )
    return totals.withColumn("status", status).drop("balance")


def _hash_rows(
    df: DataFrame, table_name: str, time_column: str | None, is_copy: bool
) -> DataFrame:
    timestamp = column(time_column) if time_column in df.columns else F.lit(None)
    return df.select(
        F.lit(table_name).alias("table_name"),
        timestamp.try_cast("date").alias("day"),
        F.lit(is_copy).alias("is_copy"),
        _row_hash(df).cast("decimal(20, 0)").alias("hash"),
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash each row's values together with the schema and a null flag per column.

    Spark's hash skips nulls, so without the flags a value shifted into an adjacent null column would go undetected.
    """
    columns = [column(name) for name in sorted(df.columns)]
    return F.xxhash64(F.lit(repr(sorted(df.dtypes))), *columns, *map(F.isnull, columns))
