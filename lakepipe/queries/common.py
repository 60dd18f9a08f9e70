"""Shared helpers for the built-in jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.frames import map_in_parallel, materialize
from lakepipe.functions.times import TimestampLike, timestamp_literal, utc
from lakepipe.session import new_work_folder
from lakepipe.sources.records import read_records

# Default as-of date for jobs with a lookback window.
AS_OF = "2026-10-07"
DELIVERED_AT = "_delivered_at"
# The snapshot types that are landed as rows rather than as files.
ROW_ENTITIES = ("users", "workbooks", "projects", "group_users", "permissions")

Prepared = TypeVar("Prepared")


def output_folder(spark: SparkSession, out: str | None, name: str) -> str:
    """Where a job writes: ``out``, or else a new folder under ``spark.checkpoint.dir``."""
    return str(out) if out else new_work_folder(spark, name)


def delivered_records(
    lines: DataFrame, runs: Sequence[TimestampLike], **fields: str
) -> DataFrame:
    """Return the path, line number, fields and delivery time of records delivered before the latest run cutoff.

    With multiple runs, the result is materialized so that records are parsed only once.
    """
    records = read_records(
        lines.filter(
            F.col("delivered_at")
            < timestamp_literal(max(map(utc, runs), default=AS_OF))
        ),
        **fields,
    )
    records = records.select(
        "path", "line_no", *fields, F.col("delivered_at").alias(DELIVERED_AT)
    )
    return materialize(records, "records") if len(runs) > 1 else records


def filter_delivered_before(records: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Filter the output of :func:`delivered_records` to records delivered before ``cutoff``."""
    return records.filter(F.col(DELIVERED_AT) < timestamp_literal(cutoff)).drop(
        DELIVERED_AT
    )


def prepare_runs(
    spark: SparkSession,
    prepare: Callable[[TimestampLike], Prepared],
    runs: Sequence[TimestampLike],
) -> list[Prepared]:
    """Prepare the source for each backfill run in parallel. Only the loads need to run sequentially."""
    cutoffs = list(dict.fromkeys(runs))
    prepared = dict(zip(cutoffs, map_in_parallel(spark, prepare, cutoffs)))
    return [prepared[cutoff] for cutoff in runs]
