"""Select the latest files and their rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.frames import (
    materialize_lookup,
    materialize_lookup_with_metrics,
    with_columns_once,
)
from lakepipe.functions import paths
from lakepipe.functions.times import TimestampLike, timestamp_literal, from_micros
from lakepipe.operators.running import running_total

MAX_TYPES = 10_000


class CurrentSnapshot(NamedTuple):
    """The rows and files of each site's latest snapshot, and the latest partition hour across all sites."""

    rows: DataFrame
    files: DataFrame
    time: datetime | None


def keep_max_per_group(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the rows with the maximum ``order`` value per group, including ties. Null keys form a group.

    Uses an aggregation and a semi join instead of a window to avoid shuffling an entire group to one task.
    """
    max_df = rows.groupBy(*keys).agg(F.max(order).alias(order))
    join_keys_df = max_df.select(F.struct(*keys, order).alias("winner"))
    return rows.join(
        join_keys_df, F.struct(*keys, order) == F.col("winner"), "left_semi"
    )


def with_path_metadata(files_df: DataFrame, type_key: str | None = None) -> DataFrame:
    """Add ``type_name``, ``site``, ``date_tuple`` and the partition ``hour``, parsed from ``path``.

    If ``type_key`` is given, the type is read from that partition key.
    """
    type_name = (
        paths.partition_value("path", type_key) if type_key else paths.file_type("path")
    )
    metadata_cols = {
        "type_name": type_name,
        "site": paths.site("path"),
        "date_tuple": paths.date_tuple("path"),
    }
    return with_columns_once(files_df, metadata_cols).withColumn(
        "hour", paths.partition_hour(F.col("date_tuple"))
    )


def dated_files(rows: DataFrame) -> DataFrame:
    """Return ``path``, ``site`` and ``hour`` for each source file of ``rows`` that has a partition hour."""
    return (
        with_path_metadata(rows.select("path").distinct())
        .select("path", "site", "hour")
        .dropna()
    )


def current_files(
    files_df: DataFrame,
    before: TimestampLike | None = None,
    per_type: bool = True,
    type_key: str | None = None,
) -> DataFrame:
    """Return the distinct paths of each site's latest snapshot, with path metadata.

    The latest hour is computed per site so that lagging sites are not dropped. If ``before`` is given,
    only files with an earlier partition hour are considered.
    """
    metadata_df = with_path_metadata(files_df.select("path").distinct(), type_key)
    if before is not None:
        metadata_df = metadata_df.filter(F.col("hour") < timestamp_literal(before))
    return keep_max_per_group(
        metadata_df, ["type_name", "site"] if per_type else ["site"], "date_tuple"
    )


def filter_current_files(
    files_df: DataFrame,
    before: TimestampLike | None = None,
    type_key: str | None = None,
) -> DataFrame:
    """Filter ``files_df`` to the latest snapshot of each type and site."""
    latest_paths_df = current_files(files_df, before, type_key=type_key).select("path")
    return files_df.join(
        materialize_lookup(latest_paths_df, "current-files"), "path", "left_semi"
    )


def current_snapshot(
    rows: DataFrame, before: TimestampLike | None = None, site: str = paths.SITE_KEY
) -> CurrentSnapshot:
    """Select each site's latest snapshot from all snapshot rows of one type, without deduplicating.

    ``path`` is dropped, and the column named by ``site`` is added unless it already exists.
    Paths are parsed once per file, not once per row.
    """
    latest_df = current_files(rows, before, per_type=False).select(
        "path", F.col("site").alias(site), "date_tuple"
    )
    lookup = materialize_lookup_with_metrics(
        latest_df,
        "current-files",
        newest=F.unix_micros(paths.partition_hour(F.max("date_tuple"))),
    )
    files_df = lookup.frame.drop("date_tuple")
    snapshot_df = rows.join(
        files_df.drop(site) if site in rows.columns else files_df, "path"
    ).drop("path")
    return CurrentSnapshot(snapshot_df, files_df, from_micros(lookup.figures["newest"]))


def current_rows(rows: DataFrame) -> DataFrame:
    """Return the rows of each site's latest snapshot, with a ``site`` column."""
    return current_snapshot(rows, site="site").rows


def dated_rows(rows: DataFrame) -> DataFrame:
    """Return the snapshot rows that have a partition hour, replacing ``path`` with ``site`` and ``hour``."""
    return rows.join(materialize_lookup(dated_files(rows), "dated-files"), "path").drop(
        "path"
    )


def latest_per_type(files_df: DataFrame, *keys: str) -> DataFrame:
    """Return the files from each type's latest hour across all sites. Files without a type are always kept."""
    metadata_df = with_path_metadata(files_df)
    candidates_df = metadata_df.withColumn(
        "date_tuple", F.when(F.col("type_name").isNotNull(), F.col("date_tuple"))
    )
    return keep_max_per_group(candidates_df, [*keys, "type_name"], "date_tuple").select(
        files_df.columns
    )


def rank_fallback_files(files_df: DataFrame, type_key: str = "entityType") -> DataFrame:
    """Rank each type's files from newest to oldest so that readers can fall back to older ones.

    Returns ``path``, ``type_name``, ``candidate_no`` and ``is_latest``.
    """
    metadata_df = files_df.select(
        "path",
        paths.partition_value("path", type_key).alias("type_name"),
        F.transform(paths.date_tuple("path"), lambda part: -part).alias("age"),
    )
    ranked_df = running_total(
        metadata_df, ["type_name"], ["age", "path"], F.lit(1), "candidate_no"
    )
    latest_df = metadata_df.groupBy(F.col("type_name").alias("group")).agg(
        F.min("age").alias("least_age")
    )
    joined_df = ranked_df.join(
        materialize_lookup(latest_df, "newest-per-type"),
        F.col("type_name").eqNullSafe(F.col("group")),
    )
    is_latest = F.col("type_name").isNull() | (F.col("age") == F.col("least_age"))
    return joined_df.select(
        "path", "type_name", "candidate_no", is_latest.alias("is_latest")
    )
