"""Extract jobs that copy landing zone files to a directory tree. Reruns with the same ``out`` copy only missing files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.frames import union_all
from lakepipe.functions.paths import TYPE_FIRST
from lakepipe.functions.times import TimestampLike
from lakepipe.operators import sites
from lakepipe.operators.windows import TimeWindow
from lakepipe.plans.extract import (
    ExtractJob,
    build_fetch_plan,
    filter_listing,
    relayout,
    run_extract,
)
from lakepipe.queries.common import AS_OF, output_folder
from lakepipe.sources.landing import Landing


def _extract(
    landing: Landing,
    job: ExtractJob,
    out: str | None,
    site_filter: DataFrame | None = None,
) -> DataFrame:
    folder = output_folder(landing.spark, out, "extract")
    return run_extract(landing, job, folder, site_filter, landing.stored).files


def resolve_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = (
        "central",
        "team-1",
        "team-3",
        "team-10",
        "team-11",
        "Team-2",
        "nowhere",
    ),
) -> DataFrame:
    """Resolve each site name to its ID and report whether the site is eligible for extraction."""
    return sites.resolve_sites(Landing(spark, data_dir).pages, names)


def extract_site_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    now: TimestampLike = AS_OF,
    days: float = 2,
    overwrite: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Copy recent event logs for all active sites, skipping already stored files by default."""
    landing = Landing(spark, data_dir)
    job = ExtractJob.recent_logs("site logs", now, days, overwrite=overwrite)
    files = _extract(landing, job, out, sites.active_sites(landing.pages))
    return files.select("site_luid", "path", "status", "line_count")


def extract_tenant_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimestampLike = "2026-09-21",
    end: TimestampLike = AS_OF,
    types: Sequence[str] = ("tenant_login", "tenant_role_change"),
    out: str | None = None,
) -> DataFrame:
    """Backfill tenant-level event logs using the type-first partition layout."""
    window = TimeWindow.between(start, end)
    job = ExtractJob(
        "tenant logs",
        window=window,
        scope="tenant",
        types=tuple(types),
        layout=TYPE_FIRST,
    )
    files = _extract(Landing(spark, data_dir), job, out)
    return files.replace("unsafe", "rejected", "status").select(
        "path", "local_path", "status", "line_count"
    )


def extract_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    now: TimestampLike = AS_OF,
    types: Sequence[str] = ("datasources", "tasks", "subscriptions"),
    selection: str = "latest",
    out: str | None = None,
) -> DataFrame:
    """Copy and verify each site's latest snapshot files, or all recent ones if ``selection`` is 'all'."""
    job = ExtractJob.recent_snapshots(
        "snapshots", now, types=tuple(types), selection=selection
    )
    files = _extract(Landing(spark, data_dir), job, out)
    return files.select(
        "site_luid",
        "path",
        F.col("type_name").alias("entity_type"),
        "folder_hour",
        "status",
    )


def extract_preview(
    spark: SparkSession, data_dir: str, *, now: TimestampLike = AS_OF, days: float = 2
) -> DataFrame:
    """Dry-run an extract, reporting files and bytes to fetch and files to skip per dataset, site and type."""
    landing = Landing(spark, data_dir)
    jobs = [
        ExtractJob.recent_logs("logs", now, days, scope="both"),
        ExtractJob.recent_snapshots("snapshots", now),
    ]
    plans = union_all(
        build_fetch_plan(
            filter_listing(landing.listing, job), landing.stored, job
        ).withColumn("dataset", F.lit(job.dataset))
        for job in jobs
    )
    status = F.col("status")
    return (
        plans.filter(status != "no_path")
        .groupBy("dataset", "site_luid", "type_name")
        .agg(
            F.count_if(status == "wanted").alias("files_to_fetch"),
            F.zeroifnull(F.sum(F.when(status == "wanted", F.col("size_bytes")))).alias(
                "bytes_to_fetch"
            ),
            F.count_if(status == "present").alias("files_present"),
            F.count_if(status == "unsafe").alias("files_unsafe"),
        )
    )


def relayout_type_first(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Rewrite all logs in the type-first layout so that one event type can be read without listing the others."""
    return relayout(
        Landing(spark, data_dir).lines, output_folder(spark, out, "type-first")
    )
