"""Inventory reports on the source listing and the extract folder. They use file metadata only, not file contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakepipe.frames import collect_at_most, materialize
from lakepipe.functions.paths import DATE_FIRST
from lakepipe.functions.times import TimestampLike
from lakepipe.mappings import EventMapping, FilePattern
from lakepipe.mappings.stored import MAX_MAPPING_ROWS, mapping_to_document
from lakepipe.operators import inventory, layout, selection, windows
from lakepipe.operators.windows import TimeWindow
from lakepipe.plans.extract import ExtractJob
from lakepipe.queries.common import AS_OF, output_folder
from lakepipe.sinks.documents import KeyValueStore
from lakepipe.sources.folders import is_page
from lakepipe.sources.landing import Landing

COMMON_PATTERNS = (
    FilePattern("eventType=Login", "*.json"),
    FilePattern("pod=p01/**/eventType=View", "*.*"),
    FilePattern("pod=*/siteLuid=*/entityType=users", "*.parquet"),
    FilePattern("**/eventType=background_job", "*.txt", recursive=False),
    FilePattern("*", "*.parquet"),
    FilePattern("reference/tenant_sites", "page-????.json"),
)


def list_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event and entity types available for extraction from the source."""
    return inventory.summarize_source_types(Landing(spark, data_dir).listing)


def top_types_per_site(
    spark: SparkSession, data_dir: str, *, top_n: int = 5
) -> DataFrame:
    """Return each site's top types by file count."""
    return inventory.top_types(Landing(spark, data_dir).listing, top_n)


def path_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the site, type and date from each listed path, and flag paths that could escape the storage root."""
    return inventory.path_attributes(Landing(spark, data_dir).listing)


def listing_chunks(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimestampLike = "2026-09-21",
    end: TimestampLike = AS_OF,
    hours: int = 200,
) -> DataFrame:
    """Split a time window into chunks within the source's listing limit and report the workload of each."""
    return windows.chunk_workload(
        Landing(spark, data_dir).listing, TimeWindow.between(start, end), hours
    )


def delivery_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    now: TimestampLike = AS_OF,
    cadence: str = "hourly",
    types: Sequence[str] = ("users", "workbooks", "projects", "datasources", "flows"),
    action: str = "warn",
) -> DataFrame:
    """Detect missing snapshot types and lagging sites; ``action`` is 'warn', 'error' or 'ignore'."""
    window = ExtractJob.recent_snapshots(
        "gap check", now, cadence=cadence, gap_action=action
    ).window
    gaps = windows.delivery_gaps(
        Landing(spark, data_dir).listing, window, types, cadence
    )
    windows.handle_gaps(gaps, action)
    return gaps


def presence_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which layout each listed file is stored in: date-first, type-first, both or neither."""
    landing = Landing(spark, data_dir)
    return inventory.get_storage_status(landing.listing, landing.stored)


def storage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source listing against stored files to check completeness per dataset and site."""
    landing = Landing(spark, data_dir)
    return inventory.reconcile(landing.listing, landing.stored)


def stored_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leftover, unlisted, truncated and duplicate files. Extracts skip stored files, so they never repair these."""
    landing = Landing(spark, data_dir)
    return inventory.find_suspect_files(
        landing.listing, landing.stored.filter(~is_page(landing.stored["path"]))
    )


def files_by_pattern(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[FilePattern] = COMMON_PATTERNS,
) -> DataFrame:
    """List the stored files matching each folder and file name glob, to test patterns for a mapping."""
    return inventory.match_patterns(Landing(spark, data_dir).stored, patterns)


def layout_conflicts(
    spark: SparkSession, data_dir: str, *, expected_layout: str = DATE_FIRST
) -> DataFrame:
    """Report whether the extract folder is date-first, type-first or mixed, with a sample conflicting file."""
    return layout.layout_summary(Landing(spark, data_dir).stored, expected_layout)


def snapshot_fallback_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each entity type's stored snapshot files newest first, for readers that fall back to older ones."""
    files = Landing(spark, data_dir).stored.filter(
        FilePattern(name="*.parquet").matches("path")
    )
    return selection.rank_fallback_files(files).withColumnRenamed(
        "type_name", "entity_type"
    )


def event_type_coverage(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Report which stored event types are covered by a mapping, and write a catch-all mapping for all types."""
    landing = Landing(spark, data_dir)
    coverage = materialize(
        inventory.type_coverage(landing.stored, landing.mapping_rows), "coverage"
    )
    types = collect_at_most(
        coverage.select("event_type"), MAX_MAPPING_ROWS, "event types"
    )
    mapping = EventMapping.catch_all(
        "all_events", sorted(row.event_type for row in types)
    )
    KeyValueStore(spark, output_folder(spark, out, "catch-all-mapping")).replace(
        mapping_to_document(mapping)
    )
    return coverage
