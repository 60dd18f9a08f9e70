"""File inventory: summarize source listings and reconcile them with stored files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.functions import paths
from lakepipe.functions.text import non_empty, trim_whitespace
from lakepipe.functions.times import format_iso_column
from lakepipe.mappings import FilePattern

# Suffix of incomplete downloads.
PARTIAL_FILE_SUFFIX = ".part"


def path_attributes(files: DataFrame) -> DataFrame:
    """Return each distinct path's normalized form, pod, site, type and date, and whether it is safe to write to."""
    distinct_paths = (
        files.select("path")
        .dropna()
        .distinct()
        .withColumn("date", paths.date_tuple("path"))
    )
    return distinct_paths.select(
        "path",
        paths.clean_path("path").alias("clean_path"),
        paths.partition_value("path", "pod").alias("pod"),
        paths.partition_value("path", paths.SITE_KEY).alias("site"),
        paths.file_type("path").alias("type_name"),
        *(F.col("date")[index].alias(key) for index, key in enumerate(paths.DATE_KEYS)),
        format_iso_column(paths.partition_hour(F.col("date"))).alias("folder_time"),
        paths.is_safe("path").alias("is_safe"),
    )


def match_patterns(files: DataFrame, patterns: Sequence[FilePattern]) -> DataFrame:
    """Return one row per 1-based ``pattern_no`` and matching ``path``, evaluating all patterns in a single scan."""
    matches = F.array(
        *(
            F.when(pattern.matches("path"), pattern_no)
            for pattern_no, pattern in enumerate(patterns, 1)
        )
    )
    return files.select(F.explode(matches).alias("pattern_no"), "path").filter(
        F.col("pattern_no").isNotNull()
    )


def with_storage_status(files: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Add ``stored_as`` and ``stored_bytes`` by looking up each normalized ``path`` in ``stored_files``.

    ``stored_as`` is 'as_listed', 'type_first', 'both' or 'missing'. Paths in ``stored_files`` must be unique.
    """

    def alias_stored_files(alias: str) -> DataFrame:
        return stored_files.select(
            F.col("path").alias(alias), F.col("size_bytes").alias(f"{alias}_bytes")
        )

    # Paths without a type-first form fall back to the original path to avoid skew on a null join key.
    joined = (
        files.withColumn("other_path", F.coalesce(paths.type_first("path"), "path"))
        .join(alias_stored_files("same"), F.col("path") == F.col("same"), "left")
        .join(
            alias_stored_files("moved"),
            (F.col("other_path") == F.col("moved"))
            & (F.col("other_path") != F.col("path")),
            "left",
        )
    )
    as_listed = F.col("same").isNotNull()
    as_type_first = F.col("moved").isNotNull()
    stored_as = (
        F.when(as_listed & as_type_first, "both")
        .when(as_listed, "as_listed")
        .when(as_type_first, "type_first")
        .otherwise("missing")
    )
    stored_bytes = F.zeroifnull("same_bytes") + F.zeroifnull("moved_bytes")
    return joined.select(
        *files.columns, stored_as.alias("stored_as"), stored_bytes.alias("stored_bytes")
    )


def _with_clean_path(listing: DataFrame) -> DataFrame:
    """Normalize ``path``, setting it to null if it is empty or unsafe."""
    return listing.withColumn(
        "path", F.when(paths.is_safe("path"), non_empty(paths.clean_path("path")))
    )


def get_storage_status(listing: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Apply :func:`with_storage_status` to every distinct valid path in a listing."""
    return with_storage_status(
        _with_clean_path(listing).select("path").distinct().dropna(), stored_files
    )


def reconcile(listing: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Count the listed files that are present (in either layout) or missing, per dataset and site."""
    files = (
        _with_clean_path(listing)
        .groupBy("dataset", "site_luid", "path")
        .agg(F.count("*").alias("rows"))
    )
    is_valid = F.col("path").isNotNull()
    is_stored = F.col("stored_as") != "missing"
    totals = (
        with_storage_status(files, stored_files)
        .groupBy("dataset", "site_luid")
        .agg(
            F.count("path").alias("expected"),
            F.count_if(is_stored).alias("present"),
            F.count_if(is_valid & ~is_stored).alias("missing"),
            F.min(F.when(~is_stored, F.col("path"))).alias("first_missing"),
            F.sum(F.when(is_valid, 0).otherwise(F.col("rows"))).alias("skipped_rows"),
        )
    )
    return totals.withColumn(
        "status", F.when(F.col("missing") > 0, "degraded").otherwise("success")
    )


def find_suspect_files(listing: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the stored files that need review, each with the first ``finding`` that applies.

    A 'leftover' is hidden or incomplete, an 'unlisted' file is absent from the source listing, a 'short' file is
    smaller than its minimum listed size, and a 'duplicate' is the type-first copy of another stored file.
    """
    candidate_paths = F.array_compact(F.array("path", paths.type_first("path")))
    listed = _with_clean_path(listing).select(
        F.explode(candidate_paths).alias("path"), "size_bytes"
    )
    expected = listed.groupBy("path").agg(
        F.min("size_bytes").alias("listed_bytes"), F.lit(True).alias("is_listed")
    )
    type_first_paths = stored_files.select(
        paths.type_first("path").alias("path"), F.lit(True).alias("has_twin")
    ).distinct()
    file_name = paths.file_name("path")
    finding = (
        F.when(
            file_name.startswith(".") | file_name.endswith(PARTIAL_FILE_SUFFIX),
            "leftover",
        )
        .when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("size_bytes") < F.col("listed_bytes"), "short")
        .when(F.col("has_twin"), "duplicate")
    )
    files = stored_files.join(expected, "path", "left").join(
        type_first_paths, "path", "left"
    )
    return files.select(
        "path", finding.alias("finding"), "size_bytes", "listed_bytes"
    ).dropna(subset=["finding"])


def _typed_files(listing: DataFrame) -> DataFrame:
    """Return the listed files that have a type, deduplicated per dataset and site."""
    files = listing.select(
        "dataset", "site_luid", paths.clean_path("path").alias("path")
    ).distinct()
    return files.withColumn("type_name", paths.file_type("path")).filter(
        F.col("type_name").isNotNull()
    )


def summarize_source_types(listing: DataFrame) -> DataFrame:
    """Return file and site counts, a flag for tenant-level files, and the hour range per dataset and type."""
    files = _typed_files(listing).withColumn("hour", paths.folder_hour("path"))
    return files.groupBy("dataset", "type_name").agg(
        F.count_distinct("path").alias("file_count"),
        F.count_distinct("site_luid").alias("site_count"),
        F.bool_or(F.col("site_luid").isNull()).alias("tenant_scope"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )


def top_types(listing: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` types by file count per dataset and site, with the totals across all of its types."""
    counts = (
        _typed_files(listing)
        .groupBy("dataset", "site_luid", "type_name")
        .agg(F.count("*").alias("file_count"))
    )
    site_window = Window.partitionBy("dataset", "site_luid")
    return counts.select(
        "dataset",
        "site_luid",
        F.row_number()
        .over(site_window.orderBy(F.desc("file_count"), "type_name"))
        .alias("place"),
        "type_name",
        "file_count",
        F.count("*").over(site_window).alias("type_total"),
        F.sum("file_count").over(site_window).alias("file_total"),
    ).filter(F.col("place") <= top_n)


def type_coverage(stored_files: DataFrame, mapping_rows: DataFrame) -> DataFrame:
    """Return each stored event type's file count and the names of the mappings that read it."""
    type_counts = stored_files.groupBy(
        paths.partition_value("path", "eventType").alias("event_type")
    ).agg(F.count("*").alias("file_count"))
    mappings_by_type = mapping_rows.groupBy(
        trim_whitespace("event_type").alias("event_type")
    ).agg(F.sort_array(F.collect_set("mapping_name")).alias("mapping_names"))
    return (
        type_counts.dropna()
        .join(mappings_by_type, "event_type", "left")
        .select(
            "event_type",
            "file_count",
            F.col("mapping_names").isNotNull().alias("covered"),
            F.coalesce("mapping_names", F.array().cast("array<string>")).alias(
                "mapping_names"
            ),
        )
    )
