"""Entity snapshot transform: union the files from all sites into one table per entity type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakepipe.errors import SchemaConflictError, require_choice
from lakepipe.frames import (
    collect_at_most,
    map_in_parallel,
    materialize,
    run_in_parallel,
    union_all,
)
from lakepipe.functions import paths
from lakepipe.functions.paths import SITE_KEY
from lakepipe.functions.times import (
    TimestampLike,
    timestamp_literal,
    from_micros,
    format_iso,
)
from lakepipe.mappings.spec import SELECTIONS
from lakepipe.operators.schema import conform_to_schema
from lakepipe.operators.selection import (
    MAX_TYPES,
    current_snapshot,
    with_path_metadata,
    filter_current_files,
)
from lakepipe.plans.manifest import Manifest, ManifestEntry
from lakepipe.plans.report import DEGRADED, FAILED, SUCCESS, JobReport, report
from lakepipe.sinks.table import Table
from lakepipe.sources.blobs import (
    collect_column_variants,
    inspect_files,
    read_files,
    merge_column_variants,
)
from lakepipe.sources.folders import FileTree, spark_can_open, with_content
from lakepipe.sources.rejects import warn_of_skipped_files

# Spark's reader needs all paths on the driver. Entity types with more files than this are decoded entirely with Arrow.
MAX_SPARK_FILES = 200_000


@dataclass(frozen=True)
class EntityResult:
    """Transform result for one entity type.

    ``status`` is 'ok', 'no_valid_file' or 'conflict'. Only 'ok' produces a table and sets
    ``column_names``, ``newest_hour`` and ``entry``.
    """

    entity_type: str
    status: str
    files_read: int
    files_skipped: int
    problem: str | None = None
    column_names: list[str] | None = None
    newest_hour: datetime | None = None
    entry: ManifestEntry | None = None


class SnapshotsResult(NamedTuple):
    manifest: Manifest
    entities: list[EntityResult]
    report: JobReport


def read_snapshot_files(
    files: DataFrame, schema: StructType | str, are_readable: bool = False
) -> DataFrame:
    """Read Parquet snapshot files, deriving ``siteLuid`` from the path for files that lack the column."""
    return read_files(
        files.withColumn(SITE_KEY, paths.site("path")),
        schema,
        [SITE_KEY],
        are_readable=are_readable,
    )


def union_snapshots(
    files: DataFrame,
    folder: str,
    selection: str = "latest",
    before: TimestampLike | None = None,
    split_by: str | None = None,
) -> SnapshotsResult:
    """Run :func:`union_files` on each site's 'latest' files or on 'all' files.

    If ``before`` is set, only files from earlier hours are considered. With 'latest', the run fails
    if any entity type has no readable latest file.
    """
    require_choice("snapshot selection", selection, SELECTIONS)
    if selection == "latest":
        return union_files(
            filter_current_files(files, before, split_by), folder, True, True, split_by
        )
    selected_files = (
        files
        if before is None
        else files.filter(paths.folder_hour("path") < timestamp_literal(before))
    )
    return union_files(selected_files, folder, split_by=split_by)


def union_files(
    files: DataFrame,
    folder: str,
    are_latest: bool = False,
    require_all_types: bool = False,
    split_by: str | None = None,
    tree: FileTree | None = None,
) -> SnapshotsResult:
    """Write a manifest and one table per entity type (or per ``split_by`` path segment value) under ``folder``.

    ``files`` is scanned once and needs ``path`` and ``content`` columns, or only ``path`` if ``tree`` is given.
    Schemas are merged by column name and numeric types are widened. Unreadable files and entity types with
    a schema conflict are skipped; either marks the run as degraded. The remaining types are always written.
    """
    spark = files.sparkSession
    entity_files = with_path_metadata(
        files.select("path") if tree else files.select("path", "content"), split_by
    )
    entity_files = entity_files.filter(F.col("type_name").isNotNull())
    inspected = (
        inspect_files(with_content(entity_files, tree.root.uri))
        if tree
        else inspect_files(entity_files, keep_content=True)
    )
    # Partition by entity type so that each table's job scans only its own file contents.
    inspected = materialize(
        _with_site_column(inspected),
        "snapshots",
        partition_by=["type_name"],
        huge_rows=True,
    )
    manifest = Manifest(spark, folder)
    sources = source_files(spark, folder)
    type_totals, variants, _ = run_in_parallel(
        spark,
        lambda: sorted(
            collect_at_most(
                _type_totals(inspected, are_latest), MAX_TYPES, "entity types"
            )
        ),
        lambda: collect_column_variants(inspected, "type_name"),
        lambda: sources.replace(
            inspected.select(
                "type_name", "path", "site", "hour", "verdict", "row_count"
            )
        ),
    )
    is_ok = F.col("verdict") == "ok"
    skipped = inspected.filter(~is_ok).withColumnRenamed("verdict", "detail")
    warn_of_skipped_files(skipped, sum(totals.skipped for totals in type_totals))

    readable = inspected.filter(is_ok)
    entities = map_in_parallel(
        spark,
        lambda totals: _union_entity_files(
            readable, totals, variants, manifest, sources, tree
        ),
        type_totals,
    )
    manifest.replace(
        {entity.entity_type: entity.entry for entity in entities if entity.entry}
    )
    return SnapshotsResult(
        manifest, entities, _build_report(entities, require_all_types)
    )


def source_files(spark: SparkSession, folder: str) -> Table:
    """Return the table of files inspected by the last :func:`union_files` run into ``folder``, with their validation status."""
    return Table(spark, f"{folder}/_source_files")


def _type_totals(inspected: DataFrame, are_latest: bool) -> DataFrame:
    is_ok = F.col("verdict") == "ok"
    # An unreadable latest file still counts toward the snapshot time, because there is no fallback to an older file.
    include_timestamp = is_ok | F.lit(are_latest)
    return inspected.groupBy("type_name").agg(
        F.count_if(is_ok).alias("readable"),
        F.count_if(~is_ok).alias("skipped"),
        F.unix_micros(
            paths.partition_hour(F.max(F.when(include_timestamp, F.col("date_tuple"))))
        ).alias("newest"),
        F.unix_micros(F.max(F.when(include_timestamp, F.col("hour")))).alias(
            "greatest"
        ),
    )


def _with_site_column(inspected: DataFrame) -> DataFrame:
    """Add the site column to ``columns`` if missing. A null ``target_type`` distinguishes it from the file's own columns."""
    site_column = F.struct(
        F.lit(SITE_KEY).alias("name"),
        F.lit(StringType().json()).alias("type"),
        F.lit(None).alias("target_type"),
    )
    has_site_column = F.array_contains("columns.name", SITE_KEY)
    return inspected.withColumn(
        "columns",
        F.when(has_site_column, F.col("columns")).otherwise(
            F.array_append("columns", site_column)
        ),
    )


def _union_entity_files(
    files: DataFrame,
    totals: Row,
    variants: Sequence[Row],
    manifest: Manifest,
    sources: Table,
    tree: FileTree | None,
) -> EntityResult:
    name = totals.type_name
    if not totals.readable:
        return EntityResult(
            name, "no_valid_file", 0, totals.skipped, f"{name} has no readable file"
        )
    try:
        schema = merge_column_variants(
            variant for variant in variants if variant.type_name == name
        )
    except SchemaConflictError as error:
        return EntityResult(
            name,
            "conflict",
            totals.readable,
            totals.skipped,
            f"the files of {name} disagree on {error}",
        )
    table = manifest.table(name)
    files = files.filter(F.col("type_name") == name)
    df = (
        _read_stored(tree, files, totals.readable, schema)
        if tree
        else read_snapshot_files(files, schema, True)
    )
    write_result = table.replace(df)
    entry = ManifestEntry(
        table.version().number,
        format_iso(from_micros(totals.greatest)),
        write_result.rows,
        sources.root.uri,
    )
    newest_hour = from_micros(totals.newest)
    return EntityResult(
        name,
        "ok",
        totals.readable,
        totals.skipped,
        None,
        sorted(schema.names),
        newest_hour,
        entry,
    )


def _read_stored(
    tree: FileTree, files: DataFrame, file_count: int, schema: StructType
) -> DataFrame:
    """Read files grouped by schema with Spark's Parquet reader, falling back to Arrow for those it cannot handle."""
    use_spark_reader = (
        F.col("is_plain")
        & spark_can_open(F.col("path"))
        & F.lit(file_count <= MAX_SPARK_FILES)
    )
    by_schema = files.groupBy(
        F.when(use_spark_reader, F.col("columns")).alias("columns")
    )
    frames = []
    for columns, file_paths in by_schema.agg(
        F.collect_list(F.when(use_spark_reader, F.col("path")))
    ).collect():
        if columns is None:
            fallback_files = with_content(
                files.filter(~use_spark_reader).select("path"), tree.root.uri
            )
            df = read_snapshot_files(fallback_files, schema, are_readable=True)
        else:
            df = _read_layout(tree, columns, file_paths)
        frames.append(conform_to_schema(df, schema))
    return union_all(frames)


def _read_layout(
    tree: FileTree, columns: Sequence[Row], file_paths: Sequence[str]
) -> DataFrame:
    file_schema = merge_column_variants(
        column for column in columns if column.target_type
    )
    df, path = tree.read_parquet(file_paths, file_schema)
    return (
        df
        if SITE_KEY in file_schema.names
        else df.withColumn(SITE_KEY, paths.site(path))
    )


def _build_report(
    entities: Sequence[EntityResult], require_all_types: bool
) -> JobReport:
    problems = [entity.problem for entity in entities if entity.problem]
    skipped = sum(entity.files_skipped for entity in entities)
    missing_required_type = require_all_types and any(
        entity.status == "no_valid_file" for entity in entities
    )
    return report(
        "transform snapshots",
        (
            FAILED
            if missing_required_type
            else DEGRADED if problems or skipped else SUCCESS
        ),
        problems,
        files_read=sum(entity.files_read for entity in entities),
        files_skipped=skipped,
        conflicts=sum(entity.status == "conflict" for entity in entities),
        rows_written=sum(entity.entry.row_count for entity in entities if entity.entry),
    )


def write_current_snapshot(
    df: DataFrame, manifest: Manifest, name: str, before: TimestampLike | None = None
) -> ManifestEntry:
    """Like :func:`union_snapshots`, but for a single entity type already landed as rows with a ``path`` column."""
    snapshot = current_snapshot(df, before)
    table = manifest.table(name)
    sources = Table(manifest.spark, f"{table.root.uri}/_source_files")
    write_result, _ = run_in_parallel(
        manifest.spark,
        lambda: table.replace(snapshot.rows),
        lambda: sources.replace(snapshot.files),
    )
    entry = ManifestEntry(
        table.version().number,
        format_iso(snapshot.time),
        write_result.rows,
        sources.root.uri,
    )
    manifest.merge({name: entry})
    return entry


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the columns that differ between the oldest and newest readable files of each entity type and site.

    Columns are compared by their load target types, so integer widening does not count as drift.
    """
    entity_files = files.select("path", "content").filter(
        paths.file_type("path").isNotNull()
    )
    readable = with_path_metadata(inspect_files(entity_files)).filter(
        F.col("verdict") == "ok"
    )
    sort_key = F.struct("date_tuple", "path")
    schema_pairs = readable.groupBy(
        F.col("type_name").alias("entity_type"), "site"
    ).agg(
        F.min_by("columns", sort_key).alias("old"),
        F.max_by("columns", sort_key).alias("new"),
    )
    type_maps = (
        F.map_from_arrays(f"{version}.name", f"{version}.target_type")
        for version in ("old", "new")
    )
    type_pairs = F.map_zip_with(
        *type_maps,
        lambda _, old, new: F.struct(old.alias("old_type"), new.alias("new_type")),
    )
    columns = schema_pairs.select(
        "entity_type", "site", F.explode(type_pairs).alias("column_name", "types")
    )
    old_type = F.col("types.old_type")
    new_type = F.col("types.new_type")
    change = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
    )
    return columns.filter(~old_type.eqNullSafe(new_type)).select(
        "entity_type", "site", "column_name", change.alias("change"), "types.*"
    )
