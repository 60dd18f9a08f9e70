"""Jobs that build tables from the hourly entity snapshots and validate the snapshot files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.filesystem import folder_name
from lakepipe.frames import map_in_parallel, create_local_frame, union_all
from lakepipe.functions.times import format_iso
from lakepipe.mappings import FilePattern, SnapshotMapping
from lakepipe.mappings.stored import mapping_from_document
from lakepipe.operators import history
from lakepipe.operators.selection import filter_current_files
from lakepipe.plans import snapshots
from lakepipe.plans.manifest import Manifest
from lakepipe.plans.report import raise_on_failure
from lakepipe.queries.common import output_folder
from lakepipe.sinks.table import Table
from lakepipe.sources.blobs import check_integrity
from lakepipe.sources.landing import Landing
from lakepipe.sources.records import filter_by_type
from lakepipe.sources.rejects import warn_of_skipped_files

DATASOURCE_COLUMNS = (
    "id bigint, luid string, name string, revision bigint, size_mb double, updated_at timestamp,"
    " db_class string, certified boolean, siteLuid string"
)
TABLES_BY_POD = tuple(
    {
        "output_filename": entity_type,
        "passthrough": True,
        "select": "latest_per_partition",
        "inputs": [{"source": {"folder_pattern": f"**/entityType={entity_type}"}}],
        **options,
    }
    for entity_type, options in {
        "datasources": {"split_by": "pod", "partition_field": "entityType"},
        "subscriptions": {"partition_field": "pod"},
    }.items()
)


def parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).snapshot_files.filter(
        FilePattern(name="*.parquet").matches("path")
    )


def snapshot_union_latest(
    spark: SparkSession, data_dir: str, *, strict: bool = False, out: str | None = None
) -> DataFrame:
    """Union each site's latest files into one table per entity type, and return the status of each type.

    An entity type with no readable files fails the run. The failure is logged, and also raised if ``strict`` is set.
    """
    result = snapshots.union_snapshots(
        parquet_files(spark, data_dir), output_folder(spark, out, "snapshots")
    )
    if strict:
        raise_on_failure([result.report])
    rows = [
        (entity.entity_type, entity.status, entity.files_read, entity.files_skipped)
        + (
            (
                entity.entry.row_count,
                entity.column_names,
                format_iso(entity.newest_hour),
            )
            if entity.entry
            else (None,) * 3
        )
        for entity in result.entities
    ]
    return create_local_frame(
        spark,
        rows,
        "entity_type string, status string, files_read bigint, files_skipped bigint, row_count bigint,"
        " column_names array<string>, snapshot_time string",
    )


def snapshot_split_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    mappings: Sequence[Mapping] = TABLES_BY_POD,
    out: str | None = None,
) -> DataFrame:
    """Run snapshot mappings, writing one table per value of each mapping's ``split_by`` partition key.

    A value with no readable files fails its mapping's run. The failure is logged; the other tables are still written.
    """
    files_df = Landing(spark, data_dir).snapshot_files
    output_dir = output_folder(spark, out, "split-snapshots")

    def run_mapping(mapping: SnapshotMapping) -> list[tuple]:
        matched_df = files_df.filter(mapping.matches("path"))
        mapping_dir = f"{output_dir}/{folder_name(mapping.name)}"
        return [
            (mapping.name, group.entity_type, group.status, group.files_read)
            + (
                (group.entry.row_count, group.column_names, group.newest_hour)
                if group.entry
                else (None,) * 3
            )
            for group in snapshots.union_snapshots(
                matched_df, mapping_dir, mapping.select, split_by=mapping.split_by
            ).entities
        ]

    return create_local_frame(
        spark,
        [
            row
            for rows in map_in_parallel(
                spark, run_mapping, map(mapping_from_document, mappings)
            )
            for row in rows
        ],
        "mapping_name string, split_value string, status string, files_read bigint, row_count bigint,"
        " column_names array<string>, snapshot_time timestamp",
    )


def snapshot_union_all(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Union all retained snapshots into one table per entity type, and count its rows and distinct IDs per site."""
    result = snapshots.union_snapshots(
        parquet_files(spark, data_dir), output_folder(spark, out, "snapshots"), "all"
    )

    def count_by_site(entity: snapshots.EntityResult) -> DataFrame:
        entity_df = result.manifest.table(entity.entity_type).read()
        distinct_id_count = (
            F.count_distinct("id") if "id" in entity_df.columns else F.lit(0)
        )
        counts_df = entity_df.groupBy(F.col("siteLuid").cast("string")).agg(
            F.count("*").alias("row_count"), distinct_id_count.alias("distinct_ids")
        )
        metadata_cols = {
            "entity_type": F.lit(entity.entity_type),
            "snapshot_time": F.lit(format_iso(entity.newest_hour)),
        }
        return counts_df.withColumns(metadata_cols)

    schema = "entity_type string, siteLuid string, row_count bigint, distinct_ids bigint, snapshot_time string"
    written_entities = [entity for entity in result.entities if entity.entry]
    return union_all(
        [create_local_frame(spark, [], schema), *map(count_by_site, written_entities)]
    )


def datasources_table(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Build the table of current data sources for all sites, whose files differ in columns and numeric types."""
    files_df = filter_current_files(
        filter_by_type(parquet_files(spark, data_dir), "datasources")
    )
    table = Table(spark, output_folder(spark, out, "datasources"))
    write_result = table.replace(
        snapshots.read_snapshot_files(files_df, DATASOURCE_COLUMNS)
    )
    warn_of_skipped_files(table.rejected(), write_result.rejected)
    return table.read()


def users_snapshot_table(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Build the table of current users from the latest snapshot per site, so that lagging sites are not dropped."""
    users_df = Landing(spark, data_dir).snapshot_rows("users")
    manifest = Manifest(spark, output_folder(spark, out, "snapshots"))
    entry = snapshots.write_current_snapshot(users_df, manifest, "users")
    return (
        manifest.table("users")
        .read()
        .withColumn("snapshot_time", F.lit(entry.time).cast("timestamp"))
    )


def parquet_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated, empty and non-Parquet snapshot files before they are loaded."""
    return check_integrity(Landing(spark, data_dir).snapshot_files)


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column additions, removals and type changes between each site's earliest and latest file."""
    return snapshots.detect_schema_drift(Landing(spark, data_dir).snapshot_files)


def workbook_history(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each workbook's name, project, owner and revision."""
    versions_df = history.build_version_history(
        Landing(spark, data_dir).snapshot_rows("workbooks"),
        key="id",
        tracked=["name", "project_id", "owner_id", "revision"],
        precedence=["updated_at", "revision"],
    )
    table = Table(spark, output_folder(spark, out, "workbook_history"))
    table.replace(versions_df)
    return table.read()


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user additions, removals and role changes between each site's two latest snapshots."""
    changes_df = history.diff_latest_snapshots(
        Landing(spark, data_dir).snapshot_rows("users"), "id", "site_role"
    )
    renamed_df = changes_df.withColumnsRenamed(
        {"old_value": "old_role", "new_value": "new_role"}
    )
    return renamed_df.replace("changed", "role_changed", "change")
