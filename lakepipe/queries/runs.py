"""End-to-end pipeline runs, from the source listing through materialized extract and transform folders to a target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.frames import create_local_frame
from lakepipe.functions.times import TimestampLike
from lakepipe.mappings.stored import mappings_from_table
from lakepipe.plans.run import Run
from lakepipe.plans.settings import RunSettings, Storage
from lakepipe.plans.tables import FromMappings, TableSpec
from lakepipe.queries.common import AS_OF, output_folder
from lakepipe.sources.landing import Landing


def full_run(
    spark: SparkSession,
    data_dir: str,
    *,
    now: TimestampLike = AS_OF,
    out: str | None = None,
) -> DataFrame:
    """Extract, transform and load recent logs, snapshots and lists, and return a summary of the non-empty tables."""
    source = Landing(spark, data_dir)
    storage = Storage(output_folder(spark, out, "storage"))
    (load_results,) = (
        Run(spark, RunSettings.bundle(storage, now), source).run().loaded.values()
    )
    rows = [
        (result.table, result.row_count, result.mark)
        for result in load_results
        if result.row_count
    ]
    return create_local_frame(
        spark, rows, "table_name string, row_count bigint, mark timestamp"
    )


def load_with_upstream(
    spark: SparkSession,
    data_dir: str,
    *,
    mapping_names: Sequence[str] = ("security_trail", "job_timings"),
    out: str | None = None,
) -> DataFrame:
    """Load one table per user-defined mapping, extracting only the event types those mappings require."""
    source = Landing(spark, data_dir)
    storage = Storage(output_folder(spark, out, "storage"))
    mappings = mappings_from_table(
        source.mapping_rows.filter(F.col("mapping_name").isin(list(mapping_names)))
    )
    specs = [
        TableSpec(mapping.name, "replace", FromMappings(storage.transform, (mapping,)))
        for mapping in mappings
    ]
    run = Run(spark, RunSettings.for_tables(storage, "mapped", specs), source).run()

    (extracted_files,) = run.extracted.values()
    is_stored = F.col("status").isin("copied", "present")
    file_counts = extracted_files.groupBy(F.col("type_name").alias("event_type")).agg(
        F.count_distinct("local_path").alias("files_listed"),
        F.count_distinct(F.when(is_stored, F.col("local_path"))).alias("files_copied"),
    )
    input_counts = [
        (mapping.name, mapping_input.event_type, record_count)
        for mapping in mappings
        for mapping_input, record_count in zip(
            mapping.inputs, run.transformed[mapping.name].records_per_input
        )
    ]
    row_counts = create_local_frame(
        spark,
        input_counts,
        "mapping_name string, event_type string, rows_loaded bigint",
    )
    return (
        row_counts.join(file_counts, "event_type", "left")
        .select(
            "mapping_name", "event_type", "files_listed", "files_copied", "rows_loaded"
        )
        .fillna(0)
    )
