"""Transform event log lines into a typed table according to a mapping."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from lakepipe.errors import BadLinesError
from lakepipe.frames import (
    create_local_frame,
    materialize,
    run_in_parallel,
    unique_column_name,
)
from lakepipe.functions.text import column
from lakepipe.mappings import EventMapping, Field
from lakepipe.operators.mapping import MappedLines, selected_files
from lakepipe.plans.report import DEGRADED, SUCCESS, JobReport, report
from lakepipe.sinks.csv import write_csv
from lakepipe.sinks.plain_table import PlainTable
from lakepipe.sinks.table import Segment, Table, StagedWrite, write_id
from lakepipe.sources.landing import LogFiles
from lakepipe.sources.records import is_record

log = logging.getLogger(__name__)


class FieldStats(NamedTuple):
    """Counts of populated (``filled``) and unparseable (``lost``) values for one field of an input."""

    event_type: str | None
    field_name: str
    column_type: str
    row_count: int
    filled: int
    lost: int


class EventsResult(NamedTuple):
    table: Table | PlainTable
    report: JobReport
    records_per_input: list[int]
    yields: list[FieldStats]


class IncrementResult(NamedTuple):
    """Result of an incremental run. ``action`` is 'rebuild', 'append' or 'skip'."""

    action: str
    report: JobReport


def get_mapping_table(
    spark: SparkSession, mapping: EventMapping, path: str
) -> Table | PlainTable:
    """Return the output table. Partitioned, non-incremental, non-CSV mappings use plain Parquet for portability."""
    is_plain = mapping.partition_by and not mapping.incremental
    return (
        PlainTable(spark, path, mapping.partition_by)
        if is_plain and mapping.format != "csv"
        else Table(spark, path)
    )


def transform_events(
    lines_df: DataFrame,
    mapping: EventMapping,
    path: str,
    *,
    strict: bool = False,
    count_fields: bool = False,
    keep: Sequence[str] = (),
    commit: Callable[[Table, StagedWrite], StagedWrite] | None = None,
    files: DataFrame | None = None,
) -> EventsResult:
    """Parse log lines in a single pass and write the table to ``path``, passing through the ``keep`` columns.

    Unless ``commit`` overrides it, a rerun overwrites the table, or only the affected partitions if it
    is partitioned. Malformed lines are quarantined in ``table.rejected()``. With ``strict``, they fail
    the run instead and the existing table is unchanged. CSV mappings are also exported to ``<path>/csv``.
    ``files`` has one row per input file; if omitted, the file count comes from the paths in ``lines_df``.
    """
    for message in mapping.warnings():
        log.warning(message)
    mapped = MappedLines(lines_df, mapping)
    inputs = mapped.mapping.inputs
    tracked_fields = (
        [(i, field) for i, source in enumerate(inputs) for field in source.fields]
        if count_fields
        else []
    )
    read_observation = Observation()
    write_observation = Observation()
    mapped.observe(read_observation, *_input_metrics(mapped, tracked_fields))
    if tracked_fields:
        input_col = unique_column_name("_input", mapped.mapping.columns)
        non_null_counts = (
            F.count(F.when(F.col(input_col) == i, column(field.name)))
            for i, field in tracked_fields
        )
        output_df = mapped.rows_and_rejects(
            *keep, F.when(is_record(), F.col("input_no")).alias(input_col)
        )
        output_df = output_df.observe(
            write_observation, F.array(*non_null_counts).alias("filled")
        ).drop(input_col)
    else:
        output_df = mapped.rows_and_rejects(*keep)

    table = get_mapping_table(lines_df.sparkSession, mapping, path)
    stage = (
        table.stage
        if isinstance(table, PlainTable)
        else partial(table.stage, partition_by=mapping.partition_by)
    )
    files = mapped.paths if files is None else files
    staged, files_read = run_in_parallel(
        lines_df.sparkSession, lambda: stage(output_df), files.count
    )
    if strict:
        _raise_on_bad_lines(mapping, table, staged)
    if commit:
        commit(table, staged)
    elif mapping.partition_by:
        table.commit_partitions(staged)
    else:
        table.commit_replace(staged)
    if mapping.format == "csv":
        write_csv(table.read(), f"{path}/csv", mapping.partition_by)

    metrics = read_observation.get | (write_observation.get if tracked_fields else {})
    field_stats = [
        FieldStats(
            inputs[i].event_type,
            field.name,
            field.type,
            metrics["records"][i],
            parsed,
            received - parsed,
        )
        for (i, field), parsed, received in zip(
            tracked_fields,
            metrics.get("filled", ()),
            metrics.get("sent", ()),
            strict=True,
        )
    ]
    status = DEGRADED if staged.rejected else SUCCESS
    counts = {
        "files_read": files_read,
        "rows_written": staged.rows,
        "bad_lines": staged.rejected,
    }
    return EventsResult(
        table,
        report(f"transform {mapping.name}", status, **counts),
        list(metrics["records"]),
        field_stats,
    )


def transform_all_files(
    logs: LogFiles, mapping: EventMapping, path: str, *, strict: bool = False
) -> EventsResult:
    """Run :func:`transform_events` on log files, reading only those selected by the mapping."""
    files_df = materialize(selected_files(logs.log_files(), mapping), "selected-files")
    return transform_events(
        logs.lines(files_df), mapping, path, strict=strict, files=files_df
    )


def transform_new_files(
    logs: LogFiles,
    mapping: EventMapping,
    path: str,
    *,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> IncrementResult:
    """Incrementally update a table from unprocessed files, regardless of their timestamps.

    Each write is committed with a ledger of its source files. If one of them is later modified or deleted, only
    that write is retracted and its files are reprocessed. The table is rebuilt instead if compaction has merged
    writes that would need retracting, or if the mapping has changed.
    """
    files_df = selected_files(logs.log_files(), mapping)
    table = Table(files_df.sparkSession, path)
    ledger_table = Table(files_df.sparkSession, f"{path}/_files_read")
    fingerprint = hashlib.sha256(repr((mapping, tuple(keep))).encode()).hexdigest()
    version = table.version()
    is_same_mapping = version.properties.get("mapping") == fingerprint
    # Maps each ledger folder to the folder of the corresponding data write.
    writes = version.properties["writes"] if is_same_mapping else {}
    stale_ledgers = _find_stale_ledgers(ledger_table, list(writes), files_df)
    compacted_ids = {write_id(segment.folder) for segment in version.segments} - set(
        map(write_id, writes.values())
    )
    needs_rebuild = not is_same_mapping or bool(stale_ledgers and compacted_ids)
    valid_writes = (
        {}
        if needs_rebuild
        else {
            ledger: write
            for ledger, write in writes.items()
            if ledger not in stale_ledgers
        }
    )
    new_ledger = ledger_table.stage(
        files_df.subtract(
            ledger_table.read_segments(
                files_df.schema, list(map(Segment, valid_writes))
            )
        )
    )
    if not (new_ledger.rows or stale_ledgers or needs_rebuild):
        ledger_table.discard(new_ledger)
        return IncrementResult(
            "skip",
            report(
                f"transform {mapping.name}", files_read=0, rows_written=0, bad_lines=0
            ),
        )

    def commit(table: Table, staged: StagedWrite) -> StagedWrite:
        properties = {
            "mapping": fingerprint,
            "writes": valid_writes | {new_ledger.folder: staged.folder},
        }
        if needs_rebuild:
            return table.commit_replace(staged, properties)
        return table.commit_append(
            staged,
            properties,
            merge_columns=True,
            retract=[writes[folder] for folder in stale_ledgers],
        )

    new_files_df = ledger_table.read_segments(
        files_df.schema, [Segment(new_ledger.folder)]
    )
    result = transform_events(
        logs.lines(new_files_df),
        mapping,
        path,
        strict=strict,
        keep=keep,
        commit=commit,
        files=new_files_df,
    )
    return IncrementResult("rebuild" if needs_rebuild else "append", result.report)


def _find_stale_ledgers(
    ledger_table: Table, folders: list[str], files_df: DataFrame
) -> list[str]:
    """Return the ledger folders that reference a file modified or deleted since it was processed."""
    if not folders:
        return []
    processed_df = ledger_table.read_segments(
        files_df.schema, list(map(Segment, folders))
    )
    ledger_folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    processed_df = processed_df.select(
        ledger_folder.alias("ledger"), F.struct(*files_df.columns).alias("file")
    )
    unmatched_df = processed_df.join(
        files_df.select(F.struct("*").alias("file")), "file", "left_anti"
    )
    stale_ids = {
        write_id(row.ledger)
        for row in unmatched_df.select("ledger").distinct().collect()
    }
    return [folder for folder in folders if write_id(folder) in stale_ids]


def _raise_on_bad_lines(
    mapping: EventMapping, table: Table | PlainTable, staged: StagedWrite
) -> None:
    if staged.rejected:
        first = (
            table.rejected(staged).agg(F.min(F.struct("path", "line_no"))).first()[0]
        )
        table.discard(staged)
        raise BadLinesError(
            f"{mapping.name}: {staged.rejected} bad line(s), first at {first.path}:{first.line_no}"
        )


def _input_metrics(
    mapped: MappedLines, tracked_fields: Sequence[tuple[int, Field]]
) -> list[Column]:
    """Build aggregates that count ``records`` per input and source values (``sent``) per tracked field."""
    input_filters = [
        is_record() & (F.col("input_no") == i)
        for i in range(len(mapped.mapping.inputs))
    ]
    metrics = [F.array(*map(F.count_if, input_filters)).alias("records")]
    received_counts = [
        F.count_if(input_filters[i] & mapped.is_sent(field))
        for i, field in tracked_fields
    ]
    return (
        [*metrics, F.array(*received_counts).alias("sent")]
        if received_counts
        else metrics
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count and, for timestamps, min and max, in a single scan."""
    timestamp_cols = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    range_exprs = [
        expr
        for name in timestamp_cols
        for expr in (F.lit(name), F.array(F.min(column(name)), F.max(column(name))))
    ]
    totals_df = df.agg(
        F.array(*(F.count(column(name)) for name in df.columns)).alias("filled"),
        F.count("*").alias("table_rows"),
        F.create_map(*range_exprs)
        .cast("map<string, array<timestamp>>")
        .alias("ranges"),
    )
    schema_rows = [
        (field.name, position, field.dataType.simpleString())
        for position, field in enumerate(df.schema, 1)
    ]
    schema_df = create_local_frame(
        df.sparkSession,
        schema_rows,
        "column_name string, column_no int, column_type string",
    )
    counts_df = totals_df.select(
        F.posexplode("filled").alias("index", "filled_rows"), "table_rows", "ranges"
    )
    time_range = F.try_element_at("ranges", F.col("column_name"))
    return counts_df.join(schema_df, F.col("index") + 1 == F.col("column_no")).select(
        *schema_df.columns,
        "filled_rows",
        "table_rows",
        time_range[0].alias("min_time"),
        time_range[1].alias("max_time"),
    )
