"""Publish an up-to-date copy of a target's tables for analysts, along with a column catalog."""

from __future__ import annotations

from typing import NamedTuple

from lakepipe.frames import collect_at_most
from lakepipe.functions.text import quoted
from lakepipe.operators.catalog import describe_columns
from lakepipe.operators.discovery import MAX_COLUMNS
from lakepipe.plans.export import Destination, ExportResult, export
from lakepipe.plans.load import Target
from lakepipe.sinks.table import Table

# Each segment adds a UNION ALL branch to the table's view, so compact once this many small segments accumulate.
MAX_SMALL_SEGMENTS = 16


class PublishResult(NamedTuple):
    """The result of publishing a target. ``outcome`` is 'created', 'updated' or 'unchanged'."""

    outcome: str
    export: ExportResult
    catalog: Table


def catalog_table(target: Target) -> Table:
    return Table(target.spark, f"{target.root.uri}/_catalog")


def write_catalog(target: Target) -> Table:
    """Write column metadata for all of the target's tables to its catalog table."""
    catalog = catalog_table(target)
    schemas = {
        name: target.table(name).version().schema for name in target.table_names()
    }
    catalog.replace(describe_columns(target.spark, schemas))
    return catalog


def publish(
    target: Target,
    destination: Destination,
    mode: str = "upsert",
    database: str | None = None,
) -> PublishResult:
    """Create or update a data source in place by exporting the tables and writing their column catalog.

    If ``database`` is set, the tables are also registered there as views, for any SQL server or BI tool that
    shares the session's catalog.
    """
    catalog = catalog_table(destination)
    is_new = not catalog.exists()
    result = export(target, destination, mode)
    for name in destination.table_names():
        destination.table(name).compact(at_least=MAX_SMALL_SEGMENTS)
    write_catalog(destination)
    if database:
        register_views(destination, database)
    return PublishResult(
        "created" if is_new else "unchanged" if result.kind == "none" else "updated",
        result,
        catalog,
    )


def register_views(target: Target, database: str) -> None:
    """Register a view ``<database>.<schema>_<table>`` over each table's current version, with column comments."""
    spark = target.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for name in target.table_names():
        table = target.table(name)
        metadata = collect_at_most(
            describe_columns(spark, {name: table.version().schema}),
            MAX_COLUMNS,
            "columns",
        )
        columns = ", ".join(
            f"{quoted(c.column_name)} COMMENT {_sql_literal(f'{c.caption} ({c.role})')}"
            for c in metadata
        )
        view = f"{quoted(database)}.{quoted(name.replace('.', '_').lower())}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} ({columns}) AS {_current_version_sql(table)}"
        )


def _current_version_sql(table: Table) -> str:
    version = table.version()
    columns = ", ".join(map(quoted, version.schema.names))
    null_columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
        for f in version.schema
    )
    segment_paths = (
        quoted(f"{table.root.uri}/{segment.folder}") for segment in version.segments
    )
    selects = [f"SELECT {columns} FROM parquet.{path}" for path in segment_paths]
    return " UNION ALL ".join(selects) or f"SELECT {null_columns} WHERE false"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
