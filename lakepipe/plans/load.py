"""Idempotent loading of tables into a target using the replace, append or snapshot strategy."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any, NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lakepipe.errors import LakepipeError, SchemaDriftError, SettingsError
from lakepipe.filesystem import Location, folder_name
from lakepipe.frames import map_in_parallel
from lakepipe.functions.times import TimestampLike, format_iso, utc, utc_or_none
from lakepipe.operators.increments import is_above_watermark
from lakepipe.operators.schema import ColumnChange, diff_schemas, normalize
from lakepipe.plans.report import DEGRADED, FAILED, SUCCESS, JobReport, report
from lakepipe.plans.retention import expire_rows
from lakepipe.plans.tables import SourceBatch, SourceParts, TableSpec
from lakepipe.sinks.documents import KeyValueStore
from lakepipe.sinks.table import Table, StagedWrite
from lakepipe.sources.rejects import (
    is_rejected,
    find_reject_columns,
    warn_of_skipped_files,
)

log = logging.getLogger(__name__)

# Exceptions from Spark, the file system and this library that are treated as job failures.
JOB_ERRORS = (LakepipeError, PySparkException, Py4JJavaError, OSError)


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one table. ``row_count`` and ``mark`` (the watermark) are post-load values.

    ``outcome`` is 'replaced', 'first_load', 'appended' or 'rebuilt' if the table changed, and
    otherwise 'unchanged' (no new rows), 'skipped', 'refused' (schema drift) or 'failed'.
    """

    table: str
    outcome: str
    row_count: int
    mark: Any
    report: JobReport
    changes: tuple[ColumnChange, ...] = ()

    @property
    def rows_written(self) -> int:
        return self.report.counts["rows_written"]


class TableSummary(NamedTuple):
    name: str
    columns: dict[str, str]
    row_count: int
    mark: Any

    def __str__(self) -> str:
        columns = ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )
        watermark_suffix = "" if self.mark is None else f" up to {self.mark}"
        return f"{self.name}: {self.row_count} rows{watermark_suffix} ({columns})"


class Target:
    """A directory of independently loaded tables, each stored at ``<path>/<schema>/<table>``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.state = KeyValueStore(spark, f"{self.root.uri}/_state")
        self._tables: dict[str, Table] = {}

    def table(self, full_name: str) -> Table:
        if full_name not in self._tables:
            schema, _, name = full_name.partition(".")
            self._tables[full_name] = Table(
                self.spark, f"{self.root.uri}/{folder_name(schema)}/{folder_name(name)}"
            )
        return self._tables[full_name]

    def table_names(self) -> list[str]:
        schemas = [
            name for name in self.root.children() if not name.startswith(("_", "."))
        ]
        names = [
            f"{unquote(schema)}.{unquote(name)}"
            for schema in schemas
            for name in (self.root / schema).children()
        ]
        return [name for name in names if self.table(name).exists()]

    def summaries(self) -> list[TableSummary]:
        """Return each table's columns, row count and watermark from metadata, without scanning data."""
        return [self._summary(name) for name in self.table_names()]

    def snapshot_mark(self, full_name: str) -> datetime | None:
        """Return the timestamp of the loaded snapshot. A stored watermark is ignored if the table does not exist."""
        return (
            utc_or_none(self.state.get(f"snapshot:{full_name}"))
            if self.table(full_name).exists()
            else None
        )

    def mark(self, spec: TableSpec) -> Any:
        """Return the table's watermark. Append tables store their own, so it cannot diverge from the data."""
        if spec.strategy == "append":
            return self.table(spec.full_name).high_water(spec.increment_field)
        return (
            self.snapshot_mark(spec.full_name) if spec.strategy == "snapshot" else None
        )

    def drift(self, spec: TableSpec, df: DataFrame) -> tuple[ColumnChange, ...]:
        """Return the differences between the table's schema and the normalized schema of ``df``."""
        version = self.table(spec.full_name).version()
        source_schema = normalize(df.drop(*find_reject_columns(df))).schema
        return diff_schemas(version.schema, source_schema) if version.number else ()

    def load(
        self,
        spec: TableSpec,
        df: DataFrame,
        snapshot_time: datetime | None = None,
        now: TimestampLike | None = None,
        parts: SourceParts | None = None,
    ) -> LoadResult:
        """Write ``df`` using the table's load mode. Raises :class:`SchemaDriftError` on disallowed schema drift.

        A failure never leaves the table partially written, and the watermark advances only once its rows are committed.
        """
        df = normalize(df, leave=find_reject_columns(df))
        if spec.keep_late_rows:
            outcome, staged = self._follow(spec, df, parts)
        elif spec.strategy == "append":
            outcome, staged = self._append(spec, df)
        else:
            outcome, staged = self._replace(
                spec, df, snapshot_time if spec.strategy == "snapshot" else None
            )
        counts = {}
        if spec.retention_days is not None:
            cutoff = utc(now or datetime.now(UTC)) - timedelta(days=spec.retention_days)
            counts = expire_rows(
                self.table(spec.full_name), spec.increment_field, cutoff
            )._asdict()
        return self._result(spec, outcome, staged, **counts)

    def attempt(
        self,
        spec: TableSpec,
        batch: SourceBatch | None = None,
        now: TimestampLike | None = None,
    ) -> LoadResult:
        """Call :meth:`load` on ``batch`` or the table's source, reporting job errors instead of raising them."""
        try:
            batch = batch or spec.source.open(self.spark, spec.name)
            if not batch:
                return self._result(spec, "skipped")
            return self.load(spec, batch.rows, batch.time, now, batch.parts)
        except SchemaDriftError as error:
            return self._result(spec, "refused", error=error)
        except JOB_ERRORS as error:
            return self._result(spec, "failed", error=error)

    def _summary(self, name: str) -> TableSummary:
        table = self.table(name)
        version = table.version()
        columns = {
            field.name: field.dataType.simpleString() for field in version.schema
        }
        watermark = next(map(table.high_water, version.marks), self.snapshot_mark(name))
        return TableSummary(name, columns, table.row_count(), watermark)

    def _replace(
        self, spec: TableSpec, df: DataFrame, snapshot_time: datetime | None
    ) -> tuple[str, StagedWrite | None]:
        watermark = self.mark(spec)
        if snapshot_time and watermark and snapshot_time <= watermark:
            return "skipped", None
        if spec.is_strict and (changes := self.drift(spec, df)):
            if spec.keep_when_empty and _is_empty(df):
                return "skipped", self._set_aside(spec, df)
            raise SchemaDriftError(spec.full_name, changes)
        table, staged = self._stage(spec, df)
        if spec.keep_when_empty and not staged.rows:
            table.keep_only_rejects(staged)
            return "skipped", staged
        table.commit_replace(staged)
        if snapshot_time:
            self.state.merge({f"snapshot:{spec.full_name}": format_iso(snapshot_time)})
        return "replaced", staged

    def _append(self, spec: TableSpec, df: DataFrame) -> tuple[str, StagedWrite | None]:
        watermark = self.mark(spec)
        new_df = df.filter(
            is_above_watermark(df, spec.increment_field, watermark) | is_rejected(df)
        )
        outcome = "first_load" if watermark is None else "appended"
        if watermark is not None and (changes := self.drift(spec, df)):
            if _is_empty(new_df):
                return "unchanged", self._set_aside(spec, new_df)
            if spec.is_strict:
                raise SchemaDriftError(spec.full_name, changes)
            log.warning(
                "rebuilding %s, as its columns changed: %s",
                spec.full_name,
                ", ".join(map(str, changes)),
            )
            new_df, outcome = df, "rebuilt"
        table, staged = self._stage(spec, new_df)
        if not staged.rows:
            table.keep_only_rejects(staged)
            return "unchanged", staged
        return outcome, (
            table.commit_append(staged)
            if outcome == "appended"
            else table.commit_replace(staged)
        )

    def _follow(
        self, spec: TableSpec, df: DataFrame, parts: SourceParts
    ) -> tuple[str, StagedWrite | None]:
        """Append source parts that have not been loaded yet. Part names are committed together with their rows."""
        version = self.table(spec.full_name).version()
        loaded_parts = version.properties.get("parts")
        source_parts = set(parts.names)
        if loaded_parts is not None and set(loaded_parts) == source_parts:
            return "unchanged", None
        if (changes := self.drift(spec, df)) and spec.is_strict:
            raise SchemaDriftError(spec.full_name, changes)
        if (
            loaded_parts is not None
            and set(loaded_parts) <= source_parts
            and not changes
        ):
            table, staged = self._stage(
                spec, normalize(parts.read(source_parts - set(loaded_parts)))
            )
            return "appended", table.commit_append(staged, {"parts": parts.names})
        if not version.number and not source_parts:
            return "unchanged", None
        table, staged = self._stage(spec, df)
        return "rebuilt" if version.number else "first_load", table.commit_replace(
            staged, {"parts": parts.names}
        )

    def _set_aside(self, spec: TableSpec, df: DataFrame) -> StagedWrite | None:
        """Log and quarantine the rejected records of a batch that has no valid rows to load."""
        if not find_reject_columns(df):
            return None
        table, staged = self._stage(spec, df)
        table.keep_only_rejects(staged)
        return staged

    def _stage(self, spec: TableSpec, df: DataFrame) -> tuple[Table, StagedWrite]:
        table = self.table(spec.full_name)
        staged = table.stage(df, track=spec.increment_field)
        if staged.rejected:
            warn_of_skipped_files(table.rejected(staged), staged.rejected)
        return table, staged

    def _result(
        self,
        spec: TableSpec,
        outcome: str,
        staged: StagedWrite | None = None,
        error: Exception | None = None,
        **counts: int,
    ) -> LoadResult:
        name = spec.full_name
        written, skipped = (staged.rows, staged.rejected) if staged else (0, 0)
        status = (
            FAILED
            if error
            else DEGRADED if skipped or counts.get("rows_left_behind") else SUCCESS
        )
        problems = [str(error).strip().partition("\n\tat ")[0]] if error else []
        job_report = report(
            f"load {name}",
            status,
            problems,
            rows_written=written,
            files_skipped=skipped,
            **counts,
        )
        changes = error.changes if isinstance(error, SchemaDriftError) else ()
        return LoadResult(
            name,
            outcome,
            self.table(name).row_count(),
            self.mark(spec),
            job_report,
            changes,
        )


def _is_empty(df: DataFrame) -> bool:
    return df.filter(~is_rejected(df)).isEmpty()


def validate_specs(specs: Sequence[TableSpec]) -> None:
    """Raise a :class:`SettingsError` unless every table has a source and a unique name."""
    names = [spec.full_name for spec in specs]
    for spec in specs:
        if spec.source is None or names.count(spec.full_name) > 1:
            raise SettingsError(
                f"{spec.full_name} must be declared once, with a source"
            )


def run_load(
    target: Target, specs: Sequence[TableSpec], now: TimestampLike | None = None
) -> list[LoadResult]:
    """Load the declared tables in parallel. A failure or schema drift in one table does not stop the others.

    The exception is 'strict_replace' mode: those schemas are validated up front, and any drift raises a
    :class:`SchemaDriftError` before any table is written.
    """
    validate_specs(specs)
    batches = {}
    for spec in specs:
        if spec.mode == "strict_replace" and (
            batch := spec.source.open(target.spark, spec.name)
        ):
            changes = target.drift(spec, batch.rows)
            if changes and not (spec.keep_when_empty and _is_empty(batch.rows)):
                raise SchemaDriftError(spec.full_name, changes)
            batches[spec.full_name] = batch
    return map_in_parallel(
        target.spark,
        lambda spec: target.attempt(spec, batches.get(spec.full_name), now),
        specs,
    )
