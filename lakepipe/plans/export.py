"""Sync a target to downstream destinations using change batches or full copies.

The target tracks the last exported version of each table per destination. Each export sends everything
newer than that version, so changes missed by a failed export are included in the next one.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakepipe.errors import ExportError, require_choice
from lakepipe.filesystem import folder_name
from lakepipe.frames import map_in_parallel
from lakepipe.plans.load import JOB_ERRORS, Target
from lakepipe.sinks.documents import VersionedDocument
from lakepipe.sinks.table import Table

log = logging.getLogger(__name__)

EXPORT_MODES = ("upsert", "delta", "overwrite")


@dataclass(frozen=True)
class ExportAction:
    """An update of a destination table to ``version``: an 'insert' on top of ``base_version``, or a 'replace'."""

    table: str
    action: str
    table_id: str
    version: int
    base_version: int | None = None
    rows: int = 0


class TableChange(NamedTuple):
    action: ExportAction
    rows: DataFrame


class ExportResult(NamedTuple):
    """``kind`` is 'none', 'delta' or 'full' (all tables copied in full). ``batch`` is the batch URI, if retained."""

    kind: str
    actions: Sequence[ExportAction] = ()
    batch: str | None = None

    @property
    def rows_sent(self) -> int:
        return sum(action.rows for action in self.actions)


class Destination(Target):
    """A named replica of a target, with the same storage layout."""

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        super().__init__(spark, path)
        self.name = name

    def apply_batch(self, folder: str) -> list[ExportAction]:
        """Apply a stored, self-contained change batch. Reapplying a batch is a no-op."""
        changes = []
        for action in (
            ExportAction(**entry)
            for entry in VersionedDocument(self.spark, f"{folder}/_actions").read(1)[
                "actions"
            ]
        ):
            applied_version = (
                self.table(action.table).version().properties.get(action.table_id)
            )
            if applied_version is not None and applied_version >= action.version:
                continue
            if action.action == "insert" and applied_version != action.base_version:
                raise ExportError(
                    f"{self.name} lacks the copy of {action.table} that this batch adds to"
                )
            changes.append(
                TableChange(
                    action,
                    Table(self.spark, f"{folder}/{folder_name(action.table)}").read(),
                )
            )
        return self._write(changes)

    def copy_in_full(self, changes: Sequence[TableChange]) -> list[ExportAction]:
        """Overwrite the destination tables regardless of their current state."""
        return self._write(changes)

    def _write(self, changes: Sequence[TableChange]) -> list[ExportAction]:
        """Stage all changes before committing any, so a staging failure leaves every table unchanged."""
        staged_writes = map_in_parallel(
            self.spark,
            lambda change: self.table(change.action.table).stage(change.rows),
            changes,
        )
        for (action, _), staged in zip(changes, staged_writes):
            table = self.table(action.table)
            commit = (
                table.commit_append
                if action.action == "insert"
                else table.commit_replace
            )
            commit(staged, {action.table_id: action.version})
        return [
            replace(action, rows=staged.rows)
            for (action, _), staged in zip(changes, staged_writes)
        ]


def pending_changes(
    target: Target, exported_versions: dict[str, list]
) -> list[TableChange]:
    """Return each table's changes since its last export: new rows if there were only appends, otherwise all rows."""
    changes = []
    for name in target.table_names():
        table = target.table(name)
        version = table.version()
        table_id, exported_version = exported_versions.get(name, (None, None))
        if (table_id, exported_version) == (version.table_id, version.number):
            continue
        action = ExportAction(name, "replace", version.table_id, version.number)
        segments = version.segments
        exported_segments = (
            table.version(exported_version).segments
            if table_id == version.table_id
            else []
        )
        if (
            exported_segments
            and segments[: len(exported_segments)] == exported_segments
        ):
            action = replace(action, action="insert", base_version=exported_version)
            segments = segments[len(exported_segments) :]
        changes.append(
            TableChange(action, table.read_segments(version.schema, segments))
        )
    return changes


def write_batch(
    spark: SparkSession, folder: str, changes: Sequence[TableChange]
) -> None:
    """Write changes as a self-contained batch. The action list is written last and acts as the commit marker."""

    def write_change(change: TableChange) -> dict:
        written = Table(spark, f"{folder}/{folder_name(change.action.table)}").replace(
            change.rows
        )
        return asdict(replace(change.action, rows=written.rows))

    VersionedDocument(spark, f"{folder}/_actions").write(
        1, {"actions": map_in_parallel(spark, write_change, changes)}
    )


def export(
    target: Target, destination: Destination, mode: str = "upsert"
) -> ExportResult:
    """Sync a destination with the target. Does nothing if a previous export is still up to date.

    'delta' sends a change batch and 'overwrite' a full copy. 'upsert' sends a batch, falling back to a full copy
    on the first export or if the batch fails. Failures raise :class:`ExportError` and leave the export state unchanged.
    Only 'delta' retains its batches, under ``<target>/_batches``, so that other replicas can be built from them.
    """
    require_choice("export mode", mode, EXPORT_MODES)
    state_key = f"export:{destination.name}"
    exported_versions = target.state.get(state_key)
    changes = pending_changes(target, exported_versions or {})
    if exported_versions is not None and not changes:
        return ExportResult("none")
    try:
        result = _export_changes(target, destination, mode, changes)
    except JOB_ERRORS as error:
        raise ExportError(
            f"the export to {destination.name} failed: {error}"
        ) from error
    actions = [*(change.action for change in changes), *result.actions]
    target.state.merge(
        {
            state_key: (exported_versions or {})
            | {action.table: [action.table_id, action.version] for action in actions}
        }
    )
    log.info(
        "sent %d rows to %s as a %s export",
        result.rows_sent,
        destination.name,
        result.kind,
    )
    return result


def _export_changes(
    target: Target, destination: Destination, mode: str, changes: Sequence[TableChange]
) -> ExportResult:
    replaced_tables = [
        change.action.table for change in changes if change.action.action == "replace"
    ]
    if mode == "delta" or (
        mode == "upsert" and replaced_tables != target.table_names()
    ):
        batch_dir = target.root / f"_batches/{uuid.uuid4().hex}"
        try:
            write_batch(target.spark, batch_dir.uri, changes)
            return ExportResult(
                "delta",
                destination.apply_batch(batch_dir.uri),
                batch_dir.uri if mode == "delta" else None,
            )
        except JOB_ERRORS as error:
            if mode == "delta":
                raise
            log.warning(
                "sending %s a full copy, as the change batch failed: %s",
                destination.name,
                error,
            )
        finally:
            if mode == "upsert":
                batch_dir.remove()
    return ExportResult("full", destination.copy_in_full(pending_changes(target, {})))
