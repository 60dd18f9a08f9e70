"""Persist an inventory of the files in an extract folder to avoid a full listing on every run."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.frames import create_local_frame, materialize, materialize_with_metrics
from lakepipe.functions import paths
from lakepipe.functions.paths import DATE_KEYS, TYPE_KEYS
from lakepipe.operators.windows import TimeWindow
from lakepipe.sinks.table import Table
from lakepipe.sources.folders import FileTree, is_log
from lakepipe.sources.landing import SCHEMAS

_COLUMNS = ["path", "size_bytes", "modified_at"]


@dataclass(frozen=True)
class Scope:
    """A filter for files of the given ``types`` whose folder hour is in ``window``. None matches everything."""

    types: tuple[str, ...] | None = None
    window: TimeWindow | None = None

    def holds(self) -> Column:
        """Return a predicate that is true when the file at ``path`` is in scope."""
        matches_type = (
            F.lit(True) if self.types is None else paths.has_type("path", self.types)
        )
        in_window = (
            self.window.holds(paths.folder_hour("path")) if self.window else F.lit(True)
        )
        return F.coalesce(matches_type & in_window, F.lit(False))

    def may_hold(self, folder: str) -> bool:
        """Return False if the folder can be pruned based on its type or date partition values."""
        partition_values = dict(
            part.split("=", 1) for part in reversed(folder.split("/")) if "=" in part
        )
        type_name = next(filter(None, map(partition_values.get, TYPE_KEYS)), None)
        if type_name and self.types is not None and type_name not in self.types:
            return False
        if self.window is None:
            return True
        date_parts = []
        for key in DATE_KEYS:
            if key not in partition_values:
                break
            if not re.fullmatch("[0-9]{0,9}", partition_values[key]):
                return False
            date_parts.append(int(partition_values[key] or 0))
        first = self.window.start
        last = self.window.end - timedelta(microseconds=1)
        return (
            first.timetuple()[: len(date_parts)]
            <= tuple(date_parts)
            <= last.timetuple()[: len(date_parts)]
        )


class Inventory:
    """The last known file listing of ``tree``, stored at ``path`` and partitioned by folder day. Implements ``LogFiles``."""

    def __init__(self, spark: SparkSession, path: str, tree: FileTree) -> None:
        self.spark = spark
        self.tree = tree
        self.table = Table(spark, path)

    def files(self) -> DataFrame:
        return self.table.read(if_missing=SCHEMAS["stored_files"]).select(_COLUMNS)

    def log_files(self) -> DataFrame:
        return self.files().filter(is_log(F.col("path")))

    def lines(self, files_df: DataFrame) -> DataFrame:
        return self.tree.lines(files_df)

    def record(self, paths_df: DataFrame) -> None:
        """Look up only the given ``path`` values and upsert the files found, rewriting their day partitions."""
        found_df, metrics = materialize_with_metrics(
            _with_day_partition(self.tree.look_up(paths_df)),
            "found",
            files=F.count("*"),
        )
        if metrics["files"]:
            self.table.merge(
                found_df,
                "day",
                lambda existing_df, new_df: existing_df.join(
                    new_df, "path", "left_anti"
                ).unionByName(new_df),
            )

    def refresh(self, scope: Scope = Scope()) -> DataFrame:
        """List the folders that may match ``scope`` and sync the in-scope inventory entries with the result.

        Returns every current or previously recorded ``path`` with its ``size_bytes`` and ``change``: 'added',
        'removed' or 'confirmed' for files in scope, and 'untouched' for the rest.
        """
        previous_df = self.files()
        found_df = materialize(
            _with_day_partition(self.tree.files(scope.may_hold).filter(scope.holds())),
            "found",
        )
        self.table.merge(
            found_df,
            "day",
            lambda existing_df, new_df: existing_df.filter(~scope.holds()).unionByName(
                new_df
            ),
            touched=self._days(scope),
        )
        joined_df = previous_df.alias("was").join(found_df.alias("now"), "path", "full")
        change = (
            F.when(~scope.holds(), "untouched")
            .when(F.col("was.path").isNull(), "added")
            .when(F.col("now.path").isNull(), "removed")
            .otherwise("confirmed")
        )
        size = F.coalesce("now.size_bytes", "was.size_bytes")
        return joined_df.select(
            "path", size.alias("size_bytes"), change.alias("change")
        )

    def _days(self, scope: Scope) -> DataFrame:
        """Return the existing day partitions that overlap the scope."""
        days = [segment.partition for segment in self.table.version().segments]
        if scope.window:
            first = scope.window.start.date().isoformat()
            last = scope.window.end.date().isoformat()
            days = [day for day in days if day[0] and first <= day[0] <= last]
        return create_local_frame(self.spark, days, "day string")


def _with_day_partition(files_df: DataFrame) -> DataFrame:
    return files_df.select(*_COLUMNS, F.to_date(paths.folder_hour("path")).alias("day"))
