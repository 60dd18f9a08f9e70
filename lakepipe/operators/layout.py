"""Detect date-first and type-first partition layouts. Mixing them in one directory tree would duplicate files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.errors import LayoutConflictError
from lakepipe.functions import paths
from lakepipe.functions.paths import DATE_FIRST, TYPE_FIRST


def layout_summary(
    stored_files: DataFrame,
    expected_layout: str = DATE_FIRST,
    keys: Sequence[str] = paths.TYPE_KEYS,
) -> DataFrame:
    """Summarize the partition layout for each path key.

    Returns the file count per layout, the detected layout if only one is used, and an example path
    that conflicts with ``expected_layout``.
    """

    def build_summary(key: str) -> Column:
        layout = paths.layout("path", key)
        date_first_count = F.count_if(layout == DATE_FIRST)
        type_first_count = F.count_if(layout == TYPE_FIRST)
        detected_layout = F.when(
            (date_first_count > 0) != (type_first_count > 0),
            F.when(date_first_count > 0, DATE_FIRST).otherwise(TYPE_FIRST),
        )
        return F.struct(
            F.lit(key).alias("path_key"),
            date_first_count.alias("date_first_files"),
            type_first_count.alias("type_first_files"),
            detected_layout.alias("layout"),
            F.min(F.when(layout != expected_layout, F.col("path"))).alias(
                "conflict_example"
            ),
        )

    visible_files = stored_files.filter(~paths.file_name("path").startswith("."))
    return visible_files.agg(
        F.array(*map(build_summary, keys)).alias("summaries")
    ).select(F.inline("summaries"))


def require_layout(stored_files: DataFrame, expected_layout: str, key: str) -> None:
    """Raise :class:`LayoutConflictError` if any stored file conflicts with ``expected_layout``."""
    conflicting_path = (
        layout_summary(stored_files, expected_layout, [key]).first().conflict_example
    )
    if conflicting_path is not None:
        raise LayoutConflictError(
            f"the layout is to be {expected_layout}, but the folder holds {conflicting_path}"
        )
