"""Reject rows, which represent unreadable input.

For a bad line or a corrupt file, a reader emits a row that describes it in the ``_rejected``
column. The table writer stores these rows separately, so a single pass over the input produces both
the table and its quarantine.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from lakepipe.frames import unique_column_name

log = logging.getLogger(__name__)

REJECTED = "_rejected"
# ``detail`` is the text of a bad line, or the reason why a whole file was skipped.
REJECTED_TYPE = (
    StructType()
    .add("path", StringType())
    .add("line_no", LongType())
    .add("detail", StringType())
)


def build_reject_column(
    condition: Column,
    detail: Column,
    line_no: Column | None = None,
    beside: Iterable[str] = (),
) -> Column:
    """Build the reject column: a struct of path, line number and detail where ``condition`` is true, else null.

    It is named ``_rejected``, or given a unique name if that collides with a column listed in ``beside``.
    """
    line_number = F.lit(None).cast("bigint") if line_no is None else line_no
    reject_struct = F.struct(
        "path", line_number.alias("line_no"), detail.alias("detail")
    )
    return F.when(condition, reject_struct).alias(unique_column_name(REJECTED, beside))


def find_reject_columns(df: DataFrame) -> list[str]:
    """List the reject column's name, if present. Its type distinguishes it from a data column of the same name."""
    candidate_fields = (
        field for field in df.schema.toNullable() if field.name.startswith(REJECTED)
    )
    return [field.name for field in candidate_fields if field.dataType == REJECTED_TYPE]


def is_rejected(df: DataFrame) -> Column:
    return next(
        (F.col(name).isNotNull() for name in find_reject_columns(df)), F.lit(False)
    )


def warn_of_skipped_files(skipped_files: DataFrame, count: int) -> None:
    """Log a warning for every skipped file, fetching rows to the driver one partition at a time."""
    if count:
        for file in skipped_files.select("path", "detail").toLocalIterator(
            prefetchPartitions=True
        ):
            log.warning("skipped %s: %s", file.path, file.detail)
