"""Running totals that scale to large or skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.frames import materialize


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``amount`` within each group, including the current row.

    Rows must be unique on ``keys`` and ``order``. A plain window would sort an entire group in one
    task. Instead, the rows are range-partitioned evenly and summed within each partition. Groups
    that span partitions are then offset by their total from the preceding partitions.
    """
    # Materialize so that both uses below see the same partition boundaries.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    join_key = F.struct("_range", *keys)

    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_range", *keys)
        .agg(F.sum(amount).alias("_sum"))
        .select(
            join_key.alias("_piece"), F.sum("_sum").over(offset_window).alias("_carry")
        )
        .filter(F.col("_carry").isNotNull())
    )
    partition_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums_df = partitioned_df.withColumn(
        output_col, F.sum(amount).over(partition_window)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset per partition.
    joined_df = partial_sums_df.join(
        F.broadcast(offsets_df), join_key == F.col("_piece"), "left"
    )
    return joined_df.withColumn(
        output_col, F.col(output_col) + F.coalesce("_carry", F.lit(0))
    ).drop("_range", "_piece", "_carry")
