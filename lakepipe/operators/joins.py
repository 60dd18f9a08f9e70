"""Skew-resistant joins that Spark does not provide natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.frames import materialize_lookup, repartition_for_parallelism

SALT_BUCKET_ROWS = 2_000


def left_join_salting_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left join on ``keys``. Rows with a null key never match and are salted by ``salt_cols`` to avoid skew."""
    has_null_key = F.array_contains(
        F.array(*(F.col(key).isNull() for key in keys)), True
    )
    salt = F.when(has_null_key, F.xxhash64(*salt_cols)).otherwise(0)
    right = right.withColumn("_salt", has_null_key.cast("long"))
    return (
        left.withColumn("_salt", salt)
        .join(right, [*keys, "_salt"], "left")
        .drop("_salt")
    )


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cell_side: int = SALT_BUCKET_ROWS,
) -> DataFrame:
    """Inner join with salting for keys whose output is far larger than their input.

    Adaptive query execution detects skew by input size and misses such keys. Each hot key is salted into a
    grid of cells with about ``cell_side`` rows from each side, and the cells are distributed across all
    tasks. Every matching pair falls in exactly one cell. Both inputs are read twice, so they should be cheap to compute.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        (F.count_if(F.col("_left")) / cell_side).alias("_height"),
        (F.count_if(~F.col("_left")) / cell_side).alias("_width"),
    )
    hot_keys = materialize_lookup(
        grid_sizes.filter(F.greatest("_height", "_width") > 1), "join-grids"
    )
    salted_keys = [*keys, "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        salt_size_col: str,
        replica_col: str,
        replica_size_col: str,
    ) -> DataFrame:
        num_buckets, num_replicas = (
            F.coalesce(F.ceil(size_col), F.lit(1))
            for size_col in (salt_size_col, replica_size_col)
        )
        salted = df.join(hot_keys, keys, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), num_buckets).alias(salt_col),
            F.explode(F.sequence(F.lit(0).cast("bigint"), num_replicas - 1)).alias(
                replica_col
            ),
        )
        return repartition_for_parallelism(salted, *salted_keys)

    salted_left = salt_and_replicate(left, "_row", "_height", "_column", "_width")
    salted_right = salt_and_replicate(right, "_column", "_width", "_row", "_height")
    return salted_left.join(salted_right, salted_keys).drop("_row", "_column")


def resolve_as_of_hours(
    requested_hours: DataFrame, known_hours: DataFrame
) -> DataFrame:
    """Resolve each requested ``site`` and ``hour`` to ``in_force``, the latest known hour at or before it.

    This is the core of an as-of join. Using distinct hours limits each site's window partition to one
    row per hour regardless of event volume, and the events themselves then need only an equi-join.
    """
    hours = requested_hours.select(
        "site", "hour", F.lit(False).alias("is_known")
    ).unionByName(known_hours.select("site", "hour", F.lit(True).alias("is_known")))
    distinct_hours = (
        hours.dropna()
        .groupBy("site", "hour")
        .agg(F.bool_or("is_known").alias("is_known"))
    )
    as_of_hour = F.max(F.when(F.col("is_known"), F.col("hour"))).over(
        Window.partitionBy("site").orderBy("hour")
    )
    return distinct_hours.select("site", "hour", as_of_hour.alias("in_force"))
