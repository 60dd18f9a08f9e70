"""Change detection across the snapshots of an entity type."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.frames import materialize_lookup
from lakepipe.operators.selection import dated_files


def _with_adjacent_snapshot_hours(df: DataFrame) -> DataFrame:
    """Return rows from dated files with their ``site``, ``hour`` and the site's previous and next snapshot hours.

    ``age`` is 0 for a site's latest snapshot. The window runs over one row per site and hour.
    """
    files = dated_files(df)
    latest_first = Window.partitionBy("site").orderBy(F.desc("hour"))
    snapshot_hours = (
        files.select("site", "hour")
        .distinct()
        .withColumns(
            {
                "age": F.row_number().over(latest_first) - 1,
                "previous_hour": F.lead("hour").over(latest_first),
                "next_hour": F.lag("hour").over(latest_first),
            }
        )
    )
    return df.join(
        materialize_lookup(
            files.join(snapshot_hours, ["site", "hour"]), "snapshot-calendar"
        ),
        "path",
    ).drop("path")


def build_version_history(
    df: DataFrame, key: str, tracked: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Build an SCD Type 2 history of each ``key``, with ``effective_from``, ``effective_to`` and ``is_current``.

    Each row is a version: a maximal run of a site's consecutive snapshots that contain the key with the
    same ``tracked`` values. Rows are deduplicated per key and snapshot, keeping the highest by ``precedence``.
    This also limits each window partition to one row per snapshot.
    """
    ranking_cols = list(dict.fromkeys([*precedence, *tracked]))
    snapshots = _with_adjacent_snapshot_hours(
        df.filter(F.col(key).isNotNull()).select("path", key, *ranking_cols)
    )
    deduplicated = (
        snapshots.groupBy("site", key, "hour", "previous_hour", "next_hour")
        .agg(F.max(F.struct(*ranking_cols)).alias("best"))
        .withColumn(
            "values", F.struct(*(F.col("best")[name].alias(name) for name in tracked))
        )
    )
    window = Window.partitionBy("site", key).orderBy("hour")

    def is_same_version(offset_fn: Callable[[str], Column], hour_col: str) -> Column:
        matches = (offset_fn("hour").over(window) == F.col(hour_col)) & (
            offset_fn("values").over(window) == F.col("values")
        )
        return F.coalesce(matches, F.lit(False))

    with_boundaries = deduplicated.withColumns(
        {
            "opens": ~is_same_version(F.lag, "previous_hour"),
            "closes": ~is_same_version(F.lead, "next_hour"),
        }
    )
    effective_from = F.max(F.when(F.col("opens"), F.col("hour"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_boundaries.withColumn("effective_from", effective_from)
        .filter("closes")
        .select(
            "site",
            key,
            "effective_from",
            F.col("next_hour").alias("effective_to"),
            F.col("next_hour").isNull().alias("is_current"),
            "values.*",
        )
    )


def diff_latest_snapshots(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the keys 'added', 'removed' or 'changed' in ``value_col`` between each site's two latest snapshots.

    If a key has multiple values in one snapshot, the minimum is used.
    """
    snapshots = _with_adjacent_snapshot_hours(
        df.filter(F.col(key).isNotNull()).select("path", key, value_col)
    )
    is_latest = F.col("age") == 0
    is_previous = F.col("age") == 1
    latest_two = snapshots.filter(
        is_previous | (is_latest & F.col("previous_hour").isNotNull())
    )
    comparison = latest_two.groupBy(
        "site",
        key,
        F.when(is_previous, F.col("hour"))
        .otherwise(F.col("previous_hour"))
        .alias("old_hour"),
        F.when(is_latest, F.col("hour"))
        .otherwise(F.col("next_hour"))
        .alias("new_hour"),
    ).agg(
        F.bool_or(is_previous).alias("in_old"),
        F.bool_or(is_latest).alias("in_new"),
        F.min(F.when(is_previous, F.col(value_col))).alias("old_value"),
        F.min(F.when(is_latest, F.col(value_col))).alias("new_value"),
    )
    change_type = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    )
    changes = comparison.select(
        "site",
        key,
        change_type.alias("change"),
        "old_value",
        "new_value",
        "old_hour",
        "new_hour",
    )
    return changes.filter(F.col("change").isNotNull())
