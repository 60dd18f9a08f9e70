"""DataFrame helpers for materialization, size-checked broadcasts and bounded collects."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakepipe.errors import TooManyValuesError
from lakepipe.functions.text import column
from lakepipe.session import new_work_folder

BROADCAST_LIMIT_SETTING = "spark.lakepipe.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
BYTES_PER_CELL = 16
MAX_PARALLEL_JOBS = 8
# By default, Parquet checks row group size at most every 100 rows, which can be gigabytes if rows hold whole files.
_HUGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


class MaterializedFrame(NamedTuple):
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    figures: dict[str, Any]


def unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Return a helper column name that does not collide with ``existing_names``, ignoring case."""
    existing_names = {name.lower() for name in existing_names}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter on it and pushes those filters
    down, even below a ``distinct``. Producing the column with a generator blocks this predicate pushdown.
    """
    exprs = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*exprs)))) if exprs else df


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process. AQE would otherwise coalesce them into one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def materialize(
    df: DataFrame, name: str, partition_by: Sequence[str] = (), huge_rows: bool = False
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage, so the result is computed only once and survives executor loss.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, name)
    options = _HUGE_ROW_OPTIONS if huge_rows else {}
    df.write.options(**options).partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, name: str, **aggregates: Column
) -> MaterializedFrame:
    """Like :func:`materialize`, but also compute ``aggregates`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(key) for key, expr in aggregates.items())
    )
    return MaterializedFrame(materialize(observed_df, name), observation.get)


def materialize_lookup_with_metrics(
    df: DataFrame, name: str, limit: int = DEFAULT_BROADCAST_LIMIT, **aggregates: Column
) -> MaterializedFrame:
    """Materialize the smaller side of a join, adding a broadcast hint if its estimated size is within ``limit``.

    Larger inputs use a shuffle join. Once materialized they are a plain scan, so AQE can split skewed
    partitions, which it cannot do when a join side comes directly from an aggregation. ``limit`` is
    in bytes and can be overridden in the session config.
    """
    string_cols = [column(col_name).cast("string") for col_name in df.columns]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + BYTES_PER_CELL * len(
        string_cols
    )
    lookup = materialize_with_metrics(
        df, name, bytes=F.coalesce(F.sum(row_bytes), F.lit(0)), **aggregates
    )
    limit = int(df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(limit)))
    return (
        MaterializedFrame(F.broadcast(lookup.frame), lookup.figures)
        if lookup.figures["bytes"] <= limit
        else lookup
    )


def materialize_lookup(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize_lookup_with_metrics`, but return only the DataFrame."""
    return materialize_lookup_with_metrics(df, name).frame


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of a metadata DataFrame. Raise rather than truncate if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyValuesError(f"found more than {limit} {description}")
    return rows


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of settings or run results as a local relation, which launches no tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return (
            spark.range(0)
            .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in struct))
            .limit(0)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicate rows."""
    return functools.reduce(DataFrame.unionByName, dfs)


def map_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on independent items concurrently, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently using :func:`map_in_parallel`."""
    return map_in_parallel(spark, lambda job: job(), jobs)
