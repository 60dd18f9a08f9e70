"""Shared helpers for document tables: row keys, sizing, checkpointing and joining results back."""

from __future__ import annotations

import math
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe import frames
from lakepipe.session import configure, new_work_folder

# A document is keyed by its id and a hash of its text, which distinguishes rows that share an id.
KEY = ("id", "tag")
NULL_ID_SENTINEL = 2**63 - 1
# Text rows use far more memory in a join than ordinary rows, so the broadcast side must be smaller than usual.
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
MAX_STEP_ATTEMPTS = 4
_STEP_SETTINGS = {
    # Otherwise Spark keeps a step's shuffle files until their dependency is garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A retried task may see its rows in a different order and pack them differently, so attempts must not be mixed.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}
# A large row gets a row group of its own, so that it can be read without the rest of its file.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(512 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def configure_session(df: DataFrame) -> SparkSession:
    """Configure the DataFrame's session. Tasks receive texts in batches of a few megabytes unless it overrides this."""
    return configure(df.sparkSession)


def text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def key_columns() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.hash(text_bytes()).alias("tag"),
    ]


def as_doc_id(key_id: Column) -> Column:
    return F.nullif(key_id, F.lit(NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the task input columns: ``id``, ``tag`` and a binary ``text``, all non-null."""
    return docs.select(*key_columns(), text_bytes().alias("text"))


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Folds are balanced and deterministic; null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, plus one byte per row."""
    return docs.agg(F.sum(F.length(text_bytes()) + 1)).first()[0] or 0


def compute_num_shards(spark: SparkSession, size: float, shard_size: float) -> int:
    """Return a shard count that keeps every core busy and limits each shard to about ``shard_size``."""
    return max(2 * spark.sparkContext.defaultParallelism, math.ceil(size / shard_size))


def checkpoint_with_metrics(
    df: DataFrame, name: str, **aggregates: Column
) -> frames.MaterializedFrame:
    """Checkpoint a DataFrame to the shared folder with a ``rows`` count, and clean up its upstream shuffle files."""
    return _run_step_with_retries(
        df.sparkSession,
        lambda: frames.materialize_with_metrics(
            df, name, rows=F.count("*"), **aggregates
        ),
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    return checkpoint_with_metrics(df, name).frame


def write_partitioned(df: DataFrame, name: str, column: str) -> str:
    """Like :func:`stored`, for point lookups of large rows by tasks. Returns a new folder partitioned by ``column``."""

    def write() -> str:
        folder = new_work_folder(df.sparkSession, name)
        df.write.options(**_SMALL_ROW_GROUPS).partitionBy(column).parquet(folder)
        return folder

    return _run_step_with_retries(df.sparkSession, write)


def checkpoint_lookup_with_metrics(
    df: DataFrame, name: str, **aggregates: Column
) -> frames.MaterializedFrame:
    """Like :func:`checkpoint_with_metrics`, for a join's smaller side. It is broadcast only if measured to be small."""
    aggregates["rows"] = F.count("*")
    return _run_step_with_retries(
        df.sparkSession,
        lambda: frames.materialize_lookup_with_metrics(
            df, name, DEFAULT_BROADCAST_LIMIT, **aggregates
        ),
    )


def checkpoint_lookup(df: DataFrame, name: str) -> DataFrame:
    return checkpoint_lookup_with_metrics(df, name).frame


def checkpoint_for_shuffle_join(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint a join input that scales with the corpus. It is never broadcast, and skewed keys can be split."""
    return stored(df, name).hint("merge")


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, name: str
) -> tuple[DataFrame, str]:
    """Left join at most one annotation per document to all of that document's rows.

    ``annotations_df`` has the document key and a column ``name``. Returns the joined DataFrame and that column's
    alias, chosen to avoid collisions with ``docs``. The column is null for documents without an annotation.
    """
    key_column, annotation_column = (
        frames.unique_column_name(prefix, docs.columns)
        for prefix in ("_key", f"_{name}")
    )
    annotations_df = checkpoint_lookup(
        annotations_df.select(
            F.struct(*KEY).alias(key_column), F.col(name).alias(annotation_column)
        ),
        name,
    )
    return (
        docs.withColumn(key_column, F.struct(*key_columns()))
        .join(annotations_df, key_column, "left")
        .drop(key_column),
        annotation_column,
    )


def deduplicate_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one row from each group of duplicates.

    ``members`` has the key of each document in a group, its number of ``rows``, and whether it is ``kept``.
    """
    duplicates = checkpoint_with_metrics(
        members.filter(~F.col("kept") | (F.col("rows") > 1)),
        "thinned",
        repeated=F.count_if("kept"),
    )
    annotated_df, kept_column = join_annotations(docs, duplicates.frame, "kept")
    deduplicated_df = annotated_df.filter(F.col(kept_column).isNull())
    if duplicates.figures["repeated"]:
        deduplicated_df = deduplicated_df.unionByName(
            annotated_df.filter(F.col(kept_column)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df.drop(kept_column)


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    struct_column = frames.unique_column_name("_result", docs.columns)
    docs = frames.with_columns_once(docs, {struct_column: result})
    return docs.withColumns(
        {
            field: F.col(struct_column)[field]
            for field in docs.schema[struct_column].dataType.names
        }
    ).drop(struct_column)


def _run_step_with_retries(
    spark: SparkSession, write: Callable[[], frames.Result]
) -> frames.Result:
    """Run a step, retrying it in full if Spark aborts an indeterminate stage to avoid mixing task attempts."""
    unset_keys = [key for key in _STEP_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STEP_SETTINGS[key])
    try:
        for _ in range(MAX_STEP_ATTEMPTS - 1):
            try:
                return write()
            except (Py4JJavaError, PySparkException) as error:
                if "indeterminate" not in str(error):
                    raise
        return write()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
