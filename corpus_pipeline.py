"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Nulls, duplicate rows and extra columns are handled as described in ``lakepipe.llm``, and every
stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.frames import unique_column_name
from lakepipe.functions.text import is_blank
from lakepipe.llm import corpus
from lakepipe.llm.decontaminate import drop_contaminated
from lakepipe.llm.jaccard_join import drop_near_duplicates
from lakepipe.llm.line_dedup import remove_repeated_lines
from lakepipe.llm.mixing import mix
from lakepipe.llm.quality import drop_low_quality
from lakepipe.llm.queries import (
    QUALITY_THRESHOLD,
    STANDARD_MIX,
    read_table,
    fit_standard_quality_model,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    return drop_low_quality(
        docs, fit_standard_quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences, drop documents left blank as a result, and update ``n_chars``.

    Documents whose text was already null or blank are kept.
    """
    backup_col = unique_column_name("_lines_removed", docs.columns)
    deduped = remove_repeated_lines(docs.withColumnRenamed("lines_removed", backup_col))
    changed = F.col("lines_removed") > 0
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        )
    return (
        deduped.filter(~(changed & is_blank("text")))
        .drop("lines_removed")
        .withColumnRenamed(backup_col, "lines_removed")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Texts without words are never clustered."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its share of the standard mix. Adds a ``copy`` number."""
    return mix(docs, **STANDARD_MIX)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, sf_dir), name)
    return docs
