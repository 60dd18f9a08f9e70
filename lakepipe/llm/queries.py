"""Predefined jobs that apply one operator to a whole corpus and return per-document results.

Each takes a session and a folder with the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.llm import corpus
from lakepipe.llm.additive_model import AdditiveModel
from lakepipe.llm.decontaminate import find_contamination
from lakepipe.llm.exact_dedup import find_exact_duplicates
from lakepipe.llm.identifiers import IDENTIFIER_TYPES
from lakepipe.llm.jaccard_join import find_near_duplicates
from lakepipe.llm.language_model import train_language_model, with_model_score
from lakepipe.llm.line_dedup import remove_repeated_lines
from lakepipe.llm.mixing import plan_mix
from lakepipe.llm.quality import fit_quality_model, with_quality_score
from lakepipe.llm.sanitise import sanitise
from lakepipe.llm.suffix_dedup import remove_duplicate_substrings
from lakepipe.llm.vocabulary import with_unigram_score
from lakepipe.session import configure

STANDARD_MIX = {"weights": (3, 1, 2), "total": 1.5, "max_rate": 2.0}
QUALITY_THRESHOLD = 0.3
# The fold (one of five) held out from training for each model.
QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def fit_standard_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> AdditiveModel:
    return fit_quality_model(
        docs,
        read_table(spark, folder, "labels").filter(~corpus.in_fold(QUALITY_TEST_FOLD)),
    )


def pii_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal identifiers in each document and the terms that could disclose them."""
    spans = F.col("pii_spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitise(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_TYPES)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        F.sha2("sanitised_text", 256).alias("sanitised_sha256"),
    )


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    plan = plan_mix(read_table(spark, folder), **STANDARD_MIX)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.expr("size * copies").alias("taken"),
        "copies",
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    return find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which document is retained from each group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, folder))


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's log10 probability under unigram and trigram models trained on four of the five folds."""
    docs = read_table(spark, folder).withColumn(
        "held_out", corpus.in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    # Both models scan the source table and their scores are joined on a precomputed key, keeping text out of the join.
    docs = docs.withColumn("key", F.struct(*corpus.key_columns()))
    trigram_scores = corpus.checkpoint_lookup(
        with_model_score(docs, model).select("key", "score").dropDuplicates(["key"]),
        "scores",
    )
    scored = with_unigram_score(docs.drop("score"), model.vocabulary).join(
        trigram_scores, "key", "left"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with duplicate runs of lines removed."""
    return remove_repeated_lines(read_table(spark, folder)).select(
        "doc_id", "text", "lines_removed"
    )


def near_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's connected component and degree in the near-duplicate graph."""
    return find_near_duplicates(read_table(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's quality score from a model trained on four of the five label folds."""
    docs = read_table(spark, folder)
    return with_quality_score(
        docs, fit_standard_quality_model(spark, docs, folder)
    ).select(
        "doc_id",
        corpus.in_fold(QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_strings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed from each text by dropping every 400-byte substring that occurs more than once."""
    n_bytes = F.length(corpus.text_bytes()).cast("long")
    return remove_duplicate_substrings(read_table(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.array_size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
