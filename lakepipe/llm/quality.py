"""Quality classifier: an additive model over text statistics that apply to any space-delimited language."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.llm import corpus
from lakepipe.llm.additive_model import AdditiveModel, fit_additive_model
from lakepipe.llm.arrays import (
    chain,
    lengths_to_offsets,
    segment_sums,
    segment_value_counts,
)
from lakepipe.llm.parcels import map_batches
from lakepipe.llm.texts import WHITESPACE, Block, iter_blocks

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": WHITESPACE,
    "line_ends": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(None, b".,;:!?"),
    "beyond_ascii": bytes(range(128, 256)),
}
_WORD_FEATURES = (
    "words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "word_concentration",
    "doubled_words",
    "distinct_word_pairs",
)
FEATURES = (*_BYTE_CLASSES, "byte_entropy", *_WORD_FEATURES)
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 100_000
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1, keyed by ``doc_id``) from text features only.

    At most ``max_rows`` labelled rows are sampled, by id hash. Null labels and ids are ignored, and multiple
    labels for the same id are averaged. If there are no labels, every text scores 0.5.
    """
    corpus.configure_session(docs)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .dropna()
    )
    doc_labels = doc_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    doc_labels = corpus.checkpoint_lookup(
        doc_labels.orderBy("draw").limit(max_rows), "labels"
    )
    labelled_docs = docs.select("doc_id", corpus.text_bytes().alias("text")).join(
        doc_labels, "doc_id"
    )

    def extract_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [
                batch["draw"],
                batch["label"],
                *extract_text_features(batch["text"]).T.copy(),
            ],
            columns,
        )

    columns = ["draw", "label", *FEATURES]
    features = map_batches(
        labelled_docs,
        extract_features,
        ", ".join(["draw long", *(f"{name} double" for name in columns[1:])]),
    )
    sample = features.orderBy(*columns).limit(max_rows).toArrow()
    return fit_additive_model(
        np.stack([sample[name].to_numpy() for name in FEATURES], 1),
        sample["label"].to_numpy(),
    )


def with_quality_score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the predicted probability that the full text is high quality. Null text is scored as empty."""
    corpus.configure_session(docs)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return docs.withColumn("score", F.arrow_udf(score, "double")(corpus.text_bytes()))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored = with_quality_score(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    return np.vstack(
        [
            np.column_stack(
                [*_extract_byte_features(block), *_extract_word_features(block)]
            )
            for block in iter_blocks(texts)
        ]
    )


def _extract_byte_features(block: Block) -> list[np.ndarray]:
    counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        for text in block.texts
    ]
    counts = np.array(counts, float).reshape(-1, 256)
    sizes = np.maximum(block.lengths, 1)[:, None]
    frequencies = counts / sizes
    return [
        counts @ _BYTE_CLASS_MATRIX / sizes,
        -(frequencies * np.log2(frequencies + (frequencies == 0))).sum(axis=1),
    ]


def _extract_word_features(block: Block) -> list[np.ndarray]:
    words = block.words()
    hashes = block.hashes(words.starts, words.ends)
    lengths = words.ends - words.starts
    num_words = np.maximum(words.counts, 1)
    _, distinct_word_offsets, term_counts = segment_value_counts(hashes, words.offsets)

    has_previous = np.ones(len(hashes) + 1, bool)
    has_previous[words.offsets] = False
    second_indices = np.flatnonzero(has_previous)
    bigram_counts = np.maximum(words.counts - 1, 0)
    bigram_offsets = lengths_to_offsets(bigram_counts)
    _, distinct_bigram_offsets, _ = segment_value_counts(
        chain(hashes[second_indices - 1], hashes[second_indices]), bigram_offsets
    )
    return [
        words.counts,
        segment_sums(lengths, words.offsets) / num_words,
        segment_sums(lengths <= 3, words.offsets) / num_words,
        segment_sums(lengths >= 12, words.offsets) / num_words,
        np.diff(distinct_word_offsets) / num_words,
        segment_sums(term_counts * (term_counts - 1), distinct_word_offsets)
        / num_words**2,
        segment_sums(
            hashes[second_indices - 1] == hashes[second_indices], bigram_offsets
        )
        / num_words,
        (np.diff(distinct_bigram_offsets) + 1) / (bigram_counts + 1),
    ]
