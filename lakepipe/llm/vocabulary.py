"""Exact token counts and unigram scoring, the baseline for larger language models.

Texts are ASCII-lowercased, split on whitespace, and terminated with an end token. Tokens are identified
by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.llm import corpus
from lakepipe.llm.arrays import (
    GOLDEN_RATIO_64,
    find,
    lengths_to_offsets,
    segment_sums,
    to_list_array,
)
from lakepipe.llm.corpus import KEY
from lakepipe.llm.parcels import count_hashes, map_batches
from lakepipe.llm.texts import Block, iter_blocks

END_TOKEN_HASH = GOLDEN_RATIO_64
# This much text contains a little over a million tokens.
SHARD_TEXT_BYTES = 8 * 1024 * 1024


class Vocabulary(NamedTuple):
    """The ``count`` per token ``hash``, the total and distinct token counts, and the corpus size in bytes."""

    counts: DataFrame
    tokens: int
    size: int
    text_bytes: int


def tokenize_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's token hashes and each text's offset into them."""
    words = block.words()
    return np.insert(
        block.hashes(words.starts, words.ends), words.offsets[1:], END_TOKEN_HASH
    ), lengths_to_offsets(words.counts + 1)


def count_tokens(docs: DataFrame) -> Vocabulary:
    """Count tokens across all rows, including duplicate rows."""
    spark = corpus.configure_session(docs)
    text_bytes = corpus.total_bytes(docs)
    shards = corpus.compute_num_shards(spark, text_bytes, 4 * SHARD_TEXT_BYTES)
    counts = count_hashes(
        corpus.select_keyed_texts(docs), lambda block: tokenize_block(block)[0], shards
    )
    counts = corpus.checkpoint_with_metrics(
        counts, "vocabulary", tokens=F.coalesce(F.sum("count"), F.lit(0))
    )
    return Vocabulary(
        counts.frame, counts.figures["tokens"], counts.figures["rows"], text_bytes
    )


def with_unigram_score(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast_tokens: int = 1_000_000
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``unigram_score``, the text's log10 probability with add-half smoothing.

    Up to ``max_broadcast_tokens`` of the most frequent tokens are broadcast, at 16 bytes each. The rest are looked up
    with a join, which therefore has no hot keys. A null or empty text has only the end token.
    """
    spark = corpus.configure_session(docs)
    frequent_tokens = vocabulary.counts.filter(
        F.col("count") > _top_k_count_threshold(vocabulary, max_broadcast_tokens)
    ).toArrow()
    order = np.argsort(frequent_tokens["hash"].to_numpy())
    broadcast_counts = spark.sparkContext.broadcast(
        (
            frequent_tokens["hash"].to_numpy()[order],
            frequent_tokens["count"].to_numpy()[order],
        )
    )

    # A known token's gain over an out-of-vocabulary token is log10(2 * count + 1).
    def score_frequent_tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        frequent_hashes, counts = broadcast_counts.value
        for block in iter_blocks(batch["text"], lower=True):
            tokens, offsets = tokenize_block(block)
            unique_hashes, inverse = np.unique(
                tokens.view(np.int64), return_inverse=True
            )
            is_frequent, indices = find(frequent_hashes, unique_hashes)
            gains = np.zeros(len(unique_hashes))
            gains[is_frequent] = np.log10(2 * counts[indices] + 1)
            n_tokens = np.diff(offsets)
            n_known = segment_sums(is_frequent[inverse], offsets)
            rare_tokens = to_list_array(
                tokens.view(np.int64)[~is_frequent[inverse]],
                lengths_to_offsets(n_tokens - n_known),
            )
            columns = [
                *batch.select(KEY)[block.rows].columns,
                n_tokens,
                n_known,
                segment_sums(gains[inverse], offsets),
            ]
            yield pa.record_batch(
                [*columns, rare_tokens], [*KEY, "tokens", "known", "gain", "rare"]
            )

    schema = "id long, tag int, tokens long, known long, gain double, rare array<long>"
    partial_scores = corpus.stored(
        map_batches(corpus.select_keyed_texts(docs), score_frequent_tokens, schema),
        "unigram-scores",
    )
    broadcast_counts.destroy()
    rare_counts = partial_scores.select(*KEY, F.explode("rare").alias("hash")).join(
        vocabulary.counts, "hash"
    )
    contributions = partial_scores.drop("rare").withColumn("rows", F.lit(1))
    contributions = contributions.unionByName(
        rare_counts.selectExpr(*KEY, "1 AS known", "log10(2 * count + 1) AS gain"), True
    )
    token_count, known_count, gain = (
        F.sum(name) / F.sum("rows") for name in ("tokens", "known", "gain")
    )
    score = gain - token_count * float(
        np.log10(2 * vocabulary.tokens + vocabulary.size + 1)
    )
    fields = [
        token_count.cast("long").alias("n_tokens"),
        known_count.cast("long").alias("n_known"),
        score.alias("unigram_score"),
    ]
    scored, scores_col = corpus.join_annotations(
        docs,
        contributions.groupBy(*KEY).agg(F.struct(*fields).alias("unigrams")),
        "unigrams",
    )
    return corpus.with_struct_fields(scored, F.col(scores_col)).drop(scores_col)


def _top_k_count_threshold(vocabulary: Vocabulary, k: int) -> int:
    """Return a count that at most ``k`` tokens exceed, using a histogram with power-of-two buckets."""
    histogram = vocabulary.counts.groupBy(F.length(F.bin("count")).alias("digits")).agg(
        F.count("*")
    )
    for bit_length, num_tokens in sorted(histogram.collect(), reverse=True):
        k -= num_tokens
        if k < 0:
            return 2**bit_length - 1
    return 0
