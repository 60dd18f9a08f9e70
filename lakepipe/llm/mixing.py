"""Mix sources to target weights by upsampling small sources and downsampling large ones."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError
from lakepipe.frames import unique_column_name
from lakepipe.llm import corpus
from lakepipe.llm.texts import iter_blocks
from lakepipe.operators.running import running_total

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A budget of ``total`` times the corpus size is allocated to sources by weight. Each target is capped at
    ``max_rate`` times the source size, and the excess is redistributed by weight to any sources below their cap.
    ``weights`` is either a mapping of source to weight (missing sources get 0) or a sequence assigned cyclically to
    the sources in code point order. Null is treated as a regular source and sorts last.

    Given a sampling rate of target / source size, a document gets floor(rate) copies, plus one with probability equal
    to the fractional part. Sampling hashes ``seed``, id and text, so it is deterministic across reruns and duplicate
    rows. Null and empty texts have size 0, and a source with only such texts has target 0 and no copies.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(total, max_rate, *weight_values) < 0:
        raise SettingsError(
            "a mix needs weights, and neither these nor total or max_rate may be negative"
        )
    corpus.configure_session(docs)
    # Wrap the source in a struct to make the join null-safe.
    join_key = unique_column_name("_source", docs.columns)
    word_count = F.arrow_udf(_count_words, "long")(corpus.text_bytes())
    sized_docs = docs.withColumns(
        {
            "size": word_count,
            join_key: F.struct(F.col("source").cast("string").alias("name")),
        }
    )
    sources = sized_docs.groupBy(F.col(join_key).alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    targets = _compute_targets(
        _with_weights(corpus.stored(sources, "sources"), weights), total, max_rate
    )
    targets = corpus.checkpoint_lookup(
        targets.select(F.col("source").alias(join_key), "source_size", "target"),
        "targets",
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2.0**53
    )
    joined = (
        sized_docs.drop("source_size", "target")
        .withColumn("copies", uniform_sample)
        .join(targets, join_key)
    )
    copies = F.floor(rate) + (F.col("copies") < rate - F.floor(rate)).cast("long")
    return joined.withColumn("copies", copies).drop(join_key)


def mix(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Resample rows according to :func:`plan_mix` and add a 0-based ``copy`` index."""
    wrapped = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    plan = plan_mix(wrapped, weights, total, max_rate, seed)
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    exploded = plan.select("row", F.explode(copy_indices).alias("copy"))
    return exploded.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate([block.words().counts for block in iter_blocks(texts)])
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = F.create_map(
            *map(F.lit, itertools.chain.from_iterable(named_weights.items()))
        ).cast("map<string, double>")
        weight = F.when(name.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map, name)
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    # Source cardinality can be high (e.g. one per crawled host), so avoid ranking in a single task.
    with_sort_keys = sources.withColumns({"unnamed": name.isNull(), "name": name})
    ranked = running_total(with_sort_keys, [], ["unnamed", "name"], F.lit(1), "rank")
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("rank") - 1) % len(weights)).cast("int")
    ]
    return corpus.stored(
        ranked.select("source", "source_size", weight.alias("weight")), "weights"
    )


def _compute_targets(sources: DataFrame, total: float, max_rate: float) -> DataFrame:
    """Compute each source's ``target`` by water-filling.

    Raise the words per unit of weight until no more sources reach their cap. Each iteration runs one aggregation.
    """
    cap = F.col("source_size") * float(max_rate)
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * total - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        num_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped), remaining_budget, F.sum(F.when(~is_capped, weight))
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped
