"""Tests for the n-gram language model and the quality classifier."""

import random
from pathlib import Path

import numpy as np
import pytest

from lakepipe.llm import bloom, language_model
from lakepipe.llm.additive_model import fit_additive_model
from lakepipe.llm.language_model import train_language_model, with_model_score
from lakepipe.llm.quality import drop_low_quality, fit_quality_model, with_quality_score
from lakepipe.llm.vocabulary import count_tokens, with_unigram_score
from tests.helpers import assert_rows, rows
from tests.llm import plain
from tests.llm.corpora import edge_case_documents, generate_text, table

LABEL_SCHEMA = "doc_id long, quality int"


def generate_sentences(seed, count):
    rng = random.Random(seed)
    slots = [
        ["The", "a"],
        ["red", "old", "shy"],
        ["fox", "owl"],
        ["sees", "eats"],
        ["it.", generate_text(seed, 1)],
    ]
    return " ".join(rng.choice(slot) for _ in range(count) for slot in slots)


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, dtype=np.uint64)
    levels = bloom.quantize_counts(
        np.concatenate([rng.zipf(1.8, 20_000), np.zeros(20_000)])
    )
    segment = bloom.build_segment(keys, levels, bits_per_entry=16)
    bloom_filter = bloom.LogFrequencyFilter(segment, np.array([0, len(segment)]))
    estimated_levels = bloom_filter.levels(keys, bloom_filter.segments_of(keys))
    assert (estimated_levels >= levels).all() and (
        estimated_levels > levels
    ).mean() < 0.01


@pytest.mark.parametrize("count, below", [(0, 9), (1, 9), (1000, 300), (1000, 2**64)])
def test_sort_and_group_orders_keys_differing_only_in_low_bits(count, below):
    keys = np.random.default_rng(0).integers(0, below, count, dtype=np.uint64)
    sort_indices, group_offsets = language_model._sort_and_group(keys)
    assert sorted(sort_indices) == list(range(count)) and keys[
        sort_indices
    ].tolist() == sorted(keys.tolist())
    assert keys[sort_indices[group_offsets[:-1]]].tolist() == sorted(set(keys.tolist()))


@pytest.mark.parametrize("common", [10**6, 5])
def test_unigram_scores_match_reference(spark, common):
    docs = [(n, generate_sentences(n, 5)) for n in range(20)] + edge_case_documents()
    scored_df = with_unigram_score(
        table(spark, docs), count_tokens(table(spark, docs[::2])), common
    )
    actual = sorted(
        rows(scored_df.select("doc_id", "n_tokens", "n_known", "unigram_score")),
        key=repr,
    )
    assert actual == [
        pytest.approx(row)
        for row in sorted(plain.unigram_scores(docs, docs[::2]), key=repr)
    ]


@pytest.mark.parametrize("order, broadcast_bytes", [(3, 10**8), (3, 0), (1, 10**8)])
def test_ngram_scores_match_reference_with_quantized_counts(
    spark, order, broadcast_bytes
):
    docs = [(n, generate_sentences(n, 8)) for n in range(30)] + edge_case_documents()
    train_docs = docs[10:33] + docs[34:]
    # Use enough bits per entry to avoid false positives on this data.
    model = train_language_model(table(spark, train_docs), order, bits_per_entry=20_000)
    texts, scores = zip(
        *rows(
            with_model_score(table(spark, docs), model, broadcast_bytes).select(
                "text", "score"
            )
        )
    )
    expected = plain.ngram_model_scores(
        texts,
        [text for _, text in train_docs],
        order,
        lambda n: bloom.LEVEL_COUNTS[n.bit_length()],
    )
    assert scores == pytest.approx(list(expected))


@pytest.mark.parametrize("trained_on, scored", [(30, 60), (0, 3), (3, 0)])
def test_sharded_and_broadcast_scores_match_with_false_positives(
    spark, as_on_a_cluster, trained_on, scored
):
    docs = [
        (n, generate_sentences(n % 50, 8) + generate_text(n, 30)) for n in range(60)
    ]
    # Use few bits per entry to force many false positives.
    model = train_language_model(
        table(spark, docs[:trained_on]), order=2, bits_per_entry=4
    )
    broadcast_df, sharded_df = (
        with_model_score(table(spark, docs[:scored]), model, broadcast_bytes)
        for broadcast_bytes in (10**8, -1)
    )
    assert_rows(sharded_df, rows(broadcast_df))


def test_sharded_scoring_scan_count_is_independent_of_ngram_order(spark):
    docs_df = table(spark, [(n, generate_sentences(n, 8)) for n in range(40)])

    def count_scanned_rows(order):
        rows_scanned = spark.sparkContext.accumulator(0)

        def track_rows(batches):
            for batch in batches:
                rows_scanned.add(len(batch))
                yield batch

        with_model_score(
            docs_df.mapInArrow(track_rows, docs_df.schema),
            train_language_model(docs_df, order),
            -1,
        ).collect()
        return rows_scanned.value

    assert count_scanned_rows(2) == count_scanned_rows(1) > 0


def test_partial_broadcast_reduces_lookups_and_preserves_scores(
    spark, as_on_a_cluster, monkeypatch
):
    docs_df = table(
        spark,
        [(n, generate_sentences(n % 50, 8) + generate_text(n, 30)) for n in range(60)]
        + edge_case_documents(),
    )
    model = train_language_model(docs_df.filter("doc_id < 30"), bits_per_entry=4)
    expected = rows(with_model_score(docs_df, model)) * 2
    lookup_count = spark.sparkContext.accumulator(0)
    original_to_planes = language_model._to_planes

    def to_planes_spy(keys):
        lookup_count.add(len(keys))
        return original_to_planes(keys)

    def count_lookups(broadcast_bytes):
        lookup_count.value = 0
        assert_rows(
            with_model_score(docs_df.union(docs_df), model, broadcast_bytes), expected
        )
        return lookup_count.value

    monkeypatch.setattr(language_model, "_to_planes", to_planes_spy)
    assert 0 < count_lookups(model.filter_bytes // 2) < 0.75 * count_lookups(0)


def test_multi_pass_counting_reduces_peak_shuffle_size_and_preserves_scores(
    spark, monkeypatch
):
    docs_df = table(
        spark,
        [(n, generate_sentences(n, 8) + generate_text(n, 100)) for n in range(60)]
        + edge_case_documents(),
    ).coalesce(2)
    shuffle_sizes = []
    original_map_batches = language_model.map_batches

    def map_batches_spy(df, func, schema):
        shuffle_bytes = spark.sparkContext.accumulator(0)
        shuffle_sizes.append(shuffle_bytes)

        def track_output_bytes(batch):
            for output_batch in func(batch):
                shuffle_bytes.add(output_batch.nbytes)
                yield output_batch

        return original_map_batches(df, track_output_bytes, schema)

    def train_and_measure_shuffle():
        shuffle_sizes.clear()
        return train_language_model(docs_df, bits_per_entry=4), max(
            size.value for size in shuffle_sizes
        )

    monkeypatch.setattr(language_model, "map_batches", map_batches_spy)
    single_pass_model, single_pass_peak = train_and_measure_shuffle()
    monkeypatch.setattr(language_model, "_turns", lambda *_: 2)
    multi_pass_model, multi_pass_peak = train_and_measure_shuffle()
    assert (
        multi_pass_peak < 0.6 * single_pass_peak
        and multi_pass_model.filter_bytes == single_pass_model.filter_bytes
    )
    assert_rows(
        with_model_score(docs_df, multi_pass_model, 0),
        rows(with_model_score(docs_df, single_pass_model)),
    )


def test_checkpoint_size_after_training_is_close_to_filter_size(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(1000)}" for _ in range(5000)) for _ in range(60)
    ]
    existing_dirs = set(checkpoint_dir.glob("*/*"))
    model = train_language_model(table(spark, list(enumerate(texts + texts[:20]))))
    new_files = [
        file
        for directory in set(checkpoint_dir.glob("*/*")) - existing_dirs
        for file in directory.rglob("*.parquet")
    ]
    assert (
        model.filter_bytes / 2
        < sum(file.stat().st_size for file in new_files)
        < 1.2 * model.filter_bytes
    )


@pytest.mark.parametrize(
    "order, seen, unseen", [(1, "a", "z"), (2, "a b c", "a b e"), (3, "a b c", "a b f")]
)
def test_singleton_ngram_scores_higher_than_unseen_ngram(spark, order, seen, unseen):
    model = train_language_model(
        table(spark, list(enumerate(["a b c", "d b f", "e"]))), order
    )
    for broadcast_bytes in (10**8, -1):
        scores = dict(
            rows(
                with_model_score(
                    table(spark, [(1, seen), (2, unseen)]), model, broadcast_bytes
                ).drop("doc_id")
            )
        )
        assert scores[seen] > scores[unseen] + 0.1


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    model = train_language_model(
        table(spark, [(n, generate_sentences(n, 20)) for n in range(50)])
    )
    words = generate_sentences("unseen", 20).split()
    docs = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scored_df = with_unigram_score(
        with_model_score(table(spark, docs), model), model.vocabulary
    )
    (original_score, unigram_score), (shuffled_score, _) = rows(
        scored_df.orderBy("doc_id").select("score", "unigram_score")
    )
    assert 0 > original_score > unigram_score > shuffled_score


def test_pairwise_interaction_terms_learn_xor():
    features = np.random.default_rng(0).random((6000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def compute_accuracy(pairs):
        model = fit_additive_model(features[:5000], labels[:5000], pairs=pairs)
        return ((model.probabilities(features[5000:]) > 0.5) == labels[5000:]).mean()

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.95


def test_classifier_drops_low_quality_unlabelled_documents(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:12] * 40,
    ]
    docs = [
        (
            n,
            (
                generate_text(n, 40 + n % 50)
                if n % 4
                else corruptions[n % 3](generate_text(n, 60))
            ),
        )
        for n in range(400)
    ] + edge_case_documents()
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (7777, 0),
    ]
    model = fit_quality_model(
        table(spark, docs), table(spark, labels, LABEL_SCHEMA), max_rows=250
    )
    assert_rows(
        drop_low_quality(table(spark, docs[300:400]), model),
        [doc for doc in docs[300:400] if doc[0] % 4],
    )
    scores = dict(
        rows(with_quality_score(table(spark, docs), model).select("text", "score"))
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )


def test_quality_score_defaults_to_half_without_labels(spark):
    docs_df = table(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs_df, table(spark, [], LABEL_SCHEMA))
    assert_rows(with_quality_score(docs_df, model).select("score"), [(0.5,), (0.5,)])
