"""Test exact, line-level, near-duplicate and substring deduplication against brute-force implementations."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakepipe.llm.arrays import lengths_to_offsets
from lakepipe.llm.components import connected_components
from lakepipe.llm.count_tree import CountTree, count_vectors
from lakepipe.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from lakepipe.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from lakepipe.llm.line_dedup import remove_repeated_lines
from lakepipe.llm.quotient_filter import FINGERPRINT_BITS, QuotientFilter
from lakepipe.llm.suffix_dedup import (
    SuffixIndex,
    remove_duplicate_substrings,
    sample_suffix_starts,
)
from lakepipe.llm.texts import Block
from tests.helpers import assert_rows, get_physical_plan, rows
from tests.llm import plain
from tests.llm.corpora import (
    replace_random_words,
    edge_case_documents,
    generate_text,
    table,
)

DUPLICATE_DOCS = [
    (1, "Same Text"),
    (5, "same text"),
    (3, "SAME TEXT"),
    (4, "same  text"),
    (6, "É"),
    (7, "é"),
    *edge_case_documents(),
]
MAX_FINGERPRINT = 2**FINGERPRINT_BITS - 1
FINGERPRINTS = (
    st.integers(0, MAX_FINGERPRINT)
    | st.integers(0, 40)
    | st.integers(MAX_FINGERPRINT - 40, MAX_FINGERPRINT)
)


@given(
    st.lists(
        st.dictionaries(FINGERPRINTS, st.sampled_from([1, 1, 2, 2**32, 2**40 + 1])),
        min_size=1,
    )
)
def test_quotient_filter_merge_is_lossless(multisets):
    filters = [
        QuotientFilter.of(*np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T)
        for counts in multisets
    ]
    merged = QuotientFilter.merged(
        QuotientFilter.from_bytes(qf.to_bytes()) for qf in filters
    )
    expected = [
        (key, sum(counts.get(key, 0) for counts in multisets))
        for key in sorted(set().union(*multisets))
    ]
    assert list(zip(*merged.entries())) == expected


def test_exact_dedup_keeps_one_row_per_text(spark, as_on_a_cluster):
    assert_rows(
        find_exact_duplicates(table(spark, DUPLICATE_DOCS)),
        plain.copies(DUPLICATE_DOCS),
    )
    expected_ids = [
        (doc_id,)
        for doc_id, _, _, is_kept, _ in plain.copies(DUPLICATE_DOCS)
        if is_kept
    ]
    assert_rows(
        drop_exact_duplicates(table(spark, DUPLICATE_DOCS)).select("doc_id"),
        expected_ids,
    )


def test_exact_dedup_handles_fingerprint_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        "lakepipe.llm.exact_dedup._fingerprint",
        lambda digest, shards: F.crc32(digest) % 3,
    )
    assert_rows(
        find_exact_duplicates(table(spark, DUPLICATE_DOCS)),
        plain.copies(DUPLICATE_DOCS),
    )


def test_line_dedup_removes_repeated_runs_and_keeps_isolated_short_lines(spark):
    paragraph = generate_text("paragraph", 60)
    docs = [
        (1, f"Home\na\nb\nc\n{paragraph}"),
        (2, "Home\nx\n a\r\n\nb\nc\n\ny"),
        (3, f"a\nb\n{paragraph}\nend"),
    ]
    deduped_df = remove_repeated_lines(table(spark, docs))
    assert_rows(
        deduped_df, [(*docs[0], 0), (2, "Home\nx\n\ny", 4), (3, "a\nb\nend", 1)]
    )


@pytest.mark.parametrize("min_lines, min_bytes", [(3, 200), (1, 200), (5, 12)])
def test_winnowing_finds_every_repeated_run(
    spark, as_on_a_cluster, min_lines, min_bytes
):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        "a\r",
        "b",
        "c",
        "dd",
        "eeeee",
        generate_text(1, 18),
        generate_text(2, 20),
        generate_text(3, 45),
    ]
    docs = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(25)))) for n in range(60)
    ] + edge_case_documents()
    deduped_df = remove_repeated_lines(table(spark, docs), min_lines, min_bytes)
    assert_rows(deduped_df, plain.without_repeated_lines(docs, min_lines, min_bytes))
    assert "Python" not in get_physical_plan(deduped_df)
    # Every line in the pool is frequent, which could mask a missed run. Rerun with frequent-line removal disabled.
    runs_only_args = min_lines, min_bytes, len(docs) + 1
    assert_rows(
        remove_repeated_lines(table(spark, docs), *runs_only_args),
        plain.without_repeated_lines(docs, *runs_only_args),
    )


def test_line_dedup_keeps_only_first_occurrence_of_frequent_short_line(
    spark, as_on_a_cluster
):
    first_text = "All rights reserved.\nfirst"
    unaffected_docs = [(9, "Yes\nNo\nYes")] * 4
    docs = [
        (0, f"{first_text}\nAll rights reserved."),
        *((n, f"text {n}\n All rights reserved.\r") for n in (1, 2, 3)),
    ]
    expected = [
        (0, first_text, 1),
        *((n, f"text {n}", 1) for n in (1, 2, 3)),
        *((*doc, 0) for doc in unaffected_docs),
    ]
    assert_rows(remove_repeated_lines(table(spark, docs + unaffected_docs)), expected)


def generate_near_duplicates():
    """Generate a large cluster, a long chain, pairs near the threshold, and texts differing only in unique tokens."""
    texts = [
        replace_random_words(generate_text("group", 120), seed, 1 + seed % 4)
        for seed in range(70)
    ]
    chain_words = generate_text("chain", 400).split(" ")
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [generate_text("edge", 4 + size) for size in (29, 30, 40)] + [
        generate_text("short of it", 4 + size) for size in (29, 40)
    ]
    texts += [
        f"{generate_text('footer', 20)} {generate_text(seed, seed % 5)}"
        for seed in range(40)
    ]
    texts += [
        f"{generate_text('too little', 20)} {generate_text(-seed - 50, 4)}"
        for seed in range(3)
    ]
    texts += [f"{generate_text('template', 60)} id{n % 15}" for n in range(20)]
    texts += ["a b", "A  b", "a b c", "a b c d e", "a b c d e", "w " * 50, "w " * 9]
    doc_ids = random.Random(0).sample(range(1000), len(texts))
    return [
        *zip(doc_ids, texts),
        *edge_case_documents(),
        (None, generate_text("edge", 44)),
    ]


@pytest.mark.parametrize(
    "percent, words, tile", [(75, 5, 512), (75, 5, 9), (40, 2, 30)]
)
def test_jaccard_join_finds_each_similar_pair_once(
    spark, as_on_a_cluster, percent, words, tile
):
    docs = generate_near_duplicates()
    result_df = find_near_duplicates(table(spark, docs), percent / 100, words, tile)
    assert_rows(
        result_df.select("doc_id", "n_shingles", "component_id", "n_links"),
        plain.similar(docs, percent, words),
    )


def test_near_dedup_keeps_one_row_per_component(spark):
    docs = generate_near_duplicates()
    expected = [
        doc
        for doc, (doc_id, _, component_id, _) in zip(docs, plain.similar(docs))
        if doc_id == component_id
    ]
    assert_rows(drop_near_duplicates(table(spark, docs), tile=9), set(expected))


def test_count_tree_prunes_most_pairs_without_false_negatives():
    rng = random.Random(1)
    token_sets = [set(rng.sample(range(10**6), 20)) for _ in range(300)]
    token_sets += [
        set(list(original)[2:]) | {rng.randrange(10**6)}
        for original in token_sets[:100]
    ]
    vectors = count_vectors(
        np.array([token for tokens in token_sets for token in tokens]),
        lengths_to_offsets(list(map(len, token_sets))),
    )
    candidate_pairs = {
        pair
        for batch in CountTree(vectors).search(vectors, Fraction(3, 4))
        for pair in zip(*batch)
    }
    similar_pairs = {
        (a, b)
        for a, x in enumerate(token_sets)
        for b, y in enumerate(token_sets)
        if 4 * len(x & y) >= 3 * len(x | y)
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        similar_pairs
    )


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (5000, node) for node in range(1000, 1100)
    ]
    labels = dict(
        rows(
            connected_components(table(spark, edges, "node long, other long")).select(
                "node", "component"
            )
        )
    )
    assert len(labels) == 302 and len(set(labels.values())) == 2
    assert all(labels[src] == labels[dst] for src, dst in edges)


def generate_repeated_span_docs(length):
    """Generate repeats near the minimum length, within-document repeats, periodic text, and a widely shared text."""

    def filler(seed):
        return random.Random(seed).randbytes(length).hex()

    texts = []
    for size in (length - 1, length, length + 1, 2 * length):
        passage = filler(size)[:size]
        texts += [
            f"{filler(f'before {size}')}<{passage}>",
            f"[{passage}]{filler(f'after {size}')}",
        ]
    texts += [
        filler(1) + "|" + filler(1),
        "ab" * length,
        "c" * length,
        "d" * (length + 1),
        "é" * length + "è",
    ]
    texts += [filler(2)[: length - 5], filler(2)[length - 5 : length + 20], filler(2)]
    rng = random.Random(length)
    for _ in range(30):
        periodic_runs = (rng.choice(["e", "fg ", "hij k "]) * length for _ in range(3))
        texts.append(
            "".join(
                run[rng.randrange(3) : rng.randrange(len(run))] for run in periodic_runs
            )
        )
    texts += [
        replace_random_words(generate_text("shared", 250), seed, 3)
        for seed in range(25)
    ]
    return [*enumerate(texts), *edge_case_documents()]


@pytest.mark.parametrize(
    "length, batches, crowd", [(400, 4, 2048), (400, 1, 4), (50, 3, 10)]
)
def test_substring_dedup_matches_brute_force(
    spark, as_on_a_cluster, length, batches, crowd
):
    docs = generate_repeated_span_docs(length)
    deduped_df = remove_duplicate_substrings(table(spark, docs), length, batches, crowd)
    spans = F.transform(
        "removed_spans", lambda span: F.array(span["start"], span["end"])
    )
    assert_rows(
        deduped_df.select("doc_id", spans, "kept_bytes"),
        plain.remove_repeated_spans(docs, length),
    )


def test_periodic_text_does_not_inflate_suffix_index():
    periodic_text = b"the " * 10_000
    prose = generate_text("text", 8_000).encode()[:40_000]
    assert len(sample_suffix_starts(Block([periodic_text]), 400)) <= 1.2 * len(
        sample_suffix_starts(Block([prose]), 400)
    )


def test_suffix_index_merges_equal_levels_and_matches_across_batches(spark):
    index, history = SuffixIndex(shards=4), []
    for doc_id, seed in enumerate("abcda"):
        matches_df = index.add(table(spark, [(doc_id, generate_text(seed, 200))]))
        history.append(
            (
                sorted(index.levels),
                {match_id for (match_id,) in rows(matches_df.select("id"))},
            )
        )
    assert history == [
        ([0], set()),
        ([1], set()),
        ([0, 1], set()),
        ([2], set()),
        ([0, 2], {0, 4}),
    ]
