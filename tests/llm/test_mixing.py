"""Tests for mixing sources according to target weights."""

import math
from collections import Counter

import pytest

from lakepipe.llm.mixing import mix, plan_mix
from tests.helpers import assert_rows, rows
from tests.llm import plain
from tests.llm.corpora import generate_text, table

SCHEMA = "doc_id long, text string, source string"
ROW_COUNTS = {"Z": 3000, "a": 900, "b": 1500, "é": 60, None: 300}
DOCS = [
    (n, generate_text(n, 1 + n % 9), source)
    for source, count in ROW_COUNTS.items()
    for n in range(count)
]
DOCS += [
    (1, None, "blank"),
    (2, " ", "blank"),
    (None, "no id", "a"),
    (7, "twice", "a"),
    (7, "twice", "a"),
]
ROUND_ROBIN_WEIGHTS = {"Z": 3, "a": 1, "b": 2, "blank": 3, "é": 1, None: 2}


@pytest.mark.parametrize(
    "weights, by_source, total",
    [
        ((3, 1, 2), ROUND_ROBIN_WEIGHTS, 1.5),
        ((3, 1, 2), ROUND_ROBIN_WEIGHTS, 5.0),
        (
            {"Z": 1, "a": 4, None: 2},
            dict.fromkeys(ROUND_ROBIN_WEIGHTS, 0) | {"Z": 1, "a": 4, None: 2},
            0.7,
        ),
    ],
)
def test_sampled_source_sizes_approximate_capped_targets(
    spark, weights, by_source, total
):
    plan_rows = plan_mix(
        table(spark, DOCS, SCHEMA), weights, total, max_rate=2
    ).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        source_sizes[row.source] += len(plain.words(row.text))
        sampled_sizes[row.source] += row.size * row.copies
    targets = plain.mix_targets(source_sizes, by_source, total, 2)
    assert len(plan_rows) == len(DOCS) and sampled_sizes == pytest.approx(
        targets, rel=0.06
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampling_rate = row.target / (row.source_size or 1)
        assert math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 2


def test_mix_emits_planned_copies_regardless_of_partitioning(spark, as_on_a_cluster):
    plan_df = plan_mix(table(spark, DOCS, SCHEMA), (1, 2), 1.2).select(
        "doc_id", "text", "source", "copies"
    )
    expected = [
        (*doc, copy_index)
        for *doc, n_copies in rows(plan_df)
        for copy_index in range(n_copies)
    ]
    assert_rows(
        mix(table(spark, DOCS[::-1], SCHEMA, partitions=2), (1, 2), 1.2), expected
    )
