"""Tests for PII redaction and benchmark decontamination. All addresses, numbers and names are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakepipe.llm.decontaminate import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from lakepipe.llm.identifiers import find_identifiers
from lakepipe.llm.sanitise import sanitise
from tests.helpers import assert_rows, get_physical_plan, rows
from tests.llm import plain
from tests.llm.corpora import edge_case_documents, generate_text, table

ITEM_SCHEMA = "item_id long, text string"
IDENTIFIER_FRAGMENTS = [
    *"a_@.- +(07",
    "255",
    "256",
    "1.2.",
    "x@y.z",
    "4111 1111 ",
    "1111",
    "+1 555 01",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(IDENTIFIER_FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert find_identifiers(text.encode()) == plain.identifiers(text)


@pytest.mark.parametrize("piece", ["a", "1", "1.", "a@", "@a.", "+1 ", "1 "])
def test_adversarial_input_is_scanned_in_linear_time(piece):
    start = time.process_time()
    find_identifiers(f"@ {piece * 200_000}.1.1.1".encode())
    assert time.process_time() - start < 5


def test_identifiers_are_masked_at_code_point_offsets(spark):
    text = "é🙂 jo@example.org, 192.0.2.1 and 192.0.2.256; "
    text += "4111-1111-1111-1111 or 4111-1111-1111-1112; +1 (202) 555-0100."
    docs = [(1, text), *edge_case_documents()]
    masked = (
        "é🙂 [email], [ip] and 192.0.2.256; [card] or 4111-1111-1111-1112; [phone]."
    )
    for doc_id, original, spans, sanitised in rows(sanitise(table(spark, docs))):
        assert [tuple(span.values()) for span in spans] == plain.identifiers(original)
        assert sanitised == (masked if doc_id == 1 else original or "")


def test_quasi_identifiers_are_generalised_or_removed(spark, as_on_a_cluster):
    docs = [(n, f"note{n} from Marchetti of Zyxmoor: m@example.org") for n in range(4)]
    docs += [(n, "note from the market of town") for n in range(4, 40)] + [
        (40, "Once Quillon wrote q@example.org")
    ]
    results = {
        doc_id: (spans, sanitised)
        for doc_id, _, spans, sanitised in rows(sanitise(table(spark, docs)))
    }
    assert results[0][1] == "note0 from Mar* of : [email]"
    spans = [tuple(span.values()) for span in results[0][0]]
    assert spans == [("email", 33, 46), ("generalised", 11, 20), ("removed", 24, 31)]
    assert results[4] == ([], "note from the market of town")
    assert results[40][1] == "Once Quillon wrote [email]"


def test_quasi_identifiers_are_masked_regardless_of_distance_from_entity(
    spark, as_on_a_cluster
):
    filler = "and so on " * 10
    expected_by_text = {
        f"Dear Marchetti, {filler}Marchetti m@example.org": f"Dear Mar*, {filler}Mar* [email]",
        f"Dear Zyxmoor, {filler}z@example.org": f"Dear , {filler}[email]",
        f"192.0.2.7 192.0.2.8 {filler}MARÉE marÉe": f"[ip] [ip] {filler}MAR* mar*",
    }
    texts = [*expected_by_text] * 3 + [f"Dear market, {filler}"] * 30
    result_df = sanitise(table(spark, list(enumerate(texts)))).select(
        "text", "sanitised_text"
    )
    assert_rows(result_df, [(text, expected_by_text.get(text, text)) for text in texts])


def test_quasi_identifiers_are_detected_despite_duplicate_rows_and_names_in_email_addresses(
    spark,
):
    docs = [(n // 2, "from Zyxmoor zyxmoor@example.org") for n in range(6)]
    docs += [
        (n, "from zyxmoor@example.org" if n < 9 else "from town") for n in range(6, 40)
    ]
    result_df = sanitise(table(spark, docs)).select("sanitised_text").distinct()
    assert_rows(result_df, [("from  [email]",), ("from [email]",), ("from town",)])


def test_quasi_identifiers_are_masked_for_entities_in_one_or_two_documents(spark):
    texts = [
        "Quillon wrote q@example.org",
        *["Zyxmoor wrote z@example.org"] * 2,
        *["wrote quickly"] * 4000,
    ]
    result_df = (
        sanitise(table(spark, list(enumerate(texts))))
        .select("sanitised_text")
        .distinct()
    )
    assert_rows(
        result_df, [("Qui* wrote [email]",), (" wrote [email]",), ("wrote quickly",)]
    )


@pytest.mark.parametrize("part_bytes", [10**6, 250])
def test_finds_every_occurrence_of_benchmark_ngrams(spark, part_bytes):
    question = generate_text("question", 30).split(" ")
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[15:])),
        (2, "Two plus TWO?"),
        (3, "?!"),
        (4, None),
    ]
    items += [(None, "école"), (2, "one"), (2, "one")]
    docs = [
        (1, f"{generate_text(1, 20)} {', '.join(question[3:27])}!"),
        (2, " ".join(question[:9])),
        (3, " ".join(question[9:18])),
        (4, " ".join(question[:10])),
        (5, "two-plus_two plus two, or two plus twofold"),
        *edge_case_documents(),
    ]
    result_df = find_contamination(
        table(spark, docs), table(spark, items, ITEM_SCHEMA), part_bytes=part_bytes
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        plain.contamination(docs, items, 10),
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_decontamination_removes_spans_or_drops_documents(spark):
    docs_df = table(
        spark, [(1, "É: Two plus two, she said."), (2, "two plus one"), (3, None)]
    )
    items_df = table(spark, [(1, "two plus two")], ITEM_SCHEMA)
    assert_rows(
        remove_contaminated_spans(docs_df, items_df),
        [(1, "É: , she said."), (2, "two plus one"), (3, None)],
    )
    assert_rows(drop_contaminated(docs_df, items_df), [(2, "two plus one"), (3, None)])
    assert drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count() == 3
