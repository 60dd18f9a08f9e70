"""Test the built-in jobs and pipeline on sample tables, and all operators on empty input and extra columns."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakepipe.llm import corpus, queries
from lakepipe.llm.decontaminate import find_contamination
from lakepipe.llm.exact_dedup import drop_exact_duplicates
from lakepipe.llm.jaccard_join import find_near_duplicates
from lakepipe.llm.language_model import train_language_model, with_model_score
from lakepipe.llm.sanitise import sanitise
from lakepipe.llm.suffix_dedup import remove_duplicate_substrings
from lakepipe.llm.vocabulary import count_tokens, with_unigram_score
from tests.helpers import assert_rows, rows
from tests.llm import plain
from tests.llm.corpora import edge_case_documents, table

# Input column names that could collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = "id tag _key _result _spans _hits _source _kept _lines row count hash node lines shard Text a.b".split()
OPERATORS = {
    "sanitise": lambda spark, df, data_dir: sanitise(df),
    "contamination": lambda spark, df, data_dir: find_contamination(
        df, df.withColumn("item_id", df.doc_id)
    ),
    "copies": lambda spark, df, data_dir: drop_exact_duplicates(df),
    "model_score": lambda spark, df, data_dir: with_model_score(
        df, train_language_model(df, order=2)
    ),
    "unigram_score": lambda spark, df, data_dir: with_unigram_score(
        df, count_tokens(df)
    ),
    "similar": lambda spark, df, data_dir: find_near_duplicates(df),
    "repeats": lambda spark, df, data_dir: remove_duplicate_substrings(df, batches=1),
    **dict(corpus_pipeline.STAGES),
}


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def read(data_dir, table_name="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_extra_columns_and_handles_empty_input(spark, folder, name):
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
        "score": F.lit("old"),
    }
    docs_df = table(spark, edge_case_documents()).withColumns(
        extra_columns | {column: F.lit(column) for column in COLLIDING_COLUMN_NAMES}
    )
    result = OPERATORS[name](spark, docs_df, folder).toArrow()
    assert len(set(result.column_names)) == len(result.column_names)
    assert all(
        set(result[column].to_pylist()) == {column} for column in COLLIDING_COLUMN_NAMES
    )
    empty_df = OPERATORS[name](spark, docs_df.limit(0), folder)
    assert empty_df.columns == result.column_names and empty_df.collect() == []


def test_pii_report(spark, folder):
    rows_by_id = {
        row.doc_id: row for row in queries.pii_report(spark, folder).collect()
    }
    for doc_id, text in read(folder):
        spans = plain.identifiers(text)
        formatted_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in plain.IDENTIFIER_PATTERNS
        ]
        assert rows_by_id[doc_id][1:6] == (*counts, plain.sha256(formatted_spans))
        assert rows_by_id[doc_id].spans.startswith(formatted_spans) and bool(
            rows_by_id[doc_id].spans
        ) == bool(spans)


def test_source_mix_report(spark, folder):
    report_df = queries.source_mix_report(spark, folder)
    assert_rows(
        report_df.select("doc_id", "size"),
        [(doc_id, len(plain.words(text))) for doc_id, text in read(folder)],
    )
    input_size, target_size, sampled_size = report_df.agg(
        F.sum("size"), F.expr("sum(target * size / source_size)"), F.sum("taken")
    ).first()
    assert target_size == pytest.approx(
        1.5 * input_size
    ) and sampled_size == pytest.approx(target_size, rel=0.1)


def test_contamination_report(spark, folder):
    hits = list(
        plain.contamination(
            read(folder), read(folder, "benchmark", ["item_id", "text"]), 10
        )
    )
    expected = [
        (*counts, len(item_ids), plain.sha256(",".join(item_ids)), bool(item_ids))
        for *counts, item_ids in hits
    ]
    assert_rows(queries.contamination_report(spark, folder), expected)


def test_duplicate_reports(spark, folder):
    docs = read(folder)
    assert_rows(queries.exact_duplicates_report(spark, folder), plain.copies(docs))
    assert_rows(
        queries.deduplicated_lines(spark, folder),
        plain.without_repeated_lines(docs, 3, 200),
    )
    assert_rows(queries.near_duplicates_report(spark, folder), plain.similar(docs))
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(kept_bytes),
            len(spans),
            plain.sha256(kept_bytes),
        )
        for doc_id, spans, kept_bytes in plain.remove_repeated_spans(docs, 400)
    ]
    assert_rows(queries.repeated_strings_report(spark, folder), expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    rows_by_id = {
        row.doc_id: row
        for row in queries.language_model_report(spark, data_dir).collect()
    }
    docs = read(data_dir)
    for doc_id, *baseline in plain.unigram_scores(
        docs, [doc for doc in docs if plain.assign_fold(doc[0]) != 1]
    ):
        assert [
            rows_by_id[doc_id][column]
            for column in ("n_tokens", "n_known", "base_score")
        ] == pytest.approx(baseline)
    held_out = [row for row in rows_by_id.values() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_language_model_report_does_not_shuffle_text_column(
    spark, data_root, as_on_a_cluster, capsys
):
    queries.language_model_report(spark, str(data_root / "sf0.001")).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_classifier_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows_by_id = {
        row.doc_id: row for row in queries.quality_report(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (plain.assign_fold(doc_id) == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = read(data_dir, "labels", ["doc_id", "quality"])
    is_correct = [
        rows_by_id[doc_id].predicted == quality
        for doc_id, quality in labels
        if rows_by_id[doc_id].held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_each_pipeline_stage_consumes_previous_stage_output(spark, folder):
    docs_df = queries.read_table(spark, folder)
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = corpus.stored(stage(spark, docs_df, folder), name)
        stage_outputs.append(sorted(rows(docs_df.select("doc_id", "text"))))
    quality_filtered, line_deduped, near_deduped, decontaminated, mixed = stage_outputs

    filtered_by_id = dict(quality_filtered)
    assert all(
        (doc_id in filtered_by_id) == quality
        for doc_id, quality in read(folder, "labels", ["doc_id", "quality"])
    )
    assert line_deduped == [
        (doc_id, text)
        for doc_id, text, _ in plain.without_repeated_lines(quality_filtered, 3, 200)
        if text
    ]
    assert near_deduped == [
        doc
        for doc, (doc_id, _, component_id, _) in zip(
            line_deduped, plain.similar(line_deduped)
        )
        if doc_id == component_id
    ]
    hits = plain.contamination(
        near_deduped, read(folder, "benchmark", ["item_id", "text"]), 10
    )
    assert decontaminated == [
        doc for doc, (_, _, n_hit, _) in zip(near_deduped, hits) if not n_hit
    ]
    assert set(mixed) <= set(decontaminated) and len(mixed) > len(decontaminated)
    assert docs_df.filter(F.length("text") != F.col("n_chars")).isEmpty()
    assert_rows(corpus_pipeline.run(spark, folder), rows(docs_df))
