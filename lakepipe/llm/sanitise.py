"""Information-theoretic PII sanitisation, based on Sanchez and Batet (2016).

Masking an identifier is not enough if a term in the same text, such as a surname, co-occurs only with that
identifier. With probabilities estimated from document frequencies, an entity's information content is
-log p(entity), and its pointwise mutual information (PMI) with a term is log p(entity | term) - log p(entity). The
term's *disclosure risk* is the PMI divided by the information content: 1 if the term always co-occurs with the
entity, and 0 if the two are independent.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError
from lakepipe.llm import corpus
from lakepipe.llm.arrays import (
    GOLDEN_RATIO_64,
    parent_indices,
    concat_ranges,
    segment_value_counts,
)
from lakepipe.llm.corpus import KEY
from lakepipe.llm.identifiers import normalize_identifier, find_identifiers
from lakepipe.llm.parcels import count_hashes, map_batches
from lakepipe.llm.texts import LETTER_OR_DIGIT, Block, iter_blocks

GENERALISED, REMOVED = "generalised", "removed"
# Number of leading characters kept when a term is generalised.
STEM_LENGTH = 3
# Smoothing prior: a pseudo-count of documents in which the term is independent of the entity.
PRIOR_DOCUMENTS = 0.5
SHARD_TEXT_BYTES = 32 * 1024 * 1024
# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = np.array(
    [1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0) for byte in range(256)]
)
_PII_DOCS_SCHEMA = "id long, tag int, text binary, entities array<long>"
_RESULT_SCHEMA = (
    "pii_spans array<struct<kind: string, start: int, end: int>>, sanitised_text string"
)


def sanitise(
    docs: DataFrame, threshold: float = 0.95, min_documents: int = 3
) -> DataFrame:
    """Add ``pii_spans`` and a ``sanitised_text`` column with those spans redacted.

    The protected entities are emails, IP addresses, card numbers and phone numbers, which are replaced with
    placeholders such as ``[email]``. A term in the same text as an entity is risky if its disclosure risk is at least
    ``threshold``. In texts containing that entity, every occurrence of the term is generalised to its stem (e.g.
    ``Sch*``), or removed if the stem is also risky there. Duplicate rows count as separate documents.

    If a term and entity co-occur in fewer than ``min_documents`` documents, p(entity | term) uses add-half smoothing.
    A single co-occurrence is therefore still scored, and is risky if the corpus is large enough to make it significant.

    Spans use code point offsets and are ordered by kind (email, ip, card, phone, generalised, removed), then by start.
    Spans of different kinds may overlap. Texts without identifiers are unchanged, and null becomes an empty string.
    """
    if not 0 < threshold <= 1:
        raise SettingsError("threshold must be above 0 and at most 1")
    risky_terms = _find_risky_terms(docs, threshold, min_documents)
    annotated, terms_col = corpus.join_annotations(
        docs,
        risky_terms.groupBy(*KEY).agg(F.collect_set("hash").alias("terms")),
        "terms",
    )
    return corpus.with_struct_fields(
        annotated,
        F.arrow_udf(_redact_texts, _RESULT_SCHEMA)(corpus.text_bytes(), terms_col),
    ).drop(terms_col)


def _find_risky_terms(
    docs: DataFrame, threshold: float, min_documents: int
) -> DataFrame:
    """For each document, return the ``hash`` of every term and stem that discloses one of its entities."""
    spark = corpus.configure_session(docs)
    texts = corpus.select_keyed_texts(docs)
    num_docs = docs.count()
    text_bytes = corpus.total_bytes(docs)
    pii_docs = corpus.stored(
        map_batches(texts, _extract_entity_hashes, _PII_DOCS_SCHEMA), "personal"
    )
    entities = corpus.checkpoint_lookup_with_metrics(
        _group_entities(pii_docs),
        "entities",
        most=F.coalesce(F.max("mentions"), F.lit(0)),
    )

    def is_risky(cooccurrences: Column) -> Column:
        information_content = F.log(num_docs / F.col("mentions"))
        prior = F.when(cooccurrences < min_documents, PRIOR_DOCUMENTS).otherwise(0)
        probability = (cooccurrences + prior * F.col("mentions") / num_docs) / (
            F.col("count") + prior
        )
        return (information_content > 0) & (
            F.log(probability) + information_content >= threshold * information_content
        )

    # Prune only the terms and pairs that cannot reach the threshold even at maximum co-occurrence.
    max_doc_freq = math.ceil(
        entities.figures["most"] ** threshold * num_docs ** (1 - threshold)
    )
    doc_freqs = count_hashes(
        texts,
        _distinct_hashes_per_document,
        corpus.compute_num_shards(spark, text_bytes, SHARD_TEXT_BYTES),
    )
    terms = map_batches(
        pii_docs.drop("entities"), _terms_by_document, "id long, tag int, hash long"
    )
    terms = terms.join(
        doc_freqs.filter(F.col("count") <= max_doc_freq).hint("merge"), "hash"
    )
    pairs = terms.join(entities.frame, list(KEY)).filter(
        is_risky(F.least("mentions", "count"))
    )
    pairs = corpus.stored(pairs, "pairs")

    pair_counts = pairs.groupBy("group", "mentions", "hash", "count").agg(
        F.count("*").alias("together")
    )
    risky_pairs = corpus.checkpoint_lookup(
        pair_counts.filter(is_risky(F.col("together"))).select("group", "hash"), "risky"
    )
    return pairs.join(risky_pairs, ["group", "hash"]).select(*KEY, "hash")


def _group_entities(pii_docs: DataFrame) -> DataFrame:
    """Return one row per document and entity ``group``, with the group's document frequency as ``mentions``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they form one group. A long
    address list then produces one pair per term rather than the cross product of terms and addresses.
    """
    occurrences = pii_docs.select(*KEY, F.explode("entities").alias("entity"))
    group_id = F.xxhash64(F.sum(F.xxhash64(*KEY).cast("decimal(20, 0)")))
    groups = occurrences.groupBy("entity").agg(
        group_id.alias("group"), F.count("*").alias("mentions")
    )
    return (
        occurrences.join(corpus.checkpoint_for_shuffle_join(groups, "groups"), "entity")
        .drop("entity")
        .distinct()
    )


def _hash_stems(
    block: Block, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and end offset of each word's stem. Hashes are salted to differ from whole-word hashes."""
    data = np.frombuffer(block.data, np.uint8)
    stem_ends = starts
    for _ in range(STEM_LENGTH):
        stem_ends = np.minimum(
            stem_ends + _UTF8_CHAR_LENGTHS.take(data[stem_ends]), ends
        )
    return block.hashes(starts, stem_ends) ^ GOLDEN_RATIO_64, stem_ends


def _terms_and_stems(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hashes with the per-text offsets, first for terms and then for stems."""
    words = block.words(LETTER_OR_DIGIT)
    for hashes in (
        block.hashes(words.starts, words.ends),
        _hash_stems(block, words.starts, words.ends)[0],
    ):
        yield segment_value_counts(hashes, words.offsets)[:2]


def _distinct_hashes_per_document(block: Block) -> np.ndarray:
    """Return all term and stem hashes, deduplicated within each document."""
    return np.concatenate([hashes for hashes, _ in _terms_and_stems(block)])


def _terms_by_document(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batch["text"], lower=True):
        for hashes, offsets in _terms_and_stems(block):
            keys = batch.select(KEY)[block.rows].take(parent_indices(offsets))
            yield keys.append_column("hash", pa.array(hashes.view(np.int64)))


def _extract_entity_hashes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the documents that contain identifiers, with their distinct entity hashes in ``entities``."""
    entities = []
    for text in batch["text"].to_pylist():
        identifiers = {
            normalize_identifier(kind, text[start:end])
            for kind, start, end in find_identifiers(text)
        }
        entities.append(
            sorted(
                xxhash.xxh3_64_intdigest(identifier) - 2**63
                for identifier in identifiers
            )
        )
    batch = batch.append_column("entities", pa.array(entities, pa.list_(pa.int64())))
    yield batch.filter(pa.array(map(bool, entities), pa.bool_()))


def _find_sensitive_word_spans(
    text: bytes, identifiers: list[tuple[str, int, int]], risky_hashes: list[int]
) -> list[list[int]]:
    """Return the start, retained prefix end and end offsets of each risky word outside the identifier spans."""
    block = Block([text], lower=True)
    hashes = np.array(risky_hashes, np.int64).view(np.uint64)
    starts, ends, _ = block.words(LETTER_OR_DIGIT)
    should_redact = np.isin(block.hashes(starts, ends), hashes)
    _, identifier_starts, identifier_ends = zip(*identifiers)
    overlap_starts = np.searchsorted(ends, identifier_starts, "right")
    overlap_ends = np.searchsorted(starts, identifier_ends)
    should_redact[concat_ranges(overlap_starts, overlap_ends - overlap_starts)] = False
    starts = starts[should_redact]
    ends = ends[should_redact]
    stem_hashes, stem_ends = _hash_stems(block, starts, ends)
    can_generalise = ~np.isin(stem_hashes, hashes) & (stem_ends < ends)
    return np.column_stack(
        [starts, np.where(can_generalise, stem_ends, starts), ends]
    ).tolist()


def _redact_texts(texts: pa.Array, terms: pa.Array) -> pa.Array:
    spans, redacted_texts = [], []
    for text, risky_hashes in zip(texts.to_pylist(), terms.to_pylist()):
        identifiers = find_identifiers(text)
        edits = [
            (kind, start, end, f"[{kind}]".encode()) for kind, start, end in identifiers
        ]
        edits += sorted(
            (
                (GENERALISED, start, end, text[start:prefix_end] + b"*")
                if prefix_end > start
                else (REMOVED, start, end, b"")
            )
            for start, prefix_end, end in (
                _find_sensitive_word_spans(text, identifiers, risky_hashes)
                if risky_hashes and identifiers
                else ()
            )
        )
        char_offsets = _byte_to_char_offsets(
            text, [offset for _, start, end, _ in edits for offset in (start, end)]
        )
        spans.append(
            [
                (kind, char_offsets[start], char_offsets[end])
                for kind, start, end, _ in edits
            ]
        )
        redacted_texts.append(_apply_redactions(text, edits))
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    fields = [
        pa.array(spans, pa.list_(span_type)),
        pa.array(redacted_texts, pa.binary()).view(pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, ["pii_spans", "sanitised_text"])


def _byte_to_char_offsets(text: bytes, byte_offsets: list[int]) -> dict[int, int]:
    """Map each byte offset to its character offset."""
    char_offsets = {0: 0}
    for start, end in itertools.pairwise(sorted({0, *byte_offsets})):
        char_offsets[end] = char_offsets[start] + len(
            text[start:end].decode(errors="replace")
        )
    return char_offsets


def _apply_redactions(text: bytes, edits: list[tuple[str, int, int, bytes]]) -> bytes:
    """Apply the edits to the text. Overlapping spans are merged and use the replacement of the earliest span."""
    parts, cursor = [], 0
    for _, start, end, replacement in sorted(edits, key=lambda edit: edit[1]):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]])
