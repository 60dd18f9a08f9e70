"""Brute-force reference implementations of the corpus operators, over lists of (doc_id, text)."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(items, length):
    """Return all n-grams of the given length. A shorter sequence gives one n-gram, and an empty one gives none."""
    return [
        tuple(items[start : start + length])
        for start in range(max(len(items) - length + 1, bool(items)))
    ]


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def id_order(doc_id):
    return math.inf if doc_id is None else doc_id


def identifiers(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn = sum(
            sum(map(int, str(digit * (1 + index % 2))))
            for index, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        return {
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in IDENTIFIER_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def mix_targets(sizes, weights, total_ratio, max_rate):
    targets, budget, pending = {}, total_ratio * sum(sizes.values()), set(sizes)
    while pending:
        shares = {
            source: budget * weights[source] / (sum(map(weights.get, pending)) or 1)
            for source in pending
        }
        capped = {
            source: max_rate * sizes[source]
            for source in pending
            if shares[source] > max_rate * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, budget, pending = (
            targets | capped,
            budget - sum(capped.values()),
            pending - set(capped),
        )
    return targets


def contamination(docs, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(extract_terms(text), ngram_size):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    for doc_id, text in docs:
        terms = extract_terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(terms) - size + 1):
                if (ngram := tuple(terms[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(terms), len(matched_positions), sorted(matched_item_ids)


def copies(docs):
    ids_by_text = defaultdict(list)
    for doc_id, text in docs:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: math.inf if doc_id is None else -doc_id)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, sha256(text))
            for rank, doc_id in enumerate(ids)
        )


def unigram_scores(docs, training_docs):
    counts = Counter(
        token for _, text in training_docs for token in [*words(text), None]
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in docs:
        freqs = [counts[token] for token in [*words(text), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((count + 0.5) / denominator) for count in freqs
        )


def ngram_model_scores(texts, training_texts, order, quantize, discount=0.75):
    """Score texts using interpolated absolute discounting, passing every stored statistic through ``quantize``."""

    def iter_ngrams_by_position(text):
        tokens = [None, *words(text), None]
        for end in range(2, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in iter_ngrams_by_position(text)
        for ngram in ngrams
    )
    repeat_counts = Counter()
    distinct_counts = Counter()
    for ngram, count in counts.items():
        repeat_counts[ngram[:-1]] += count - 1
        distinct_counts[ngram[:-1]] += 1
    for text in texts:
        score = 0
        for ngrams in iter_ngrams_by_position(text):
            probability = 1 / (distinct_counts[()] + 1)
            for ngram in ngrams:
                context = ngram[:-1]
                n_repeats, n_distinct = (
                    quantize(table[context]) if context else table[()]
                    for table in (repeat_counts, distinct_counts)
                )
                if context and n_distinct and not n_repeats:
                    n_distinct = 1 + quantize(counts[context] - 1)
                if n_distinct:
                    weight = (
                        1 + min(quantize(counts[ngram] - 1), n_repeats) - discount
                        if counts[ngram]
                        else 0
                    )
                    probability = (weight + discount * n_distinct * probability) / (
                        n_repeats + n_distinct
                    )
            score += math.log10(probability)
        yield score


def without_repeated_lines(docs, min_lines, min_bytes, min_documents=4):
    seen, results, doc_freqs = set(), {}, Counter()
    for _, text in set(docs):
        doc_freqs.update(
            {(line.rstrip("\r").strip(" "),) for line in (text or "").split("\n")}
        )
    for doc_id, text in sorted(dict.fromkeys(docs), key=lambda doc: id_order(doc[0])):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (line_no, trimmed)
            for line_no, line in enumerate(lines)
            if (trimmed := line.rstrip("\r").strip(" "))
        ]
        for start, length in itertools.product(
            range(len(non_blank)), range(1, min_lines + 1)
        ):
            line_numbers, block = zip(*non_blank[start : start + length])
            is_long = length == min_lines or len("".join(block).encode()) >= min_bytes
            if len(block) == length and (is_long or doc_freqs[block] >= min_documents):
                removed.update(
                    range(line_numbers[0], line_numbers[-1] + 1)
                    if block in seen
                    else ()
                )
                seen.add(block)
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text if removed else text,
            len(removed),
        )
    return [results[doc] for doc in docs]


def similar(docs, threshold_pct=75, shingle_size=5):
    shingle_sets = [set(windows(words(text), shingle_size)) for _, text in docs]
    adjacency = [
        [
            j
            for j, other in enumerate(shingle_sets)
            if j != i and _meets_jaccard_threshold(own, other, threshold_pct)
        ]
        for i, own in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(docs):
        component, frontier = set(), {i}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - component
        yield doc_id, len(shingle_sets[i]), min(
            (docs[node][0] for node in component), key=id_order
        ), len(adjacency[i])


def _meets_jaccard_threshold(own, other, threshold_pct):
    if not own or 100 * min(len(own), len(other)) < threshold_pct * max(
        len(own), len(other)
    ):
        return False
    intersection_size = len(own & other)
    return 100 * intersection_size >= threshold_pct * (
        len(own) + len(other) - intersection_size
    )


def remove_repeated_spans(docs, length):
    """Yield each document's ID, maximal removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def conversation_digests(turns):
    """Yield the length and digest of each conversation's turns and assistant text, from (conv_id, turn, role, text)."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((id_order(turn), role or "", text or ""))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(messages))
        assistant_text = "".join(
            text for _, role, text in sorted(messages) if role == "assistant"
        )
        yield conv_id, len(messages), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )
