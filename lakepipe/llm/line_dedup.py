"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of lines that meets the length threshold selects its minimum line hash as a fingerprint. Identical
windows select the same line, so all occurrences of a repeated run share a fingerprint. Fingerprint matches are
extended in both directions to their enclosing windows, and only the first occurrence of each window is kept.
Lines too short to form a run are counted individually to detect boilerplate such as licence lines.
Only built-in functions are used, and very frequent lines are pre-aggregated before every shuffle to limit skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError
from lakepipe.frames import with_columns_once
from lakepipe.llm import corpus
from lakepipe.llm.corpus import KEY


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200, min_documents: int = 4
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence, and add a ``lines_removed`` count.

    A run qualifies if it has at least ``min_lines`` lines or ``min_bytes`` bytes. A line of any length qualifies if
    it appears in at least ``min_documents`` documents. This removes repeated paragraphs and boilerplate but keeps
    short lines that a few documents share by coincidence.

    Occurrences are ordered by document id, then by position. Lines are split on LF and compared without surrounding
    spaces or trailing CR. Blank lines neither count towards a run nor break it, and are removed only inside one.
    Null and empty texts are unchanged. Duplicate rows are treated as one document, so each keeps the same lines.
    """
    if min(min_lines, min_bytes, min_documents) < 1:
        raise SettingsError("min_lines, min_bytes and min_documents must be at least 1")
    corpus.configure_session(docs)
    fingerprints = corpus.stored(
        _select_fingerprints(docs, min_lines, min_bytes), "fingerprints"
    )
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    matches = fingerprints.join(
        corpus.checkpoint_for_shuffle_join(shared_fingerprints, "shared"), "fingerprint"
    )
    windows = corpus.stored(_extend_matches(matches, min_lines, min_bytes), "windows")

    position = F.struct(*KEY, "first")
    originals = windows.groupBy("run").agg(
        F.min(position).alias("original"), F.count("*").alias("count")
    )
    originals = corpus.checkpoint_for_shuffle_join(
        originals.filter(F.col("count") > 1).drop("count"), "originals"
    )
    duplicates = windows.join(originals, "run").filter(position != F.col("original"))
    lines_to_remove = duplicates.select(
        *KEY, F.explode(F.sequence("first", "last")).alias("number")
    )
    lines_to_remove = lines_to_remove.unionByName(
        _find_boilerplate(docs, min_bytes, min_documents)
    )
    annotated, lines_col = corpus.join_annotations(
        docs,
        lines_to_remove.groupBy(*KEY).agg(F.collect_set("number").alias("lines")),
        "lines",
    )
    output_columns = {
        "text": F.when(F.col(lines_col).isNull(), F.col("text")).otherwise(
            _remove_lines(F.col("text"), F.col(lines_col))
        ),
        "lines_removed": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long"),
    }
    return annotated.withColumns(output_columns).drop(lines_col)


def _find_boilerplate(docs: DataFrame, min_bytes: int, min_documents: int) -> DataFrame:
    """Return the line ``number`` of each repeat of a short line found in at least ``min_documents`` documents."""
    lines = docs.select(*corpus.key_columns(), "text").select(
        *KEY, F.inline(_non_blank_lines())
    )
    lines = corpus.stored(lines.filter(F.col("bytes") < min_bytes), "short-lines")
    frequent_hashes = (
        lines.groupBy("hash")
        .count()
        .filter(F.col("count") >= min_documents)
        .select("hash")
    )
    candidates = corpus.stored(
        lines.join(
            corpus.checkpoint_for_shuffle_join(frequent_hashes, "frequent"), "hash"
        ),
        "copies",
    )

    position = F.struct(*KEY, "number")
    line_key = ["hash", "bytes"]
    originals = candidates.groupBy(*line_key).agg(
        F.min(position).alias("original"), F.count_distinct(*KEY).alias("count")
    )
    originals = corpus.checkpoint_for_shuffle_join(
        originals.filter(F.col("count") >= min_documents).drop("count"), "first-copies"
    )
    return (
        candidates.join(originals, line_key)
        .filter(position != F.col("original"))
        .select(*KEY, "number")
    )


def _non_blank_lines() -> Column:
    """Return an array with the ``hash``, ``bytes`` and ``number`` of each non-blank line in ``text``."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.trim(F.rtrim(line, F.lit("\r")))
    )
    line_structs = F.transform(
        trimmed,
        lambda line, number: F.struct(
            F.xxhash64(line).alias("hash"),
            F.octet_length(line).alias("bytes"),
            number.alias("number"),
        ),
    )
    return F.filter(line_structs, lambda line: line["bytes"] > 0)


def _select_fingerprints(docs: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return each selected line's ``fingerprint``, context lines (``around``) and index within them (``centre``)."""
    doc_lines = with_columns_once(
        docs.select(*corpus.key_columns(), "text"), {"lines": _non_blank_lines()}
    )

    def fingerprint_index(start: Column, length: int) -> Column:
        window = F.slice("lines", start, length)
        return F.when(
            _is_valid_run(window, length, min_lines, min_bytes),
            start + _min_hash_position(window) - 1,
        )

    lengths = range(1, min_lines + 1)
    indices = F.transform(
        "lines",
        lambda _, index: F.array(
            *(fingerprint_index(index + 1, length) for length in lengths)
        ),
    )

    def build_fingerprint(index: Column) -> Column:
        context_start = F.greatest(index - min_lines + 1, F.lit(1))
        return F.struct(
            F.element_at("lines", index)["hash"].alias("fingerprint"),
            F.slice("lines", context_start, index + min_lines - context_start).alias(
                "around"
            ),
            (index - context_start + 1).alias("centre"),
        )

    return doc_lines.select(
        *KEY,
        F.inline(
            F.transform(
                F.array_compact(F.array_distinct(F.flatten(indices))), build_fingerprint
            )
        ),
    )


def _extend_matches(matches: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return the windows that selected each match, with a content key (``run``) and ``first`` and ``last`` lines."""
    window_specs = [
        (lines_before, length)
        for length in range(1, min_lines + 1)
        for lines_before in range(length)
    ]

    def extract_window(lines_before: int, length: int) -> Column:
        lines = F.slice(
            "around", F.greatest(F.col("centre") - lines_before, F.lit(1)), length
        )
        is_valid = (F.col("centre") > lines_before) & _is_valid_run(
            lines, length, min_lines, min_bytes
        )
        return F.when(is_valid & (_min_hash_position(lines) == lines_before + 1), lines)

    windows = F.array_compact(
        F.array(*(extract_window(*spec) for spec in window_specs))
    )
    return matches.select(
        *KEY, "fingerprint", F.explode(windows).alias("lines")
    ).select(
        *KEY,
        F.struct(
            "fingerprint", F.xxhash64("lines.hash", "lines.bytes").alias("lines")
        ).alias("run"),
        F.array_min("lines.number").alias("first"),
        F.array_max("lines.number").alias("last"),
    )


def _is_valid_run(
    window: Column, length: int, min_lines: int, min_bytes: int
) -> Column:
    """Return whether a window is complete and meets the line or byte threshold for a run."""
    is_complete = F.array_size(window) == length
    if length == min_lines:
        return is_complete
    return is_complete & (
        F.aggregate(window, F.lit(0), lambda acc, line: acc + line["bytes"])
        >= min_bytes
    )


def _min_hash_position(window: Column) -> Column:
    """Return the 1-based position of the leftmost line with the minimum hash."""
    return F.array_position(window["hash"], F.array_min(window["hash"])).cast("int")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from the text, using a boolean mask to keep the cost linear."""
    line_numbers = F.sort_array(line_numbers)
    prev_numbers = F.slice(
        F.array_prepend(line_numbers, -1), 1, F.array_size(line_numbers)
    )
    gaps = F.zip_with(
        line_numbers, prev_numbers, lambda number, prev: number - prev - 1
    )
    mask = F.transform(
        gaps, lambda gap: F.array_append(F.array_repeat(F.lit(False), gap), True)
    )
    masked_lines = F.zip_with(
        F.split(text, "\n"),
        F.flatten(mask),
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )
    return F.array_join(masked_lines, "\n")
