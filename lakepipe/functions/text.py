"""String helpers. Comparisons are exact, and only space, tab, CR and LF count as whitespace."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def padded_pattern(pattern: str) -> str:
    """Build a regex that matches a full string against ``pattern``, ignoring surrounding whitespace."""
    return rf"\A[ \t\r\n]*+(?:{pattern})[ \t\r\n]*+\z"


def trim_whitespace(text: Column | str) -> Column:
    return F.trim(text, F.lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    return F.ltrim(text, F.lit(WHITESPACE)) == ""


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def first_non_empty(*cols: Column) -> Column:
    """Return the first string that is neither null nor empty, or '' if there is none."""
    return F.coalesce(*map(non_empty, cols), F.lit(""))


def contains_any(text: Column | str, *words: str) -> Column:
    """Check whether the text contains any of the words, ignoring case."""
    return F.rlike(text, F.lit("(?i)" + "|".join(map(re.escape, words))))


def is_uuid(text: Column | str) -> Column:
    return F.rlike(text, F.lit(UUID_PATTERN))


def caption(name: Column | str) -> Column:
    """Convert a column name to a display label: ``site_id`` to Site Id, ``requestID`` to Request ID."""
    word_boundary = r"[ _-]+|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"
    words = F.array_remove(F.split(name, word_boundary), "")
    capitalized = F.transform(
        words,
        lambda word: F.concat(F.upper(word.substr(1, 1)), F.substr(word, F.lit(2))),
    )
    return F.array_join(capitalized, " ")
