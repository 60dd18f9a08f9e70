"""Small test corpora. All texts are synthetic, including any addresses and numbers in them."""

import random

from lakepipe.frames import create_local_frame

DOCUMENT_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ka lo mi nu re sa tö é zhi Qua ven 日".split()


def generate_text(seed, words):
    """Generate deterministic random text. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def edge_case_documents():
    """Return rows covering null, empty, blank and very long texts, duplicates, and reused, negative and null IDs."""
    multiline_text = "\n".join(
        generate_text(f"line {line_no}", 30) for line_no in range(4)
    )
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, generate_text("long", 120_000)),
        (9005, "x" * 3000),
        (9006, "nul\0inside   ÉCOLE école 🙂"),
        (9007, multiline_text),
        (9007, multiline_text),
        (9008, generate_text("one text", 90)),
        (9008, generate_text("another text", 90)),
        (-3, "One"),
        (None, generate_text("no id", 90)),
        (None, None),
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return create_local_frame(spark, rows, schema).coalesce(partitions)
