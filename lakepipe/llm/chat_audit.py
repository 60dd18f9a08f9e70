"""Parse formatted windows to verify that they contain every turn and train on every assistant reply exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.frames import with_columns_once
from lakepipe.llm.chat import extract_targets, parse_turns


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute each conversation's turn count and digest, target length and digest, and formatted length.

    Everything is parsed from the windows' text and loss spans. SHA-256 cannot be partially aggregated, so unlike the
    formatter, this audit collects each conversation into a single row.
    """
    text, newline = F.col("text"), F.lit("\n")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    window_part = F.struct(
        "first_turn",
        F.array_join(serialized_turns, "").alias("turns"),
        F.array_join(extract_targets(text, F.col("loss_spans")), "").alias("targets"),
    )
    parsed_df = with_columns_once(windows.drop("turns"), {"turns": new_turns})
    aggregated_df = parsed_df.groupBy("conv_id").agg(
        F.sum(F.array_size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(window_part)).alias("parts"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )

    def concat_parts(field: str) -> Column:
        return F.array_join(F.col("parts")[field], "")

    return aggregated_df.select(
        "conv_id",
        "n_turns",
        F.sha2(concat_parts("turns"), 256).alias("turns_sha256"),
        F.length(concat_parts("targets")).cast("long").alias("loss_chars"),
        F.sha2(concat_parts("targets"), 256).alias("loss_sha256"),
        "formatted_chars",
        F.array_size("parts").cast("long").alias("n_windows"),
    )
