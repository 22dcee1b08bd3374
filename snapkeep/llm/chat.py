"""Conversations as training text, formatted and read back with Spark expressions only.

Turns become ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``; neighbouring turns of one role share a message,
with ``<|im_turn|>`` between their texts.  Strings in a role or text that look like such marks are escaped with a backslash
after ``<``, and strings that look escaped get one more, so everything can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, TURN = "<|im_start|>", "<|im_end|>", "<|im_turn|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*n?)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*n?)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    Returns ``formatted``, the training text, and ``segments``: the same text in pieces, in order, each with ``loss``, whether
    to learn from it; that holds for the texts of the assistant and nothing else.  Turns are ordered by ``turn``, nulls
    first, then by role and text; repeated rows are turns of their own.  Null roles and texts count as empty.
    """
    texts = turns.select("conv_id", "turn", F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<n|")).alias("role"),
                         escaped(F.coalesce("text", F.lit(""))).alias("text"))
    collected = texts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("turns.role", F.lit(1), F.size("turns") - 1))

    def segments(turn: Column, previous: Column) -> Column:
        opening = F.concat(F.lit(START), turn["role"], F.lit("\n"))
        mark = (F.when(previous.isNull(), opening).when(previous == turn["role"], F.lit(TURN))
                .otherwise(F.concat(F.lit(END + "\n"), opening)))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(turn["text"].alias("text"), (turn["role"] == LEARNED_ROLE).alias("loss")))

    closing = F.array(F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    merged = collected.select("conv_id", F.concat(F.flatten(F.zip_with("turns", before, segments)), closing).alias("segments"))
    return merged.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of ``role`` and ``text``."""
    def message(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part))
        name = unescaped(F.replace(role, F.lit("<n|"), F.lit("\n")))
        return F.transform(F.split(F.substring_index(body, END, 1), r"<\|im_turn\|>"),
                           lambda text: F.struct(name.alias("role"), unescaped(text).alias("text")))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(parts, F.lit(2), F.size(parts)), message))


def learned_text(segments: Column) -> Column:
    """Everything under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of what the formatted conversations give back: all turns, and the text to learn from."""
    read = format_conversations(turns).select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                                              learned_text(F.col("segments")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
