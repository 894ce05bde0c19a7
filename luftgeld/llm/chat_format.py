"""Conversations formatted as training text, in Spark expressions only.

The turns of a conversation are collected, sorted and joined.  Adjacent turns
of one role share a block; a mark keeps them apart, so that the original turns
can be read back.  Control strings inside texts are escaped reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double the bar of every ``<|``, so that no control string remains."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) from (conv_id, turn, role, text, ...).

    ``loss_spans`` holds (start, length) in code points, from 1, of what is to
    be learned: the texts of the assistant.  A null text or role is empty.
    Turns without a number come first; equal numbers are ordered by role and
    text.  One conversation must fit into one row, as its text does."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    state = "struct<role:string,at:int,pieces:array<string>,spans:array<struct<start:int,length:int>>>"
    start = F.struct(F.lit(None), F.lit(1), F.array(), F.array()).cast(state)

    def add(s, x):
        follows = F.coalesce(s["role"] == x["role"], F.lit(False))
        close = F.when(s["role"].isNull(), "").otherwise(END)
        head = F.when(follows, PART).otherwise(F.concat(close, F.lit(TURN), escape(x["role"]), F.lit(TEXT)))
        body = escape(x["text"])
        begin = s["at"] + F.length(head)
        span = F.struct(begin.alias("start"), F.length(body).alias("length"))
        return F.struct(
            x["role"],
            begin + F.length(body),
            F.concat(s["pieces"], F.array(head, body)),
            F.when(x["role"] == LEARNED_ROLE, F.concat(s["spans"], F.array(span))).otherwise(s["spans"]),
        ).cast(state)

    done = sorted_turns.select("conv_id", F.aggregate("turns", start, add).alias("done"))
    return done.select("conv_id", F.concat(F.array_join("done.pieces", ""), F.lit(END)).alias("formatted"), F.col("done.spans").alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were."""
    quoted = lambda mark: mark.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, quoted(TURN)), lambda b: b != "")
    role = lambda b: unescape(F.substring_index(b, TEXT, 1))
    texts = lambda b: F.split(F.regexp_replace(F.regexp_replace(b, f"(?s)^.*?{quoted(TEXT)}", ""), f"{quoted(END)}$", ""), quoted(PART), -1)
    return F.flatten(F.transform(blocks, lambda b: F.transform(texts(b), lambda t: F.struct(role(b).alias("role"), unescape(t).alias("text")))))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a formatted conversation holds when it is read back: the number of
    turns, digests of all turns and of the learned text, and the sizes."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
