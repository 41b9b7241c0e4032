"""Chat formatting with Spark expressions: conversations as marked-up training text with a loss mask.

Turns are collected per conversation, sorted, and written between control strings; adjacent turns of one role share a
block. A control string inside a text gets a backslash, which reading back takes away again, so no text can end its
turn or open another one:

    <|im_start|>user<|im_sep|>first text<|im_next|>second text<|im_end|><|im_start|>assistant<|im_sep|>answer<|im_end|>

Turns with one number are ordered by role and text; repeated rows stay repeated turns. Null roles and texts count as
empty, null turn numbers come first. Columns other than the four named ones don't take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, ROLE_END, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between `<` and `|`, whatever number stands there; no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, `segments` (struct of text and loss) and their concatenation `formatted`.

    Segments with loss hold the answers that a model is to learn, and nothing else."""
    rows = df.select(
        F.col(f"`{conversation}`").alias(conversation),
        F.struct(
            F.col(f"`{turn}`").alias("turn"),
            F.coalesce(F.col(f"`{role}`").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
        ).alias("turn"),
    )
    turns = rows.groupBy(f"`{conversation}`").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column, i: Column) -> Column:
        opened = F.concat(F.lit(START), escape(turn["role"]), F.lit(ROLE_END))
        before = F.get("turns", i - 1)["role"]
        mark = F.when(i == 0, opened).when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), opened))
        return F.array(segment(mark, F.lit(False)), segment(escape(turn["text"]), turn["role"] == LEARNED_ROLE))

    segments = F.concat(F.flatten(F.transform("turns", written)), F.array(segment(F.lit(END), F.lit(False))))
    formatted = turns.select(f"`{conversation}`", segments.alias("segments"))
    return formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order, as an array of structs of role and text."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(START) + 1, F.length(block)), r"<\|im_sep\|>", 2)
        return F.transform(F.split(parts[1], r"<\|im_next\|>"), lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Check values read back from formatted conversations: number and digest of the turns, length and digest of the
    text under the loss mask, and the length of the whole."""
    read = formatted.withColumn("__turns", read_turns(F.col("formatted"))).withColumn(
        "__learned", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    )
    lines = F.array_join(F.transform("__turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        f"`{conversation}`",
        F.size("__turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("__learned").cast("bigint").alias("loss_chars"),
        F.sha2("__learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
