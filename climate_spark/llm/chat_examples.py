r"""Training examples from conversations: every assistant turn with all turns before it.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Control strings inside
texts and roles are escaped: backslashes are doubled, then a single backslash
goes between the first two characters of anything that starts like a control
string.  Runs of doubled backslashes have even length, so the single one can't
be mistaken and the text comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows < or [ in control strings of this template and of common others: <|...|>, <s>, </s>, [INST], [/INST].
_REST = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"([<\[])" + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.regexp_replace(text, r"([<\[])\\" + _REST, "$1"), F.lit("\\\\"), F.lit("\\"))


def prefix_examples(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``group``, ``example``, ``last``, ``text``, ``loss_start`` and ``loss_length``, one row per example.

    ``turns`` has conv_id, turn, role and text.  Each assistant turn gives one
    example, whose context is every earlier turn and in which only the reply is
    trainable: ``loss_length`` characters from ``loss_start`` (from 0).  Turns
    after the last reply, or all of a conversation without one, close with an
    example that has nothing trainable, so no turn is lost.  Null roles and texts
    are empty; turns of one number go by role and text; repeated rows stay.  A
    row without conv_id is a conversation of its own, told apart by ``group``.
    """
    own = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("group")
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct(
        "turn",
        role.alias("role"),
        text.alias("plain"),
        F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("head"),
        escape(text).alias("text"),
    )
    whole = (
        turns.select("conv_id", own, turn.alias("row"))
        .groupBy("conv_id", "group")
        .agg(F.array_sort(F.collect_list("row")).alias("rows"))
    )
    replies = F.filter(F.sequence(F.lit(1), F.size("rows")), lambda i: (F.element_at("rows", i)["role"] == "assistant") | (i == F.size("rows")))
    each = whole.withColumn("parts", F.transform("rows", lambda r: F.concat(r["head"], r["text"], F.lit(END)))).select(
        "conv_id", "group", "rows", "parts", F.posexplode(replies).alias("example", "at")
    )
    row = F.element_at("rows", F.col("at"))
    each = each.select(
        "conv_id",
        "group",
        "example",
        (F.col("at") == F.size("rows")).alias("last"),
        F.array_join(F.slice("parts", F.lit(1), F.col("at") - 1), "").alias("context"),
        row.alias("row"),
    )
    return each.select(
        "conv_id",
        "group",
        "example",
        "last",
        F.concat("context", "row.head", "row.text", F.lit(END)).alias("text"),
        (F.char_length("context") + F.char_length("row.head")).alias("loss_start"),
        F.when(F.col("row.role") == "assistant", F.char_length("row.text")).otherwise(0).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted example: an array of role and text."""
    parts = F.slice(F.split(text, r"<\|end\|>"), F.lit(1), F.size(F.split(text, r"<\|end\|>")) - 1)
    cut = F.transform(parts, lambda p: F.split(p, r"<\|text\|>"))
    return F.transform(cut, lambda p: F.struct(
        unescape(F.substr(p[0], F.lit(len(TURN) + 1))).alias("role"), unescape(p[1]).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples: digests of all turns and of all trainable text."""
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    back = examples.select(
        "conv_id",
        "group",
        F.when(F.col("last"), F.col("text")).alias("whole"),
        F.struct("example", loss.alias("text")).alias("loss"),
        F.char_length("text").cast("long").alias("size"),
    )
    whole = back.groupBy("conv_id", "group").agg(
        read_turns(F.max("whole")).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list("loss")), lambda x: x["text"]), "").alias("loss"),
        F.sum("size").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
