"""Training examples from conversations, one for each assistant reply.

A conversation with k assistant turns becomes k examples. Each holds all
turns up to its reply, and only that reply is trainable, so no reply is
trained on twice. Where turns follow the last reply, one more example without
a trainable part holds the whole conversation, so the output loses no turn.

Template of one turn::

    <|im_start|>ROLE
    TEXT<|im_end|>

Inside roles and texts ``<|`` is written ``<\\|`` and a backslash is doubled, so
no text can forge a turn and the original is read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Text in which the template's control strings can't occur."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The inverse of ``escape`` (and of the escaped line breaks in roles)."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def examples(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
             trained_role: str = "assistant") -> DataFrame:
    """One row per example: ``conv_id``, ``example`` (from 0), ``formatted``,
    ``loss_start`` and ``loss_length`` (in characters of ``formatted``; the mask
    covers the reply's text only) and ``last`` (it holds the whole conversation).

    Null roles and texts are empty. Rows of equal ``turn`` are ordered by role
    and text, null turns come first, and repeated rows stay. Rows with a null
    conversation id form one conversation. An example repeats its context by
    design, so a conversation's output grows with the square of its turns.
    """
    own = F.coalesce(F.col(f"`{role}`").cast("string"), F.lit(""))
    rows = turns.select(
        F.col(f"`{conv}`").alias("conv_id"), F.col(f"`{turn}`").alias("turn"), own.alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.select("conv_id", F.struct(
        "turn", "role", "text",
        F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    count = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: (F.get(F.col("turns"), i - 1)["role"] == trained_role) | (i == count))
    each = whole.select("conv_id", "turns", F.posexplode(ends).alias("example", "upto"))
    reply = F.get(F.col("turns"), F.col("upto") - 1)
    context = F.concat(
        F.array_join(F.transform(F.slice("turns", 1, F.col("upto") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""),
        reply["head"])
    trained = F.when(reply["role"] == trained_role, F.length(reply["body"])).otherwise(0)
    parts = each.select("conv_id", "example", context.alias("context"), reply["body"].alias("body"), trained.alias("trained"),
                        (F.col("upto") == count).alias("last"))
    return parts.select("conv_id", "example", F.concat("context", "body", F.lit(END)).alias("formatted"),
                        F.length("context").alias("loss_start"), F.col("trained").alias("loss_length"), "last")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of ``(role, text)``."""
    parts = F.array_remove(F.split(formatted, r"<\|im_start\|>"), "")
    head = r"(?s)^((?:[^\\\n]|\\.)*+)\n(.*)<\|im_end\|>\n$"
    return F.transform(parts, lambda p: F.struct(
        unescape(F.regexp_extract(p, head, 1)).alias("role"), unescape(F.regexp_extract(p, head, 2)).alias("text")))


def read_loss(formatted: Column, start: Column, length: Column) -> Column:
    """The trainable text of an example, unescaped."""
    return unescape(F.substring(formatted, start + 1, length))
