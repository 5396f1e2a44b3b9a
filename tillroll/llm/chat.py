"""Chat conversations as training examples: one for each assistant turn.

An example is the conversation up to and including one assistant turn; only
that reply is trained on. A conversation that doesn't end with an assistant turn
gets one more example without a reply, so that no turn is lost.

A turn is written as ``<s>role``, a newline, the text and ``</s>``. Control
strings inside texts and roles are told apart by a backslash after their first
character, one more than they had, so reading an example back gives the texts
exactly.

Turns are ordered by number, then role and text; nulls come first, and repeated
rows stay. Null texts and roles are read as empty. An example holds the
conversation that it continues, so a conversation must fit a task, while a text
that is common to many doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def reply_examples(conversations: DataFrame, id_column: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id``, ``example`` (its number), ``text``, and ``loss_start`` and ``loss_length``: the reply's place in characters.

    An example without a reply has a ``loss_length`` of null.
    """
    # A newline ends the role, so one inside it is written as an escape, too.
    role_text = F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    written = conversations.select(
        F.col(id_column).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.col(role).alias("role"),
            F.concat(F.lit("<s>"), escaped(role_text), F.lit("\n")).alias("head"),
            escaped(F.coalesce(text, F.lit(""))).alias("body"),
        ).alias("t"),
    )
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    length = lambda t: F.length(t["head"]) + F.length(t["body"]) + len("</s>")
    # Where each turn ends in the written conversation.
    step = lambda ends, t: F.concat(ends, F.array(F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)) + length(t)))
    ends = F.aggregate("turns", F.array().cast("array<int>"), step)
    pieces = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</s>")))
    placed = F.arrays_zip(F.col("turns.role").alias("role"), F.transform("turns", lambda t: F.length(t["body"])).alias("size"), F.col("ends").alias("end"))
    last = F.element_at("ends", -1)
    closes = F.filter("placed", lambda t: (t["role"] == "assistant") | (t["end"] == last))
    return (
        whole.select("conv_id", "turns", F.array_join(pieces, "").alias("written"), ends.alias("ends"))
        .withColumn("placed", placed)
        .select("conv_id", "written", F.posexplode(closes).alias("example", "t"))
        .select(
            "conv_id",
            "example",
            F.expr("substring(written, 1, t.end)").alias("text"),
            (F.col("t.end") - len("</s>") - F.col("t.size")).alias("loss_start"),
            F.when(F.col("t.role") == "assistant", F.col("t.size")).alias("loss_length"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of ``role`` and ``text``."""
    written = F.filter(F.split(text, "</s>"), lambda t: t != "")
    role = lambda t: F.regexp_extract(t, r"^<s>([^\n]*)\n", 1)
    plain = lambda r: F.replace(F.replace(F.replace(r, F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))
    return F.transform(
        written,
        lambda t: F.struct(plain(unescaped(role(t))).alias("role"), unescaped(F.substring(t, F.length(role(t)) + 5, F.length(t))).alias("text")),
    )


def reply_text() -> Column:
    """What an example trains on, as it was said; empty without a reply."""
    return unescaped(F.coalesce(F.expr("substring(text, loss_start + 1, loss_length)"), F.lit("")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text: counts and hashes of turns and replies."""
    by_conversation = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", reply_text().alias("reply")))), lambda x: x["reply"]), "").alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return by_conversation.withColumn("turns", read_turns(F.col("longest"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )
