"""Conversations as training examples, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trained on.  Each turn is written between
``<s>`` and ``</s>``; where a text itself holds a control string, a backslash
before it keeps the two apart, and reading undoes that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that a tokenizer for this template reads as control tokens.
CONTROL = r"<s>|</s>|\[INST\]|\[/INST\]"
END = "\n</s>"


def escape(text: Column) -> Column:
    """Put one more backslash before each control string, so that none is
    left without and reading can take one away again."""
    return F.regexp_replace(text, f"({CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\({CONTROL})", "$1")


def _head(role: Column) -> Column:
    return F.concat(F.lit("<s>"), F.url_encode(role), F.lit("\n"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """Examples from rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``example`` (from 0), ``text``, ``loss_start`` and
    ``loss_length`` (the characters of ``text`` to train on) and ``complete``:
    whether the example holds every turn.  Turns after the last reply form a
    closing example with nothing to train on, so nothing of a conversation is
    lost.  Null roles and texts count as empty; turns of equal or null number
    are ordered by role and text, null numbers first, and repeated rows stay.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    talks = talks.select("conv_id", F.transform("turns", lambda t: t["role"]).alias("roles"), F.transform(
        "turns", lambda t: F.concat(_head(t["role"]), escape(t["text"]), F.lit(END))).alias("parts"))
    last = F.size("roles") - 1
    targets = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("roles", i) == "assistant") | (i == last))
    each = talks.select("conv_id", "roles", "parts", F.posexplode(targets).alias("example", "target"))
    reply, role = F.get("parts", F.col("target")), F.get("roles", F.col("target"))
    context = F.array_join(F.slice("parts", F.lit(1), F.col("target")), "")
    skipped = F.char_length(_head(role))
    return each.select(
        "conv_id", "example", F.concat(context, reply).alias("text"),
        (F.char_length(context) + skipped).alias("loss_start"),
        F.when(role == "assistant", F.char_length(reply) - skipped - len(END)).otherwise(0).alias("loss_length"),
        (F.col("target") == last).alias("complete"))


def read_turns(text: Column) -> Column:
    """The turns of an example: an array of ``role`` and ``text``."""
    parts = F.split(text, END, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.struct(
        F.url_decode(F.substring_index(F.substring(p, 4, 2**31 - 1), "\n", 1)).alias("role"),
        unescape(F.substring(p, F.locate("\n", p) + 1, F.lit(2**31 - 1))).alias("text")))


def read_loss(text: Column, start: Column, length: Column) -> Column:
    """The text under an example's loss mask, as it was before formatting."""
    return unescape(F.substring(text, start + 1, length))


def chat_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them.

    ``n_turns`` and ``turns_sha256`` cover role and text of every turn,
    ``loss_chars`` and ``loss_sha256`` all text that is trained on, and
    ``formatted_chars`` counts the characters of all examples.
    """
    loss = F.struct("example", read_loss(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("loss"))
    turns = read_turns(F.col("text"))
    written = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    each = examples.select(
        "conv_id", loss.alias("loss"), F.char_length("text").cast("long").alias("chars"),
        F.when(F.col("complete"), F.size(turns)).cast("long").alias("n_turns"),
        F.when(F.col("complete"), F.sha2(written, 256)).alias("turns_sha256"))
    talks = each.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["loss"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"))
    return talks.select(
        "conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
