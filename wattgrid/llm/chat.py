"""Chat formatting with Spark expressions.

The turns of a conversation become one training string: adjacent turns of one
role share a block, and a loss mask gives the places of the assistant's texts.

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

A text may itself hold such marks. ``<|`` inside texts is written ``<\\|``, and
``<\\|`` gets one more backslash, so every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import let, running_totals

START, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
ROLE_BREAK = "<|im_br|>"  # stands for a line feed inside a role name
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def blocks(turns: Column) -> Column:
    """Sorted turns with adjacent ones of the same role merged: an array of (role, texts)."""
    def cut(ts: Column) -> Column:
        changes = F.transform(ts, lambda t, i: F.when((i == 0) | (t["role"] != F.get(ts, i - 1)["role"]), i))
        return let(F.filter(changes, lambda i: i.isNotNull()), lambda starts: F.transform(starts, lambda at, k: F.struct(
            F.get(ts, at)["role"].alias("role"),
            F.slice(ts, at + 1, F.coalesce(F.get(starts, k + 1), F.size(ts)) - at)["text"].alias("texts"))))

    return let(turns, cut)


def pieces(merged: Column) -> Column:
    """One struct per turn: the marks before its text, the text, the marks after it."""
    def of_block(b: Column) -> Column:
        return F.transform(b["texts"], lambda t, i: F.struct(
            F.when(i == 0, F.concat(F.lit(START), b["role"], F.lit("\n"))).otherwise(F.lit(NEXT)).alias("before"),
            t.alias("text"),
            F.when(i == F.size(b["texts"]) - 1, F.lit(END)).otherwise(F.lit("")).alias("after"),
            (b["role"] == LEARNED_ROLE).alias("learned")))

    return F.flatten(F.transform(merged, of_block))


def loss_spans(parts: Column) -> Column:
    """Start and length, in characters of the formatted string, of every text to learn."""
    ends = running_totals(F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["text"]) + F.length(p["after"])))
    spans = let(ends, lambda e: F.transform(parts, lambda p, i: F.when(p["learned"], F.struct(
        (F.get(e, i) - F.length(p["after"]) - F.length(p["text"])).alias("start"), F.length(p["text"]).alias("length")))))
    return F.filter(spans, lambda s: s.isNotNull())


def formatted(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss``, from columns conv_id, turn, role, text.

    Turns are ordered by ``turn``; equal ones by role and text, and null ones come
    first. A null role or text counts as empty; repeated rows stay repeated.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conv_id", pieces(blocks(F.col("turns"))).alias("parts"))
            .select("conv_id", F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
                    loss_spans(F.col("parts")).alias("loss")))


def turns_of(text: Column) -> Column:
    """The turns of a formatted string, as an array of (role, text)."""
    def of_block(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        name = unescaped(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda t: F.struct(name.alias("role"), unescaped(t).alias("text")))

    found = F.split(text, r"<\|im_start\|>")
    return F.flatten(F.transform(F.slice(found, 2, F.size(found)), of_block))


def learned_text(text: Column, loss: Column) -> Column:
    """Everything under the loss mask, as it stood in the conversation."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(text, s["start"] + 1, s["length"]))), "")


def digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of what the formatted strings give when read back."""
    read = chats.select("conv_id", turns_of(F.col("formatted")).alias("turns"),
                        learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
