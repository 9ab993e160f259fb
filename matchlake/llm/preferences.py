"""Preference pairs rendered for training.

A chosen and a rejected conversation share their first turns.  The longest common
prefix is rendered once, as the prompt; the rest of either conversation becomes a
completion, cut into segments of which only assistant text is to be learned.

Built-in functions only.  Null roles and texts count as equal to null and render as
empty text.  A pair without turns has an empty prompt and no segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def conversations(turns: DataFrame) -> DataFrame:
    """conv_id and turns (array of role, text), one row per conversation of conv_id, turn, role, text.

    Turns stand in order of their number; repeated rows count once.  Turns without
    a conversation id belong to no conversation and are left out.
    """
    distinct = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return distinct.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END + "\n"))


def render(turns: Column) -> Column:
    """All turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def masked_segments(turns: Column) -> Column:
    """Segments (text, learned) of a completion: learned is true for what an assistant says."""
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    said = lambda t: F.coalesce(t["role"] == "assistant", F.lit(False))
    return F.flatten(F.transform(turns, lambda t: F.array(segment(_head(t), F.lit(False)), segment(_body(t), said(t)))))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns in the longest common prefix."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    parting = F.array_position(same, False)
    return F.when(parting > 0, parting - 1).otherwise(F.size(same)).cast("int")


def preference_examples(pairs: DataFrame) -> DataFrame:
    """pair_id, prompt_turns, prompt, chosen, rejected, usable from pairs (pair_id, chosen, rejected).

    usable is false if either side has nothing to learn, as when one conversation
    begins the other or both are the same.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    held = pairs.select("pair_id", F.coalesce("chosen", none).alias("c"), F.coalesce("rejected", none).alias("r"))
    split = held.withColumn("prompt_turns", common_turns(F.col("c"), F.col("r")))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))
    emitted = split.select(
        "pair_id",
        "prompt_turns",
        render(F.slice("c", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        masked_segments(rest(F.col("c"))).alias("chosen"),
        masked_segments(rest(F.col("r"))).alias("rejected"),
    )
    return emitted.withColumn("usable", F.exists("chosen", lambda s: s["learned"]) & F.exists("rejected", lambda s: s["learned"]))
