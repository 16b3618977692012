"""Preference pairs as training text: a shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gather_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``(id, turns)``: each conversation's turns in order as structs of role and text.

    Turns without a number come first; equal numbers are ordered by role and text.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy(id_column).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _role(turn: Column) -> Column:
    return F.coalesce(turn["role"], F.lit("unknown"))


def _text(turn: Column) -> Column:
    """The turn's text, in which nothing can pass for a marker."""
    return F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))


def render(turns: Column) -> Column:
    """Turns as one text: ``<|role|>``, the text and ``<|end|>``, a line each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), _role(t), F.lit("|>\n"), _text(t),
                                                              F.lit("\n<|end|>\n"))), "")


def masked(turns: Column, learn_role: str = "assistant") -> Column:
    """Turns as segments ``(text, learn)`` that join to their rendering.

    Only what the assistant says is learned, with its end marker; headers and
    other roles' turns are context.
    """
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit("<|"), _role(t), F.lit("|>\n")).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(_text(t), F.lit("\n<|end|>\n")).alias("text"), (_role(t) == learn_role).alias("learn")))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt``, ``prompt_turns`` and both conversations as masked completions.

    ``chosen`` and ``rejected`` hold arrays of turns (structs of role and text).
    Their longest common run of leading turns is rendered once as the prompt;
    what follows becomes a list of segments. Turns are equal if role and text
    are, null equalling null. A null conversation counts as empty. If one
    conversation is the start of the other, its completion is empty. Other
    columns stay; existing ``prompt`` and ``prompt_turns`` are replaced.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    one, two = F.coalesce(F.col(chosen), none), F.coalesce(F.col(rejected), none)
    differs = F.transform(one, lambda turn, i: ~turn.eqNullSafe(F.get(two, i)))
    first = F.array_position(differs, True)
    shared = F.when(first > 0, first - 1).otherwise(F.size(one)).cast("int")
    rest = lambda turns: F.slice(turns, F.col("prompt_turns") + 1, F.size(turns))
    return (pairs.withColumn("prompt_turns", shared).withColumn("prompt", render(F.slice(one, 1, F.col("prompt_turns"))))
            .withColumns({chosen: masked(rest(one)), rejected: masked(rest(two))}))
