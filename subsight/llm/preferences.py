"""Preference pairs for training: one prompt and two masked completions.

A chosen and a rejected conversation usually begin with the same turns. These are
rendered once, as the prompt; the turns after them become the two completions.
Each completion is a list of segments, and only what the assistant wrote (with the
mark that ends its turn) is to be trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def _segments(turns: Column) -> Column:
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(_head(t), F.lit(False)), segment(_body(t), t["role"] == "assistant"))))


def format_preferences(chosen: DataFrame, rejected: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation id: ``conv_id``, ``prompt_turns`` (length of the
    longest common beginning), ``prompt``, and ``chosen`` and ``rejected``, each a
    list of segments ``text`` and ``trained``. Joined, prompt and segments give
    the whole rendered conversation.

    Both inputs have one row per turn. Rows without an id are left out. Turns
    without a number come last; several with one number follow by role and text,
    and exact repeats count once. A null role is rendered as "unknown", a null
    text as empty. Equal conversations give two empty completions, and an id that
    only one side has gives an empty prompt and an empty completion for the other.
    A conversation becomes one row, so it has to fit in memory."""
    def side(df: DataFrame, first: bool) -> DataFrame:
        return df.where(F.col(conv_id).isNotNull()).select(
            F.col(conv_id).alias("conv_id"), F.lit(first).alias("first"),
            F.struct(F.col(turn).isNull().alias("late"), F.col(turn).cast("long").alias("turn"),
                     F.coalesce(F.col(role), F.lit("unknown")).alias("role"),
                     F.coalesce(F.col(text), F.lit("")).alias("text")).alias("at"))

    listed = lambda mine: F.array_sort(F.array_distinct(F.collect_list(F.when(mine, F.col("at")))))
    both = side(chosen, True).union(side(rejected, False)).groupBy("conv_id").agg(
        listed(F.col("first")).alias("a"), listed(~F.col("first")).alias("b"))
    said = lambda turns: F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    both = both.select("conv_id", said(F.col("a")).alias("a"), said(F.col("b")).alias("b"))
    shorter = F.least(F.size("a"), F.size("b"))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    first_change = F.get(F.filter(places, lambda i: F.get(F.col("a"), i) != F.get(F.col("b"), i)), F.lit(0))
    both = both.withColumn("n", F.coalesce(first_change, shorter))
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n")), lambda t: F.concat(_head(t), _body(t))), "")
    rest = lambda turns: _segments(F.slice(turns, F.col("n") + 1, F.size(turns)))
    return both.select("conv_id", F.col("n").alias("prompt_turns"), prompt.alias("prompt"),
                       rest("a").alias("chosen"), rest("b").alias("rejected"))
