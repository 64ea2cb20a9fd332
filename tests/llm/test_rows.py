"""Sharding, source mixing and preference pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from subsight.llm.preferences import format_preferences
from subsight.llm.row_shuffle import RowShuffle, shuffle_into_shards
from subsight.llm.source_mix import leaf_budgets, mix_sources


@pytest.mark.parametrize("rows", [1, 2, 5, 64, 1000, 4097])
def test_shuffle_is_a_permutation(rows):
    shuffle = RowShuffle(rows, seed=3)
    places = shuffle.positions(np.arange(rows))
    assert sorted(places) == list(range(rows))
    assert (shuffle.row_numbers(places) == np.arange(rows)).all()


def test_shards_are_even_and_repeatable(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 700, F.col("id")).alias("key"), F.lit("x").alias("slot"))  # 300 null keys
    runs = [shuffle_into_shards(d, ["key"], 8).toPandas().sort_values("row_number") for d in (df, df.repartition(5))]
    for run in runs:
        sizes = run.groupby("shard")["slot"].agg(["count", "min", "max"])
        assert set(sizes["count"]) == {125} and (sizes["max"] == 124).all() and (sizes["min"] == 0).all()
    known = [run.dropna()[["key", "shard", "slot"]].to_numpy() for run in runs]
    assert (known[0] == known[1]).all()
    assert shuffle_into_shards(df.limit(0), ["key"], 8).count() == 0


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 10.0), ("b", "x", 1000.0), ("b", "z", 0.0 + 1)], "top string, low string, capacity double")
    found = {(r["top"], r["low"]): round(r["budget"], 6) for r in leaf_budgets(leaves, ["top", "low"], {"top": {"b": 3}}, 160).collect()}
    assert found == {("a", "x"): 30, ("a", "y"): 10, ("b", "x"): 119, ("b", "z"): 1}
    found = {(r["top"], r["low"]): round(r["budget"], 6) for r in leaf_budgets(leaves, ["top", "low"], {"low": {"y": 0}}, 400).collect()}
    assert ("a", "y") not in found and found["a", "x"] == 100 and found["b", "x"] == 299


def test_mix_keeps_to_budgets(spark):
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.lit("big")).when(F.col("id") % 30 > 0, F.lit("small")).alias("source"),
                                  F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"), F.lit(1).alias("repeats"))
    mixed = mix_sources(df, "id", "text", {"source": F.col("source")}, {"source": {"small": 2}}, total_share=0.8, epochs=2)
    count = lambda rows, n: {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum(n).alias("n")).collect()}
    words = F.length("text") / 2
    there, taken = count(df, words), count(mixed, words * F.col("repeats"))
    total = 0.8 * sum(there.values())
    assert taken[None] == 2 * there[None]  # has less than its share; the others get the rest by weight
    assert 0 <= (total - taken[None]) * 2 / 3 - taken["small"] < 7 and 0 <= (total - taken[None]) / 3 - taken["big"] < 7
    assert mixed.agg(F.max("repeats")).first()[0] == 2 and mixed.columns == df.columns
    assert mix_sources(df.limit(0), "id", "text", {"source": F.col("source")}, {}).count() == 0


TURNS = "conv_id bigint, turn bigint, role string, text string, prompt string"


def test_preferences_share_the_longest_beginning(spark):
    # Made-up conversations.
    same = [(1, 0, "user", "Hi", "x"), (1, 1, "assistant", "Hello", "x"), (1, 2, "user", "Why?", "x")]
    chosen = same + [(1, 3, "assistant", "So.", "x"), (2, 0, "user", None, "x"), (2, 0, "user", None, "x"), (3, None, None, "?", "x"), (None, 0, "user", "lost", "x")]
    rejected = same[::-1] + [(1, 3, "assistant", "No.", "x"), (1, 4, "user", "Oh", "x"), (2, 0, "user", None, "x")]
    found = {r["conv_id"]: r for r in format_preferences(spark.createDataFrame(chosen, TURNS), spark.createDataFrame(rejected, TURNS),
                                                         "conv_id", "turn", "role", "text").collect()}
    assert set(found) == {1, 2, 3}
    one = found[1]
    assert one["prompt"] == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nWhy?<|end|>\n" and one["prompt_turns"] == 3
    assert [tuple(s) for s in one["chosen"]] == [("<|assistant|>\n", False), ("So.<|end|>\n", True)]
    assert [s["trained"] for s in one["rejected"]] == [False, True, False, False]
    assert found[2]["prompt"] == "<|user|>\n<|end|>\n" and found[2]["chosen"] == found[2]["rejected"] == []
    assert found[3]["prompt"] == "" and found[3]["chosen"][0]["text"] == "<|unknown|>\n" and found[3]["rejected"] == []
