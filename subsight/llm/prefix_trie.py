"""Trie of the common beginnings of conversations that borrow their first turns.

A conversation may begin with the first turns of another one, its base, and go on
with its own. Beginnings are compared by fingerprints that can be joined: that of a
sequence is a sum of its turns' hashes, each times a power for its place, so the
fingerprint of a base's head and of a conversation's own turns give that of the
rebuilt conversation, without building it. Turns are referred to by their SHA-256;
texts are read once and never shuffled. Every group of equal fingerprints is then
verified: all its members must have the same last turn and the same beginning before it.

Sums over the nodes below a node need no walk through the tree. Each node is counted
at one of its conversations, and a conversation's counts from some depth on are passed
to the nodes that it runs through.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.sequence import running_totals
from subsight.session import checkpoint_root

#: Fingerprints are taken modulo this prime, several at once with bases of their own.
PRIME = (1 << 31) - 1
PARTS = 3
KEY = ["depth", *(f"print{i}" for i in range(PARTS))]
ABOVE = ["depth_above", *(f"above{i}" for i in range(PARTS))]
#: Ids of conversations that are listed together in one row.
LISTED = 4096


def power(base: int, exponent: Column) -> Column:
    """``base`` to a column's power, modulo the prime, for exponents below 2^31."""
    factors = [pow(base, 1 << bit, PRIME) for bit in range(31)]
    return reduce(lambda done, bit: done * F.when(exponent.bitwiseAND(F.lit(1 << bit).cast("long")) != 0, F.lit(factors[bit])).otherwise(F.lit(1))
                  % PRIME, range(31), F.lit(1).cast("long"))


def _beginnings(turns: DataFrame, base: Column, head: Column, seed: int) -> DataFrame:
    """A row for each beginning of each rebuilt conversation, the empty one included:
    its fingerprint and that of the beginning before it, its last turn's hash and size,
    and whether the conversation ends there. turns: ``conv``, ``place`` (from 1), ``said``, ``bytes``."""
    parts = range(PARTS)
    bases = [int(b) for b in np.random.default_rng(seed).integers(1 << 20, PRIME, PARTS)]
    terms = [(F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "said"), F.lit(PRIME)) * power(bases[i], F.col("place")) % PRIME).alias(f"term{i}")
             for i in parts]
    known = running_totals(turns.select("conv", "place", "said", "bytes", *terms), "conv", ["place"], [f"term{i}" for i in parts])
    known = known.withColumn("head", head).checkpoint()
    own = known.groupBy("conv", "head").agg(
        F.count("*").alias("n"), *[F.sum(F.when(F.col("place") <= F.col("head"), F.col(f"term{i}")).otherwise(0)).alias(f"own{i}") for i in parts])
    borrowed = (own.select(F.col("conv").alias("by"), base.alias("conv"), F.col("head").alias("most"))
                .join(known.drop("head"), "conv").where("place <= most"))
    heads = borrowed.groupBy(F.col("by").alias("conv")).agg(
        F.count("*").alias("taken"), *[F.sum(f"term{i}").alias(f"head{i}") for i in parts])
    joined = own.join(heads, "conv", "left").na.fill(0, ["taken", *(f"head{i}" for i in parts)]).withColumn(
        "length", F.col("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0)))

    def row(conv: Column, depth: Column, last: Column, term: list[Column], total: list[Column], said: Column, size: Column) -> list[Column]:
        return [conv.alias("conv"), last.alias("ends"), said.alias("said"), size.cast("long").alias("bytes"),
                depth.cast("long").alias("depth"), *[F.pmod(total[i], F.lit(PRIME)).alias(f"print{i}") for i in parts],
                (depth - 1).cast("long").alias("depth_above"), *[F.pmod(total[i] - term[i], F.lit(PRIME)).alias(f"above{i}") for i in parts]]

    none = [F.lit(0).cast("long")] * PARTS
    roots = joined.select(row(F.col("conv"), F.lit(0), F.col("length") == 0, none, none, F.unhex(F.lit("")), F.lit(0)))
    ends = joined.select(F.col("conv").alias("by"), "length")
    first = borrowed.join(ends, "by").select(row(
        F.col("by"), F.col("place"), F.col("place") == F.col("length"), [F.col(f"term{i}") for i in parts],
        [F.col(f"cum_term{i}") for i in parts], F.col("said"), F.col("bytes")))
    # A base with too few turns moves the own turns forward: their powers are divided by the difference.
    back = [power(pow(b, -1, PRIME), F.col("head") - F.col("taken")) for b in bases]
    moved = [back[i] * F.col(f"term{i}") % PRIME for i in parts]
    total = [F.col(f"head{i}") + back[i] * F.pmod(F.col(f"cum_term{i}") - F.col(f"own{i}"), F.lit(PRIME)) % PRIME for i in parts]
    depth = F.col("place") - F.col("head") + F.col("taken")
    rest = known.where("place > head").drop("head").join(joined, "conv").select(
        row(F.col("conv"), depth, depth == F.col("length"), moved, total, F.col("said"), F.col("bytes")))
    return roots.union(first).union(rest).checkpoint()


def _listed(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids in ``conv`` for each node: decimal, ascending, joined by commas.
    Ids are listed in rows of bounded length, which one task hashes one after the other."""
    rows = (ends.groupBy(*KEY, F.floor(F.col("conv") / LISTED).alias("part"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda i: i.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_key, state = None, None
        for batch in batches:
            done = []
            for *key, ids in batch[[*KEY, "ids"]].itertuples(index=False, name=None):
                if key == open_key:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((*open_key, state.hexdigest()))
                open_key, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if state:
            yield pd.DataFrame([(*open_key, state.hexdigest())], columns=[*KEY, "ends_sha256"])

    return (rows.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids")
            .mapInPandas(digest, ", ".join(f"{name} bigint" for name in KEY) + ", ends_sha256 string"))


def build_trie(turns: DataFrame, conv_id: str, turn: str, role: str, text: str, base: Column, head: Column) -> DataFrame:
    """One row for each distinct beginning (role and text of the first ``depth`` turns)
    of the rebuilt conversations, all numbers long: ``conv_id``, the smallest conversation
    that begins so; ``depth``; ``parent_conv_id``, the ``conv_id`` of the beginning one
    turn shorter (null for the empty one); ``n_convs``, the conversations that begin so;
    ``n_children``, beginnings one turn longer; ``n_leaves``, those below (or this one)
    that no conversation continues; ``saved_tokens``, the bytes of text that needn't be
    stored again, here and below; and ``ends_sha256``, a digest of the ids of the
    conversations that are over here.

    ``base`` and ``head`` are columns made from the column ``conv``, an id: which
    conversation lends its first turns, and how many. They replace as many own turns. A
    base with fewer turns lends all, a missing one none.

    Turns go by number, those without one first, and equal numbers by content. A null
    role or text counts as empty; repeated rows are turns of their own. Rows without an
    id are left out. An empty table has no beginnings at all."""
    checkpoint_root(turns.sparkSession)
    who, what = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role, text))
    said = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("turn"), F.lit(1).alias("one"),
        F.unhex(F.sha2(F.concat(F.length(who).cast("string"), F.lit(":"), who, what), 256)).alias("said"),
        F.octet_length(what).alias("bytes"))
    placed = running_totals(said, "conv", ["turn", "said"], ["one"]).withColumnRenamed("cum_one", "place").checkpoint()
    for seed in itertools.count(1):
        all_rows = _beginnings(placed, base, head.cast("long"), seed)
        before = F.struct(*ABOVE, "said")
        nodes = all_rows.groupBy(*KEY).agg(
            F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
            F.min(before).alias("before"), F.max(before).alias("after")).checkpoint()
        if nodes.where("before != after").isEmpty():  # else two beginnings share a fingerprint: take others
            break
    nodes = nodes.select("*", "before.*").drop("before", "after", "said")
    below = nodes.where("depth > 0").groupBy(*[F.col(a).alias(k) for a, k in zip(ABOVE, KEY)]).agg(F.count("*").alias("n_children"))
    counted = nodes.join(below, KEY, "left").na.fill(0, ["n_children"]).select(
        "conv", "depth", "n_children", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    rows = all_rows.select("conv", *KEY).join(counted, ["conv", "depth"], "left").withColumn("up", -F.col("depth"))
    sums = running_totals(rows, "conv", ["up"], ["saved", "leaf"]).groupBy(*KEY).agg(
        F.max("n_children").alias("n_children"), F.sum("cum_leaf").alias("n_leaves"), F.sum("cum_saved").alias("saved_tokens"))
    root = nodes.where("depth = 0").select("conv").first()
    above = nodes.where("depth > 0").select(*[F.col(k).alias(a) for k, a in zip(KEY, ABOVE)], F.col("conv").alias("over"))
    parent = F.when(F.col("depth") == 1, F.lit(root and root[0]).cast("long")).otherwise(F.col("over"))
    return (nodes.join(above, ABOVE, "left").join(sums, KEY).join(_listed(all_rows.where("ends")), KEY, "left")
            .select(F.col("conv").alias("conv_id"), "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
