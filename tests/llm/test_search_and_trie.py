"""Ranked search and the trie of conversations against brute-force versions, on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from subsight.llm import prefix_trie, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs, items, k):
    """Every document scored for every item, as the formula states it."""
    counts = [(i, Counter(words(text))) for i, text in docs if i is not None and words(text)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(word for _, c in counts for word in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(words(text)) if w in c)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("run", [1 << 16, 37])
def test_ranked_documents_match_brute_force(spark, monkeypatch, run):
    monkeypatch.setattr(ranked_search, "RUN", run)
    monkeypatch.setattr(ranked_search, "TOGETHER", 5)
    own = random.Random(1)
    vocabulary = [f"W{i}" for i in range(60)] + ["Éa", "été", "日本", "x9"]
    text = lambda n: "; ".join(own.choices(vocabulary, range(64, 0, -1), k=n))
    docs = [(i, text(own.randint(1, 60)), "x") for i in range(300)] + [(300 + i, "W1 w2 W3", "x") for i in range(150)]
    docs += [(900, None, "x"), (901, "", "x"), (902, " -- ", "x"), (None, "w1", "x"), (903, "w1 w50 " * 30_000, "x")]
    items = [(1, text(5)), (2, text(40)), (3, "w1 w1 w2"), (4, None), (5, "unknown"), (6, "w63"), (None, "w1")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, score string").repartition(3)
    found = ranked_search.rank_documents(df, "doc_id", "text", spark.createDataFrame(items, "item_id bigint, text string"), "item_id", "text", k=20)
    assert {tuple(r) for r in found.collect()} == best_documents([d[:2] for d in docs], [i for i in items if i[0]], 20)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    search = lambda d, i: ranked_search.rank_documents(d, "doc_id", "text", i, "item_id", "text").count()
    assert (search(docs.limit(0), items), search(docs, items.limit(0)), search(docs, items)) == (0, 0, 1)


def trie(turns, base, head):
    """All beginnings of the rebuilt conversations, held in memory."""
    stored = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            role, text = role or "", text or ""
            stored[conv].append((turn is not None, turn or 0, hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest(), (role, text)))
    stored = {conv: [x[3] for x in sorted(rows)] for conv, rows in stored.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, own in stored.items():
        rebuilt = tuple(stored.get(base(conv), [])[:head(conv)] + own[head(conv):])
        for depth in range(len(rebuilt) + 1):
            members[rebuilt[:depth]].append(conv)
        ends[rebuilt].append(conv)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = sum(len(m) == len(node) + 1 for m in below)
        leaves = sum(not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in below) for m in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        listed = ",".join(map(str, sorted(ends[node]))).encode()
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, leaves, saved,
                 hashlib.sha256(listed).hexdigest()))
    return out


def test_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LISTED", 7)
    own = random.Random(2)
    turns = [(conv, turn, own.choice(["user", "assistant"]) if turn else "user", own.choice(["a", "b", "été"]) if turn else "a")
             for conv in range(60) for turn in range(own.randint(1, 7)) if conv % 15]
    turns += [(conv, turn, "user", "same") for conv in range(100, 140) for turn in range(3)]  # a large group of copies
    turns += [(200, turn, "user", str(turn)) for turn in range(150)]  # a very long conversation
    # Made up: turns without number, role or text, repeated rows, and a row without id.
    turns += [(201, None, None, None), (201, 1, "user", None), (201, 1, "user", None), (201, 1, "a", "x"), (None, 0, "user", "a"), (202, 0, "", "")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id bigint, turn bigint, role string, text string, depth string")
    conv = F.col("conv")
    found = prefix_trie.build_trie(df, "conv_id", "turn", "role", "text", conv - conv % 5, conv * 7 % 5)
    assert {tuple(r) for r in found.collect()} == trie(turns, lambda c: c - c % 5, lambda c: c * 7 % 5)
    assert prefix_trie.build_trie(df.limit(0), "conv_id", "turn", "role", "text", conv, F.lit(0)).count() == 0


def test_equal_fingerprints_are_told_apart(spark, monkeypatch):
    """With a tiny prime nearly all fingerprints collide at first, and others are taken."""
    seeds = []
    plain = prefix_trie._beginnings

    def clashing(turns, base, head, seed):
        seeds.append(seed)
        found = plain(turns, base, head, seed)
        return found if seed > 1 else found.withColumns({f"print{i}": F.lit(0).cast("long") for i in range(prefix_trie.PARTS)})

    monkeypatch.setattr(prefix_trie, "_beginnings", clashing)
    turns = [(1, 0, "user", "a"), (2, 0, "user", "b")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    found = prefix_trie.build_trie(df, "conv_id", "turn", "role", "text", F.col("conv"), F.lit(0))
    assert {tuple(r) for r in found.collect()} == trie(turns, lambda c: c, lambda c: 0) and seeds == [1, 2]
