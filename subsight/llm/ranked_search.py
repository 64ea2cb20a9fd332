"""Ranked word search: the best documents of each query, by a K2-treap.

Terms and documents span a grid; a cell holds what a term adds to the score of a
document, its impact. Each run of documents has its own grid, stored as a quadtree
of the cells that aren't empty, with the largest impact below each of its nodes. A
query descends along the rows of all its terms at once: a range of documents can
score no more than the sum of its nodes' maxima, the most promising ranges are halved
first, and those that can't reach the best documents found so far are left out.

Runs of documents are the partitions of the table, so no posting is shuffled. Only
the best documents of each run and query are brought together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.session import checkpoint_root

#: Words are runs of digits, ASCII letters (A-Z count as a-z) and everything beyond ASCII.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Most documents of one grid.
RUN = 1 << 16
#: Ranges of documents that are halved at a time.
TOGETHER = 256


def terms_of(text: str | None) -> list[bytes]:
    """All words of a text in order, with repeats, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class Treap:
    """A square grid as a quadtree. ``child`` holds for each node, level by level, the
    numbers of its four quarters on the next level (-1: empty), ``top`` the largest
    value below each node; those of the last level are single cells."""
    child: list[np.ndarray]
    top: list[np.ndarray]

    @classmethod
    def build(cls, row: np.ndarray, column: np.ndarray, value: np.ndarray) -> Treap:
        """From the places and values of all cells that aren't empty, each given once."""
        side = int(max(row.max(initial=0), column.max(initial=0))).bit_length()
        place = np.zeros(len(row), np.int64)  # bits of row and column in turn, so that quarters are neighbours
        for bit in range(side):
            place |= (row >> bit & 1) << (2 * bit + 1) | (column >> bit & 1) << (2 * bit)
        order = np.argsort(place)
        place, tops, children = place[order], [value[order]], []
        for _ in range(side):
            first = np.flatnonzero(np.diff(place >> 2, prepend=-1))
            child = np.full((len(first), 4), -1, np.int32)
            child[np.repeat(np.arange(len(first)), np.diff(first, append=len(place))), place & 3] = np.arange(len(place))
            children.append(child)
            tops.append(np.maximum.reduceat(tops[-1], first) if len(first) else tops[-1])
            place = place[first] >> 2
        return cls(children[::-1], tops[::-1])

    def best(self, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and sums of the ``k`` largest sums over the given rows, those above
        0 only; of equal sums the smaller columns come first."""
        depth = len(self.child)
        found, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.top[0]) or not len(rows):
            return found, sums
        # Open ranges of columns for each level: their starts, a node for each row, and their bounds.
        start, node = np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64)
        waiting = {0: (start, node, self._bound(0, node))}
        while waiting:
            level = max(waiting, key=lambda at: (waiting[at][2].max(), at))
            start, node, bound = waiting.pop(level)
            if len(sums) == k:  # the last of the best k may still lose to an equal sum further left
                hopeful = (bound > sums[-1]) | (bound == sums[-1]) & (start < found[-1])
                start, node, bound = start[hopeful], node[hopeful], bound[hopeful]
            if level == depth:
                found, sums = np.concatenate([found, start]), np.concatenate([sums, bound])
                order = np.lexsort((found, -sums))[:k]
                found, sums = found[order], sums[order]
                continue
            if len(start) > TOGETHER:
                order = np.argsort(-bound, kind="stable")
                rest, order = order[TOGETHER:], order[:TOGETHER]
                waiting[level] = start[rest], node[rest], bound[rest]
                start, node = start[order], node[order]
            if not len(start):
                continue
            half = depth - level - 1
            child = self.child[level]
            below = [np.where(node >= 0, child[node, 2 * (rows >> half & 1) + right], -1) for right in (0, 1)]
            node = np.concatenate(below)
            start = np.concatenate([start, start + (1 << half)])
            bound = self._bound(level + 1, node)
            full = bound > 0
            new = start[full], node[full], bound[full]
            if full.any():
                old = waiting.get(level + 1)
                waiting[level + 1] = new if old is None else tuple(map(np.concatenate, zip(old, new)))
        return found, sums

    def _bound(self, level: int, node: np.ndarray) -> np.ndarray:
        return np.where(node >= 0, self.top[level][node], 0).sum(axis=1)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` with terms have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def rank_documents(docs: DataFrame, doc_id: str, text: str, items: DataFrame, item_id: str, item_text: str,
                   k: int = 50) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``. Equal scores go by the smaller id; documents that share no
    term with the item aren't listed.

    A term adds more, the rarer it is and the more often it stands in a document, with a
    limit that short documents reach sooner. Whole texts count. Texts and items that are
    null or have no word match nothing, and neither do rows without an id; rows that
    repeat an item's id add their words to it. Documents that repeat an id are ranked one
    by one. The words of all items go to every task, so the items should be a query set,
    not a corpus."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    words: dict[bytes, int] = {}
    asked: dict[int, set[int]] = {}
    for item in items.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("long"), item_text).toLocalIterator():
        asked.setdefault(item[0], set()).update(words.setdefault(word, len(words)) for word in terms_of(item[1]))
    vocabulary = spark.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for batch in batches:
            out = []
            for doc, text in zip(batch["id"], batch["text"]):
                terms = terms_of(text)
                if terms:
                    times = Counter(filter(None.__ne__, map(known.get, terms)))
                    out.append((doc, len(terms), list(times), list(times.values())))
            yield pd.DataFrame(out, columns=["id", "n", "terms", "times"])

    counted = (docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
               .mapInPandas(count, "id bigint, n bigint, terms array<int>, times array<int>").checkpoint())
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = np.zeros(len(words), np.int64)
    for term, n in holding.toLocalIterator():  # a row for each word of the items at most
        weight[term] = term_weight(documents, n)
    shared = spark.sparkContext.broadcast((weight, {item: np.array(sorted(terms), np.int64) for item, terms in asked.items()}))

    def best_of(run: pd.DataFrame) -> pd.DataFrame:
        weight, asked = shared.value
        run = run.sort_values("id", kind="stable")
        sizes = run["terms"].str.len().to_numpy()
        term, times = (np.concatenate([*run[name], np.empty(0)]).astype(np.int64) for name in ("terms", "times"))
        norm = np.array([50 + 50 * int(n) * documents // length for n in run["n"]], np.int64)
        impact = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(norm, sizes)))
        treap = Treap.build(term, np.repeat(np.arange(len(run)), sizes), impact)
        ids, out = run["id"].to_numpy(), []
        for item, terms in asked.items():
            found, sums = treap.best(terms, k)
            out.append(pd.DataFrame({"item": item, "doc": ids[found], "score": sums}))
        return pd.concat(out)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, size = [], 0
        for batch in batches if shared.value[1] else ():
            for start in range(0, len(batch), RUN):
                part = batch.iloc[start:start + RUN]
                if size + len(part) > RUN:
                    yield best_of(pd.concat(run))
                    run, size = [], 0
                run.append(part)
                size += len(part)
        if size:
            yield best_of(pd.concat(run))

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (counted.mapInPandas(search, "item bigint, doc bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score"))
