"""Near-duplicate texts: a Jaccard join on word n-grams by a MinHash LSH forest.

Each text is a set of five-word shingles with a row of minhashes, cut into one path
for each of several prefix trees. A tree is kept as a sorted table of paths, so the
texts below a node are neighbours. Texts are first matched by whole paths. Then the
matched beginnings become shorter, step by step, but only at nodes that bring texts
together which aren't linked yet, and no further than the target recall asks.

Texts with equal sets are one class from the start. Candidates whose minhashes
agree well enough are gathered, and every pair among them is verified exactly on
the shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.cap_filters import label_rows
from subsight.llm.components import connected_components
from subsight.llm.group_compare import Match, candidate_edges, compare_in_groups
from subsight.session import checkpoint_root

_random = np.random.default_rng(5)
#: Bytes of a word: digits, lower-case letters and everything beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
BYTE_VALUES = _random.integers(1, 1 << 63, size=256, dtype=np.uint64)
PLACE_VALUES = _random.integers(1, 1 << 62, size=1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SLICE = 1 << 22
TREES, DEPTH = 14, 7
#: Minhashes by which a matched beginning becomes shorter at a time.
SHORTENED_BY = 2
#: Bytes of a path for each minhash.
STEP = 2
#: Agreement of minhashes by which a true pair stays below the threshold less than once in a million.
SLACK = 0.2


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: the sum over its bytes of values that depend on byte and place."""
    padded = np.zeros(len(data) + 2, bool)
    padded[1:-1] = inside = IS_WORD[data]
    edges = (padded[1:] != padded[:-1]).nonzero()[0]
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    first = sizes.cumsum() - sizes
    place = np.arange(first[-1] + sizes[-1]) - first.repeat(sizes)
    return np.add.reduceat(BYTE_VALUES[data[inside]] * PLACE_VALUES[place & 1023], first)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words of the whole
    lower-cased text. A shorter text is one shingle of all its words, or of its
    characters if it has no word; a null or empty text has none."""
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    parts, start = [], 0
    while start < len(data):  # slices end between words, unless a word is longer than a slice
        end = min(start + SLICE, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~IS_WORD[data[start:end]])
            end = start + int(gaps[-1]) + 1 if len(gaps) else end
        parts.append(_word_hashes(data[start:end]))
        start = end
    words = np.concatenate(parts) if len(parts) > 1 else parts[0]
    if not len(words):
        words = np.array([xxhash.xxh3_64_intdigest(data)], np.uint64)
    mixed = np.zeros(max(1, len(words) - size + 1), np.uint64)
    for i in range(min(size, len(words))):
        mixed = (mixed ^ words[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    first = np.ones(len(mixed), bool)
    np.not_equal(mixed[1:], mixed[:-1], out=first[1:])
    return mixed[first]


FACTORS = _random.integers(0, 1 << 31, size=(TREES * DEPTH, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhashes(found: np.ndarray) -> np.ndarray:
    """The minhashes of a set that is not empty, one for each factor."""
    values = (found >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 2048):
        np.minimum(out, (values[start:start + 2048] * FACTORS).min(axis=1), out=out)
    return out


def matched_prefix(threshold: float, target: float) -> int:
    """Where shortening ends: the longest beginning at which a pair of similarity
    ``threshold`` shares one in at least one tree with probability ``target``."""
    prefix = DEPTH
    while prefix > 1 and 1 - (1 - threshold ** prefix) ** TREES < target:
        prefix -= 1
    return prefix


def join_forest(texts: DataFrame, close: Callable, match: Match, shortest: int) -> DataFrame:
    """Texts that belong together by their sketches, as ``node`` and ``component``.

    texts: ``id``, ``sketch`` and ``paths``, one for each tree. The sketches of all texts
    below a common node of ``shortest`` steps or more are compared, unless longer paths have joined them already."""
    beginning = lambda steps: F.xxhash64(F.substring("path", 1, 1 + STEP * steps))
    paths = texts.select("id", F.explode("paths").alias("path")).withColumn("group", beginning(shortest))
    shared = paths.groupBy("group").count().where("count > 1").select("group")
    forest = paths.join(shared, "group").select("path", "id").orderBy("path").checkpoint()
    links = joined = None
    for steps in sorted({shortest, *range(DEPTH, shortest, -SHORTENED_BY)}, reverse=True):
        rows = forest.select(beginning(steps).alias("group"), "id")
        if joined is None:
            rows = rows.withColumn("component", F.col("id"))
        else:
            rows = rows.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        unlinked = rows.groupBy("group").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("group")
        sketches = rows.join(unlinked, "group").join(texts.select("id", F.col("sketch").alias("payload")), "id").select("group", "id", "payload")
        found = candidate_edges(sketches, close, match)
        links = found if joined is None else found.union(joined)
        joined = connected_components(links, *links.columns)
    return joined


def jaccard_at_least(threshold: float):
    """Compares two blocks of shingle sets, stored as bytes, exactly."""
    def match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in (*left, *right)]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, value, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = n[value] > 1
        value, owner = np.unique(value[shared], return_inverse=True)[1], owner[shared]
        common = np.zeros((len(left), len(right)), np.float32)
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        for start in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
            a, b = np.searchsorted(value, [start, start + 4096])
            present = np.zeros((len(sets), 4096), np.float32)
            present[owner[a:b], value[a:b] - start] = 1
            common += present[:len(left)] @ present[len(left):].T
        union = sizes[:len(left), None] + sizes[len(left):] - common
        return common >= threshold * union - 1e-9
    return match


def link_near_texts(docs: DataFrame, doc_id: str, text: str, threshold: float = 0.8, target: float = 0.995) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_links`` (other texts at a
    Jaccard similarity of ``threshold`` or more), ``component_id`` (smallest id
    reachable over links, its own included) and ``kept`` (whether that is its own).

    Equal texts always link, however many there are. Null and empty texts link
    with nothing. Rows that repeat an id count as linked; a null id gets no
    component."""
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf("class binary, sketch binary, paths array<binary>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch:
                found = shingles(text)
                if not len(found):
                    out.append((None, None, None))
                    continue
                hashes = minhashes(found)
                paths = [bytes([tree]) + row.tobytes() for tree, row in enumerate(hashes.astype(">u2").reshape(TREES, DEPTH))]
                out.append((xxhash.xxh3_128_digest(found.tobytes()), hashes.astype(np.uint8).tobytes(), paths))
            yield pd.DataFrame(out, columns=["class", "sketch", "paths"])

    signed = docs.select(F.col(doc_id).cast("long").alias("id"), sign(F.col(text)).alias("s")).select("id", "s.*").checkpoint()
    known = signed.where("class is not null and id is not null")
    classes = (known.groupBy("class").agg(F.count("*").alias("copies"), F.min_by(F.struct(F.col("id").alias("rep"), "sketch", "paths"), "id").alias("r"))
               .select("class", "copies", "r.*").checkpoint())
    leaders = classes.select(F.col("rep").alias("id"), "sketch", "paths")
    classes = classes.select("class", "rep", "copies")

    def agreement(a: np.ndarray) -> np.ndarray:
        return np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (agreement(a) == agreement(b)).mean(axis=1) >= threshold - SLACK

    def match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = agreement(a), agreement(b)
        equal = np.zeros((len(a), len(b)), np.uint8)
        for x, y in zip(a.T, b.T):
            equal += x[:, None] == y
        return equal >= (threshold - SLACK) * a.shape[1]

    gathered = join_forest(leaders, close, match, matched_prefix(threshold, target))

    @F.pandas_udf("binary")
    def as_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text).tobytes() for text in texts], dtype=object)

    members = classes.join(gathered.withColumnRenamed("node", "rep"), "rep").select("rep", "copies", "component")
    texts = docs.select(F.col(doc_id).cast("long").alias("rep"), F.col(text).alias("text")).where("length(text) > 0")
    found = compare_in_groups(
        texts.join(members, "rep").select(F.col("component").alias("group"), F.col("rep").alias("id"),
                                          F.col("copies").alias("weight"), F.lit(True).alias("asks"),
                                          as_set("text").alias("payload")), jaccard_at_least(threshold)).checkpoint()
    return label_rows(signed.select("id", "class"), classes, found, doc_id)
