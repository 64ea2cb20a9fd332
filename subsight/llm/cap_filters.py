"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it holds the vectors whose cosine with it exceeds a
bound. Two vectors at a small angle exceed the same filters far more often than
others do. The directions form product codes: a vector is cut into sections
(after a random rotation), each section has a small random code book, and every
combination of one word from each book is a direction. All directions that a
vector exceeds are listed from the sections' inner products, sorted, without
trying the others. Several small codes with rotations of their own need far fewer
filters than a large one, in which some vectors exceed hardly any.

Vectors that share a filter are compared by an 8-bit sketch; those that are near
are gathered, and every pair among them is then verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.components import connected_components
from subsight.llm.group_compare import candidate_edges, compare_in_groups
from subsight.llm.inputs import finite_vector
from subsight.session import checkpoint_root

SLACK = 0.02
#: Inner products of vectors and words that are held at a time.
TOGETHER = 1 << 21
MOST_CODES = 64


@dataclass
class CapFilters:
    """``codes``: for each product code a rotation and two code books of unit vectors,
    for the halves of a rotated vector; ``bound``: the cosine that a vector must exceed."""
    codes: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    bound: float

    @classmethod
    def plan(cls, dimension: int, rows: int, threshold: float = 0.9, target: float = 0.995, per_filter: int = 1000,
             per_code: int = 3, seed: int = 11) -> CapFilters:
        """Filters that each hold about ``per_filter`` of ``rows`` random vectors, in
        codes of which a vector exceeds about ``per_code`` filters each. There are as many
        codes as it takes for two vectors at a cosine of ``threshold`` to share a filter with
        probability ``target``. This is tried out on random pairs. In few dimensions
        more codes may not suffice; then each filter holds more vectors."""
        random = np.random.default_rng(seed)
        dimension += dimension % 2
        left, right = pairs_at(threshold, dimension, 4000, random)
        angles = np.linspace(0, np.pi, 200_001)
        within = np.cumsum(np.sin(angles) ** (dimension - 2))
        within /= within[-1]  # share of random vectors at no more than each angle from a direction
        share = max(min(0.05, per_filter / max(rows, 1)), float(np.interp(np.arccos(threshold), angles, within)))
        while True:
            bound = float(np.cos(np.interp(share, within, angles)))
            words = int(np.ceil(np.sqrt(per_code / share)))
            codes, missed = [], np.ones(len(left), bool)
            while len(codes) < MOST_CODES:
                rotation = np.linalg.qr(random.normal(size=(dimension, dimension)))[0]
                books = (b / np.linalg.norm(b, axis=1, keepdims=True) for b in random.normal(size=(2, words, dimension // 2)))
                codes.append((rotation, *books))
                missed[missed] = ~cls(codes[-1:], bound).shared(left[missed], right[missed])
                if missed.mean() <= (1 - target) / 2:  # half, since the pairs are a small sample
                    return cls(codes, bound)
            share = min(1.0, 2 * share)

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each left unit vector exceeds a filter that the right one exceeds too."""
        return np.array([len(np.intersect1d(a, b, assume_unique=True)) > 0
                         for a, b in zip(self.exceeded(left), self.exceeded(right))], bool)

    def exceeded(self, units: np.ndarray) -> list[np.ndarray]:
        """Numbers of all filters that each unit vector exceeds."""
        found = [self._exceeded(units, *code) for code in self.codes]
        filters = [len(first) * len(second) for _, first, second in self.codes]
        return [np.concatenate([numbers + at for numbers, at in zip(own, np.cumsum([0, *filters]))]) for own in zip(*found)]

    def _exceeded(self, units: np.ndarray, rotation: np.ndarray, first_book: np.ndarray, second_book: np.ndarray) -> list[np.ndarray]:
        half = len(rotation) // 2
        need = self.bound * np.sqrt(2)
        together = max(1, TOGETHER // len(first_book))
        out = []
        for start in range(0, len(units), together):
            turned = units[start:start + together] @ rotation
            first, second = turned[:, :half] @ first_book.T, turned[:, half:] @ second_book.T
            order = np.argsort(-second, axis=1)
            falling = -np.take_along_axis(second, order, axis=1)
            for one, two, places in zip(first, falling, order):
                words = np.flatnonzero(one - two[0] > need)
                counts = np.searchsorted(two, one[words] - need)
                ends = np.cumsum(counts)
                at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
                out.append(np.repeat(words, counts) * len(second_book) + places[at])
        return out


def pairs_at(cosine: float, dimension: int, n: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """``n`` random pairs of unit vectors at the given cosine."""
    left, other = random.normal(size=(2, n, dimension))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    other -= np.einsum("ij,ij->i", left, other)[:, None] * left
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return left, cosine * left + np.sqrt(1 - cosine ** 2) * other


def unit_vectors(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """Vectors of length one in double precision, padded with zeros."""
    out = np.zeros((len(vectors), dimension))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _sketched(payloads: np.ndarray) -> np.ndarray:
    """Unit vectors from 8-bit sketches; their cosines are right to about 0.01."""
    found = np.frombuffer(b"".join(payloads), np.int8).reshape(len(payloads), -1).astype(np.float32)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def link_near_vectors(vectors: DataFrame, vec_id: str, embedding: str, threshold: float = 0.9,
                      target: float = 0.995) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors at a
    cosine of ``threshold`` or more), ``component_id`` (smallest id reachable over
    links, its own included) and ``kept`` (whether that is its own id).

    Two near vectors are found with probability ``target`` at least, however many
    rows there are, and no link is wrong. Vectors that are
    null, empty, all zero or hold null or non-finite numbers link with nothing.
    Shorter vectors count as padded with zeros. Equal vectors link with each
    other; rows that repeat an id count as linked. A null id gets no component."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v"))
    usable = finite_vector(F.col("v")) & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    classes = (rows.where(usable).groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
               .checkpoint())
    n, dimension = classes.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    shared = spark.sparkContext.broadcast(CapFilters.plan(max(dimension, 2), n, threshold, target))
    width = dimension + dimension % 2

    def filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                units = unit_vectors(part["v"].to_numpy(), width)
                lists = shared.value.exceeded(units)
                counts = [len(x) for x in lists]
                steps = 127 / np.abs(units).max(axis=1, keepdims=True)
                sketches = np.round(units * steps).astype(np.int8)
                yield pd.DataFrame({"group": np.concatenate(lists).astype(np.int64), "id": np.repeat(part["rep"].to_numpy(), counts),
                                    "payload": np.repeat(np.array([s.tobytes() for s in sketches], object), counts)})

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", _sketched(a), _sketched(b)) >= threshold - SLACK

    def match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return _sketched(a) @ _sketched(b).T >= threshold - SLACK

    def exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return unit_vectors(a, width) @ unit_vectors(b, width).T >= threshold

    sketches = classes.select("rep", "v").mapInPandas(filters, "group bigint, id bigint, payload binary")
    gathered = connected_components(candidate_edges(sketches, close, match), "id", "other")
    found = compare_in_groups(
        classes.join(gathered.withColumnRenamed("node", "rep"), "rep")
        .select(F.col("component").alias("group"), F.col("rep").alias("id"), F.col("copies").alias("weight"),
                F.lit(True).alias("asks"), F.col("v").alias("payload")), exact).checkpoint()
    return label_rows(rows.withColumn("class", F.when(usable, F.col("v"))), classes.withColumnRenamed("v", "class"), found, vec_id)


def label_rows(rows: DataFrame, classes: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """Brings the links between classes of equal rows back to the rows.

    rows: ``id`` and ``class``; classes: ``class``, ``rep`` (smallest id) and
    ``copies``; found: ``id``, ``other`` and ``links`` between such ids."""
    links = found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    parts = connected_components(found, "id", "other").withColumnRenamed("node", "rep")
    known = (classes.join(links, "rep", "left").join(parts, "rep", "left")
             .select("class", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                     F.coalesce("component", "rep").alias("component")))
    return (rows.join(known, "class", "left")
            .select(F.col("id").alias(name), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(name).eqNullSafe(F.col("component_id"))))
