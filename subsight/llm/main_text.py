"""The main text of web pages, by boosted trees over the nodes of a page.

For each node the trees estimate whether it holds any of the main text, from its tag and
names, how dense its text and links are, and how it compares with its neighbours. A page
is then decoded as a whole: of all choices in which nothing is kept inside a dropped node,
the likeliest is taken.

The trees learn from invented pages whose main text is known (``page_layouts``), so a page
gives the same text whatever other pages are in the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.page_layouts import MARK, LayoutWriter
from subsight.llm.page_tree import Page, name_parts

#: Characters of pages that are read before their nodes are judged together.
TOGETHER = 1 << 21
#: Decisions on the way from a tree's root to a leaf, at most.
DEPTH = 5


@dataclass
class LayoutModel:
    """``names``: what each tag and name says about main text. The trees are stored node
    by node: ``figure`` and ``bound`` decide between the next node and ``other``; a leaf
    leads to itself and has a ``value``. ``roots`` are the first nodes."""
    names: dict[str, float]
    roots: np.ndarray
    figure: np.ndarray
    bound: np.ndarray
    other: np.ndarray
    value: np.ndarray
    depth: int = DEPTH

    @classmethod
    def from_description(cls, names: dict[str, float], described: str, weights: list[float]) -> LayoutModel:
        """From the text in which Spark describes its trees, one line for each branch and leaf."""
        roots, figure, bound, other, value, open_branches = [], [], [], [], [], []
        for line in described.splitlines():
            if "Tree" in line and "weight" in line:
                roots.append(len(figure))
            elif found := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
                open_branches.append(len(figure))
                figure.append(int(found[1])), bound.append(float(found[2])), other.append(-1), value.append(0.0)
            elif "Else" in line:
                other[open_branches.pop()] = len(figure)
            elif "Predict" in line:
                other.append(len(figure))
                figure.append(0), bound.append(-np.inf), value.append(float(line.split(":")[1]) * weights[len(roots) - 1])
        return cls(names, np.array(roots), np.array(figure), np.array(bound), np.array(other), np.array(value))

    def margins(self, figures: np.ndarray) -> np.ndarray:
        """Log-odds that each node holds main text."""
        flat, row = figures.ravel(), np.arange(0, figures.size, figures.shape[1])
        total = np.zeros(len(figures))
        for root in self.roots:
            at = np.full(len(figures), root)
            for _ in range(self.depth):
                at = np.where(flat[row + self.figure[at]] <= self.bound[at], at + 1, self.other[at])
            total += self.value[at]
        return 2 * total


def score_names(page: Page, known) -> list[float]:
    return [known(*element) if element[0] else 0.0 for element in page.element]


def name_scores(names: dict[str, float]):
    """What the names of an element say together; the answers are kept, since pages repeat them."""
    return lru_cache(1 << 14)(lambda tag, attributes: sum(names.get(part, 0.0) for part in name_parts(tag, attributes)))


def kept_text(page: Page, margin: list[float]) -> str:
    """The text of the likeliest choice of nodes. Leaving a node out leaves out all below it."""
    gain = list(margin)
    for node in range(len(gain) - 1, 0, -1):
        if gain[node] > 0:
            gain[page.parent[node]] += gain[node]
    kept, texts = [True] * len(gain), []
    for node in range(1, len(gain)):
        kept[node] = gain[node] > 0 and kept[page.parent[node]]
        if kept[node] and page.text[node] is not None:
            texts.append(page.text[node])
    return " ".join(texts)


def _examples(spark: SparkSession, pages: int, seed: int, schema: str, rows) -> DataFrame:
    """``rows`` of each invented page and of whether its nodes hold main text."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"]:
                page = Page.parse(LayoutWriter(seed * 1_000_003 + int(number)).page())
                holds = np.array([text is not None and MARK in text for text in page.text], int)
                upto = np.concatenate([[0], holds.cumsum()])
                yield rows(page, (upto[page.end] > upto[:-1]).astype(float))

    return spark.range(pages).repartition(8, "id").mapInPandas(read, schema)


def learn_layouts(spark: SparkSession, pages: int = 1500, trees: int = 20, seed: int = 1) -> LayoutModel:
    """Learns from ``pages`` invented pages."""
    def named(page: Page, holds: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame([(part, y) for element, y in zip(page.element, holds) if element[0] for part in name_parts(*element)],
                            columns=["name", "holds"])

    counts = _examples(spark, pages, seed, "name string, holds double", named).groupBy("name").agg(F.sum("holds"), F.count("*")).collect()
    names = {name: float(np.log((held + 1) / (n - held + 1))) for name, held, n in counts}  # as many as the layouts know

    def judged(page: Page, holds: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"holds": holds, "figures": list(page.figures(score_names(page, name_scores(names))))})

    rows = _examples(spark, pages, seed + 1, "holds double, figures array<double>", judged)
    rows = rows.select("holds", array_to_vector("figures").alias("figures")).cache()
    model = GBTClassifier(featuresCol="figures", labelCol="holds", maxIter=trees, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(rows)
    rows.unpersist()
    return LayoutModel.from_description(names, model.toDebugString, list(model.treeWeights))


def extract_text(pages: DataFrame, html: str, model: LayoutModel) -> DataFrame:
    """Adds ``text``, the main text of each whole page, in place of a column of that name.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by one. A page that is null, empty or has no main text gives an
    empty text. Markup that isn't well formed is read as browsers do, near enough."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = name_scores(shared.value.names)
        for batch in batches:
            texts, read, size = [], [], 0
            for place, source in enumerate(batch, 1):
                read.append(Page.parse(source))
                size += len(source or "")
                if size > TOGETHER or place == len(batch):
                    margins = shared.value.margins(np.concatenate([page.figures(score_names(page, known)) for page in read])).tolist()
                    start = 0
                    for page in read:
                        texts.append(kept_text(page, margins[start:start + len(page.parent)]))
                        start += len(page.parent)
                    read, size = [], 0
            yield pd.Series(texts, dtype=object)

    kept = [name for name in pages.columns if name != "text"]
    return pages.select(*kept, extract(F.col(html)).alias("text"))
