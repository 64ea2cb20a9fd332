"""Text quality by compression.

One zstandard dictionary is trained on good labelled texts and one on bad ones, all
of them whole. A text that resembles the good texts shrinks more with the
good dictionary: the difference of both compressed sizes, divided by the text's
own size, is turned into a probability by logistic calibration on labelled texts
that neither dictionary has seen.

A dictionary helps only at the start of what it compresses, so a text is
compressed in pieces of one kilobyte, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.inputs import sampled

PIECE = 1024
DICTIONARY = 110 << 10


@dataclass
class QualityModel:
    """``good`` and ``bad``: dictionaries; ``slope`` and ``offset`` of the
    logistic calibration; ``prior`` scores texts with nothing to compress, and
    all texts if there was nothing to learn."""
    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0
    prior: float = 0.5

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                                         write_content_size=False, write_dict_id=False) for d in (self.good, self.bad)]


def size_difference(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """How much smaller a whole text gets with the good dictionary than with the
    bad one, in parts of its size; not a number for an empty or null text."""
    if not text:
        return float("nan")
    data = memoryview(text.encode("utf-8", "surrogatepass"))
    good, bad = (sum(len(c.compress(data[i:i + PIECE])) for i in range(0, len(data), PIECE)) for c in compressors)
    return (bad - good) / len(data)


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; the texts themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY:]


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one value."""
    scale = x.std() or 1.0
    a = np.stack([x / scale, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        gradient = a.T @ (weight * (y - p)) - 1e-3 * beta
        curvature = (a * (weight * p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0] / scale), float(beta[1])


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str,
                  rows_per_label: int = 3000) -> QualityModel:
    """Learns from about ``rows_per_label`` whole texts of each label (1 good,
    0 bad). Three quarters of them give the dictionaries, the rest the
    calibration. Without texts of both labels every text gets the same score."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(
        F.max(label).cast("int").alias("good"))
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    prior = sizes.get(1, 0) / max(1, sum(sizes.values())) if sizes else 0.5
    if len(sizes) < 2:
        return QualityModel(b"", b"", prior=prior)
    share = F.when(F.col("good") == 1, min(1.0, rows_per_label / sizes[1])).otherwise(min(1.0, rows_per_label / sizes[0]))
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("length(text) > 0").join(
        F.broadcast(known.where(sampled(F.col("id"), share))), "id").withColumn(
        "teaches", F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(4)) != 0)

    found = sample.where("teaches").select("good", F.col("text").cast("binary").alias("data")).toPandas()
    found = found.sort_values("data").sample(frac=1, random_state=0)
    model = QualityModel(*(_dictionary([bytes(d) for d in found["data"][found["good"] == g]]) for g in (1, 0)), prior=prior)

    differences = with_difference(sample.where("not teaches"), "text", model).select("good", "difference").toPandas()
    if differences["good"].nunique() == 2:
        y = differences["good"].to_numpy(float)
        weight = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
        model.slope, model.offset = _calibrate(differences["difference"].to_numpy(float), y, weight)
    return model


def with_difference(docs: DataFrame, text: str, model: QualityModel) -> DataFrame:
    """Adds ``difference``, the normalised difference of both compressed sizes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = shared.value.compressors()
        for batch in batches:
            yield pd.Series([size_difference(text, compressors) for text in batch], dtype=float)

    return docs.withColumn("difference", difference(F.col(text)))


def score_quality(docs: DataFrame, text: str, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    ``threshold`` on) for every whole text, in place of columns of these names.
    Null and empty texts get the share of good labels as their score."""
    kept = docs.drop(*(c for c in ("score", "predicted", "difference") if c != text))
    found = with_difference(kept, text, model)
    logistic = 1 / (1 + F.exp(-(F.lit(model.slope) * F.col("difference") + F.lit(model.offset))))
    if not model.slope:  # nothing was learnt
        logistic = F.lit(float(model.prior))
    score = F.when(F.col("difference").isNull() | F.isnan("difference"), F.lit(float(model.prior))).otherwise(logistic)
    return found.withColumn("score", score).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
