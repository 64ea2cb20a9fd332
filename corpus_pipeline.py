"""From raw documents to tokens for training, in five stages.

Every stage takes (spark, docs, folder of the tables) and returns a DataFrame; it
is written as Parquet and read again as the next stage's documents. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm import jobs, language_mix, lsh_forest, pieces, quality, source_mix
from subsight.llm.inputs import read_table
from subsight.session import checkpoint_root


def packed(docs: DataFrame) -> DataFrame:
    """All columns as one, ``_row``, so that no result of a stage can take the place of an input column."""
    return docs.select(F.struct("*").alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out texts in which no language can be determined, null and empty ones
    among them. Texts in several languages stay, and so does every column."""
    model = language_mix.learn_languages(docs, "doc_id", "text", "lang")
    found = language_mix.identify_languages(packed(docs), "_row.text", model)
    return found.where(F.col("lang_pred") != language_mix.UNDETERMINED).select("_row.*")


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out texts that resemble those labelled as bad. Null and empty texts go by
    the share of good labels; without labels of both kinds all texts get one score. All columns stay."""
    model = quality.learn_quality(docs, read_table(spark, root, "labels"), "doc_id", "text", "quality")
    return quality.score_quality(packed(docs), "_row.text", model).where("predicted = 1").select("_row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of each group of near copies, that with the smallest id. Ids
    may be null or repeated: rows are told apart by a number of their own, which is
    written out first so that it stays the same. Null and empty texts and all columns stay."""
    path = os.path.join(checkpoint_root(spark), f"rows-{uuid.uuid4().hex}")
    packed(docs).withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    links = lsh_forest.link_near_texts(rows, "number", "_row.text").select("number", "component_id")
    doc_id = F.col("_row.doc_id")
    first = F.min_by("number", F.struct(doc_id.isNull(), doc_id, "number")).alias("number")
    kept = rows.join(links, "number").groupBy("component_id").agg(first)
    return rows.join(kept, "number", "left_semi").select("_row.*")


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mixes languages to their weights and the sources of each evenly. Every
    document is there at least once; those of scarce languages and sources are
    repeated, up to four rows in all. Null languages and sources count as unknown ones; all columns stay."""
    tree = {"lang": F.col("_row.lang"), "source": F.col("_row.source")}
    mixed = source_mix.mix_sources(packed(docs), "_row.doc_id", "_row.text", tree, {"lang": jobs.LANGUAGE_WEIGHTS}, total_share=None, epochs=4)
    return mixed.select("_row", F.explode(F.sequence(F.lit(1), "repeats"))).select("_row.*")


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds ``ids``, the token ids of each whole text, in place of a column of that name.
    A null text counts as empty."""
    return pieces.encode_ids(docs, "text", jobs.piece_model())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("source mix", weighted_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents of ``root``. What each one returns is
    written to a new folder beside the checkpoints, so a stage is never repeated.
    Without documents the result is empty."""
    folder = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
