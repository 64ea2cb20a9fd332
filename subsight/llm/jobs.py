"""Jobs over the document, vector and label tables of one folder. Each takes
the session and the folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm import (cap_filters, language_mix, licences, lsh_forest, main_text, pieces, prefix_trie, quality,
                          ranked_search, row_shuffle, source_mix, voronoi_join)
from subsight.llm.inputs import finite_vector, held_out, read_table


def piece_model(folder: str | None = None) -> bytes:
    """Content of the 32,000-piece model in ``folder`` (default: $TOKENIZER_DIR)."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has seen no held-out one."""
    docs = read_table(spark, root, "documents")
    model = language_mix.learn_languages(docs.where(~held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    found = language_mix.identify_languages(docs.select("doc_id", "text"), "text", model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_mix")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, by a model that has seen no held-out one."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    model = quality.learn_quality(docs, labels, "doc_id", "text", "quality")
    found = quality.score_quality(docs.select("doc_id", "text"), "text", model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return pieces.token_digests(read_table(spark, root, "documents").select("doc_id", "text"), "text",
                                piece_model()).drop("text")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of vectors at a cosine of 0.9 or more."""
    return cap_filters.link_near_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of documents that share four fifths of their five-word shingles."""
    return lsh_forest.link_near_texts(read_table(spark, root, "documents"), "doc_id", "text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by the
    inner product of components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", F.when(finite_vector(F.col("embedding")), steps).alias("steps"))
    found = voronoi_join.best_products(vectors.where("vec_id % 50 = 0"), vectors, "vec_id", "steps")
    return found.withColumn("score", F.col("score").cast("long"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into eight shards of equal row counts."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    docs = read_table(spark, root, "documents").select(
        "doc_id", size.cast("long").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return row_shuffle.shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")


#: Languages of the training mix and their weights; sources of one language weigh the same.
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def source_tree() -> dict:
    """Long texts and short ones, their languages, and the sources of each."""
    return {"length": F.when(F.length("text") >= 8000, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """As many words as the documents hold, three tenths of them in long texts,
    mixed to language and source weights with up to four epochs of a source."""
    docs = read_table(spark, root, "documents")
    mixed = source_mix.mix_sources(docs, "doc_id", "text", source_tree(),
                                   {"length": {"long": 3, "short": 7}, "lang": LANGUAGE_WEIGHTS}, epochs=4)
    return mixed.select("doc_id", *[c.alias(name) for name, c in source_tree().items()],
                        source_mix.word_count(F.col("text")).alias("words"), "repeats")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or quotes, and where."""
    return licences.scan_licences(read_table(spark, root, "documents").select("doc_id", "text"), "text").drop("text")


def conversation_beginnings(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations, stored in fives: each takes up to eight first
    turns from the first conversation of its five, and its own turns after these."""
    conv = F.col("conv")
    return prefix_trie.build_trie(read_table(spark, root, "conversations"), "conv_id", "turn", "role", "text",
                                  base=conv - conv % 5, head=F.crc32(conv.cast("string").cast("binary")) % 9)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, to find leaked passages."""
    return ranked_search.rank_documents(read_table(spark, root, "documents"), "doc_id", "text",
                                        read_table(spark, root, "benchmark"), "item_id", "text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.extract_text(pages, "html", main_text.learn_layouts(spark)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
