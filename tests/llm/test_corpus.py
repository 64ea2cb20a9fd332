"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"


def _words(seed, n=60, letters="abcdefghijklmnopqrstuvwxyz"):
    own = random.Random(seed)
    return " ".join("".join(own.choices(letters, k=5)) for _ in range(n))


def test_mix_keeps_all_documents_and_meets_the_weights(spark):
    languages = ["en"] * 600 + ["de"] * 150 + ["fr"] * 150 + ["es"] * 100
    docs = spark.createDataFrame([(i, _words(i, 10), lang, "web") for i, lang in enumerate(languages)], SCHEMA)
    mixed = corpus_pipeline.weighted_sources(spark, docs, "")
    assert mixed.select("doc_id").distinct().count() == 1000 and mixed.columns == docs.columns
    rows = {r["lang"]: r["count"] for r in mixed.groupBy("lang").count().collect()}
    assert rows["en"] == 600 and all(299 <= rows[lang] <= 300 for lang in ("de", "fr", "es"))


def test_near_copies_go_whatever_their_ids(spark):
    rows = [(1, _words(1)), (1, _words(1)), (None, _words(2)), (None, _words(2)), (3, _words(3)), (4, _words(3)), (4, _words(4)), (7, _words(5)), (6, _words(5))]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], SCHEMA)
    found = [(r["doc_id"], r["text"]) for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    assert len(found) == 5 and set(found) == {(1, _words(1)), (None, _words(2)), (3, _words(3)), (4, _words(4)), (6, _words(5))}


def test_texts_in_several_languages_stay(spark, tmp_path):
    parts = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvwx"}
    rows = [(i, _words(i, letters=letters), lang, "web") for i in range(5) for lang, letters in parts.items()]
    mixed = " ".join(_words(9, letters=letters) for letters in parts.values())
    docs = spark.createDataFrame([*rows, (50, mixed, None, "web"), (51, "12 !", None, "web")], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1, 2, 3, 4, 50}


def test_whole_pipeline_keeps_the_columns_of_the_input(spark, tmp_path, monkeypatch):
    """All columns have names that the stages' operators use for their results."""
    own = "score difference repeats lang_pred number _row term".split()
    schema = SCHEMA + "".join(f", {name} string" for name in own)
    good = [(i, _words(i), "en" if i % 3 else "de", "web") for i in range(0, 120, 2)]
    bad = [(i, "buy now!!! $$$ CLICK >>> " * 12 + str(i), "en", "web") for i in range(1, 120, 2)]  # made-up junk
    odd = [(200, None, "en", "web"), (201, "", None, None), (202, _words(0), "en", None), (None, _words(500), "de", "web")]
    docs = spark.createDataFrame([(*row, *own) for row in good + bad + odd], schema)
    labels = spark.createDataFrame([(row[0], int(row in good), 0) for row in good + bad], "doc_id bigint, quality int, toxic int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "ids"]
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == {row[0] for row in good} | {None}
    assert all([r[name] for name in own] == own and len(r["ids"]) > 2 for r in rows)
    docs.limit(0).write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
