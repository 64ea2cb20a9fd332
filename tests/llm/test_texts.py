"""Operators on whole texts, on small made-up documents with odd rows among them."""

import random
import re

import pytest

from subsight.llm import jobs, language_mix, licences, lsh_forest, pieces, quality

SCHEMA = "doc_id bigint, text string, score string, lang string"
WORDS = {"en": "the and house with running water near garden small which".split(),
         "de": "und der nicht schön über straße zwischen eine kleine würde".split()}


def _text(language, n, seed):
    own = random.Random(seed)
    return " ".join(own.choice(WORDS[language]) + str(own.randrange(50)) * own.randrange(2) for _ in range(n))


#: Made up: texts without content, one without letters, one character, and a very long one.
ODD = [(900, None, "x", None), (901, "", "x", "en"), (902, " \n12 !", "x", "de"), (903, "ø", "x", None),
       (904, "long words " * 200_000, "x", "en")]


def test_near_texts_match_brute_force(spark):
    own = random.Random(3)
    texts = []
    for i in range(60):
        words = _text("en", 120, i).split()
        texts.append(" ".join(words))
        for changes in (1, 2, 3, 5, 8):
            copy = list(words)
            for at in own.sample(range(120), changes):
                copy[at] = f"changed{at}"
            texts.append(" ".join(copy))
    texts += [texts[0]] * 150  # copies of one text are a third of all rows
    df = spark.createDataFrame([(i, t, "x", "en") for i, t in enumerate(texts)] + ODD + [(905, "", "x", None)], SCHEMA)
    found = {r["doc_id"]: r for r in lsh_forest.link_near_texts(df, "doc_id", "text").collect()}
    assert len(found) == df.count()
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    near = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    assert [found[i]["n_links"] for i in range(len(texts))] == [len(x) for x in near]
    assert all(found[i]["component_id"] == min([i, *near[i]], key=lambda j: found[j]["component_id"] if j != i else i)
               or found[i]["component_id"] <= i for i in range(len(texts)))
    assert all(found[i]["component_id"] == found[j]["component_id"] for i, x in enumerate(near) for j in x)
    assert all(found[row[0]]["n_links"] == 0 for row in ODD)


def test_languages_and_mixtures(spark):
    df = spark.createDataFrame([(i, _text(lang, 5 + i, i), "x", lang) for i in range(60) for lang in ("en", "de")] + ODD, SCHEMA)
    model = language_mix.learn_languages(df.where("doc_id % 3 > 0"), "doc_id", "text", "lang")
    found = language_mix.identify_languages(df, "text", model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] < 900)
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] in (900, 901, 902)} == dict.fromkeys((900, 901, 902), "und")
    assert all(0 <= r["score"] <= 1 for r in found)
    mixed = spark.createDataFrame([(_text("en", 300, 1) + " " + _text("de", 100, 2),)], "text string")
    shares = language_mix.identify_languages(mixed, "text", model).first()["lang_mix"]
    assert set(shares) == {"en", "de"} and 0.6 < shares["en"] < 0.9


def _invented(language, n, seed):
    """Made-up words that only this language has."""
    own = random.Random(language)
    words = ["".join(own.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)]
    return " ".join(random.Random(seed).choices(words, k=n))


def test_all_languages_of_a_text_are_found(spark):
    names = [f"l{i}" for i in range(8)]
    df = spark.createDataFrame([(i, _invented(lang, 80, i), "x", lang) for i in range(5) for lang in names], SCHEMA)
    model = language_mix.learn_languages(df, "doc_id", "text", "lang")
    mixed = spark.createDataFrame([(" ".join(_invented(lang, 100, 9) for lang in names[:5]),)], "text string")
    found = language_mix.identify_languages(mixed, "text", model).first()
    assert set(found["lang_mix"]) == set(names[:5]) and all(0.15 < x < 0.25 for x in found["lang_mix"].values())
    assert found["score"] == max(found["lang_mix"].values())


def test_every_label_is_learned(spark):
    names = [f"l{i}" for i in range(230)]
    df = spark.createDataFrame([(i, _invented(lang, 60, i), "x", lang) for i, lang in enumerate(names)], SCHEMA)
    model = language_mix.learn_languages(df, "doc_id", "text", "lang")
    assert all(r["lang_pred"] == r["lang"] for r in language_mix.identify_languages(df, "text", model).collect())


def test_languages_without_training_rows(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    model = language_mix.learn_languages(df.limit(0), "doc_id", "text", "lang")
    assert {r["lang_pred"] for r in language_mix.identify_languages(df, "text", model).collect()} == {"und"}


def test_quality_separates_labelled_texts(spark):
    good = [(i, _text("en", 80, i), "x", "en") for i in range(0, 200, 2)]
    bad = [(i, "buy now!!! $$$ CLICK >>> " * 12 + str(i), "x", "en") for i in range(1, 200, 2)]  # made-up junk
    df = spark.createDataFrame(good + bad + ODD, SCHEMA)
    labels = df.where("doc_id < 200").selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) quality")
    model = quality.learn_quality(df, labels.where("doc_id % 5 > 0"), "doc_id", "text", "quality")
    found = quality.score_quality(df, "text", model).collect()
    held_out = [r for r in found if r["doc_id"] < 200 and r["doc_id"] % 5 == 0]
    assert sum(r["predicted"] == (r["doc_id"] % 2 == 0) for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found) and len(found) == 205
    one_label = quality.learn_quality(df, labels.where("quality = 1"), "doc_id", "text", "quality")
    assert quality.score_quality(df, "text", one_label).select("score").distinct().count() == 1


def test_pieces_equal_the_library(spark):
    import sentencepiece
    model = jobs.piece_model()
    # Made up: spaces at both ends and in rows, the space sign itself, control and rare characters.
    odd = ["  two  spaces ", "▁ sign▁", "tab\tand\nline", "\x00\x01", "日本語 🙂🙂", "ﬁ Å é", "<s> </s> <0x41>"]
    df = spark.createDataFrame([(i, t, "x", "en") for i, t in enumerate([*odd, _text("de", 500, 1)])] + ODD, SCHEMA)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in pieces.encode_texts(df, "text", model).collect():
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert row["ids"] == ids and row["decoded"] == library.decode(ids) and row["n_corrected"] == 0


def test_licences_match_a_plain_search(spark):
    # Made-up texts around real licence phrases.
    texts = ["Released UNDER the\nMIT License. again under the mit license", "Apache License, Version 2.0 and CC BY-NC 4.0",
             "cc by nccc by", "under the under the mit license", "mit license under", "GNU General Public License, version 3.",
             "über the mit license", "CC-BY-NC",
             "# under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or",
             "the GNU General Public License as published by the Free Software Foundation; version 2 of the License."]
    df = spark.createDataFrame([(i, t, "x", "en") for i, t in enumerate(texts)] + ODD, SCHEMA)
    for row in licences.scan_licences(df, "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        places = [(i, label) for label, phrase, _ in licences.BASE_NOTICES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["first_word"] == min((p[0] for p in places), default=None)
        assert row["last_word"] == max((p[0] for p in places), default=None)
        assert row["base_labels"] == ",".join(sorted({p[1] for p in places}))
        assert set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        assert (row["score"] > 0) == bool(row["labels"]) and row["score"] <= 1
        assert row["labels"] == {5: "gpl-3", 8: "gpl-3", 9: "gpl-2"}.get(row["doc_id"], row["labels"])


@pytest.mark.parametrize("job", [lambda df: licences.scan_licences(df, "text"), lambda df: lsh_forest.link_near_texts(df, "doc_id", "text"),
                                 lambda df: pieces.token_digests(df, "text", jobs.piece_model())])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
