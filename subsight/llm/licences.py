"""Licence scans by a positional index of rare words.

Each licence has a notice, and within it a key phrase that must be there word for
word. The words of all notices are counted over the whole corpus; a notice is
indexed by the two rarest words of its key phrase, with their positions. In a
document only the indexed words are looked up. Where both of a notice's words
stand at the right distance, its key phrase is checked, and the words around it
show how much of the notice is there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence, key phrase and the notice around it. The first three are reported apart from the others.
BASE_NOTICES = [
    ("mit", "under the mit license", "released under the mit license"),
    ("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
]
MORE_NOTICES = [
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("gpl-2", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    *((f"gpl-{n}", f"gnu general public license as published by the free software foundation {either}version {n}",
       f"under the terms of the gnu general public license as published by the free software foundation {either}version {n} of the license")
      for n in (2, 3) for either in ("", "either ")),
    ("isc", "permission to use copy modify and or distribute this", "permission to use copy modify and or distribute this software for any purpose"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2", "mozilla public license v 2 0", "subject to the terms of the mozilla public license v 2 0"),
]
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass
class Notice:
    label: str
    base: bool
    key: list[str]
    words: list[str]

    @property
    def key_at(self) -> int:
        return next(i for i in range(len(self.words)) if self.words[i:i + len(self.key)] == self.key)


def notices() -> list[Notice]:
    return [Notice(label, base, key.split(), notice.split())
            for base, group in ((True, BASE_NOTICES), (False, MORE_NOTICES)) for label, key, notice in group]


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters and all characters beyond
    ASCII. (Other scripts are lower-cased too, which neither joins nor splits words.)"""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def rarity(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of the vocabulary, over all documents."""
    present = F.array_intersect(words_of(F.col(text)), F.array(*map(F.lit, vocabulary)))
    found = docs.select(F.explode(F.array_append(present, F.lit(""))).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in found.collect()}  # a row for each word of the notices at most
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) + 1e-3 for w in vocabulary}


def _index(idf: dict[str, float]) -> tuple[Column, list[str]]:
    """The notices as one array of structs, and all words that they are indexed by."""
    entries, indexed = [], set()
    for notice in notices():
        first, second = sorted(range(len(notice.key)), key=lambda i: (-idf[notice.key[i]], i))[:2]
        indexed |= {notice.key[first]}
        weight = sum(idf[w] for w in notice.words)
        entries.append(F.struct(
            F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base"),
            F.array(*map(F.lit, notice.key)).alias("key"), F.lit(notice.key_at).alias("key_at"),
            F.lit(first).alias("first"), F.lit(second).alias("second"), F.array(*map(F.lit, notice.words)).alias("words"),
            F.array(*[F.lit(idf[w] / weight) for w in notice.words]).alias("weights")))
    return F.array(*entries), sorted(indexed)


def scan_licences(docs: DataFrame, text: str) -> DataFrame:
    """Adds for every whole text: ``n_words``; ``n_base``, the number of places
    where key phrases of the base licences stand; ``first_word`` and
    ``last_word``, the smallest and largest start of these (words from 0; null
    without any); ``base_labels`` and ``labels`` (all licences found), distinct,
    sorted and joined by commas; and ``score``, the largest share of a notice
    found (0 without a licence). Rare words count for more in it.

    Null and empty texts have no words and no licence. Columns of these names
    are replaced."""
    index, indexed = _index(rarity(docs, text, sorted({w for n in notices() for w in n.words})))
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    kept = [c for c in docs.columns if c not in added or c == text]
    none = F.array().cast("array<int>")
    words = F.col("_words")
    word_at = lambda i: F.get(words, i)

    spots = F.when(F.size(words) > 0, F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                                               lambda i: word_at(i).isin(indexed))).otherwise(none)

    def starts(n: Column) -> Column:
        near = F.filter(F.col("_spots"), lambda i: (word_at(i) == F.get(n["key"], n["first"])) & (i >= n["first"])
                        & (word_at(i - n["first"] + n["second"]) == F.get(n["key"], n["second"])))
        places = F.transform(near, lambda i: i - n["first"])
        return F.filter(places, lambda s: F.slice(words, s + 1, F.size(n["key"])) == n["key"])

    def share(n: Column, start: Column) -> Column:
        begin = start - n["key_at"]
        same = F.transform(n["words"], lambda w, j: F.when(F.get(words, begin + j) == w, F.get(n["weights"], j)).otherwise(0.0))
        return F.aggregate(same, F.lit(0.0), lambda total, x: total + x)

    found = F.filter(F.transform(index, lambda n: F.struct(n["label"].alias("label"), n["base"].alias("base"),
                                                           starts(n).alias("starts"), n.alias("notice"))),
                     lambda n: F.size(n["starts"]) > 0)
    rated = F.transform(F.col("_found"), lambda n: F.struct(
        n["label"].alias("label"), n["base"].alias("base"), n["starts"].alias("starts"),
        F.array_max(F.transform(n["starts"], lambda s: share(n["notice"], s))).alias("share")))
    base = F.filter("_rated", lambda n: n["base"])
    base_starts = F.flatten(F.transform(base, lambda n: n["starts"]))
    joined = lambda rows: F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda n: n["label"]))), ",")
    return (docs.select(*kept, words_of(F.col(text)).alias("_words"))
            .withColumn("_spots", spots).withColumn("_found", F.when(F.size("_spots") > 0, found))
            .withColumn("_rated", F.coalesce(rated, F.array().cast("array<struct<label:string,base:boolean,starts:array<int>,share:double>>")))
            .select(*kept, F.size(words).cast("long").alias("n_words"), F.size(base_starts).cast("long").alias("n_base"),
                    F.array_min(base_starts).cast("long").alias("first_word"), F.array_max(base_starts).cast("long").alias("last_word"),
                    joined(base).alias("base_labels"), joined(F.col("_rated")).alias("labels"),
                    F.least(F.coalesce(F.array_max(F.transform("_rated", lambda n: n["share"])), F.lit(0.0)), F.lit(1.0)).alias("score")))
