"""Language identification of documents that may mix languages.

Each language is a distribution over hashed letter trigrams, learned from a
bounded sample of labelled documents per language. A document is a mixture of
these distributions: expectation-maximisation finds the proportions that make
its trigrams likeliest. The set of languages starts with the strongest one and
grows by the next as long as the likelihood gains more than a penalty that rises
with the text's length (the Bayesian information criterion).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.inputs import sampled

GRAMS = 1 << 16
UNDETERMINED = "und"
SLICE = 1 << 20
#: Characters times languages that are compared at a time, unless one text has more.
TOGETHER = 1 << 20
#: Languages that a task counts at a time.
COUNTED = 100
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """A table of all code points, built once for each process."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around each letter of the lower-cased text and their
    counts; everything that is no letter counts as one space."""
    counts, is_letter = None, _is_letter()
    text = text or ""
    for start in range(0, len(text), SLICE):
        part = text[max(start - 1, 0):start + SLICE + 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        letter = is_letter[codes]
        codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint32)
        mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
        grams = ((mixed ^ (mixed >> np.uint32(15))) & np.uint32(GRAMS - 1)).astype(np.uint16)[letter]
        if len(text) > SLICE:
            found = np.bincount(grams, minlength=GRAMS)
            counts = found if counts is None else counts + found
        else:
            grams = np.sort(grams, kind="stable")
            first = np.flatnonzero(np.diff(grams, prepend=-1))
            return grams[first], np.diff(first, append=len(grams)).astype(np.float32)
    if counts is None:
        return np.empty(0, np.uint16), np.empty(0, np.float32)
    grams = np.flatnonzero(counts)
    return grams.astype(np.uint16), counts[grams].astype(np.float32)


@dataclass
class LanguageModel:
    """Trigram probabilities of each language: ``floor`` for any trigram, and more
    for those seen in training. What they have more, and in which language, stands
    in ``extra`` and ``owner``, for trigram g from ``begin[g]`` to ``begin[g + 1]``."""
    languages: list[str]
    floor: np.ndarray
    begin: np.ndarray
    owner: np.ndarray
    extra: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
        """counts: for each language its trigrams and how often each was seen."""
        totals = np.array([0.1 * GRAMS + n.sum() for _, n in counts.values()], float)
        grams = np.concatenate([np.empty(0, np.uint16), *(g for g, _ in counts.values())])
        extra = np.concatenate([np.empty(0, np.float32), *((n / total).astype(np.float32) for (_, n), total in zip(counts.values(), totals))])
        owner = np.repeat(np.arange(len(counts), dtype=np.int32), [len(g) for g, _ in counts.values()])
        order = np.argsort(grams, kind="stable")
        begin = np.concatenate([[0], np.cumsum(np.bincount(grams, minlength=GRAMS))])
        return cls(list(counts), 0.1 / totals, begin, owner[order], extra[order])

    def mixtures(self, texts: list[str | None], penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
        """Proportions of each language (rows: texts); all zero without letters."""
        grams = [trigrams(text) for text in texts]
        shares = np.zeros((len(texts), len(self.languages)))
        rows = np.array([i for i, (ids, _) in enumerate(grams) if len(ids)], int)
        if not len(rows) or not self.languages:
            return shares
        ids = np.concatenate([grams[i][0] for i in rows]).astype(np.int64)
        weight = np.concatenate([grams[i][1] for i in rows]).astype(float)
        doc = np.repeat(np.arange(len(rows)), [len(grams[i][0]) for i in rows])
        total = np.bincount(doc, weight)
        known = self.begin[ids + 1] - self.begin[ids]
        place = np.repeat(np.arange(len(ids)), known)
        at = np.arange(len(place)) + np.repeat(self.begin[ids] - np.cumsum(known) + known, known)
        owner, extra = self.owner[at], self.extra[at]
        full, _ = self._maximise(weight, doc, place, owner, extra, np.full((len(rows), len(self.languages)), 1 / len(self.languages)), rounds)
        order = np.argsort(-full, axis=1, kind="stable")
        best, best_score = np.zeros_like(full), np.full(len(rows), -np.inf)
        going = np.arange(len(rows))
        for k in range(1, len(self.languages) + 1):
            allowed = np.zeros((len(going), len(self.languages)))
            np.put_along_axis(allowed, order[going, :k], 1 / k, axis=1)
            found, fit = self._maximise(weight, doc, place, owner, extra, allowed, rounds if k > 1 else 0)
            score = fit - penalty * k * np.log(total[going] + 1)
            better = score > best_score[going]
            if not better.all():  # go on with the texts that gained
                stay = better[doc]
                inside = stay[place]
                place, owner, extra = (np.cumsum(stay) - 1)[place[inside]], owner[inside], extra[inside]
                weight, doc = weight[stay], (np.cumsum(better) - 1)[doc[stay]]
                going = going[better]
            best[going], best_score[going] = found[better], score[better]
            if not len(going):
                break
        shares[rows] = best
        return shares

    def _maximise(self, weight, doc, place, owner, extra, shares, rounds):
        """Expectation-maximisation of the proportions; also the log-likelihood.

        weight and doc: for each trigram of each text, its count and the text;
        place, owner and extra: the trigram, language and value of each ``extra``."""
        cell = doc[place] * shares.shape[1] + owner
        used = shares.ravel()[cell] > 0
        place, cell, extra = place[used], cell[used], extra[used]
        total = np.bincount(doc, weight, len(shares))[:, None]
        for step in range(rounds + 1):
            expected = np.bincount(place, extra * shares.ravel()[cell], len(weight)) + (shares @ self.floor)[doc]
            if step < rounds:
                ratio = weight / expected
                gained = np.bincount(cell, extra * ratio[place], shares.size).reshape(shares.shape)
                shares = shares * (gained + np.bincount(doc, ratio, len(shares))[:, None] * self.floor) / total
        return shares, np.bincount(doc, weight * np.log(expected), len(shares))


def learn_languages(docs: DataFrame, doc_id: str, text: str, lang: str, rows_per_language: int = 1000) -> LanguageModel:
    """Learns every label from about ``rows_per_language`` of its rows. Rows
    without a text or label are left out."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    sample = labelled.join(F.broadcast(sizes), "lang").where(sampled(F.col("id"), F.lit(rows_per_language) / F.col("rows")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pd.DataFrame]:
            for language, own in counts.items():
                grams = np.flatnonzero(own)
                yield pd.DataFrame({"lang": language, "gram": grams.astype(np.int32), "n": own[grams]})
            counts.clear()

        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"]):
                if language not in counts and len(counts) == COUNTED:
                    yield from counted()
                grams, n = trigrams(text)
                own = counts.setdefault(language, np.zeros(GRAMS, np.int64))
                own[grams] += n.astype(np.int64)
        yield from counted()

    counted = (sample.select("lang", "text").mapInPandas(count, "lang string, gram int, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_language = counted.groupBy("lang").agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("n")).orderBy("lang")
    return LanguageModel.from_counts({row["lang"]: (np.array(row["grams"], np.uint16), np.array(row["n"], np.int64))
                                      for row in by_language.toLocalIterator()})


def identify_languages(docs: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred``, the strongest language of each whole text, ``score``,
    its proportion, and ``lang_mix``, the proportions of all languages found.

    A text that is null or has no letter, or a model without languages, gives
    ``und``, 0 and an empty map. Columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, lang_mix map<string,double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages = shared.value.languages
        for batch in batches:
            texts = batch.tolist()
            out, start = [], 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size < TOGETHER):
                    size += (len(texts[end] or "") + 1) * len(languages)
                    end += 1
                for share in shared.value.mixtures(texts[start:end]):
                    best = int(share.argmax()) if len(share) else 0
                    known = len(share) and share[best] > 0
                    out.append((languages[best] if known else UNDETERMINED, min(1.0, float(share[best])) if known else 0.0,
                                {languages[i]: float(share[i]) for i in np.flatnonzero(share > 0)} if known else {}))
                start = end
            yield pd.DataFrame(out, columns=["lang_pred", "score", "lang_mix"])

    kept = docs.drop(*(c for c in ("lang_pred", "score", "lang_mix") if c != text))
    return kept.select("*", identify(F.col(text)).alias("_found")).select(*kept.columns, "_found.*")
