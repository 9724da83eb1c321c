"""Language identification with language-bitmask n-gram filters.

Training counts hashed character trigrams per language over all learning
documents.  A language holds a trigram if it is common there, compared with
the language where it is most common.  The filter is a bit-sliced Bloom
filter: each row has one bit per language, so the rows of an n-gram, and-ed
together, give all languages that hold it.  The bits are summed per language,
corrected for the filter's false positives, and the largest sum decides.

The score compares languages with each other.  Whether a text is in any of them
shows in ``share``: the part of its trigrams that the language holds, divided by
the part it holds of its own texts.  Other languages share some trigrams by
chance, mostly less than half as many as the language's own texts have.  A text
is ``known`` unless its share is surely below that half; short texts, whose
shares vary more, get the benefit of the doubt.

Null texts and texts without a letter are ``und`` with score 0, as is every
text when there is nothing to learn from.  Ties go to the first language in
alphabetical order.  Rows without a language are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.texts import fold, read, whole_text

UNKNOWN = "und"
GRAM_BITS = 20
FILTER_BITS = 20
PROBES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
MIN_RATE = 2e-5
MIN_SHARE = 0.4
LEAST_HELD = 0.5


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> np.ndarray:
    """Hashed trigrams of the lower-cased letters, each run of other characters as one blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    mixed = (codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]) * PROBES[0]
    return (mixed >> np.uint64(64 - GRAM_BITS)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for lang, n in counts.items():
            gram = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "gram": gram, "n": n[gram]})
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in counts:
                if len(counts) == 32:
                    yield from rows()
                counts[lang] = np.zeros(1 << GRAM_BITS, np.int64)
            np.add.at(counts[lang], trigrams(text), 1)
    yield from rows()


class LanguageFilter:
    """Bit-sliced Bloom filter over (language, trigram, rate) members."""

    def __init__(self, languages: list[str], members: list[tuple[str, int, float]]):
        self.languages = languages
        self.rows = np.zeros((-(-len(languages) // 64), 1 << FILTER_BITS), np.uint64)
        number = {lang: k for k, lang in enumerate(languages)}
        of = np.array([number[lang] for lang, _, _ in members], np.int64)
        self.own = np.bincount(of, [rate for _, _, rate in members], len(languages))
        at = self._places(np.array([gram for _, gram, _ in members], np.int64))
        for k in range(len(languages)):
            self.rows[k // 64, at[:, of == k].ravel()] |= np.uint64(1 << k % 64)
        fill = [np.mean(self.rows[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))]
        self.false_rate = np.array(fill) ** len(PROBES)

    @staticmethod
    def _places(grams: np.ndarray) -> np.ndarray:
        mixed = (grams.astype(np.uint64) + np.uint64(1)) * PROBES[:, None]
        return ((mixed ^ mixed >> np.uint64(29)) * PROBES[1] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def predict(self, text: str) -> tuple[str, float]:
        """Language and score."""
        return self.match(text)[:2]

    def match(self, text: str) -> tuple[str, float, float, bool]:
        """Language, score, share, and whether the text is in a known language."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0, 0.0, False
        held = np.bitwise_and.reduce(self.rows[:, self._places(grams)], axis=1)
        hits = np.array([
            np.count_nonzero(held[k // 64] & np.uint64(1 << k % 64)) for k in range(len(self.languages))
        ])
        real = np.maximum((hits - len(grams) * self.false_rate) / np.maximum(1 - self.false_rate, 1e-9), 0)
        best = int(real.argmax())
        if not real.any():
            return self.languages[best], 0.0, 0.0, False
        share = float(real[best] / len(grams) / self.own[best])
        # Two standard errors of a share of one half.
        known = share + len(grams) ** -0.5 > LEAST_HELD
        return self.languages[best], float(real[best] / real.sum()), share, known


def learn(labelled: DataFrame) -> LanguageFilter:
    """Fit the filter on all rows (text, lang) with a language.

    A language has at most 1 / MIN_RATE members, so the collected table is
    bounded by the number of languages, whatever the size of the corpus.
    """
    rows = labelled.where("lang is not null").select("lang", whole_text().alias("text"))
    counts = rows.mapInPandas(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(total), "lang").withColumn("rate", F.col("n") / F.col("total"))
    rates = rates.where(F.col("rate") >= MIN_RATE)
    most = rates.groupBy("gram").agg(F.max("rate").alias("most"))
    members = rates.join(most, "gram").where(F.col("rate") >= MIN_SHARE * F.col("most"))
    return LanguageFilter(
        sorted(r.lang for r in total.collect()), [tuple(r) for r in members.select("lang", "gram", "rate").collect()]
    )


def language(model: LanguageFilter, text: Column) -> Column:
    """Struct (lang_pred, score, share, known) for each text."""

    @F.pandas_udf("lang_pred string, score double, share double, known boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.match(t) for t in batch], columns=["lang_pred", "score", "share", "known"])

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    documents = read(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = learn(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language(model, whole_text()).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.share"
    )


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """Documents whose text has a recognisable language, in their own columns."""
    model = learn(documents.where(fold("doc_id", 4) != 2))
    return documents.where(language(model, whole_text())["known"])
