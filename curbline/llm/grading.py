"""Quality grades by ordinal cumulative-link regression on hashed words.

All grades share one weight vector over hashed words; ordered thresholds cut
its score into grades: P(grade <= k) = sigmoid(threshold[k] - score).  A word
counts once per text, in lower case; marks of its form (upper case, trailing
symbols) count by their share of the words.  The model is fitted on at most
``SAMPLE`` rated documents, taken by the hash of their key, and grades every
document over its whole text.

Null and empty texts have score zero, which gives them the grade of the
thresholds alone.  Without ratings every text gets the top grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.texts import read, whole_text

SAMPLE = 8_000
BUCKETS = 1 << 18
FORMS = (re.compile(rb"[A-Z]{2}"), re.compile(rb"[#*$%&|<>]"), re.compile(rb"[!?]{2}"), re.compile(rb"[0-9]"))
MIN_TEXTS = 5
STEPS = 400
PENALTY = 1e-3


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the distinct words, and the share of words of each form, with the share repeated."""
    words = text.encode().split()
    distinct = {w.lower().strip(b".,;:!?\"'()#*$%&|<>") for w in words}
    buckets = np.fromiter((xxhash.xxh32_intdigest(w) % BUCKETS for w in distinct), np.int64, len(distinct))
    n = max(len(words), 1)
    joined = b"\n".join(words)
    forms = [min(len(form.findall(joined)) / n, 1.0) for form in FORMS]
    return np.unique(buckets), np.array([*forms, 1 - len(distinct) / n if words else 0.0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class OrdinalModel:
    """Shared weights and ordered thresholds, fitted by full-batch Adam."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int):
        """Fit on the features of rated texts."""
        self.levels = levels
        self.weights = np.zeros(BUCKETS)
        self.forms = np.zeros(len(FORMS) + 1)
        self.cuts = np.full(levels - 1, -30.0)
        if not len(rows):
            return
        text = np.repeat(np.arange(len(rows)), [len(b) for b, _ in rows])
        bucket = np.concatenate([b for b, _ in rows])
        common = np.flatnonzero(np.bincount(bucket, minlength=BUCKETS) >= MIN_TEXTS)
        place = np.full(BUCKETS, -1)
        place[common] = np.arange(len(common))
        text, column = text[place[bucket] >= 0], place[bucket][place[bucket] >= 0]
        forms = np.array([f for _, f in rows])
        split = np.cumsum([len(common), forms.shape[1]])
        share = (np.arange(1, levels) + 0.0) / levels
        x = np.concatenate([np.zeros(split[1]), [np.log(share[0] / (1 - share[0]))], np.zeros(levels - 2)])
        first = second = np.zeros_like(x)
        low, high = grades - 1, grades
        for step in range(1, STEPS + 1):
            gaps = np.exp(x[split[1] + 1 :])
            cuts = np.concatenate([[-np.inf], x[split[1]] + np.r_[0, np.cumsum(gaps)], [np.inf]])
            score = np.bincount(text, x[column], len(rows)) + forms @ x[split[0] : split[1]]
            below, upto = _sigmoid(cuts[low + 1] - score), _sigmoid(cuts[high + 1] - score)
            chance = np.maximum(upto - below, 1e-9)
            d_upto, d_below = upto * (1 - upto) / chance, below * (1 - below) / chance
            by_score = (d_upto - d_below) / len(rows)
            by_cut = (np.bincount(low + 1, d_below, levels + 1) - np.bincount(high + 1, d_upto, levels + 1)) / len(rows)
            inner = by_cut[1:-1]
            later = np.cumsum(inner[::-1])[::-1]
            slope = np.concatenate([
                np.bincount(column, by_score[text], len(common)), forms.T @ by_score, later[:1], later[1:] * gaps,
            ])
            slope[: split[1]] += PENALTY * x[: split[1]]
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            x = x - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        self.weights[common] = x[: split[0]]
        self.forms = x[split[0] : split[1]]
        self.cuts = x[split[1]] + np.r_[0, np.cumsum(np.exp(x[split[1] + 1 :]))]

    def above(self, text: str) -> np.ndarray:
        """P(grade > k) for each threshold k."""
        buckets, forms = features(text)
        return 1 - _sigmoid(self.cuts - self.weights[buckets].sum() - forms @ self.forms)


def fit(documents: DataFrame, ratings: DataFrame, levels: int) -> OrdinalModel:
    """Fit on documents (doc_id, text) with ratings (doc_id, grade), at most ``SAMPLE`` ratings in the order of their hash.

    The sample is taken from the ratings alone, so the texts stay where they
    are; tasks turn them into features, and only those are collected.
    """
    key = F.xxhash64("doc_id", "grade")
    sample = ratings.where("grade is not null").select("doc_id", "grade", key.alias("h")).orderBy("h", "doc_id").limit(SAMPLE)

    @F.pandas_udf("buckets array<int>, forms array<double>")
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([features(t) for t in batch], columns=["buckets", "forms"])

    rated = documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(sample), "doc_id")
    rated = rated.select("doc_id", "grade", "h", measure("text").alias("f"))
    found = rated.select("doc_id", "grade", "h", "f.*").toPandas().sort_values(["h", "doc_id"])
    rows = [(np.asarray(b, np.int64), np.asarray(f)) for b, f in zip(found["buckets"], found["forms"])]
    return OrdinalModel(rows, found["grade"].to_numpy(np.int64), levels)


def grade(model: OrdinalModel, text: Column) -> Column:
    """Struct (expected_grade, top_probability) for each text."""

    @F.pandas_udf("expected_grade double, top_probability double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            above = np.array([model.above(t) for t in batch]).reshape(len(batch), -1)
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "top_probability": above[:, -1]})

    return predict(text)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; kept if good is the likelier side."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = fit(documents, read(spark, folder, "labels").select("doc_id", rating.alias("grade")), 3)
    found = documents.select("doc_id", grade(model, whole_text()).alias("found")).select("doc_id", "found.*")
    return found.withColumn("kept", F.col("top_probability") >= 0.5)
