"""Ranked search against scoring every document; the texts are made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from curbline.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
WORDS = "mill river farm net winter storm old quiet mend run past people each before 12 é ñandú".split()


def counts(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def ranked(documents, items, most):
    """All scores of all documents, sorted."""
    found = [(i, counts(t)) for i, t in documents]
    total = sum(1 for _, c in found if c)
    length = sum(c.total() for _, c in found)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c in found:
            norm = length and 25 + 75 * c.total() * total // length
            score = sum(
                n * math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in d for _, d in found) + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                for t, n in counts(text).items()
                if t in c
            )
            if score:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:most], 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [" ".join(rng.choices(WORDS, [k + 1 for k in range(len(WORDS))], k=rng.randrange(1, 60))) for _ in range(300)]
    return made + [made[0]] * 40 + ["", None, " .,!", "ÉÑ É", "old-OLD_old", "rare " * 3000]


@pytest.mark.parametrize("block_chars", [1_000_000, 40])
def test_search_equals_scoring_every_document(spark, texts, monkeypatch, block_chars):
    monkeypatch.setattr(search, "BLOCK_CHARS", block_chars)
    documents = [*enumerate(texts), (7, "river farm"), (None, "river farm"), (None, "storm")]
    items = [(1, texts[0]), (2, "river river 12"), (2, "Farm"), (3, None), (4, "unseen"), (5, "rare é"), (1, texts[0]), (None, "storm")]
    table = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, score string").repartition(3)
    found = search.best_documents(spark, table, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert Counter(map(tuple, found.collect())) == ranked(documents, items, 10)


def test_empty_tables_find_nothing(spark):
    documents = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert search.best_documents(spark, documents.limit(0), items).count() == 0
    assert search.best_documents(spark, documents, items.limit(0)).count() == 0
    assert search.best_documents(spark, documents, items).count() == 1
