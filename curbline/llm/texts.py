"""Helpers shared by the text operators: words, held-out folds and token-id pools."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import chain, count, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def fold(key: str, folds: int) -> Column:
    """Stable fold of a row: crc32 of its key as text (null: empty) modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def lower_words(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode().lower().split()


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions start[0]..start[0]+length[0]-1, then those of the next range, and so on."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def numbered(words: list) -> defaultdict:
    """The number of each word; a word that is looked up for the first time gets the next number."""
    return defaultdict(count(len(words)).__next__, zip(words, range(len(words))))


class IdPool:
    """Ids of words that were encoded before; new words are encoded together, ``TOGETHER`` at a time.

    ``encode`` takes a list of words and returns their ids, one word after
    another, with the number of ids of each.  Once the words hold ``most``
    characters, only the most used ones stay, which bounds the pool's memory.
    """

    TOGETHER = 20_000

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int = 2_000_000):
        self.encode, self.most = encode, most
        self.index = numbered([])
        self.size = 0
        self.ids = np.empty(0, np.uint32)
        self.start = np.zeros(1, np.int64)
        self.uses = np.empty(0, np.int64)

    def _trim(self) -> None:
        """Keep the most used words, up to half of the room."""
        words = list(self.index)
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-self.uses, kind="stable")
        keep = np.sort(order[np.cumsum(size[order]) <= self.most // 2])
        length = np.diff(self.start)[keep]
        self.ids = self.ids[ragged(self.start[keep], length)]
        self.start = np.append(0, np.cumsum(length))
        self.index = numbered([words[k] for k in keep.tolist()])
        self.uses, self.size = self.uses[keep], int(size[keep].sum())

    def words(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after another, and the number of each."""
        if self.size > self.most:
            self._trim()
        known = len(self.index)
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        new = list(islice(self.index, known, None))
        ids, lengths = [self.ids], [np.diff(self.start)]
        for k in range(0, len(new), self.TOGETHER):
            coded, length = self.encode(new[k : k + self.TOGETHER])
            ids.append(coded.astype(np.uint32))
            lengths.append(length)
        self.size += sum(map(len, new))
        self.ids, length = np.concatenate(ids), np.concatenate(lengths)
        self.start = np.append(0, np.cumsum(length))
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64)) + np.bincount(at, minlength=len(length))
        return self.ids[ragged(self.start[at], length[at])], length[at]

    def documents(self, documents: list[list]) -> list[np.ndarray]:
        """The ids of each document, given as a list of words."""
        ids, lengths = self.words(list(chain.from_iterable(documents)))
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([0, *map(len, documents)])]
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


def slices(texts: Iterable[str], chars: int = 1_000_000) -> Iterable[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters, at least one text each."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
