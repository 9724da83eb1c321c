"""Benchmark passages in documents, by q-gram counts in diagonal bands.

Texts are compared in lower case with single blanks.  A passage is a stretch
of ``REGION`` characters of a benchmark item (the whole item if shorter) found
in a document with at most ``EDITS`` edits.  By the q-gram lemma such a region
shares at least REGION + 1 - Q * (EDITS + 1) q-grams with the document, all
within a few neighbouring diagonals.  Shared q-grams are therefore counted in
overlapping bands of diagonals, bands below the bound are left out, and the
others are verified by a banded alignment.

Benchmark items are searched in blocks of bounded size, each block over all
documents.  Items shorter than ``Q`` characters, and null texts, match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.texts import ragged, read, whole_text

Q = 10
REGION = 50
EDITS = 3
BLOCK_CHARS = 4_000_000
SIEVE_BITS = 22
FACTOR = np.uint32(0x9E3779B1)

MATCHES = "array<struct<item_id: long, start: long, end: long, edits: int>>"


def characters(text: str) -> np.ndarray:
    return np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le"), np.uint32)


def grams(codes: np.ndarray) -> np.ndarray:
    """Hash of the Q characters from each position on."""
    n = len(codes) - Q + 1
    out = np.zeros(max(n, 0), np.uint32)
    if n > 0:
        for k in range(Q):
            out = out * np.uint32(0x01000193) + codes[k : k + n]
    return out * FACTOR


def banded_edits(part: np.ndarray, text: np.ndarray, at: int, most: int) -> tuple[int, int] | None:
    """Least edits to align ``part`` with ``text`` starting within ``most`` of ``at``, and the end.

    None if more than ``most`` edits are needed.
    """
    width = 2 * most + 1
    far = most + 1
    part, low = part.tolist(), at - most
    near = text[max(low, 0) : max(at + len(part) + most, 0)].tolist()
    shift = max(low, 0) - low
    size = shift + len(near)
    row = [0 if shift <= d <= size else far for d in range(width)]
    for i, c in enumerate(part):
        new, left = [], far
        for d in range(width):
            j = i + d
            best = min(left, row[d + 1] if d + 1 < width else far) + 1
            if shift <= j < size:
                best = min(best, row[d] + (near[j - shift] != c))
            elif j >= size:
                best = far
            new.append(left := min(best, far))
        row = new
        if min(row) > most:
            return None
    best = min(row)
    return best, low + len(part) + row.index(best)


class Passages:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(k, codes) for k, text in items if len(codes := characters(text)) >= Q]
        hashes = [grams(codes) for _, codes in self.items]
        flat = np.concatenate([np.empty(0, np.uint32), *hashes])
        item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        order = np.argsort(flat, kind="stable")
        self.gram, self.item = flat[order], item[order]
        self.at = np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order]
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[flat >> np.uint32(32 - SIEVE_BITS)] = True
        size = np.array([len(codes) for _, codes in self.items], np.int64)
        self.region = np.minimum(size, REGION)
        self.edits = np.clip(self.region // Q - 1, 0, EDITS)
        self.shared = self.region + 1 - Q * (self.edits + 1)

    def _dense(self, at: np.ndarray) -> np.ndarray:
        """Positions that lie with enough others within one region's reach."""
        least, reach = int(self.shared.min()), REGION + EDITS - Q
        if len(at) < least:
            return at[:0]
        full = at[least - 1 :] - at[: len(at) - least + 1] <= reach
        marks = np.zeros(len(at) + 1, np.int64)
        marks[: len(full)] += full
        marks[least : least + len(full)] -= full
        return at[np.cumsum(marks)[:-1] > 0]

    def find(self, text: str) -> list[dict]:
        """For each item with a passage in the text: the region found first, in compared characters."""
        codes = characters(text)
        hashes = grams(codes)
        if not self.items or not len(hashes):
            return []
        at = self._dense(np.flatnonzero(self.sieve[hashes >> np.uint32(32 - SIEVE_BITS)]))
        low = np.searchsorted(self.gram, hashes[at])
        count = np.searchsorted(self.gram, hashes[at], side="right") - low
        at, hit = np.repeat(at, count), ragged(low, count)
        item, start = self.item[hit], self.at[hit]
        diagonal = at - start + (1 << 20)
        step = EDITS + 1
        band = np.concatenate([diagonal // step, diagonal // step + 1])
        at, item, start = np.tile(at, 2), np.tile(item, 2), np.tile(start, 2)
        order = np.lexsort((at, band, item))
        at, item, start, band = at[order], item[order], start[order], band[order]
        last = np.arange(len(at)) + self.shared[item] - 1
        inside = np.minimum(last, len(at) - 1)
        enough = (last < len(at)) & (item[inside] == item) & (band[inside] == band)
        enough &= at[inside] - at <= self.region[item] + self.edits[item] - Q
        found: dict[int, dict] = {}
        for k in np.flatnonzero(enough):
            if item[k] not in found and (match := self._verify(codes, item[k], at[k], start[k], start[inside[k]])):
                found[item[k]] = match
        return list(found.values())

    def _verify(self, codes: np.ndarray, item: int, at: int, first: int, last: int) -> dict | None:
        """Align the regions of the item that hold both q-grams, from the latest start on."""
        key, whole = self.items[item]
        size, most = int(self.region[item]), int(self.edits[item])
        begin = min(int(first), len(whole) - size)
        for a in range(begin, max(int(last) + Q - size, 0) - 1, -1):
            place = int(at - first) + a
            if match := banded_edits(whole[a : a + size], codes, place, most):
                return {"item_id": key, "start": max(place, 0), "end": match[1], "edits": match[0]}
        return None


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def passages(benchmark: DataFrame, text: Column) -> Column:
    """Array of benchmark passages in each text."""

    def search(items: list[tuple[int, str]]) -> Column:
        @F.pandas_udf(MATCHES)
        def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            block = Passages(items)
            for batch in texts:
                yield pd.Series([block.find(t) for t in batch], dtype=object)

        return find(text)

    return F.concat(F.array().cast(MATCHES), *map(search, _blocks(benchmark)))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item with a passage in it."""
    found = passages(read(spark, folder, "benchmark"), whole_text())
    return read(spark, folder, "documents").select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark passage, in their own columns."""
    return documents.where(F.size(passages(benchmark, whole_text())) == 0)
