"""Ranked lexical search by exact inner products over sparse ball trees.

A document's score for an item is the inner product of the item's term weights
and the document's term impacts, in integers.  Each task arranges its documents
in ball trees: a node holds a centroid and a radius, which bound the score of
every document below it.  An item descends the trees best-first and stops when
no bound reaches the least score it still needs, so whole subtrees are never
scored.  Bounds are rounded up; leaves are scored exactly.

Items are taken in blocks, one after another.  A block is small (``BLOCK_CHARS``
characters, or one longer item), so that its terms fit every task, and all
documents are searched for each.  Only terms of the block are kept of a document.

Terms are runs of letters and digits and of all characters beyond ASCII; only
A-Z are lower-cased.  Null and empty texts have no terms: such items find
nothing, and such documents are never found.  Equal scores rank by doc_id, null
first.  Repeated documents rank one after another; a repeated row of an item
counts once, and two texts under one item_id are ranked apart.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.texts import ragged, read, whole_text
from curbline.operators.ranking import top_k_per_group
from curbline.storage import run_folder

BLOCK_CHARS = 1_000_000
LEAF = 32
# Length normalisation, in percent, and the unit of an impact.
LENGTH_PERCENT = 75
UNIT = 1_000_000_000
# Share of a bound that covers the rounding errors of its sums.
MARGIN = 1e-9
NO_ID = -(1 << 63)

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


class Item(NamedTuple):
    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Distinct rows (item_id, text) in blocks of bounded size."""
    block, size = [], 0
    for row in items.select("item_id", whole_text().alias("text")).distinct().toLocalIterator():
        if block and size + len(row.text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row.text)
    if block:
        yield block


def term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, counts): the number of all terms, and the counts of the numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, found, counts = [], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                known = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                own, times = np.unique(known[known >= 0], return_counts=True)
                length.append(len(words))
                found.append(own)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(length, pa.int64()),
                    pa.array(found, pa.list_(pa.int32())),
                    pa.array(counts, pa.list_(pa.int64())),
                ],
                ["doc_id", "length", "terms", "counts"],
            )

    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), whole_text().alias("text"))
    return texts.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


class Rows:
    """Documents as sparse rows: ids, and the terms and impacts of each."""

    def __init__(self, ids: np.ndarray, size: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids, self.size, self.terms, self.impacts = ids, size, terms, impacts
        self.start = np.cumsum(size) - size

    def take(self, rows: np.ndarray) -> Rows:
        at = ragged(self.start[rows], self.size[rows])
        return Rows(self.ids[rows], self.size[rows], self.terms[at], self.impacts[at])

    def dot(self, values: np.ndarray) -> np.ndarray:
        """Inner product of each row with a dense vector."""
        return np.add.reduceat(values[self.terms] * self.impacts, self.start)


class Block:
    """The items of a block with their term weights, and the best documents found for each."""

    def __init__(self, items: list[Item], weights: np.ndarray, most: int):
        self.items, self.weights, self.most = items, weights, most
        # Scaling both sides by the root of the weight keeps the product and tightens the bounds.
        self.scale = np.sqrt(weights.astype(float))
        self.terms = np.concatenate([i.terms for i in items])
        self.values = np.concatenate([i.repeats for i in items]) * self.scale[self.terms]
        size = np.array([len(i.terms) for i in items])
        self.start = np.cumsum(size) - size
        self.norm = np.sqrt(np.add.reduceat(self.values**2, self.start))
        self.best: list[list[tuple[int, int]]] = [[] for _ in items]

    def bounds(self, centroid: np.ndarray, radius: float, reach: np.ndarray) -> np.ndarray:
        """The highest score that each item can have in a ball.

        ``reach`` says how far the ball extends beyond its centroid along each
        term; along the item's own terms that may be less than the radius.
        """
        centre = np.add.reduceat(self.values * centroid[self.terms], self.start)
        own = np.sqrt(np.add.reduceat(reach[self.terms] ** 2, self.start))
        return (centre + self.norm * np.minimum(own, radius)) * (1 + MARGIN) + 1

    def search(self, tree: Ball) -> None:
        """Update the best documents of every item with those of a tree."""
        weights = np.zeros(len(self.weights), np.int64)
        for number, item in enumerate(self.items):
            weights[item.terms] = item.repeats * self.weights[item.terms]
            best = self.best[number]
            todo = [(-tree.bounds[number], 0, tree)]
            made = 0
            while todo:
                bound, _, node = heappop(todo)
                least = -best[-1][0] if len(best) == self.most else 1
                if -bound < least:
                    break
                if node.rows is None:
                    for child in node.children:
                        made += 1
                        heappush(todo, (max(bound, -child.bounds[number]), made, child))
                    continue
                scores = node.rows.dot(weights)
                good = scores >= least
                if good.any():
                    best += zip((-scores[good]).tolist(), node.rows.ids[good].tolist())
                    best.sort()
                    del best[self.most :]
            weights[item.terms] = 0


class Ball:
    """A node of a ball tree: bounds for the items of a block, and two children or the rows of a leaf."""

    def __init__(self, rows: Rows, block: Block):
        scaled = Rows(rows.ids, rows.size, rows.terms, rows.impacts * block.scale[rows.terms])
        width = len(block.weights)
        centroid = np.bincount(scaled.terms, scaled.impacts, width) / len(rows.ids)
        top = np.zeros(width)
        np.maximum.at(top, scaled.terms, scaled.impacts)
        norms = np.add.reduceat(scaled.impacts**2, scaled.start)

        def apart(point: np.ndarray) -> np.ndarray:
            return np.maximum(norms - 2 * scaled.dot(point) + point @ point, 0)

        from_centre = apart(centroid)
        radius = math.sqrt(from_centre.max() + MARGIN * (norms.max() + centroid @ centroid))
        self.bounds = block.bounds(centroid, radius, np.maximum(top - centroid, 0))
        self.rows, self.children = (rows, ()) if len(rows.ids) <= LEAF else (None, self._split(rows, scaled, from_centre, apart, block))

    @staticmethod
    def _split(rows: Rows, scaled: Rows, from_centre: np.ndarray, apart, block: Block) -> tuple[Ball, Ball]:
        """Halve the rows by whether they lie nearer to one far row or to the row farthest from it."""

        def dense(k: int) -> np.ndarray:
            point = np.zeros(len(block.weights))
            one = slice(scaled.start[k], scaled.start[k] + scaled.size[k])
            point[scaled.terms[one]] = scaled.impacts[one]
            return point

        from_first = apart(dense(from_centre.argmax()))
        order = np.argsort(from_first - apart(dense(from_first.argmax())), kind="stable")
        half = len(order) // 2
        return Ball(rows.take(order[:half]), block), Ball(rows.take(order[half:]), block)


def search_block(spark: SparkSession, documents: DataFrame, block: list[tuple], most: int) -> DataFrame | None:
    """(item, item_id, doc_id, score): candidates that include the best documents for each item of a block."""
    counted = [(item_id, Counter(terms(text))) for item_id, text in block]
    numbers = {t: k for k, t in enumerate(sorted({t for _, c in counted for t in c}))}
    if not numbers:
        return None
    items = [
        Item(item_id, np.array([numbers[t] for t in c]), np.array(list(c.values()), np.int64)) for item_id, c in counted if c
    ]
    path = run_folder(spark, "search")
    term_counts(documents, numbers).write.parquet(path)
    table = spark.read.parquet(path)
    whole = table.where("length > 0").agg(F.count("*").alias("documents"), F.sum("length").alias("length")).first()
    holding = np.zeros(len(numbers), np.int64)
    for r in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r.term] = r["count"]
    total, length = whole.documents, whole.length or 1
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Block(items, weights, most)
        for batch in batches:
            if not batch.num_rows:
                continue
            size = batch["terms"].value_lengths().to_numpy()
            times = batch["counts"].flatten().to_numpy()
            norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch["length"].to_numpy() * total // length
            impacts = UNIT * times // (1000 * times + 8 * np.repeat(norm, size))
            found.search(Ball(Rows(batch["doc_id"].to_numpy(), size, batch["terms"].flatten().to_numpy(), impacts), found))
        rows = [(k, items[k].item_id, doc_id, -score) for k, best in enumerate(found.best) for score, doc_id in best]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                ["item", "item_id", "doc_id", "score"],
            )

    return table.where("size(terms) > 0").mapInArrow(search, "item int, item_id long, doc_id long, score long")


def best_documents(spark: SparkSession, documents: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring documents (doc_id, text) with a score above 0 for each item (item_id, text)."""
    found = [search_block(spark, documents, block, most) for block in item_blocks(items)]
    found = [f for f in found if f is not None]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    ranked = [top_k_per_group(f, ["item"], [F.col("score").desc(), F.col("doc_id").asc()], most) for f in found]
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return reduce(DataFrame.unionByName, ranked).select("item_id", "rank", doc_id.alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"))
