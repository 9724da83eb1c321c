"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most r bits agree on one of r + 1 bit blocks,
and on one of r + 1 blocks of the bits that remain.  Each choice of two blocks
is a shard key, so linked fingerprints meet in a shard.  A BK-tree over each
shard finds the links within the radius; a shard returns links that join its
groups, not all pairs, and the groups are joined over all shards.

The trees travel to the tasks by shuffle, not by broadcast, since the number
of fingerprints grows with the corpus.

Null and empty texts have fingerprint zero and link like any other.  Copies
share one fingerprint, which enters the trees once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.components import connected_components
from curbline.llm.texts import lower_words, ragged, read, whole_text

BITS = 64
HASHES_AT_ONCE = 60_000
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included."""
    words = lower_words(text)
    if not words:
        return 0
    parts = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42))
    ones, total = np.zeros(BITS, np.int64), 0
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)):
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
        total += len(some)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text, as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return simhash(text)


def shard_masks(radius: int) -> list[int]:
    """Bit masks, one of which any two fingerprints within the radius agree on."""

    def blocks(bits: list[int]) -> list[list[int]]:
        return [part.tolist() for part in np.array_split(bits, radius + 1)]

    whole = list(range(BITS))
    chosen = [a + b for a in blocks(whole) for b in blocks([x for x in whole if x not in a])]
    return [int(np.array(sum(1 << x for x in bits), np.uint64).astype(np.int64)) for bits in chosen]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; ``parent`` points at each group's smallest row."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


class BkForest:
    """One BK-tree for each run of equal shard numbers; children are keyed by distance."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.root = np.searchsorted(shard, shard)
        items = np.flatnonzero(self.root != np.arange(len(prints)))
        at, edges, children = self.root[items], [], []
        while len(items):
            edge = at * (BITS + 1) + _distance(prints[items], prints[at])
            edge, first, group = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(edge)
            children.append(items[first])
            at = items[first][group]
            rest = at != items
            items, at = items[rest], at[rest]
        edge = np.concatenate([np.empty(0, np.int64), *edges])
        order = np.argsort(edge)
        self.edge = edge[order]
        self.child = np.concatenate([np.empty(0, np.int64), *children])[order]

    def groups(self, radius: int) -> np.ndarray:
        """For each fingerprint, the first row that links within the radius lead to in its shard."""
        parent = np.arange(len(self.prints))
        todo = [(parent.copy(), self.root)]
        while todo:
            query, node = todo.pop()
            if len(query) > PAIRS_AT_ONCE:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            d = _distance(self.prints[query], self.prints[node])
            near = (d <= radius) & (query != node)
            _unite(parent, query[near], node[near])
            key = node * (BITS + 1)
            low = np.searchsorted(self.edge, key + np.maximum(d - radius, 0))
            high = np.searchsorted(self.edge, key + np.minimum(d + radius, BITS), side="right")
            if (high > low).any():
                todo.append((np.repeat(query, high - low), self.child[ragged(low, high - low)]))
        return parent


def shard_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect every group within the radius."""
    shards = F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits"))
        for k, mask in enumerate(shard_masks(radius))
    ]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            new = (rows["block"].diff().fillna(0) != 0) | (rows["bits"].to_numpy() != rows["bits"].shift(fill_value=0).to_numpy())
            found = rows["print"].to_numpy()
            group = BkForest(np.cumsum(new.to_numpy()), found).groups(radius)
            far = group != np.arange(len(found))
            return pd.DataFrame({"a": found[far], "b": found[group[far]]})

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows["block"] == rows["block"].iloc[-1]) & (rows["bits"] == rows["bits"].iloc[-1])
            held = rows[last].reset_index(drop=True)
            if not last.all():
                yield links(rows[~last].reset_index(drop=True))
        if held is not None:
            yield links(held)

    dealt = prints.select("print", shards.alias("shard")).select("shard.*", "print")
    dealt = dealt.repartition("block", "bits").sortWithinPartitions("block", "bits", "print")
    return dealt.mapInPandas(search, "a long, b long")


def fingerprint_groups(rows: DataFrame, radius: int = 3) -> DataFrame:
    """(print, label, component_id) for rows (doc_id, print): the smallest doc_id of each group."""
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("least"))
    labels = connected_components(shard_links(prints.select("print"), radius))
    labelled = prints.join(labels.withColumnRenamed("node", "print"), "print", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "print")).select("print", "label", "least")
    joined = labels.select("label").distinct()
    least = labelled.join(joined, "label", "left_semi").groupBy("label").agg(F.min("least").alias("group_least"))
    return labelled.join(least, "label", "left").select(
        "print", "label", F.coalesce("group_least", "least").alias("component_id")
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint in hex, and the smallest doc_id of its group."""
    rows = documents.select("doc_id", fingerprints(whole_text(), shingle).alias("print")).checkpoint()
    return rows.join(fingerprint_groups(rows, radius), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Documents with one row of each group kept, the one with the smallest doc_id."""
    columns = documents.columns
    marked = documents.select(
        F.struct(*columns).alias("row"), "doc_id", fingerprints(whole_text(), shingle).alias("print")
    )
    groups = fingerprint_groups(marked.select("doc_id", "print").checkpoint(), radius)
    first = marked.join(groups, "print").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["label"]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, folder, "documents"))
