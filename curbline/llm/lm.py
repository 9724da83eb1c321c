"""Language-model scores from a weighted backoff automaton.

The model is a smoothed bigram model over all learning texts.  Each word is a
state; a known pair of words is an arc from one to the other, and a failure arc
leads from each state to the root, which has an arc for every word.  The share of
a state that the failure arc gets falls slowly as the state's count grows, as do
new words after it.  One pass over a text from left to right carries the state
and adds up log10 probabilities.

The automaton grows with the corpus, so no task holds it whole.  Texts are cut
into blocks of bounded size.  A block lists its words and pairs once, by 64-bit
hashes in ascending order, with their counts; the counts are added up over all
blocks in buckets of hashes and come back in the same order, without the hashes.

Null and empty texts consist of the end token alone.  Without learning texts,
every score is 0; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.texts import fold, lower_words, read, whole_text

# Neither can be a word, since words hold no white space.
START, END = b" ", b"\n"
ADDED = 0.1
# A state seen n times keeps BACKOFF * n ** GROWTH further observations for the root.
BACKOFF, GROWTH = 2.0, 0.9
BLOCK_CHARS = 8_000_000
# Characters of text whose words and pairs make up one bucket of hashes.
BUCKET_CHARS = 16_000_000
WORD, PAIR = 0, 1
# Odd factor that tells the first word of a pair from the second.
FIRST = np.uint64(0x9E3779B97F4A7C15)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as eight planes of bytes; sorted or small ones then compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(planes: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


class Tokens:
    """Words of some texts as numbers, each text with its end, and the hashes of words and pairs."""

    def __init__(self, texts: list[str]):
        index = {START: 0, END: 1}
        self.texts = []
        for text in texts:
            words = [*lower_words(text), END]
            self.texts.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words)))
        self.size = len(index)
        self.words = np.concatenate(self.texts)
        before = np.concatenate([np.r_[0, t[:-1]] for t in self.texts])
        # Each distinct pair as before * size + word, and the pair of every token.
        self.pairs, self.pair = np.unique(before * self.size + self.words, return_inverse=True)
        word = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, self.size)
        self.keys = {WORD: word, PAIR: word[self.pairs // self.size] * FIRST + word[self.pairs % self.size]}


def block_counts(rows: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Words and pairs of a block by bucket, with their counts in its learning texts."""
    tokens = Tokens(rows["text"].tolist())
    learns = np.repeat(rows["learns"].to_numpy(float), [len(t) for t in tokens.texts])
    out = []
    for kind, items in ((WORD, tokens.words), (PAIR, tokens.pair)):
        keys = tokens.keys[kind]
        order = np.argsort(keys)
        keys, n = keys[order], np.bincount(items, learns, len(keys)).astype(np.int64)[order]
        bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        for first, k, c in zip(bucket[np.r_[0, cuts]], np.split(keys, cuts), np.split(n, cuts)):
            out.append((rows["block"].iloc[0], kind, first, pack(k), pack(c)))
    return pd.DataFrame(out, columns=["block", "kind", "bucket", "keys", "n"])


def bucket_totals(rows: pd.DataFrame) -> pd.DataFrame:
    """The counts of a bucket added up over all blocks, for each block in the order of its keys."""
    keys = [unpack(k, np.uint64) for k in rows["keys"]]
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.concatenate([unpack(c, np.int64) for c in rows["n"]])
    totals = np.bincount(at, n, len(found)).astype(np.int64)[at]
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return rows[["block", "kind", "bucket"]].assign(n=[pack(part) for part in np.split(totals, cuts)])


def bucket_size(rows: pd.DataFrame) -> pd.DataFrame:
    """Tokens and distinct words in the learning texts, over one bucket of words."""
    if rows["kind"].iloc[0] != WORD:
        return pd.DataFrame({"tokens": [0], "words": [0]})
    keys = np.concatenate([unpack(k, np.uint64) for k in rows["keys"]])
    n = np.concatenate([unpack(c, np.int64) for c in rows["n"]])
    return pd.DataFrame({"tokens": [n.sum()], "words": [len(np.unique(keys[n > 0]))]})


class Automaton:
    """The states and arcs that a block of texts needs."""

    def __init__(self, tokens: Tokens, totals: pd.DataFrame, total: int, distinct: int):
        self.size = tokens.size
        counts = {}
        for kind, keys in tokens.keys.items():
            parts = totals[totals["kind"] == kind].sort_values("bucket")["n"]
            counts[kind] = np.empty(len(keys), np.int64)
            counts[kind][np.argsort(keys)] = np.concatenate([unpack(n, np.int64) for n in parts])
        self.count = counts[WORD]
        root = (self.count + ADDED) / (total + ADDED * (distinct + 1))
        # Every text has one start and one end.
        seen = np.r_[self.count[1], self.count[1:]]
        spare = BACKOFF * seen**GROWTH
        known = counts[PAIR] > 0
        pairs, n = tokens.pairs[known], counts[PAIR][known]
        state, word = pairs // self.size, pairs % self.size
        weight = np.log10((n + spare[state] * root[word]) / (seen[state] + spare[state]))
        self.root = np.log10(root)
        self.arcs = dict(zip(pairs.tolist(), weight.tolist()))
        self.failure = np.log10(np.where(seen > 0, spare / np.maximum(seen + spare, 1), 1.0)).tolist()
        self.root_arcs = self.root.tolist()

    def score(self, words: np.ndarray) -> float:
        """Log10 probability of a text, read once from left to right."""
        arcs, failure, root, size = self.arcs, self.failure, self.root_arcs, self.size
        state, total = 0, 0.0
        for word in words.tolist():
            weight = arcs.get(state * size + word)
            total += failure[state] + root[word] if weight is None else weight
            state = word
        return total


def score_texts(texts: DataFrame, learns: Column, keep: list[str]) -> DataFrame:
    """Scores of all rows (text and the columns to keep) by a model of those where ``learns`` is true."""
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = max(1, (chars // BUCKET_CHARS).bit_length())
    block = F.pmod(F.xxhash64(*keep, "text"), F.lit(chars // BLOCK_CHARS + 1)).alias("block")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*keep).schema)
    texts = texts.select(*keep, whole_text().alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"), block)

    # Both uses of the texts, and both uses of the counts, share one shuffle.
    counts = texts.groupBy("block").applyInPandas(
        lambda rows: block_counts(rows, bits), "block long, kind int, bucket long, keys binary, n binary"
    )
    buckets = counts.groupBy("kind", "bucket")
    size = buckets.applyInPandas(bucket_size, "tokens long, words long")
    size = size.agg(F.struct(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).alias("size"))
    totals = buckets.applyInPandas(bucket_totals, "block long, kind int, bucket long, n binary")
    totals = totals.withColumn("size", size.scalar()).select("block", "kind", "bucket", "n", "size.*")

    def score(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        tokens = Tokens(rows["text"].tolist())
        total = int(totals["tokens"].iloc[0])
        automaton = Automaton(tokens, totals, total, int(totals["words"].iloc[0]))
        out = rows[keep].copy()
        out["n_tokens"] = [len(t) for t in tokens.texts]
        out["n_known"] = [int((automaton.count[t] > 0).sum()) for t in tokens.texts]
        out["train_tokens"] = total
        out["base_score"] = [float(automaton.root[t].sum()) for t in tokens.texts]
        out["score"] = [automaton.score(t) for t in tokens.texts]
        return out

    schema = f"{kept}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by a model of nine tenths of them."""
    documents = read(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 10) == 0).alias("held_out"))
    return score_texts(documents, ~F.col("held_out"), ["doc_id", "held_out"])
