"""Byte-level BPE encoding and decoding with a pair occurrence index.

The new words of a batch are laid out in one row of symbols, with an index from
each mergeable pair to all its positions.  The active pairs are taken in
ascending order of their ranks, each at all its positions; a merge enters the
two pairs that it makes into the index.  Words seen before are looked up.

Null and empty texts have no ids.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.texts import IdPool, read, slices, whole_text

# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
GONE = -1


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = dict(zip(printable, map(chr, printable))) | {b: chr(256 + k) for k, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class BytePairs:
    """Encoder and decoder for the content of a byte-level BPE tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        self.byte_id = [vocab[x] for x in letters]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # A symbol that no pair holds stands between words; pairs are numbered left * base + right.
        self.end = max(*vocab.values(), *self.special.values()) + 1
        self.base = self.end + 1
        self.rank = {a * self.base + b: r for r, (a, b, _) in enumerate(self.merges)}
        byte_of = {x: b for b, x in enumerate(letters)}
        self.piece = {k: bytes(byte_of[x] for x in piece) for piece, k in vocab.items() if piece not in self.special}
        self.piece |= {k: text.encode() for text, k in self.special.items()}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split = regex.compile(f"({names})") if names else None
        self.pool = IdPool(self.merge)

    def layout(self, words: list[str]) -> np.ndarray:
        """The bytes of all words as symbols, with the end symbol before, between and after them."""
        symbols = [np.array([self.end])]
        # No text holds the byte 0xFF, so it can mark the ends of words.
        table = np.array([*self.byte_id[:0xFF], self.end])
        plain: list[bytes] = []
        for word in [*words, None]:
            if word is not None and word not in self.special:
                plain.append(word.encode())
                continue
            symbols.append(table[np.frombuffer(b"".join(w + b"\xff" for w in plain), np.uint8)])
            if word is not None:
                symbols.append(np.array([self.special[word], self.end]))
            plain = []
        return np.concatenate(symbols)

    def occurrences(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """All positions of each mergeable pair, by its rank."""
        pairs, pair = np.unique(symbols[:-1] * self.base + symbols[1:], return_inverse=True)
        order = np.argsort(pair, kind="stable")
        groups = np.split(order, np.cumsum(np.bincount(pair))[:-1])
        return {self.rank[p]: at.tolist() for p, at in zip(pairs.tolist(), groups) if p in self.rank}

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one word after another, and the number of ids of each."""
        row = self.layout(words)
        places = self.occurrences(row)
        symbols, after, before = row.tolist(), list(range(1, len(row) + 1)), list(range(-1, len(row) - 1))
        rank_of, base = self.rank.get, self.base
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, whole = self.merges[rank]
            at = places.pop(rank)
            if left == right:
                # Of positions that overlap, as in "aaa", the leftmost merges first.
                at.sort()
            for k in at:
                if symbols[k] != left or symbols[gone := after[k]] != right:
                    continue
                symbols[k], symbols[gone] = whole, GONE
                after[k] = following = after[gone]
                before[following] = k
                previous = before[k]
                if (r := rank_of(symbols[previous] * base + whole)) is not None:
                    if r in places:
                        places[r].append(previous)
                    else:
                        places[r] = [previous]
                        heapq.heappush(active, r)
                if (r := rank_of(whole * base + symbols[following])) is not None:
                    if r in places:
                        places[r].append(k)
                    else:
                        places[r] = [k]
                        heapq.heappush(active, r)
        row = np.array(symbols)
        row = row[row != GONE]
        return row[row != self.end], np.diff(np.flatnonzero(row == self.end)) - 1

    def words(self, text: str) -> list[str]:
        if not self.split or not any(s in text for s in self.special):
            return WORDS.findall(text)
        out = []
        for k, part in enumerate(self.split.split(text)):
            out += [part] if k % 2 else WORDS.findall(part)
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.pool.documents([self.words(t) for t in texts])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.piece.__getitem__, ids.tolist())).decode("utf-8", "replace")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in the folder, by default the one named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def token_digests(content: str, text: Column) -> Column:
    """Struct (n_tokens, ids_sha256, decoded_sha256) for each text, encoded and decoded again."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(content)
        for batch in texts:
            rows = [
                (len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(pairs.decode(ids).encode()).hexdigest())
                for part in slices(batch)
                for ids in pairs.encode(part)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Every document encoded and decoded: token count and digests of its ids and decoded text."""
    found = token_digests(tokenizer_file(vocabulary), whole_text())
    return read(spark, folder, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def encode_documents(documents: DataFrame, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """doc_id and token ids of every document."""
    content = tokenizer_file(vocabulary)
    texts = documents.select("doc_id", whole_text().alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(content)
        for batch in batches:
            done = 0
            # Each slice leaves the worker before the next one is read.
            for part in slices(t.as_py() for t in batch["text"]):
                ids = pairs.encode(part)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                coded = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(part)), coded], ["doc_id", "ids"])
                done += len(part)

    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")
