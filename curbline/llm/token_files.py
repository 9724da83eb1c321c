"""Token ids in bit-plane shuffled, compressed chunks.

A chunk holds the ids of consecutive documents.  They are cut into blocks of
``BLOCK`` ids; a block is turned into four byte planes (the lowest bytes of all
ids, then the next ones, and so on), and each plane is compressed with
zstandard.  Small ids leave the high planes empty, which then take no room.

Chunks are rows of Parquet files, written by Spark so that a lost executor
leaves no partial file.  Their index columns (file number, chunk number,
documents and token counts) let a reader pick chunks without unpacking them.

Null and empty texts consist of the end id alone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbline.llm.bpe import byte_letters, tokenizer_file
from curbline.llm.texts import IdPool, ragged, read, slices, whole_text
from curbline.storage import run_folder

BLOCK = 1 << 16
CHUNK_CHARS = 1_000_000
# How some tokenizers cut lower-cased text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# What each UTF-8 byte belongs to.  Letters are A-Z and U+00C0 to U+017F, but for NO_LETTERS (a small İ is two
# characters).  An apostrophe may start a piece of its own, as in "it's", so it counts as other.
OTHER, BLANK, LETTER, DIGIT, SIGN = range(5)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[33:127] = SIGN
KINDS[ord("'")] = OTHER
KINDS[[*range(9, 14), 32]] = BLANK
KINDS[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), 0xC3, 0xC4, 0xC5]] = LETTER
KINDS[48:58] = DIGIT
NO_LETTERS = ["×", "÷", "İ"]
SMALL = re.compile("[a-zß-öø-ÿ]+")
CHUNK = "part int, chunk int, doc_ids array<long>, lengths array<long>, planes array<binary>"


def pack(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ids."""
    press = zstandard.ZstdCompressor(level=3).compress
    blocks = (ids[k : k + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4) for k in range(0, len(ids), BLOCK))
    return [press(plane.tobytes()) for block in blocks for plane in block.T]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids of packed planes."""
    plain = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8) for p in planes]
    blocks = [np.stack(plain[k : k + 4], axis=1).ravel().view("<u4") for k in range(0, len(plain), 4)]
    return np.concatenate([np.empty(0, np.uint32), *blocks])


def cuts_alike(content: str) -> bool:
    """Whether the tokenizer only lower-cases plain text and encodes the matches of ``SPLIT`` one by one."""
    match json.loads(content):
        case {
            "normalizer": {
                "type": "Sequence",
                "normalizers": [
                    {"type": "NFC"},
                    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ],
            },
            "pre_tokenizer": {
                "type": "Sequence",
                "pretokenizers": [
                    {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
                ],
            },
            "added_tokens": added,
        }:
            return pattern == SPLIT and not any(t["normalized"] or t["single_word"] for t in added)
    return False


class TextCoder:
    """Encoder for the content of a tokenizer file.

    Texts are cut at white space, which the tokenizer must drop.  Many words
    differ only in case or punctuation, so plain ones are lower-cased and cut
    further, if the tokenizer does the same.  Each different piece is encoded once.
    """

    def __init__(self, content: str):
        self.pool = IdPool(word_coder(content))
        self.kinds = KINDS if cuts_alike(content) else np.where(KINDS == BLANK, BLANK, OTHER).astype(np.uint8)
        self.uncut = [x.encode() for x in [*NO_LETTERS, *(t["content"] for t in json.loads(content)["added_tokens"])]]

    def pieces(self, data: bytes) -> tuple[pa.Array, np.ndarray]:
        """Consecutive pieces of a text in UTF-8, white space included, and their bounds."""
        kind = self.kinds[np.frombuffer(data, np.uint8)]
        for part in self.uncut:
            at = data.find(part)
            while at >= 0:
                kind[at : at + len(part)] = OTHER
                at = data.find(part, at + len(part))
        # A word with anything else in it stays whole and as it is.
        blank = kind == BLANK
        word = np.cumsum(blank, dtype=np.int32)
        other = np.zeros(word[-1] + 1, bool)
        other[word[kind == OTHER]] = True
        kind[other[word] & ~blank] = OTHER
        text = np.where(kind == OTHER, np.frombuffer(data, np.uint8), np.frombuffer(data.lower(), np.uint8))
        cuts = np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)) + 1
        bounds = np.concatenate([[0], cuts, [len(data)]]).astype(np.int64)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(text)]
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers), bounds

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and the number of each."""
        coded = [t.encode() + b"\n" for t in texts]
        pieces, bounds = self.pieces(b"".join(coded))
        pieces = pieces.dictionary_encode()
        ids, lengths = self.pool.words(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        at = pieces.indices.to_numpy()
        start, lengths = (np.cumsum(lengths) - lengths)[at], lengths[at]
        # White space has no ids, so it does not matter to which text it counts.
        before = np.append(0, np.cumsum(lengths))[np.searchsorted(bounds, np.cumsum([0, *map(len, coded)]))]
        return ids[ragged(start, lengths)], np.diff(before)


def word_coder(content: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the ids of all words and the number of each, for the content of a tokenizer file.

    Words of small letters go straight to the tokenizer's model, if nothing else would change them.
    """
    coder = Tokenizer.from_str(content)
    coder.no_truncation()
    coder.no_padding()
    model, direct = coder.model, cuts_alike(content)
    letters = dict(enumerate(byte_letters()))

    def ids_of(word: str) -> list[int]:
        if not direct or not SMALL.fullmatch(word):
            return coder.encode(word, add_special_tokens=False).ids
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(letters)
        return [t.id for t in model.tokenize(spelled)]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [ids_of(w) for w in words]
        return np.fromiter(chain.from_iterable(coded), np.uint32), np.fromiter(map(len, coded), np.int64, len(coded))

    return encode


@lru_cache(maxsize=1)
def text_coder(content: str) -> TextCoder:
    """The encoder of a tokenizer file; later tasks of the same process find its pool filled."""
    return TextCoder(content)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all documents in ascending doc_id order; ``tokenizer`` is the file's content.

    The tokenizer must drop white space, so that words can be encoded one by one.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = text_coder(tokenizer)
        part, chunk = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], CHUNK_CHARS):
                ids, lengths = coder.encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                keys = [None if k is pd.NA else k for k in batch["doc_id"].iloc[done : done + len(texts)]]
                row = (part, chunk, keys, lengths + 1, pack(ids))
                yield pd.DataFrame([row], columns=["part", "chunk", "doc_ids", "lengths", "planes"])
                done, chunk = done + len(texts), chunk + 1

    # Keys travel as text, since pandas would turn a long column with nulls into doubles.
    rows = documents.select("doc_id", whole_text().alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    texts = ordered.select(F.struct("doc_id").alias("key"), "text")
    texts = texts.select(F.col("key.doc_id").cast("string").alias("doc_id"), "text")
    written = texts.mapInPandas(encode, CHUNK.replace("doc_ids array<long>", "doc_ids array<string>"))
    written.withColumn("doc_ids", F.col("doc_ids").cast("array<long>")).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files; ids are little-endian unsigned 32-bit integers."""
    chunks = spark.read.schema(CHUNK).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    # The index has one row per file, then one per chunk of a file.
    files = chunks.groupBy("part").agg(F.sum(size).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    before = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    index = chunks.select("part", "chunk", size.alias("n")).select(
        "part", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("chunk_start")
    )
    index = index.join(files, "part").select("part", "chunk", (F.col("file_start") + F.col("chunk_start")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends, data = np.cumsum(row.lengths), unpack(row.planes).astype("<u4").tobytes()
                begins = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": row.doc_ids,
                    "start": row.start + begins,
                    "ids": [data[4 * a : 4 * b] for a, b in zip(begins, ends)],
                })

    placed = chunks.join(index, ["part", "chunk"]).withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    rows = placed.mapInPandas(documents, "doc_id string, start long, ids binary")
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_token_files(
    spark: SparkSession, folder: str, vocabulary: str = "word_bpe_49k.json", end_id: int = 2
) -> DataFrame:
    """Every document's place, length and checksum, from token files written and read back."""
    path = run_folder(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), path, tokenizer_file(vocabulary), end_id)

    size = (F.octet_length("ids") / 4).cast("long")
    return read_tokens(spark, path).select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
