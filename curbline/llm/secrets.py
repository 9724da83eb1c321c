"""Secret scanning with patterns and sliding-window entropy.

Three patterns find assigned values, cloud access keys and long hex strings.
Beyond them, each run of key characters is scanned with a window of fixed
width: the Shannon entropy of its characters is kept up to date from counts as
the window moves.  A run is a secret of kind ``entropy`` if a window reaches
the threshold of the run's character class, unless the allow-list knows it.  If
a pattern has found part of a run, the rest is scanned by itself.  Offsets are
code points, ends exclusive.

Null and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.texts import read, whole_text

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ASSIGN_NAMES = ("passw", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")
MIN_VALUE = 6

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# What is left of a run beside a known secret, without the characters that join them.
REST = re.compile(r"[A-Za-z0-9][A-Za-z0-9+/_=-]{18,}[A-Za-z0-9]")
# Words and numbers that are joined without mixing letters and digits, as in names and titles.
NAME = r"[+/_=-]*(?:(?:{0}+|[0-9]+)(?:[+/_=-]+|$))+"
# Character classes, each with its least entropy in bits per character; the first that fits counts.
# Names need more than others, since 98 % of ordinary ones stay below 3.9, or 4.1 in mixed case.
CLASSES = (
    (re.compile(r"[0-9]+"), 3.1),
    (re.compile(r"[0-9a-fA-F-]+"), 3.1),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+"), 3.7),
    (re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+"), 3.8),
    (re.compile(NAME.format("[a-z]") + "|" + NAME.format("[A-Z]")), 3.9),
    (re.compile(NAME.format("[A-Za-z]")), 4.1),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
)
# Runs that look random but are public: UUIDs, and paths and addresses.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"/?([a-z0-9_-]{1,19}/)+[A-Za-z0-9_-]{0,19}"),
)
# Marks of a sample value.  They excuse only themselves, not what a run holds beside them.
SAMPLE = re.compile(r"example|placeholder|abcdefghij|0123456789", re.I)


def _gain(n: int) -> float:
    return n * math.log2(n) if n else 0.0


def peak_entropy(run: str, width: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits, of any window over the run."""
    counts: dict[str, int] = {}
    total = best = 0.0
    for k, new in enumerate(run):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += _gain(n + 1) - _gain(n)
        if k >= width:
            n = counts[old := run[k - width]]
            counts[old] = n - 1
            total += _gain(n - 1) - _gain(n)
        if k >= width - 1:
            best = max(best, math.log2(width) - total / width)
    return best


def looks_random(run: str) -> bool:
    if SAMPLE.search(run):
        return any(looks_random(part) for part in SAMPLE.split(run) if len(part) >= WINDOW)
    least = next(least for kind, least in CLASSES if kind.fullmatch(run))
    return peak_entropy(run) >= least and not any(a.fullmatch(run) for a in ALLOWED)


def uncovered(runs: list[re.Match], known: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """The runs that no known span touches, and the rests of the others; runs and spans are in order."""
    first = 0
    for run in runs:
        at, end = run.span()
        while first < len(known) and known[first][2] <= at:
            first += 1
        k = first
        while k < len(known) and known[k][0] < end:
            if rest := REST.search(run.string, at, max(at, known[k][0])):
                yield rest
            at, k = max(at, known[k][2]), k + 1
        if k == first:
            yield run
        elif at < end and (rest := REST.search(run.string, at, end)):
            yield rest


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) of a text in order."""
    spans, lower = [], text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    # Keys and hex strings lie within runs of key characters, and those within words.
    runs = list(CANDIDATE.finditer(text)) if max(map(len, text.split()), default=0) >= WINDOW else []
    for run in runs:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, *run.span())]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *run.span())]
    spans += [(m.start(), 3, m.end()) for m in uncovered(runs, sorted(spans)) if looks_random(m[0])]
    return sorted(spans)


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with each stretch covered by spans replaced by the mark."""
    out, done = [], 0
    for start, _, end in secret_spans(text):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def spans(text: Column) -> Column:
    """Array of (start, kind, end) for each text."""

    @F.pandas_udf("array<struct<start: long, kind: string, end: long>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in secret_spans(t)] for t in batch])

    return scan(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, all spans, and a digest of the pattern spans."""
    found = read(spark, folder, "documents").select("doc_id", spans(whole_text()).alias("spans"))

    def joined(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count("entropy"),
    )


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark; null texts stay null."""

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([None if t is None else redact(t) for t in batch], dtype=object)

    changed = documents.withColumn("text", clean("text"))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else changed
