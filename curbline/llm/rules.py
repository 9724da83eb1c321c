"""Quality rules and a hashed n-gram likelihood ratio, in DataFrame functions only.

Base rules count words, symbols, repeated lines and repeated three-word windows
of a text.  Texts that pass them are judged by their words' log-likelihood
ratio between two multinomials over hashed words and word pairs: one of trusted
documents, one of all documents.  The ratio is divided by the number of
features.

Texts are dealt into folds, and each is judged by the counts of the other folds,
so that no text vouches for itself.  The threshold is the ratio that all but a
small share of the trusted texts reach, so it follows the size of the corpus.

Null and empty texts have no words and fail the base rules.  Without trusted
documents the ratio is zero, and the base rules alone decide.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType

from curbline.llm.texts import read, whole_text
from curbline.storage import run_folder

SPACE = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 12
FOLDS = 8
ADDED = 1.0
# Share of trusted texts that may fall below the threshold.
TRUSTED_LOSS = 0.02
MIN_WORDS = 50
# Width of the steps in which ratios are counted to find the threshold.
STEP = 1e-3


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(found: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""

    def covered(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        twice = F.filter(windows, lambda w, k: (
            F.get(windows, k - 1)["h"].eqNullSafe(w["h"]) | F.get(windows, k + 1)["h"].eqNullSafe(w["h"])
        ))
        places = F.sort_array(F.transform(twice, lambda w: w["at"]))
        return let(places, lambda p: F.aggregate(
            p,
            F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n")),
            lambda a: a["n"],
        ))

    def count(hashes: Column) -> Column:
        # Most texts repeat no window, so only the others are sorted.
        windows = F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
        none = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(none, F.lit(0).cast("long")).otherwise(let(F.sort_array(windows), covered))

    def windows_of(single: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(single) - 3)
        return F.transform(starts, lambda k: F.xxhash64(F.get(single, k), F.get(single, k + 1), F.get(single, k + 2)))

    hashed = let(F.transform(found, lambda w: F.xxhash64(w)), lambda h: let(windows_of(h), count))
    return F.when(F.size(found) < 3, F.lit(0).cast("long")).otherwise(hashed)


def word_hashes(found: Column) -> Column:
    """Hashes of the lower-cased words."""
    return F.transform(found, lambda w: F.xxhash64(F.lower(w)))


def bucket(*parts: Column) -> Column:
    """Bucket of a word, given by its hash, or of a pair of words."""
    return (parts[0] if len(parts) == 1 else F.xxhash64(*parts)).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def features(found: Column) -> Column:
    """Buckets of the lower-cased words and of their pairs."""
    return let(word_hashes(found), lambda h: F.concat(
        F.transform(h, lambda x: bucket(x)), F.transform(h, lambda x, k: bucket(x, F.get(h, k + 1)))
    ))


def text_fold(folds: int) -> Column:
    """Fold of a text; copies share one."""
    return F.pmod(F.xxhash64(whole_text()), F.lit(folds)).cast("int")


def text_buckets(documents: DataFrame) -> DataFrame:
    """``doc_id``, fold and buckets of each document, without its text.

    The buckets are sorted small numbers, so those that occur often in a text lie
    together and compress well when they are shuffled.
    """
    # Spark sorts numbers much faster where the type rules out nulls.
    buckets = F.sort_array(features(words(whole_text())).cast(ArrayType(ShortType(), containsNull=False)))
    return documents.select("doc_id", text_fold(FOLDS).alias("fold"), buckets.alias("buckets"))


def bucket_weights(documents: DataFrame) -> list[float]:
    """For each fold, the log ratio of each bucket's trusted count to the expected one in the other folds' rows (fold, buckets, trusted).

    The table has ``FOLDS * BUCKETS`` rows, whatever the size of the corpus.
    """
    # Unlike explode, explode_outer makes Spark add no filter on the size of the buckets, which would compute them twice.
    rows = documents.select("trusted", "fold", F.explode_outer("buckets").alias("bucket")).where("bucket is not null")
    rows = rows.select("trusted", (F.col("fold") * BUCKETS + F.col("bucket")).alias("place"))
    counts = rows.groupBy("place").agg(F.count("*").alias("n"), F.count(F.when(F.col("trusted"), 1)).alias("good"))
    every, good = np.zeros((FOLDS, BUCKETS)), np.zeros((FOLDS, BUCKETS))
    for r in counts.collect():
        every.flat[r.place], good.flat[r.place] = r.n, r.good
    every, good = every.sum(axis=0) - every, good.sum(axis=0) - good
    share = good.sum(axis=1, keepdims=True) / np.maximum(every.sum(axis=1, keepdims=True), 1)
    # A bucket without counts says nothing, so its weight is zero.
    return np.where(share > 0, np.log((good + ADDED) / (every * share + ADDED)), 0.0).ravel().tolist()


def judged(documents: DataFrame, weights: list[float], keep: list[str]) -> DataFrame:
    """Counts of the base rules, their verdict, and the ratio for each document; ``weights`` has ``BUCKETS`` for each fold."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    text = whole_text()

    def counts(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        own = F.slice(table, text_fold(len(weights) // BUCKETS) * BUCKETS + 1, BUCKETS)
        ratio = let(own, lambda t: let(word_hashes(w), lambda h: F.aggregate(
            F.transform(h, lambda x, k: F.get(t, bucket(x)) + F.get(t, bucket(x, F.get(h, k + 1)))),
            F.lit(0.0),
            lambda a, b: a + b,
            lambda a: a / F.greatest(2 * F.size(h), F.lit(1)),
        )))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
            ratio.alias("ratio"),
        )

    found = documents.select(*keep, let(words(text), counts).alias("found")).select(*keep, "found.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed)


def reached_by_most(ratios: DataFrame, loss: float) -> float | None:
    """The value that all but a share ``loss`` of the column ``ratio`` reach: its exact percentile, None without rows.

    The percentile lies between two neighbours in sorted order.  Counts per step tell
    which steps hold them, so only the rows of those steps are compared.
    """
    stepped = ratios.select("ratio", F.floor(F.col("ratio") / STEP).alias("step"))
    counts = sorted(stepped.groupBy("step").count().collect())
    if not counts:
        return None
    ends = np.cumsum([n for _, n in counts])
    place = loss * float(ends[-1] - 1)
    low, high = int(np.floor(place)), int(np.ceil(place))
    first, last = np.searchsorted(ends, [low, high], side="right")
    before = ends[first] - counts[first][1]
    near = stepped.where(F.col("step").between(counts[first][0], counts[last][0]))
    share = [float((k - before + 0.5) / (ends[last] - before)) for k in (low, high)]
    below, above = near.agg(*[F.expr(f"percentile_disc({x!r}D) within group (order by ratio)") for x in share]).first()
    return below if low == high else (high - place) * below + (place - low) * above


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document; all documents labelled good and not toxic are trusted."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    good = read(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    # The trusted keys grow with the corpus, so they are shuffled, not broadcast; one side fits a hash table, which saves sorting buckets.
    marked = text_buckets(documents).join(good.withColumn("trusted", F.lit(True)).hint("shuffle_hash"), "doc_id", "left")
    path = run_folder(spark, "rules")
    judged(documents, bucket_weights(marked), ["doc_id"]).write.parquet(path)
    found = spark.read.parquet(path)
    least = reached_by_most(found.where(~F.col("base_failed")).join(good, "doc_id", "left_semi"), TRUSTED_LOSS)
    reached = F.lit(True) if least is None else F.col("ratio") >= least
    verdict = found.withColumn("kept", ~F.col("base_failed") & reached)
    return verdict.select(*[c for c in verdict.columns if c != "ratio"], "ratio")
