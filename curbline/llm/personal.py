"""Personal data in texts: patterns, and identifiers found by their context.

Four patterns find email and IP addresses, payment card numbers and phone
numbers.  They are the seeds of a bootstrap for identifiers that no pattern
knows, such as account numbers or numbers in an unusual format:

1. Every identifier-like string is noted with the words before and after it.
2. Strings and contexts form a graph.  A context is as reliable as the share of
   its strings that are personal, and a string is as personal as its most
   reliable context; known strings count fully.  A few rounds settle the scores.
3. Strings in a reliable context are reported as kind ``context``.

Everything runs in DataFrame functions.  Texts are scanned once; afterwards only
spans and contexts move.  Offsets are code points, ends exclusive.

Null and empty texts have no spans.  Every input row gives one output row, also
if doc_ids are null or repeat.  Copies of a text add nothing to a context, since
each different string counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.rules import let
from curbline.llm.texts import read, whole_text
from curbline.storage import run_folder

# Possessive quantifiers and checks of the character before keep the time linear in long texts; the matches are the
# same as without them.
LOCAL = r"[A-Za-z0-9._%+-]"
ADDRESS = rf"{LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
EMAIL = rf"(?:\G|(?<!{LOCAL})){ADDRESS}"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Six or more digits, perhaps after a few letters, with up to two characters between neighbours.
NUMBER = r"(?<![A-Za-z0-9])[A-Za-z]{0,4}[0-9](?:[\x20()./-]{0,2}[0-9]){5,}+"
IDENTIFIER = "|".join((rf"(?<!{LOCAL}){ADDRESS}", IP, PHONE, NUMBER, CARD))
KINDS = ("email", "ip", "card", "phone", "context")
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Characters around a string in which its two neighbouring words are looked for.
NEAR = 60
ROUNDS = 3
# Least reliability of a context.  One more string than seen is taken to be harmless, so a context needs several.
RELIABLE = 0.8
STEP = 128


def running_totals(lengths: Column) -> Column:
    """Each element plus all before it, for a non-empty array; built in short pieces, so that long arrays take linear time."""

    def after(first: Column, values: Column) -> Column:
        return F.aggregate(values, F.array(first), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))

    def joined(pieces: Column) -> Column:
        sums = F.transform(pieces, lambda p: F.aggregate(p, F.lit(0), lambda a, x: a + x))
        return let(after(F.lit(0), sums), lambda before: F.flatten(
            F.transform(pieces, lambda p, k: F.slice(after(F.get(before, k), p), 2, STEP))
        ))

    def pieces(values: Column) -> Column:
        last = ((F.size(values) - 1) / STEP).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * STEP + 1, STEP))

    return let(let(lengths, pieces), joined)


def matches(text: Column, pattern: str) -> Column:
    """All matches in order as (start, end, value, before, after), with up to ``NEAR`` characters around; null if there are none."""

    def placed(found: Column, gaps: Column) -> Column:
        lengths = F.transform(found, lambda m, k: F.length(m) + F.length(F.get(gaps, k)))
        return let(running_totals(lengths), lambda ends: F.transform(found, lambda m, k: F.struct(
            (F.get(ends, k) - F.length(m)).alias("start"),
            F.get(ends, k).alias("end"),
            m.alias("value"),
            F.right(F.get(gaps, k), F.lit(NEAR)).alias("before"),
            F.left(F.get(gaps, k + 1), F.lit(NEAR)).alias("after"),
        )))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda m: F.when(F.size(m) > 0, let(F.split(text, pattern, -1), lambda gaps: placed(m, gaps))))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_card(value: Column) -> Column:
    return let(digits(value), lambda d: F.length(d).between(14, 19) & F.call_function("luhn_check", d))


def is_phone(value: Column) -> Column:
    return F.length(digits(value)).between(10, 15)


def is_ip(value: Column) -> Column:
    return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")


def known_spans(text: Column) -> Column:
    """Array of (start, kind number, end) of the four patterns, in order."""
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def spans(kind: int, pattern: str, valid: Callable[[Column], Column]) -> Column:
        accepted = F.filter(F.coalesce(matches(text, pattern), none), lambda m: valid(m["value"]))
        return F.transform(accepted, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    rules = ((EMAIL, lambda value: F.lit(True)), (IP, is_ip), (CARD, is_card), (PHONE, is_phone))
    found = [spans(kind, *rule) for kind, rule in enumerate(rules)]
    return F.sort_array(F.concat(*found))


def is_known(value: Column) -> Column:
    """Whether one of the four patterns accepts an identifier-like string."""
    return (
        F.when(value.contains("@"), True)
        .when(value.startswith("+"), is_phone(value))
        .when(value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), is_ip(value))
        .otherwise(value.rlike(r"^[0-9](?:[\x20-]?[0-9])++$") & is_card(value))
    )


def contexts(before: Column, after: Column) -> Column:
    """The two words before and the two after, each as one pattern; digits and case do not matter."""

    def words(near: Column, pattern: str, side: str) -> Column:
        found = F.regexp_extract(near, pattern, 1)
        plain = F.regexp_replace(F.regexp_replace(F.lower(found), "[0-9]", "0"), r"\s+", " ")
        return F.when(found != "", F.concat(F.lit(side), plain))

    return F.array_compact(F.array(
        words(before, r"(?:^|\s)(\S+\s+\S+)\s*$", "<"), words(after, r"^\s*(\S+\s+\S+)(?:\s|$)", ">")
    ))


def scanned(documents: DataFrame) -> DataFrame:
    """(row, doc_id, known, seen): known spans, and the other data of all identifier-like strings, of each text."""
    seen = matches(whole_text(), IDENTIFIER)
    # Whatever one of the four patterns matches is identifier-like, so most texts need no second look.
    both = let(seen, lambda s: F.when(s.isNotNull(), F.struct(
        known_spans(whole_text()).alias("known"),
        F.transform(s, lambda m: F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.xxhash64(m["value"]).alias("string"),
            is_known(m["value"]).alias("known"),
            contexts(m["before"], m["after"]).alias("contexts"),
        )).alias("seen"),
    )))
    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", both.alias("found")).select("row", "doc_id", "found.*")


def reliable_contexts(seen: DataFrame) -> DataFrame:
    """(context, reliability) of the reliable contexts, from strings (string, known, context)."""
    links = seen.groupBy("context", "string").agg(F.max("known").alias("known"))
    links = links.withColumn("score", F.col("known").cast("double")).checkpoint()
    share = (F.sum("score") / (F.count("*") + 1)).alias("reliability")
    for _ in range(ROUNDS - 1):
        trusted = links.groupBy("context").agg(share).where(F.col("reliability") >= RELIABLE)
        found = links.where("not known").join(trusted, "context").groupBy("string").agg(F.max("reliability").alias("found"))
        links = links.join(found, "string", "left").select(
            "context", "string", "known", F.when(F.col("known"), 1.0).otherwise(F.coalesce("found", F.lit(0.0))).alias("score")
        ).checkpoint()
    return links.groupBy("context").agg(share).where(F.col("reliability") >= RELIABLE)


def personal_spans(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_id, known, found) for each document (doc_id, text): arrays of spans (start, kind number, end).

    ``known`` has the spans of the four patterns, ``found`` those found by context that overlap none of them.
    """
    path = run_folder(spark, "personal")
    scanned(documents).write.parquet(path)
    table = spark.read.parquet(path)
    seen = table.select("row", F.explode("seen").alias("s")).select("row", "s.*").withColumn("context", F.explode("contexts"))
    reliable = reliable_contexts(seen.select("string", "known", "context"))
    span = F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")
    new = seen.where("not known").join(reliable, "context", "left_semi")
    new = new.groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("found"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    known = F.coalesce("known", none)
    apart = F.filter(F.coalesce("found", none), lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return table.join(new, "row", "left").select("doc_id", known.alias("known"), apart.alias("found"))


def joined_spans(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = personal_spans(spark, read(spark, folder, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id",
        *[count(k) for k in range(4)],
        F.sha2(joined_spans(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.sort_array(F.concat("known", "found"))).alias("spans"),
    )
