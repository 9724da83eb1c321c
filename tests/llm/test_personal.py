"""Personal data against Python's regular expressions; all names and numbers are made up for these tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from curbline.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def accepted(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def known(text):
    spans = [
        (m.start(), k, m.end())
        for k, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text)
        if accepted(kind, m[0])
    ]
    return sorted(spans)


def found(spark, texts):
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, known string")
    rows = personal.personal_spans(spark, table.repartition(3)).collect()
    assert len(rows) == len(texts)
    return {r.doc_id: ([tuple(s) for s in r.known], [tuple(s) for s in r.found]) for r in rows}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    parts = [
        "a.b@c.de", "x@y", "é@é.é", "a@b.c_d@e.f", "a@b.c.@d.e", "1.2.3.4", "300.1.1.1", "001.2.3.4.5", "1.2.3", "4111 1111 1111 1111",
        "4111-1111-1111-1112", "+1 (743) 555-3824", "+1 23", "+49 .-( 1234567890123456", "++12 34 56 78 90 1", " ", "\n", "🙂", "ñ", "-", "7", "word",
    ]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(400)]
    many = " ".join(f"id{k}@mail.example, 10.0.{k % 256}.7" for k in range(1500))
    return made + ["", None, many, "a" * 900, "7" * 900, "a.b@c" * 90, "+1" + " " * 900]


def test_known_spans_equal_plain_patterns(spark, texts):
    got = found(spark, texts)
    assert {k: v[0] for k, v in got.items()} == {k: known(t or "") for k, t in enumerate(texts)}


def test_long_runs_end_in_time(spark):
    runs = ["a" * 1_000_000, "7" * 1_000_000, "+1" + " " * 1_000_000, "x-" * 100_000, "1." * 40_000, "a.b@c" * 20_000]
    got = found(spark, runs)
    assert [len(got[k][0]) for k in range(6)] == [0, 0, 0, 0, 10_000, 10_000]


def test_contexts_reveal_unseen_identifiers(spark):
    seeds = [f"You can reach her on +1 (743) 555-{k:04d} most days." for k in range(12)]
    unseen = "You can reach her on 743 555 01 most days."
    harmless = [f"They sold {k}00200300 of them last year." for k in range(1, 12)]
    got = found(spark, [*seeds, unseen, *harmless, "The order 743 555 02 is late."])
    start = unseen.index("743")
    assert got[12] == ([], [(start, 4, start + 10)])
    assert not any(new for k, (_, new) in got.items() if k != 12)


def test_copies_do_not_make_a_context_reliable(spark):
    got = found(spark, ["You can reach her on +1 (743) 555-0001 most days."] * 50 + ["You can reach her on 743 555 01 most days."])
    assert got[50] == ([], [])


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert personal.personal_spans(spark, table).count() == 0


def test_running_totals_of_long_arrays(spark):
    lengths = [1, 128, 129, 1000]
    rows = spark.createDataFrame([(n,) for n in lengths], "n int").select("n", F.sequence(F.lit(1), "n").alias("v"))
    for r in rows.select("n", personal.running_totals(F.col("v")).alias("t")).collect():
        assert r.t == [k * (k + 1) // 2 for k in range(1, r.n + 1)]
