"""The three matchers on small hand-made rows, including malformed ones."""

import pytest
from pyspark.sql import functions as F

from curbline.operators import (
    build_street_index,
    ceiling_intervals,
    ceiling_keys,
    ceiling_lookup,
    match_all_ranges,
    match_ceiling,
    match_first_range,
)

SEGMENTS = [
    # physical_id, line_no, borocode, full_stree, st_name, l_low, l_high, r_low, r_high
    (1, 0, "1", "OAK ST", "OAK", "11", "99", "12", "100"),
    (2, 1, "1", "OAK ST", "OAK", "201", "299", "202", "300"),
    (3, 2, "1", "OAK ST", "OAK", "251", "279", "252", "300"),
    (4, 3, "4", "ELM RD", "ELM RD", "12-01", "12-99", "0", "0"),
    (10, 4, "3", "PINE", "PINE", "1", "49", "2", "50"),
]
SEGMENT_SCHEMA = (
    "physical_id bigint, line_no bigint, borocode string, full_stree string, st_name string, "
    "l_low_hn string, l_high_hn string, r_low_hn string, r_high_hn string"
)

# county, house, street -> expected ids under all ranges, first range, ceiling
CASES = [
    ("NY", "11", "OAK ST", {"1"}, "1", "1"),
    ("NY", "100", "OAK ST", {"1"}, "1", "1"),
    ("NY", "3", "OAK ST", set(), None, "1"),
    ("NY", "151", "OAK ST", set(), None, "3"),
    ("NY", "261", "OAK ST", {"2", "3"}, "2", "3"),
    ("NY", "260", "OAK ST", {"2", "3"}, "2", "2"),
    ("NY", "301", "OAK ST", set(), None, None),
    ("NY", "11", "Oak St", set(), None, "1"),
    ("NY", "11", "OAK", {"1"}, None, None),
    ("NY", "11A", "OAK ST", set(), "1", "1"),
    ("Q", "12-35", "ELM RD", set(), "4", "4"),
    ("BX", "11", "OAK ST", {"1"}, "1", None),
    ("R", "11", "OAK ST", {"1"}, "1", None),
    ("K", "7", "PINE", {"10"}, "10", "10"),
    ("NY", "REAR", "OAK ST", set(), None, None),
    ("NY", "11", "ASH LN", set(), None, None),
    (None, None, None, set(), None, None),
]


@pytest.fixture(scope="module")
def centerline(spark):
    return spark.createDataFrame(SEGMENTS, SEGMENT_SCHEMA)


@pytest.fixture(scope="module")
def tickets(spark):
    rows = [(i, c, h, s) for i, (c, h, s, *_) in enumerate(CASES)]
    return spark.createDataFrame(rows, "summons_number bigint, violation_county string, house_number string, street_name string")


def test_all_ranges(tickets, centerline):
    got = {}
    for r in match_all_ranges(tickets, centerline).collect():
        got.setdefault(r.summons_number, []).append(r.physical_id)
    for i, case in enumerate(CASES):
        assert sorted(got.get(i, [])) == sorted(case[3]), case
        assert len(got.get(i, [])) == len(case[3]), "a record with equal names must match once"


def test_first_range(tickets, centerline):
    got = {r.summons_number: r.physical_id for r in match_first_range(tickets, centerline).collect()}
    for i, case in enumerate(CASES):
        assert got.get(i) == case[4], case


def test_first_range_per_address(spark, centerline):
    from curbline.operators import first_range_addresses

    addresses = spark.createDataFrame(
        [("OAK ST", 261), ("OAK ST", 261), ("OAK ST", 151), ("ELM RD", 1235), ("Oak St", 11)], "street string, house bigint"
    )
    got = sorted(tuple(r) for r in first_range_addresses(addresses, centerline).collect())
    assert got == [("ELM RD", 1235, "4"), ("OAK ST", 261, "2")]


def test_ceiling_over_derived_index(spark, tickets, centerline):
    index = build_street_index(centerline)
    keyed = ceiling_keys(tickets).where(F.col("borough").isNotNull() & F.col("house").isNotNull())
    got = {
        r.summons_number: r.physical_id
        for r in ceiling_lookup(keyed, ceiling_intervals(index, ("bound", "seg_order"))).collect()
    }
    for i, case in enumerate(CASES):
        assert got.get(i) == case[5], case


def test_ceiling_takes_lowest_list_position_and_skips_empty_ids(spark):
    index = spark.createDataFrame(
        [
            (1, "OAK ST", 1, 99, "a", 0),
            (1, "OAK ST", 1, 299, "b", 1),
            (1, "OAK ST", 1, 199, "c", 2),  # out of order: never the first bound at or above
            (1, "OAK ST", 0, 100, "", 0),  # an empty id drops the ticket
            (1, "OAK ST", 0, 300, "d", 1),
        ],
        "borough int, street string, parity int, bound bigint, physical_id string, seg_order bigint",
    )
    tickets = spark.createDataFrame(
        [(1, "NY", "151", "OAK ST"), (2, "NY", "50", "OAK ST"), (3, "NY", "151", "oak st"), (4, "NY", "1 0 0", "OAK ST"), (5, "NY", "102", "OAK ST")],
        "summons_number bigint, violation_county string, house_number string, street_name string",
    )
    got = {r.summons_number: r.physical_id for r in match_ceiling(tickets, index).collect()}
    assert got == {1: "b", 3: "b", 5: "d"}


def test_repeated_tickets_stay_repeated(spark, centerline):
    t = spark.createDataFrame(
        [(1, "NY", "11", "OAK ST")] * 3, "summons_number bigint, violation_county string, house_number string, street_name string"
    )
    assert match_first_range(t, centerline).count() == 3
    assert match_all_ranges(t, centerline).count() == 3


def test_wide_ranges_are_matched_exactly(spark):
    centerline = spark.createDataFrame(
        [(7, 0, "1", "LONG RD", "LONG", "1", "99999999", "2", "100000000")], SEGMENT_SCHEMA
    )
    t = spark.createDataFrame(
        [(1, "NY", "12345677", "LONG RD"), (2, "NY", "100000001", "LONG RD"), (3, "NY", "2", "LONG")],
        "summons_number bigint, violation_county string, house_number string, street_name string",
    )
    got = sorted((r.summons_number, r.physical_id) for r in match_all_ranges(t, centerline).collect())
    assert got == [(1, "7"), (3, "7")]
    got = sorted((r.summons_number, r.physical_id) for r in match_first_range(t, centerline).collect())
    assert got == [(1, "7")]


def test_sql_range_join_handles_wide_ranges(spark):
    from curbline.plans.matchers import matched_segment_ids_from

    centerline = spark.createDataFrame(
        [(7, 0, "1", "LONG RD", "LONG", "1", "99999999", "2", "100000000"), (8, 1, "1", "LONG RD", "LONG", "1", "9", "2", "10")],
        SEGMENT_SCHEMA,
    )
    t = spark.createDataFrame(
        [(1, "NY", "12345677", "LONG RD"), (2, "NY", "100000001", "LONG RD"), (3, "NY", "3", "LONG")],
        "summons_number bigint, violation_county string, house_number string, street_name string",
    )
    got = sorted(r.physical_id for r in matched_segment_ids_from(spark, t, centerline).collect())
    assert got == ["7", "7", "8"]


@pytest.mark.parametrize("hi_wide", [False, True])
def test_range_left_join_keeps_every_point_once(spark, hi_wide):
    from curbline.operators.range_join import range_left_join

    top = 10**12 if hi_wide else 500
    intervals = spark.createDataFrame(
        [("A", 0, 100, "x"), ("A", 101, top, "y"), ("B", 5, 9, "z")], "k string, lo bigint, hi bigint, id string"
    )
    points = spark.createDataFrame(
        [(1, "A", 50), (2, "A", 101), (3, "A", 400), (4, "B", 4), (5, "C", 7), (6, "A", None), (7, "A", 50)],
        "pid int, k string, p bigint",
    )
    got = sorted((r.pid, r.id) for r in range_left_join(points, intervals, ["k"], "p", "lo", "hi").collect())
    assert got == [(1, "x"), (2, "y"), (3, "y"), (4, None), (5, None), (6, None), (7, "x")]


def test_worked_addresses(spark):
    """Odd and even sides, an empty side, hyphens, no digits and a ticket delivered twice."""
    from curbline.plans.matchers import matched_segment_ids_from

    segments = spark.createDataFrame(
        [
            (901, 1, "2", "MAPLE CT", "MAPLE", "1", "49", "2", "48"),
            (902, 2, "2", "MAPLE CT", "MAPLE", "51", "99", "50", "98"),
            (903, 3, "4", "HARBOR LN", "HARBOR", "30-01", "30-99", "30-00", "30-98"),
            (904, 4, "1", "TANNER ROW", "TANNER", "", "", "10", "40"),
        ],
        SEGMENT_SCHEMA,
    )
    tickets = spark.createDataFrame(
        [(1, "BX", "47", "MAPLE CT"), (2, "BX", "60", "MAPLE CT"), (2, "BX", "60", "MAPLE CT"),
         (3, "Q", "30-45", "HARBOR LN"), (4, "NY", "11", "TANNER ROW"), (5, "NY", "REAR", "TANNER ROW")],
        "summons_number bigint, violation_county string, house_number string, street_name string",
    )
    counts = match_first_range(tickets, segments).groupBy("physical_id").count().collect()
    assert sorted((r.physical_id, r["count"]) for r in counts) == [("901", 1), ("902", 2), ("903", 1)]
    # The range join gives one id per pair, and reads whole numbers only.
    matched = matched_segment_ids_from(spark, tickets, segments).collect()
    assert sorted(r.physical_id for r in matched) == ["901", "902", "902"]


def test_ceiling_with_huge_bounds_stays_exact(spark):
    top = 2**63 - 1
    index = spark.createDataFrame(
        [(1, "OAK ST", 1, 99, "a", 0), (1, "OAK ST", 1, 10**12 + 1, "b", 1), (1, "OAK ST", 0, 10**15, "c", 0),
         (1, "ELM ST", 1, top, "d", 0), (1, "ELM ST", 1, top, "e", 1), (1, "ELM ST", 1, 9, "f", 2)],
        "borough int, street string, parity int, bound bigint, physical_id string, seg_order bigint",
    )
    tickets = spark.createDataFrame(
        [(1, "NY", "51", "OAK ST"), (2, "NY", "777777777", "OAK ST"), (3, "NY", "1000000000003", "OAK ST"), (4, "NY", "8", "OAK ST"),
         (5, "NY", "7", "ELM ST"), (6, "NY", str(top), "ELM ST")],
        "summons_number bigint, violation_county string, house_number string, street_name string",
    )
    got = sorted((r.summons_number, r.physical_id) for r in match_ceiling(tickets, index).collect())
    assert got == [(1, "a"), (2, "b"), (4, "c"), (5, "d"), (6, "d")]


def test_blocks_rise_with_the_number_and_stay_few(spark):
    from curbline.operators.range_join import block_of

    edges = {s * (2**k + d) for k in range(63) for d in (-1, 0, 1) for s in (1, -1)} | {2**63 - 1, -(2**63)}
    values = sorted(edges | set(range(-70_000, 70_000, 97)))
    rows = spark.createDataFrame([(v,) for v in values], "v bigint").select("v", block_of("v").alias("b")).collect()
    blocks = [r.b for r in sorted(rows)]
    assert blocks == sorted(blocks)
    assert blocks[-1] - blocks[0] < 6600
    assert {r.b for r in rows if 0 <= r.v < 65_536} == set(range(256))
