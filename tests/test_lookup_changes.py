"""Lookup refresh, side files, street suggestions, deduplication and slice merging; all rows are made up for these tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbline.operators import build_street_index, ceiling_intervals, match_ceiling, segment_universe
from curbline.operators.dedup import latest_rows, split_versions
from curbline.plans import matchers, merge, refresh, suggestions, trend
from curbline.plans.files import counts_by_rule
from curbline.plans.inputs import Inputs
from curbline.sources import parse_segment_list, parse_street_index, read_centerline, read_narrow_tickets, read_street_index_lines, scan_lines
from curbline.sources.lookup_files import ID_LIST, unwritable_streets, write_named_files

INDEX = "borough int, street string, parity int, bound bigint, physical_id string, seg_order bigint"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, data_root, request):
    return Inputs(spark, f"{data_root}/{request.param}")


def counts(df, name="count"):
    return {r.physical_id: r[name] for r in df.collect()}


def test_moves_lead_from_the_old_counts_to_the_new(inputs):
    tickets, old, centerline = inputs.tickets(), inputs.street_index(), inputs.centerline()
    new = build_street_index(centerline)
    moves = refresh.lookup_moves(tickets, ceiling_intervals(old), ceiling_intervals(new, ("bound", "seg_order"))).collect()
    assert moves and all(m.old_id != m.new_id for m in moves)
    before = Counter(r.physical_id for r in match_ceiling(tickets, old).collect())
    # With positions by bound, the first entry that fits is the one with the smallest bound.
    ranked = new.select("borough", "street", "parity", "bound", "physical_id", (F.col("bound") * 10**6 + F.col("seg_order")).alias("seg_order"))
    after = Counter(r.physical_id for r in match_ceiling(tickets, ranked).collect())
    for m in moves:
        before[m.old_id] -= m.tickets
        before[m.new_id] += m.tickets
    before.pop(None, None)
    assert +before == after


def test_moves_of_a_worked_street(spark):
    old = spark.createDataFrame([(1, "OAK", 1, 9, "a", 0), (1, "OAK", 1, 19, "b", 1), (1, "ELM", 1, 9, "", 0)], INDEX)
    new = spark.createDataFrame([(1, "OAK", 1, 5, "a", 0), (1, "OAK", 1, 29, "b", 1), (1, "ELM", 1, 2**63 - 1, "c", 0)], INDEX)
    rows = [("NY", h, s) for h, s in [("5", "OAK"), ("7", "oak"), ("7", "OAK"), ("19", "OAK"), ("21", "OAK"), ("31", "OAK"), ("3", "ELM"), ("REAR", "OAK")]]
    tickets = spark.createDataFrame([*rows, ("XX", "7", "OAK"), (None, None, None)], "violation_county string, house_number string, street_name string")
    got = refresh.lookup_moves(tickets, ceiling_intervals(old), ceiling_intervals(new)).collect()
    assert sorted((r.old_id or "", r.new_id, r.tickets) for r in got) == [("", "b", 1), ("", "c", 1), ("a", "b", 2)]


def test_written_side_files_give_the_centerline_report(spark, inputs, scratch):
    centerline = inputs.centerline()
    refresh.write_lookup_files_from(centerline, f"{scratch}/out")
    files = f"{scratch}/out/files"
    index = parse_street_index(read_street_index_lines(spark, f"{files}/boro_*.csv"))
    universe = parse_segment_list(scan_lines(spark, f"{files}/{ID_LIST}"))
    got = trend.trend_report_from(inputs.tickets(), index, universe).collect()
    expected = trend.trend_report_from(inputs.tickets(), build_street_index(centerline), segment_universe(centerline), order_by=("bound", "seg_order"))
    assert got == expected.collect()
    with pytest.raises(FileExistsError):
        write_named_files(spark.createDataFrame([(ID_LIST, "1")], "file_name string, line string"), files)


def test_side_file_lines(spark):
    from curbline.sources.lookup_files import lookup_lines

    rows = [(1, "MAIN ST", 1, 199, "8", 1), (1, "MAIN ST", 1, 99, "7", 5), (1, "A, B", 1, 9, "1", 1), (2, " ELM", 0, 8, "3", 2), (2, " ELM", 0, 8, "2", 1)]
    index = spark.createDataFrame(rows, INDEX)
    lines = lookup_lines(index, spark.createDataFrame([("7",)], "physical_id string")).collect()
    assert sorted(map(tuple, lines)) == [
        ("all_cscl.csv", "7"), ("boro_1.csv", "MAIN ST,[[99, 199], ['7', '8'], [], []]"), ("boro_2.csv", " ELM,[[], [], [8, 8], ['2', '3']]"),
    ]
    assert [tuple(r) for r in unwritable_streets(index).collect()] == [(1, "A, B")]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    rng = random.Random(4)
    known = {(b, "".join(rng.choices("AB ÉÑ", k=rng.randrange(0, 14)))) for b in (1, 2) for _ in range(60)} | {(1, "main st"), (1, "MAIN RD")}
    asked = {(b, "".join(rng.choices("AB ÉX", k=rng.randrange(0, 18)))) for b in (1, 2, 3) for _ in range(80)}
    asked |= {(1, "MAIN ST"), (1, ""), (2, "Q" * 40), (1, "MAIN  ST")}
    schema = "borough int, street string"
    got = suggestions.closest_streets(spark.createDataFrame(sorted(asked), schema), spark.createDataFrame(sorted(known), schema))
    expected = {}
    for b, s in asked:
        if options := [(distance(s, k.upper()), k.encode()) for kb, k in known if kb == b]:
            expected[b, s] = (min(options)[1].decode(), min(options)[0])
    assert {(r.borough, r.street): (r.suggestion, r.distance) for r in got.collect()} == expected


def test_latest_row_per_key(spark):
    rows = [(1, None, 5, "a"), (1, "z", 4, "b"), (2, "x", 1, None), (2, "x", 1, "a"), (2, "x", 1, "a"), (None, "n", 0, "q"), (3, "é", 1, "k")]
    table = spark.createDataFrame(rows, "id long, v string, at int, w string")
    once = latest_rows(table, "id", "at")
    assert once.columns == table.columns
    expected = Counter([(1, None, 5, "a"), (2, "x", 1, "a"), (None, "n", 0, "q"), (3, "é", 1, "k")])
    for df in (once, latest_rows(table.orderBy(F.desc("w")).repartition(3), "id", "at"), latest_rows(once, "id", "at")):
        assert Counter(map(tuple, df.collect())) == expected


def test_latest_row_where_no_time_is_known(spark):
    rows = [(1, "b", None), (1, "c", None), (1, None, None), (2, "z", None), (2, "a", 1), (2, "a", 1)]
    once = latest_rows(spark.createDataFrame(rows, "id long, v string, at int"), "id", "at")
    assert sorted(map(tuple, once.collect())) == [(1, "c", None), (2, "a", 1)]


def test_reports_can_count_each_ticket_once(spark, data_root):
    base = f"{data_root}/sf0.001"
    once = matchers.ticket_dedup(spark, base)
    assert once.count() == once.select("summons_number").distinct().count() < Inputs(spark, base).tickets().count()
    got = trend.segment_counts_ceiling(spark, base, deduplicate=True)
    assert counts(got) == dict(Counter(r.physical_id for r in match_ceiling(once, Inputs(spark, base).street_index()).collect()))


def test_slices_merge_one_by_one(spark, inputs, scratch):
    tickets, index, store = inputs.tickets(), inputs.street_index(), f"{scratch}/store"
    part = F.pmod(F.xxhash64("summons_number"), F.lit(3))
    for k in (0, 1, 1, 2, 0):
        merged = merge.merge_slice(spark, store, f"slice {k}", tickets.where(part == k), index)
        # A version without its list of slices was cut short, and does not count.
        merged.limit(1).write.mode("overwrite").parquet(f"{store}/version=9/counts")
    assert merge.latest_version(spark, store) == 3
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, trend.segment_year_counts_from(tickets, index).collect()))


def test_report_years_and_counties_are_parameters(spark, data_root):
    base = f"{data_root}/sf0.001"
    same = trend.segment_trend_for_years(spark, base, 2015, 2019, trend.COUNTY_BOROUGH)
    assert same.collect() == trend.segment_trend_report(spark, base).collect()
    seven = trend.segment_trend_for_years(spark, base).collect()
    for r in seven:
        c = r[1:8]
        assert r.ols_coef == pytest.approx(sum(w * x for w, x in zip(range(-3, 4), c)) / 28)
    assert sum(sum(r[1:8]) for r in seven) > sum(sum(r[1:6]) for r in same.collect())


def test_counts_from_files_keep_odd_names(spark, scratch):
    """Quotes, commas, line breaks and spaces survive; an empty name matches nothing."""
    names = ['A "B" ST', "C, D", "E\nF", " G ", "É"]
    cell = ['"' + n.replace('"', '""') + '"' for n in names]
    header = "L_LOW_HN,PHYSICALID,FULL_STREE,ST_NAME,L_HIGH_HN,R_LOW_HN,R_HIGH_HN\n"
    with open(f"{scratch}/centerline.csv", "w") as f:
        f.write(header + "".join(f"1,{k},{c},X,9,2,8\n" for k, c in enumerate(cell)) + f"1,70,{cell[4]},X,9,2,8\n1,80,,,9,2,8\n")
    with open(f"{scratch}/tickets.csv", "w") as f:
        f.write("Violation County,House Number,Street Name\n" + "".join(f"NY,5,{c}\n" for c in cell) + 'NY,5,""\nNY,5,\n')
    with open(f"{scratch}/boro_1.csv", "w") as f:
        f.write("É,[[3], ['9'], [], []]\nÉ,[[9], ['90'], [], []]\n")
    index = parse_street_index(read_street_index_lines(spark, f"{scratch}/boro_1.csv"))
    got = counts_by_rule(read_narrow_tickets(spark, f"{scratch}/tickets.csv"), read_centerline(spark, f"{scratch}/centerline.csv"), index)
    assert {tuple(r) for r in got.collect()} == {(str(k), 1, 1, 0) for k in range(5)} | {("70", 1, 0, 0), ("90", 0, 0, 1)}


def test_rows_are_numbered_in_file_order_over_several_splits(spark, scratch):
    for name, first in (("a", 1), ("b", 2001)):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write("".join(f"{n}\n" for n in range(first, first + 2000)))
    from curbline.sources.positions import numbered_rows

    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        numbered = numbered_rows(spark.read.text(scratch))
        assert numbered.count() == 4000 and numbered.rdd.getNumPartitions() > 1
        assert all(int(r.value) == r.line_no for r in numbered.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_only_rows_with_a_repeated_key_are_compared(spark, scratch):
    rows = [(1, None, 5), (1, "z", 4), (2, "x", 1), (2, "x", 1), (None, "n", 0), (None, "m", 0), (3, "k", 1), (4, None, 2)]
    table = spark.createDataFrame(rows, "id long, v string, at int")
    kept, others = split_versions(table, "id", "at", f"{scratch}/versions")
    assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, latest_rows(table, "id", "at").collect()))
    assert Counter(map(tuple, kept.unionByName(others).collect())) == Counter(rows)
    assert spark.read.parquet(f"{scratch}/versions/rows").where("id in (3, 4)").isEmpty()
    kept, others = split_versions(table.where("id > 2"), "id", "at", f"{scratch}/single")
    assert kept.count() == 2 and others.isEmpty()


def test_pieces_of_streets_are_made_in_many_tasks(spark):
    known = spark.range(50).selectExpr("1 as borough", "concat('NORTH ', id, ' STREET') as street")
    known = known.selectExpr("borough", "street as name", "street as stored", "length(street) as length")
    unknown = spark.range(500).selectExpr("1 as borough", "concat('NORTE ', id % 50, ' STREET ', id) as street").coalesce(1)
    plan = suggestions.within(unknown, known, 3)._jdf.queryExecution().executedPlan().toString()
    # Streets are dealt out by themselves, before their pieces multiply them.
    assert "REPARTITION_BY_NUM" in plan
