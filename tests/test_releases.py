"""Releases, monthly changes, aliases, the report audit and company turnover against plain Python."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from curbline.functions import COUNTY_BOROUGH
from curbline.functions.months import utc_month
from curbline.operators import build_street_index
from curbline.operators.groups import linked_groups
from curbline.plans import aliases, audit, complaints, deliveries, release, trend
from curbline.plans.inputs import Inputs

YEARS = [str(y) for y in range(2015, 2020)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, data_root, request):
    return Inputs(spark, f"{data_root}/{request.param}")


def digits(text):
    found = re.sub("[^0-9]", "", text or "")
    return int(found) if found and int(found) < 2**63 else None


def entries(index, order):
    """Entries per borough, street and parity in the order in which they are tried."""
    sides = defaultdict(list)
    for r in sorted((r for r in index if r.bound is not None), key=order):
        sides[r.borough, r.street, r.parity].append((r.bound, r.physical_id))
    return sides


def segment(ticket, sides):
    house = digits(ticket.house_number)
    if house is None or ticket.street_name is None:
        return None
    listed = sides.get((COUNTY_BOROUGH.get(ticket.violation_county), ticket.street_name.upper(), house % 2), [])
    return next((pid for bound, pid in listed if bound >= house), None) or None


def year(ticket):
    text = (ticket.issue_date or "").split("/")[-1]
    return text if text in YEARS else None


def rank(row):
    return (row.loaded_at, [(v is not None, v) if v is not None else (False,) for v in row])


def test_load_months_add_up_to_the_yearly_counts(spark, inputs):
    split = trend.segment_trend_by_load_month(spark, inputs.base)
    sums = split.groupBy("physical_id").agg(*[F.sum(f"count_{y}").alias(f"count_{y}") for y in YEARS])
    assert sorted(sums.collect()) == sorted(trend.segment_year_counts(spark, inputs.base).collect())
    sides = entries(inputs.street_index().collect(), lambda r: r.seg_order)
    placed = ((segment(r, sides), r.loaded_at.strftime("%Y-%m"), year(r)) for r in inputs.tickets().collect())
    expected = Counter(key for key in placed if key[0] and key[2])
    assert {(r.physical_id, r.load_month, y): r[f"count_{y}"] for r in split.collect() for y in YEARS if r[f"count_{y}"]} == expected


def test_every_delivered_row_has_one_outcome(spark, inputs, scratch):
    got = release.release_trend(spark, inputs.tickets(), inputs.street_index(), inputs.universe(), f"{scratch}/out").collect()
    delivered = inputs.tickets().collect()
    latest = {}
    for r in delivered:
        if r.summons_number not in latest or rank(r) > rank(latest[r.summons_number]):
            latest[r.summons_number] = r
    sides = entries(inputs.street_index().collect(), lambda r: r.seg_order)
    want = Counter(r.loaded_at.strftime("%Y-%m") for r in delivered)
    kept = Counter(r.loaded_at.strftime("%Y-%m") for r in latest.values())
    expected = Counter({(m, "superseded"): n - kept[m] for m, n in want.items() if n > kept[m]})
    seen = Counter({(r.load_month, r.outcome): r.tickets for r in got})
    for r in latest.values():
        month = r.loaded_at.strftime("%Y-%m")
        if year(r) is None:
            expected[month, "year"] += 1
        elif segment(r, sides):
            expected[month, "counted"] += 1
        else:
            expected[month, "unplaced"] += 1
    for (month, outcome), n in list(seen.items()):
        if outcome in ("county", "house", "street", "range", "id"):
            seen[month, "unplaced"] += n
            del seen[month, outcome]
    assert seen == expected
    rejected = spark.read.parquet(f"{scratch}/out/rejected")
    assert rejected.count() == len(delivered) - sum(n for (_, o), n in expected.items() if o == "counted")


def test_monthly_changes_follow_the_state_after_each_delivery(spark, inputs):
    sides = entries(inputs.street_index().collect(), lambda r: r.seg_order)
    by_month = defaultdict(list)
    for r in inputs.tickets().collect():
        by_month[r.loaded_at.strftime("%Y-%m")].append(r)
    latest, expected = {}, Counter()
    for month in sorted(by_month):
        before = dict(latest)
        for r in by_month[month]:
            if r.summons_number not in latest or rank(r) > rank(latest[r.summons_number]):
                latest[r.summons_number] = r
        for number in {r.summons_number for r in by_month[month]}:
            for state, sign in ((before, -1), (latest, 1)):
                r = state.get(number)
                if r and year(r) and segment(r, sides):
                    expected[month, segment(r, sides), year(r)] += sign
    got = deliveries.segment_count_changes(spark, inputs.base).collect()
    assert all(any(r[2:]) for r in got)
    changes = {(r.load_month, r.physical_id, y): r[f"change_{y}"] for r in got for y in YEARS if r[f"change_{y}"]}
    assert changes == {k: n for k, n in expected.items() if n}


def test_deliveries_merge_one_by_one_and_only_once(spark, inputs, scratch):
    tickets, index = inputs.tickets(), inputs.street_index()
    whole = sorted(deliveries.merge_deliveries(spark, f"{scratch}/whole", tickets, index).collect())
    cuts = [datetime(2000, 1, 1), datetime(2016, 5, 1), datetime(2018, 2, 1), datetime(2100, 1, 1)]
    parts = []
    for lo, hi in zip(cuts, cuts[1:]):
        part = tickets.where((F.col("loaded_at") >= F.lit(lo)) & (F.col("loaded_at") < F.lit(hi)))
        parts += deliveries.merge_deliveries(spark, f"{scratch}/parts", part, index).collect()
        assert deliveries.merge_deliveries(spark, f"{scratch}/parts", part, index).isEmpty()
    assert sorted(parts) == whole
    with pytest.raises(ValueError, match="1999-12"):
        early = tickets.limit(1).withColumn("loaded_at", F.lit(datetime(1999, 12, 31)))
        deliveries.merge_deliveries(spark, f"{scratch}/parts", early, index)


def test_whole_rows_decide_only_between_addresses_loaded_at_once(spark, scratch):
    early, late = datetime(2018, 3, 1), datetime(2018, 3, 2)
    # Made-up tickets: number, plate, date, house number and load time; the segment is named like the house number.
    rows = [
        (1, "B", "01/01/2018", "1", late), (1, "A", "01/01/2018", "3", late), (1, "C", "01/01/2018", "5", early),
        (2, "A", "01/01/2018", "3", late), (2, "A", "01/01/2018", "3", late), (2, "B", "02/02/2018", "3", late),
        (3, "B", "01/01/2018", "1", early), (3, "A", "01/01/2018", "3", late), (3, "A", "01/01/2018", "5", datetime(2018, 4, 1)),
        (4, None, "01/01/2018", "1", late), (4, "", "01/01/2017", None, late),
        (None, "B", "01/01/2018", "1", late), (None, "A", "01/01/2018", "3", late),
        (5, "B", "01/01/2018", "1", None), (5, "A", "01/01/2018", "3", None), (6, None, None, None, None),
    ]
    tickets = spark.createDataFrame(rows, "summons_number long, plate_id string, issue_date string, house_number string, loaded_at timestamp")
    tickets = tickets.select("*", F.lit("NY").alias("violation_county"), F.lit("OAK").alias("street_name"))
    index = spark.createDataFrame(
        [(1, "OAK", 1, n, str(n), n) for n in (1, 3, 5)],
        "borough int, street string, parity int, bound long, physical_id string, seg_order long",
    )
    versions = deliveries.monthly_versions(spark, tickets.withColumn("load_month", utc_month("loaded_at")), index, scratch)
    assert Counter(map(tuple, versions.collect())) == Counter([
        (1, "2018-03", "1", 3), (2, "2018-03", "3", 3), (3, "2018-03", "3", 3), (3, "2018-04", "5", 3), (4, "2018-03", None, 2),
        (None, "2018-03", "1", 3), (5, None, "1", 3), (6, None, None, None),
    ])
    unclear = spark.read.parquet(f"{scratch}/unclear").select("unclear.*").collect()
    assert Counter(map(tuple, unclear)) == Counter([(1, "2018-03"), (4, "2018-03"), (None, "2018-03"), (5, None)])


def test_aliases_join_all_names_of_a_street(inputs):
    centerline = inputs.centerline().collect()
    main = {}

    def find(name):
        while main.setdefault(name, name) != name:
            name = main[name]
        return name

    first = {}
    for r in centerline:
        name = (int(r.borocode), r.full_stree.upper())
        other = first.setdefault((name[0], r.physical_id), name)
        main[find(name)] = find(other)
    index = build_street_index(inputs.centerline()).collect()
    sides = defaultdict(list)
    for r in index:
        sides[find((r.borough, r.street)), r.parity].append((r.bound, r.seg_order, r.physical_id))
    expected = Counter()
    for t in inputs.tickets().collect():
        house, borough = digits(t.house_number), COUNTY_BOROUGH.get(t.violation_county)
        if house is None or borough is None or t.street_name is None:
            continue
        fits = [e for e in sides.get((find((borough, t.street_name.upper())), house % 2), []) if e[0] >= house]
        if fits:
            expected[t.summons_number, borough, t.street_name.upper(), house, min(fits)[2]] += 1
    assert Counter(map(tuple, aliases.match_by_alias_from(inputs.tickets(), inputs.centerline()).collect())) == expected


def test_groups_of_a_long_chain_and_of_single_keys(spark):
    chain = [(i, i + d) for i in range(60) for d in (0, 1)]
    members = spark.createDataFrame([*chain, (100, 500), (101, 501), (101, 501)], "key int, link int")
    got = {r.key: r.group for r in linked_groups(members, "key", "link").collect()}
    assert got == {**dict.fromkeys(range(60), 0), 100: 100, 101: 101}
    assert linked_groups(members.limit(0), "key", "link").isEmpty()


def test_audit_of_every_report_row(spark, inputs):
    index = inputs.street_index().collect()
    sides = entries(index, lambda r: r.seg_order)
    ranges = defaultdict(list)
    for r in inputs.centerline().collect():
        ranges[str(r.physical_id), 1].append((digits(r.l_low_hn) or 0, digits(r.l_high_hn) or 0))
        ranges[str(r.physical_id), 0].append((digits(r.r_low_hn) or 0, digits(r.r_high_hn) or 0))
    total, inside = Counter(), Counter()
    for t in inputs.tickets().collect():
        pid = segment(t, sides)
        if pid and year(t):
            house = digits(t.house_number)
            total[pid] += 1
            inside[pid] += any(lo <= house <= hi for lo, hi in ranges[pid, house % 2])
    reachable = set()
    for (borough, street, parity), listed in sides.items():
        if street == street.upper():
            # The first number of this side above each bound, and the first of all.
            for house in [parity, *(b + 1 + (b + 1 + parity) % 2 for b, _ in listed)]:
                reachable.add(next((pid for bound, pid in listed if bound >= house), None))
    known = {r.physical_id for r in index}

    def reason(pid):
        if total[pid]:
            return None
        return "blank" if pid == "" else "unlisted" if pid not in known else "quiet" if pid in reachable else "unreachable"

    got = audit.segment_report_audit(spark, inputs.base).collect()
    assert {r.physical_id for r in got} == {r.physical_id for r in trend.segment_trend_report(spark, inputs.base).collect()}
    assert {tuple(r) for r in got} == {(r[0], total[r[0]], inside[r[0]], reason(r[0])) for r in got}


def test_unreachable_ids(spark):
    rows = [(1, "OAK", 1, 99, "7", 0), (1, "OAK", 1, 99, "8", 1), (1, "OAK", 1, 100, "9", 2), (1, "Elm", 0, 10, "5", 0), (9, "OAK", 0, 10, "6", 0)]
    index = spark.createDataFrame(rows, "borough int, street string, parity int, bound bigint, physical_id string, seg_order bigint")
    assert [r.physical_id for r in audit.reachable_ids(index).collect()] == ["7"]


def test_turnover_of_companies(spark, inputs):
    present = defaultdict(set)
    for r in inputs.complaints().collect():
        text = (r.date_received or "").split("-")[0]
        if re.fullmatch("[0-9]{4}", text):
            present[r.product or "", int(text)].add(r.company or "")
    expected = set()
    for (product, y), now in present.items():
        last = present.get((product, y - 1), set())
        earlier = set().union(*(c for (p, x), c in present.items() if p == product and x < y))
        expected.add((product, f"{y:04}", len(now & last), len((now & earlier) - last), len(now - earlier), len(last - now)))
    got = [tuple(r) for r in complaints.company_turnover(spark, inputs.base).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_turnover_of_a_worked_product(spark):
    rows = [("2016-01-01", "A"), ("2016-01-01", "B"), ("2017-01-01", "A"), ("2018-01-01", "B"), ("2018-01-01", "C"), ("x", "D")]
    # Complaint files are read by position: date, product and, at the eighth place, company.
    table = spark.createDataFrame([(d, "loan", *[""] * 5, c) for d, c in rows], ["date", "product", *"cdefg", "company"])
    got = {r.year: tuple(r)[2:] for r in complaints.company_turnover_from(table).collect()}
    assert got == {"2016": (0, 0, 2, 0), "2017": (1, 0, 0, 1), "2018": (0, 1, 1, 1)}
