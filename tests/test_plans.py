"""Plan shape and whole-result properties."""

import pytest
from pyspark.sql import functions as F

from curbline.functions import COUNT_COLUMNS
from curbline.operators import build_street_index, ceiling_intervals, match_all_ranges, match_ceiling, match_first_range
from curbline.plans import quality, refresh, trend
from curbline.plans.inputs import Inputs
from curbline.plans.matchers import matched_segment_ids_from, ticket_dedup
from helpers import rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, f"{data_root}/sf0.001")


def test_matchers_plan_as_equi_joins_without_python(spark, inputs):
    t, cl, idx = inputs.tickets(), inputs.centerline(), inputs.street_index()
    for df in [match_all_ranges(t, cl), match_first_range(t, cl), match_ceiling(t, idx), matched_segment_ids_from(spark, t, cl),
               trend.trend_report_from(t, idx, inputs.universe())]:
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan
        assert "CartesianProduct" not in plan
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_ticket_scan_reads_only_needed_columns(inputs):
    report = trend.trend_report_from(inputs.tickets(), inputs.street_index(), inputs.universe())
    plan = _plan(report)
    scans = [line for line in plan.split("\n") if "parking_tickets" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        for col in ["issue_date", "violation_county", "house_number", "street_name"]:
            assert col in schema
        assert "plate_id" not in schema and "violation_description" not in schema


def test_superseded_tickets_are_dropped_before_the_shuffle(spark, data_root):
    plan = _plan(ticket_dedup(spark, f"{data_root}/sf0.001")).split("\n")
    shuffles = [k for k, line in enumerate(plan) if "Exchange" in line]
    assert len(shuffles) == 1
    # Plain ticket rows enter the shuffle, with no column copied for the comparison.
    assert "WindowGroupLimit [summons_number" in plan[shuffles[0] + 1]


@pytest.mark.parametrize("report", [
    lambda t, cl, idx: quality.matcher_agreement_from(t, cl, idx),
    lambda t, cl, idx: quality.unmatched_tickets_from(t, idx),
    lambda t, cl, idx: match_first_range(t, cl),
    lambda t, cl, idx: refresh.lookup_moves(t, ceiling_intervals(idx), ceiling_intervals(build_street_index(cl), ("bound", "seg_order"))),
])
def test_one_malformed_bound_changes_no_plan(inputs, report):
    t, cl, idx = inputs.tickets(), inputs.centerline(), inputs.street_index()
    huge = cl.withColumns({"l_low_hn": F.lit("1"), "l_high_hn": F.lit("9" * 18)}).limit(1)
    for centerline in (cl, cl.unionByName(huge)):
        plan = _plan(report(t, centerline, idx))
        assert len([line for line in plan.split("\n") if "FileScan" in line and "parking_tickets" in line]) == 1
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_single_answer_matchers_give_at_most_one_row_per_ticket(inputs):
    t, cl, idx = inputs.tickets(), inputs.centerline(), inputs.street_index()
    n = t.count()
    assert match_first_range(t, cl).count() <= n
    assert match_ceiling(t, idx).count() <= n
    # Summons numbers repeat only for repeated or reissued rows, so per-number
    # match counts never exceed per-number ticket counts.
    per_ticket = t.groupBy("summons_number").count().withColumnRenamed("count", "tickets")
    per_match = match_ceiling(t, idx).groupBy("summons_number").count()
    assert per_match.join(per_ticket, "summons_number").where(F.col("count") > F.col("tickets")).count() == 0


def test_report_counts_sum_to_report_year_matches(inputs):
    t, idx = inputs.tickets(), inputs.street_index()
    report = trend.trend_report_from(t, idx, inputs.universe())
    total = report.select(sum(F.sum(c) for c in COUNT_COLUMNS)).first()[0]
    placed = match_ceiling(t.withColumn("_row", F.lit(1)), idx)
    years = t.select("summons_number", "issue_date")
    in_years = (
        match_ceiling(t.where(F.substring_index("issue_date", "/", -1).isin("2015", "2016", "2017", "2018", "2019")), idx).count()
    )
    assert placed.count() >= in_years
    assert total == in_years
    del years


def test_repartitioning_changes_no_result(spark, inputs):
    t, idx, u = inputs.tickets(), inputs.street_index(), inputs.universe()
    a = rows(trend.trend_report_from(t, idx, u))
    b = rows(trend.trend_report_from(t.repartition(5, "street_name"), idx.repartition(3), u.repartition(2)))
    assert a == b


def test_hot_address_is_combined_before_the_shuffle(spark, inputs):
    """One address holding a third of all rows: whole results, map-side combining in the plan."""
    t = inputs.tickets()
    n = t.count()
    idx = inputs.street_index()
    placed = match_ceiling(t.where(F.col("street_name") == "CENTRAL PKWY"), idx).select("summons_number").limit(1)
    hot = t.join(placed, "summons_number", "left_semi").limit(1)
    hot = hot.withColumn("issue_date", F.lit("06/01/2017"))
    skewed = t.unionByName(hot.select(*t.columns, F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_copy")).drop("_copy"))
    assert skewed.count() == n + n // 2
    u = inputs.universe()
    base = {r.physical_id: r for r in trend.trend_report_from(t, idx, u).collect()}
    got = {r.physical_id: r for r in trend.trend_report_from(skewed, idx, u).collect()}
    hot_match = match_ceiling(hot, idx).collect()
    assert len(hot_match) == 1
    assert set(got) == set(base)
    for pid, r in got.items():
        extra = n // 2 if hot_match and pid == hot_match[0].physical_id else 0
        assert r.count_2017 == base[pid].count_2017 + extra
        assert r.count_2015 == base[pid].count_2015
    plan = _plan(trend.trend_report_from(skewed, idx, u))
    assert "partial_count" in plan
