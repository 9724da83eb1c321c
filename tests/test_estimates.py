"""Queries without a fixed answer, checked against exact results."""

import numpy as np
import pytest

from curbline.plans import approx, complaints, sgd, trend
from curbline.plans.inputs import Inputs
from curbline.operators import match_ceiling


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_complaint_summary_within_five_percent(spark, base):
    exact = {(r.product, r.year): r for r in complaints.complaint_summary(spark, base).collect()}
    approx_rows = complaints.approx_complaint_summary(spark, base).collect()
    assert len(approx_rows) == len(exact)
    for r in approx_rows:
        e = exact[(r.product, r.year)]
        assert r.complaints == e.complaints
        assert abs(r.companies - e.companies) <= 0.05 * e.companies
        assert r.company_pct == pytest.approx(r.companies / r.complaints * 100)


def test_heavy_segments_bounds(spark, base):
    i = Inputs(spark, base)
    counts = match_ceiling(i.tickets(), i.street_index()).groupBy("physical_id").count().collect()
    total = sum(r["count"] for r in counts)
    share = {r.physical_id: r["count"] / total for r in counts}
    got = {r.physical_id: r.share for r in approx.approx_heavy_segments(spark, base).collect()}
    for pid, s in share.items():
        if s >= 0.002:
            assert pid in got
        if s < 0.001:
            assert pid not in got
    for pid, s in got.items():
        assert s == pytest.approx(share[pid], rel=0.1)


def test_total_quantiles_rank_error(spark, base):
    report = trend.segment_trend_report(spark, base).collect()
    totals = np.sort(np.array([sum(r[1:6]) for r in report]))
    n = len(totals)
    got = {r.q: r.total for r in approx.approx_segment_total_quantiles(spark, base).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        lo = np.searchsorted(totals, v, side="left")
        hi = np.searchsorted(totals, v, side="right")
        assert hi > lo, "the estimate must be a value some row takes"
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sgd_slope_close_to_closed_form(spark, base):
    rows = sgd.segment_trend_sgd(spark, base).collect()
    assert len(rows) == trend.segment_trend_report(spark, base).count()
    for r in rows:
        assert abs(r.sgd_coef - r.ols_coef) <= 0.05 * (1 + abs(r.ols_coef)), r
        mean = sum(r[1:6]) / 5
        assert abs(r.sgd_intercept - mean) <= 0.05 * (1 + mean), r


def test_sgd_fit_recovers_a_line():
    y = np.array([[3.0, 5.0, 7.0, 9.0, 11.0], [0.0, 0.0, 0.0, 0.0, 0.0], [10.0, 8.0, 6.0, 4.0, 2.0]])
    w, b = sgd.sgd_fit(y)
    assert w == pytest.approx([2.0, 0.0, -2.0], abs=1e-3)
    assert b == pytest.approx([7.0, 0.0, 6.0], abs=1e-3)
