"""Column expressions: number readings, year cuts, county codes, slopes, quoting."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbline.functions import (
    COUNT_COLUMNS,
    borough_code,
    bound_digits,
    format_slope,
    house_digits,
    lenient_int,
    ols_slope,
    quote_field,
    year_prefix,
    year_slot,
    year_suffix,
)
from curbline.functions.trend import slope_denominator, slope_numerator

NUMBER_FORMS = [
    ("007", 7, 7, 7),
    ("82-46", None, 8246, 8246),
    ("12A", None, 12, 12),
    ("12.5", 12, 125, 125),
    ("12 1/2", None, 1212, 1212),
    ("-3", -3, 3, 3),
    ("S", None, None, 0),
    ("3000000000", None, 3000000000, 3000000000),
    (" 42 ", 42, 42, 42),
    ("99999999999999999999999", None, None, 0),
    ("", None, None, 0),
    (None, None, None, 0),
]


def test_number_readings(spark):
    df = spark.createDataFrame([(r[0],) for r in NUMBER_FORMS], "s string")
    got = df.select("s", lenient_int("s"), house_digits("s"), bound_digits("s")).collect()
    assert [tuple(r) for r in got] == NUMBER_FORMS


def test_year_cuts(spark):
    df = spark.createDataFrame(
        [("03/04/2019",), ("2017 12:00:00 AM",), ("05/06/17",), ("2015",), (None,)], "d string"
    )
    got = df.select(year_suffix("d").alias("y")).select("y", year_slot("y")).collect()
    assert [tuple(r) for r in got] == [("2019", 4), ("2017 12:00:00 AM", None), ("17", None), ("2015", 0), (None, None)]
    got = spark.createDataFrame([("2019-03-04",), ("03/04/2019",)], "d string").select(year_prefix("d")).collect()
    assert [r[0] for r in got] == ["2019", "03/04/2019"]


def test_county_codes_exact(spark):
    codes = ["NY", "BX", "BK", "K", "Q", "QN", "ST", "ny", "MN", " NY", None]
    got = spark.createDataFrame([(c,) for c in codes], "c string").select(borough_code("c")).collect()
    assert [r[0] for r in got] == [1, 2, 3, 3, 4, 4, 5, None, None, None, None]


SLOPES = [
    ((0, 0, 0, 0, 0), 0.0, "0"),
    ((3, 3, 3, 3, 3), 0.0, "0.0"),
    ((1, 2, 3, 4, 5), 1.0, "1.0"),
    ((5, 0, 0, 0, 0), -1.0, "-1.0"),
    ((0, 0, 7, 0, 0), 0.0, "0.0"),
    ((0, 0, 0, 1, 0), 0.1, "0.1"),
    ((2, 1, 0, 0, 0), -0.5, "-0.5"),
    ((0, 0, 0, 0, 62), 12.4, "12.4"),
]


def test_slope_and_text(spark):
    df = spark.createDataFrame([c for c, _, _ in SLOPES], ", ".join(f"{c} bigint" for c in COUNT_COLUMNS))
    got = df.select(ols_slope(), format_slope()).collect()
    assert [(r[0], r[1]) for r in got] == [(s, t) for _, s, t in SLOPES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**6), min_size=5, max_size=5))
def test_slope_matches_least_squares_and_reverses(spark, counts):
    df = spark.createDataFrame([tuple(counts), tuple(reversed(counts))], ", ".join(f"{c} bigint" for c in COUNT_COLUMNS))
    fwd, rev = [r[0] for r in df.select(ols_slope()).collect()]
    expected = np.polyfit(np.arange(5), np.array(counts, dtype=float), 1)[0]
    assert fwd == pytest.approx(expected, abs=1e-6)
    assert rev == -fwd


@pytest.mark.parametrize("n", [2, 3, 4, 6, 7])
def test_slope_for_other_lengths(spark, n):
    y = [3, 1, 4, 1, 5, 9, 2][:n]
    names = [f"c{i}" for i in range(n)]
    df = spark.createDataFrame([tuple(y)], ", ".join(f"{c} bigint" for c in names))
    got = df.select(ols_slope(names)).first()[0]
    assert got == pytest.approx(np.polyfit(np.arange(n), np.array(y, dtype=float), 1)[0], abs=1e-9)
    assert df.select(slope_numerator(names)).first()[0] / slope_denominator(n) == pytest.approx(got)


def test_quote_doubles_inner_quotes(spark):
    df = spark.createDataFrame([('Loan, "student"',), ("",)], "p string")
    assert [r[0] for r in df.select(quote_field("p")).collect()] == ['"Loan, ""student"""', '""']


def test_side_range_and_street_predicates(spark):
    from curbline.operators import in_side_range, street_matches

    df = spark.createDataFrame(
        [(11, "OAK ST"), (12, "OAK"), (-3, "OAK ST"), (-4, "OAK ST"), (101, "Oak St"), (None, "OAK ST")],
        "h int, s string",
    )
    got = df.select(
        in_side_range("h", F.lit(11), F.lit(99), F.lit(-10), F.lit(100)).alias("in"),
        street_matches("s", F.lit("OAK ST"), F.lit("OAK")).alias("st"),
    ).collect()
    assert [(r["in"], r.st) for r in got] == [(True, True), (True, True), (None, True), (True, True), (False, False), (None, True)]


def test_row_filters(spark):
    from curbline.operators import filter_matched, filter_years

    df = spark.createDataFrame([("2015", "1"), ("2020", ""), ("2017 12:00", None), ("2019", "7")], "y string, p string")
    assert [r.y for r in filter_years(df, "y").collect()] == ["2015", "2019"]
    assert [r.p for r in filter_matched(df, "p").collect()] == ["1", "7"]
