"""Complaint summary semantics on hand-made rows."""

from pyspark.sql import functions as F

from curbline.plans.complaints import company_counts_from, complaint_summary_from, summary_lines

COLUMNS = ["date_received", "product", "sub_product", "issue", "sub_issue", "narrative", "response", "company"]


def frame(spark, rows):
    return spark.createDataFrame(
        [(d, p, None, None, None, None, None, c) for d, p, c in rows], ", ".join(f"{c} string" for c in COLUMNS)
    )


def test_summary_cases(spark):
    rows = [("2019-01-01", "A", c) for c in ["X", "X", "X", "Y"]]
    rows += [("2018-01-01", "B", c) for c in ["X", "X", "Y"]]
    rows += [("2017-01-01", "C", c) for c in ["X", "x", None]]
    rows += [("2016-01-01", "D", f"co {i % 29}") for i in range(100)]
    rows += [("03/04/2019", None, "X"), ("2019-05-05T00:00:00", "E", "")]
    got = {(r.product, r.year): (r.complaints, r.companies, r.company_pct) for r in complaint_summary_from(frame(spark, rows)).collect()}
    assert got[("A", "2019")] == (4, 2, 50)
    assert got[("B", "2018")] == (3, 2, 66)
    assert got[("C", "2017")] == (3, 3, 100)
    assert got[("D", "2016")] == (100, 29, 28)
    assert got[("", "03/04/2019")] == (1, 1, 100)
    assert got[("E", "2019")] == (1, 1, 100)


def test_null_and_empty_company_are_one_company(spark):
    df = frame(spark, [("2019-01-01", "A", None), ("2019-01-01", "A", "")])
    assert [tuple(r) for r in company_counts_from(df).collect()] == [("A", "2019", "", 2)]


def test_lines_quote_the_product(spark):
    df = frame(spark, [("2019-01-01", "Loan, student", "X"), ("2019-01-01", "Loan, student", "X"),
                       ("2019-02-01", "Loan, student", "Y"), ("2019-02-01", "Loan, student", "Y"),
                       ("2018-01-01", 'Say "hi"', "X")])
    lines = sorted(r.line for r in summary_lines(complaint_summary_from(df)).collect())
    assert lines == ['"Loan, student",2019,4,2,50', '"Say ""hi""",2018,1,1,100']


def test_repeated_rows_count(spark):
    df = frame(spark, [("2019-01-01", "A", "X")] * 5)
    r = complaint_summary_from(df).where(F.col("product") == "A").first()
    assert (r.complaints, r.companies, r.company_pct) == (5, 1, 20)
