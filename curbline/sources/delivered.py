"""Narrow ticket files and the raw centerline, addressed by their header names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.sources.csv import project_columns, read_csv_text_columns
from curbline.sources.positions import numbered_rows

NARROW_TICKET_COLUMNS = {
    "Violation County": "violation_county",
    "House Number": "house_number",
    "Street Name": "street_name",
}
CENTERLINE_COLUMNS = {
    "PHYSICALID": "physical_id",
    "FULL_STREE": "full_stree",
    "ST_NAME": "st_name",
    "L_LOW_HN": "l_low_hn",
    "L_HIGH_HN": "l_high_hn",
    "R_LOW_HN": "r_low_hn",
    "R_HIGH_HN": "r_high_hn",
}


def _named(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Columns by header name.  CSV does not tell empty text from a missing value, so both are read as missing."""
    named = project_columns(df, names)
    return named.select(*[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in named.columns])


def read_narrow_tickets(spark: SparkSession, path: str) -> DataFrame:
    """County code, house number and street of tickets from CSV files with these three named columns."""
    return _named(read_csv_text_columns(spark, path, multi_line=True), NARROW_TICKET_COLUMNS)


def read_centerline(spark: SparkSession, path: str) -> DataFrame:
    """Centerline records from CSV files with named columns in any order; ``line_no`` is their place in file order."""
    numbered = numbered_rows(read_csv_text_columns(spark, path, multi_line=True))
    return _named(numbered, CENTERLINE_COLUMNS | {"line_no": "line_no"})
