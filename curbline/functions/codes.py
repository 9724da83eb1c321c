"""County codes on tickets and the borough numbers they stand for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions._col import as_col

# Violation-county codes and their borough numbers: Manhattan 1, Bronx 2,
# Brooklyn 3, Queens 4, Staten Island 5.  Compared exactly.
COUNTY_BOROUGH = {
    "NY": 1,
    "BX": 2,
    "BK": 3,
    "K": 3,
    "Q": 4,
    "QN": 4,
    "ST": 5,
}

# Further spellings found on tickets, which the default reading leaves out.
ALL_COUNTY_CODES = COUNTY_BOROUGH | {
    "MN": 1,
    "BRONX": 2,
    "KINGS": 3,
    "QNS": 4,
    "QUEEN": 4,
    "R": 5,
    "RICH": 5,
}


def borough_code(c, mapping: Mapping[str, int] = COUNTY_BOROUGH) -> Column:
    """Borough number of a county code; NULL for any other code or NULL.

    A constant map looked up with ``try_element_at``: evaluated in generated
    code, and exact (case and spaces count).
    """
    pairs = ", ".join(f"'{code}', {int(borough)}" for code, borough in mapping.items())
    return F.try_element_at(F.expr(f"map({pairs})"), as_col(c)).cast("int")


def borough_from_file_name(c) -> Column:
    """Borough number N from a lookup file named ``boro_N.csv``."""
    return F.regexp_extract(as_col(c), r"boro_([0-9]+)\.csv$", 1).try_cast("int")
