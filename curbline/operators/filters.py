"""Row filters and match predicates used by the matchers and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions._col import as_col
from curbline.functions.text import REPORT_YEARS


def filter_valid_house(df: DataFrame, house) -> DataFrame:
    """Rows whose house number reading is usable (not NULL)."""
    return df.where(as_col(house).isNotNull())


def filter_years(df: DataFrame, year, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Rows whose year text is exactly one of ``years``."""
    return df.where(as_col(year).isin([str(y) for y in years]))


def filter_known_county(df: DataFrame, borough) -> DataFrame:
    """Rows whose county code mapped to a borough."""
    return df.where(as_col(borough).isNotNull())


def filter_matched(df: DataFrame, physical_id="physical_id") -> DataFrame:
    """Rows whose lookup gave a non-empty id."""
    pid = as_col(physical_id)
    return df.where(pid.isNotNull() & (pid != ""))


def street_matches(street, full, short) -> Column:
    """True when the street equals the full or the short name, exactly."""
    street = as_col(street)
    return (street == as_col(full)) | (street == as_col(short))


def in_side_range(house, l_low, l_high, r_low, r_high) -> Column:
    """Odd numbers against the left range, even against the right; ends inclusive.

    A negative odd number (``% 2`` gives -1) matches neither side.
    """
    h = as_col(house)
    return F.when(h % 2 == 1, h.between(as_col(l_low), as_col(l_high))).when(
        h % 2 == 0, h.between(as_col(r_low), as_col(r_high))
    )
