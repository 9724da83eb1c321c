"""Months of instants, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions._col import as_col


def utc_month(c) -> Column:
    """Month of a timestamp in UTC, written like ``2018-03``."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(as_col(c)) / 86400).cast("int"))
    return F.substring(day.cast("string"), 1, 7)
