"""Text expressions: year cuts, street keys, quoting and line formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions._col import as_col

# The five years of the trend report.
REPORT_YEARS = (2015, 2016, 2017, 2018, 2019)


def year_prefix(c) -> Column:
    """Text before the first ``-``, or all of it when there is none.

    ``2019-03-04`` gives ``2019``; ``03/04/2019`` stays ``03/04/2019``.
    """
    return F.substring_index(as_col(c), "-", 1)


def year_suffix(c) -> Column:
    """Text after the last ``/``, or all of it when there is none."""
    return F.substring_index(as_col(c), "/", -1)


def year_slot(year, years: Sequence[int] = REPORT_YEARS) -> Column:
    """Position of a year text in ``years`` (0 for the first), else NULL.

    The comparison is on exact text, so ``2017 12:00:00 AM`` or ``17`` give
    NULL rather than a slot.
    """
    pairs = ", ".join(f"'{y}', {i}" for i, y in enumerate(years))
    return F.try_element_at(F.expr(f"map({pairs})"), as_col(year))


def normalize_street(c) -> Column:
    """Street key of a ticket: upper-cased, neither trimmed nor expanded."""
    return F.upper(as_col(c))


def fold_spaces_upper(c) -> Column:
    """Outer white space removed, inner runs reduced to one space, upper-cased.

    White space and case follow Unicode rules, so a no-break space counts
    as a space and ``ß`` upper-cases to ``SS``.
    """
    trimmed = F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def fold_trim_upper(c) -> Column:
    """Outer white space removed and upper-cased; inner spaces kept."""
    return F.upper(F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", ""))


def empty_if_null(c) -> Column:
    """NULL read as the empty text, so that it groups like any value."""
    return F.coalesce(as_col(c), F.lit(""))


def quote_field(c) -> Column:
    """Wrap in double quotes, doubling any double quote inside."""
    return F.concat(F.lit('"'), F.replace(as_col(c), F.lit('"'), F.lit('""')), F.lit('"'))


def format_line(columns: Sequence) -> Column:
    """Values as plain text joined by commas (NULL written as empty)."""
    return F.concat_ws(",", *[F.coalesce(as_col(c).cast("string"), F.lit("")) for c in columns])
