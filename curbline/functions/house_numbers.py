"""Numeric readings of house numbers and house-range bounds.

Addresses arrive as free text (``120-45``, ``12A``, ``12 1/2``, ``REAR``).
The matchers read them in two different ways, and both are plain Spark
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions._col import as_col

# An optional sign, digits, and an optional decimal fraction, with
# surrounding white space; the fraction is cut off.
_LENIENT_INT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def lenient_int(c) -> Column:
    """Text read as a 32-bit integer, NULL when it is not one.

    Surrounding spaces and a sign are allowed and a decimal fraction is cut
    off (``12.5`` gives 12, ``-3`` gives -3).  Anything else, such as
    ``12-05``, ``12A`` or a value beyond 32 bits, is NULL.
    """
    c = as_col(c)
    whole = F.regexp_extract(c, _LENIENT_INT, 1)
    return F.when(whole != "", whole.try_cast("int"))


def house_digits(c) -> Column:
    """Every ASCII digit of the text joined as a 64-bit integer.

    ``82-46`` gives 8246, ``12 1/2`` gives 1212 and ``-3`` gives 3.  Text
    without digits, NULL, or a number beyond 64 bits gives NULL.
    """
    digits = F.regexp_replace(as_col(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def bound_digits(c) -> Column:
    """As :func:`house_digits`, but 0 where that reading is NULL."""
    return F.coalesce(house_digits(c), F.lit(0).cast("bigint"))


def house_parity(c) -> Column:
    """1 for an odd number (left side), 0 for an even one (right side).

    Uses SQL ``%``: a negative odd number gives -1 and so matches neither
    side, which is the intended reading of a signed house number.
    """
    return (as_col(c) % 2).cast("int")
