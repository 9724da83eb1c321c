"""Five-year count vectors and their least-squares slope.

For counts ``c0..c4`` at consecutive years the least-squares slope of count
on year is ``(-2*c0 - c1 + c3 + 2*c4) / 10``: the weights are the centred
years and sum to zero, so the mean cancels.  The numerator is an exact
integer and the single division keeps the result free of rounding noise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbline.functions._col import as_col
from curbline.functions.text import REPORT_YEARS


def count_columns(years: Sequence[int]) -> tuple[str, ...]:
    """Names of the yearly count columns."""
    return tuple(f"count_{y}" for y in years)


COUNT_COLUMNS = count_columns(REPORT_YEARS)


def slope_weights(n: int) -> list[int]:
    """Smallest integer weights proportional to the centred years.

    For an odd ``n`` these are the centred years themselves (-2..2 for five
    years); for an even ``n`` they are twice the centred years (-3, -1, 1, 3).
    """
    step = 2 if n % 2 else 1
    return [(2 * i - n + 1) // step for i in range(n)]


def slope_numerator(counts: Sequence = COUNT_COLUMNS) -> Column:
    """Integer numerator of the slope; divide by :func:`slope_denominator`."""
    terms = [F.lit(w) * as_col(c) for w, c in zip(slope_weights(len(counts)), counts) if w != 0]
    expr = terms[0]
    for t in terms[1:]:
        expr = expr + t
    return expr.cast("bigint")


def slope_denominator(n: int) -> int:
    """Divisor that turns :func:`slope_numerator` into the slope (10 for five years)."""
    squares = sum(x * x for x in slope_weights(n))
    return squares if n % 2 else squares // 2


def ols_slope(counts: Sequence = COUNT_COLUMNS) -> Column:
    """Least-squares slope of count on year for consecutive years (n >= 2)."""
    n = len(counts)
    return (slope_numerator(counts) / F.lit(float(slope_denominator(n)))).cast("double")


def format_slope(counts: Sequence = COUNT_COLUMNS) -> Column:
    """Slope as report text: ``0`` for an all-zero series, else one decimal.

    Five years give a denominator of 10, so the slope has exactly one
    decimal digit and is written from the integer numerator without any
    floating-point step: -15 gives ``-1.5``, 3 gives ``0.3``.
    """
    if slope_denominator(len(counts)) != 10:
        raise ValueError("text slopes are defined for five-year series")
    num = slope_numerator(counts)
    mag = F.abs(num)
    text = F.concat(
        F.when(num < 0, F.lit("-")).otherwise(F.lit("")),
        (mag / 10).cast("bigint").cast("string"),
        F.lit("."),
        (mag % 10).cast("string"),
    )
    total = as_col(counts[0])
    for c in counts[1:]:
        total = total + as_col(c)
    return F.when(total == 0, F.lit("0")).otherwise(text)


def count_per_slot(slot, weight=None, n: int = len(REPORT_YEARS), names: Sequence[str] = COUNT_COLUMNS) -> list[Column]:
    """Aggregates giving one count column per slot, 0 when the slot is empty.

    ``weight`` is an optional per-row multiplicity (pre-aggregated input);
    without it every row counts once.
    """
    slot = as_col(slot)
    w = F.lit(1) if weight is None else as_col(weight)
    return [F.sum(F.when(slot == i, w).otherwise(F.lit(0))).cast("bigint").alias(names[i]) for i in range(n)]
