"""Range lookup as an equi-join.

Spark has no interval join: a condition like ``lo <= x <= hi`` with only a
street key becomes a nested-loop or a per-key scan of every candidate, and
a long street makes one task do all the work.  Here the numbers are cut into
blocks, and each interval is listed under every block it touches.  The join key
is ``keys + block``, so every point meets only the few intervals of its own
block.  The join is then an ordinary hash or sort-merge join that Catalyst and
adaptive execution can plan, broadcast and split for skew.

Blocks grow with the numbers they hold: 256 numbers each below 65 536, where
house numbers lie, and 64 blocks for every doubling beyond.  All 64-bit numbers
fit in about 6 500 blocks, so an interval of any width, such as one with a
malformed bound, is listed a bounded number of times and needs no other join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_sql(value: str) -> str:
    """SQL text for the block number of a 64-bit value; it never falls as the value grows."""
    # Negative values mirror the others: -1 - x has block -1 - block(x).
    sign = f"shiftright({value}, 63)"
    size = f"({value} ^ {sign})"
    bits = f"length(bin({size}))"
    large = f"64 * {bits} - 896 + shiftright({size}, {bits} - 7)"
    return f"(CASE WHEN {size} < 65536 THEN shiftright({size}, 8) ELSE {large} END ^ {sign})"


def block_of(column: str) -> Column:
    """Block number of a 64-bit column."""
    return F.expr(block_sql(f"CAST({column} AS BIGINT)"))


def _listed(intervals: DataFrame, lo: str, hi: str) -> DataFrame:
    valid = intervals.where(F.col(lo) <= F.col(hi))
    return valid.withColumn("_block", F.explode(F.sequence(block_of(lo), block_of(hi))))


def range_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point: str, lo: str, hi: str) -> DataFrame:
    """Inner join of ``points`` and ``intervals`` on ``keys`` with ``lo <= point <= hi``.

    Both ends are inclusive.  Apart from ``keys`` the two inputs must not
    share column names.  Intervals with ``lo > hi`` or a NULL end match
    nothing; points with a NULL value match nothing.  Every matching pair
    gives one row, so overlapping intervals give several rows per point.
    """
    pts = points.where(F.col(point).isNotNull()).withColumn("_block", block_of(point))
    inside = (F.col(point) >= F.col(lo)) & (F.col(point) <= F.col(hi))
    return pts.join(_listed(intervals, lo, hi), on=[*keys, "_block"], how="inner").where(inside).drop("_block")


def range_left_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point: str, lo: str, hi: str) -> DataFrame:
    """Left outer version of :func:`range_join`: unmatched points keep NULL interval columns.

    The range test is part of the outer-join condition, so the points are
    scanned once, whatever the intervals look like.
    """
    keys = list(keys)
    listed = _listed(intervals, lo, hi)
    p, n = points.withColumn("_block", block_of(point)).alias("_p"), listed.alias("_n")
    cond = [F.col(f"_p.{k}") == F.col(f"_n.{k}") for k in [*keys, "_block"]]
    cond.append(F.col(f"_p.{point}") >= F.col(f"_n.{lo}"))
    cond.append(F.col(f"_p.{point}") <= F.col(f"_n.{hi}"))
    rest = [c for c in listed.columns if c not in keys and c != "_block"]
    joined = p.join(n, on=cond, how="left")
    return joined.select(*[F.col(f"_p.{c}") for c in points.columns], *[F.col(f"_n.{c}") for c in rest])
