"""Checks on the centerline's house ranges: gaps and overlaps per street side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import bound_digits
from curbline.operators.range_join import range_join

SIDE_KEYS = ["borocode", "full_street", "parity"]


def side_ranges(centerline: DataFrame) -> DataFrame:
    """Both sides of every record as ``borocode, full_street, parity, lo, hi``.

    Bounds are read as digits-or-zero; a side whose high bound is 0 is
    skipped.
    """
    sides = centerline.select(
        "borocode",
        F.col("full_stree").alias("full_street"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("physical_id").cast("bigint").alias("physical_id"),
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("parity"), bound_digits("l_low_hn").alias("lo"), bound_digits("l_high_hn").alias("hi")),
                F.struct(F.lit(0).alias("parity"), bound_digits("r_low_hn").alias("lo"), bound_digits("r_high_hn").alias("hi")),
            )
        ).alias("s"),
    )
    return sides.select(
        "borocode",
        "full_street",
        F.col("s.parity").cast("int").alias("parity"),
        F.col("s.lo").alias("lo"),
        F.col("s.hi").alias("hi"),
        "line_no",
        "physical_id",
    ).where(F.col("hi") != 0)


def range_gaps(centerline: DataFrame) -> DataFrame:
    """Holes of more than one house number between consecutive ranges of a side.

    Ranges are ordered by low bound, then line number, and compared with
    their predecessor through ``lag``; the window is one street side.
    """
    r = side_ranges(centerline)
    w = Window.partitionBy(*SIDE_KEYS).orderBy("lo", "line_no")
    with_prev = r.select(
        *SIDE_KEYS,
        "lo",
        "physical_id",
        F.lag("hi").over(w).alias("prev_hi"),
        F.lag("physical_id").over(w).alias("prev_id"),
    )
    return with_prev.where(F.col("lo") - F.col("prev_hi") > 2).select(
        *SIDE_KEYS,
        (F.col("prev_hi") + 2).alias("gap_low"),
        (F.col("lo") - 2).alias("gap_high"),
        F.col("prev_id").alias("before_id"),
        F.col("physical_id").alias("after_id"),
    )


def overlapping_ranges(centerline: DataFrame) -> DataFrame:
    """Pairs of ranges on one street side whose intervals intersect.

    Two ranges intersect when each low is at most the other's high, i.e.
    when one range's low bound lies in the other range or vice versa.  So
    the pairs are found with two range lookups of low bounds in ranges
    (an equi-join on the side and a number bucket), not by pairing every
    two records of a street.
    """
    r = side_ranges(centerline)
    ranges = r.select(
        *SIDE_KEYS,
        F.col("lo").alias("r_lo"),
        F.col("hi").alias("r_hi"),
        F.col("line_no").alias("r_line"),
        F.col("physical_id").alias("r_id"),
    )
    starts = r.select(
        *SIDE_KEYS,
        F.col("lo").alias("p_lo"),
        F.col("hi").alias("p_hi"),
        F.col("line_no").alias("p_line"),
        F.col("physical_id").alias("p_id"),
    )
    # In an overlapping pair the larger low bound lies inside the other
    # range, so each pair is found at least once as "p's low inside r" with
    # r_lo <= p_hi completing the test; equal lows are found from both
    # sides and deduplicated below.
    hits = range_join(starts, ranges, SIDE_KEYS, "p_lo", "r_lo", "r_hi")
    hits = hits.where(F.col("p_line") != F.col("r_line")).where(F.col("r_lo") <= F.col("p_hi"))
    pairs = hits.select(
        *SIDE_KEYS,
        F.least("p_line", "r_line").alias("first_line"),
        F.greatest("p_line", "r_line").alias("second_line"),
        F.when(F.col("p_line") < F.col("r_line"), F.col("p_id")).otherwise(F.col("r_id")).alias("first_id"),
        F.when(F.col("p_line") < F.col("r_line"), F.col("r_id")).otherwise(F.col("p_id")).alias("second_id"),
    )
    return pairs.dropDuplicates(["parity", "first_line", "second_line"]).select(
        "borocode", "full_street", "parity", "first_line", "second_line", "first_id", "second_id"
    )
