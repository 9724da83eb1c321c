"""The three address matchers and the lookups they use.

* **ceiling** - per borough, street and side, the first listed high bound
  at or above the house number (the lookup files' rule; no lower bound).
* **first range** - the first centerline record, in file order, whose full
  name equals the street and whose side range contains the number.
* **all ranges** - every centerline record whose full or short name equals
  the street and whose side range contains the number.

All three are range lookups, expressed with :func:`range_join` so they
plan as equi-joins on ``street key + side + number block``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions import (
    COUNTY_BOROUGH,
    borough_code,
    bound_digits,
    house_digits,
    house_parity,
    lenient_int,
    normalize_street,
)
from curbline.operators.filters import filter_known_county, filter_matched, filter_valid_house
from curbline.operators.range_join import range_join

_LONG_MAX = 2**63 - 1
CEILING_KEYS = ["borough", "street", "parity"]
# Parts into which the tickets of a street are dealt when they meet the street keys.
SHARES = 32


# ---------------------------------------------------------------- ceiling


def ceiling_keys(tickets: DataFrame, mapping: Mapping[str, int] = COUNTY_BOROUGH) -> DataFrame:
    """Add the ceiling matcher's keys: ``borough``, ``street``, ``house``, ``parity``.

    Borough comes from the exact county code, street is the upper-cased
    street name (not trimmed), house joins every digit of the house number.
    Rows keep all their columns; keys are NULL where they cannot be read.
    """
    house = house_digits("house_number")
    return tickets.select(
        "*",
        borough_code("violation_county", mapping).alias("borough"),
        normalize_street("street_name").alias("street"),
        house.alias("house"),
        house_parity(house).alias("parity"),
    )


def ceiling_intervals(index: DataFrame, order_by: Sequence[str] = ("seg_order",), floor_value: int = 0) -> DataFrame:
    """Turn lookup entries into the disjoint house intervals each one wins.

    ``index`` has ``borough, street, parity, bound, physical_id, seg_order``.
    Entries are taken in ``order_by`` order within a street side; an entry
    wins every number above all earlier bounds and at most its own bound,
    which is exactly "the first entry whose bound is at least the number".
    An entry whose bound does not exceed an earlier one wins nothing and is
    left out.  Numbers start at ``floor_value`` (house digits are never
    negative).
    """
    w = Window.partitionBy(*CEILING_KEYS).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("bound").over(w)
    first = F.lit(floor_value).cast("bigint")
    # After the largest possible bound nothing is left to win, so lo stays NULL.
    lo = F.when(prev.isNull(), first).when(prev < F.lit(_LONG_MAX), F.greatest(prev + 1, first))
    found = index.where(F.col("bound").isNotNull()).select(
        *CEILING_KEYS, lo.alias("lo"), F.col("bound").alias("hi"), "physical_id", "seg_order"
    )
    return found.where(F.col("lo") <= F.col("hi"))


def ceiling_lookup(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join points (``borough, street, parity, house``, ...) to their winning entry.

    Rows whose winning entry has an empty or NULL id are dropped, as are
    points above every bound of their street side.
    """
    iv = intervals.select(*CEILING_KEYS, "lo", "hi", "physical_id")
    return filter_matched(range_join(points, iv, CEILING_KEYS, "house", "lo", "hi")).drop("lo", "hi")


def match_ceiling(tickets: DataFrame, index: DataFrame, mapping: Mapping[str, int] = COUNTY_BOROUGH) -> DataFrame:
    """Each ticket's segment under the ceiling rule.

    Returns ``summons_number, borough, street, house, physical_id``, one
    row per placed ticket row; repeated ticket rows stay repeated.  The
    join key includes the number block, so a long street is spread over
    many tasks, and the lookup side is broadcast when Spark's size check
    allows it.
    """
    keyed = ceiling_keys(tickets.select("summons_number", "violation_county", "house_number", "street_name"), mapping)
    points = filter_valid_house(filter_known_county(keyed, "borough"), "house").select(
        "summons_number", *CEILING_KEYS, "house"
    )
    return ceiling_lookup(points, ceiling_intervals(index)).select(
        "summons_number", "borough", "street", "house", "physical_id"
    )


def ceiling_matched_groups(keyed: DataFrame, intervals: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregated ceiling matches.

    ``keyed`` carries the ceiling keys (see :func:`ceiling_keys`) and the
    ``extra`` grouping columns.  Ticket rows are first counted per distinct
    address and ``extra`` value (map-side combined, so a hot street or a
    hot address costs one row per task), and only those distinct addresses
    go through the lookup.  Returns ``borough, street, house, *extra, n,
    physical_id`` where ``n`` is the number of ticket rows.
    """
    extra = list(extra)
    addr = (
        filter_valid_house(filter_known_county(keyed, "borough"), "house")
        .groupBy("borough", "street", "house", "parity", *extra)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return ceiling_lookup(addr, intervals).drop("parity")


def street_keys(index: DataFrame) -> DataFrame:
    """The lookup's streets (borough, street), each listed once per ``share`` of its tickets.

    Tickets that join on their share too spread a hot street over many tasks,
    also where the streets are too many for a broadcast.
    """
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    return index.select("borough", "street").distinct().withColumn("share", shares)


def ticket_share() -> Column:
    """The share of its street's tickets that a ticket belongs to."""
    return F.pmod(F.xxhash64("summons_number"), F.lit(SHARES)).cast("int").alias("share")


def known_street_tickets(tickets: DataFrame, index: DataFrame, mapping: Mapping[str, int] = COUNTY_BOROUGH) -> DataFrame:
    """Tickets whose upper-cased street is a lookup key in their borough.

    A left-semi join on the street and a share of its tickets (see :func:`street_keys`).
    """
    keyed = tickets.select(
        "summons_number",
        "violation_county",
        "house_number",
        "street_name",
        borough_code("violation_county", mapping).alias("borough"),
        normalize_street("street_name").alias("street"),
        ticket_share(),
    ).where(F.col("borough").isNotNull())
    return keyed.join(street_keys(index), ["borough", "street", "share"], "left_semi").select(
        "summons_number", "violation_county", "house_number", "street_name"
    )


# ------------------------------------------------------- centerline-based


def build_street_index(centerline: DataFrame) -> DataFrame:
    """Derive the ceiling lookup from the centerline.

    Each record gives up to two entries: parity 1 with its left high bound
    and parity 0 with its right high bound, read as joined digits; a side
    whose high bound has no digits gives no entry (0 is kept).  Street is
    the upper-cased full name, ``seg_order`` the record's line number.
    """
    sides = centerline.select(
        F.col("borocode").try_cast("int").alias("borough"),
        F.upper("full_stree").alias("street"),
        F.col("physical_id").cast("string").alias("physical_id"),
        F.col("line_no").cast("bigint").alias("seg_order"),
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("parity"), house_digits("l_high_hn").alias("bound")),
                F.struct(F.lit(0).alias("parity"), house_digits("r_high_hn").alias("bound")),
            )
        ).alias("s"),
    )
    return sides.where(F.col("s.bound").isNotNull()).select(
        "borough",
        "street",
        F.col("s.parity").cast("int").alias("parity"),
        F.col("s.bound").alias("bound"),
        "physical_id",
        "seg_order",
    )


def segment_universe(centerline: DataFrame) -> DataFrame:
    """Every centerline segment id once, as decimal text."""
    return centerline.select(F.col("physical_id").cast("string").alias("physical_id")).distinct()


def _side_intervals(centerline: DataFrame, reader, names) -> DataFrame:
    return centerline.select(
        names.alias("street"),
        F.col("physical_id").cast("string").alias("physical_id"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("parity"), reader("l_low_hn").alias("lo"), reader("l_high_hn").alias("hi")),
                F.struct(F.lit(0).alias("parity"), reader("r_low_hn").alias("lo"), reader("r_high_hn").alias("hi")),
            )
        ).alias("s"),
    ).select(
        "street",
        F.col("s.parity").cast("int").alias("parity"),
        F.col("s.lo").cast("bigint").alias("lo"),
        F.col("s.hi").cast("bigint").alias("hi"),
        "physical_id",
        "line_no",
    )


def first_range_intervals(centerline: DataFrame) -> DataFrame:
    """Side ranges keyed by exact full name, bounds read as digits-or-zero."""
    return _side_intervals(centerline, bound_digits, F.col("full_stree"))


def all_ranges_intervals(centerline: DataFrame) -> DataFrame:
    """Side ranges keyed by full and short name, bounds read as 32-bit integers.

    A record whose two names are equal is listed once under that name.
    """
    with_names = centerline.withColumn(
        "_name", F.explode(F.array_distinct(F.array(F.col("full_stree"), F.col("st_name"))))
    ).where(F.col("_name").isNotNull())
    return _side_intervals(with_names, lenient_int, F.col("_name"))


def first_range_winners(centerline: DataFrame) -> DataFrame:
    """Disjoint house intervals per street side, each with its first containing record.

    Overlapping side ranges are cut at every range start and every range
    end + 1; no piece then straddles a range edge, so each piece is inside
    or outside every range, and its winner is the containing record with
    the smallest line number.  The pieces depend on the centerline alone,
    so matching tickets becomes one range lookup with at most one hit.
    Returns ``street, parity, lo, hi, physical_id, line_no``.
    """
    iv = first_range_intervals(centerline).where(F.col("lo") <= F.col("hi"))
    ends = iv.select(
        "street",
        "parity",
        F.explode(F.array(F.col("lo"), F.when(F.col("hi") < F.lit(_LONG_MAX), F.col("hi") + 1))).alias("start"),
    ).where(F.col("start").isNotNull()).distinct()
    w = Window.partitionBy("street", "parity").orderBy("start")
    pieces = ends.select(
        "street",
        "parity",
        F.col("start").alias("p_lo"),
        F.coalesce(F.lead("start").over(w) - 1, F.lit(_LONG_MAX).cast("bigint")).alias("p_hi"),
    )
    covering = range_join(pieces, iv, ["street", "parity"], "p_lo", "lo", "hi")
    return covering.groupBy("street", "parity", "p_lo", "p_hi").agg(
        F.min_by("physical_id", "line_no").alias("physical_id"), F.min("line_no").alias("line_no")
    ).select("street", "parity", F.col("p_lo").alias("lo"), F.col("p_hi").alias("hi"), "physical_id", "line_no")


def first_range_lookup(points: DataFrame, centerline: DataFrame) -> DataFrame:
    """Join points (``street, parity, house``, ...) to their first containing record."""
    winners = first_range_winners(centerline).drop("line_no")
    return range_join(points, winners, ["street", "parity"], "house", "lo", "hi").drop("lo", "hi")


def first_range_addresses(addresses: DataFrame, centerline: DataFrame) -> DataFrame:
    """Per distinct ``(street, house)``, the containing record with the smallest line number.

    ``addresses`` has ``street`` (exact ticket text) and ``house`` (joined
    digits).  Returns ``street, house, physical_id``.
    """
    pts = addresses.select("street", "house").distinct().withColumn("parity", house_parity(F.col("house")))
    return first_range_lookup(pts, centerline).select("street", "house", "physical_id")


def match_first_range(tickets: DataFrame, centerline: DataFrame) -> DataFrame:
    """Each ticket's first containing centerline record in file order.

    Tickets are looked up in the disjoint winner intervals of
    :func:`first_range_winners`: one scan, at most one hit per ticket row,
    no join back.  Repeated ticket rows stay repeated.  Returns
    ``summons_number, house_number, street_name, physical_id``.
    """
    house = house_digits("house_number")
    t = tickets.select(
        "summons_number",
        "house_number",
        "street_name",
        F.col("street_name").alias("street"),
        house.alias("house"),
        house_parity(house).alias("parity"),
    ).where(F.col("house").isNotNull() & F.col("street").isNotNull())
    return first_range_lookup(t, centerline).select("summons_number", "house_number", "street_name", "physical_id")


def all_ranges_points(tickets: DataFrame, *extra: str) -> DataFrame:
    """Ticket keys for the all-ranges matcher: exact street and 32-bit house."""
    house = lenient_int("house_number")
    return tickets.select(
        *extra,
        F.col("street_name").alias("street"),
        house.cast("bigint").alias("house"),
        house_parity(house).alias("parity"),
    ).where(F.col("house").isNotNull() & F.col("street").isNotNull())


def match_all_ranges(tickets: DataFrame, centerline: DataFrame) -> DataFrame:
    """Every (ticket, centerline record) pair whose name, side and range match.

    Returns ``summons_number, physical_id``; repeated rows on either side
    repeat pairs, and the borough is not part of the match.
    """
    pts = all_ranges_points(tickets, "summons_number")
    iv = all_ranges_intervals(centerline).drop("line_no")
    return range_join(pts, iv, ["street", "parity"], "house", "lo", "hi").select("summons_number", "physical_id")
