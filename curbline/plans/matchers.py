"""Jobs around the three matchers: per-ticket matches, counts and trends.

Per-ticket outputs join tickets straight to the ranges (one scan,
the lookup side broadcast when Spark's size check allows).  Counts and
trends first reduce tickets to distinct addresses with a row count, match
those, and sum the counts, so the join input shrinks before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import COUNT_COLUMNS, house_digits, house_parity, lenient_int, year_slot, year_suffix
from curbline.operators import (
    all_ranges_intervals,
    build_street_index,
    count_by,
    first_range_intervals,
    known_street_tickets,
    match_all_ranges,
    match_first_range,
    range_join,
    segment_universe,
    segments_by_street,
    sql_over_views,
    with_slope,
    year_counts,
    zero_fill,
)
from curbline.operators.dedup import latest_rows
from curbline.operators.range_join import block_sql
from curbline.plans.inputs import Inputs
from curbline.plans.trend import REPORT_COLUMNS
from curbline.sources import TICKETS, table_path, ticket_address_fields


def ticket_address_fields_job(spark: SparkSession, base: str) -> DataFrame:
    """Issue date, county, house number and street of every ticket, by position."""
    return ticket_address_fields(Inputs(spark, base).tickets())


def parse_street_index_job(spark: SparkSession, base: str) -> DataFrame:
    """The five borough lookup files as one row per listed bound and id."""
    return Inputs(spark, base).street_index()


def parse_segment_list_job(spark: SparkSession, base: str) -> DataFrame:
    """The segment id list as distinct ids, trailing white space removed."""
    return Inputs(spark, base).universe()


def build_street_index_job(spark: SparkSession, base: str) -> DataFrame:
    """The ceiling lookup derived from the centerline."""
    return build_street_index(Inputs(spark, base).centerline())


def segment_universe_job(spark: SparkSession, base: str) -> DataFrame:
    """Every centerline segment id once, as decimal text."""
    return segment_universe(Inputs(spark, base).centerline())


def ticket_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every ticket once: redelivered rows and those that a later reissue replaces are left out."""
    return latest_rows(spark.read.parquet(table_path(base, TICKETS)), "summons_number", "loaded_at")


def segments_by_street_job(spark: SparkSession, base: str) -> DataFrame:
    """Centerline records grouped by exact full name in line order."""
    return segments_by_street(Inputs(spark, base).centerline())


def known_street_tickets_job(spark: SparkSession, base: str) -> DataFrame:
    """Tickets whose upper-cased street is a lookup key in their borough."""
    i = Inputs(spark, base)
    return known_street_tickets(i.tickets(), i.street_index())


def match_first_range_job(spark: SparkSession, base: str) -> DataFrame:
    """Each ticket's first containing centerline record in file order."""
    i = Inputs(spark, base)
    return match_first_range(i.tickets(), i.centerline())


def match_all_ranges_job(spark: SparkSession, base: str) -> DataFrame:
    """Every ticket/centerline pair whose name, side and range match."""
    i = Inputs(spark, base)
    return match_all_ranges(i.tickets(), i.centerline())


# ----------------------------------------------------- SQL range join


def _int_sql(col: str) -> str:
    return (
        f"try_cast(nullif(regexp_extract({col}, '^\\\\s*([+-]?[0-9]+)(\\\\.[0-9]*)?\\\\s*$', 1), '') AS INT)"
    )


# The all-ranges match as one Spark SQL statement.  Each centerline side range
# is listed under every number block it touches, so the join is an equi-join on
# name, side and block for ranges of any width.
MATCHED_SEGMENT_IDS_SQL = """
WITH seg AS (
    SELECT physical_id, name, s.parity AS parity, s.lo AS lo, s.hi AS hi, explode(sequence({lo_block}, {hi_block})) AS block
    FROM (SELECT CAST(physical_id AS STRING) AS physical_id,
                 explode(array_distinct(array(full_stree, st_name))) AS name,
                 l_low_hn, l_high_hn, r_low_hn, r_high_hn
          FROM {centerline}) c
    LATERAL VIEW explode(array(
        named_struct('parity', 1, 'lo', {l_low}, 'hi', {l_high}),
        named_struct('parity', 0, 'lo', {r_low}, 'hi', {r_high}))) x AS s
    WHERE name IS NOT NULL AND s.lo <= s.hi
), tk AS (
    SELECT street_name AS name, h AS house, h % 2 AS parity, {house_block} AS block
    FROM (SELECT street_name, {house} AS h FROM {tickets}) t
    WHERE h IS NOT NULL AND street_name IS NOT NULL
)
SELECT seg.physical_id FROM tk JOIN seg
    ON tk.name = seg.name AND tk.parity = seg.parity AND tk.block = seg.block AND tk.house BETWEEN seg.lo AND seg.hi
"""


def matched_segment_ids_from(spark: SparkSession, tickets: DataFrame, centerline: DataFrame) -> DataFrame:
    """The all-ranges match in Spark SQL over two named views: one id per pair."""
    query = MATCHED_SEGMENT_IDS_SQL.format(
        centerline="{centerline}",
        tickets="{tickets}",
        house=_int_sql("house_number"),
        l_low=_int_sql("l_low_hn"),
        l_high=_int_sql("l_high_hn"),
        r_low=_int_sql("r_low_hn"),
        r_high=_int_sql("r_high_hn"),
        lo_block=block_sql("CAST(s.lo AS BIGINT)"),
        hi_block=block_sql("CAST(s.hi AS BIGINT)"),
        house_block=block_sql("CAST(h AS BIGINT)"),
    )
    return sql_over_views(
        spark,
        query,
        tickets=tickets.select("street_name", "house_number"),
        centerline=centerline.select("physical_id", "full_stree", "st_name", "l_low_hn", "l_high_hn", "r_low_hn", "r_high_hn"),
    )


def matched_segment_ids(spark: SparkSession, base: str) -> DataFrame:
    """The SQL range join: one centerline id for every matching ticket/record pair."""
    i = Inputs(spark, base)
    return matched_segment_ids_from(spark, i.tickets(), i.centerline())


# --------------------------------------------- counts and trends per rule


def _address_counts(tickets: DataFrame, with_slot: bool) -> DataFrame:
    cols = [F.col("street_name"), F.col("house_number")]
    t = tickets.select(*cols, *( [year_slot(year_suffix("issue_date")).alias("slot")] if with_slot else []))
    if with_slot:
        t = t.where(F.col("slot").isNotNull())
    keys = ["street_name", "house_number", *(["slot"] if with_slot else [])]
    return t.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def all_ranges_pair_counts(tickets: DataFrame, centerline: DataFrame, with_slot: bool) -> DataFrame:
    """All-ranges pairs, weighted: ``physical_id, [slot,] n`` per address and record."""
    addr = _address_counts(tickets, with_slot)
    house = lenient_int("house_number")
    pts = addr.select(
        F.col("street_name").alias("street"),
        house.cast("bigint").alias("house"),
        house_parity(house).alias("parity"),
        *(["slot"] if with_slot else []),
        "n",
    )
    iv = all_ranges_intervals(centerline).drop("line_no")
    return range_join(pts, iv, ["street", "parity"], "house", "lo", "hi")


def first_range_counts(tickets: DataFrame, centerline: DataFrame, with_slot: bool) -> DataFrame:
    """First-range matches, weighted: ``physical_id, [slot,] n`` per address.

    Each distinct address row meets its candidate records in the range
    join and keeps the one with the smallest line number, so the tickets
    are scanned once and nothing is joined back.
    """
    keys = ["street_name", "house_number", *(["slot"] if with_slot else [])]
    addr = _address_counts(tickets, with_slot)
    house = house_digits("house_number")
    pts = addr.select(
        *keys, "n", F.col("street_name").alias("street"), house.alias("house"), house_parity(house).alias("parity")
    )
    candidates = range_join(pts, first_range_intervals(centerline), ["street", "parity"], "house", "lo", "hi")
    first = candidates.groupBy(*keys).agg(F.min_by("physical_id", "line_no").alias("physical_id"), F.max("n").alias("n"))
    return first.select("physical_id", *(["slot"] if with_slot else []), "n")


def segment_counts_first_range(spark: SparkSession, base: str, deduplicate: bool = False) -> DataFrame:
    """Per centerline id, tickets whose first containing record it is."""
    i = Inputs(spark, base, deduplicate)
    return count_by(first_range_counts(i.tickets(), i.centerline(), False), ["physical_id"], weight="n")


def segment_counts_all_ranges(spark: SparkSession, base: str, deduplicate: bool = False) -> DataFrame:
    """Per centerline id, the number of all-ranges pairs it takes part in."""
    i = Inputs(spark, base, deduplicate)
    return count_by(all_ranges_pair_counts(i.tickets(), i.centerline(), False), ["physical_id"], weight="n")


def _centerline_trend(counted: DataFrame, centerline: DataFrame) -> DataFrame:
    counts = year_counts(counted, ["physical_id"], weight="n")
    filled = zero_fill(counts, segment_universe(centerline), value_cols=COUNT_COLUMNS)
    return with_slope(filled).select(*REPORT_COLUMNS).orderBy("physical_id")


def segment_trend_all_ranges(spark: SparkSession, base: str, deduplicate: bool = False) -> DataFrame:
    """Five-year trend per centerline id, every containing record counted."""
    i = Inputs(spark, base, deduplicate)
    cl = i.centerline()
    return _centerline_trend(all_ranges_pair_counts(i.tickets(), cl, True), cl)


def segment_trend_first_range(spark: SparkSession, base: str, deduplicate: bool = False) -> DataFrame:
    """Five-year trend per centerline id, each ticket counted for its first containing record."""
    i = Inputs(spark, base, deduplicate)
    cl = i.centerline()
    return _centerline_trend(first_range_counts(i.tickets(), cl, True), cl)
