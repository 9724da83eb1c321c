"""The five-year segment trend report and the reports built on its matches.

Tickets are placed on segments with the ceiling matcher, counted per
segment and report year (2015-2019, exact year text), completed with zero
rows for listed segments, and given the least-squares slope of count on
year.  Ticket rows are first reduced to distinct addresses per year, so
only those go through the lookup join and a hot street or address never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import (
    ALL_COUNTY_CODES,
    COUNT_COLUMNS,
    COUNTY_BOROUGH,
    REPORT_YEARS,
    count_columns,
    format_slope,
    year_slot,
    year_suffix,
)
from curbline.functions.months import utc_month
from curbline.operators import (
    build_street_index,
    ceiling_intervals,
    ceiling_keys,
    ceiling_matched_groups,
    count_by,
    match_ceiling,
    range_left_join,
    segment_universe,
    top_k_per_group,
    with_slope,
    year_counts,
    zero_fill,
)
from curbline.operators.matching import CEILING_KEYS
from curbline.plans.inputs import Inputs
from curbline.sources import write_csv, write_lines

REPORT_COLUMNS = ["physical_id", *COUNT_COLUMNS, "ols_coef"]


def report_year_tickets(
    tickets: DataFrame, years: Sequence[int] = REPORT_YEARS, counties: Mapping[str, int] = COUNTY_BOROUGH
) -> DataFrame:
    """Tickets with ceiling keys and the report-year ``slot`` (from 0), other years dropped."""
    t = tickets.select("issue_date", "violation_county", "house_number", "street_name")
    keyed = ceiling_keys(t, counties).withColumn("slot", year_slot(year_suffix("issue_date"), years))
    return keyed.where(F.col("slot").isNotNull())


def matched_year_groups(
    tickets: DataFrame,
    index: DataFrame,
    order_by: Sequence[str] = ("seg_order",),
    years: Sequence[int] = REPORT_YEARS,
    counties: Mapping[str, int] = COUNTY_BOROUGH,
) -> DataFrame:
    """Ceiling matches of report-year tickets, pre-aggregated per address and slot.

    Columns ``borough, street, house, slot, n, physical_id``.
    """
    keyed = report_year_tickets(tickets, years, counties)
    return ceiling_matched_groups(keyed, ceiling_intervals(index, order_by), ["slot"])


def segment_year_counts_from(
    tickets: DataFrame,
    index: DataFrame,
    order_by: Sequence[str] = ("seg_order",),
    years: Sequence[int] = REPORT_YEARS,
    counties: Mapping[str, int] = COUNTY_BOROUGH,
) -> DataFrame:
    """Per matched segment, tickets in each report year; no zero rows."""
    groups = matched_year_groups(tickets, index, order_by, years, counties)
    return year_counts(groups, ["physical_id"], weight="n", years=years)


def trend_report_from(
    tickets: DataFrame,
    index: DataFrame,
    universe: DataFrame,
    order_by: Sequence[str] = ("seg_order",),
    years: Sequence[int] = REPORT_YEARS,
    counties: Mapping[str, int] = COUNTY_BOROUGH,
) -> DataFrame:
    """The full report: counts, zero rows for listed ids, slope, sorted by id text.

    ``years`` are consecutive report years, and ``counties`` maps the county
    codes that count to their boroughs.
    """
    counts = segment_year_counts_from(tickets, index, order_by, years, counties)
    names = count_columns(years)
    filled = zero_fill(counts, universe, value_cols=names)
    return with_slope(filled, names).select("physical_id", *names, "ols_coef").orderBy("physical_id")


def report_lines(report: DataFrame) -> DataFrame:
    """Report rows as text lines: id, five counts and the slope text."""
    line = F.concat_ws(",", F.col("physical_id"), *[F.col(c).cast("string") for c in COUNT_COLUMNS], format_slope())
    return report.select(line.alias("line"))


# ------------------------------------------------------------------- jobs


def segment_trend_report(spark: SparkSession, base: str, deduplicate: bool = False) -> DataFrame:
    """Flagship: per segment, tickets per year 2015-2019 and the slope, sorted by id text."""
    i = Inputs(spark, base, deduplicate)
    return trend_report_from(i.tickets(), i.street_index(), i.universe())


def segment_trend_for_years(
    spark: SparkSession, base: str, first: int = 2014, last: int = 2020, counties: Mapping[str, int] = ALL_COUNTY_CODES
) -> DataFrame:
    """The flagship report for any span of years and any county codes (default: all known spellings)."""
    i = Inputs(spark, base)
    return trend_report_from(i.tickets(), i.street_index(), i.universe(), years=range(first, last + 1), counties=counties)


def segment_trend_lines(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report as the text lines it writes, in report order."""
    return report_lines(segment_trend_report(spark, base))


def segment_trend_preview(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of the flagship report in its order."""
    return segment_trend_report(spark, base).limit(n)


def segment_trend_from_centerline(spark: SparkSession, base: str, deduplicate: bool = False) -> DataFrame:
    """The flagship report with lookup and id list derived from the centerline.

    The derived lookup is not sorted by bound, so a number takes the entry
    with the smallest bound at or above it (ties to the first record).
    """
    i = Inputs(spark, base, deduplicate)
    cl = i.centerline()
    return trend_report_from(i.tickets(), build_street_index(cl), segment_universe(cl), order_by=("bound", "seg_order"))


def segment_year_counts(spark: SparkSession, base: str, deduplicate: bool = False) -> DataFrame:
    """Per matched segment, flagship-matched tickets per report year, no zero rows."""
    i = Inputs(spark, base, deduplicate)
    return segment_year_counts_from(i.tickets(), i.street_index())


def segment_trend_by_load_month(spark: SparkSession, base: str) -> DataFrame:
    """The yearly counts per matched segment, split by the month (UTC) in which the tickets were loaded."""
    i = Inputs(spark, base)
    t = i.tickets()
    t = t.select("issue_date", "violation_county", "house_number", "street_name", utc_month("loaded_at").alias("load_month"))
    keyed = ceiling_keys(t).withColumn("slot", year_slot(year_suffix("issue_date"))).where(F.col("slot").isNotNull())
    groups = ceiling_matched_groups(keyed, ceiling_intervals(i.street_index()), ["slot", "load_month"])
    return year_counts(groups, ["physical_id", "load_month"], weight="n")


def street_trend_report(spark: SparkSession, base: str, deduplicate: bool = False) -> DataFrame:
    """Five-year ticket trend per borough and street, over all its segments."""
    i = Inputs(spark, base, deduplicate)
    groups = matched_year_groups(i.tickets(), i.street_index())
    return with_slope(year_counts(groups, ["borough", "street"], weight="n"))


def borough_trend_report(spark: SparkSession, base: str, deduplicate: bool = False) -> DataFrame:
    """Five-year ticket trend per borough over its matched tickets."""
    i = Inputs(spark, base, deduplicate)
    groups = matched_year_groups(i.tickets(), i.street_index())
    return with_slope(year_counts(groups, ["borough"], weight="n"))


def top_segments_per_borough(spark: SparkSession, base: str, k: int = 10, deduplicate: bool = False) -> DataFrame:
    """Per borough, the ``k`` segments with the most matched 2015-2019 tickets."""
    i = Inputs(spark, base, deduplicate)
    totals = count_by(matched_year_groups(i.tickets(), i.street_index()), ["borough", "physical_id"], weight="n", name="total")
    ranked = top_k_per_group(totals, ["borough"], [F.col("total").desc(), F.col("physical_id").asc()], k)
    return ranked.select("borough", F.col("rank").cast("int").alias("rank"), "physical_id", "total")


def rising_segments(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` report rows with the steepest rising slope (ties by id text)."""
    report = segment_trend_report(spark, base)
    top = report.orderBy(F.col("ols_coef").desc(), F.col("physical_id").asc()).limit(k)
    ranked = top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"], [F.col("ols_coef").desc(), F.col("physical_id").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "physical_id", "ols_coef").orderBy("rank")


def segment_counts_ceiling(spark: SparkSession, base: str, deduplicate: bool = False) -> DataFrame:
    """Per segment id, tickets placed by the lookup files over all issue dates."""
    i = Inputs(spark, base, deduplicate)
    t = ceiling_keys(i.tickets().select("violation_county", "house_number", "street_name"))
    index = i.street_index()
    groups = ceiling_matched_groups(t, ceiling_intervals(index))
    return count_by(groups, ["physical_id"], weight="n")


def zero_fill_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-segment ceiling counts with a zero row for every listed id without tickets."""
    i = Inputs(spark, base)
    return zero_fill(segment_counts_ceiling(spark, base), i.universe(), value_cols=["count"])


def match_rate_by_borough_year(spark: SparkSession, base: str) -> DataFrame:
    """Per borough and report year: eligible tickets, placed tickets and their ratio.

    Distinct addresses meet their interval in a left join, so one scan of the
    tickets gives both counts.
    """
    i = Inputs(spark, base)
    keyed = report_year_tickets(i.tickets()).where(F.col("borough").isNotNull())
    addresses = keyed.groupBy(*CEILING_KEYS, "house", "slot").agg(F.count(F.lit(1)).alias("n"))
    intervals = ceiling_intervals(i.street_index()).drop("seg_order")
    placed = range_left_join(addresses, intervals, CEILING_KEYS, "house", "lo", "hi")
    matched = F.when(F.col("physical_id") != "", F.col("n")).otherwise(0)
    totals = placed.groupBy("borough", "slot").agg(F.sum("n").alias("tickets"), F.sum(matched).alias("matched"))
    year = (F.col("slot") + REPORT_YEARS[0]).cast("string").alias("year")
    return totals.select("borough", year, "tickets", "matched", (F.col("matched") / F.col("tickets")).alias("match_rate"))


def match_ceiling_job(spark: SparkSession, base: str) -> DataFrame:
    """Each ticket's segment under the lookup files' ceiling rule."""
    i = Inputs(spark, base)
    return match_ceiling(i.tickets(), i.street_index())


# ------------------------------------------------------------ file output


def write_trend_report(report: DataFrame, path: str) -> None:
    """Write the sorted report as header-less CSV part files; refuse an existing path."""
    write_csv(report, path)


def write_trend_lines(report: DataFrame, path: str) -> None:
    """Write the report's text lines as part files in report order."""
    write_lines(report_lines(report), path)
