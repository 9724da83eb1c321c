"""Data-quality views: how fields are read, what the matchers miss, and
where the side inputs disagree with the centerline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import (
    borough_code,
    bound_digits,
    fold_spaces_upper,
    house_digits,
    house_parity,
    lenient_int,
    year_slot,
    year_suffix,
)
from curbline.operators import (
    all_ranges_intervals,
    build_street_index,
    ceiling_intervals,
    ceiling_keys,
    first_range_winners,
    overlapping_ranges,
    range_gaps,
    range_left_join,
    segment_universe,
)
from curbline.operators.matching import street_keys, ticket_share
from curbline.plans.inputs import Inputs
from curbline.sources import write_lines


def _count(name: str = "tickets"):
    return F.count(F.lit(1)).cast("bigint").alias(name)


def house_number_forms(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct house-number text: the three numeric readings and the ticket count."""
    t = Inputs(spark, base).tickets().select("house_number")
    per_text = t.groupBy("house_number").agg(_count())
    return per_text.select(
        "house_number",
        lenient_int("house_number").alias("as_int"),
        house_digits("house_number").alias("digits"),
        bound_digits("house_number").alias("digits_or_zero"),
        "tickets",
    )


def county_borough_codes(spark: SparkSession, base: str) -> DataFrame:
    """Per distinct county code: its borough number (NULL if unlisted) and ticket count."""
    t = Inputs(spark, base).tickets().select("violation_county")
    per_code = t.groupBy("violation_county").agg(_count())
    return per_code.select("violation_county", borough_code("violation_county").alias("borough"), "tickets")


def issue_year_slots(spark: SparkSession, base: str) -> DataFrame:
    """Per year text cut from the issue date: its report slot (or NULL) and ticket count."""
    t = Inputs(spark, base).tickets().select(year_suffix("issue_date").alias("year"))
    per_year = t.groupBy("year").agg(_count())
    return per_year.select("year", year_slot("year").cast("int").alias("slot"), "tickets")


def segment_bound_forms(spark: SparkSession, base: str) -> DataFrame:
    """Per centerline record, its four bounds as 32-bit integers and as digits-or-zero."""
    cl = Inputs(spark, base).centerline()
    bounds = [("l_low", "l_low_hn"), ("l_high", "l_high_hn"), ("r_low", "r_low_hn"), ("r_high", "r_high_hn")]
    return cl.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("physical_id").cast("bigint").alias("physical_id"),
        *[lenient_int(src).alias(f"{name}_int") for name, src in bounds],
        *[bound_digits(src).alias(f"{name}_digits") for name, src in bounds],
    )


def street_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Ticket street names that differ only in case or spacing."""
    t = Inputs(spark, base).tickets().select("street_name").where(F.col("street_name").isNotNull())
    per_raw = t.groupBy("street_name").agg(F.count(F.lit(1)).alias("n"))
    folded = per_raw.select(fold_spaces_upper("street_name").alias("folded"), "n").where(F.col("folded") != "")
    out = folded.groupBy("folded").agg(_count("spellings"), F.sum("n").cast("bigint").alias("tickets"))
    return out.where(F.col("spellings") >= 2)


# ------------------------------------------------------------ unmatched


def with_reason(tickets: DataFrame, index: DataFrame) -> DataFrame:
    """All tickets with the first ``reason`` the ceiling matcher cannot place them, NULL if it can.

    Reasons in order: ``county``, ``house``, ``street``, ``range``, ``id``.
    One scan: tickets meet the street-key set and the disjoint ceiling
    intervals in two left joins, each ticket getting at most one interval.
    """
    keyed = ceiling_keys(tickets)
    iv = ceiling_intervals(index).select("borough", "street", "parity", "lo", "hi", F.col("physical_id").alias("_pid"))
    listed = street_keys(index).withColumn("_known", F.lit(True))
    known = keyed.withColumn("share", ticket_share()).join(listed, ["borough", "street", "share"], "left")
    placed = range_left_join(known, iv, ["borough", "street", "parity"], "house", "lo", "hi")
    reason = (
        F.when(F.col("borough").isNull(), "county")
        .when(F.col("house").isNull(), "house")
        .when(F.col("_known").isNull(), "street")
        .when(F.col("_pid").isNull(), "range")
        .when(F.col("_pid") == "", "id")
    )
    return placed.select(*tickets.columns, reason.alias("reason"))


def unmatched_tickets_from(tickets: DataFrame, index: DataFrame) -> DataFrame:
    """Tickets the ceiling matcher drops, with the first reason it fails (see :func:`with_reason`)."""
    fields = tickets.select("summons_number", "violation_county", "house_number", "street_name")
    return with_reason(fields, index).where(F.col("reason").isNotNull())


def unmatched_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Tickets the flagship matcher cannot place, each with its first failing test."""
    i = Inputs(spark, base)
    return unmatched_tickets_from(i.tickets(), i.street_index())


def unmatched_reason_counts(unmatched: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return unmatched.groupBy("reason").agg(_count("tickets"))


def unmatched_reason_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Ticket rows the flagship matcher rejects, per first failing test."""
    return unmatched_reason_counts(unmatched_tickets(spark, base))


def unmatched_by_street(spark: SparkSession, base: str) -> DataFrame:
    """Rejected ticket rows per borough, upper-cased street and reason, for lookup fixes.

    Only the reasons a lookup change can cure are kept: ``street`` (key
    missing in the borough), ``range`` (number above every bound) and
    ``id`` (empty id).
    """
    rejected = unmatched_tickets(spark, base).where(F.col("reason").isin("street", "range", "id"))
    keyed = rejected.select(
        borough_code("violation_county").alias("borough"), F.upper("street_name").alias("street"), "reason"
    )
    return keyed.groupBy("borough", "street", "reason").agg(_count("tickets"))


def late_ticket_loads(spark: SparkSession, base: str) -> DataFrame:
    """Per report year, tickets and how many were loaded after that year ended.

    A ticket is late when its ``loaded_at`` instant is at or after January 1
    (UTC) of the year following its issue year, i.e. it changes a year that
    a report may already have published.
    """
    t = Inputs(spark, base).tickets().select(year_suffix("issue_date").alias("year"), "loaded_at")
    t = t.where(year_slot("year").isNotNull())
    next_year = F.make_timestamp(
        F.col("year").cast("int") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    out = t.groupBy("year").agg(
        _count("tickets"), F.count_if(F.col("loaded_at") >= next_year).cast("bigint").alias("late")
    )
    return out.withColumn("late_pct", F.col("late") / F.col("tickets") * 100.0)


def write_unmatched(unmatched: DataFrame, path: str) -> None:
    """Write the rejected rows with their reason as a Parquet table; refuse an existing path."""
    unmatched.write.mode("errorifexists").parquet(path)


# ------------------------------------------------------ matcher agreement


def matcher_agreement_from(tickets: DataFrame, centerline: DataFrame, index: DataFrame) -> DataFrame:
    """How the three rules compare on every ticket row.

    Every rule depends only on the ticket's county, house number and street
    text, so tickets are first counted per distinct triple (map-side
    combined).  Each address row then meets the disjoint ceiling intervals
    and first-range winner intervals in left range joins (at most one hit
    each) and the all-ranges intervals last (any number of hits), and one
    aggregation counts the pairs; the tickets are scanned once.
    """
    addr = tickets.groupBy("violation_county", "house_number", "street_name").agg(F.count(F.lit(1)).alias("n"))
    keyed = addr.select(
        "violation_county",
        "house_number",
        "street_name",
        "n",
        F.col("street_name").alias("name"),
        lenient_int("house_number").cast("bigint").alias("h1"),
        house_parity(lenient_int("house_number")).alias("p1"),
        house_digits("house_number").alias("h2"),
        house_parity(house_digits("house_number")).alias("p2"),
        borough_code("violation_county").alias("borough"),
        F.upper("street_name").alias("ustreet"),
    )
    ceiling = ceiling_intervals(index).select(
        "borough", F.col("street").alias("ustreet"), F.col("parity").alias("p2"), F.col("lo").alias("c_lo"),
        F.col("hi").alias("c_hi"), F.col("physical_id").alias("id3"),
    )
    with3 = range_left_join(keyed, ceiling, ["borough", "ustreet", "p2"], "h2", "c_lo", "c_hi")
    winners = first_range_winners(centerline).select(
        F.col("street").alias("name"), F.col("parity").alias("p2"), F.col("lo").alias("f_lo"),
        F.col("hi").alias("f_hi"), F.col("physical_id").alias("id2"),
    )
    with2 = range_left_join(with3, winners, ["name", "p2"], "h2", "f_lo", "f_hi")
    ranges = all_ranges_intervals(centerline).select(
        F.col("street").alias("name"), F.col("parity").alias("p1"), F.col("lo").alias("a_lo"),
        F.col("hi").alias("a_hi"), F.col("physical_id").alias("id1"),
    )
    with1 = range_left_join(with2, ranges, ["name", "p1"], "h1", "a_lo", "a_hi")
    per_address = with1.groupBy("violation_county", "house_number", "street_name", "n", "id2", "id3").agg(
        F.count("id1").alias("pairs")
    )
    outcome = per_address.select(
        "n",
        F.when(F.col("pairs") == 0, "0").when(F.col("pairs") == 1, "1").otherwise("many").alias("all_ranges"),
        F.col("id2").isNotNull().alias("first_range"),
        (F.col("id3").isNotNull() & (F.col("id3") != "")).alias("ceiling"),
        F.coalesce((F.col("id2") == F.col("id3")) & (F.col("id3") != ""), F.lit(False)).alias("same_id"),
    )
    return outcome.groupBy("all_ranges", "first_range", "ceiling", "same_id").agg(F.sum("n").cast("bigint").alias("tickets"))


def matcher_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Per combination of the three matchers' outcomes, the number of ticket rows."""
    i = Inputs(spark, base)
    return matcher_agreement_from(i.tickets(), i.centerline(), i.street_index())


# --------------------------------------------------------------- drift


def index_drift(spark: SparkSession, base: str) -> DataFrame:
    """Lookup entries found only in the shipped files or only in the centerline."""
    i = Inputs(spark, base)
    cols = ["borough", "street", "parity", "physical_id"]
    shipped = i.street_index().select(*cols).distinct()
    derived = build_street_index(i.centerline()).select(*cols).distinct()
    return shipped.subtract(derived).withColumn("side", F.lit("index_only")).unionByName(
        derived.subtract(shipped).withColumn("side", F.lit("centerline_only"))
    )


def universe_drift(spark: SparkSession, base: str) -> DataFrame:
    """Segment ids found only in the shipped id list or only in the centerline."""
    i = Inputs(spark, base)
    listed = i.universe()
    derived = segment_universe(i.centerline())
    return listed.subtract(derived).withColumn("side", F.lit("list_only")).unionByName(
        derived.subtract(listed).withColumn("side", F.lit("centerline_only"))
    )


def index_line_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Street keys listed on several lines of one lookup file.

    Only the last line counts when the lookup is parsed; this lists, per
    file and key, the line kept and the earlier lines that are ignored.
    """
    lines = Inputs(spark, base).index_lines().select(
        "file_name", "line_no", F.substring_index("line", ",", 1).alias("street")
    ).distinct()
    per_key = lines.groupBy("file_name", "street").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.max("line_no").alias("kept_line"),
        F.array_sort(F.collect_list("line_no")).alias("all_lines"),
    )
    return per_key.where(F.col("lines") > 1).select(
        "file_name",
        "street",
        "lines",
        "kept_line",
        F.filter("all_lines", lambda x: x != F.col("kept_line")).alias("dropped_lines"),
    )


def range_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    """Holes between consecutive house ranges of each street side."""
    return range_gaps(Inputs(spark, base).centerline())


def overlapping_ranges_job(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of records whose ranges on one street side overlap."""
    return overlapping_ranges(Inputs(spark, base).centerline())


def write_reason_counts(unmatched: DataFrame, path: str) -> None:
    """Write ``reason,count`` lines; refuse an existing path."""
    counts = unmatched_reason_counts(unmatched)
    write_lines(counts.select(F.concat_ws(",", "reason", F.col("tickets").cast("string")).alias("line")), path)
