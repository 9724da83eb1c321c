"""Checks of the segment trend report: tickets outside their segment's range, and segments without tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.functions import COUNTY_BOROUGH, house_parity, normalize_street
from curbline.operators import ceiling_intervals, filter_matched, first_range_intervals, range_left_join, zero_fill
from curbline.plans.inputs import Inputs
from curbline.plans.trend import matched_year_groups

SEGMENT_SIDE = ["physical_id", "parity"]


def segment_ranges(centerline: DataFrame) -> DataFrame:
    """House ranges per segment and side, with overlapping ones joined: ``physical_id, parity, lo, hi``."""
    ranges = first_range_intervals(centerline).where("lo <= hi").select(*SEGMENT_SIDE, "lo", "hi")
    side = Window.partitionBy(*SEGMENT_SIDE).orderBy("lo", "hi")
    before = F.max("hi").over(side.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("start", F.when(before.isNull() | (F.col("lo") > before), F.col("lo")))
    starts = starts.withColumn("start", F.max("start").over(side.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy(*SEGMENT_SIDE, "start").agg(F.max("hi").alias("hi")).withColumnRenamed("start", "lo")


def reachable_ids(index: DataFrame) -> DataFrame:
    """Ids that the ceiling rule gives to some conceivable ticket.

    An entry needs a borough that county codes lead to, an upper-case street
    key, and a number of its own parity that no earlier entry takes.
    """
    won = filter_matched(ceiling_intervals(index)).where(F.col("borough").isin(list(set(COUNTY_BOROUGH.values()))))
    own_number = (F.col("lo") < F.col("hi")) | (house_parity(F.col("lo")) == F.col("parity"))
    return won.where((F.col("street") == normalize_street("street")) & own_number).select("physical_id").distinct()


def segment_report_audit_from(tickets: DataFrame, index: DataFrame, universe: DataFrame, centerline: DataFrame) -> DataFrame:
    """Per report row: its tickets, those inside the segment's own ranges, and why it has none.

    Reasons in order: ``blank`` (empty id), ``unlisted`` (not in the lookup),
    ``unreachable`` (no ticket could get the id), ``quiet``.
    """
    houses = matched_year_groups(tickets, index).groupBy("physical_id", "house").agg(F.sum("n").alias("n"))
    houses = houses.withColumn("parity", house_parity(F.col("house")))
    placed = range_left_join(houses, segment_ranges(centerline), SEGMENT_SIDE, "house", "lo", "hi")
    inside = F.when(F.col("lo").isNotNull(), F.col("n")).otherwise(0)
    counts = placed.groupBy("physical_id").agg(F.sum("n").alias("tickets"), F.sum(inside).alias("in_range"))
    listed = index.where("physical_id IS NOT NULL").select("physical_id").distinct().withColumn("listed", F.lit(True))
    reachable = reachable_ids(index).withColumn("reachable", F.lit(True))
    rows = zero_fill(counts, universe, value_cols=["tickets", "in_range"])
    reason = (
        F.when(F.col("tickets") > 0, None)
        .when(F.col("physical_id") == "", "blank")
        .when(F.col("listed").isNull(), "unlisted")
        .when(F.col("reachable").isNull(), "unreachable")
        .otherwise("quiet")
    )
    known = rows.join(listed, "physical_id", "left").join(reachable, "physical_id", "left")
    return known.select("physical_id", "tickets", "in_range", reason.alias("zero_reason"))


def segment_report_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each row of the trend report with its tickets inside the segment's range and the reason for a zero."""
    i = Inputs(spark, base)
    return segment_report_audit_from(i.tickets(), i.street_index(), i.universe(), i.centerline())
