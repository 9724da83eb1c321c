"""Counts per segment straight from delivered files, under each of the three matching rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators import ceiling_intervals, ceiling_keys, ceiling_matched_groups, count_by
from curbline.plans.matchers import all_ranges_pair_counts, first_range_counts
from curbline.sources import write_lines


def all_ranges_counts(tickets: DataFrame, centerline: DataFrame) -> DataFrame:
    """Per segment, its pairs with tickets whose name, side and range match."""
    return count_by(all_ranges_pair_counts(tickets, centerline, False), ["physical_id"], weight="n")


def first_range_segment_counts(tickets: DataFrame, centerline: DataFrame) -> DataFrame:
    """Per segment, tickets whose first containing record it is."""
    return count_by(first_range_counts(tickets, centerline, False), ["physical_id"], weight="n")


def ceiling_counts(tickets: DataFrame, index: DataFrame) -> DataFrame:
    """Per segment, tickets that the lookup files place on it."""
    keyed = ceiling_keys(tickets.select("violation_county", "house_number", "street_name"))
    return count_by(ceiling_matched_groups(keyed, ceiling_intervals(index)), ["physical_id"], weight="n")


def counts_by_rule(tickets: DataFrame, centerline: DataFrame, index: DataFrame) -> DataFrame:
    """Per segment that any rule gives a ticket, its count under each rule."""
    rules = {
        "all_ranges": all_ranges_counts(tickets, centerline),
        "first_range": first_range_segment_counts(tickets, centerline),
        "ceiling": ceiling_counts(tickets, index),
    }
    rows = [
        counts.select("physical_id", *[(F.col("count") if r == rule else F.lit(0).cast("bigint")).alias(r) for r in rules])
        for rule, counts in rules.items()
    ]
    return reduce(DataFrame.unionByName, rows).groupBy("physical_id").agg(*[F.sum(r).alias(r) for r in rules])


def write_counts(counts: DataFrame, path: str) -> None:
    """Write ``id,count`` text lines; refuse an existing path."""
    write_lines(counts.select(F.concat_ws(",", "physical_id", F.col("count").cast("string")).alias("line")), path)
