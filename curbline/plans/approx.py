"""Estimates over the flagship matches: heavy segments and total quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import COUNT_COLUMNS
from curbline.operators import ceiling_intervals, ceiling_keys, ceiling_matched_groups, count_by
from curbline.plans.inputs import Inputs
from curbline.plans.trend import segment_trend_report

QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def heavy_segments_from(tickets: DataFrame, index: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Segments drawing at least ``min_share`` of all ceiling-matched tickets.

    Matches are counted in one pass over the tickets: rows are combined
    per address map-side, matched, and summed per segment.  The total is
    a scalar subquery over those sums, so nothing is collected to the
    driver; the per-segment counts are exact, so ``share`` is too.
    """
    t = ceiling_keys(tickets.select("violation_county", "house_number", "street_name"))
    groups = ceiling_matched_groups(t, ceiling_intervals(index))
    per_segment = count_by(groups, ["physical_id"], weight="n")
    total = per_segment.agg(F.sum("count")).scalar()
    shares = per_segment.select("physical_id", (F.col("count") / total).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


def approx_heavy_segments(spark: SparkSession, base: str) -> DataFrame:
    """Segments that each draw a large share (0.2 % or more) of all matched tickets."""
    i = Inputs(spark, base)
    return heavy_segments_from(i.tickets(), i.street_index())


def total_quantiles_from(report: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of the five-year total per report row.

    ``percentile_approx`` merges a per-partition sketch, so the whole report
    is summarized without sorting it.
    """
    total = sum((F.col(c) for c in COUNT_COLUMNS[1:]), F.col(COUNT_COLUMNS[0]))
    qs = report.select(total.alias("total")).agg(
        F.percentile_approx("total", list(quantiles), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("total"))
    return qs.select(F.inline(pairs)).select(F.col("q").cast("double").alias("q"), F.col("total").cast("bigint").alias("total"))


def approx_segment_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Percentiles 50, 90, 99 and 99.9 of the five-year total per report row."""
    return total_quantiles_from(segment_trend_report(spark, base))
