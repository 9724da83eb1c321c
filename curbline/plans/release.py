"""A release of the trend report in which every delivered ticket row is accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import year_slot, year_suffix
from curbline.functions.months import utc_month
from curbline.operators.dedup import split_versions
from curbline.plans.inputs import Inputs
from curbline.plans.quality import with_reason
from curbline.plans.trend import REPORT_COLUMNS, trend_report_from, write_trend_report
from curbline.storage import run_folder

COUNTED = "counted"


def with_outcome(tickets: DataFrame, index: DataFrame) -> DataFrame:
    """Tickets with ``outcome``: ``year``, the first reason a ticket cannot be placed, or ``counted``."""
    other_year = year_slot(year_suffix("issue_date")).isNull()
    outcome = F.when(other_year, "year").otherwise(F.coalesce("reason", F.lit(COUNTED)))
    return with_reason(tickets, index).select(*tickets.columns, outcome.alias("outcome"))


def release_trend(spark: SparkSession, tickets: DataFrame, index: DataFrame, universe: DataFrame, folder: str) -> DataFrame:
    """Write ``report`` and ``rejected`` under ``folder``; return ticket rows per load month and outcome.

    The report counts every ticket once, in its latest version.  ``rejected``
    holds all other delivered rows, whole, with their outcome; rows that
    another version replaces have ``superseded``.  Raises if the outcomes do
    not add up to the delivered rows, or the counted ones to the report.
    """
    kept, replaced = split_versions(tickets, "summons_number", "loaded_at", f"{folder}/versions")
    write_trend_report(trend_report_from(kept, index, universe), f"{folder}/report")

    outcomes = with_outcome(kept, index)
    superseded = replaced.withColumn("outcome", F.lit("superseded"))
    outcomes.where(F.col("outcome") != COUNTED).unionByName(superseded).write.parquet(f"{folder}/rejected")
    rejected = spark.read.parquet(f"{folder}/rejected")
    counted = outcomes.where(F.col("outcome") == COUNTED)
    rows = rejected.select("loaded_at", "outcome").unionByName(counted.select("loaded_at", "outcome"))
    totals = rows.groupBy(utc_month("loaded_at").alias("load_month"), "outcome").agg(F.count("*").alias("tickets"))
    totals.write.parquet(f"{folder}/outcomes")
    totals = spark.read.parquet(f"{folder}/outcomes")

    years = REPORT_COLUMNS[1:-1]
    schema = ", ".join(["physical_id string", *(f"{y} bigint" for y in years), "ols_coef double"])
    report = spark.read.csv(f"{folder}/report", schema=schema)
    in_report = report.agg(F.sum(sum(F.col(y) for y in years))).first()[0] or 0
    of_counted = F.sum(F.when(F.col("outcome") == COUNTED, F.col("tickets")))
    found, placed = (n or 0 for n in totals.agg(F.sum("tickets"), of_counted).first())
    delivered = tickets.count()
    if (found, placed) != (delivered, in_report):
        raise RuntimeError(f"{found} of {delivered} delivered rows have an outcome; {placed} counted, {in_report} in the report")
    return totals


def trend_release(spark: SparkSession, base: str) -> DataFrame:
    """The trend report on deduplicated tickets, with every delivered row's outcome per load month."""
    i = Inputs(spark, base)
    return release_trend(spark, i.tickets(), i.street_index(), i.universe(), run_folder(spark, "trend-release"))
