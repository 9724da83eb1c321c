"""Consumer complaint reports.

The summary counts, per product and year, the complaints and the distinct
companies, and gives the companies as a truncated percentage of the
complaints.  It runs as two aggregations: per (product, year, company)
and then per (product, year).  The first is combined map-side, so the few
companies holding a large share of all rows shrink to one row per task
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.functions import (
    empty_if_null,
    fold_trim_upper,
    format_line,
    quote_field,
    year_prefix,
    year_slot,
)
from curbline.operators import top_k_per_group, with_slope, year_counts
from curbline.plans.inputs import Inputs
from curbline.sources import complaint_fields, write_lines

# Relative standard deviation of the distinct-company sketch.
APPROX_RSD = 0.01


def complaint_keys(complaints: DataFrame) -> DataFrame:
    """``product, year, company`` with NULL read as '' and the year cut from the date."""
    f = complaint_fields(complaints)
    return f.select(
        empty_if_null("product").alias("product"),
        year_prefix("date_received").alias("year"),
        empty_if_null("company").alias("company"),
    )


def company_counts_from(complaints: DataFrame) -> DataFrame:
    """Complaints per product, year and company; exact text comparison."""
    return (
        complaint_keys(complaints)
        .groupBy("product", "year", "company")
        .agg(F.count(F.lit(1)).cast("bigint").alias("complaints"))
    )


def truncated_percent(part, total):
    """``floor(part / total * 100)`` in double precision (29 of 100 gives 28)."""
    return F.floor(F.col(part).cast("double") / F.col(total).cast("double") * F.lit(100.0)).cast("bigint")


def complaint_summary_from(complaints: DataFrame) -> DataFrame:
    """Per product and year: complaints, distinct companies and their truncated percentage."""
    per_company = company_counts_from(complaints)
    summary = per_company.groupBy("product", "year").agg(
        F.sum("complaints").cast("bigint").alias("complaints"),
        F.count(F.lit(1)).cast("bigint").alias("companies"),
    )
    return summary.withColumn("company_pct", truncated_percent("companies", "complaints"))


def summary_lines(summary: DataFrame) -> DataFrame:
    """Summary rows as text: quoted product, year, complaints, companies, percent."""
    return summary.select(
        format_line([quote_field("product"), "year", "complaints", "companies", "company_pct"]).alias("line")
    )


# ------------------------------------------------------------------- jobs


def company_counts(spark: SparkSession, base: str) -> DataFrame:
    """Complaints per product, year and company."""
    return company_counts_from(Inputs(spark, base).complaints())


def complaint_fields_job(spark: SparkSession, base: str) -> DataFrame:
    """Date, product and company of every complaint by position, unchanged."""
    return complaint_fields(Inputs(spark, base).complaints())


def complaint_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per product and year: complaints, companies and companies as a truncated percent."""
    return complaint_summary_from(Inputs(spark, base).complaints())


def complaint_summary_lines(spark: SparkSession, base: str) -> DataFrame:
    """The complaint summary as the text lines it writes."""
    return summary_lines(complaint_summary(spark, base))


def write_complaint_summary(summary: DataFrame, path: str) -> None:
    """Write one text line per product and year; refuse an existing path."""
    write_lines(summary_lines(summary), path)


def complaint_year_forms(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct year text cut from the received date, with its complaint count."""
    c = Inputs(spark, base).complaints().select(year_prefix("date_received").alias("year"))
    return c.groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("complaints"))


def approx_complaint_summary(spark: SparkSession, base: str, rsd: float = APPROX_RSD) -> DataFrame:
    """The summary with distinct companies estimated by a HyperLogLog++ sketch.

    One aggregation with mergeable sketches: no per-company shuffle at all.
    ``rsd`` is the sketch's relative standard deviation.
    """
    keys = complaint_keys(Inputs(spark, base).complaints())
    summary = keys.groupBy("product", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("complaints"),
        F.approx_count_distinct("company", rsd).cast("double").alias("companies"),
    )
    return summary.withColumn("company_pct", F.col("companies") / F.col("complaints") * 100.0)


def _complaint_trend(complaints: DataFrame, by: str) -> DataFrame:
    keys = complaint_keys(complaints).withColumn("slot", year_slot("year")).where(F.col("slot").isNotNull())
    return with_slope(year_counts(keys, [by]))


def company_complaint_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per company, complaints per year 2015-2019 and the least-squares slope."""
    return _complaint_trend(Inputs(spark, base).complaints(), "company")


def product_complaint_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per product, complaints per year 2015-2019 and the least-squares slope."""
    return _complaint_trend(Inputs(spark, base).complaints(), "product")


def top_companies_per_product_year(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Per product and year, the ``k`` companies with the most complaints."""
    counts = company_counts(spark, base)
    ranked = top_k_per_group(counts, ["product", "year"], [F.col("complaints").desc(), F.col("company").asc()], k)
    return ranked.select("product", "year", F.col("rank").cast("int").alias("rank"), "company", "complaints")


def top_company_share(spark: SparkSession, base: str) -> DataFrame:
    """Per product and year, the largest company's count and truncated share."""
    counts = company_counts(spark, base)
    top = counts.groupBy("product", "year").agg(
        F.sum("complaints").cast("bigint").alias("complaints"),
        F.max("complaints").cast("bigint").alias("top_complaints"),
    )
    return top.withColumn("top_pct", truncated_percent("top_complaints", "complaints"))


def company_turnover_from(complaints: DataFrame) -> DataFrame:
    """Per product and year: companies that stayed, returned, are new, or dropped out since the year before.

    Only years of four digits take part.  A company's years within a product
    are compared one with the next, so each window holds a few years.
    """
    present = complaint_keys(complaints).where(F.col("year").rlike(r"\A[0-9]{4}\z")).distinct()
    present = present.withColumn("year", F.col("year").cast("int"))
    years = Window.partitionBy("product", "company").orderBy("year")
    before, after = F.lag("year").over(years), F.lead("year").over(years)
    kind = F.when(before.isNull(), "newcomers").when(before == F.col("year") - 1, "stayed").otherwise("returned")
    gone = F.when(after.isNull() | (after > F.col("year") + 1), "dropped")
    moves = present.select("product", "year", kind.alias("kind"), gone.alias("gone"))
    moves = moves.select(
        "product",
        F.inline(F.array(F.struct("year", "kind"), F.struct((F.col("year") + 1).alias("year"), F.col("gone").alias("kind")))),
    )
    names = ["stayed", "returned", "newcomers", "dropped"]
    counts = moves.groupBy("product", "year").agg(*[F.count_if(F.col("kind") == n).alias(n) for n in names])
    counts = counts.where("stayed + returned + newcomers > 0")
    return counts.select("product", F.lpad(F.col("year").cast("string"), 4, "0").alias("year"), *names)


def company_turnover(spark: SparkSession, base: str) -> DataFrame:
    """How the summary's company numbers change from year to year, per product."""
    return company_turnover_from(Inputs(spark, base).complaints())


def company_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Company names counted apart that differ only in case or outer white space."""
    c = complaint_fields(Inputs(spark, base).complaints()).select("company")
    per_raw = c.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    folded = per_raw.select(fold_trim_upper("company").alias("folded"), "n").where(F.col("folded") != "")
    out = folded.groupBy("folded").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sum("n").cast("bigint").alias("complaints")
    )
    return out.where(F.col("spellings") >= 2)
