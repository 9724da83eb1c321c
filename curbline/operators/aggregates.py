"""Counting, vector merging and zero filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions import COUNT_COLUMNS, REPORT_YEARS, count_columns, count_per_slot, ols_slope


def count_by(df: DataFrame, keys: Sequence[str], weight: str | None = None, name: str = "count") -> DataFrame:
    """Rows (or the sum of ``weight``) per key; partial then final aggregation."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys).agg(agg.cast("bigint").alias(name))


def year_counts(
    df: DataFrame, keys: Sequence[str], slot: str = "slot", weight: str | None = None, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """One count column per report year, 0 when a year has no rows."""
    return df.groupBy(*keys).agg(*count_per_slot(slot, weight, len(years), count_columns(years)))


def with_slope(df: DataFrame, counts: Sequence[str] = COUNT_COLUMNS, name: str = "ols_coef") -> DataFrame:
    """Append the least-squares slope of the yearly counts."""
    return df.withColumn(name, ols_slope(counts))


def zero_fill(counts: DataFrame, universe: DataFrame, key: str = "physical_id", value_cols: Sequence[str] | None = None) -> DataFrame:
    """Add a zero row for every universe id without counts.

    A full outer join after aggregation: ids with counts that are missing
    from the universe stay, and each universe id appears once even if
    listed several times.
    """
    value_cols = list(value_cols) if value_cols is not None else [c for c in counts.columns if c != key]
    joined = counts.join(universe.select(key).distinct(), on=key, how="full")
    return joined.select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols])


def merge_vectors(partials: Sequence[DataFrame], key: str = "physical_id", value_cols: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Sum count vectors element by element per id; a missing id counts as zeros."""
    cols = [key, *value_cols]
    stacked = partials[0].select(*cols)
    for p in partials[1:]:
        stacked = stacked.unionByName(p.select(*cols))
    return stacked.groupBy(key).agg(*[F.sum(c).cast("bigint").alias(c) for c in value_cols])


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Replace target rows whose key appears in ``updates`` and add new keys."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*target.columns))


def segments_by_street(centerline: DataFrame) -> DataFrame:
    """Centerline records grouped by exact full name, in line order.

    Each group's array is sorted by ``line_no``; a record listed twice
    appears twice.  Groups are bounded by the records of one street name.
    """
    rec = F.struct(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("physical_id").cast("bigint").alias("physical_id"),
        "l_low_hn",
        "l_high_hn",
        "r_low_hn",
        "r_high_hn",
    )
    return centerline.groupBy(F.col("full_stree").alias("full_street")).agg(
        F.array_sort(F.collect_list(rec)).alias("segments")
    )
