"""Yearly counts kept up to date as new slices of tickets arrive.

A count store is a folder with one table of yearly counts per version and, beside
it, the names of the slices merged so far.  When a slice arrives, only its own
tickets are counted; its counts are added to those of the latest version.  A
slice that was merged before changes nothing, and a version whose writing was
cut short is never read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import COUNT_COLUMNS
from curbline.operators import merge_vectors, upsert_by_key
from curbline.plans.inputs import Inputs
from curbline.plans.trend import segment_year_counts_from
from curbline.storage import run_folder

DEFAULT_CUTOFF = datetime(2018, 1, 1, tzinfo=timezone.utc)


def latest_version(spark: SparkSession, store: str) -> int:
    """Number of the newest finished version of a count store, 0 if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/version=*/slices/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((int(f.getPath().getParent().getParent().getName().split("=")[1]) for f in found), default=0)


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    """Yearly counts of all merged slices."""
    return spark.read.parquet(f"{store}/version={latest_version(spark, store)}/counts")


def merge_slice(spark: SparkSession, store: str, name: str, tickets: DataFrame, index: DataFrame) -> DataFrame:
    """Count the tickets of a new slice, add them to the store, and return all counts.

    Segments that the slice does not touch are carried over as they are.  A
    store has one writer at a time.
    """
    version = latest_version(spark, store)
    done = f"{store}/version={version}"
    merged = spark.read.parquet(f"{done}/slices") if version else None
    if merged is not None and not merged.where(F.col("slice") == name).isEmpty():
        return stored_counts(spark, store)
    # A run that was cut short may have left this folder half-written.
    new = f"{store}/version={version + 1}"
    segment_year_counts_from(tickets, index).write.mode("overwrite").parquet(f"{new}/partial")
    partial = spark.read.parquet(f"{new}/partial")
    counts, slices = partial, spark.range(1).select(F.lit(name).alias("slice"))
    if merged is not None:
        before = spark.read.parquet(f"{done}/counts")
        touched = before.join(partial, "physical_id", "left_semi")
        counts = upsert_by_key(before, merge_vectors([touched, partial], "physical_id", COUNT_COLUMNS), "physical_id")
        slices = slices.unionByName(merged)
    counts.write.mode("overwrite").parquet(f"{new}/counts")
    slices.write.mode("overwrite").parquet(f"{new}/slices")
    return stored_counts(spark, store)


def merge_year_counts(spark: SparkSession, base: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Yearly counts per matched id from two load slices, merged one after the other."""
    i = Inputs(spark, base)
    store = run_folder(spark, "merge-year-counts")
    early = F.col("loaded_at") < F.lit(cutoff)
    merge_slice(spark, store, "before", i.tickets().where(early), i.street_index())
    return merge_slice(spark, store, "after", i.tickets().where(~early), i.street_index())
