"""Streaming reports run to completion over a data folder.

Each job streams one table's files, from its folder or the single file that
holds it (all files present are taken; new ones in the folder would be picked
up by a continuing query), keeps state
under a fresh folder below ``spark.checkpoint.dir``, and returns the last
published report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.plans.inputs import Inputs
from curbline.sources import COMPLAINTS, TICKETS, read_table
from curbline.sources.tables import table_path
from curbline.storage import run_folder
from curbline.streaming.reports import (
    StreamRun,
    read_new_files,
    start_ceiling_counts,
    start_complaint_summary,
    start_segment_trend,
)


def _run(spark: SparkSession, label: str) -> StreamRun:
    folder = run_folder(spark, label)
    return StreamRun(checkpoint=f"{folder}/checkpoint", publish=f"{folder}/published")


def table_stream(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A stream of the rows of a table stored as a folder of part files or as a single file."""
    schema = read_table(spark, base, table).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, table))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_new_files(spark, table_path(base, table), schema)
    return read_new_files(spark, base, schema, glob=f"{table}.parquet")


def streaming_segment_trend(spark: SparkSession, base: str) -> DataFrame:
    """The flagship report kept by a stream over the ticket files."""
    i = Inputs(spark, base)
    run = _run(spark, "segment-trend-stream")
    start_segment_trend(table_stream(spark, base, TICKETS), i.street_index(), i.universe(), run).awaitTermination()
    return run.latest(spark).orderBy("physical_id")


def streaming_ceiling_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-segment ceiling counts kept by a stream over the ticket files."""
    i = Inputs(spark, base)
    run = _run(spark, "ceiling-counts-stream")
    start_ceiling_counts(table_stream(spark, base, TICKETS), i.street_index(), run).awaitTermination()
    return run.latest(spark)


def streaming_complaint_summary(spark: SparkSession, base: str) -> DataFrame:
    """The complaint summary kept by a stream over the complaint files."""
    run = _run(spark, "complaint-summary-stream")
    start_complaint_summary(table_stream(spark, base, COMPLAINTS), run).awaitTermination()
    return run.latest(spark).select(
        "product", "year", "complaints", "companies", F.col("company_pct").cast("bigint").alias("company_pct")
    )
