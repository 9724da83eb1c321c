"""Incremental reports over ticket and complaint files as they land.

Each stream reads new Parquet files from a folder, keeps its running
aggregate in Spark's state store (durable under the checkpoint folder, so
a stopped query resumes without losing or double-counting rows), and
after every micro-batch publishes the complete report to a versioned
folder.  No watermark is set: rows are never dropped for lateness, since
the reports count by issue year and late loads are expected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.functions import COUNT_COLUMNS, count_per_slot
from curbline.operators import ceiling_intervals, ceiling_keys, ceiling_lookup, with_slope, zero_fill
from curbline.plans.complaints import complaint_keys, truncated_percent
from curbline.plans.trend import REPORT_COLUMNS, report_year_tickets


@dataclass
class StreamRun:
    """Where a stream keeps its state and publishes its report."""

    checkpoint: str
    publish: str

    @property
    def lookup(self) -> str:
        """Folder for the static lookup table the stream joins against."""
        return f"{self.checkpoint.rstrip('/')}-lookup"

    @property
    def ids(self) -> str:
        """Folder for the static id list the published report is completed with."""
        return f"{self.checkpoint.rstrip('/')}-ids"

    def latest(self, spark: SparkSession) -> DataFrame:
        """The report published after the most recent micro-batch."""
        listing = spark.read.parquet(self.publish)
        last = listing.agg(F.max("batch_id")).scalar()
        return listing.where(F.col("batch_id") == last).drop("batch_id")


def read_new_files(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    glob: str | None = None,
    max_files: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of rows from files that land in ``folder``.

    ``fmt='csv'`` reads delivered CSV files that each start with a header
    line, every column as text under the names of ``schema``.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').csv(folder)
    if fmt == "parquet":
        return reader.parquet(folder)
    raise ValueError(f"unknown stream format {fmt!r}")


def _delete_folder(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _publisher(run: StreamRun, finish, keep: int = 2):
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        folder = f"{run.publish}/batch_id={batch_id}"
        finish(batch).write.mode("overwrite").parquet(folder)
        if folder not in written:
            written.append(folder)
        # Older versions written by this run are no longer the latest report.
        while len(written) > keep:
            _delete_folder(batch.sparkSession, written.pop(0))

    return publish


def _static(df: DataFrame, folder: str, write: bool) -> DataFrame:
    """A static join input, written once per start and read back when ``write``.

    The static side of a stream-static join is re-evaluated in each
    micro-batch; for a stream that keeps running, a written table makes
    that a plain scan instead of re-parsing the lookup files, and survives
    executor loss.  It is rewritten on every start, so a restart picks up
    a new lookup.  A one-shot drain skips the write.
    """
    if not write:
        return df
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _start(agg: DataFrame, run: StreamRun, finish, available_now: bool, processing_time: str | None):
    writer = agg.writeStream.outputMode("complete").foreachBatch(_publisher(run, finish)).option(
        "checkpointLocation", run.checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_segment_trend(
    tickets: DataFrame,
    index: DataFrame,
    universe: DataFrame,
    run: StreamRun,
    available_now: bool = True,
    processing_time: str | None = None,
    static_tables: bool | None = None,
):
    """Keep the five-year segment report current over a ticket stream.

    State is one row of five counts per matched segment; after each batch
    the complete report (zero rows and slope included) is published.
    ``static_tables`` writes the lookup and id list once per start (default:
    for continuous triggers, not for an availableNow drain).
    """
    write = (not available_now) if static_tables is None else static_tables
    keyed = report_year_tickets(tickets).where(F.col("borough").isNotNull() & F.col("house").isNotNull())
    lookup = _static(ceiling_intervals(index), run.lookup, write)
    matched = ceiling_lookup(keyed.select("borough", "street", "parity", "house", "slot"), lookup)
    agg = matched.groupBy("physical_id").agg(*count_per_slot("slot"))
    universe = _static(universe.select("physical_id").distinct(), run.ids, write)

    def finish(counts: DataFrame) -> DataFrame:
        return with_slope(zero_fill(counts, universe, value_cols=COUNT_COLUMNS)).select(*REPORT_COLUMNS)

    return _start(agg, run, finish, available_now, processing_time)


def start_ceiling_counts(
    tickets: DataFrame,
    index: DataFrame,
    run: StreamRun,
    available_now: bool = True,
    processing_time: str | None = None,
    static_tables: bool | None = None,
):
    """Keep per-segment ceiling-match counts current over a ticket stream."""
    write = (not available_now) if static_tables is None else static_tables
    t = tickets.select("violation_county", "house_number", "street_name")
    keyed = ceiling_keys(t).where(F.col("borough").isNotNull() & F.col("house").isNotNull())
    lookup = _static(ceiling_intervals(index), run.lookup, write)
    matched = ceiling_lookup(keyed.select("borough", "street", "parity", "house"), lookup)
    agg = matched.groupBy("physical_id").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return _start(agg, run, lambda df: df, available_now, processing_time)


def start_complaint_summary(complaints: DataFrame, run: StreamRun, available_now: bool = True, processing_time: str | None = None):
    """Keep the complaint summary current over a complaint stream.

    The state holds one row per (product, year, company) seen so far, so
    distinct companies stay exact across batches; the per-(product, year)
    roll-up is recomputed from that state after each batch.
    """
    agg = complaint_keys(complaints).groupBy("product", "year", "company").agg(
        F.count(F.lit(1)).cast("bigint").alias("complaints")
    )

    def finish(per_company: DataFrame) -> DataFrame:
        s = per_company.groupBy("product", "year").agg(
            F.sum("complaints").cast("bigint").alias("complaints"), F.count(F.lit(1)).cast("bigint").alias("companies")
        )
        return s.withColumn("company_pct", truncated_percent("companies", "complaints"))

    return _start(agg, run, finish, available_now, processing_time)
