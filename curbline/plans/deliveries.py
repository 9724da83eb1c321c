"""Changes that each monthly ticket delivery makes to the yearly counts per segment.

A store keeps, per ticket, what its latest version counted for, so a reissue can
take that back.  Deliveries are merged in month order, one or many at a time.
Each merge writes a new version of the store: the latest ticket versions, the
changes, and last the months merged so far.  An unfinished version is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.functions import COUNT_COLUMNS, year_slot, year_suffix
from curbline.functions.months import utc_month
from curbline.operators import ceiling_intervals, ceiling_keys, range_left_join
from curbline.operators.matching import CEILING_KEYS
from curbline.plans.inputs import Inputs
from curbline.plans.merge import latest_version
from curbline.storage import run_folder

TICKET_MONTH = ["summons_number", "load_month"]
VERSION = [*TICKET_MONTH, "physical_id", "slot"]


def counted_for(tickets: DataFrame) -> DataFrame:
    """Address and year of each ticket row, as the counts see them, with its number and load time."""
    return ceiling_keys(tickets).select(
        *TICKET_MONTH, "loaded_at", *CEILING_KEYS, "house", year_slot(year_suffix("issue_date")).alias("slot")
    )


def monthly_versions(spark: SparkSession, tickets: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """The last version of each ticket in each load month, with the segment and year it counts for.

    Either is NULL where the ticket does not count.  ``tickets`` carry ``load_month``.
    Versions are told apart by address and year alone.  Whole rows are compared
    only where a month's last load of a ticket holds several of these.
    """
    counted = counted_for(tickets).select(*TICKET_MONTH, "loaded_at", F.struct(*CEILING_KEYS, "house", "slot").alias("counted"))
    # The greatest and the least of the rows loaded last; they differ where only the rest of the row can decide.
    most = F.max(F.struct("loaded_at", "counted"))["counted"]
    least = F.min(F.struct(-F.unix_micros("loaded_at"), "counted"))["counted"]
    last = counted.groupBy(*TICKET_MONTH).agg(most.alias("counted"), most.eqNullSafe(least).alias("clear"))
    last.write.mode("overwrite").parquet(f"{folder}/last")
    last = spark.read.parquet(f"{folder}/last")
    # Written by themselves, so that Spark knows how few they are before it plans the join.
    last.where("NOT clear").select(F.struct(*TICKET_MONTH).alias("unclear")).write.mode("overwrite").parquet(f"{folder}/unclear")
    unclear = spark.read.parquet(f"{folder}/unclear")

    same = [F.col(c).eqNullSafe(F.col(f"unclear.{c}")) for c in TICKET_MONTH]
    row = F.struct("loaded_at", *[c for c in tickets.columns if c not in ("loaded_at", "load_month")])
    compared = tickets.join(unclear, same, "left_semi").groupBy(F.col("summons_number").alias("_key"), "load_month").agg(F.max(row).alias("row"))
    decided = counted_for(compared.select("load_month", "row.*")).drop("loaded_at")
    keyed = last.where("clear").select(*TICKET_MONTH, "counted.*").unionByName(decided)
    intervals = ceiling_intervals(index).select(*CEILING_KEYS, "lo", "hi", F.nullif("physical_id", F.lit("")).alias("physical_id"))
    return range_left_join(keyed, intervals, CEILING_KEYS, "house", "lo", "hi").select(*VERSION)


def count_changes(versions: DataFrame) -> DataFrame:
    """Changes per month and segment from ticket versions with the month that replaces them (``until``).

    A new version counts from its month on, and is taken back in the month of the next one.
    """
    counts = versions.where("physical_id IS NOT NULL AND slot IS NOT NULL")
    steps = F.array(
        F.struct(F.when(F.col("new"), F.col("load_month")).alias("load_month"), F.lit(1).alias("n")),
        F.struct(F.col("until").alias("load_month"), F.lit(-1).alias("n")),
    )
    steps = counts.select("physical_id", "slot", F.inline(steps)).where("load_month IS NOT NULL")
    names = [c.replace("count", "change") for c in COUNT_COLUMNS]
    sums = [F.sum(F.when(F.col("slot") == k, F.col("n")).otherwise(0)).alias(name) for k, name in enumerate(names)]
    changes = steps.groupBy("load_month", "physical_id").agg(*sums)
    return changes.where(" OR ".join(f"{name} != 0" for name in names))


def merge_deliveries(spark: SparkSession, store: str, tickets: DataFrame, index: DataFrame) -> DataFrame:
    """Merge the months of ``tickets`` that the store lacks; return the changes they make.

    Months merged before change nothing.  A month older than the last merged
    one raises ``ValueError``, as later changes already build on its absence.
    A store has one writer at a time.
    """
    tickets = tickets.withColumn("load_month", utc_month("loaded_at"))
    months = tickets.select("load_month").distinct()
    version = latest_version(spark, store)
    done, new = f"{store}/version={version}", f"{store}/version={version + 1}"
    if version:
        merged = spark.read.parquet(f"{done}/slices")
        months = months.join(merged, "load_month", "left_anti")
        late, last = months.agg(F.min("load_month")).first()[0], merged.agg(F.max("load_month")).first()[0]
        if late and last and late < last:
            raise ValueError(f"month {late} arrived after {last} was merged")
        tickets = tickets.join(F.broadcast(months), "load_month", "left_semi")
    versions = monthly_versions(spark, tickets, index, new).withColumn("new", F.lit(True))
    if version:
        versions = versions.unionByName(spark.read.parquet(f"{done}/versions").where("until IS NULL").select(*VERSION, F.lit(False).alias("new")))
    ticket = Window.partitionBy("summons_number").orderBy("load_month")
    # A merge that was cut short may have left this folder half-written.
    versions.withColumn("until", F.lead("load_month").over(ticket)).write.mode("overwrite").parquet(f"{new}/versions")
    count_changes(spark.read.parquet(f"{new}/versions")).write.mode("overwrite").parquet(f"{new}/changes")
    (months.unionByName(merged) if version else months).write.mode("overwrite").parquet(f"{new}/slices")
    return spark.read.parquet(f"{new}/changes")


def segment_count_changes(spark: SparkSession, base: str) -> DataFrame:
    """What each monthly delivery changed in the yearly counts per segment, reissues taken back."""
    i = Inputs(spark, base)
    return merge_deliveries(spark, run_folder(spark, "deliveries"), i.tickets(), i.street_index())
