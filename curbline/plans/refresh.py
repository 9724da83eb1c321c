"""Side files from the current centerline, and what a switch to them would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.operators import (
    build_street_index,
    ceiling_intervals,
    ceiling_keys,
    filter_known_county,
    filter_valid_house,
    range_join,
    segment_universe,
)
from curbline.operators.matching import CEILING_KEYS
from curbline.plans.inputs import Inputs
from curbline.sources.lookup_files import lookup_lines, unwritable_streets, write_named_files
from curbline.storage import run_folder


def changed_intervals(old: DataFrame, new: DataFrame) -> DataFrame:
    """House intervals whose winner differs between two lookups, as ``*keys, lo, hi, old_id, new_id``.

    Both inputs are ceiling intervals.  On each street side, all interval
    starts cut the numbers into pieces; each piece takes the last winner that
    either lookup named at or before its start.
    """

    def starts(intervals: DataFrame, name: str) -> DataFrame:
        # From its last bound on, a street side has no winner.
        end = intervals.groupBy(*CEILING_KEYS).agg(F.max("hi").alias("hi")).where(F.col("hi") < 2**63 - 1)
        won = F.when(F.col("physical_id") != "", F.col("physical_id"))
        rows = intervals.select(*CEILING_KEYS, "lo", F.struct(won.alias("id")).alias(name))
        return rows.unionByName(
            end.select(*CEILING_KEYS, (F.col("hi") + 1).alias("lo"), F.struct(F.lit(None).cast("string").alias("id")).alias(name))
        )

    both = starts(old, "old").unionByName(starts(new, "new"), allowMissingColumns=True)
    both = both.groupBy(*CEILING_KEYS, "lo").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    side = Window.partitionBy(*CEILING_KEYS).orderBy("lo")
    pieces = both.select(
        *CEILING_KEYS,
        "lo",
        F.coalesce(F.lead("lo").over(side) - 1, F.lit(2**63 - 1)).alias("hi"),
        F.last("old", ignorenulls=True).over(side)["id"].alias("old_id"),
        F.last("new", ignorenulls=True).over(side)["id"].alias("new_id"),
    )
    return pieces.where(~F.col("old_id").eqNullSafe(F.col("new_id")))


def lookup_moves(tickets: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Tickets per pair of segments (old_id, new_id) between which a new lookup would move them.

    ``old`` and ``new`` are ceiling intervals.  Distinct addresses are looked
    up once, and only where the two lookups differ.
    """
    keyed = ceiling_keys(tickets.select("violation_county", "house_number", "street_name"))
    usable = filter_valid_house(filter_known_county(keyed, "borough"), "house")
    addresses = usable.groupBy(*CEILING_KEYS, "house").agg(F.count("*").alias("n"))
    moved = range_join(addresses, changed_intervals(old, new), CEILING_KEYS, "house", "lo", "hi")
    return moved.groupBy("old_id", "new_id").agg(F.sum("n").alias("tickets"))


def lookup_refresh_moves(spark: SparkSession, base: str) -> DataFrame:
    """Tickets that would change segment if the lookup files were derived from the current centerline."""
    i = Inputs(spark, base)
    current = ceiling_intervals(build_street_index(i.centerline()), ("bound", "seg_order"))
    return lookup_moves(i.tickets(), ceiling_intervals(i.street_index()), current)


def write_lookup_files_from(centerline: DataFrame, folder: str) -> None:
    """Write the six side files into ``folder``, and the streets they cannot hold as a table beside them."""
    index = build_street_index(centerline).where(F.col("borough").between(1, 5))
    unwritable_streets(index).write.parquet(f"{folder}/unwritable_streets")
    write_named_files(lookup_lines(index, segment_universe(centerline)), f"{folder}/files")


def write_lookup_files(spark: SparkSession, base: str) -> DataFrame:
    """The six side files of the trend report, written from the centerline: one row per line."""
    folder = run_folder(spark, "lookup-files")
    write_lookup_files_from(Inputs(spark, base).centerline(), folder)
    written = spark.read.text(f"{folder}/files", lineSep="\n")
    return written.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
