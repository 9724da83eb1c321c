"""Ticket matching that treats all names of one street as the same street."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import COUNTY_BOROUGH
from curbline.operators import (
    build_street_index,
    ceiling_intervals,
    ceiling_keys,
    ceiling_lookup,
    filter_known_county,
    filter_valid_house,
)
from curbline.operators.groups import linked_groups
from curbline.operators.matching import SHARES, ticket_share
from curbline.plans.inputs import Inputs


def street_aliases(centerline: DataFrame) -> DataFrame:
    """``borough, street, main`` per upper-cased full name; aliases in one borough share ``main``.

    Two names are aliases if one segment carries both, or a chain of segments links them.
    """
    borough = F.col("borocode").try_cast("int").alias("borough")
    named = centerline.select(
        F.struct(borough, F.upper("full_stree").alias("street")).alias("name"),
        F.struct(borough, "physical_id").alias("segment"),
    ).where("name.borough IS NOT NULL AND name.street IS NOT NULL")
    groups = linked_groups(named, "name", "segment")
    return groups.select("name.borough", "name.street", F.col("group.street").alias("main"))


def match_by_alias_from(tickets: DataFrame, centerline: DataFrame, mapping: Mapping[str, int] = COUNTY_BOROUGH) -> DataFrame:
    """Each ticket's segment: the smallest bound at or above its number under any name of its street.

    Returns ``summons_number, borough, street, house, physical_id`` with the
    ticket's own street, one row per placed ticket row.  The tickets of a
    street are dealt over many tasks when they meet their street's names.
    """
    aliases = street_aliases(centerline).checkpoint()
    index = build_street_index(centerline).join(aliases, ["borough", "street"])
    intervals = ceiling_intervals(index.drop("street").withColumnRenamed("main", "street"), ("bound", "seg_order"))
    keyed = ceiling_keys(tickets.select("summons_number", "violation_county", "house_number", "street_name"), mapping)
    points = filter_valid_house(filter_known_county(keyed, "borough"), "house").select(
        "summons_number", "borough", F.col("street").alias("own"), "parity", "house", ticket_share()
    )
    names = aliases.select("borough", F.col("street").alias("own"), F.col("main").alias("street"))
    names = names.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    placed = ceiling_lookup(points.join(names, ["borough", "own", "share"]), intervals)
    return placed.select("summons_number", "borough", F.col("own").alias("street"), "house", "physical_id")


def match_by_alias(spark: SparkSession, base: str) -> DataFrame:
    """Tickets placed on segments with all full names of a street taken as one."""
    i = Inputs(spark, base)
    return match_by_alias_from(i.tickets(), i.centerline())
