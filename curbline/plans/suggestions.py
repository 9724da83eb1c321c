"""The closest known street for each ticket street that the lookup lacks.

Comparing every unknown street with every known one would grow with the square
of the names.  Instead, names are compared within a radius that starts at one
edit and grows only for streets still without a match.  If two names differ by
at most r edits and one is cut into r + 1 pieces, the other contains a piece
unchanged, near the same place.  So candidates come from an equi-join on pieces,
and only they get an exact distance.

A street has many pieces and candidates, so streets are spread over all tasks
before they are cut, and rows are filtered as they are made: no task collects them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions import borough_code, normalize_street
from curbline.plans.inputs import Inputs

KEYS = ["borough", "length", "piece", "text"]


def _pieces(radius: int) -> Column:
    """(piece, start, size) of the pieces of a name of ``length`` characters; short names have one empty piece."""
    count = radius + 1
    cut = F.transform(F.sequence(F.lit(0), F.lit(radius)), lambda k: F.struct(
        k.alias("piece"),
        F.floor(k * F.col("length") / count).cast("int").alias("start"),
        (F.floor((k + 1) * F.col("length") / count) - F.floor(k * F.col("length") / count)).cast("int").alias("size"),
    ))
    whole = F.array(F.struct(F.lit(0).alias("piece"), F.lit(0).alias("start"), F.lit(0).alias("size")))
    return F.explode(F.when(F.col("length") >= count, cut).otherwise(whole)).alias("p")


def within(unknown: DataFrame, known: DataFrame, radius: int) -> DataFrame:
    """The closest of ``known`` (borough, name, stored, length) within ``radius`` edits for each of ``unknown`` (borough, street)."""
    listed = known.select("borough", "name", "stored", "length", _pieces(radius)).select(
        "borough", "length", "p.piece", F.expr("substring(name, p.start + 1, p.size)").alias("text"), "name", "stored"
    )
    lengths = known.select("borough", "length").distinct()
    own = unknown.select("borough", "street", F.length("street").alias("own"))
    # The streets alone are small, so Spark would leave them, and all rows made from them, to a single task.
    own = own.repartition(int(unknown.sparkSession.conf.get("spark.sql.shuffle.partitions")), "borough", "street")
    more = F.col("own") - F.col("length")
    places = own.join(F.broadcast(lengths), "borough").where(F.abs(more) <= radius)
    places = places.select("borough", "street", "own", "length", more.alias("more"), _pieces(radius)).select("*", "p.*")
    # A piece moves by at most the edits before it, and those after it must make up for the difference in length.
    first = F.greatest(F.lit(0), F.col("start") - F.floor((radius - F.col("more")) / 2).cast("int"))
    last = F.least(F.col("own") - F.col("size"), F.col("start") + F.floor((radius + F.col("more")) / 2).cast("int"))
    places = places.withColumns({"first": first, "last": F.when(F.col("size") > 0, last).otherwise(first)}).where("first <= last")
    # Equal texts come from one street, length and piece, so they are found within a row.
    texts = F.expr("array_distinct(transform(sequence(first, last), at -> substring(street, at + 1, size)))")
    texts = places.select("borough", "length", "piece", F.explode(texts).alias("text"), "street")
    pairs = texts.join(listed, KEYS).select("borough", "street", "stored", F.levenshtein("street", "name", radius).alias("distance"))
    return pairs.where("distance >= 0").groupBy("borough", "street").agg(F.min(F.struct("distance", "stored")).alias("best"))


def closest_streets(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(borough, street, suggestion, distance) for ``unknown`` (borough, street) and ``known`` (borough, street).

    Ties go to the first name in binary order; a borough without known streets
    gives no row.
    """
    known = known.distinct().select("borough", F.upper("street").alias("name"), F.col("street").alias("stored"))
    known = known.withColumn("length", F.length("name")).checkpoint()
    left = unknown.join(known.select("borough").distinct(), "borough", "left_semi").checkpoint()
    found, radius = None, 1
    while found is None or not left.isEmpty():
        near = within(left, known, radius).checkpoint()
        found = near if found is None else found.unionByName(near)
        left = left.join(near, ["borough", "street"], "left_anti").checkpoint()
        # Candidates multiply with the radius, so it grows slowly.
        radius += 1 + radius // 8
    return found.select("borough", "street", F.col("best.stored").alias("suggestion"), F.col("best.distance").alias("distance"))


def street_name_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """For each ticket street missing from its borough's lookup: its tickets and the closest street there."""
    i = Inputs(spark, base)
    known = i.street_index().select("borough", "street").distinct()
    named = i.tickets().select(borough_code("violation_county").alias("borough"), normalize_street("street_name").alias("street"))
    counted = named.where("borough is not null and street is not null").groupBy("borough", "street")
    unknown = counted.agg(F.count("*").alias("tickets")).join(known, ["borough", "street"], "left_anti").checkpoint()
    closest = closest_streets(unknown.select("borough", "street"), known)
    return unknown.join(closest, ["borough", "street"], "left")
