"""Groups of keys that are linked directly or through other keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(members: DataFrame, key: str, link: str) -> DataFrame:
    """``key, group`` for every key; keys that share a ``link`` value, or a chain of them, share a group.

    The group is the smallest key in it.  Every pass gives each key the
    smallest group found over its links, then the group of that group, so a
    chain of n keys takes far fewer than n passes.  Passes are written to the
    shared checkpoint folder.
    """
    members = members.select(key, link).distinct()
    # Keys that share no link value with another key are their own group.
    shared = members.groupBy(link).agg(F.count("*").alias("_n")).where("_n > 1").select(link)
    edges = members.join(shared, link, "left_semi").checkpoint()
    groups = edges.select(key, F.col(key).alias("group")).distinct()
    changed = not edges.isEmpty()
    while changed:
        named = edges.join(groups, key)
        least = named.groupBy(link).agg(F.min("group").alias("_near"))
        near = edges.join(least, link).groupBy(key).agg(F.min("_near").alias("_near"))
        further = near.select(F.col(key).alias("_near"), F.col("_near").alias("_far"))
        moved = near.join(further, "_near").select(key, F.least("_near", "_far").alias("_new"))
        both = groups.join(moved, key).select(key, F.col("_new").alias("group"), (F.col("_new") != F.col("group")).alias("_moved"))
        both = both.checkpoint()
        changed = not both.where("_moved").isEmpty()
        groups = both.select(key, "group")
    alone = members.select(key).distinct().join(groups, key, "left_anti")
    return groups.unionByName(alone.select(key, F.col(key).alias("group")))
