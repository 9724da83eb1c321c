"""Keeping one whole row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.ranking import top_k_per_group


def latest_rows(df: DataFrame, key: str, latest: str) -> DataFrame:
    """Per ``key``, the row with the greatest ``latest`` value, whole and unchanged.

    Among rows that share it, the greatest row counts, compared column by
    column with NULL lowest, so the result does not depend on the input order.
    Rows are compared where they lie, and only one per key and task is shuffled.
    """
    order = [latest, *[c for c in df.columns if c not in (key, latest)]]
    return top_k_per_group(df, [key], [F.desc(c) for c in order], 1, "_place").drop("_place")


def split_versions(df: DataFrame, key: str, latest: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`latest_rows`, and all other rows of ``df``.

    Only rows whose key occurs again are compared.  They and their keys are
    written under ``folder``; rows with a key of their own are kept where they lie.
    """
    again = df.groupBy(F.col(key).alias("_key")).count().where("count > 1").select("_key")
    again.write.parquet(f"{folder}/keys")
    again = df.sparkSession.read.parquet(f"{folder}/keys")
    same = F.col(key).eqNullSafe(F.col("_key"))
    df.join(again, same, "left_semi").write.parquet(f"{folder}/rows")
    versions = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    newest = latest_rows(versions, key, latest)
    return df.join(again, same, "left_anti").unionByName(newest), versions.exceptAll(newest)
