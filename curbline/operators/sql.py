"""Running Spark SQL text over DataFrames registered as named views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view and run ``query``.

    ``query`` names the views as ``{name}`` placeholders; every call gets its
    own view names, so concurrent jobs in one session do not collide.
    """
    suffix = uuid.uuid4().hex[:12]
    names = {}
    for name, df in tables.items():
        view = f"{name}_{suffix}"
        df.createOrReplaceTempView(view)
        names[name] = view
    return spark.sql(query.format(**names))
