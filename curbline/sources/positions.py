"""Row numbers in file order, for files that several tasks read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_rows(scan: DataFrame, name: str = "line_no", per_file: bool = False) -> DataFrame:
    """Rows of a file scan with their position from 1, over all files in name order or within each file.

    Spark reads a large file in several splits.  The rows of each split are
    counted first; a row's position is the number of rows in earlier splits
    plus its place in its own.  ``scan`` is a plain scan of text or CSV files.
    """
    split = ["_file", "_start"]
    rows = scan.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = rows.groupBy(*split).agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    earlier = (Window.partitionBy("_file") if per_file else Window.partitionBy()).orderBy(*split)
    before = F.coalesce(F.sum("_rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = splits.select(*split, (before - F.col("_first") + 1).alias("_offset"))
    return rows.join(offsets, split).select(*scan.columns, (F.col("_id") + F.col("_offset")).alias(name))
