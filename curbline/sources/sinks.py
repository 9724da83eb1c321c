"""Writers for the reports.  Both refuse to overwrite an existing path."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """CSV part files without a header; fails if ``path`` exists.

    A sorted DataFrame is written range-partitioned, so reading the part
    files in name order gives the rows in sort order.
    """
    df.write.mode("errorifexists").option("header", False).csv(path)


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """One text line per row from ``column``; fails if ``path`` exists."""
    df.select(column).write.mode("errorifexists").text(path)
