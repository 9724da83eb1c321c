"""CSV and text scans that keep every field as text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header of the first file under ``path``."""
    return spark.read.option("header", True).option("escape", '"').csv(path).columns


def read_csv_text_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with a header line per file, all columns as strings.

    Quoted fields may contain commas and doubled quotes; with
    ``multi_line`` they may also contain line breaks (such files cannot be
    split, so leave it off for large folders of single-line records).  A
    record with fewer fields gives NULL for the missing ones.
    """
    names = list(columns) if columns is not None else _header_names(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def pick_positions(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select columns by zero-based position and name them.

    Source files are addressed by position because their headers vary
    between deliveries.
    """
    cols = df.columns
    return df.select(*[F.col(cols[p]).cast("string").alias(name) for name, p in positions.items()])


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns; names may contain spaces."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])
