"""Input tables of a data folder, read lazily as DataFrames.

A data folder holds the five tables as Parquet.  Only the columns a
report touches are read, because every report selects them explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.dedup import latest_rows
from curbline.sources import (
    CENTERLINE,
    COMPLAINTS,
    SEGMENT_LIST,
    STREET_INDEX,
    TICKETS,
    parse_segment_list,
    parse_street_index,
    read_table,
)


class Inputs:
    """The tables under ``base`` and the parsed side inputs derived from them.

    With ``deduplicate``, redelivered and superseded ticket rows are left out.
    """

    def __init__(self, spark: SparkSession, base: str, deduplicate: bool = False):
        self.spark = spark
        self.base = base
        self.deduplicate = deduplicate

    def tickets(self) -> DataFrame:
        delivered = read_table(self.spark, self.base, TICKETS)
        return latest_rows(delivered, "summons_number", "loaded_at") if self.deduplicate else delivered

    def centerline(self) -> DataFrame:
        return read_table(self.spark, self.base, CENTERLINE)

    def index_lines(self) -> DataFrame:
        return read_table(self.spark, self.base, STREET_INDEX)

    def segment_list_lines(self) -> DataFrame:
        return read_table(self.spark, self.base, SEGMENT_LIST)

    def complaints(self) -> DataFrame:
        return read_table(self.spark, self.base, COMPLAINTS)

    def street_index(self) -> DataFrame:
        """The lookup files parsed into one row per listed bound."""
        return parse_street_index(self.index_lines())

    def universe(self) -> DataFrame:
        """The segment id list parsed into distinct ids."""
        return parse_segment_list(self.segment_list_lines())
