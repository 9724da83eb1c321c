"""The segment id list that supplies the report's zero rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_segment_list(lines: DataFrame) -> DataFrame:
    """Distinct ids from raw lines (column ``line``).

    Trailing spaces, tabs and carriage returns are removed and leading
    characters kept.  A blank line gives the empty id ``''``, which is kept:
    it stands for a listed segment and yields an all-zero report row.
    """
    return lines.select(F.regexp_replace("line", r"\s+$", "").alias("physical_id")).distinct()
