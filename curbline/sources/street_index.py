"""The per-borough street lookup files and their parser.

Each file ``boro_N.csv`` has one line per street::

    STREET,[[odd high bounds], ['odd ids'], [even high bounds], ['even ids']]

The parser turns every file into one long table with a row per listed
bound, so the lookup is a distributed join input rather than a dictionary
shipped to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.codes import borough_from_file_name
from curbline.sources.positions import numbered_rows

INDEX_COLUMNS = ["borough", "street", "parity", "bound", "physical_id", "seg_order"]


def read_street_index_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of lookup files as ``file_name, line_no, line``; blank lines are left out but counted."""
    raw = spark.read.text(paths, lineSep="\n")
    lines = numbered_rows(raw.select("value", F.col("_metadata.file_name").alias("file_name"), "_metadata"), per_file=True)
    return lines.select("file_name", "line_no", F.regexp_replace("value", "\r$", "").alias("line")).where(F.col("line") != "")


def latest_lines(lines: DataFrame) -> DataFrame:
    """Per file and street key, the line with the highest line number.

    A street listed again later in a file replaces its earlier line; keys in
    different files are independent.
    """
    keyed = lines.select(
        "file_name",
        "line_no",
        F.substring_index("line", ",", 1).alias("street"),
        F.expr("substr(line, instr(line, ',') + 1)").alias("payload"),
    )
    latest = keyed.groupBy("file_name", "street").agg(
        F.max_by(F.struct("line_no", "payload"), "line_no").alias("l")
    )
    return latest.select("file_name", "street", "l.line_no", "l.payload")


def _bounds_ok(arr):
    return F.forall(arr, lambda x: x.try_cast("bigint").isNotNull())


def parse_street_index(lines: DataFrame) -> DataFrame:
    """Parse lookup lines into ``borough, street, parity, bound, physical_id, seg_order``.

    ``lines`` has ``file_name, line_no, line``.  The street key is the text
    before the first comma, kept exactly; borough N comes from the file
    name ``boro_N.csv``.  Parity 1 rows come from the odd lists, parity 0
    from the even lists, and ``seg_order`` is the zero-based list position.
    A payload that is not four lists of equal-length bound/id pairs stops
    the job with an error naming the file and line.
    """
    latest = latest_lines(lines)
    parsed = latest.select(
        borough_from_file_name("file_name").alias("borough"),
        "file_name",
        "line_no",
        "street",
        F.from_json("payload", "array<array<string>>").alias("lists"),
    )
    lists = F.col("lists")
    valid = (
        lists.isNotNull()
        & (F.size(lists) == 4)
        & (F.size(lists[0]) == F.size(lists[1]))
        & (F.size(lists[2]) == F.size(lists[3]))
        & _bounds_ok(lists[0])
        & _bounds_ok(lists[2])
        & F.forall(lists[1], lambda x: x.isNotNull())
        & F.forall(lists[3], lambda x: x.isNotNull())
    )
    error = F.raise_error(
        F.format_string("malformed street index payload in %s line %d", F.col("file_name"), F.col("line_no"))
    )
    checked = parsed.select("borough", "street", F.when(valid, lists).otherwise(error).alias("lists"))

    def side(parity: int, b, i):
        pairs = F.zip_with(b, i, lambda x, y: F.struct(x.try_cast("bigint").alias("bound"), y.alias("physical_id")))
        return F.struct(F.lit(parity).alias("parity"), pairs.alias("entries"))

    sides = checked.select(
        "borough",
        "street",
        F.explode(F.array(side(1, lists[0], lists[1]), side(0, lists[2], lists[3]))).alias("side"),
    )
    entries = sides.select(
        "borough", "street", F.col("side.parity").alias("parity"), F.posexplode("side.entries").alias("pos", "e")
    )
    return entries.select(
        F.col("borough").cast("int").alias("borough"),
        "street",
        F.col("parity").cast("int").alias("parity"),
        F.col("e.bound").alias("bound"),
        F.col("e.physical_id").alias("physical_id"),
        F.col("pos").cast("bigint").alias("seg_order"),
    )
