"""Writing the side files of the trend report: five borough lookups and the segment id list."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_LIST = "all_cscl.csv"
# Characters that would end the street key or the line when a lookup file is read.
UNREADABLE = "[,\\n\\r]"


def lookup_lines(index: DataFrame, universe: DataFrame) -> DataFrame:
    """(file_name, line) of all six files, from lookup entries and segment ids.

    A street gives one line, ``STREET,[[odd bounds], ['odd ids'], [even bounds], ['even ids']]``,
    with its entries in order of bound, then ``seg_order``.  Streets that
    could not be read back (see :func:`unwritable_streets`) are left out.
    """

    def side(parity: int):
        entry = F.when(F.col("parity") == parity, F.struct("bound", "seg_order", "physical_id"))
        return F.array_sort(F.collect_list(entry))

    def listed(items):
        return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))

    def both(entries: str):
        ids = F.transform(entries, lambda e: F.concat(F.lit("'"), e["physical_id"], F.lit("'")))
        return [listed(F.transform(entries, lambda e: e["bound"].cast("string"))), listed(ids)]

    streets = index.where(F.col("borough").isNotNull() & ~F.col("street").rlike(UNREADABLE))
    streets = streets.groupBy("borough", "street").agg(side(1).alias("odd"), side(0).alias("even"))
    lines = streets.select(
        F.format_string("boro_%d.csv", "borough").alias("file_name"),
        F.concat("street", F.lit(","), listed(F.array(*both("odd"), *both("even")))).alias("line"),
    )
    return lines.unionByName(universe.select(F.lit(ID_LIST).alias("file_name"), F.col("physical_id").alias("line")))


def unwritable_streets(index: DataFrame) -> DataFrame:
    """(borough, street) of the streets whose name holds a comma or a line break."""
    return index.where(F.col("street").rlike(UNREADABLE)).select("borough", "street").distinct()


def write_named_files(lines: DataFrame, folder: str, order_by: Sequence[str] = ()) -> None:
    """Write each ``file_name`` of (file_name, line) as a single text file under ``folder``; refuse existing files.

    Every file is written by one task into a staging folder and then renamed,
    so a reader never sees half a file.  Lines are in the order of the
    ``order_by`` columns.
    """
    jvm, conf = lines.sparkSession.sparkContext._jvm, lines.sparkSession.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    dealt = lines.repartition("file_name").sortWithinPartitions("file_name", *order_by)
    dealt.select("file_name", "line").write.partitionBy("file_name").text(staging)
    files = path(staging).getFileSystem(conf)
    for part in files.globStatus(path(f"{staging}/file_name=*/part-*")):
        target = path(folder, part.getPath().getParent().getName().split("=", 1)[1])
        if files.exists(target) or not files.rename(part.getPath(), target):
            raise FileExistsError(target.toString())
    files.delete(path(staging), True)
