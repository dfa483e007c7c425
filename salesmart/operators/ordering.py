"""Gap-free row numbering in a global order without funnelling the data through one task.

An unpartitioned ``row_number()`` window sorts the whole table in a single task. Instead the
rows are range-partitioned on the order and sorted within each partition; each row records its
partition and its place in it, and the result is written once to the shared checkpoint folder
(so the numbering is fixed even if tasks are retried or executors are lost). Each partition's
row count then gives its starting offset, and a row's number is its partition offset plus its
place inside the partition. Only one row per partition ever meets in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import stage

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order: list[Column], name: str = "position", start: int | Column = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based (or ``start``-based) positions of the rows in ``order``, no gaps.

    Rows that tie in ``order`` get distinct, consecutive numbers in an unspecified order.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return number_laid_out(df.repartitionByRange(partitions, *order).sortWithinPartitions(*order), name, start)


def number_laid_out(df: DataFrame, name: str = "position", start: int | Column = 1) -> DataFrame:
    """Add ``name``: positions of rows that stand in order already, from partition to partition and inside each."""
    with_id = stage(df.withColumn("_mid", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    place = F.col("_mid").bitwiseAND((1 << _PART_BITS) - 1)
    # One row per partition: a tiny table whose size is bounded by the partition count.
    counts = with_id.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (with_id.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (start_col + F.col("_offset") + place).cast("bigint"))
            .drop("_mid", "_part", "_offset"))
