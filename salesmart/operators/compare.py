"""Find the rows in which two copies of a table differ, moving only rows from key ranges that differ.

Each side sums up its own rows in a tree of digests: one for every range of keys, and one for every group
of ranges above it. The trees are compared from the top. Where two digests agree, nothing below them is looked at,
and in the end only the rows of ranges with different digests meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import stage

#: Keys in the smallest range, and ranges or groups under one node of the tree.
RANGE, FANOUT = 1000, 64
LEVELS = 3
_DIGEST = ("rows", "low", "high")


def _row_hash(columns: list[str]) -> Column:
    """A hash of a row's values; where a null stands matters too."""
    return F.xxhash64(*(part for c in columns for part in (F.col(c), F.col(c).isNull())))


def _summed(nodes: DataFrame, node: Column) -> DataFrame:
    return nodes.groupBy(node.alias("node")).agg(*(F.sum(c).alias(c) for c in _DIGEST))


def range_digests(table: DataFrame, key: str) -> DataFrame:
    """(node, rows, low, high): the digest of every range of ``RANGE`` keys, computed where the table is."""
    code = _row_hash(table.columns)
    hashed = table.select(F.floor(F.col(key) / RANGE).alias("node"), F.lit(1).alias("rows"),
                          code.bitwiseAND(0xFFFFFFFF).alias("low"), F.shiftrightunsigned(code, 32).alias("high"))
    return _summed(hashed, F.col("node"))


def differing_ranges(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """(node): the ranges whose digests differ or that only one side has, found from the top of the tree down."""
    found = None
    for level in range(LEVELS, -1, -1):
        above = F.floor(F.col("node") / FANOUT ** level)
        sides = []
        for side in (ours, theirs):
            if found is not None:
                side = side.join(found, F.floor(F.col("node") / FANOUT ** (level + 1)) == F.col("parent"), "left_semi")
            sides.append(_summed(side, above))
        mine, other = (side.select("node", F.struct(*_DIGEST).alias(name)) for side, name in zip(sides, ("mine", "other")))
        different = mine.join(other, "node", "full").where(~F.col("mine").eqNullSafe(F.col("other")))
        found = stage(different.select(F.col("node").alias("parent")), "differing_nodes")
    return found.withColumnRenamed("parent", "node")


def compare_copies(original: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """One row for each key on which the tables differ: key, difference and changed_columns.

    difference is 'missing' if only ``original`` has the key, 'extra' if only ``copy`` has it, and else
    'changed', with the names of the differing columns in table order. Both tables have the same columns, and
    ``key`` is a whole number that is never null and unique in each of them. Nulls equal each other.
    """
    ours, theirs = (stage(range_digests(side.select(*original.columns), key), "digests") for side in (original, copy))
    ranges = differing_ranges(ours, theirs)
    low, high = ranges.agg(F.min("node"), F.max("node")).first()
    # The outer bounds are part of the query to each table; the ranges between them pick its rows before they move.
    within = F.col(key).between((low or 0) * RANGE, ((high or 0) + 1) * RANGE - 1) if low is not None else F.lit(False)
    values = [c for c in original.columns if c != key]

    def rows(side: DataFrame, name: str) -> DataFrame:
        some = side.where(within).join(ranges, F.floor(F.col(key) / RANGE) == F.col("node"), "left_semi")
        return some.select(key, F.struct(F.lit(1).alias("_here"), *values).alias(name))

    both = rows(original, "_ours").join(rows(copy, "_theirs"), key, "full")
    changed = F.concat_ws(",", *(F.when(~F.col(f"_ours.{c}").eqNullSafe(F.col(f"_theirs.{c}")), F.lit(c)) for c in values))
    difference = F.when(F.col("_theirs").isNull(), "missing").when(F.col("_ours").isNull(), "extra").when(changed != "", "changed")
    return (both.select(key, difference.alias("difference"), changed.alias("_changed")).where(F.col("difference").isNotNull())
            .select(key, "difference", F.when(F.col("difference") == "changed", F.col("_changed")).alias("changed_columns")))
