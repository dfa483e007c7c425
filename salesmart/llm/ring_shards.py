"""Spread rows over shards on a consistent-hash ring with bounded loads.

Every shard has many points on a ring of 65,536 cells. A row's key hashes to a cell, and the row goes
to the shard of the next point clockwise. A shard that is full passes the row on to the next point, and
so on, so no shard holds more than its capacity and most rows stay where the plain ring puts them.

All rows between two points try the same shards in the same order, so it is enough to count the rows
of each cell, decide from these counts how many rows of each stretch of the ring a shard takes, and
give every row its number in ring order. The counts are as many as the ring has cells, at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ordering import number_rows

CELL_BITS = 16
POINTS = 64


def ring_points(shards: int, points: int = POINTS) -> dict[int, int]:
    """The shard of each occupied cell; where two points meet, the smaller shard number has the cell."""
    ring: dict[int, int] = {}
    for shard in range(shards):
        for k in range(points):
            ring.setdefault(xxhash.xxh64_intdigest(f"{shard}/{k}") >> (64 - CELL_BITS), shard)
    return ring


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows of each shard: equal up to one row, or ``slack`` times an equal share more."""
    if slack:
        return [int(-(-rows * (1 + slack) // shards))] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def place_runs(counts: dict[int, int], shards: int, slack: float = 0.0, points: int = POINTS) -> Iterator[tuple[int, int, int, int]]:
    """Give the rows of each cell to shards: runs (first, last + 1, shard, slot of the first row).

    Rows are numbered in ring order. All stretches of the ring first try their own shard, then what
    is left of each tries the next point, and so on; earlier stretches go first.
    """
    ring = ring_points(shards, points)
    stops = sorted(ring)
    owners = [ring[cell] for cell in stops]
    room = capacities(sum(counts.values()), shards, slack)
    runs, stretch, first = [], [], 0  # a stretch: [first row, rows left, number of its point]
    at = size = 0
    for cell in sorted(counts):
        while at < len(stops) and stops[at] < cell:
            stretch.append([first, size, at])
            first, size, at = first + size, 0, at + 1
        size += counts[cell]
    stretch.append([first, size, at])
    step = 0
    while stretch := [s for s in stretch if s[1]]:
        for s in stretch:
            shard = owners[(s[2] + step) % len(owners)]
            taken = min(s[1], room[shard])
            if taken:
                runs.append((s[0], s[0] + taken, shard))
                s[0], s[1], room[shard] = s[0] + taken, s[1] - taken, room[shard] - taken
        step += 1
    used = [0] * shards
    for start, stop, shard in sorted(runs):
        yield start, stop, shard, used[shard]
        used[shard] += stop - start


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 on without gaps in each shard).

    With no ``slack`` the shards' row counts differ by one at most. Null keys hash like any other
    value; rows with the same key lie side by side on the ring. Columns that already have the
    names ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in (shard, slot)]
    hashed = rows.select(F.struct(*kept).alias("row"), F.xxhash64(F.col(key)).alias("hash"))
    hashed = hashed.withColumn("cell", F.shiftrightunsigned("hash", 64 - CELL_BITS).cast("int"))
    numbered = number_rows(hashed, [F.col("cell"), F.col("hash"), F.col(f"row.{key}")], "place", start=0)
    counts = {r["cell"]: r["count"] for r in numbered.groupBy("cell").count().collect()}  # one for each cell of the ring
    # Runs cut at the cells' edges, so that a row finds its run by its cell: cells and runs are few.
    runs, pieces = list(place_runs(counts, shards, slack)), []
    at = first = 0
    for cell in sorted(counts):
        last = first + counts[cell]
        while first < last:
            start, stop, owner, base = runs[at]
            pieces.append((cell, first, min(last, stop), owner, base + first - start))
            first = min(last, stop)
            at += first == stop
    table = spark.createDataFrame(pieces, "piece_cell int, first long, stop long, shard int, base long")
    here = (F.col("cell") == F.col("piece_cell")) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("stop"))
    return (numbered.join(F.broadcast(table), here)
            .select("row.*", F.col("shard").alias(shard), (F.col("base") + F.col("place") - F.col("first")).alias(slot)))
