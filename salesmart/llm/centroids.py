"""Exact k-means over whole-number vectors, with most distances ruled out by a rotated lower bound.

Vectors are turned by the principal axes of the whole table. Each one is stored with its leading rotated
coordinates and the length of what they leave out. For a vector and a centroid, the squared distance of
the leading coordinates plus the squared difference of the left-out lengths never exceeds their true
squared distance. Centroids whose bound is above a distance already found are passed over; the others are
measured in whole numbers, so clusters and distances don't depend on rounding.

Only sums leave a task: some numbers for each cluster and component, whatever the table's size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import stage

#: Leading coordinates are kept until they hold this share of the table's variance.
SHARE = 0.9
#: Whole numbers beyond this size could make a squared distance overflow 64 bits.
LARGEST = 1 << 27
#: Part of the squared lengths by which rounding may raise a bound.
ROUNDING = 1e-5
_ROWS = 2048


def whole_vectors(batch: pa.RecordBatch, column: str, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that hold a usable vector, and these vectors as integers floor(scale * x)."""
    vectors = batch.column(column)
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
    x = np.floor(values.to_numpy(zero_copy_only=False).reshape(-1, size) * scale)  # a null reads as NaN
    fits = (np.abs(x) <= LARGEST).all(axis=1)
    return rows[fits], x[fits].astype(np.int64)


class Rotation:
    """The principal axes of a table of vectors, and vectors seen along the leading ones."""

    def __init__(self, count: float, total: np.ndarray, squares: np.ndarray):
        self.mean = total / count
        spread = squares / count - np.outer(self.mean, self.mean)
        variance, axes = np.linalg.eigh(spread)
        held = np.cumsum(variance[::-1])
        self.axes = axes[:, ::-1][:, :1 + np.searchsorted(held, SHARE * held[-1])]

    def turn(self, x: np.ndarray) -> np.ndarray:
        """Leading coordinates and, as the last column, the length of the rest."""
        away = x - self.mean
        lead = away @ self.axes
        rest = np.sqrt(np.maximum((away ** 2).sum(axis=1) - (lead ** 2).sum(axis=1), 0))
        return np.column_stack([lead, rest])


def lower_bounds(turned: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each vector and centroid, a number that their squared distance doesn't fall below."""
    lengths = (turned ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1)
    return lengths * (1 - ROUNDING) - 2 * turned @ centroids.T - ROUNDING


def nearest(x: np.ndarray, turned: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the smaller number on ties) and the squared distance."""
    bounds = lower_bounds(turned, rotation.turn(centroids))
    likely = ((x - centroids[bounds.argmin(axis=1)]) ** 2).sum(axis=1)
    row, number = np.nonzero(bounds <= likely[:, None])
    measured = np.full(bounds.shape, np.iinfo(np.int64).max)
    measured[row, number] = ((x[row] - centroids[number]) ** 2).sum(axis=1)
    cluster = measured.argmin(axis=1)
    return cluster, measured[np.arange(len(x)), cluster]


def _stored(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for whole in batches:
        for start in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(start, _ROWS)
            x = batch.column("whole").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)
            turned = batch.column("turned").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield batch, x, turned.astype(np.float64)


def _summed(sums: DataFrame) -> dict[tuple[int, int], float]:
    """Add up the rows (part, place, amount) of all tasks; there is one sum for each part and place."""
    return {(r["part"], r["place"]): r["amount"] for r in sums.groupBy("part", "place").agg(F.sum("amount").alias("amount")).collect()}


def _rotation(vectors: DataFrame, vector: str, size: int, scale: int) -> Rotation | None:
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((size + 1, size + 1))
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                x = whole_vectors(whole.slice(start, _ROWS), vector, size, scale)[1]
                x = np.column_stack([np.ones(len(x)), x])
                seen += x.T @ x
        part, place = np.indices(seen.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (part, place, seen)], ["part", "place", "amount"])

    found = _summed(vectors.select(vector).mapInArrow(moments, "part int, place int, amount double"))
    if not found.get((0, 0)):
        return None
    seen = np.array([[found[i, j] for j in range(size + 1)] for i in range(size + 1)])
    return Rotation(seen[0, 0], seen[0, 1:], seen[1:, 1:])


def _moved(stored: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """The centroids after one round: each the floored mean of the vectors nearest to it."""
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for _, x, turned in _stored(batches, size):
            cluster = nearest(x, turned, centroids, rotation)[0]
            for number in np.unique(cluster):
                mine = x[cluster == number]
                total[number] += [len(mine), *mine.sum(axis=0)]
        part, place = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (part, place, total)], ["part", "place", "amount"])

    found = _summed(stored.select("whole", "turned").mapInArrow(sums, "part int, place int, amount long"))
    return np.array([[found[i, j + 1] // found[i, 0] for j in range(size)] if found[i, 0] else centroids[i] for i in range(k)])


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: str = "1",
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Cluster all vectors: key, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Components count as floor(``scale`` * x). The first centroids are the ``k`` vectors whose ``seed:key``
    has the smallest SHA-256 (fewer if the table has fewer vectors). Each round moves every centroid to the
    floored mean of its vectors; an empty one stays. distance is the squared distance to the centroid after
    the last round, cluster_inertia and inertia its sums over the cluster and over all vectors.

    Rows without a vector of ``size`` finite components have no result, nor have components whose whole
    number is beyond 2**27. Repeated rows each get a result. An empty table gives an empty one.
    """
    spark, vectors = vectors.sparkSession, vectors.select(key, vector)
    kind = vectors.schema[key].dataType
    rotation = _rotation(vectors, vector, size, scale)
    if rotation is None:
        return spark.createDataFrame([], T.StructType([T.StructField(key, kind)])).selectExpr(
            f"`{key}`", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                rows, x = whole_vectors(batch, vector, size, scale)
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * a.shape[1]), pa.array(a.ravel()))
                         for a in (x.astype(np.int32), rotation.turn(x).astype(np.float32))]
                yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows)), *lists], ["key", "whole", "turned"])

    schema = T.StructType([T.StructField("key", kind), T.StructField("whole", T.ArrayType(T.IntegerType())),
                           T.StructField("turned", T.ArrayType(T.FloatType()))])
    stored = stage(vectors.mapInArrow(turn, schema), "vectors")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = stored.select(mark.alias("mark"), "whole").orderBy(F.col("mark").asc_nulls_last(), "whole").limit(k).collect()
    centroids = np.array([r["whole"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(stored, centroids, rotation)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x, turned in _stored(batches, size):
            cluster, distance = nearest(x, turned, centroids, rotation)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(cluster.astype(np.int32)), pa.array(distance)], [key, "cluster", "distance"])

    assigned = stage(stored.mapInArrow(assign, T.StructType([
        T.StructField(key, kind), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    clusters = spark.createDataFrame(
        [(c, i, sum(inertia.values()), digest(centroids[c])) for c, i in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(key, "cluster", "distance", *clusters.columns[1:])
