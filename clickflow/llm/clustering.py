"""Cluster vectors around centroids, with zone maps along a space-filling curve.

Vectors are ordered along a Hilbert curve through their main directions and cut into blocks of
neighbours.  A block stores the smallest and largest value of each component: a box that holds
all its vectors.  The least and greatest distance from a centroid to the box tell which
centroids can be the nearest to any vector in it; only these are compared, exactly, with every
vector of the block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickflow.llm.common import keep_table
from clickflow.llm.topk import usable_vectors

BLOCK_ROWS = 256
#: The curve runs through this many main directions, with 2 ** CURVE_BITS steps in each.
CURVE_DIRECTIONS, CURVE_BITS = 8, 7
#: Vectors that the main directions are taken from.  They only decide the order of the blocks.
DIRECTION_SAMPLE = 2000


def hilbert_keys(steps: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole coordinates below ``2 ** bits``."""
    axes = list(steps.astype(np.int64).T)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            high = (axis >> bit & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[0] if i == 0 else axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> bit & 1)
    return keys


class Curve:
    """Orders points along a Hilbert curve through the main directions of a sample."""

    def __init__(self, sample: np.ndarray):
        self.middle = sample.mean(axis=0)
        spread, directions = np.linalg.eigh(np.cov(sample.T, ddof=0).reshape(sample.shape[1], -1))
        main = np.argsort(spread)[::-1][:CURVE_DIRECTIONS]
        # Three standard deviations to either side are told apart.
        self.project = directions[:, main] * (2 ** CURVE_BITS / 6 / np.sqrt(np.maximum(spread[main], 1)))

    def keys(self, points: np.ndarray) -> np.ndarray:
        steps = (points - self.middle) @ self.project + 2 ** (CURVE_BITS - 1)
        return hilbert_keys(np.clip(steps, 0, 2 ** CURVE_BITS - 1), CURVE_BITS)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Points stored as 32-bit integers, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dimensions).astype(np.float64)


def candidate_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids (columns) can be the nearest to a point in each box (rows)."""
    low, high = low[:, None], high[:, None]
    least = np.square(np.maximum(np.maximum(low - centroids, centroids - high), 0)).sum(axis=2)
    greatest = np.square(np.maximum(np.abs(centroids - low), np.abs(high - centroids))).sum(axis=2)
    return least <= greatest.min(axis=1, keepdims=True)


def nearest(points: np.ndarray, centroids: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest of the centroids ``numbers``; ties: the smaller.

    All sums stay below 2 ** 53, so floating-point arithmetic is exact.
    """
    some = centroids[numbers]
    distances = np.square(points).sum(axis=1)[:, None] - 2 * points @ some.T + np.square(some).sum(axis=1)
    best = distances.argmin(axis=1)
    return numbers[best], distances[np.arange(len(points)), best]


def zone_blocks(points: DataFrame, curve: Curve, dimensions: int) -> DataFrame:
    """Blocks of neighbouring points (id, point): ids, points, and the low and high corner of their box."""
    shared = points.sparkSession.sparkContext.broadcast(curve)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = shared.value.keys(_matrix(batch.column(1), dimensions)) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], ["id", "point", "curve"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                inside = _matrix(part.column(1), dimensions).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (inside, inside.min(axis=0), inside.max(axis=0)))],
                    ["ids", "points", "low", "high"])

    # The row number splits a point that very many rows share over several ranges.
    placed = points.mapInArrow(place, "id long, point binary, curve long").withColumn("row", F.monotonically_increasing_id())
    return (placed.repartitionByRange("curve", "row").sortWithinPartitions("curve").select("id", "point")
            .mapInArrow(cut, "ids array<long>, points binary, low binary, high binary"))


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, points, cluster numbers, squared distances) of each block of a batch."""
    dimensions = centroids.shape[1]
    possible = candidate_centroids(*(_matrix(batch.column(i), dimensions) for i in (2, 3)), centroids)
    for i, row in enumerate(possible):
        points = _matrix(batch.column(1).slice(i, 1), dimensions)
        yield batch.column(0)[i].values, points, *nearest(points, centroids, np.flatnonzero(row))


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each cluster: its number of points, its summed squared distances and its summed components."""
    shared = blocks.sparkSession.sparkContext.broadcast(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = shared.value.shape
        sums = np.zeros((k, dimensions + 2), np.int64)
        for batch in batches:
            for _, points, clusters, distances in _assigned(batch, shared.value):
                rows = np.column_stack((np.ones(len(points)), distances, points)).astype(np.int64)
                np.add.at(sums, clusters, rows)
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "sums"])

    parts = blocks.mapInArrow(add, "cluster long, sums array<long>").select("cluster", F.posexplode("sums"))
    total = np.zeros((centroids.shape[0], centroids.shape[1] + 2), np.int64)
    for row in parts.groupBy("cluster", "pos").agg(F.sum("col").alias("total")).collect():
        total[row.cluster, row.pos] = row.total
    return total


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, scale: float, dimensions: int, seed: int = 0,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of ``k`` centroids, after ``rounds`` rounds of moving them.

    Components x count as ``floor(scale * x)``, so distances are exact integers.  The centroids
    start as the ``k`` vectors whose ``seed:id`` has the smallest SHA-256 digest.  Each round assigns all
    vectors (ties: the smaller cluster number) and moves each centroid to the floor of its
    vectors' mean; one without vectors stays.

    Returns two tables: the vectors (id, cluster, squared distance) and the clusters (cluster,
    size, inertia: summed distance, total_inertia over all clusters, centroid).

    Vectors take no part if they are null, don't have exactly ``dimensions`` components, or
    hold a null, non-finite or huge component (with 64 dimensions, from about 5.9 million after
    scaling).  With fewer than ``k`` vectors there are fewer clusters, without any both tables
    are empty.  Repeated rows count each; vectors with a null id are assigned, but no centroid
    starts there.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    largest = math.isqrt(2 ** 51 // dimensions)
    usable = usable_vectors(vectors, id_col, vector_col).where(F.size("vector") == dimensions)
    usable = usable.where(F.array_max(F.transform("vector", lambda x: F.abs(x))) * scale < largest)

    def to_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            rows = np.floor(scale * values).astype("<i4").reshape(-1, dimensions)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "point"])

    points = usable.select(F.col("id").cast("long"), "vector").mapInArrow(to_whole, "id long, point binary")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = (points.where("id IS NOT NULL").select("point", digest.alias("digest"))
             .orderBy("digest", "point").limit(max(k, DIRECTION_SAMPLE)).collect())
    members, clusters = f"{id_col} long, cluster int, distance long", "cluster int, size long, inertia long, total_inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], members), spark.createDataFrame([], clusters)
    sample = _matrix(pa.array([r.point for r in first]), dimensions)
    blocks = keep_table(spark, zone_blocks(points, Curve(sample), dimensions), "vector-blocks")
    centroids = sample[:k]
    for _ in range(rounds):
        sums = cluster_sums(blocks, centroids)
        filled = sums[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled, 2:] // sums[filled, :1]
    sums = cluster_sums(blocks, centroids)
    shared = spark.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, numbers, distances in _assigned(batch, shared.value):
                yield pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int32()), pa.array(distances.astype(np.int64))],
                                                 [id_col, "cluster", "distance"])

    total = int(sums[:, 1].sum())
    table = [(i, int(s[0]), int(s[1]), total, [int(x) for x in c]) for i, (s, c) in enumerate(zip(sums, centroids))]
    return blocks.mapInArrow(assign, members), spark.createDataFrame(table, clusters)
