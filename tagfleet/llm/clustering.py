"""K-means clusters with exact assignments, saved work by ns-bounds.

For every vector and centroid the distance measured last is kept with the round in which it
was measured. The driver retains the history of all centroids. In a later round a stored
distance is loosened by how far the centroid lies from where it was when measured: one
displacement, which is never more than the sum of the moves in between. Only where the
loosened bounds can't rule a centroid out is its distance measured again, exactly.

Each round reads the vectors with their bounds and writes them anew in the checkpoint folder;
the driver sees only sums per cluster. Points are integers, so sums, centroids, distances and
ties don't depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfleet.session import remove_written, scratch_dir

# Room for rounding in stored distances (32-bit) and displacements.
_SLACK = 1e-6
# Differences up to this size have squared sums that fit 64 bits for 1,024 dimensions.
_SAFE = 1 << 26


def grid_points(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, steps: int = 64) -> DataFrame:
    """``id`` and ``point``: each vector on a grid of ``steps`` to 1, every component rounded down.

    Vectors of another length, or with a null, NaN or infinite component, are left out.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = (F.size(vector_col) == dimensions) & F.forall(vector_col, fine)
    return vectors.filter(F.coalesce(whole, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * steps)).alias("point")
    )


def seeded_centroids(points: DataFrame, k: int, seed: int = 1) -> np.ndarray:
    """The ``k`` points whose ids have the smallest hashes, in that order; all if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = points.select("point", order.alias("order")).orderBy(F.asc_nulls_last("order"), "point").limit(k).collect()
    return np.array([r.point for r in rows], np.int64)


def _squared_distance(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    gap = points - centroid
    if len(gap) and max(-int(gap.min()), int(gap.max())) > _SAFE:
        gap = gap.astype(object)  # numbers without limit
    return (gap * gap).sum(axis=1)


def _assign(
    points: np.ndarray, nearest: np.ndarray, measured: np.ndarray, rounds: np.ndarray, centroids: np.ndarray, displaced: np.ndarray, now: int
) -> np.ndarray:
    """Move ``nearest`` to the nearest centroid, the smaller number among equals, and return
    the squared distances to it. ``measured`` and ``rounds`` are updated where measured.

    ``displaced[t, j]`` is how far centroid ``j`` lies from where it was in round ``t``.
    """
    row, number = np.arange(len(points)), np.arange(len(centroids))
    best = np.zeros(len(points), np.int64)

    def measure(rows: np.ndarray, j: int) -> np.ndarray:
        squared = _squared_distance(points[rows], centroids[j])
        measured[rows, j], rounds[rows, j] = np.sqrt(squared.astype(float)), now
        return squared

    for j in number:
        if len(mine := np.flatnonzero(nearest == j)):
            best[mine] = measure(mine, j)
    lower = measured * (1 - _SLACK) - displaced[rounds, number] * (1 + _SLACK)
    possible = lower <= measured[row, nearest][:, None] * (1 + _SLACK)
    possible[row, nearest] = False
    for j in number:
        if len(open_rows := np.flatnonzero(possible[:, j])):
            squared = measure(open_rows, j)
            better = (squared < best[open_rows]) | ((squared == best[open_rows]) & (j < nearest[open_rows]))
            nearest[open_rows[better]], best[open_rows[better]] = j, squared[better]
    return best


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``state`` with nearest centroids by the latest of ``history``, one entry per round."""
    now, centroids = len(history) - 1, history[-1]
    displaced = np.stack([np.sqrt(((old - centroids).astype(float) ** 2).sum(axis=1)) for old in history])
    k = len(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            matrix = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            points = matrix("point")
            if now:
                nearest = batch.column("cluster").to_numpy().astype(np.int64)
                measured, rounds = matrix("measured").copy(), matrix("rounds").copy()
            else:  # nothing is measured yet, so every centroid is possible
                nearest, measured, rounds = np.zeros(n, np.int64), np.zeros((n, k), np.float32), np.zeros((n, k), np.int16)
            distance = _assign(points, nearest, measured, rounds, centroids, displaced, now)
            lists = lambda values: pa.ListArray.from_arrays(pa.array(np.arange(0, n * k + 1, k), pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("point"), pa.array(nearest.astype(np.int32)), pa.array(distance), lists(measured), lists(rounds)],
                names=["id", "point", "cluster", "distance", "measured", "rounds"],
            )

    kind = state.schema["id"].dataType.simpleString()
    return state.mapInArrow(run, f"id {kind}, point array<bigint>, cluster int, distance bigint, measured array<float>, rounds array<smallint>")


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its points, rounded down; one without points stays."""
    sums = [F.sum(F.get("point", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, size, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [t // size for t in total]
    return moved


def cluster_points(points: DataFrame, centroids: np.ndarray, rounds: int) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of all ``points`` (from ``grid_points``) after
    ``rounds`` of assigning them and moving the centroids, and one last assignment.

    Further columns: ``cluster_inertia`` and ``inertia``, the distances summed over the cluster
    and over all, and ``centroid_sha256``, a digest of the final centroid's components. Rows
    with equal ids are separate points. An empty table gives no rows.
    """
    spark = points.sparkSession
    folder = scratch_dir(spark, "clusters")
    history, state = [centroids], points
    for now in range(rounds + 1 if len(centroids) else 0):
        path = os.path.join(folder, str(now))
        _assigned(state, history).write.parquet(path)
        state = spark.read.parquet(path)
        if now:
            remove_written(spark, os.path.join(folder, str(now - 1)))
        if now < rounds:
            history.append(_moved(state, history[-1]))
    if not len(centroids):
        state = points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).filter("false")
    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    totals = [(j, inertia.get(j), sum(inertia.values()), digest(c)) for j, c in enumerate(history[-1])]
    totals = spark.createDataFrame(totals, "_cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    one_per_centroid = F.broadcast(totals)
    return state.join(one_per_centroid, F.col("cluster") == F.col("_cluster")).select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
