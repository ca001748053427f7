"""K-means with centroid history: distances are recomputed only where stored
ones, loosened by how far centroids have moved, no longer decide.

Each vector keeps its last computed distance to every centroid and the round of
that computation.  A later round loosens it by the norm of the centroid's total
displacement since then (not by the sum of its steps, which is never smaller).
Where another centroid may now be as near as the vector's own, the distances in
question are computed exactly.  All coordinates are whole numbers, so results
do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrocast.llm.vectors import matrix
from hydrocast.session import storage_root

ROUNDING = 1e-6  # relative error allowed for stored distances, which are single precision


class Clusters(NamedTuple):
    """``members``: (vec_id, cluster, distance) with the squared distance;
    ``centroids``: the final centroids, one row each."""
    members: DataFrame
    centroids: np.ndarray


def squared_distances(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return ((x.astype(np.int64) - centroid) ** 2).sum(axis=1)


def all_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([squared_distances(x, c) for c in centroids], axis=1)


def reassign(x: np.ndarray, own: np.ndarray, distance: np.ndarray, seen: np.ndarray,
             history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New (own, distance, seen) after the centroids moved to ``history[-1]``.

    ``own`` is each vector's centroid so far, ``distance[i, j]`` its distance
    to centroid j when last computed, in round ``seen[i, j]``."""
    now, rows = len(history) - 1, np.arange(len(x))
    own, distance, seen = own.copy(), distance.astype(np.float64), seen.copy()
    moved = np.linalg.norm(history - history[-1], axis=2)
    drift = moved[seen, np.arange(distance.shape[1])]
    low = distance * (1 - ROUNDING) - drift - ROUNDING
    high = distance[rows, own] * (1 + ROUNDING) + drift[rows, own] + ROUNDING
    rivals = low <= high[:, None]
    rivals[rows, own] = False
    unsure = np.flatnonzero(rivals.any(axis=1))
    if not len(unsure):
        return own, distance, seen
    exact = np.full((len(unsure), distance.shape[1]), np.iinfo(np.int64).max)
    for c in range(distance.shape[1]):
        mine = np.flatnonzero(own[unsure] == c)
        exact[mine, c] = squared_distances(x[unsure[mine]], history[-1][c])
    near = np.sqrt(exact.min(axis=1)) * (1 + ROUNDING)
    for c in range(distance.shape[1]):
        rival = np.flatnonzero((low[unsure, c] <= near) & (own[unsure] != c))
        exact[rival, c] = squared_distances(x[unsure[rival]], history[-1][c])
    own[unsure] = exact.argmin(axis=1)  # of equal distances the first
    i, c = np.nonzero(exact < np.iinfo(np.int64).max)
    distance[unsure[i], c] = np.sqrt(exact[i, c])
    seen[unsure[i], c] = now
    return own, distance, seen


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))


def _assign(vectors: DataFrame, history: np.ndarray) -> DataFrame:
    """Vectors with their centroid and stored distances; the first round has
    no stored distances yet and computes all."""
    k, width = history.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            if len(history) == 1:
                squares = all_distances(x, history[0])
                own, distance, seen = squares.argmin(axis=1), np.sqrt(squares), np.zeros(squares.shape, np.int16)
            else:
                own, distance, seen = reassign(x, batch.column("cluster").to_numpy(), matrix(batch.column("distance"), k),
                                               matrix(batch.column("seen"), k), history)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("x"), pa.array(own, pa.int32()), _lists(distance, pa.float32()),
                _lists(seen, pa.int16())], ["vec_id", "x", "cluster", "distance", "seen"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, x array<int>, cluster int, distance array<float>, seen array<smallint>")


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floor of the mean of each centroid's vectors; one without vectors stays."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x, own = matrix(batch.column("x"), width), batch.column("cluster").to_numpy()
            count += np.bincount(own, minlength=k)
            for c in np.unique(own):
                total[c] += x[own == c].sum(axis=0, dtype=np.int64)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]), _lists(total[used], pa.int64())],
                                         ["cluster", "n", "total"])

    parts = assigned.select("x", "cluster").mapInArrow(sums, "cluster int, n long, total array<long>")
    whole = (parts.select("cluster", "n", F.posexplode("total").alias("i", "part"))
             .groupBy("cluster", "i").agg(F.sum("part").alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for c, i, total, n in whole.collect():  # one row per centroid and dimension
        moved[c, i] = total // n
    return moved


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded hash of the id is smallest, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(key.alias("key"), "x").orderBy("key", "x").limit(k).collect()
    return np.array([r.x for r in rows], np.int64)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> Clusters:
    """Group vectors around ``k`` centroids (as many as vectors, if fewer).

    ``vectors`` holds ``vec_id`` and ``x``, whole numbers (see
    ``vectors.whole_vectors``), all of one length.  Each of ``rounds`` assigns
    every vector to its nearest centroid, ties to the first, and moves the
    centroids; then vectors are assigned once more.  Rows that repeat a vector
    count each.  Without vectors the result is empty.

    Only centroids and their sums (k * dimensions numbers) come to the driver.
    The assigned vectors of each round are a written table, so a lost executor
    costs its tasks only."""
    spark = vectors.sparkSession
    root = f"{storage_root(spark)}/clusters-{uuid4().hex}"
    kind = vectors.schema["vec_id"].dataType.simpleString()
    start = first_centroids(vectors, k, seed)
    if not len(start):
        return Clusters(spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), start)
    history, state = start[None], vectors
    for number in range(rounds + 1):
        _assign(state, history).write.parquet(f"{root}/{number}")
        state = spark.read.parquet(f"{root}/{number}")
        if number < rounds:
            history = np.concatenate([history, _means(state, history[-1])[None]])
    final = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, own = matrix(batch.column("x"), final.shape[1]).astype(np.int64), batch.column("cluster")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), own, pa.array(((x - final[own.to_numpy()]) ** 2).sum(axis=1))],
                                             ["vec_id", "cluster", "distance"])

    members = state.select("vec_id", "x", "cluster").mapInArrow(measure, f"vec_id {kind}, cluster int, distance long")
    return Clusters(members, final)
