"""Exact top-k search by inner product over an impact-ordered index.

Every component of a vector is a posting of its dimension, and its size is the
posting's impact.  A shard of the index keeps the postings in segments of equal
quantised impact.  A search adds up whole segments, those of greatest impact
first.  What is still missing from a score is at most |query| * |rest|, where
the rest of a vector is what its processed segments don't account for.  Once
this proves that only a few vectors can be among the best k, these are scored
exactly and the remaining segments are skipped; without that proof the search
goes on to the last segment.

Queries and vectors meet in blocks of bounded size: every block of queries
visits every shard, and only the best k of each visit are shuffled on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrocast.llm.vectors import matrix

BLOCK_ROWS = 1 << 16  # most vectors of a shard, and most queries that visit it at once
LEVELS = 32  # quantised impacts
BANDS = (10, 5, 3, 1, 0)  # segments from one level up to the one before are added at once
CELLS = 1 << 22  # scores held at a time
FEW = 1 / 128  # share of a shard that is cheaper to score exactly than to add further segments


class Shard:
    """Vectors as segments of postings by descending quantised impact."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x = ids, x.astype(np.int64)
        impact = np.abs(self.x)
        step = int(impact.max(initial=0)) // LEVELS + 1
        level = impact // step
        estimate = np.where(level > 0, np.sign(self.x) * (level * step + step / 2), 0.0)
        self.segments, self.rest = [], []
        for low, high in zip(BANDS, (LEVELS + 1, *BANDS), strict=False):
            self.segments.append(np.where((level >= low) & (level < high), estimate, 0.0).T.astype(np.float32))
            self.rest.append(np.linalg.norm(self.x - np.where(level >= low, estimate, 0.0), axis=1))
        # single precision adds up to this share of |query| * |vector| to an estimate's error
        self.rounding = (x.shape[1] + 2) * 2.0**-22 * (np.linalg.norm(self.x, axis=1) + self.rest[-1])

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query, place in the shard, score) of the best k of every query,
        without vectors of the query's own id."""
        rows = max(1, CELLS // max(1, len(self.ids)))
        for at in range(0, len(queries), rows):
            yield from self._best(query_ids[at:at + rows], queries[at:at + rows].astype(np.int64), k, at)

    def _best(self, query_ids: np.ndarray, queries: np.ndarray, k: int, first: int) -> Iterator[tuple[int, int, int]]:
        length = np.linalg.norm(queries, axis=1)
        own = np.isin(query_ids, self.ids)
        total = np.zeros((len(queries), len(self.ids)), np.float32)
        left = np.arange(len(queries))
        for number, (segment, rest) in enumerate(zip(self.segments, self.rest, strict=True)):
            total += queries[left].astype(np.float32) @ segment
            waiting = []
            for row, q in enumerate(left):
                estimate = total[row]
                if own[q]:
                    estimate[self.ids == query_ids[q]] = -np.inf
                leaders = np.argpartition(estimate, -k)[-k:] if len(estimate) > k else np.arange(len(estimate))
                leaders = leaders[estimate[leaders] > -np.inf]
                bar = (self.x[leaders] @ queries[q]).min() if len(leaders) == k else -np.inf
                possible = np.flatnonzero((estimate + length[q] * (rest + self.rounding) >= bar) & (estimate > -np.inf))
                if len(possible) > max(4 * k, FEW * len(self.ids)) and number + 1 < len(self.segments):
                    waiting.append(row)
                    continue
                scores = self.x[possible] @ queries[q]
                for i in np.lexsort((self.ids[possible], -scores))[:k]:
                    yield first + int(q), int(possible[i]), int(scores[i])
            left, total = left[waiting], total[waiting]
            if not waiting:
                return


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products of
    each query, ties to the smaller vec_id; fewer if there are fewer vectors.

    Both tables hold ``vec_id`` and ``x``, an array of whole numbers (see
    ``vectors.whole_vectors``); components missing at the end count as 0.  A
    query never finds vectors of its own id.  Other rows that repeat a vec_id
    each take a place.  Of queries that share an id, the one with the smallest
    ``x`` is asked.

    Equal rows are counted before they are dealt out to shards, and ``k`` of
    them are enough for any result, so a row repeated very often can't fill a
    shard."""
    spark = vectors.sparkSession
    queries = queries.groupBy("vec_id").agg(F.min("x").alias("x"))
    copies = vectors.groupBy("vec_id", "x").agg(F.least(F.count(F.lit(1)), F.lit(k)).alias("copies"))
    vectors = copies.select("vec_id", "x", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")
    n_vectors, n_queries = vectors.count(), queries.count()
    shards = max(1, -(-n_vectors // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, n_vectors // 1024))
    blocks = max(1, -(-n_queries // BLOCK_ROWS))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id", "x"), F.lit(n)).cast("int")
    left = vectors.select(part(shards).alias("shard"), each(blocks).alias("block"), "vec_id", "x")
    right = queries.select(each(shards).alias("shard"), part(blocks).alias("block"), "vec_id", "x")
    result = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def visit(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return result.empty_table()
        width = max(max(map(len, t.column("x").chunk(i)), default=0) for t in (shard, block) for i in range(t.column("x").num_chunks))
        ids, asked = (t.column("vec_id").to_numpy() for t in (shard, block))
        index = Shard(ids, matrix(shard.column("x"), width))
        found = np.array(list(index.best(asked, matrix(block.column("x"), width), k)), np.int64).reshape(-1, 3)
        return pa.table([asked[found[:, 0]], ids[found[:, 1]], found[:, 2]], schema=result)

    found = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInArrow(visit, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
