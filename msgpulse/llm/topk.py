"""Exact search for the largest inner products, by reading sorted lists without random access.

For each dimension, the candidates of a block stand in the order of their component.
A query reads all these lists from the end that suits the sign of its own
component, equally far.  What it has read bounds every candidate's score from below
and above; for many queries at a time these bounds are two matrix products.
Once no candidate that was never met can reach the k-th best lower bound, reading
stops, and the scores of those still in question are worked out in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from msgpulse.session import new_work_dir

#: Candidates whose sorted lists are held at once, and queries that read them together.
BLOCK, TOGETHER = 4096, 256
#: Components sent to every task at once, as 8-byte numbers: 32 MB. More queries are answered in several passes.
SENT = 1 << 22
#: Up to this size, sums of products are exact in double precision.
EXACT = 1 << 53
#: Range of 64-bit scores.
LIMITS = -(2.0 ** 63), 2.0 ** 63


class Lists:
    """Sorted lists over a block of candidates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.values = ids, vectors, vectors.astype(float)
        self.lists = np.sort(self.values, axis=0)

    def scores(self, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products of some candidates; those beyond 64 bits become the nearest number that fits."""
        size = len(query) * np.abs(query.astype(float)).max(initial=0) * np.abs(self.values[at]).max(initial=0)
        if size < EXACT:
            return (self.values[at] @ query.astype(float)).astype(np.int64)
        found = self.vectors[at].astype(object) @ query.astype(object)
        return np.array([min(max(int(x), -(1 << 63)), (1 << 63) - 1) for x in found], np.int64)

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is known after reading ``depth`` entries from both ends of every list.

        Returns the last components read, then each candidate's components as if those
        not read yet were as good as possible, and as bad as possible.  In all three the
        first half serves positive components of a query, the second half negative ones."""
        x, top, bottom = self.values, self.lists[-depth], self.lists[depth - 1]
        best = np.hstack([np.maximum(x, top), np.minimum(x, bottom)])
        least = np.hstack([np.where(x >= top, x, self.lists[0]), np.where(x <= bottom, x, self.lists[-1])])
        return np.r_[top, bottom], best, least

    def search(self, owns: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, and scores and ids of all candidates that may be among its k best.

        Candidates below the query's floor are left out, and so are those with its own id."""
        parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(float)
        slack = 1e-12 * (1 + np.abs(parts).sum(axis=1) * np.abs(self.values).max(initial=0))
        size, live, floors = len(self.ids), np.arange(len(queries)), floors.copy()
        depth = max(size // 4, 1)
        while len(live):
            depth = min(depth, size)
            last, best, least = self.read(depth)
            own = owns[live, None] == self.ids
            high, low = (np.where(own, -np.inf, np.clip(parts[live] @ known.T, *LIMITS)) for known in (best, least))
            if size > k:
                floors[live] = np.maximum(floors[live], np.partition(low, -k, axis=1)[:, -k] - slack[live])
            over = (parts[live] @ last + slack[live] < floors[live]) | (depth == size)
            for i in np.flatnonzero(over):
                at = np.flatnonzero((high[i] + slack[live[i]] >= floors[live[i]]) & ~own[i])
                yield live[i], self.scores(at, queries[live[i]]), self.ids[at]
            live, depth = live[~over], depth * 2


def first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties by the smaller id."""
    kept = np.lexsort((ids, ~scores))[:k]  # ~x falls as x rises, and has no overflow
    return scores[kept], ids[kept]


def largest_products(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each query the ``k`` candidates with the largest inner product, ties by the smaller id.

    Both tables have an id and an array of integers.  A query is compared with all
    candidates of its length but those with its own id; with fewer than ``k`` of them it gets all.
    Rows without an id or a vector, or with a null in it, take no part.  Of queries
    with one id, that with the smallest vector counts; repeated candidates are
    candidates each.  Empty tables give an empty result.

    A bounded number of queries is sent to all tasks at a time.  Candidates are read
    where they lie and never shuffled; each task returns its k best for each query.
    Returns ``query_id``, ``rank`` (from 1), the id and ``score``."""
    spark, folder = queries.sparkSession, new_work_dir(queries.sparkSession, "largest-products")

    def sound(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(~F.exists("vector", F.isnull))

    sound(queries).groupBy("id").agg(F.min("vector").alias("vector")).write.parquet(f"{folder}/queries")
    sound(candidates).write.parquet(f"{folder}/candidates")
    asked, known = spark.read.parquet(f"{folder}/queries"), spark.read.parquet(f"{folder}/candidates")
    passes = -(-(asked.agg(F.sum(F.size("vector") + 1)).first()[0] or 1) // SENT)
    for turn in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).collect()
        by_size: dict[int, list] = {}
        for row in rows:
            by_size.setdefault(len(row.vector), []).append(row)
        sent = spark.sparkContext.broadcast({size: (np.array([r.id for r in some]), np.array([r.vector for r in some], np.int64).reshape(len(some), size))
                                             for size, some in by_size.items()})

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = {(size, i): (np.array([], np.int64), np.array([], np.int64)) for size, (ids, _) in sent.value.items() for i in range(len(ids))}
            for batch in batches:
                sizes, ids = np.array([len(v) for v in batch.column("vector")], int), batch.column("id").to_numpy()
                for size in set(sizes.tolist()) & set(sent.value):
                    at = np.flatnonzero(sizes == size)
                    vectors = batch.column("vector").take(pa.array(at)).flatten().to_numpy().reshape(len(at), size)
                    for start in range(0, len(at), BLOCK):
                        lists = Lists(ids[at][start:start + BLOCK], vectors[start:start + BLOCK])
                        for turn in range(0, len(sent.value[size][0]), TOGETHER):
                            owns, asked = (x[turn:turn + TOGETHER] for x in sent.value[size])
                            known = [best[size, turn + i][0] for i in range(len(owns))]
                            floors = np.array([float(s[-1]) if len(s) == k else -np.inf for s in known])
                            for i, scores, found in lists.search(owns, asked, k, floors):
                                before = best[size, turn + i]
                                best[size, turn + i] = first(np.r_[before[0], scores], np.r_[before[1], found], k)
            for size, (ids, _) in sent.value.items():
                found = [best[size, i] for i in range(len(ids))]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(s) for s, _ in found])), pa.array(np.concatenate([x for _, x in found])),
                                                  pa.array(np.concatenate([s for s, _ in found]))], ["query_id", "id", "score"])

        known.mapInArrow(search, "query_id long, id long, score long").write.parquet(f"{folder}/found/turn={turn}")
        sent.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (spark.read.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
