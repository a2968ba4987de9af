"""Near-duplicate embeddings by a tiled comparison in principal-component order.

Vectors are turned so that their leading dimensions carry most of their length.
A block of pairs is compared over the leading dimensions first.  What the other
dimensions can still add is at most the product of the two remaining lengths;
pairs that cannot reach the threshold any more are given up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from msgpulse.llm.blocks import in_block_pairs, runs
from msgpulse.llm.components import connected_components
from msgpulse.session import new_work_dir

#: Vectors per block; a task holds two blocks and the matrix of their links.
BLOCK = 2048
#: Vectors read to find the principal components.  Any rotation gives right results, a good one is faster.
SAMPLE = 10_000
#: Rounding allowance of the bounds.
SLACK = 1e-9


def rotation(vectors: np.ndarray) -> np.ndarray:
    """Principal components as columns, the longest first."""
    values, turned = np.linalg.eigh(vectors.T @ vectors)
    return turned[:, np.argsort(-values)]


def links(a: np.ndarray, b: np.ndarray, turn: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of a and b have at least the cosine ``threshold``."""
    size = a.shape[1]
    out = np.zeros((len(a), len(b)), bool)
    ra, rb = a @ turn, b @ turn
    steps = [k for k in (size // 8, size // 4, size // 2) if k]
    rest_a, rest_b = ({k: np.sqrt(np.maximum(0, (r[:, k:] ** 2).sum(axis=1))) for k in steps} for r in (ra, rb))
    for at in range(0, len(a), 256):
        rows, done, so_far = slice(at, at + 256), 0, 0.0
        x = y = None
        for k in steps:
            if x is None:
                so_far = so_far + ra[rows, done:k] @ rb[:, done:k].T
                open_ = so_far + rest_a[k][rows, None] * rest_b[k][None] >= threshold - SLACK
                if open_.mean() < 0.05:
                    x, y = np.nonzero(open_)
                    so_far = so_far[x, y]
            else:
                so_far = so_far + np.einsum("ij,ij->i", ra[rows][x, done:k], rb[y, done:k])
                open_ = so_far + rest_a[k][rows][x] * rest_b[k][y] >= threshold - SLACK
                x, y, so_far = x[open_], y[open_], so_far[open_]
            done = k
        if x is None:
            out[rows] = a[rows] @ b.T >= threshold
        else:
            good = np.einsum("ij,ij->i", a[rows][x], b[y]) >= threshold
            out[at + x[good], y[good]] = True
    return out


def roots(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row's and column's links lead to within the block."""
    top = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(linked, a[:, None], top).min(axis=0))
        new_a = np.minimum(a, np.where(linked, new_b[None], top).min(axis=1))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                 threshold: float = 0.93) -> DataFrame:
    """Links vectors of one group whose cosine is at least ``threshold``, and groups them.

    Equal vectors of a group are compared once and counted as often as they
    occur.  A block returns for each vector only its number of links and the
    smallest id it reaches, never the pairs, so large sets of copies stay small.
    Work within one group still grows with the square of its distinct vectors.

    Rows with a null group, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing; vectors of different length never
    link.  Rows that share an id count as one vertex.  Rows without an id link
    with nothing and have a null component.  An empty table gives an empty result.
    Returns the id, ``n_links``, ``component_id`` and ``kept`` (the id is its component's smallest)."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("grp"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = rows.where(F.col("id").isNotNull() & F.col("grp").isNotNull() & F.col("vector").isNotNull()).where(sound)
    folder = new_work_dir(spark, "near-vectors")
    (valid.groupBy("grp", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
     .withColumn("key", F.xxhash64("grp", F.size("vector"))).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    counts = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, SAMPLE / max(total, 1)))).select("vector")
    sample = [r[0] for r in sample.limit(2 * SAMPLE).collect()]
    turns = {}
    for size in {len(v) for v in sample}:
        known = np.array([v for v in sample if len(v) == size])
        turns[size] = rotation(known / np.abs(known).max(axis=1, keepdims=True))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            ids, copies, own = (table.column(n).to_numpy() for n in ("id", "copies", "own"))
            unit = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.sqrt((unit ** 2).sum(axis=1, keepdims=True))
            i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
            one = own == i
            two = one if i == j else ~one
            turn = turns.get(unit.shape[1], np.eye(unit.shape[1]))
            found = links(unit[one], unit[two], turn, threshold)
            if i == j:
                np.fill_diagonal(found, False)
            x, y = found.any(axis=1), found.any(axis=0)
            if not x.any():
                continue
            part, a, b = found[np.ix_(x, y)], ids[one][x], ids[two][y]
            root_a, root_b = roots(part, a, b)
            out = [(a, part @ copies[two][y], root_a)] + ([] if i == j else [(b, copies[one][x] @ part, root_b)])
            if i == j:  # a link is in both triangles; rows and columns reach the same roots together
                out = [(a, part @ copies[two][y], np.minimum(root_a, root_b))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["id", "links", "root"])

    dealt = in_block_pairs(distinct.join(counts, "key").select("key", "n", "id", "copies", "vector"), BLOCK)
    dealt.mapInArrow(compare, "id long, links long, root long").write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    same = valid.join(distinct.select("grp", "vector", F.col("id").alias("first"), "copies"), ["grp", "vector"]).select("id", "first", "copies")
    others = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (same.join(others, "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
              .select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    alone = (rows.where(F.col("id").isNull() | F.col("grp").isNull() | F.col("vector").isNull() | ~sound)
             .select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
