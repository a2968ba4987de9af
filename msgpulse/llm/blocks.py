"""Comparing all rows of a group with each other in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def in_block_pairs(rows: DataFrame, block: int) -> DataFrame:
    """Deals the rows of every ``key`` into pairs of blocks, so that any two of its rows meet once.

    ``rows`` has ``key`` (long), ``n`` (rows of that key) and ``id`` (long).  A key
    of up to ``block`` rows is one block.  A larger one is cut by a hash of the id
    and each pair of its blocks (i <= j) becomes a task's work of its own, so
    no task ever holds a whole large group.  Adds ``i``, ``j`` and ``own``, the row's block."""
    blocks = F.ceil(F.col("n") / block)
    return (rows.withColumn("own", F.pmod(F.xxhash64("id", "key"), blocks))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .select("key", F.least("own", "_other").alias("i"), F.greatest("own", "_other").alias("j"), *(c for c in rows.columns if c != "key"), "own")
            .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j"))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (key, i, j), which follow one another, as one table."""
    place, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        at = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        starts = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]).any(axis=1)])
        for low, high in zip(starts, np.r_[starts[1:], len(at)], strict=True):
            if parts and (at[low] != place).any():
                yield pa.Table.from_batches(parts).combine_chunks()
                parts = []
            place = at[low]
            parts.append(batch.slice(low, high - low))
    if parts:
        yield pa.Table.from_batches(parts).combine_chunks()
