"""Exact percentiles per group without gathering a group's values in one place.

Equal values are counted first.  The distinct values of a group are then cut into
buckets of about one per cent in width, and a running sum over one row per bucket
tells which buckets hold the wanted ranks.  Only the values of those buckets are
put in order.  Percentile p of n sorted values is interpolated linearly at
position p * (n - 1)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets for each doubling of a value.
BUCKETS_PER_DOUBLING = 64


def value_bucket(value: str) -> Column:
    """Bucket of a number, non-decreasing in the number."""
    size = F.floor(F.log2(F.abs(value) + 1) * BUCKETS_PER_DOUBLING)
    return F.when(F.col(value) < 0, -size).otherwise(size)


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str], count_name: str) -> DataFrame:
    """One row per group having a non-NULL value: keys, the count of non-NULL
    values (``count_name``) and the exact percentiles (``names``).  Groups with
    a NULL key are left out."""
    keys = list(keys)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")).withColumn("_bucket", value_bucket("_v")))
    group = Window.partitionBy(*keys)
    buckets = (counts.groupBy(*keys, "_bucket").agg(F.sum("_c").alias("_m"))
               .withColumns({"_n": F.sum("_m").over(group), "_upto": F.sum("_m").over(group.orderBy("_bucket"))}))

    positions = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    ranks = [(F.floor(pos), F.ceil(pos)) for pos in positions]

    def holds(rank: Column, count: str) -> Column:
        return (rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col(count))

    wanted = (buckets.where(reduce(or_, (holds(rank, "_m") for pair in ranks for rank in pair)))
              .select(*keys, "_bucket", "_n", (F.col("_upto") - F.col("_m")).alias("_before")))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_v")
    placed = counts.join(wanted, [*keys, "_bucket"]).withColumn("_upto", F.col("_before") + F.sum("_c").over(inside))
    found = placed.groupBy(*keys, "_n").agg(*(
        F.max(F.when(holds(rank, "_c"), F.col("_v"))).alias(f"_{side}{i}")
        for i, pair in enumerate(ranks) for side, rank in zip(("low", "high"), pair)))
    return found.select(*keys, F.col("_n").cast("long").alias(count_name), *(
        F.when(low == high, F.col(f"_low{i}"))
        .otherwise((high - pos) * F.col(f"_low{i}") + (pos - low) * F.col(f"_high{i}")).alias(name)
        for i, (name, pos, (low, high)) in enumerate(zip(names, positions, ranks))))
