"""Pairing every row with the row that follows it in id order, without one global sort."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F

#: Rank error of the quantiles that divide the ids into ranges; it affects balance only, never results.
RANK_ERROR = 0.002


def in_id_ranges(rows: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Deals rows into partitions of consecutive ids, each sorted by id.

    Each partition ends with a copy of the first row of the following one
    (the last with a copy of the very first row), marked ``is_next = true``, so a
    task can pair each of its own rows with the row after it.  Rows without an
    id have no place in the order: they are spread by a hash of the column
    ``spread_by``, come first and are marked ``is_next = null``.

    Only one row per partition (its smallest id) passes through the driver."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select(F.col(key).cast("double").alias("_at")).where("_at is not null")
    inner = sorted(set(ids.approxQuantile("_at", [i / parts for i in range(1, parts)], RANK_ERROR))) if parts > 1 else []
    splits = [-float("inf"), *inner, float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    ranges = Bucketizer(splits=splits, inputCol="_at", outputCol="_range", handleInvalid="keep")
    placed = ranges.transform(rows.withColumn("_at", F.col(key).cast("double")))
    firsts = sorted((r[0], r[1]) for r in placed.where(F.col(key).isNotNull())
                    .groupBy(F.col("_range").cast("int")).agg(F.min(key)).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    lookup = spark.createDataFrame(before, "_first long, _before int")
    copies = F.when(F.col("_before").isNull(), F.array(F.struct(F.col("_range").cast("int").alias("part"), F.lit(False).alias("next")))
                    ).otherwise(F.array(F.struct(F.col("_range").cast("int").alias("part"), F.lit(False).alias("next")),
                                        F.struct(F.col("_before").alias("part"), F.lit(True).alias("next"))))
    numbered = (placed.join(F.broadcast(lookup), F.col(key) == F.col("_first"), "left")
                .withColumn("_copy", F.explode(copies)))
    home = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")).otherwise(F.col("_copy.part"))
    return (numbered.select(*rows.columns, home.alias("_part"),
                            F.when(F.col(key).isNotNull(), F.col("_copy.next")).alias("is_next"))
            .repartitionById(parts, F.col("_part"))
            .sortWithinPartitions(F.col("is_next").asc_nulls_first(), key, spread_by).drop("_part"))
