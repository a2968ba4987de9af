"""Approximate metrics with stated error, built on mergeable sketches.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): a
sketch per day is a few kilobytes however many users the day has, and
sketches of several days merge into the sketch of their union, so rolling
windows never revisit raw rows.  Below a few thousand distinct values the
sketch still holds every value, so small counts come out exact.  Quantiles
use ``percentile_approx``, whose rank error is 1 / accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgpulse.functions.time import day_bucket
from msgpulse.operators.metrics import (
    DEFAULT_END, DEFAULT_START, engaged_messages, in_range, is_engaged, is_inbound,
)

# log2 of the sketch size: 2^14 buckets give about 0.8% relative standard
# error per day; 2^16 about 0.4% for all-time totals.
DAILY_LG_K = 14
TOTAL_LG_K = 16


def _sketch_value(col: str) -> F.Column:
    """The sketch library skips empty strings, yet the empty address is a user;
    a fixed prefix keeps every value distinct and non-empty (NULL stays NULL)."""
    return F.concat(F.lit("#"), F.col(col))


def approx_daily_active_users(dim: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                              lg_k: int = DAILY_LG_K) -> DataFrame:
    return (dim.where(is_inbound() & in_range("inserted_at", start, end))
               .groupBy(day_bucket("inserted_at").alias("day"))
               .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_value("masked_from_addr"), lg_k)).cast("double")
                     .alias("active_users_est")))


def approx_total_engaged_users(dim: DataFrame, days: int = 7, lg_k: int = TOTAL_LG_K) -> DataFrame:
    sketch = dim.where(is_engaged(days)).agg(F.hll_sketch_agg(_sketch_value("masked_addressees"), lg_k).alias("s"))
    return sketch.select(F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("double")
                          .alias("total_engaged_users_est"))


def approx_rolling_active_users(dim: DataFrame, days: int = 30, lg_k: int = DAILY_LG_K) -> DataFrame:
    """Per day from the first to the last active day: estimated distinct
    inbound senders over the ``days`` days ending with it.  One sketch per
    day, each copied to the days whose window holds it, then merged."""
    daily = (dim.where(is_inbound() & F.col("inserted_at").isNotNull())
                .groupBy(day_bucket("inserted_at").alias("d"))
                .agg(F.hll_sketch_agg(_sketch_value("masked_from_addr"), lg_k).alias("s")))
    spread = daily.select(
        F.explode(F.sequence(F.col("d"), F.col("d") + F.make_dt_interval(F.lit(days - 1)),
                             F.expr("INTERVAL 1 DAY"))).alias("day"), "s")
    merged = spread.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("s")).alias("n"))
    bounds = daily.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return (calendar.join(merged, "day", "left")
                    .select("day", F.coalesce("n", F.lit(0)).cast("double").alias(f"active_users_{days}d_est")))


def approx_read_delay_quantiles(dim: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000,
                                days: int = 7) -> DataFrame:
    """Approximate quantiles of the insertion-to-read delay of engaged rows;
    each value is an input value with rank error at most 1 / accuracy, or NULL without any such row."""
    q = F.percentile_approx("read_delay_seconds", F.array(*[F.lit(float(x)) for x in quantiles]), accuracy)
    values = engaged_messages(dim, days).agg(q.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"),
                         F.coalesce("v", F.array(*[F.lit(None).cast(values.schema["v"].dataType.elementType)] * len(quantiles))).alias("value"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").alias("value"))


def heavy_senders(dim: DataFrame, share: float = 0.001) -> DataFrame:
    """Senders of at least ``share`` of all distinct inbound messages.

    Counts are exact: a distributed hash aggregate with map-side combine per
    sender, compared against the total as a scalar subquery, which is well
    within the allowed error and needs no sketch."""
    msgs = dim.where(is_inbound()).select("id", "masked_from_addr").distinct()
    total = msgs.agg(F.count_distinct("id")).scalar()
    counts = msgs.groupBy(F.col("masked_from_addr").alias("user_address")).agg(
        F.count_distinct("id").alias("messages_est"))
    return counts.where(F.col("messages_est") >= total * F.lit(share))

