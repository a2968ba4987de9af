"""Which dashboard figures change when a part of the mart changes.

Every mart row counts towards some figures: a sender in the active users of a day,
say.  Rows that a refresh takes away count -1 and those that it adds +1.  Summed per
figure and user, next to the rows of the mart as it was, they tell who joins or leaves
a distinct count, without building the figures of the new mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgpulse.functions.time import day_bucket
from msgpulse.operators.metrics import in_range, is_engaged, is_inbound


def contributions(dim: DataFrame, start, end, days: int = 7) -> DataFrame:
    """(dataset, day, label, user) for every figure that a mart row counts towards.

    One pass over the mart finds all figures of a row, so the mart is worked out once."""
    none, no_day = F.lit(None).cast("string"), F.lit(None).cast("timestamp")

    def figure(dataset: str, counts: Column, day: Column, label: Column, user: Column) -> Column:
        return F.when(counts, F.struct(F.lit(dataset).alias("dataset"), day.alias("day"), label.alias("label"), user.alias("user")))

    figures = F.array_compact(F.array(
        figure("active_users", is_inbound() & in_range("inserted_at", start, end), day_bucket("inserted_at"), none, F.col("masked_from_addr")),
        figure("engaged_users", is_engaged(days) & in_range("last_status_timestamp", start, end), day_bucket("last_status_timestamp"), none,
               F.col("masked_addressees")),
        figure("status_summary", in_range("inserted_at", start, end), no_day, F.col("last_status"), none)))
    # The outer form: for the plain one, Spark checks all figures once more below every join of the mart.
    return dim.select(F.explode_outer(figures).alias("figure")).where("figure is not null").select("figure.*")


def restated_figures(before: DataFrame, taken: DataFrame, added: DataFrame, start, end) -> DataFrame:
    """Figures whose value differs after ``taken`` rows left the mart ``before`` and ``added`` ones joined it."""
    keys = ["dataset", "day", "label", "user"]
    old = contributions(before, start, end).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.lit(0).cast("long").alias("change"))
    changes = [contributions(rows, start, end).groupBy(*keys).agg(F.lit(0).cast("long").alias("n"), (F.count(F.lit(1)) * sign).alias("change"))
               for rows, sign in ((taken, -1), (added, 1))]
    users = old.unionByName(changes[0]).unionByName(changes[1]).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("change").alias("change"))
    counted = F.col("dataset") == "status_summary"  # rows; the other figures count users, a NULL one not at all

    def value(rows: F.Column) -> F.Column:
        return F.sum(F.when(counted, rows).when(F.col("user").isNotNull() & (rows > 0), 1).otherwise(0)).cast("long")

    return (users.groupBy("dataset", "day", "label").agg(value(F.col("n")).alias("value_before"), value(F.col("n") + F.col("change")).alias("value_after"))
            .where("value_before <> value_after"))
