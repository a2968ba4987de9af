"""Ordered scans inside groups that may be huge (one content, one user).

Row-by-row questions such as "the row just before me in my group", "my
position in my group" or "the last row so far that started a session" are
normally answered with a window partitioned by the group.  That puts a whole
group into one task, and a single greeting text or heavy user can hold a third
of all rows.

Here the group is cut into buckets of its leading order key (a time bucket for
timed rows; an id bucket for rows whose time is NULL, which sort last).  The
window runs per (group, bucket), so a hot group spreads over many tasks.  What
a bucket needs from earlier buckets (the previous row, the running count, the
last marked row) comes from a small per-bucket summary: one row per non-empty
bucket, scanned per group in bucket order, and fed back into the next bucket
as a leading carry row.  The summary grows with the number of buckets, not with
the number of rows.  The big side is shuffled once and never joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the id buckets used for rows whose leading order key is NULL.
NULL_TIER_ID_WIDTH = 1 << 16

_TIER, _BUCKET, _FIRST, _WEIGHT, _MARK = "_os_tier", "_os_bucket", "_os_first", "_os_weight", "_os_mark"


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    null_bucket: Column | None = None,
    carry: Sequence[str] = (),
    carry_prefix: str = "prev_",
    position: str | None = None,
    marker: Column | None = None,
    marker_values: Sequence[str] = (),
    marker_prefix: str = "mark_",
) -> DataFrame:
    """Answer ordered questions within each group of ``keys``.

    Rows are ordered by ``order`` ascending, the first column with NULLs last
    and the rest with Spark's default NULLs first.  ``bucket`` must be a
    non-decreasing function of the first order column (used when it is not
    NULL); ``null_bucket`` a non-decreasing function of the second order column
    for rows whose first is NULL (default: one bucket).

    Adds, per row:
      * ``{carry_prefix}{c}`` for each ``c`` in ``carry``: the value of ``c`` on
        the row just before it in the group, NULL for the first row;
      * ``position`` (if given): the 1-based row number within the group;
      * ``{marker_prefix}{v}`` for each ``v`` in ``marker_values``: the value of
        ``v`` on the last row at or before it where ``marker`` is true.
    Group keys may be NULL; NULL keys form one group.
    """
    keys = list(keys)
    order = list(order)
    carry = list(carry)
    marker_values = list(marker_values)
    first = F.col(order[0])
    nb = null_bucket if null_bucket is not None else F.lit(0)
    base = (df.withColumn(_TIER, first.isNull())
              .withColumn(_BUCKET, F.when(first.isNotNull(), bucket).otherwise(nb).cast("long")))

    order_fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    carry_struct = F.struct(*order_fields, *[F.col(c).alias(f"c{j}") for j, c in enumerate(carry)])
    # The tier leads so that rows with a NULL first key still compare as later.
    mark_struct = F.struct(F.col(_TIER).alias("t"), *order_fields,
                           *[F.col(v).alias(f"m{j}") for j, v in enumerate(marker_values)])

    # Per-bucket summary: row count, last row, last marked row.
    aggs = [F.count(F.lit(1)).alias("_n")]
    # Carrying only the leading order key needs no struct: the last row's key
    # is the bucket maximum, which a hash aggregate computes.
    plain_carry = carry == order[:1]
    if plain_carry:
        aggs.append(F.struct(F.max(order[0]).alias("c0")).alias("_last"))
    elif carry:
        aggs.append(F.max(carry_struct).alias("_last"))
    if marker is not None:
        aggs.append(F.max(F.when(marker, mark_struct)).alias("_mlast"))
    summary = base.groupBy(*keys, _TIER, _BUCKET).agg(*aggs)

    wk = Window.partitionBy(*keys).orderBy(_TIER, _BUCKET)
    upto = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carries = summary.select(
        *keys,
        F.lead(F.lit(True)).over(wk).alias("_has_next"),
        F.lead(_TIER).over(wk).alias(_TIER),
        F.lead(_BUCKET).over(wk).alias(_BUCKET),
        F.sum("_n").over(upto).alias(_WEIGHT),
        *([F.col("_last")] if carry else []),
        *([F.max("_mlast").over(upto).alias(_MARK)] if marker is not None else []),
    ).where(F.col("_has_next"))
    carry_rows = carries.select(
        *keys, _TIER, _BUCKET, F.col(_WEIGHT).cast("long").alias(_WEIGHT), F.lit(0).alias(_FIRST),
        *[F.col(f"_last.c{j}").alias(c) for j, c in enumerate(carry)],
        *([F.col(_MARK)] if marker is not None else []),
    )

    real = base.withColumn(_WEIGHT, F.lit(1).cast("long")).withColumn(_FIRST, F.lit(1))
    if marker is not None:
        real = real.withColumn(_MARK, F.when(marker, mark_struct))
    both = real.unionByName(carry_rows, allowMissingColumns=True)

    w = Window.partitionBy(*keys, _TIER, _BUCKET).orderBy(
        F.col(_FIRST).asc(), *[F.col(c).asc() for c in order])
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new_cols = {}
    for c in carry:
        new_cols[f"{carry_prefix}{c}"] = F.lag(c).over(w)
    if position:
        new_cols[position] = F.sum(_WEIGHT).over(running)
    if marker is not None:
        new_cols["_os_mark_run"] = F.max(_MARK).over(running)
    out = both.withColumns(new_cols).where(F.col(_FIRST) == 1)
    if marker is not None:
        out = out.withColumns({f"{marker_prefix}{v}": F.col(f"_os_mark_run.m{j}")
                               for j, v in enumerate(marker_values)}).drop("_os_mark_run", _MARK)
    return out.drop(_TIER, _BUCKET, _FIRST, _WEIGHT)


def id_bucket(col: str, width: int = NULL_TIER_ID_WIDTH) -> Column:
    """Bucket of an integer id, non-decreasing in the id."""
    c = F.col(col).cast("long")
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")
