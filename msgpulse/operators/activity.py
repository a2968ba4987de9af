"""User activity analytics over the mart: rollups, rolling windows, cohorts,
sessions, reply latency and per-user summaries.

A user is an address text (already digits only).  Heavy users are the skew
risk here, so nothing partitions raw rows by user alone: rolling windows work
on distinct (user, day) pairs, and ordered questions per user use the
bucketed ordered scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgpulse.functions.time import day_bucket, month_bucket, seconds_between, time_bucket, week_bucket
from msgpulse.operators.metrics import is_engaged, is_inbound, is_outbound
from msgpulse.operators.ordered import ordered_scan


def _timed_inbound(dim: DataFrame) -> DataFrame:
    return dim.where(is_inbound() & F.col("inserted_at").isNotNull())


def active_users_rollup(dim: DataFrame) -> DataFrame:
    """Distinct inbound senders per day, week, month and all time, in one pass.

    Each (sender, day) pair is expanded into its four periods and counted
    with one distinct aggregate, so the mart is read once."""
    pairs = (_timed_inbound(dim)
             .select(day_bucket("inserted_at").alias("d"), "masked_from_addr").distinct())
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("d").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), week_bucket("d").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_bucket("d").alias("period_start")),
        F.struct(F.lit("all").alias("grain"), F.lit(None).cast("timestamp").alias("period_start")),
    )
    return (pairs.select(F.explode(periods).alias("p"), "masked_from_addr")
                 .groupBy("p.grain", "p.period_start")
                 .agg(F.count_distinct("masked_from_addr").alias("active_users")))


def _rolling_distinct(pairs: DataFrame, user: str, days: int, out: str) -> DataFrame:
    """For each day from the first to the last active day (gaps included),
    the number of distinct users active in the ``days`` days ending with it.

    A user active on day d covers days d .. d+days-1.  Consecutive active days
    of one user are merged into non-overlapping coverage segments (the next
    active day of the same user cuts the segment short), so each user adds +1
    where a segment starts and -1 where it ends.  A running sum over the small
    per-day table of those changes gives the exact distinct count.  The only
    per-user step orders one user's distinct active days, which is bounded by
    the length of the calendar, not by the user's message count."""
    w = Window.partitionBy(user).orderBy("d")
    step = F.make_dt_interval(F.lit(days))
    seg = pairs.select(
        "d", F.least(F.col("d") + step, F.lead("d").over(w)).alias("end"))
    deltas = (seg.select(F.explode(F.array(
                  F.struct(F.col("d").alias("day"), F.lit(1).alias("delta")),
                  F.struct(F.col("end").alias("day"), F.lit(-1).alias("delta")))).alias("e"))
                 .groupBy("e.day").agg(F.sum("e.delta").alias("delta")))
    bounds = pairs.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    # The calendar and the change table both hold one row per day of the span.
    filled = calendar.join(deltas, "day", "full").select(
        "day", F.coalesce("delta", F.lit(0)).alias("delta"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = filled.select("day", F.sum("delta").over(running).cast("long").alias(out))
    return counted.join(calendar, "day", "left_semi")


def rolling_active_users(dim: DataFrame, days: int = 30) -> DataFrame:
    """Per day, distinct inbound senders over the ``days`` days ending with it."""
    pairs = (_timed_inbound(dim)
             .select(day_bucket("inserted_at").alias("d"), F.col("masked_from_addr").alias("u"))
             .distinct())
    return _rolling_distinct(pairs, "u", days, f"active_users_{days}d")


def rolling_engaged_users(dim: DataFrame, days: int = 7, engaged_days: int = 7) -> DataFrame:
    """Per day, distinct engaged recipients whose read fell in the ``days`` days ending with it."""
    pairs = (dim.where(is_engaged(engaged_days))
             .select(day_bucket("last_status_timestamp").alias("d"), F.col("masked_addressees").alias("u"))
             .distinct())
    return _rolling_distinct(pairs, "u", days, f"engaged_users_{days}d")


def weekly_retention_cohorts(dim: DataFrame) -> DataFrame:
    """Users grouped by the week of their first inbound message, with how many
    write again in each later week (zeros included)."""
    user_weeks = (_timed_inbound(dim)
                  .select(F.col("masked_from_addr").alias("u"), week_bucket("inserted_at").alias("w"))
                  .distinct())
    first = user_weeks.groupBy("u").agg(F.min("w").alias("cohort_week"))
    last_week = user_weeks.agg(F.max("w")).scalar()
    offsets = (user_weeks.join(first, "u")
               .select("cohort_week",
                       (F.datediff(F.col("w"), F.col("cohort_week")) / 7).cast("int").alias("week_offset"), "u"))
    active = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per cohort and offset up to the last week with data; at most
    # (number of weeks)^2 rows.
    grid = sizes.select("cohort_week", "cohort_size", F.explode(F.sequence(
        F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / 7).cast("int"))).alias("week_offset"))
    return (grid.join(active, ["cohort_week", "week_offset"], "left")
                .select("cohort_week", F.col("week_offset").cast("int"), "cohort_size",
                        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users")))


def user_activity_summary(dim: DataFrame) -> DataFrame:
    """Per user address: inbound, outbound and read message counts and the
    first and last inbound times.

    Rows of one message are reduced to one first, so what follows are plain counts."""
    inbound = _with_role(dim.where(is_inbound()), "masked_from_addr", "in")
    outbound = _with_role(dim.where(is_outbound()), "masked_addressees", "out")
    rows = (inbound.unionByName(outbound).where(F.col("user_address") != "").groupBy("user_address", "role", "id")
            .agg(F.max(F.coalesce(F.col("last_status") == "read", F.lit(False))).alias("read"),
                 F.min("inserted_at").alias("first_at"), F.max("inserted_at").alias("last_at")))
    role_in = F.col("role") == "in"
    role_out = F.col("role") == "out"
    return rows.groupBy("user_address").agg(
        F.count_if(role_in & F.col("id").isNotNull()).alias("inbound_messages"),
        F.count_if(role_out & F.col("id").isNotNull()).alias("outbound_messages"),
        F.count_if(role_out & F.col("read") & F.col("id").isNotNull()).alias("read_messages"),
        F.min(F.when(role_in, F.col("first_at"))).alias("first_inbound_at"),
        F.max(F.when(role_in, F.col("last_at"))).alias("last_inbound_at"),
    )


def _with_role(df: DataFrame, address: str, role: str) -> DataFrame:
    return df.select(F.col(address).alias("user_address"), F.lit(role).alias("role"), "id",
                     "last_status", "inserted_at")


def inbound_sessions(dim: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions of each sender's inbound messages, split by silences longer than the gap.

    Messages are bucketed by time with buckets exactly one gap wide, so two
    messages in one bucket are always less than a gap apart: only a bucket's
    first message can start a session, and every message of a bucket belongs
    to the same session.  Sessions therefore follow from a per-(sender, bucket)
    summary (first time, last time, count): a bucket starts a session when the
    previous non-empty bucket ended more than a gap before it began.  The scan
    over buckets is bounded by the calendar, however many messages a sender
    has."""
    gap_s = gap_minutes * 60.0
    msgs = (_timed_inbound(dim).where(F.col("masked_from_addr") != "")
            .select(F.col("masked_from_addr").alias("user_address"), "id", "inserted_at")
            .distinct())
    buckets = (msgs.groupBy("user_address", time_bucket("inserted_at", gap_s).alias("_b"))
                   .agg(F.min("inserted_at").alias("_first"), F.max("inserted_at").alias("_last"),
                        F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("user_address").orderBy("_b")
    prev_last = F.lag("_last").over(w)
    starts = buckets.withColumn("_start", prev_last.isNull() | (
        F.unix_micros("_first") - F.unix_micros(prev_last) > F.lit(int(gap_s * 1_000_000))))
    session = F.max(F.when(F.col("_start"), F.col("_first"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (starts.withColumn("session_start", session)
                  .groupBy("user_address", "session_start")
                  .agg(F.max("_last").alias("session_end"), F.sum("_n").cast("long").alias("messages")))


def reply_latency(dim: DataFrame, bucket_hours: float = 6.0) -> DataFrame:
    """For each inbound message, the first outbound message to the same user at
    or after it (least time, then least id) and the delay in seconds.

    Inbound and outbound rows of a user are merged into one stream and scanned
    backwards in time; an outbound row marks "the next reply", and each inbound
    row reads the last mark seen.  The scan is bucketed by time, so a user with
    a huge history is spread over many tasks."""
    inbound = (dim.where(is_inbound() & F.col("inserted_at").isNotNull() & (F.col("masked_from_addr") != ""))
               .select("id", F.col("masked_from_addr").alias("user_address"), "inserted_at")
               .dropDuplicates(["id"]))
    outbound = (dim.where(is_outbound() & F.col("inserted_at").isNotNull() & (F.col("masked_addressees") != ""))
                .select("id", F.col("masked_addressees").alias("user_address"), "inserted_at").distinct())
    # Reverse order: later times first; at equal times outbound before inbound,
    # and among outbound the least id last so that it is the one remembered.
    both = (inbound.withColumn("_out", F.lit(False))
            .unionByName(outbound.withColumn("_out", F.lit(True)))
            .withColumn("_rt", -F.unix_micros("inserted_at"))
            .withColumn("_rk", F.when(F.col("_out"), F.lit(0)).otherwise(F.lit(1)))
            .withColumn("_rid", -F.col("id")))
    width = int(bucket_hours * 3600 * 1_000_000)
    rbucket = F.floor(F.col("_rt") / F.lit(width)).cast("long")
    scanned = ordered_scan(both, keys=["user_address"], order=["_rt", "_rk", "_rid"], bucket=rbucket,
                           marker=F.col("_out"), marker_values=["id", "inserted_at"], marker_prefix="reply_")
    return (scanned.where(~F.col("_out"))
                   .select("id", "user_address", "inserted_at", F.col("reply_id"),
                           seconds_between("reply_inserted_at", "inserted_at").alias("reply_seconds")))


def hourly_inbound_profile(dim: DataFrame) -> DataFrame:
    """Inbound messages and distinct senders per weekday (1 = Monday) and hour,
    all 168 cells present."""
    rows = (_timed_inbound(dim)
            .select(((F.dayofweek("inserted_at") + 5) % 7 + 1).alias("weekday"),
                    F.hour("inserted_at").alias("hour"), "id", "masked_from_addr"))
    counts = rows.groupBy("weekday", "hour").agg(
        F.count_distinct("id").alias("messages"), F.count_distinct("masked_from_addr").alias("senders"))
    spark = dim.sparkSession
    # The full weekday x hour grid: a fixed 168-row table.
    grid = spark.range(168).select((F.col("id") / 24 + 1).cast("int").alias("weekday"),
                                   (F.col("id") % 24).cast("int").alias("hour"))
    return (grid.join(F.broadcast(counts.select(F.col("weekday").cast("int"), F.col("hour").cast("int"),
                                                "messages", "senders")), ["weekday", "hour"], "left")
                .select("weekday", "hour", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                        F.coalesce("senders", F.lit(0)).cast("long").alias("senders")))


def top_by_count(counts: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + number of rows with a strictly greater ``value``) is
    at most ``k``, with that rank; ties at the boundary are all kept.

    Only the k greatest distinct values can have rank <= k, so they are found
    with a distributed top-k over the distinct values, ranked on that table of
    at most k rows, and joined back by value."""
    values = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    top = values.orderBy(F.col(value).desc()).limit(k)
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (top.select(value, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
                 .where(F.col("rank") <= k))
    return counts.join(F.broadcast(ranked), value)


def top_active_users(dim: DataFrame, k: int = 100) -> DataFrame:
    counts = (dim.where(is_inbound())
              .groupBy(F.col("masked_from_addr").alias("user_address"))
              .agg(F.count_distinct("id").alias("inbound_messages")))
    return top_by_count(counts, "inbound_messages", k).select("user_address", "inbound_messages", "rank")


def status_cube(dim: DataFrame) -> DataFrame:
    """Mart rows by direction and latest status with every subtotal (CUBE)."""
    return (dim.cube("direction", "last_status")
               .agg(F.grouping("direction").cast("boolean").alias("all_directions"),
                    F.grouping("last_status").cast("boolean").alias("all_statuses"),
                    F.count(F.lit(1)).alias("rows"))
               .select("direction", "last_status", "all_directions", "all_statuses", "rows"))


def content_read_rates(dim: DataFrame, days: int = 7) -> DataFrame:
    """Per outbound content: distinct messages, distinct engaged messages, rate."""
    out = dim.where(is_outbound())
    agg = out.groupBy("content").agg(
        F.count_distinct("id").alias("messages"),
        F.count_distinct(F.when(is_engaged(days), F.col("id"))).alias("read_7d"))
    return agg.withColumn("read_rate", F.col("read_7d").cast("double") / F.col("messages").cast("double"))


def read_before_insert(dim: DataFrame) -> DataFrame:
    """Mart rows whose latest status time precedes the message's insertion."""
    return (dim.where(F.col("last_status_timestamp") < F.col("inserted_at"))
               .select("id", "uuid", "last_status", "inserted_at", "last_status_timestamp",
                       seconds_between("inserted_at", "last_status_timestamp").alias("seconds_early")))

