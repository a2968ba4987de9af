"""Delivery-status analytics over status events of kept messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgpulse.functions.time import day_bucket, engagement_deadline, seconds_between, time_bucket
from msgpulse.operators.dedup import kept_messages, with_chain_start
from msgpulse.operators.marts import null_key_salt
from msgpulse.operators.metrics import is_outbound
from msgpulse.operators.ordered import ordered_scan
from msgpulse.operators.quantiles import exact_percentiles
from msgpulse.schemas import ALLOWED_STATUSES
from msgpulse.session import ensure_checkpoint_dir

# Size of the quantile sketches: a few ten kilobytes for each day and delay.
SKETCH_K = 2000


def _is(status: str):
    return F.coalesce(F.col("status") == F.lit(status), F.lit(False))


def number_delivery_stats(pairs: DataFrame) -> DataFrame:
    """Per sending number: events per status and failed / sent."""
    counts = [F.count_if(_is(s)).alias(s) for s in ALLOWED_STATUSES]
    agg = pairs.groupBy("number_id").agg(*counts, F.count_if(F.col("status").isNull()).alias("null_status"))
    return agg.withColumn("failure_rate", F.when(F.col("sent") > 0,
                                                 F.col("failed").cast("double") / F.col("sent").cast("double")))


def status_pivot_per_message(pairs: DataFrame) -> DataFrame:
    """First time of each status per message, side by side, and the event count."""
    firsts = [F.min(F.when(_is(s), F.col("timestamp"))).alias(f"first_{s}_at") for s in ALLOWED_STATUSES]
    return pairs.groupBy("message_uuid").agg(*firsts, F.count(F.lit(1)).alias("status_events"))


def status_transition_counts(pairs: DataFrame, bucket_hours: float = 24.0) -> DataFrame:
    """How often one status follows another for the same message.

    Each message's events are ordered by time, then status id, with a
    bucketed ordered scan that carries the previous event's status."""
    events = (pairs.where(F.col("status").isNotNull() & F.col("timestamp").isNotNull())
                   .select("message_uuid", "id", "status", "timestamp")
                   .dropDuplicates(["message_uuid", "id"]))
    scanned = ordered_scan(events, keys=["message_uuid"], order=["timestamp", "id"],
                           bucket=time_bucket("timestamp", bucket_hours * 3600), carry=["status"])
    return (scanned.where(F.col("prev_status").isNotNull())
                   .groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
                   .agg(F.count(F.lit(1)).alias("transitions")))


def daily_delays(pivot: DataFrame, staged_messages: DataFrame) -> DataFrame:
    """Per message: its day of sending, and seconds from sending to delivery (``dd``) and from delivery to reading (``rd``)."""
    sent_at = (kept_messages(staged_messages).where(F.col("inserted_at").isNotNull() & F.col("uuid").isNotNull())
               .groupBy("uuid").agg(F.min("inserted_at").alias("sent_at")))
    return pivot.join(sent_at, pivot["message_uuid"] == sent_at["uuid"]).select(
        day_bucket("sent_at").alias("day"),
        seconds_between("first_delivered_at", "first_sent_at").alias("dd"),
        seconds_between("first_read_at", "first_delivered_at").alias("rd"))


def delivery_latency_percentiles_approx(pivot: DataFrame, staged_messages: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """Per day of sending: estimated median and 90th percentile of both delays.

    Every task sends one small sketch per day instead of its delays, and sketches
    merge, so a very large day costs no more than others.  An estimate is one of the
    day's delays; its rank is off by 0.25 % of them as a rule."""
    def quantile(delay: str, q: float) -> Column:
        sketch = F.kll_sketch_agg_double(delay, F.lit(k))
        return F.when(F.count(delay) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q)))

    return daily_delays(pivot, staged_messages).groupBy("day").agg(*(
        column for delay, name in (("dd", "delivery"), ("rd", "read")) for column in (
            F.count(delay).alias("delivered_n" if delay == "dd" else "read_n"),
            quantile(delay, 0.5).alias(f"p50_{name}_s"), quantile(delay, 0.9).alias(f"p90_{name}_s"))))


def delivery_latency_percentiles(pivot: DataFrame, staged_messages: DataFrame) -> DataFrame:
    """Per day of sending: exact median and 90th percentile of send-to-delivery
    and delivery-to-read delays (linear interpolation)."""
    rows = daily_delays(pivot, staged_messages)
    # Both delays in one long table, so one pass serves both percentile pairs.
    long = rows.select("day", F.explode(F.array(
        F.struct(F.lit("delivery").alias("metric"), F.col("dd").alias("v")),
        F.struct(F.lit("read").alias("metric"), F.col("rd").alias("v")))).alias("e")).select("day", "e.*")
    # The percentile passes read the delays twice; materialise them once.
    ensure_checkpoint_dir(rows.sparkSession)
    long = long.checkpoint()
    pct = exact_percentiles(long, ["day", "metric"], "v", (0.5, 0.9), ("p50", "p90"), "n")
    wide = pct.groupBy("day").agg(
        *[F.first(F.when(F.col("metric") == m, F.col(c)), ignorenulls=True).alias(f"{c}_{m}")
          for m in ("delivery", "read") for c in ("n", "p50", "p90")])
    days = long.select("day").distinct()
    return days.join(wide, "day", "left").select(
        "day", F.coalesce("n_delivery", F.lit(0)).alias("delivered_n"),
        F.col("p50_delivery").alias("p50_delivery_s"), F.col("p90_delivery").alias("p90_delivery_s"),
        F.coalesce("n_read", F.lit(0)).alias("read_n"),
        F.col("p50_read").alias("p50_read_s"), F.col("p90_read").alias("p90_read_s"))


def message_funnel_daily(staged_messages: DataFrame, staged_statuses: DataFrame) -> DataFrame:
    """Per day of sending: kept outbound messages and how many reached each stage.

    Stages are first reduced to one row per message uuid (a hash aggregate),
    then joined to the distinct kept outbound messages."""
    stages = (staged_statuses.where(F.col("message_uuid").isNotNull())
              .groupBy("message_uuid")
              .agg(*[F.max(_is(s)).alias(f"has_{s}") for s in ("sent", "delivered", "read", "failed")]))
    msgs = (kept_messages(staged_messages)
            .where(is_outbound() & F.col("inserted_at").isNotNull())
            .select("id", "uuid", day_bucket("inserted_at").alias("day")).dropDuplicates(["id"])
            .withColumn("_salt", null_key_salt("uuid", "id")))
    # Messages without a uuid reach no stage; the salt spreads them out.
    joined = msgs.join(stages.withColumn("_rsalt", F.lit(0)),
                       (msgs["uuid"] == stages["message_uuid"]) & (F.col("_salt") == F.col("_rsalt")), "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.coalesce(F.col(f"has_{s}"), F.lit(False))).alias(f"with_{s}")
          for s in ("sent", "delivered", "read", "failed")])


def unreached_messages(staged_messages: DataFrame, staged_statuses: DataFrame) -> DataFrame:
    """Kept outbound messages with no valid status pointing at them."""
    kept_out = kept_messages(staged_messages).where(is_outbound())
    targets = staged_statuses.where(F.col("message_uuid").isNotNull()).select(
        F.col("message_uuid").alias("uuid")).distinct()
    no_uuid = kept_out.where(F.col("uuid").isNull())
    with_uuid = kept_out.where(F.col("uuid").isNotNull()).join(targets, "uuid", "left_anti")
    return no_uuid.unionByName(with_uuid).select("id", "uuid", "inserted_at", "masked_addressees")


def daily_status_events(staged_statuses: DataFrame) -> DataFrame:
    """Valid status events per UTC day of the event and status value."""
    return (staged_statuses.where(F.col("timestamp").isNotNull())
            .groupBy(day_bucket("timestamp").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("events")))


def orphan_statuses(staged_statuses: DataFrame, messages: DataFrame) -> DataFrame:
    """Valid statuses whose message_uuid is NULL or names no loaded message.

    NULL keys are answered without a join, so they never pile into one task."""
    known = messages.where(F.col("uuid").isNotNull()).select(F.col("uuid").alias("message_uuid")).distinct()
    null_key = staged_statuses.where(F.col("message_uuid").isNull()).withColumn(
        "reason", F.lit("null_message_uuid"))
    missing = (staged_statuses.where(F.col("message_uuid").isNotNull())
               .join(known, "message_uuid", "left_anti").withColumn("reason", F.lit("no_message")))
    return null_key.unionByName(missing).select("id", "message_uuid", "status", "timestamp", "reason")


def bulk_send_results(staged_messages: DataFrame, staged_statuses: DataFrame, days: int = 7) -> DataFrame:
    """What became of every bulk send: a text that went to at least two users in one chain of rapid repeats.

    Repeats are matched by text alone, so of a bulk send the mart keeps one message.
    Here every row of the chain counts, and each recipient once however often it was
    sent to or reported on."""
    sends = (with_chain_start(staged_messages.where("content is not null"))
             .where(is_outbound() & (F.col("masked_addressees") != "") & F.col("start_id").isNotNull())
             .select("content", "start_id", "start_inserted_at", "start_uuid", "masked_addressees", "uuid", "inserted_at"))
    events = (staged_statuses.where(F.col("message_uuid").isNotNull() & F.col("status").isin("delivered", "failed", "read"))
              .select("message_uuid", "status", "timestamp").distinct())
    in_time = (F.col("timestamp") >= F.col("inserted_at")) & (F.col("timestamp") < engagement_deadline("inserted_at", days))
    got = {"delivered": _is("delivered"), "failed": _is("failed"), f"read_{days}d": _is("read") & in_time}
    # A recipient's flags are settled before recipients are counted, so a send to very many users is spread over many tasks.
    users = (sends.join(events, F.col("uuid") == F.col("message_uuid"), "left")
             .groupBy("content", "start_id", "start_inserted_at", "start_uuid", "masked_addressees")
             .agg(*(F.max(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in got.items())))
    return (users.groupBy("content", "start_id", "start_inserted_at", "start_uuid")
            .agg(F.count(F.lit(1)).alias("recipients"), *(F.count_if(name).alias(name) for name in got)).where("recipients > 1")
            .select(F.col("start_id").alias("first_id"), "content", F.col("start_inserted_at").alias("started_at"), "recipients", *got))
