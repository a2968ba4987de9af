"""Removing users from the stored tables on request.

The partitions that hold rows to remove are found first.  Only those are written
again; all other files stay as they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgpulse.plans import loading
from msgpulse.session import ensure_checkpoint_dir, ensure_utc, new_work_dir
from msgpulse.sources.tables import read_table, replace_partitions, replace_table


def opted_out(messages: DataFrame, text: str = "STOP") -> DataFrame:
    """Addresses that sent exactly the given text."""
    sent = (F.col("direction") == "inbound") & (F.col("content") == text)
    return messages.where(sent).select(F.col("masked_from_addr").alias("address")).distinct()


def erase_users(spark: SparkSession, root: str, addresses: DataFrame) -> dict[str, int]:
    """Remove all messages sent or received by the addresses, and their status events.

    ``addresses`` has one column, ``address``; NULL and the empty one are ignored.  A
    status goes if its message_id is that of a removed message, or if its message_uuid
    is and its message_id isn't that of a remaining message.  Status events go first,
    so a job that stopped halfway can simply be run again; once all is removed, a run
    changes no file.  Raw copies of received exports aren't touched: keep them no
    longer than erasure requests allow.  Returns the number of rows removed from each table."""
    ensure_utc(spark)
    ensure_checkpoint_dir(spark)
    folder = new_work_dir(spark, "erasure")

    def noted(df: DataFrame, name: str) -> DataFrame:
        """A written table has a known size, so a small one is sent to all tasks instead of shuffling the large table."""
        replace_table(df.distinct(), f"{folder}/{name}")
        return read_table(spark, f"{folder}/{name}")

    users = noted(addresses.where("address <> ''").select("address"), "users")
    messages = marked(loading.stored_messages(spark, root, keep_layout=True), {
        "_from": (users, "address", "masked_from_addr"), "_to": (users, "address", "masked_addressees")}, F.col("_from") | F.col("_to"))
    ids = noted(messages.where("theirs and id is not null").select("id"), "ids")
    uuids = noted(messages.where("theirs and uuid is not null").select("uuid"), "uuids")
    statuses = loading.stored_statuses(spark, root, keep_layout=True)
    named = noted(statuses.join(uuids, F.col("message_uuid") == uuids["uuid"], "left_semi").select("message_id"), "named")
    others = noted(messages.where("not theirs").join(named, F.col("id") == F.col("message_id"), "left_semi").select("id"), "others")
    events = marked(statuses, {"_id": (ids, "id", "message_id"), "_uuid": (uuids, "uuid", "message_uuid"), "_other": (others, "id", "message_id")},
                    F.col("_id") | (F.col("_uuid") & ~F.col("_other")))
    return {"statuses": rewrite(events, f"{root}/statuses", ["load_id", "uuid_bucket"]),
            "messages": rewrite(messages, f"{root}/messages", ["load_id", "content_bucket"])}


def marked(table: DataFrame, sets: dict[str, tuple[DataFrame, str, str]], theirs: Column) -> DataFrame:
    """Adds ``theirs``, worked out from whether columns of a row are in sets of values.

    ``sets`` maps a flag to a table of distinct values, its column and the column of ``table`` to look up."""
    found = table
    for flag, (values, column, own) in sets.items():
        one = values.select(F.col(column).alias(f"{flag}_value"), F.lit(True).alias(flag))
        found = found.join(one, F.col(own) == F.col(f"{flag}_value"), "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
    return found.withColumn("theirs", theirs).select(*table.columns, "theirs")


def rewrite(table: DataFrame, path: str, parts: list[str]) -> int:
    """Write the partitions that hold marked rows again, without those rows; return how many rows went."""
    held = table.where("theirs").groupBy(*parts).count().checkpoint()
    kept = table.where("not theirs").join(F.broadcast(held), parts, "left_semi").drop("theirs").checkpoint()
    if held.isEmpty():
        return 0
    replace_partitions(kept, path, parts)
    for part in held.join(kept.select(*parts).distinct(), parts, "left_anti").collect():
        # Nothing is left of this partition, and an overwrite replaces only partitions that get rows.
        folder = "/".join(f"{name}={part[name]}" for name in parts)
        replace_table(kept.drop(*parts).limit(0), f"{path}/{folder}")
    return held.agg(F.sum("count")).first()[0]
