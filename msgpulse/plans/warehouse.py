"""Jobs over a store whose tables are found by name (see ``sources.catalog``).

``load_csv_exports`` takes folders of CSV exports all the way to the marts.
``publish_marts`` rebuilds the marts from what is stored.  Either changes all named
tables at once, or none when it fails at any step before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgpulse.operators import restated
from msgpulse.operators.cleaning import clean_messages, clean_statuses
from msgpulse.operators.dedup import flag_duplicates, staging_messages
from msgpulse.operators.marts import dim_messages, fact_statuses, statuses_of_kept
from msgpulse.operators.quality import null_profile
from msgpulse.operators.statuses import staging_statuses
from msgpulse.operators.texts import text_key
from msgpulse.plans import loading
from msgpulse.schemas import (
    DIM_MESSAGE_COLUMNS, MESSAGE_COLUMNS, RAW_MESSAGE_SCHEMA, RAW_STATUS_SCHEMA, STAGING_MESSAGE_COLUMNS, STATUS_COLUMNS,
)
from msgpulse.session import ensure_utc
from msgpulse.sources import catalog
from msgpulse.sources.csv import check_csv_headers, copy_files, read_csv
from msgpulse.sources.tables import read_table, replace_partitions


def load_csv_exports(spark: SparkSession, database: str, root: str, messages: str, statuses: str) -> DataFrame:
    """Load two folders of CSV exports into named tables and rebuild the marts.

    Both exports are first copied as they are.  Then the header of every file is
    checked, so one bad file rejects the whole load before anything is appended.
    Missing values of raw messages are counted, both exports are cleaned and
    appended, and the marts are rebuilt from all published loads and this one.
    Returns dim_messages, read by its name."""
    ensure_utc(spark)
    load_id = loading.new_load_id()
    copy_files(spark, messages, f"{root}/_received/messages/{load_id}")
    copy_files(spark, statuses, f"{root}/_received/statuses/{load_id}")
    check_csv_headers(spark, messages, MESSAGE_COLUMNS)
    check_csv_headers(spark, statuses, STATUS_COLUMNS)
    raw = read_csv(spark, messages, RAW_MESSAGE_SCHEMA, check_header=False)
    replace_partitions(null_profile(raw, "messages").withColumn("load_id", F.lit(load_id)), f"{root}/_profiles", ["load_id"])
    loading.write_message_load(clean_messages(raw), root, load_id)
    loading.write_status_load(clean_statuses(read_csv(spark, statuses, RAW_STATUS_SCHEMA, check_header=False)), root, load_id)
    return publish_marts(spark, database, root, load_id)


def publish_marts(spark: SparkSession, database: str, root: str, load_id: str | None = None) -> DataFrame:
    """Rebuild both marts from the published loads and, if given, a further stored load; then publish all of it.

    Returns dim_messages, read by its name."""
    ensure_utc(spark)
    loads = [*catalog.published_loads(spark, root), *([load_id] if load_id else [])]
    shown = F.col("load_id").isin(loads)
    staged_m = staging_messages(loading.stored_messages(spark, root, keep_layout=True).where(shown), tiebreak=loading.STORED_TIEBREAK)
    staged_s = staging_statuses(loading.stored_statuses(spark, root, keep_layout=True).where(shown))
    release, slot = loading.new_load_id(), catalog.free_slot(spark, root)
    # Both marts start from the flagged messages: they are worked out once and read back.
    replace_partitions(staged_m.withColumn("slot", F.lit(slot)), f"{root}/_staging/messages", ["slot"], rebalance=False)
    staged_m = read_table(spark, f"{root}/_staging/messages/slot={slot}")
    catalog.write_mart(dim_messages(staged_m, staged_s), root, "dim_messages", slot)
    catalog.write_mart(fact_statuses(statuses_of_kept(staged_s, staged_m)), root, "fact_statuses", slot)
    catalog.publish(spark, database, root, release, slot, load_id)
    return catalog.named_table(spark, database, "dim_messages")


def load_tables(spark: SparkSession, database: str, root: str, raw_messages: DataFrame, raw_statuses: DataFrame) -> DataFrame:
    """Like ``load_csv_exports``, for exports that are tables already."""
    load_id = loading.new_load_id()
    loading.export_load(spark, raw_messages, raw_statuses, root, load_id=load_id, resume=False)
    return publish_marts(spark, database, root, load_id)


#: Every figure of the dashboard. The long range and the short one both end at :as_of, at its time of day.
DASHBOARD = """
WITH mart AS (SELECT * FROM {mart}),
engaged AS (
  SELECT * FROM mart
  WHERE last_status = 'read' AND last_status_timestamp >= inserted_at AND last_status_timestamp < inserted_at + INTERVAL 7 DAYS)
SELECT 'total_active_users' AS dataset, CAST(NULL AS TIMESTAMP) AS at, CAST(NULL AS STRING) AS label, count(DISTINCT masked_from_addr) AS value
FROM mart WHERE direction = 'inbound'
UNION ALL
SELECT 'total_engaged_users', NULL, NULL, count(DISTINCT masked_addressees) FROM engaged
UNION ALL
SELECT 'active_users', date_trunc('DAY', inserted_at), NULL, count(DISTINCT masked_from_addr)
FROM mart WHERE direction = 'inbound' AND inserted_at >= :as_of - make_dt_interval(:long) AND inserted_at < :as_of GROUP BY 2
UNION ALL
SELECT 'engaged_users', date_trunc('DAY', last_status_timestamp), NULL, count(DISTINCT masked_addressees)
FROM engaged WHERE last_status_timestamp >= :as_of - make_dt_interval(:long) AND last_status_timestamp < :as_of GROUP BY 2
UNION ALL
SELECT 'status_summary', NULL, last_status, count(*)
FROM mart WHERE inserted_at >= :as_of - make_dt_interval(:short) AND inserted_at < :as_of GROUP BY last_status
UNION ALL
SELECT 'user_messages', inserted_at, last_status, id
FROM mart WHERE :user_id <> '' AND (masked_from_addr = :user_id OR masked_addressees = :user_id)
  AND inserted_at >= :as_of - make_dt_interval(:long) AND inserted_at < :as_of
"""


def dashboard(spark: SparkSession, database: str, as_of, user_id: str | None, long: int = 30, short: int = 7) -> DataFrame:
    """All dashboard charts at a moment, from the mart found by name.

    The ranges reach back ``long`` and ``short`` days from ``as_of``, at its time of
    day: the status summary takes the short one, the daily series and the user's
    messages the long one.  Values are bound, never written into the statement."""
    ensure_utc(spark)
    statement = DASHBOARD.format(mart=f"`{database}`.`dim_messages`")
    return spark.sql(statement, args={"as_of": as_of, "user_id": user_id, "long": long, "short": short})


def changed_rows(spark: SparkSession, database: str, root: str, load_id: str) -> tuple[DataFrame, DataFrame]:
    """Mart rows that a stored but unpublished load takes away, and those that it adds.

    New messages can change the repeat flags of their contents, and new status events
    the latest status of their messages; all other rows of the mart stay.  Short keys
    stand for the texts, so a reader who asks for no texts shuffles none."""
    new = F.col("load_id") == load_id
    statuses = loading.stored_statuses(spark, root, keep_layout=True)
    staged = read_table(spark, f"{root}/_staging/messages/slot={1 - catalog.free_slot(spark, root)}")
    messages, mart, flagged = (rows.withColumn("text_key", text_key()) for rows in (
        loading.stored_messages(spark, root, keep_layout=True), catalog.named_table(spark, database, "dim_messages"), staged))
    shown = F.col("load_id").isin([*catalog.published_loads(spark, root), load_id])
    texts = messages.where(new).select(F.col("text_key").alias("_text_key"), F.lit(True).alias("_regrouped")).distinct()
    uuids = staging_statuses(statuses.where(new)).where("message_uuid is not null").select(F.col("message_uuid").alias("_uuid")).distinct()

    def regrouped(rows: DataFrame) -> DataFrame:
        # Not a semi join: Spark would move it below the keys and shuffle the texts.
        return rows.join(texts, F.col("text_key").eqNullSafe(F.col("_text_key")), "left")

    def with_new_status(rows: DataFrame) -> DataFrame:
        return regrouped(rows.join(uuids, F.col("uuid") == F.col("_uuid"), "left_semi")).where("_regrouped is null")

    again = flag_duplicates(regrouped(messages.where(shown)).where("_regrouped"), key="text_key", tiebreak=loading.STORED_TIEBREAK)
    changed = again.select(*STAGING_MESSAGE_COLUMNS).unionByName(with_new_status(flagged).select(*STAGING_MESSAGE_COLUMNS))
    theirs = statuses.where(shown).join(changed.select(F.col("uuid").alias("message_uuid")).distinct(), "message_uuid", "left_semi")
    taken = regrouped(mart).where("_regrouped").unionByName(with_new_status(mart))
    return taken.select(*DIM_MESSAGE_COLUMNS), dim_messages(changed, staging_statuses(theirs))


def restated_figures(spark: SparkSession, database: str, root: str, load_id: str, start, end) -> DataFrame:
    """Daily dashboard figures that a stored but unpublished load changes, with their values before and after it."""
    taken, added = changed_rows(spark, database, root, load_id)
    return restated.restated_figures(catalog.named_table(spark, database, "dim_messages"), taken, added, start, end)
