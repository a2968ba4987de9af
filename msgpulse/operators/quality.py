"""Data-quality audits.  Each audit returns the violating rows; an audit
passes when it returns none.  ``audit_report`` turns them into verdicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgpulse.schemas import ADDRESS_COLUMNS


def audit_required_fields(staged_statuses: DataFrame) -> DataFrame:
    """Staged statuses lacking their own uuid, a status or a time."""
    return staged_statuses.where(F.col("uuid").isNull() | F.col("status").isNull()
                                 | F.col("timestamp").isNull())


def audit_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` found on more than one row, with their count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
              .where(F.col("count") > 1))


def audit_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def audit_report(audits: dict[str, DataFrame]) -> DataFrame:
    """One row per audit: name, number of violating rows, passed."""
    rows = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("audit_name"), "violations")
            for name, df in audits.items()]
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("violations") == 0)


def uuid_reuse_audit(messages: DataFrame) -> DataFrame:
    """Message uuids carried by two or more distinct ids, with the sorted ids.

    Distinct (uuid, id) pairs are counted first, so only reused uuids ever
    gather their ids into an array."""
    pairs = messages.where(F.col("uuid").isNotNull()).select("uuid", "id").distinct()
    reused = (pairs.groupBy("uuid").agg(F.count(F.lit(1)).alias("id_count"))
                   .where(F.col("id_count") > 1))
    return (pairs.join(reused, "uuid", "left_semi").groupBy("uuid")
                 .agg(F.count(F.lit(1)).alias("id_count"), F.sort_array(F.collect_list("id")).alias("ids")))


def address_quality_audit(raw_messages: DataFrame) -> DataFrame:
    """Rows per address column whose raw text is empty after cleaning, masked
    (contains x or X) or a list (contains a comma).  Six rows, zeros included."""
    aggs = []
    for c in ADDRESS_COLUMNS:
        text = F.col(c).cast("string")
        digits = F.regexp_replace(F.coalesce(text, F.lit("")), "[^0-9]", "")
        aggs += [F.count_if(digits == "").alias(f"{c}|empty"),
                 F.count_if(F.coalesce(text.contains("x") | text.contains("X"), F.lit(False))).alias(f"{c}|masked"),
                 F.count_if(F.coalesce(text.contains(","), F.lit(False))).alias(f"{c}|multiple")]
    wide = raw_messages.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(n.split("|")[0]).alias("column_name"), F.lit(n.split("|")[1]).alias("problem"),
                               F.col(f"`{n}`").alias("rows")) for n in wide.columns])
    return wide.select(F.explode(cells).alias("c")).select("c.column_name", "c.problem", "c.rows")


def null_profile(raw: DataFrame, table_name: str) -> DataFrame:
    """NULL count per column of a raw export, every column present, in order."""
    wide = raw.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(raw.columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                               F.col(f"c{i}").alias("null_count")) for i, c in enumerate(raw.columns)])
    return wide.select(F.explode(cells).alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", F.col("c.position").cast("int").alias("position"),
        "c.null_count")
