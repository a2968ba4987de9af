"""Cleaning of raw exports into typed rows ("message cleaning", "status cleaning").

One output row per input row; repeated rows are kept.  Pure projections, so
cleaning fuses into the scan stage and adds no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgpulse.functions.text import clean_address, deleted_flag
from msgpulse.functions.time import parse_time
from msgpulse.schemas import (
    ADDRESS_COLUMNS, MESSAGE_COLUMNS, MESSAGE_TIME_COLUMNS, STATUS_COLUMNS,
    STATUS_TIME_COLUMNS,
)


def clean_messages(raw: DataFrame) -> DataFrame:
    """Typed messages: times parsed to UTC, addresses reduced to digits,
    is_deleted made a non-NULL boolean; other text unchanged."""
    out = []
    for c in MESSAGE_COLUMNS:
        if c == "id":
            out.append(F.col(c).cast("long").alias(c))
        elif c in MESSAGE_TIME_COLUMNS:
            out.append(parse_time(c).alias(c))
        elif c in ADDRESS_COLUMNS:
            out.append(clean_address(c).alias(c))
        elif c == "is_deleted":
            out.append(deleted_flag(c).alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return raw.select(*out)


def clean_statuses(raw: DataFrame) -> DataFrame:
    """Typed statuses: the three time columns parsed; status text unchanged."""
    out = []
    for c in STATUS_COLUMNS:
        if c in ("id", "message_id", "number_id"):
            out.append(F.col(c).cast("long").alias(c))
        elif c in STATUS_TIME_COLUMNS:
            out.append(parse_time(c).alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return raw.select(*out)


def unparsable_time_values(raw: DataFrame, table_name: str, time_columns) -> DataFrame:
    """Time values that carry text yet do not parse: one row per row and column.

    The per-row values are packed into an array and exploded, so the job is a
    single narrow pass with no shuffle."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"))
        for c in time_columns
    ])
    return (raw.select(F.col("id").cast("long").alias("id"), F.explode(entries).alias("e"))
               .select("id", "e.column_name", "e.raw_value")
               .where(F.col("raw_value").isNotNull()
                      & (F.trim(F.col("raw_value")) != F.lit(""))
                      & parse_time("raw_value").isNull())
               .select(F.lit(table_name).alias("table_name"), "id", "column_name", "raw_value"))
