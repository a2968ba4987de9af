"""Shared inputs of the jobs: cleaned exports, staging relations and the mart.

Each function only declares a plan; nothing is computed until an action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgpulse.operators.cleaning import clean_messages, clean_statuses
from msgpulse.operators.dedup import staging_messages
from msgpulse.operators.marts import dim_messages, statuses_of_kept
from msgpulse.operators.statuses import staging_statuses
from msgpulse.session import ensure_utc, export_path
from msgpulse.sources.exports import read_checked_export

def loaded_messages(spark: SparkSession, base_dir: str, table: str = "messages") -> DataFrame:
    """The messages export after the header check and message cleaning."""
    ensure_utc(spark)
    return clean_messages(read_checked_export(spark, base_dir, table))


def loaded_statuses(spark: SparkSession, base_dir: str, table: str = "statuses") -> DataFrame:
    """The statuses export after the header check and status cleaning."""
    ensure_utc(spark)
    return clean_statuses(read_checked_export(spark, base_dir, table))


def staged_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging_messages(loaded_messages(spark, base_dir))


def staged_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging_statuses(loaded_statuses(spark, base_dir))


def mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """dim_messages over the exports in ``base_dir``."""
    return dim_messages(staged_messages(spark, base_dir), staged_statuses(spark, base_dir))


def status_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """statuses_of_kept over the exports in ``base_dir``."""
    return statuses_of_kept(staged_statuses(spark, base_dir), staged_messages(spark, base_dir))
