"""Column expressions used across the library; all are built-in Spark functions."""

from msgpulse.functions.text import clean_address, deleted_flag, null_tokens_to_null
from msgpulse.functions.time import (
    day_bucket, engagement_deadline, parse_time, seconds_between, time_bucket,
    trailing_range, week_bucket, month_bucket,
)

__all__ = [
    "clean_address", "deleted_flag", "null_tokens_to_null", "day_bucket",
    "engagement_deadline", "parse_time", "seconds_between", "time_bucket",
    "trailing_range", "week_bucket", "month_bucket",
]
