"""Time expressions: parsing export text, intervals and calendar buckets.

Every function returns a Column and stays inside whole-stage codegen.  Times
are Spark TimestampType values; callers run the session in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from msgpulse.schemas import TIME_PATTERNS


def parse_time_sql(col: str, patterns=TIME_PATTERNS) -> str:
    """SQL text of ``parse_time`` for a named column."""
    quoted = "`" + col.replace("`", "``") + "`"
    literals = ["'" + p.replace("\\", "\\\\").replace("'", "\\'") + "'" for p in patterns]
    tries = ", ".join(f"try_to_timestamp(CAST({quoted} AS STRING), {lit})" for lit in literals)
    return f"coalesce({tries})"


def parse_time(col: Column | str, patterns=TIME_PATTERNS) -> Column:
    """Parse export time text; anything unreadable (junk, impossible dates,
    empty text, NULL) becomes NULL instead of raising.

    Accepted: 'yyyy-MM-dd HH:mm:ss' with an optional fraction of up to six
    digits (UTC); the same with 'T' and an offset ('Z' or +hh:mm), converted
    to UTC; 'M/d/yyyy H:mm:ss' (UTC).  Parsing is strict, so impossible dates
    such as February 30 give NULL."""
    if isinstance(col, str):
        return F.expr(parse_time_sql(col, patterns))
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(p)) for p in patterns])


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, with microsecond fractions; NULL if either is NULL."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)).cast("double") / F.lit(1_000_000.0)


def day_bucket(col: Column | str) -> Column:
    """Midnight (UTC) starting the day of the time, as a timestamp."""
    return F.date_trunc("day", F.col(col) if isinstance(col, str) else col)


def week_bucket(col: Column | str) -> Column:
    """Monday 00:00 UTC starting the week of the time."""
    return F.date_trunc("week", F.col(col) if isinstance(col, str) else col)


def month_bucket(col: Column | str) -> Column:
    """First day 00:00 UTC of the month of the time."""
    return F.date_trunc("month", F.col(col) if isinstance(col, str) else col)


def engagement_deadline(col: Column | str, days: int = 7) -> Column:
    """Time plus the engagement interval (whole days)."""
    c = F.col(col) if isinstance(col, str) else col
    return c + F.make_dt_interval(F.lit(days))


def time_bucket(col: Column | str, width_seconds: float) -> Column:
    """Index of the fixed-width time bucket holding the time: floor(t / width).

    Exact integer arithmetic on microseconds, so bucket edges never drift and
    times before 1970 still round down."""
    c = F.col(col) if isinstance(col, str) else col
    width = int(round(width_seconds * 1_000_000))
    micros = F.unix_micros(c)
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")


def trailing_range(as_of, days: int = 30) -> tuple[_dt.datetime, _dt.datetime]:
    """[as_of - days, as_of) at UTC midnights, for a date or datetime as_of."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of[:10])
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    end = _dt.datetime(as_of.year, as_of.month, as_of.day)
    return end - _dt.timedelta(days=days), end
