"""Column lists, types and fixed values shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of a messages export, in the order the loader requires.
MESSAGE_COLUMNS = (
    "id", "message_type", "masked_addressees", "masked_author", "content",
    "author_type", "direction", "external_id", "external_timestamp",
    "masked_from_addr", "is_deleted", "last_status", "last_status_timestamp",
    "rendered_content", "source_type", "uuid", "inserted_at", "updated_at",
)

# Column names of a statuses export, in the order the loader requires.
STATUS_COLUMNS = (
    "id", "status", "timestamp", "uuid", "message_uuid", "message_id",
    "number_id", "inserted_at", "updated_at",
)

MESSAGE_TIME_COLUMNS = ("external_timestamp", "last_status_timestamp", "inserted_at", "updated_at")
STATUS_TIME_COLUMNS = ("timestamp", "inserted_at", "updated_at")
ADDRESS_COLUMNS = ("masked_from_addr", "masked_addressees")

# Delivery status values accepted by staging; matching is exact (case and spaces count).
ALLOWED_STATUSES = ("sent", "delivered", "read", "failed", "deleted")

# Whole-field texts that a CSV export uses for a missing value.
NA_TOKENS = ("", "NA", "N/A", "null", "NaN")

# Accepted time text layouts, as Spark datetime patterns: plain UTC time with an
# optional fraction, ISO time with 'T' and an offset, and month-first US time.
TIME_PATTERNS = (
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "M/d/yyyy H:mm:ss",
)

_MESSAGE_TYPES = {
    "id": T.LongType(),
    "external_timestamp": T.TimestampType(),
    "is_deleted": T.BooleanType(),
    "last_status_timestamp": T.TimestampType(),
    "inserted_at": T.TimestampType(),
    "updated_at": T.TimestampType(),
}
_STATUS_TYPES = {
    "id": T.LongType(),
    "timestamp": T.TimestampType(),
    "message_id": T.LongType(),
    "number_id": T.LongType(),
    "inserted_at": T.TimestampType(),
    "updated_at": T.TimestampType(),
}


def _struct(columns, types) -> T.StructType:
    return T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in columns])


# Cleaned (typed) layouts.
MESSAGE_SCHEMA = _struct(MESSAGE_COLUMNS, _MESSAGE_TYPES)
STATUS_SCHEMA = _struct(STATUS_COLUMNS, _STATUS_TYPES)

# Raw layouts: ids as bigint, everything else as text, as exports arrive.
RAW_MESSAGE_SCHEMA = _struct(MESSAGE_COLUMNS, {"id": T.LongType()})
RAW_STATUS_SCHEMA = _struct(STATUS_COLUMNS, {"id": T.LongType(), "message_id": T.LongType(),
                                             "number_id": T.LongType()})

# staging_messages: the message columns with the stale status pair moved after
# uuid, then the duplicate flag.
STAGING_MESSAGE_COLUMNS = (
    "id", "message_type", "masked_addressees", "masked_author", "content",
    "author_type", "direction", "external_id", "external_timestamp",
    "masked_from_addr", "is_deleted", "rendered_content", "source_type", "uuid",
    "last_status", "last_status_timestamp", "inserted_at", "updated_at", "is_duplicate",
)

# dim_messages has the staging layout without the flag; both status columns
# are recomputed from the statuses.
DIM_MESSAGE_COLUMNS = STAGING_MESSAGE_COLUMNS[:-1]

STAGING_STATUS_COLUMNS = (
    "id", "status", "timestamp", "uuid", "message_uuid", "number_id",
    "inserted_at", "updated_at", "validation_status",
)

USER_MESSAGE_COLUMNS = (
    "id", "message_type", "content", "direction", "external_timestamp",
    "masked_from_addr", "is_deleted", "last_status", "last_status_timestamp",
    "inserted_at", "updated_at",
)
