"""The golden edge-case fixture: 17 messages and 15 statuses, already cleaned.

All rows are made up for the tests; each one exercises one rule (see ``why``)."""

from __future__ import annotations

import datetime as dt

from msgpulse.schemas import MESSAGE_SCHEMA, STATUS_SCHEMA

# id, uuid, content, direction, from, to, inserted_at, why
MESSAGES = [
    (1, "m1", "hi", "inbound", "111", "900", "2024-01-01 10:00:00", "first of its content"),
    (2, "m2", "hi", "inbound", "222", "900", "2024-01-01 10:00:40", "duplicate although the sender differs"),
    (3, "m3", "hi", "inbound", "111", "900", "2024-01-01 10:01:20", "chain: 80 s after 1, 40 s after 2"),
    (4, "m4", "hi", "inbound", "333", "900", "2024-01-01 10:02:20", "exactly 60 s so kept; deleted"),
    (5, "m5", None, "inbound", "", "900", "2024-01-02 00:00:00.900", "empty address counts as a user"),
    (6, "m6", None, "inbound", "444", "900", "2024-01-02 00:01:00.100", "NULL contents match; gap 59.2 s"),
    (7, "m7", "tip", "outbound", "900", "111", "2024-01-02 09:00:00", "survivor of a bulk send"),
    (8, "m8", "tip", "outbound", "900", "222", "2024-01-02 09:00:00", "time tie broken by id"),
    (9, "m9", "tip", "outbound", "900", "333", "2024-01-02 09:00:04", "second gap under 5 s"),
    (10, "m10", "a", "outbound", "900", "222", "2024-01-03 09:00:00", "two statuses tie for latest"),
    (11, "m11", "b", "outbound", "900", "333", "2024-01-03 10:00:00", "read at exactly 7 days"),
    (12, "m12", "c", "outbound", "900", "444", "2024-01-03 11:00:00", "latest status is NULL"),
    (13, "m13", "d", "outbound", "900", "555", "2024-01-03 12:00:00", "only status has no timestamp"),
    (14, "m14", "e", "outbound", "900", "666", "2024-01-03 13:00:00", "read before it was inserted"),
    (15, "m15", "hi", "inbound", "777", "900", None, "in the totals but in no date range"),
    (16, "m16", "Hi", "inbound", "111", "900", "2024-01-04 00:00:00", "on the exclusive range end"),
    (17, "m17", "Hi", "inbound", "111", "900", "2024-01-04 00:00:01", "one close pair is not a burst"),
]

# id, uuid, message_uuid, status, timestamp, why
STATUSES = [
    (1, "s1", "m7", "sent", "2024-01-02 09:00:01", "superseded"),
    (2, "s2", "m7", "read", "2024-01-02 09:05:00", "latest valid"),
    (3, "s3", "m7", "queued", "2024-01-02 09:06:00", "invalid value"),
    (4, None, "m7", "failed", "2024-01-02 09:07:00", "invalid: no uuid"),
    (5, "s5", "m8", "read", "2024-01-02 09:05:00", "belongs to a duplicate"),
    (6, "s6", "m10", "delivered", "2024-01-03 09:00:00", "tie"),
    (7, "s7", "m10", "read", "2024-01-03 09:00:00", "tie; zero delay is engaged"),
    (8, "s8", "m11", "read", "2024-01-10 10:00:00", "not engaged"),
    (9, "s9", "m12", "sent", "2024-01-03 11:00:01", "superseded by a NULL status"),
    (10, "s10", "m12", None, "2024-01-03 11:00:02", "NULL status is valid"),
    (11, "s11", "m13", "failed", None, "valid but never latest"),
    (12, "s12", "m14", "read", "2024-01-03 12:59:59", "not engaged"),
    (13, "s13", "m99", "deleted", "2024-01-03 14:00:00", "orphan"),
    (14, "s14", "m11", "READ", "2024-01-11 00:00:00", "invalid: case matters"),
    (15, "s15", None, "sent", "2024-01-03 15:00:00", "valid but joins nothing"),
]

START, END = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 4)


def _ts(text):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def messages(spark):
    rows = []
    for mid, uuid, content, direction, frm, to, ins, _why in MESSAGES:
        t = _ts(ins)
        upd = t + dt.timedelta(hours=1) if t else _ts("2024-01-05 00:00:00")
        if mid == 13:
            upd = _ts("2024-01-03 13:00:00")
        rows.append((mid, "text", to, None, content, "user", direction, f"ext-{mid}", t, frm, mid == 4,
                     "failed", t, content, "whatsapp", uuid, t, upd))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def statuses(spark):
    rows = [(sid, status, _ts(ts), uuid, muuid, None, 1, _ts(ts), _ts(ts))
            for sid, uuid, muuid, status, ts, _why in STATUSES]
    return spark.createDataFrame(rows, STATUS_SCHEMA)
