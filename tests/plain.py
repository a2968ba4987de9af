"""The message mart and its daily figures worked out row by row in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from msgpulse.schemas import DIM_MESSAGE_COLUMNS

KNOWN = {"sent", "delivered", "read", "failed", "deleted", None}


def _nulls_first(value):
    return value is not None, value if value is not None else 0


def mart(exports, one_row=False):
    """Mart rows as dicts, from cleaned (messages, statuses) exports in the order they were loaded."""
    events, groups = defaultdict(list), defaultdict(list)
    for load, (messages, statuses) in enumerate(exports):
        for m in messages.collect():
            groups[m.content].append((load, m))
        for s in statuses.collect():
            if s.uuid is not None and s.status in KNOWN and s.message_uuid is not None and s.timestamp is not None:
                events[s.message_uuid].append((s.timestamp, s.status))
    out = []
    for rows in groups.values():
        timed = [r for r in rows if r[1].inserted_at is not None]
        timed.sort(key=lambda r: (r[1].inserted_at, *map(_nulls_first, (r[1].id, r[1].uuid)), r[0], _nulls_first(r[1].updated_at)))
        times = [m.inserted_at for _, m in timed]
        kept = [m for (_, m), before in zip(timed, [dt.datetime.min, *times], strict=False) if m.inserted_at - before >= dt.timedelta(minutes=1)]
        for m in kept + [m for _, m in rows if m.inserted_at is None]:
            latest = _latest(events.get(m.uuid, []))
            if one_row:
                latest = sorted(latest, key=lambda e: _nulls_first(e[1]))[-1:]
            for time, status in latest or [(None, None)]:
                out.append(m.asDict() | {"last_status": status or "unknown", "last_status_timestamp": time or m.updated_at})
    return out


def _latest(events):
    newest = max((time for time, _ in events), default=None)
    return [e for e in events if e[0] == newest]


def bag_rows(rows):
    return [tuple(r[c] for c in DIM_MESSAGE_COLUMNS) for r in rows]


def users_per_day(rows, time, address, start, end):
    """Distinct addresses by day, as sorted (day, number) pairs."""
    days = defaultdict(set)
    for r in rows:
        if r[time] is not None and start <= r[time] < end:
            days[r[time].replace(hour=0, minute=0, second=0, microsecond=0)].add(r[address])
    return sorted((day, len(users)) for day, users in days.items())


def engaged(rows):
    week = dt.timedelta(days=7)
    return [r for r in rows if r["last_status"] == "read" and r["inserted_at"] is not None
            and r["inserted_at"] <= r["last_status_timestamp"] < r["inserted_at"] + week]
