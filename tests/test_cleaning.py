"""Cleaning rules for raw export text, CSV reading and header checks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from msgpulse.functions.text import clean_address, deleted_flag
from msgpulse.functions.time import parse_time
from msgpulse.schemas import MESSAGE_COLUMNS, RAW_MESSAGE_SCHEMA
from msgpulse.sources.csv import read_csv, read_csv_exact, write_csv
from msgpulse.sources.exports import HeaderMismatch, check_columns, header_verdicts


def test_addresses(spark):
    rows = [("+91-98xx76",), ('["12x3", "45"]',), ("007",), (None,), ("abc",), ("nan",)]
    df = spark.createDataFrame(rows, "a string")
    assert [r[0] for r in df.select(clean_address("a")).collect()] == ["919876", "12345", "007", "", "", ""]


def test_times(spark):
    rows = [("2024-01-02 03:04:05.678",), ("2024-01-02T03:04:05+05:30",), ("1/2/2024 3:04:05",),
            ("garbage",), ("2024-02-30 00:00:00",), ("",), (None,), ("2025-03-01T10:00:00Z",),
            ("0000-00-00 00:00:00",), ("13/45/2025 25:61:00",), ("#VALUE!",), ("NaT",)]
    df = spark.createDataFrame(rows, "t string")
    got = [None if r[0] is None else str(r[0]) for r in df.select(parse_time("t")).collect()]
    assert got == ["2024-01-02 03:04:05.678000", "2024-01-01 21:34:05", "2024-01-02 03:04:05",
                   None, None, None, None, "2025-03-01 10:00:00", None, None, None, None]


def test_deleted_flag(spark):
    df = spark.createDataFrame([("TRUE",), ("false",), (None,), ("",), (" True ",), ("False",)], "d string")
    assert [r[0] for r in df.select(deleted_flag("d")).collect()] == [True, False, False, False, True, False]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_MESSAGE_SCHEMA)


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up message texts holding the characters CSV quoting must survive.
    tricky = ['say "hi", ok', "line1\nline2", "  padded  ", "", "NA", "null", "é✓ नमस्ते", "\r\n", '"']
    rows = [(i,) + tuple(tricky[(i + j) % len(tricky)] if j % 3 else None for j in range(17))
            for i in range(len(tricky))]
    df = _raw(spark, rows)
    path = tempfile.mkdtemp(prefix="csv-rt-")
    write_csv(df, path)
    back = read_csv_exact(spark, path, ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                                 for f in RAW_MESSAGE_SCHEMA.fields))
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_missing_tokens_become_null(spark):
    rows = [(1,) + ("NA",) * 17, (2,) + ("N/A",) * 17, (3,) + ("null",) * 17, (4,) + ("NaN",) * 17,
            (5,) + ("",) * 17, (6,) + ("x",) * 17]
    path = tempfile.mkdtemp(prefix="csv-na-")
    write_csv(_raw(spark, rows), path)
    back = read_csv(spark, path, ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                           for f in RAW_MESSAGE_SCHEMA.fields))
    got = {r.id: r.content for r in back.collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: None, 6: "x"}


def test_csv_header_checked_in_every_file(spark):
    path = tempfile.mkdtemp(prefix="csv-hdr-")
    good = _raw(spark, [(1,) + ("a",) * 17])
    write_csv(good, os.path.join(path, "one"))
    write_csv(good.withColumnRenamed("content", "Content"), os.path.join(path, "two"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_MESSAGE_SCHEMA.fields)
    with pytest.raises(HeaderMismatch):
        read_csv(spark, os.path.join(path, "*"), schema)
    assert read_csv(spark, os.path.join(path, "one"), schema).count() == 1


@pytest.mark.parametrize("change", ["missing", "added", "renamed", "recased", "swapped"])
def test_header_check_rejects(spark, change):
    cols = list(MESSAGE_COLUMNS)
    if change == "missing":
        cols = cols[:-1]
    elif change == "added":
        cols = cols + ["notes"]
    elif change == "renamed":
        cols[4] = "body"
    elif change == "recased":
        cols[0] = "ID"
    else:
        cols[1], cols[2] = cols[2], cols[1]
    df = spark.createDataFrame([tuple("x" for _ in cols)], ", ".join(f"`{c}` string" for c in cols))
    with pytest.raises(HeaderMismatch):
        check_columns(df, MESSAGE_COLUMNS)


def test_header_verdicts(spark):
    expected = list(MESSAGE_COLUMNS)
    files = spark.createDataFrame(
        [("a", "messages", expected), ("b", "messages", ["﻿id"] + expected[1:]),
         ("c", "messages", expected + ["Unnamed: 0"]), ("d", "messages", expected[:-1]),
         ("e", "statuses", ["id", "status", "timestamp", "uuid", "message_uuid", "message_id", "number_id",
                            "inserted_at", "updated_at"])],
        "file_name string, kind string, header array<string>")
    got = {r.file_name: (r.accepted, r.problem_count) for r in header_verdicts(files).collect()}
    assert got == {"a": (True, 0), "b": (False, 1), "c": (False, 1), "d": (False, 1), "e": (True, 0)}
    assert F is not None
