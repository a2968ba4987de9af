"""Packing tokenized documents into sequences of fixed length with least slack.

How many pieces there are of each length says all that packing needs, and that
is a table of at most one row per length, whatever the size of the corpus.  For
one sequence at a time, a subset-sum search over the lengths left finds the
combination that fills it best; the same combination is then used as often as
its lengths last.  Pieces take their places by their rank among those of equal length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from msgpulse.session import new_work_dir

#: How the tokenizer's texts are split before byte pairs are merged.
#: Its search steps back through white space, which fails on a run of about a million characters.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts with so much white space in a row are left to the slower tokenizers library, which gives equal ids.
RUN = re.compile(r"\s{100000}")


def vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and ids of a byte-level BPE vocabulary file (JSON), and its added tokens, which texts hold as they are.

    The file writes every byte as one printable character: printable bytes as
    themselves, the others as the characters from 256 on."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    added = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    return {bytes(map(byte.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in added}, added


def token_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenizes whole texts, adds ``end_id`` and cuts those longer than ``length``.

    The first piece of a cut text may be shorter, all others are full.
    ``tokenizer`` is the path of a byte-level BPE vocabulary file that every
    machine has; by default byte_bpe_50k.json in the folder TOKENIZER_DIR.
    A null text is empty and gives one piece, the end token.  Returns the id,
    ``piece``, ``start`` (ids of the document before it), ``length`` and ``ids_crc32``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    names = [id_col, "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, added = vocabulary(path)
        coder = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        slow = cache(lambda: Tokenizer.from_file(path))

        def encoded(text: str) -> np.ndarray:
            if len(text) >= 100_000 and RUN.search(text):
                return np.array(slow().encode(text, add_special_tokens=False).ids, np.uint32)
            return coder.encode_to_numpy(text, allowed_special="all")

        for batch in batches:
            out: list[tuple] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoded(text.as_py() or ""), end_id).astype("<u4")
                ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
                starts = [0, *ends][:-1]
                out += ((key, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(starts, ends, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out, strict=True) if out else [[]] * 5, [pa.int64(), pa.int32(), *[pa.int64()] * 3], strict=True)], names)

    return (docs.select(F.col(id_col).cast("long").alias(id_col), text_col)
            .mapInArrow(cut, f"{id_col} long, piece int, start long, length long, ids_crc32 long"))


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The combination of available lengths with the largest sum up to ``room``, as (length, times).

    Bit s of a state says that the lengths so far can sum to s."""
    states, reached = [], 1
    mask = (1 << (room + 1)) - 1
    for size in sorted(counts, reverse=True):
        before, left, step = reached, min(counts[size], room // size), 1
        while left:  # 1, 2, 4, ... copies at once reach every number of copies
            take = min(step, left)
            reached |= (reached << (size * take)) & mask
            left, step = left - take, step * 2
        states.append((size, before))
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for size, before in reversed(states):
        times = 0
        while not before >> total & 1:
            total, times = total - size, times + 1
        if times:
            chosen.append((size, times))
    return chosen


def plan_sequences(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: rows of (length, first rank, end rank, first sequence, times, offset).

    Each sequence takes the longest piece left and the fullest combination beside it."""
    counts = {k: v for k, v in counts.items() if v}
    used, rows, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        rest = fullest({k: v for k, v in counts.items() if v and k <= length - longest}, length - longest)
        counts[longest] += 1
        parts = dict(rest)
        parts[longest] = parts.get(longest, 0) + 1
        repeats, offset = min(counts[k] // n for k, n in parts.items()), 0
        for size, times in sorted(parts.items(), reverse=True):
            rows.append((size, used[size], used[size] + repeats * times, sequence, times, offset))
            used[size] += repeats * times
            counts[size] -= repeats * times
            offset += size * times
            if not counts[size]:
                del counts[size]
        sequence += repeats
    return rows


def pack(pieces: DataFrame, length: int = 1024, id_col: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of up to ``length`` tokens; sequences have no gaps before their end.

    ``pieces`` has the id, ``piece`` and ``length``.  It is stored first, so each
    text is tokenized once.  Ranks among equal lengths are counted within hashed
    parts and then shifted by the parts before, so a very common length is spread
    over many tasks.  An empty table gives an empty result."""
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_work_dir(spark, "packing")
    pieces.withColumn("_part", F.pmod(F.xxhash64(id_col, "piece"), F.lit(parts)).cast("int")).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    sizes = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("n")).collect()}
    # At most one combination ends per length, so the plan has a bounded number of rows.
    places = spark.createDataFrame(plan_sequences(counts, length), "length long, low long, high long, first long, times long, at long")
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy(id_col, "piece")) - 1
    ranked = pieces.withColumn("_rank", rank).join(shifts, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("shift"))
    turn = F.col("_rank") - F.col("low")
    return (ranked.join(F.broadcast(places), "length").where("_rank >= low and _rank < high")
            .withColumn("sequence_id", F.col("first") + F.floor(turn / F.col("times")))
            .withColumn("offset", F.col("at") + F.pmod(turn, F.col("times")) * F.col("length"))
            .select(*(c for c in pieces.columns if c != "_part"), "sequence_id", "offset"))
