"""Near-duplicate documents: word-shingle similarity found by a multi-index Hamming join.

Every text gets a signature of SLOTS minimum hashes, sixteen bits each.  Two sets
of similarity s disagree in about (1 - s) * SLOTS slots.  Signatures are cut into
so many chunks that any two within the allowed distance agree, up to one slot,
in at least one chunk (pigeonhole).  Each chunk is therefore indexed once for
each slot left out, and texts that share an index entry are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from msgpulse.llm.blocks import in_block_pairs, runs
from msgpulse.llm.components import connected_components
from msgpulse.session import new_work_dir

SLOTS = 40
#: Chance that a pair exactly at the threshold exceeds the allowed distance.
MISSED = 1e-3
#: Rows of an index entry that are compared as one block; larger entries are cut into pairs of blocks.
BLOCK = 512
#: Keys of texts without an id start here, above any real id, so that they never name a group that has one.
NO_ID = 1 << 62

_MIX = np.random.default_rng(7).integers(1 << 62, 1 << 63, SLOTS, np.uint64) * np.uint64(2) + np.uint64(1)


def allowed_distance(percent: int) -> int:
    """Smallest distance that pairs at the threshold exceed with a chance of at most MISSED."""
    p, above, distance = 1 - percent / 100, 1.0, -1
    while above > MISSED:
        distance += 1
        above -= comb(SLOTS, distance) * p ** distance * (1 - p) ** (SLOTS - distance)
    return distance


def document_key(id_col: str, text_col: str) -> Column:
    """The id, or for rows without one a number made from the text."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID) + F.xxhash64(text_col).bitwiseAND(F.lit((1 << 60) - 1)))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    A-Z are lower-cased and words end at ASCII white space.  A shorter text has one run, all its words."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k:len(hashes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def signature(runs: np.ndarray) -> bytes:
    """Sixteen bits of the minimum of each of SLOTS hash functions over a set."""
    least = np.full(SLOTS, ~np.uint64(0))
    for at in range(0, len(runs), 1024):
        mixed = runs[at:at + 1024, None] * _MIX
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        least = np.minimum(least, mixed.min(axis=0))
    return (least >> np.uint64(20)).astype(np.uint16).tobytes()


def slots(signatures: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row of SLOTS numbers for each signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, SLOTS)


def with_signatures(rows: DataFrame, words: int) -> DataFrame:
    """(id, text) to (id, n_shingles, same, sig); ``same`` is equal for equal shingle sets and null for empty ones."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles(text.as_py(), words) for text in batch.column(1))
            rest = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), signature(s)) if len(s) else (0, None, None) for s in sets]
            columns = list(zip(*rest, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.binary(), pa.binary()), strict=True))], ["id", "n_shingles", "same", "sig"])

    return rows.mapInArrow(sign, "id long, n_shingles long, same binary, sig binary")


def chunk_ends(distance: int) -> list[int]:
    """Where chunks begin and end, so many that signatures within the distance differ in one slot at most of some chunk."""
    chunks = distance // 2 + 1
    return [SLOTS * k // chunks for k in range(chunks + 1)]


def index_entries(sig: str, distance: int) -> Column:
    """Array of index entries: for each chunk and each of its slots, a hash of the chunk without that slot."""
    cuts = chunk_ends(distance)
    return F.array(*(F.xxhash64(F.lit(slot), F.substring(sig, 2 * low + 1, 2 * (slot - low)), F.substring(sig, 2 * slot + 3, 2 * (high - slot - 1)))
                     for low, high in zip(cuts, cuts[1:]) for slot in range(low, high)))


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets reach the similarity."""
    shared = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(two) - shared)


def within_distance(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of fitting size whose signatures are within the allowed distance."""
    most = allowed_distance(percent)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = (slots(batch.column(2)) != slots(batch.column(3))).sum(axis=1) <= most
            yield batch.select([0, 1]).filter(pa.array(good))

    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("sig").alias("sig_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("sig").alias("sig_b")), "b")
            .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))
    return both.select("a", "b", "sig_a", "sig_b").mapInArrow(near, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, np.empty(0, np.uint64)
        for batch in batches:
            good = []
            for b, own, other in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                if b != last:
                    last, kept = b, shingles(other.as_py(), words)
                good.append(similar(shingles(own.as_py(), words), kept, percent))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("own")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b"))
    return both.select("a", "b", "own", "other").mapInArrow(compare, "a long, b long")


def partners(table: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For rows of a pair of blocks, the places of the rows to compare each with.

    These are of another group and of fitting size, within the signature distance,
    and share no earlier index entry, so that two texts meet in one entry only."""
    most = allowed_distance(percent)
    cuts = chunk_ends(most)
    chunk = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    group, size, own = (table.column(n).to_numpy() for n in ("group", "n_shingles", "own"))
    if group.min() == group.max():
        return
    sig, (i, j, slot) = slots(table.column("sig")), (table.column(n)[0].as_py() for n in ("i", "j", "slot"))
    one, two = np.flatnonzero(own == i), np.flatnonzero(own == j)
    for x in one:
        others = two[two > x] if i == j else two
        others = others[(group[others] != group[x])
                        & (100 * np.minimum(size[others], size[x]) >= percent * np.maximum(size[others], size[x]))]
        differs = sig[others] != sig[x]
        near = differs.sum(axis=1) <= most
        others, differs = others[near], differs[near]
        if len(others):
            agrees = np.add.reduceat(differs, cuts[:-1], axis=1, dtype=np.int16)[:, chunk] == differs
            others = others[agrees.argmax(axis=1) == slot]
        if len(others):
            yield x, others


def links_between_groups(entries: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all groups with similar texts in a common index entry.

    ``entries`` has key, slot, n (rows of the key), id, n_shingles, sig and group.  Keys
    with many rows are cut into blocks; each pair of blocks is compared apart.
    Signatures first tell which rows have a partner at all; only these get their
    texts and are compared in full.  A pair of blocks returns a link only where it joins
    two groups not yet joined there, so fewer links than rows, never all pairs."""
    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            found = np.zeros(len(table), bool)
            for x, others in partners(table, percent):
                found[x] = found[others] = True
            if found.any():
                yield from table.filter(pa.array(found)).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            ids, group = table.column("id").to_numpy(), table.column("group").to_numpy().copy()
            sets, links = [shingles(text.as_py(), words) for text in table.column("text")], []
            for x, others in partners(table, percent):
                for y in others:
                    if group[x] != group[y] and similar(sets[x], sets[y], percent):
                        links.append((ids[x], ids[y]))
                        group[group == group[y]] = group[x]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(ends, pa.int64()) for ends in zip(*links, strict=True)], ["a", "b"])

    blocks = in_block_pairs(entries, BLOCK)
    open_rows = blocks.mapInArrow(with_partner, blocks.schema)
    placed = open_rows.join(texts, "id").select(*blocks.columns, "text").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return placed.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by shingle-set similarity of at least ``percent`` per cent.

    Equal sets are one node from the start.  The rest happens in two passes over
    the index.  First every text is compared with the smallest id of each entry
    it is in, which joins large groups of copies without forming their pairs.
    Then entries that still hold several groups are compared pair by pair across
    groups, so no link between groups is lost.

    Texts without words (or null) have ``n_shingles`` 0 and link with nothing.
    Rows that share an id count as one document when linking.  Rows without an
    id get a key from their text; their ``component_id`` is null unless their group has an id.
    An empty table gives an empty result.  Returns the id, ``n_shingles``,
    ``component_id`` (smallest id reachable), ``kept`` (is that id) and ``document_key``."""
    spark = docs.sparkSession
    distance = allowed_distance(percent)
    rows = docs.select(document_key(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    folder = new_work_dir(spark, "near-duplicates")
    with_signatures(rows, words).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    (signed.where("same is not null").groupBy("same").agg(F.min(F.struct("id", "n_shingles", "sig")).alias("r"))
     .select("same", "r.*").write.parquet(f"{folder}/sets"))
    distinct = spark.read.parquet(f"{folder}/sets")
    entries = distinct.select("id", F.posexplode(index_entries("sig", distance)).alias("slot", "key"))
    hubs = (entries.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
            .where("hub < last").drop("last"))
    entries.join(hubs, "key").select("key", "slot", "n", "id", "hub").write.parquet(f"{folder}/entries")
    shared = spark.read.parquet(f"{folder}/entries")
    stars = shared.where("id > hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    within_distance(stars, distinct, percent).write.parquet(f"{folder}/stars")
    stars = spark.read.parquet(f"{folder}/stars")
    # Only texts that share an entry with another one are read again.
    rows.join(shared.select("id").distinct(), "id").dropDuplicates(["id"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    confirmed(stars, texts, words, percent).write.parquet(f"{folder}/links/pass=1")
    groups = connected_components(spark.read.parquet(f"{folder}/links/pass=1"))
    grouped = (shared.where("n > 2").join(groups, "id", "left")
               .select("key", "slot", "n", "id", F.coalesce("component", "id").alias("group")))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    open_rows = grouped.join(mixed, "key").join(distinct.select("id", "n_shingles", "sig"), "id")
    links_between_groups(open_rows, texts, words, percent).write.parquet(f"{folder}/links/pass=2")
    second = spark.read.parquet(f"{folder}/links/pass=2")
    linked = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(second))
    named = (distinct.select("same", "id").join(linked, "id", "left")
             .select("same", F.coalesce("component", "id").alias("component")))
    known = F.when(F.col("component") < NO_ID, F.col("component"))
    return (signed.withColumn("_join", F.coalesce("same", F.encode(F.col("id").cast("string"), "UTF-8")))
            .join(named.withColumnRenamed("same", "_join"), "_join", "left")
            .withColumn("component", F.coalesce("component", "id"))
            .select(F.when(F.col("id") < NO_ID, F.col("id")).alias(id_col), "n_shingles", known.alias("component_id"),
                    (F.col("id") == F.col("component")).alias("kept"), F.col("id").alias("document_key")))
