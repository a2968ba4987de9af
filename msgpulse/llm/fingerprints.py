"""Lempel-Ziv phrase fingerprints: how much of two texts the same dictionary would compress.

A text is parsed into dictionary phrases (each the shortest piece not seen
before in that text).  Texts built from the same material share many phrases,
so the overlap of their phrase sets is a compression-like similarity.  The
fingerprint keeps the smallest hashes of the set, which estimate that overlap.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from msgpulse.llm.order import in_id_ranges

#: Hashes kept per text: the standard error of a likeness is at most 0.5 / sqrt(128), about 0.04.
KEPT = 128


def phrases(text: str, seen: set[str], start: int = 0, at: int = 0) -> tuple[list[str], int]:
    """Parses text[at:] with the phrases already seen; the open phrase began at ``start``.

    Returns the new phrases and where the phrase still open at the end began."""
    new = []
    for end in range(at + 1, len(text) + 1):
        piece = text[start:end]
        if piece not in seen:
            seen.add(piece)
            new.append(piece)
            start = end
    return new, start


def smallest(found: list[str]) -> np.ndarray:
    """The smallest distinct 32-bit hashes of phrases, in order."""
    hashes = np.unique(np.fromiter((xxhash.xxh3_64_intdigest(p.encode("utf-8", "replace")) >> 32 for p in found), np.uint32, len(found)))
    return hashes[:KEPT]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.union1d(a, b)[:KEPT]


def encoded(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases in common, 0 to 1; two empty texts are alike."""
    both = merged(a, b)
    if not len(both):
        return 1.0
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def fingerprint(text: str) -> np.ndarray:
    """The smallest phrase hashes of one text.  A last piece that repeats an earlier phrase adds nothing."""
    return smallest(phrases(text, set())[0])


def with_replaced_end(text: str, following: str) -> tuple[np.ndarray, np.ndarray, str]:
    """Fingerprints of a text and of its edited form, and that form.

    The edited form has the last half (rounded down) replaced by as many
    characters from the start of ``following``.  The shared first half is parsed once."""
    half = len(text) - len(text) // 2
    edited = text[:half] + following[:len(text) // 2]
    seen: set[str] = set()
    first, start = phrases(text[:half], seen)
    shared = smallest(first)
    again = set(seen)
    rest, _ = phrases(text, seen, start, half)
    new_rest, _ = phrases(edited, again, start, half)
    return merged(shared, smallest(rest)), merged(shared, smallest(new_rest)), edited


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints every text, its edited form, and compares both with each other and the next document.

    The edited form takes its second half from the document with the next
    larger id (the last takes from the first).  Rows without an id keep only
    their first half and have ``near_next`` 0.  Rows that repeat an id follow
    one another, ordered by text.  A null text counts as empty; an empty table gives an empty result.
    Other columns are ignored.  Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = f"{id_col} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [part.split()[0] for part in schema.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = waiting = None  # the row that needs its successor's text; the one that needs its fingerprint
        done = False
        for batch in batches:
            out = []
            for key, text, is_next in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if is_next is None:
                    own, edited, new = with_replaced_end(text, "")
                    out.append(result(None, text, own, edited, new, 0.0))
                    continue
                if done:
                    continue
                if before is not None:
                    own, edited, new = with_replaced_end(before[1], text)
                    if waiting is not None:
                        out.append(result(*waiting, likeness(waiting[2], own)))
                    waiting = (*before, own, edited, new)
                before = (key, text)
                if is_next:
                    if waiting is not None:
                        out.append(result(*waiting, likeness(waiting[2], fingerprint(text))))
                    done = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 7,
                 [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()], strict=True)], names)

    def result(key, text, own, edited, new, near_next):
        return (key, len(text), hashlib.sha256(new.encode()).hexdigest(), encoded(own), encoded(edited),
                likeness(own, edited), near_next)

    return in_id_ranges(rows, "id", "text").mapInArrow(compare, schema)
