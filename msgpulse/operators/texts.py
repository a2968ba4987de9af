"""Short keys that stand for message texts.

Questions about equal texts need to know only which rows share one.  A key of 16 bytes
tells that, so long texts stay out of shuffles and sorts and are looked up at the end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(column: str = "content") -> Column:
    """The first half of the text's SHA-256 digest; NULL for NULL."""
    return F.substring(F.unhex(F.sha2(F.col(column), 256)), 1, 16)


def texts_by_key(rows: DataFrame, column: str = "content") -> DataFrame:
    """Each text once, with its key."""
    return rows.where(F.col(column).isNotNull()).select(text_key(column).alias("text_key"), column).distinct()


def with_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds the texts to rows that have only their keys."""
    return rows.join(texts, "text_key", "left")
