"""Bounded samples of labelled texts, for models that are fitted on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Parts into which a hash divides ids when a sample is drawn.
PARTS = 1 << 24


def agreed_labels(labels: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """(id, label) with one row per id; ids without a label or with contradicting ones are left out."""
    return (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"), F.max(label_col).cast("int").alias("_high"))
            .where("label = _high").drop("_high"))


def drawn(rows: DataFrame, at_most: int, key: str = "id") -> DataFrame:
    """All rows if there are at most ``at_most``, else about so many, drawn by a hash of the key."""
    share = at_most / max(rows.count(), at_most, 1)
    return rows.where(chosen(F.col(key), share))


def chosen(key: Column, share: float) -> Column:
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(PARTS)) < int(PARTS * share)


def labelled_texts(docs: DataFrame, labels: DataFrame, at_most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of about ``at_most`` labelled documents; their labels are few enough to send to every task."""
    few = F.broadcast(drawn(labels, at_most))
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .join(few, "id").select("text", "label"))
