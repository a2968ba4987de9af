"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read again as the next one's documents, so
a lost executor costs part of one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from msgpulse.llm import mixing, neardup, packing, pii, toxicity
from msgpulse.llm.queries import DECIDED, LANGUAGE_TARGETS, SEQUENCE_LENGTH, read
from msgpulse.llm.training import agreed_labels
from msgpulse.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, doesn't reject."""
    model = toxicity.train_toxicity(docs, agreed_labels(read(spark, sf_dir, "labels"), "toxic"))
    return toxicity.score_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < DECIDED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its runs of five words."""
    found = neardup.near_duplicates(docs, words=5, percent=80)
    kept = found.where("kept").select(F.col("document_key").alias("_key"))
    keyed = docs.withColumn("_key", neardup.document_key("doc_id", "text"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    redacted = pii.redact(docs, pii.train_judge(spark))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the languages reach their target shares of tokens."""
    rates = mixing.mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS)
    times = rates.select(F.col("doc_id").alias("_id"), "copies").dropDuplicates(["_id"])
    return (docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 1024 tokens."""
    return packing.pack(packing.token_pieces(docs, length=SEQUENCE_LENGTH), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed pieces."""
    docs, folder = read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
