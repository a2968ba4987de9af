"""The corpus pipeline, stage by stage, and both classifiers on Spark, over documents made up here.

Insults and addresses in this file are invented for the tests."""

import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from msgpulse.llm import quality, toxicity

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 6)) for _ in range(500)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n):
    return " ".join(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def folder(spark):
    """300 documents: every fifth toxic and every second of those labelled; copies, null and empty texts, and an address."""
    texts = [prose(60) + (" you blockhead" if i % 5 == 0 else "") for i in range(300)]
    texts[1], texts[2], texts[3], texts[4], texts[6] = texts[299], texts[299] + " end", None, "", f"write to someone@example.com {prose(30)}"
    rows = [(i, t, "en" if i % 3 else "de", "web", len(t or "")) for i, t in enumerate(texts)]
    path = tempfile.mkdtemp(prefix="msgpulse-corpus-")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300) if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_toxic_documents_go_and_others_stay(spark, docs, folder):
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 5}


def test_one_document_of_each_group_stays(spark, docs, folder):
    ids = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()}
    assert ids == set(range(300)) - {2, 299}
    repeated = docs.where("doc_id < 20").unionByName(docs.where("doc_id < 20"))
    assert corpus_pipeline.drop_near_duplicates(spark, repeated, folder).count() == 19


def test_addresses_are_covered_and_other_texts_stay(spark, docs, folder):
    before = {r.doc_id: r.text for r in docs.collect()}
    after = corpus_pipeline.redact_personal_data(spark, docs, folder).collect()
    assert {r.doc_id for r in after if r.text != before[r.doc_id]} == {6}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in after)


def test_languages_reach_their_targets(spark, docs, folder):
    mixed = Counter(r.lang for r in corpus_pipeline.mix_languages(spark, docs, folder).collect())
    assert set(mixed) == {"en", "de"} and min(mixed.values()) >= 100


def test_packed_pieces_hold_every_document(spark, docs, folder):
    rows = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    used = Counter()
    for r in rows:
        used[r.sequence_id] += r.length
    assert {r.doc_id for r in rows} == set(range(300)) and max(used.values()) <= 1024
    first_fit = []  # the longest piece first, each into the first sequence that has room
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, n in enumerate(first_fit) if n + length <= 1024), None)
        if at is None:
            first_fit.append(length)
        else:
            first_fit[at] += length
    assert len(used) <= len(first_fit)


def test_stages_work_on_an_empty_table(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_classifiers_on_spark(spark, docs):
    """Scores follow the label, for texts that weren't learned from; null and empty texts have a score too."""
    labels = docs.where("doc_id % 2 = 0").select(F.col("doc_id").alias("id"), (F.col("doc_id") % 5 == 0).cast("int").alias("label"))
    rows = toxicity.score_toxicity(docs.where("doc_id % 2 = 1"), toxicity.train_toxicity(docs, labels)).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in rows) and len(rows) == 150

    junk = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 1, F.replace("text", F.lit(" "), F.lit(" ## "))).otherwise(F.col("text")))
    good = junk.where("doc_id % 4 = 0").select(F.col("doc_id").alias("id"), F.lit(1).alias("label"))
    found = quality.score_quality(junk, quality.train_quality(junk, good)).where("length(text) > 0").collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 4 != 1) for r in found]) > 0.97
    assert {r.score for r in quality.score_quality(junk, quality.train_quality(junk, good.limit(0))).collect()} == {0.5}
