"""The text operators applied to a folder of tables, each with the settings for production.

Every function takes (spark, base_dir), where base_dir holds the tables as <name>.parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from msgpulse.llm import chat, fingerprints, merkle, mixing, neardup, packing, pii, quality, topk, toxicity, urls, vectors, whitening
from msgpulse.llm.training import agreed_labels
from msgpulse.session import export_path, new_work_dir

SEQUENCE_LENGTH = 1024
#: A text counts as good, or as toxic, from this score on.
DECIDED = 0.7
#: Host rules of the crawl: (verdict, host, path).
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
#: Share of all tokens that each language should have.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(export_path(base_dir, table))


def fold(doc_id: str, folds: int) -> Column:
    """A stable part of all documents, from the id written as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrase fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_edits(read(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out to measure it."""
    docs = read(spark, base_dir, "documents")
    labels = agreed_labels(read(spark, base_dir, "labels"), "quality").where(fold("id", 4) != 2)
    model = quality.train_quality(docs.where(fold("doc_id", 4) != 2), labels)
    return decided(quality.score_quality(docs, model), F.coalesce(fold("doc_id", 4) == 2, F.lit(False)))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out to measure it."""
    docs = read(spark, base_dir, "documents")
    labels = agreed_labels(read(spark, base_dir, "labels"), "toxic").where(fold("id", 3) != 1)
    model = toxicity.train_toxicity(docs, labels)
    return decided(toxicity.score_toxicity(docs, model), F.coalesce(fold("doc_id", 3) == 1, F.lit(False)))


def decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= DECIDED).cast("int"))


def page_text(html: Column) -> Column:
    """What a reader sees of a page, roughly: without scripts, styles, comments and tags."""
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*+>|<!--.*?-->|<[^<>]*+>", " ")
    for entity, sign in (("&lt;", "<"), ("&gt;", ">"), ("&nbsp;", " "), ("&amp;", "&")):
        visible = F.replace(visible, F.lit(entity), F.lit(sign))
    return visible


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by its url.

    Where no rule applies, its section of the site decides: how many of that
    section's pages hold text that the quality model finds bad."""
    labels = agreed_labels(read(spark, base_dir, "labels"), "quality")
    model, folder = quality.train_quality(read(spark, base_dir, "documents"), labels), new_work_dir(spark, "pages")
    pages = read(spark, base_dir, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
    scored = quality.score_quality(pages, model).select("page_id", "url", F.when(F.col("text").isNotNull(), F.col("score") < 1 - DECIDED).alias("bad"))
    scored.write.parquet(folder)  # so that each page is scored once
    return urls.judge_urls(spark.read.parquet(folder), URL_RULES, bad_col="bad")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the strictly matched spans, and all spans."""
    docs = pii.find_personal_data(read(spark, base_dir, "documents").select("doc_id", "text"), pii.train_judge(spark))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", *(number(k.name) for k in pii.BASE), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.concat("base", "found")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings of one label whose cosine is at least 0.93, linked and grouped."""
    return vectors.near_vectors(read(spark, base_dir, "embeddings"), threshold=0.93)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share at least 80 % of their word pairs, grouped."""
    found = neardup.near_duplicates(read(spark, base_dir, "documents"), words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    return packing.pack(packing.token_pieces(read(spark, base_dir, "documents"), length=SEQUENCE_LENGTH), SEQUENCE_LENGTH)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of what can be read back from the formatted transcripts."""
    rows = chat.format_conversations(conversations).withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("trained", chat.read_trained(F.col("segments")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that the languages reach their target shares of tokens."""
    docs = read(spark, base_dir, "documents")
    return mixing.mix(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS)


def sound_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings whose vector is there and holds finite numbers only, as doubles."""
    rows = read(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("embedding is not null")
    return rows.where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the eight leading principal components, each scaled to variance 1."""
    vectors = sound_vectors(spark, base_dir).select("vec_id", F.transform("embedding", lambda c: F.floor(1024 * c) + 100_000).alias("x"))
    model, folder = whitening.fit_whitening(vectors, "x", 8), new_work_dir(spark, "whitened")
    if model is None:
        return vectors.select("vec_id", *(F.lit(0).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")))).limit(0)
    whitening.whitened(vectors, model).drop("x").write.parquet(folder)
    rows = spark.read.parquet(folder)
    error = whitening.identity_error(rows, "whitened")
    shares = F.array(*(F.lit(float(v / model.trace)) for v in model.values))
    return (rows.select("vec_id", F.posexplode("whitened").alias("_at", "whitened"), "deviation")
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error")))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle manifest of all documents by language, and a drill: about a seventh of the rows is checked after a change to n_chars."""
    docs = read(spark, base_dir, "documents")
    changed = (F.col("n_chars").cast("decimal(20,0)") + 1).alias("n_chars")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.when(fold("doc_id", 7) == 0, merkle.row_digest(*(changed if c is values[3] else c for c in values)))
    rows = merkle.manifest(docs.select("doc_id", "lang", merkle.row_digest(*values).alias("leaf"), tampered.alias("changed")))
    return (rows.withColumn("folded_root", merkle.fold(F.coalesce("changed", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the largest inner product, in steps of 1/256."""
    vectors = sound_vectors(spark, base_dir).select("vec_id", F.transform("embedding", lambda c: F.floor(256 * c)).alias("vector"))
    return topk.largest_products(vectors.where("vec_id % 50 = 0"), vectors, 5)
