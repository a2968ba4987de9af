"""Mixing documents to target weights when each belongs to several domains in part.

A classifier trained on a labelled table gives every document a probability for
each domain.  Document rates then have to bring the expected tokens of every
domain to its target.  They are the nonnegative rates closest to the present mix
that do so in the least-squares sense, found by projected gradient steps; each
step is one aggregation over a narrow table, whose result is one small matrix.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from msgpulse.llm.training import chosen
from msgpulse.session import new_work_dir

#: Labelled documents read to train the classifier; more are sampled down to about this many.
TRAINED_ON = 10_000
#: Words that the classifier knows: the most frequent ones, each in at least so many labelled texts.
VOCABULARY, LEAST_TEXTS = 4096, 5.0
#: Part of all tokens that counts as no gap, or no progress.
CLOSE = 1e-6
#: Tokens for each word, ASCII letter, digit, other ASCII character, and byte of other characters: a least-squares fit
#: to byte-level BPE with 50,000 tokens, over texts in English, German, French and Spanish.
TOKENS = {"words": 0.374, "letters": 0.370, "digits": 0.536, "marks": 0.581, "foreign": 0.697}


def words(text_col: str) -> Column:
    """Runs between spaces and line ends; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"\s+"), lambda w: w != "")


def with_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``tokens``, estimated from the characters and the words in ``_words``: at least 1, or 0 without words."""
    solid = F.regexp_replace(F.coalesce(text_col, F.lit("")), r"\s+", "")
    rows = docs.withColumn("_solid", solid).withColumn("_rest", F.regexp_replace("_solid", "[A-Za-z]+", ""))
    rows = rows.withColumn("_marks", F.regexp_replace("_rest", "[0-9]+", "")).withColumn("_foreign", F.regexp_replace("_marks", r"[\x00-\x7F]+", ""))
    counts = {"words": F.size("_words"), "letters": F.length("_solid") - F.length("_rest"), "digits": F.length("_rest") - F.length("_marks"),
              "marks": F.length("_marks") - F.length("_foreign"), "foreign": F.octet_length("_foreign")}
    estimate = F.round(sum(F.lit(TOKENS[k]) * n for k, n in counts.items())).cast("long")
    return (rows.withColumn("tokens", F.when(F.size("_words") > 0, F.greatest(estimate, F.lit(1))).otherwise(0).cast("long"))
            .drop("_solid", "_rest", "_marks", "_foreign"))


def with_memberships(docs: DataFrame, labels: DataFrame, names: list[str], text_col: str = "text") -> DataFrame:
    """Adds ``tokens`` (their estimated number) and ``shares``, each domain's probability in the order of ``names``.

    ``labels`` has ``text`` and ``domain``.  Other domains are ignored, and a
    domain without labelled texts gets probability 0.  Without labels of two domains at least there is nothing to tell apart: all labelled domains are equally likely."""
    known = labels.where(F.col("domain").isin(names)).select(words("text").alias("_words"), "domain")
    met = {r[0] for r in known.select("domain").distinct().collect()}
    rows = with_tokens(docs.withColumn("_words", words(text_col)), text_col)
    labelled = [n for n in names if n in met]
    if len(labelled) < 2:
        return rows.withColumn("shares", F.array(*(F.lit(1.0 / len(labelled or names) if n in (labelled or names) else 0.0) for n in names))).drop("_words")
    known = known.withColumn("_label", (F.array_position(F.array(*map(F.lit, labelled)), F.col("domain")) - 1).cast("double"))
    counts = CountVectorizer(vocabSize=VOCABULARY, minDF=LEAST_TEXTS, binary=True, inputCol="_words", outputCol="_features").fit(known)
    model = NaiveBayes(featuresCol="_features", labelCol="_label", probabilityCol="_probability", rawPredictionCol="_raw",
                       predictionCol="_predicted").fit(counts.transform(known))
    scored = model.transform(counts.transform(rows)).withColumn("_p", vector_to_array("_probability"))
    return (scored.withColumn("shares", F.array(*(F.col("_p")[labelled.index(n)] if n in met else F.lit(0.0) for n in names)))
            .drop("_words", "_features", "_raw", "_probability", "_predicted", "_p"))


def fit_rates(members: DataFrame, targets: dict[str, float], total: float | None = None) -> tuple[Column, dict[str, float]]:
    """Rates as an expression over ``shares``, and the expected tokens of each domain under them.

    ``total`` is the number of tokens wanted.  By default it is the least total
    for which no domain has to be thinned out, so every document can stay.  Each
    step moves all rates against the gradient of the squared gaps, scaled by the
    domains' common tokens, and sets negative ones to zero.  Steps go on until the
    targets are met or the largest gap stops shrinking; the best rates count."""
    names, size = list(targets), len(targets)
    weights = np.array([targets[n] for n in names], float)
    weights /= weights.sum()
    share = [F.col("shares")[k] for k in range(size)]
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    rate, wanted, sums, best = F.lit(1.0), None, np.zeros(size), None
    while True:
        row = members.select("tokens", "shares", rate.alias("rate")).agg(
            *(F.sum(F.col("tokens") * F.col("rate") * s) for s in share),
            *(F.sum(F.when(F.col("rate") > 0, F.col("tokens") * share[i] * share[j])) for i, j in cells)).first()
        sums = np.array([x or 0.0 for x in row[:size]])
        if wanted is None:
            if not sums.sum():
                break
            present = (weights > 0) & (sums > 0)
            wanted = weights * (total or (sums[present] / weights[present]).max())
        gap = wanted - sums
        left = np.abs(gap).max() / wanted.sum()
        if best is not None and left > best[0] - CLOSE:
            _, rate, sums = min(best, (left, rate, sums), key=lambda known: known[0])
            break
        best = left, rate, sums
        if left <= CLOSE:
            break
        common = np.zeros((size, size))
        for (i, j), x in zip(cells, row[size:], strict=True):
            common[i, j] = common[j, i] = x or 0.0
        move = np.linalg.lstsq(common, gap, rcond=1e-9)[0]
        rate = F.greatest(F.lit(0.0), rate + sum(F.lit(float(m)) * s for m, s in zip(move, share, strict=True)))
    return rate, dict(zip(names, sums.tolist(), strict=True))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], total: float | None = None,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Document rates that bring the domains to their target weights.

    ``targets`` maps domain names to weights; ``labels`` has the id and ``domain``
    of some documents, of which a bounded sample trains the classifier.  Returns
    the id, ``tokens``, ``shares``, ``rate`` and ``copies``: how often to use the
    document.  Rates are in thousandths; ``copies`` is the rate rounded up or down by a hash of id and shares, so
    that totals are kept.  Texts without words have no tokens to weigh; their rate follows
    from their shares alone.  Repeated rows each get a rate.  An empty table gives an empty result."""
    names, spark = list(targets), docs.sparkSession
    found = labels.where(F.col(id_col).isNotNull() & F.col("domain").isNotNull())
    share = TRAINED_ON / max(found.count(), TRAINED_ON)
    few = F.broadcast(found.where(chosen(F.col(id_col), share)).dropDuplicates([id_col]).select(id_col, "domain"))
    texts = docs.select(id_col, text_col).join(few, id_col).select(F.col(text_col).alias("text"), "domain")
    folder = new_work_dir(spark, "mixing")
    with_memberships(docs.select(id_col, text_col), texts, names, text_col).drop(text_col).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    rate, _ = fit_rates(members, targets, total)
    chance = F.pmod(F.xxhash64(F.lit("copies"), id_col, "shares"), F.lit(1 << 30)) / float(1 << 30)
    return members.withColumn("rate", F.round(rate, 3)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
