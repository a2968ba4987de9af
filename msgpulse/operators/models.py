"""Learned models over the mart, with Spark MLlib (distributed fitting).

* Read propensity: a logistic regression that predicts whether an outbound
  message will be read within seven days, from when and how it was sent and
  from the recipient's earlier read rate.  The sends are cut by time: the first
  slice gives the read rates, the second trains the model and the last is
  scored.  Gaps of seven days keep every outcome inside its own slice.
* Engagement segments: k-means over standardised per-user activity, reading
  and reply features; Lloyd iterations run until the centres settle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgpulse.operators.activity import reply_latency, user_activity_summary
from msgpulse.operators.metrics import is_engaged, is_inbound, is_outbound
from msgpulse.session import ensure_checkpoint_dir

# Fitting ends when the optimiser has settled, not after a number of steps.
UNTIL_SETTLED = 2**31 - 1

PENALTIES = (0.01, 0.1, 1.0, 10.0)

_CATEGORICAL = ("message_type", "source_type", "author_type")


def outbound_sends(dim: DataFrame, days: int = 7) -> DataFrame:
    """One row per outbound message id with send features and the read label."""
    rows = dim.where(is_outbound() & F.col("inserted_at").isNotNull())
    return rows.groupBy("id").agg(
        F.first("inserted_at").alias("inserted_at"),
        F.first("masked_addressees").alias("recipient"),
        *[F.first(F.coalesce(F.col(c), F.lit("none"))).alias(c) for c in _CATEGORICAL],
        F.first(F.length(F.coalesce("content", F.lit("")))).alias("content_chars"),
        F.max(is_engaged(days).cast("int")).cast("double").alias("read_7d"),
    )


def _send_features(sends: DataFrame) -> DataFrame:
    return sends.withColumns({
        "hour": F.hour("inserted_at").cast("double"),
        "weekday": F.dayofweek("inserted_at").cast("double"),
        "log_chars": F.log1p("content_chars"),
    })


def read_propensity(dim: DataFrame, history_fraction: float = 0.4, holdout_fraction: float = 0.25,
                    days: int = 7) -> DataFrame:
    """Fit on earlier sends, score later ones: id, inserted_at, read_7d (the
    actual outcome) and read_probability."""
    ensure_checkpoint_dir(dim.sparkSession)
    # Fitting makes several passes; materialise the sends once.
    sends = _send_features(outbound_sends(dim, days)).checkpoint()
    at, gap = F.unix_micros("inserted_at"), days * 86_400_000_000
    fit_from, score_from = (sends.agg(F.percentile_approx(at, share, 10_000)).scalar()
                            for share in (history_fraction, 1.0 - holdout_fraction))
    history = sends.where(at < fit_from - gap)
    train, test = sends.where((at >= fit_from) & (at < score_from - gap)), sends.where(at >= score_from)
    # Smoothed, so recipients with few earlier sends stay near the overall rate.
    prior = F.coalesce(history.agg(F.avg("read_7d")).scalar(), F.lit(0.5))
    rates = history.groupBy("recipient").agg(F.sum("read_7d").alias("_r"), F.count(F.lit(1)).alias("_n"))
    rate = ((F.coalesce("_r", F.lit(0.0)) + prior * 5) / (F.coalesce("_n", F.lit(0)) + 5)).alias("recipient_rate")

    def with_rate(df: DataFrame) -> DataFrame:
        return df.join(rates, "recipient", "left").withColumn("recipient_rate", rate).drop("_r", "_n")

    stages = [StringIndexer(inputCols=list(_CATEGORICAL), outputCols=[f"{c}_ix" for c in _CATEGORICAL],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in _CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in _CATEGORICAL], handleInvalid="keep"),
              VectorAssembler(inputCols=["hour", "weekday", "log_chars", "recipient_rate"]
                              + [f"{c}_vec" for c in _CATEGORICAL], outputCol="features")]
    features = Pipeline(stages=stages).fit(with_rate(train))
    # Cross-validation sets the penalty, so features that tell nothing about reads get no weight.
    regression = LogisticRegression(featuresCol="features", labelCol="read_7d", maxIter=UNTIL_SETTLED)
    penalties = ParamGridBuilder().addGrid(regression.regParam, PENALTIES).build()
    loss = MulticlassClassificationEvaluator(labelCol="read_7d", metricName="logLoss")
    model = CrossValidator(estimator=regression, estimatorParamMaps=penalties, evaluator=loss, numFolds=3, seed=7,
                           parallelism=len(PENALTIES)).fit(features.transform(with_rate(train)).checkpoint())
    scored = model.transform(features.transform(with_rate(test)))
    return scored.select("id", "inserted_at", "read_7d",
                         vector_to_array("probability")[1].alias("read_probability"))


def user_features(dim: DataFrame) -> DataFrame:
    """Per user: activity, reading and reply behaviour."""
    summary = user_activity_summary(dim)
    days = (dim.where(is_inbound() & F.col("inserted_at").isNotNull())
               .groupBy(F.col("masked_from_addr").alias("user_address"))
               .agg(F.count_distinct(F.to_date("inserted_at")).alias("active_days")))
    replies = (reply_latency(dim).groupBy("user_address")
               .agg(F.avg(F.when(F.col("reply_id").isNotNull(), 1.0).otherwise(0.0)).alias("replied_share"),
                    F.percentile_approx("reply_seconds", 0.5, 1000).alias("median_reply_s")))
    return (summary.join(days, "user_address", "left").join(replies, "user_address", "left")
            .select("user_address",
                    F.log1p("inbound_messages").alias("log_inbound"),
                    F.log1p("outbound_messages").alias("log_outbound"),
                    F.when(F.col("outbound_messages") > 0, F.col("read_messages") / F.col("outbound_messages"))
                     .otherwise(0.0).alias("read_share"),
                    F.log1p(F.coalesce("active_days", F.lit(0))).alias("log_active_days"),
                    F.coalesce("replied_share", F.lit(0.0)).alias("replied_share"),
                    F.log1p(F.coalesce("median_reply_s", F.lit(0.0))).alias("log_reply_s")))


FEATURES = ("log_inbound", "log_outbound", "read_share", "log_active_days", "replied_share", "log_reply_s")


def engagement_segments(dim: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Users grouped into ``k`` segments by k-means on standardised features;
    iterations stop when the centres move less than the tolerance."""
    ensure_checkpoint_dir(dim.sparkSession)
    feats = user_features(dim).checkpoint()
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled) \
        .transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=UNTIL_SETTLED, tol=1e-6, featuresCol="features",
                   predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "user_address", F.col("segment").cast("int"), *FEATURES,
        vector_to_array("features").alias("scaled_features"))
