"""Churn scores: the chance that a person does not order again.

Training uses a cut-off ``horizon_days`` before the last purchase date: features are
computed from orders up to the cut-off and the label says whether the person ordered
after it. The fitted model then scores every person with features as of the last
purchase date. Persons are split into training and held-out sets by a hash of their
id, and the held-out area under the ROC curve is returned with the model.

Scoring does not ship the fitted model: the churn probability is written as a native
expression from the fitted scaler (mean, deviation) and regression (weights,
intercept), so it runs in whole-stage codegen. This also keeps scoring independent
of the session's state: a fitted logistic-regression model holds a training summary
tied to its session, which cannot be serialized once that session has collected
observed metrics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshop.functions.time import timestamp_literal
from tidyshop.models.features import rfm_features
from tidyshop.session import stored

FEATURES = ("recency_days", "frequency", "monetary", "tenure_days", "avg_review_score")


def _with_reviews(feats: DataFrame, orders: DataFrame, reviews_per_order: DataFrame, as_of) -> DataFrame:
    written = reviews_per_order.where(F.col("review_creation_date") <= as_of)
    scores = (
        orders.where(F.col("order_purchase_timestamp") <= as_of)
        .join(written.select("order_id", "review_score"), "order_id")
        .groupBy("customer_unique_id")
        .agg(F.avg("review_score").alias("avg_review_score"))
    )
    return feats.join(scores, "customer_unique_id", "left").fillna({"avg_review_score": 3.0})


def churn_scores(
    orders: DataFrame, reviews_per_order: DataFrame, horizon_days: int = 180, seed: int = 7, evaluate: bool = True
):
    """(scores per person, held-out area under ROC or None when ``evaluate`` is off).
    Scores: customer_unique_id, churn_probability, and the features used."""
    # Both are read for the training rows and for the scores, and fitting reads the training rows many times.
    orders = stored(orders)
    reviews_per_order = stored(reviews_per_order.select("order_id", "review_score", "review_creation_date"))
    # One timestamp, fetched as a literal: plans handed to Spark ML should not carry
    # scalar subqueries.
    last_value = orders.agg(F.max("order_purchase_timestamp")).first()[0]
    last = timestamp_literal(last_value)
    cutoff = F.timestamp_add("DAY", F.lit(-horizon_days), last)
    later = orders.where(F.col("order_purchase_timestamp") > cutoff).select("customer_unique_id").distinct()
    train = _with_reviews(rfm_features(orders, cutoff), orders, reviews_per_order, cutoff).join(
        later.withColumn("_back", F.lit(1)), "customer_unique_id", "left"
    ).withColumn("label", F.when(F.col("_back").isNull(), 1.0).otherwise(0.0))
    train = stored(train.select("customer_unique_id", *FEATURES, "label"))
    held_out = F.abs(F.xxhash64("customer_unique_id")) % 5 == 0
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train.where(~held_out))
    margin = _margin(model)
    auc = None
    if evaluate:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="_margin").evaluate(
            train.where(held_out).select("label", margin.alias("_margin"))
        )
    now = _with_reviews(rfm_features(orders, last), orders, reviews_per_order, last)
    scored = now.select(
        "customer_unique_id", *FEATURES, (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("churn_probability")
    )
    return scored, auc


def _margin(model) -> F.Column:
    """intercept + sum(w_i * (x_i - mean_i) / std_i), as the fitted pipeline computes it
    (a feature with zero deviation scales to 0)."""
    scaler, lr = model.stages[1], model.stages[2]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    weights = lr.coefficients.toArray()
    out = F.lit(float(lr.intercept))
    for name, w, m, sd in zip(FEATURES, weights, mean, std):
        if sd != 0:
            out = out + F.lit(float(w / sd)) * (F.col(name).cast("double") - F.lit(float(m)))
    return out
