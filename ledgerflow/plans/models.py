"""Learned models over the banking tables, trained and applied with Spark ML.

* Customer segments: k-means over standardised behaviour features of live customers.
* Transaction type classifier: multinomial logistic regression that learns the
  transaction type from amount, description words, merchant and status on rows whose
  type is valid, and predicts a type for rows whose type is missing or not allowed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (FeatureHasher, HashingTF, IndexToString, RegexTokenizer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.timeutil import DEFAULT_AS_OF, as_instant, utc_date

ALLOWED_TYPES = ["DEPOSIT", "WITHDRAWAL", "TRANSFER"]

SEGMENT_FEATURES = [
    "log_balance", "total_accounts", "account_kinds", "log_transactions", "log_avg_amount",
    "unique_transaction_types", "log_days_since_last",
]


def segment_features(behavior: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Numeric behaviour features per live customer (NULL measures become 0)."""
    signed_log = lambda c: F.signum(c) * F.log1p(F.abs(c))
    days = F.datediff(F.lit(as_instant(as_of).date()), utc_date("last_transaction_date"))
    return behavior.select(
        "customer_id", "customer_tier",
        signed_log(F.coalesce(F.col("total_balance").cast("double"), F.lit(0.0))).alias("log_balance"),
        F.col("total_accounts").cast("double").alias("total_accounts"),
        F.size("account_types").cast("double").alias("account_kinds"),
        F.log1p(F.coalesce(F.col("total_transactions").cast("double"), F.lit(0.0))).alias("log_transactions"),
        signed_log(F.coalesce(F.col("avg_transaction_amount").cast("double"), F.lit(0.0))).alias("log_avg_amount"),
        F.coalesce(F.col("unique_transaction_types").cast("double"), F.lit(0.0)).alias("unique_transaction_types"),
        F.log1p(F.greatest(F.coalesce(days.cast("double"), F.lit(3650.0)), F.lit(0.0))).alias("log_days_since_last"),
    )


def customer_segments(behavior: DataFrame, k: int = 4, seed: int = 7,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, PipelineModel]:
    """Assign every live customer to one of ``k`` behaviour segments.

    Returns the assignments (customer_id, segment, the features) and the fitted model.
    """
    # k-means makes one pass per iteration: keep the small feature table in memory
    # instead of recomputing the whole job each time.
    feats = segment_features(behavior, as_of).persist()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(feats)
    scored = model.transform(feats)
    return scored.select("customer_id", F.col("segment").cast("int"), "customer_tier",
                         vector_to_array("features").alias("scaled"), *SEGMENT_FEATURES), model


def transaction_features(transactions: DataFrame) -> DataFrame:
    amt = F.col("amount").cast("double")
    return transactions.withColumns({
        "sign": F.signum(F.coalesce(amt, F.lit(0.0))),
        "log_amount": F.log1p(F.abs(F.coalesce(amt, F.lit(0.0)))),
        "merchant_key": F.coalesce(F.nullif(F.upper("merchant"), F.lit("")), F.lit("<none>")),
        "status_key": F.coalesce(F.nullif(F.col("status"), F.lit("")), F.lit("<none>")),
        "words": F.coalesce(F.lower("description"), F.lit("")),
    })


def type_classifier() -> Pipeline:
    """Feature stages and the classifier; labels are indexed separately at training."""
    return Pipeline(stages=[
        # Hashed, so the model does not grow with the number of merchants.
        FeatureHasher(inputCols=["merchant_key", "status_key"], outputCol="category_vec", numFeatures=1 << 12),
        RegexTokenizer(inputCol="words", outputCol="tokens", pattern="[^a-z]+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="word_vec", numFeatures=1 << 12),
        VectorAssembler(inputCols=["sign", "log_amount", "category_vec", "word_vec"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001, family="multinomial"),
    ])


def split_labelled(clean_transactions: DataFrame, holdout: float = 0.2) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, held-out test, to_predict): valid-type rows split by a hash of
    transaction_id, so that all changes of a transaction fall on one side, and rows whose type is missing or outside the allowed set."""
    rows = transaction_features(clean_transactions)
    valid = rows.filter(F.col("transaction_type").isin(*ALLOWED_TYPES))
    bucket = F.pmod(F.xxhash64("transaction_id"), F.lit(1000))
    train = valid.filter(bucket >= int(holdout * 1000))
    test = valid.filter(bucket < int(holdout * 1000))
    unknown = rows.filter(~F.coalesce(F.col("transaction_type").isin(*ALLOWED_TYPES), F.lit(False)))
    return train, test, unknown


def train_type_classifier(train: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit the classifier on valid-type rows; returns the model and its label names."""
    train = train.persist()  # the optimiser passes over the training rows many times
    indexer = StringIndexer(inputCol="transaction_type", outputCol="label").fit(train)
    model = type_classifier().fit(indexer.transform(train))
    return model, list(indexer.labels)


def predict_types(model: PipelineModel, labels: list[str], rows: DataFrame) -> DataFrame:
    """Predicted type and its probability for each row (the recorded type is kept)."""
    scored = model.transform(rows)
    named = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(scored)
    return named.select(
        "transaction_id", "account_id", "amount", "transaction_type", "predicted_type",
        F.array_max(vector_to_array("probability")).alias("confidence"))


def accuracy(model: PipelineModel, labels: list[str], test: DataFrame) -> float:
    """Share of held-out rows whose predicted type equals the recorded one."""
    pred = predict_types(model, labels, test)
    value = pred.select(F.avg((F.col("predicted_type") == F.col("transaction_type")).cast("double"))).first()[0]
    return float(value or 0.0)
