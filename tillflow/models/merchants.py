"""Merchant segmentation and category classification based on payment behaviour."""

from datetime import datetime
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IndexToString,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import is_payable
from tillflow.functions.text import clean_label
from tillflow.functions.times import time_literal, to_micros
from tillflow.models import features
from tillflow.operators.merchants import current_merchants, get_first_recorded_times
from tillflow.sources.inputs import read_input
from tillflow.workspace import run_concurrently, materialize_and_count

# Minimum number of pay-ins for a merchant's features to be reliable.
MIN_PAYINS = 10
NUM_SEGMENTS = 5
# K-means can converge to a poor local optimum, so try several seeds and keep the best fit.
SEGMENT_SEEDS = (1, 2, 3)


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active merchants into five segments by payment behaviour, using k-means.

    Returns each merchant with at least ten pay-ins, its volume, typical amount, weekend share and
    failure rate, and its ``segment`` from 0 to 4. The four features are standardised first.
    """
    feature_exprs = {
        "log_count": F.ln(F.count("*")),
        "mean_log_amount": F.avg(features.log_amount()),
        "weekend_share": features.weekend_share(),
        "failed_share": features.failed_share(),
    }
    payins = features.filter_merchant_payins(
        read_input(spark, data_dir, "fact_transactions")
    )
    merchants, count = materialize_and_count(
        _aggregate_merchant_features(
            payins.filter(is_payable("txn_amount")), feature_exprs
        ),
        F.lit(True),
    )
    if not count:
        return merchants.withColumn("segment", F.lit(0))

    scaling_stages = [
        VectorAssembler(inputCols=list(feature_exprs), outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
    ]
    scaled = Pipeline(stages=scaling_stages).fit(merchants).transform(merchants)
    estimators = [
        KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=50, tol=0.01)
        for seed in SEGMENT_SEEDS
    ]
    models = run_concurrently(
        spark, *(partial(estimator.fit, scaled) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(
        *merchants.columns, F.col("prediction").alias("segment")
    )


def merchant_category_model(
    spark: SparkSession, data_dir: str, trusted_before: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Predict categories from payment behaviour, to fill missing ones and check declared ones.

    Only merchants with at least ten pay-ins are used. The model is trained on those that have a
    category and were first recorded before ``trusted_before``. Returns the remaining merchants
    with their declared and predicted categories.
    """
    angle = features.time_of_day_angle()
    feature_exprs = {
        "mean_log_amount": F.coalesce(F.avg(features.log_amount()), F.lit(0.0)),
        "day_sine": F.avg(F.sin(angle)),
        "day_cosine": F.avg(F.cos(angle)),
        "weekend_share": features.weekend_share(),
        "failed_share": features.failed_share(),
    }
    payins = features.filter_merchant_payins(
        read_input(spark, data_dir, "fact_transactions")
    )
    merchant_records = read_input(spark, data_dir, "bronze_merchants")
    is_established = F.col("first_recorded") < time_literal(to_micros(trusted_before))
    merchants, training_count = materialize_and_count(
        _aggregate_merchant_features(payins, feature_exprs)
        .join(current_merchants(merchant_records, "category"), "merchant_id")
        .join(get_first_recorded_times(merchant_records), "merchant_id")
        .withColumn("declared_category", clean_label("category"))
        .withColumn("trains", F.col("declared_category").isNotNull() & is_established),
        F.col("trains"),
    )

    scoring = merchants.filter("NOT trains")
    if training_count:
        scoring = _fit_category_classifier(
            merchants.filter("trains"), list(feature_exprs)
        ).transform(scoring)
    else:
        scoring = scoring.withColumn("predicted_category", F.lit(None).cast("string"))
    return scoring.select("merchant_id", "declared_category", "predicted_category")


def _fit_category_classifier(
    training: DataFrame, feature_columns: list[str]
) -> PipelineModel:
    """Fit a single-pass Gaussian naive Bayes classifier that outputs ``predicted_category``."""
    label_indexer = StringIndexer(inputCol="declared_category", outputCol="label").fit(
        training
    )
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        NaiveBayes(modelType="gaussian"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training))


def _aggregate_merchant_features(
    payins: DataFrame, feature_exprs: dict[str, Column]
) -> DataFrame:
    """Aggregate the given features for each merchant with at least ``MIN_PAYINS`` pay-ins."""
    agg_exprs = [expr.alias(name) for name, expr in feature_exprs.items()]
    merchants = payins.groupBy("merchant_id").agg(
        F.count("*").alias("payins"), *agg_exprs
    )
    return merchants.filter(F.col("payins") >= MIN_PAYINS).drop("payins")
