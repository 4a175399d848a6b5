"""Predict pay-in failure probability from features available at the time of the attempt."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.amounts import parse_amount
from tillflow.functions.text import clean_label
from tillflow.functions.times import to_wall_clock
from tillflow.models.features import log_amount, shrunk_mean
from tillflow.operators.joins import lookup_join
from tillflow.schemas import FAILED, SUCCESS
from tillflow.sources.inputs import read_input
from tillflow.workspace import ScratchSpace, materialize

# Pay-in count at which a merchant's, payer's or tag's failure rate starts to outweigh the prior.
PRIOR_WEIGHT = 20
# Log-odds are rounded to this step so that similar pay-ins can be aggregated for training.
LOG_ODDS_STEP = 0.25
_PARTY_COLUMNS = ("merchant_id", "payer_id")
_ODDS_COLUMNS = [f"{name}_odds" for name in (*_PARTY_COLUMNS, "tag")]


def _categorical_features() -> Column:
    """Return a pay-in's categorical features as an array of tokens such as ``method=card``."""

    def to_token(name: str, value: Column) -> Column:
        return F.concat_ws("=", F.lit(name), value.cast("string"))

    return F.array(
        to_token("method", clean_label("pay_method")),
        to_token("amount", F.floor(log_amount(parse_amount("txn_amount")) * 2)),
        to_token("hours", F.floor(F.hour(to_wall_clock("created_on")) / 2)),
        to_token("retry", F.col("retry_of").isNotNull()),
    )


def _with_target_encoding(
    payins: DataFrame, training: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Target-encode a merchant, payer or tag as its failure log-odds relative to the base rate.

    Training rows are encoded out-of-fold by week, so neither a row's own label nor those of its
    retries leak into the feature. Rows to score have a null ``week`` and use all training rows.
    """
    weekly = training.filter(F.col(key).isNotNull()).groupingSets(
        [[key, "week"], [key]], key, "week"
    )
    counts = weekly.agg(
        F.count("*").alias("rows"), F.count_if("failed").alias("failures")
    )

    def count_out_of_fold(name: str) -> Column:
        fold_count = F.when(F.col("week").isNull(), 0).otherwise(F.col(name))
        return F.max(name).over(Window.partitionBy(key)) - fold_count

    smoothed_rate = shrunk_mean(
        count_out_of_fold("failures"),
        count_out_of_fold("rows"),
        F.lit(base_rate),
        PRIOR_WEIGHT,
    )
    log_odds = F.ln(smoothed_rate / (1 - smoothed_rate) * (1 - base_rate) / base_rate)
    rounded_log_odds = F.rint(log_odds / LOG_ODDS_STEP) * LOG_ODDS_STEP
    encodings = counts.select(key, "week", rounded_log_odds.alias(f"{key}_odds"))
    return lookup_join(payins, encodings, [key, "week"]).fillna(0.0, f"{key}_odds")


def _target_encode_tags(settled: DataFrame, base_rate: float) -> DataFrame:
    """Sum the per-tag target encodings for each combination of ``tags`` and ``week``."""
    tag = F.explode("tags").alias("tag")
    training = settled.filter(F.col("week").isNotNull()).select("week", "failed", tag)
    exploded_tags = settled.select("tags", "week").distinct().select("*", tag)
    encoded = _with_target_encoding(exploded_tags, training, "tag", base_rate)
    return encoded.groupBy("tags", "week").agg(F.sum("tag_odds").alias("tag_odds"))


def _fit_and_score(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Fit a logistic regression with a coefficient per categorical token, and apply it.

    The model trains on one weighted row per feature and label combination, not on every pay-in.
    """
    label = F.col("failed").cast("double").alias("label")
    weighted_rows = materialize(
        training.groupBy("traits", *_ODDS_COLUMNS, label).agg(
            F.count("*").alias("payins")
        )
    )
    stages = [
        CountVectorizer(inputCol="traits", outputCol="flags", vocabSize=2**31 - 1),
        VectorAssembler(inputCols=["flags", *_ODDS_COLUMNS], outputCol="features"),
        LogisticRegression(weightCol="payins", regParam=1e-3, maxIter=30, tol=1e-4),
    ]
    with ScratchSpace(training.sparkSession) as scratch:
        # Save and reload to drop the training summary: it holds the session and can't be serialised.
        Pipeline(stages=stages).fit(weighted_rows).save(path := scratch.new_path())
        scoring = PipelineModel.load(path).transform(scoring)
    return scoring.withColumn("prediction", vector_to_array("probability")[1])


def score_failures(payins: DataFrame, is_holdout: Column) -> DataFrame:
    """Score the settled pay-ins matching ``is_holdout``, after training on the other settled ones."""
    week = F.trunc(to_wall_clock("created_on").cast("date"), "week")
    settled = payins.filter(F.col("status").isin(SUCCESS, FAILED)).select(
        "id",
        *_PARTY_COLUMNS,
        "created_on",
        (F.col("status") == FAILED).alias("failed"),
        F.when(~is_holdout, week).alias("week"),
        _categorical_features().alias("traits"),
        F.sort_array(F.array_distinct(F.array_compact("tags"))).alias("tags"),
    )
    is_training = F.col("week").isNotNull()
    row_count, failure_count = (
        settled.filter(is_training).agg(F.count("*"), F.count_if("failed")).first()
    )
    base_rate = (failure_count + 1) / (row_count + 2)

    if 0 < failure_count < row_count:
        features = settled
        for key in _PARTY_COLUMNS:
            features = _with_target_encoding(
                features, settled.filter(is_training), key, base_rate
            )
        features = materialize(
            lookup_join(
                features, _target_encode_tags(settled, base_rate), ["tags", "week"]
            )
        )
        features = features.fillna(0.0, "tag_odds")
        scored = _fit_and_score(
            features.filter(is_training), features.filter(~is_training)
        )
    else:
        scored = settled.filter(~is_training).withColumn("prediction", F.lit(base_rate))
    probability = F.col("prediction").alias("failure_probability")
    return scored.select("id", "merchant_id", "created_on", "failed", probability)


def payin_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pay-in failure model on the earlier batches and score the latest batch.

    Only successful and failed pay-ins are used. Returns those in the latest batch with their
    ``failure_probability`` and actual ``failed`` label, which is held out from the model.
    """
    payins = read_input(spark, data_dir, "bronze_payins")
    latest_batch = payins.agg(F.max("batch_no")).first()[0]
    return score_failures(payins, F.col("batch_no") == latest_batch)
