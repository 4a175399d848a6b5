"""Anomaly scoring of pay-ins for the fraud review queue.

The score is a sum of separate signals, each on a negative log-likelihood scale, so an analyst
can see which signal caused a pay-in to be queued. It requires no fraud labels.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.amounts import parse_amount
from tillflow.functions.text import clean_label
from tillflow.functions.times import MINUTE, to_wall_clock
from tillflow.models.features import (
    log_amount,
    filter_merchant_payins,
    shrunk_mean,
    time_of_day_angle,
)
from tillflow.operators.joins import lookup_join
from tillflow.operators.merchants import current_merchants
from tillflow.schemas import FAILED, SUCCESS
from tillflow.sources.inputs import read_input
from tillflow.workspace import materialize

REVIEW_THRESHOLD = 8.0
# Pay-in count at which a merchant's own history starts to outweigh its category prior.
CATEGORY_PRIOR_WEIGHT = 10
# Pay-in count at which a payer's own history starts to outweigh the prior of zero deviation.
PAYER_PRIOR_WEIGHT = 3
# Standard deviation floor, so other amounts don't all look extreme for a single-price merchant.
MIN_SPREAD = 0.25
# Maximum gap between consecutive attempts in the same streak.
MAX_STREAK_GAP = 30 * MINUTE
BLOCKED_KYC_STATUSES = ("rejected", "suspended")


def compute_merchant_baselines(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute each merchant's log-amount mean and standard deviation, and typical time of day."""
    amount, angle = log_amount(), time_of_day_angle()
    moments = {
        "level": amount,
        "square": amount**2,
        "sine": F.sin(angle),
        "cosine": F.cos(angle),
    }
    history = (
        filter_merchant_payins(facts)
        .filter(amount.isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("payins"),
            *(F.sum(m).alias(name) for name, m in moments.items()),
        )
    )
    profiles = current_merchants(merchants, "category", "kyc_status").select(
        "merchant_id",
        clean_label("category").alias("category"),
        clean_label("kyc_status")
        .isin(*BLOCKED_KYC_STATUSES)
        .eqNullSafe(True)
        .alias("is_blocked"),
    )
    merchant_stats = materialize(profiles.join(history, "merchant_id", "full"))
    category_priors = merchant_stats.groupBy("category").agg(
        *((F.sum(name) / F.sum("payins")).alias(f"usual_{name}") for name in moments)
    )
    smoothed = lookup_join(merchant_stats, category_priors, ["category"]).withColumns(
        {
            n: shrunk_mean(n, "payins", F.col(f"usual_{n}"), CATEGORY_PRIOR_WEIGHT)
            for n in moments
        }
    )
    variance = F.greatest(F.col("square") - F.col("level") ** 2, F.lit(MIN_SPREAD**2))
    stddev = F.sqrt(variance).alias("spread")
    return smoothed.select(
        "merchant_id", "is_blocked", "level", stddev, "sine", "cosine"
    )


def score_payins(payins: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return every pay-in row with its ``anomaly_score``, ``main_reason`` and per-signal scores."""
    angle = time_of_day_angle(to_wall_clock("created_on"))
    payin_columns = [
        "id",
        "merchant_id",
        "payer_id",
        "txn_amount",
        "status",
        "created_on",
    ]
    parsed = payins.withColumn("txn_amount", parse_amount("txn_amount"))
    features = materialize(
        lookup_join(parsed, baselines, ["merchant_id"]).select(
            *payin_columns,
            "is_blocked",
            ((log_amount() - F.col("level")) / F.col("spread")).alias("deviation"),
            _hour_anomaly_score(angle).alias("hour_surprise"),
            F.floor(F.unix_micros("created_on") / MAX_STREAK_GAP).alias("slot"),
        )
    )
    with_payer = features.filter(F.col("payer_id").isNotNull())
    payer_stats = with_payer.groupBy("payer_id").agg(
        F.count("deviation").alias("payer_rows"),
        F.sum("deviation").alias("payer_deviation"),
    )
    enriched = lookup_join(features, payer_stats, ["payer_id"])
    payer_merchant_keys = ["payer_id", "merchant_id"]
    for name, status, keys in [
        ("failures", FAILED, payer_merchant_keys),
        ("charges", SUCCESS, [*payer_merchant_keys, "txn_amount"]),
    ]:
        streaks = _count_streak_attempts(
            with_payer.filter(F.col("status") == status), keys
        )
        enriched = lookup_join(
            enriched, streaks.withColumnRenamed("attempts", name), [*keys, "slot"]
        )

    signals = {
        name: F.coalesce(signal, F.lit(0.0))
        for name, signal in _anomaly_signals().items()
    }
    score = reduce(add, map(F.col, signals))
    top_signal = F.greatest(
        *(
            F.struct(F.col(name).alias("part"), F.lit(name).alias("name"))
            for name in signals
        )
    )
    return enriched.withColumns(signals).select(
        *payin_columns,
        score.alias("anomaly_score"),
        (score >= REVIEW_THRESHOLD).alias("queued"),
        F.when(score > 0, top_signal["name"]).alias("main_reason"),
        *signals,
    )


def _hour_anomaly_score(angle: Column) -> Column:
    """Score the distance from the merchant's mean time of day.

    The score is zero at the mean and scales with how concentrated the merchant's pay-in times are.
    """
    projection = F.col("sine") * F.sin(angle) + F.col("cosine") * F.cos(angle)
    return 2 * F.greatest(F.hypot("sine", "cosine") - projection, F.lit(0.0))


def _count_streak_attempts(attempts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the streak's attempt count for each ``slot`` in a multi-attempt streak.

    Replayed attempts are deduplicated. A slot is no longer than ``MAX_STREAK_GAP``, so its attempts
    belong to the same streak and can be pre-aggregated.
    """
    event_time = F.unix_micros("created_on")
    slots = (
        attempts.groupBy(*keys, "id", F.when(F.col("id").isNull(), event_time))
        .agg(F.min("slot").alias("slot"), F.min(event_time).alias("time"))
        .groupBy(*keys, "slot")
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.count("*").alias("rows"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    return (
        slots.withColumn(
            "after_pause", F.col("first") - F.lag("last").over(window) > MAX_STREAK_GAP
        )
        .withColumn("streak", F.count_if("after_pause").over(window))
        .withColumn("attempts", F.sum("rows").over(Window.partitionBy(*keys, "streak")))
        .filter(F.col("attempts") > 1)
        .select(*keys, "slot", "attempts")
    )


def _anomaly_signals() -> dict[str, Column]:
    deviation = F.col("deviation")
    other_count = F.col("payer_rows") - 1
    payer_mean = shrunk_mean(
        F.col("payer_deviation") - deviation,
        other_count,
        F.lit(0.0),
        PAYER_PRIOR_WEIGHT,
    )
    return {
        "odd_amount_for_merchant": deviation**2 / 2,
        "odd_amount_for_payer": (deviation - payer_mean) ** 2
        / 2
        * other_count
        / (other_count + PAYER_PRIOR_WEIGHT),
        "odd_hour": F.col("hour_surprise"),
        "failure_burst": 3 * F.ln(F.greatest("failures", F.lit(1))),
        "repeated_charge": REVIEW_THRESHOLD * F.log2("charges"),
        "unusable_amount": F.when(log_amount().isNull(), 3.0),
        "unknown_or_blocked_merchant": F.when(
            F.coalesce("is_blocked", F.lit(True)), 2.0
        ),
    }


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bronze pay-in against its merchant's history and its payer's other pay-ins.

    Returns every pay-in row with its ``anomaly_score``, whether that is high enough to be
    ``queued`` for fraud review, the ``main_reason``, and each signal's contribution to the score.
    """
    baselines = compute_merchant_baselines(
        read_input(spark, data_dir, "fact_transactions"),
        read_input(spark, data_dir, "bronze_merchants"),
    )
    return score_payins(
        read_input(spark, data_dir, "bronze_payins"), materialize(baselines)
    )
