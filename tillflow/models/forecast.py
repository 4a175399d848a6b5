"""Forecasting daily pay-in counts per merchant category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.models.features import filter_merchant_payins
from tillflow.operators.merchants import current_merchants
from tillflow.sources.inputs import read_input

HORIZON_DAYS = 28
# An observation this many days old has half the weight of the latest one.
HALF_LIFE_DAYS = 120
# Pseudo-count of pay-ins that shrinks the weekday factors towards 1 (no effect).
WEEKDAY_PRIOR = 50


def forecast_counts(series: DataFrame, key: str) -> DataFrame:
    """Add a ``forecast`` to time series of ``actual`` counts with one row per ``key`` and ``day``.

    Only rows with ``days_ahead <= 0`` are used for training. The model is an exponentially
    weighted linear trend multiplied by a weekday factor. Each window partition holds one series,
    which has one row per day regardless of data volume.
    """
    series_window = Window.partitionBy(key)
    weekday_window = Window.partitionBy(key, F.weekday("day"))
    days_ahead = F.col("days_ahead")
    actual = F.col("actual")
    weight = F.col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(series_window), F.sum(weight).over(series_window)
        )

    def smoothed_weekday_sum(value: Column) -> Column:
        return F.zeroifnull(F.sum(weight * value).over(weekday_window)) + WEEKDAY_PRIOR

    offset, trend = F.col("offset"), F.col("trend")
    # Regularise with an extra week of variance so a very short history can't give a steep slope.
    slope = weighted_mean(offset * actual) / (weighted_mean(offset * offset) + 7**2)
    return (
        series.withColumn(
            "weight", F.when(days_ahead <= 0, F.pow(2.0, days_ahead / HALF_LIFE_DAYS))
        )
        .withColumn("offset", days_ahead - weighted_mean(days_ahead))
        .withColumn(
            "trend", F.greatest(weighted_mean(actual) + slope * offset, F.lit(0.0))
        )
        .withColumn(
            "forecast",
            trend * smoothed_weekday_sum(actual) / smoothed_weekday_sum(trend),
        )
        .drop("weight", "offset", "trend")
    )


def category_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast of daily pay-in counts per category.

    The 28 days up to the latest fact are held out and forecast from the earlier data. Merchants
    are grouped by their latest category. Returns the ``actual`` and ``forecast`` count of each
    held-out day, for the categories that have training data.
    """
    facts = read_input(spark, data_dir, "fact_transactions")
    facts = facts.withColumn("day", F.col("ts").cast("date"))
    categories = current_merchants(
        read_input(spark, data_dir, "bronze_merchants"), "category"
    )
    daily_counts = (
        filter_merchant_payins(facts)
        .groupBy("merchant_id", "day")
        .count()
        .join(categories.dropna(), "merchant_id")
        .groupBy("category", "day")
        .agg(F.sum("count").alias("count"))
    )
    last_day = F.col("last_day")
    cutoff = F.date_sub(last_day, HORIZON_DAYS)
    window = Window.partitionBy("category").orderBy("day")
    gap_end = F.coalesce(F.date_sub(F.lead("day").over(window), 1), last_day)
    series = (
        daily_counts.withColumn("last_day", facts.agg(F.max("day")).scalar())
        .withColumns({"first_day": F.min("day").over(window), "quiet_until": gap_end})
        .filter(F.col("first_day") <= cutoff)
        .withColumn("date", F.explode(F.sequence("day", "quiet_until")))
        .select(
            "category",
            F.col("date").alias("day"),
            F.when(F.col("date") == F.col("day"), F.col("count"))
            .otherwise(0)
            .alias("actual"),
            F.datediff("date", cutoff).alias("days_ahead"),
        )
    )
    return (
        forecast_counts(series, "category")
        .filter(F.col("days_ahead") > 0)
        .drop("days_ahead")
    )
