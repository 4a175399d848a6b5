"""Views of the bronze merchants table, which may contain multiple rows per id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import max_per_key


def filter_merchants_with_id(merchants: DataFrame) -> DataFrame:
    """Drop rows with a null ``id`` and rename the column to ``merchant_id``."""
    return (
        merchants.dropna(subset="id").withColumn("merchant_id", F.col("id")).drop("id")
    )


def current_merchants(merchants: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of each merchant's latest row, breaking ties by last batch, then value."""
    order = ["created_on", "batch_no", *columns]
    latest = max_per_key(filter_merchants_with_id(merchants), ["merchant_id"], order)
    return latest.select("merchant_id", *columns)


def get_first_recorded_times(merchants: DataFrame) -> DataFrame:
    """Return each merchant's earliest ``created_on`` as ``first_recorded``."""
    by_merchant = filter_merchants_with_id(merchants).groupBy("merchant_id")
    return by_merchant.agg(F.min("created_on").alias("first_recorded"))
