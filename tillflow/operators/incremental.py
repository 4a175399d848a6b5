"""Watermarks and filters for incremental loads.

A watermark is the latest timestamp loaded so far. Only rows strictly after it are new, so reruns
are idempotent, and late-arriving rows or rows equal to the watermark are skipped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import EPOCH, Micros, time_literal, to_instant
from tillflow.schemas import DIRECTIONS, TIMESTAMP_NTZ


def filter_after_watermark(
    df: DataFrame, time_column: str, watermark: Micros
) -> DataFrame:
    """Return the rows strictly after ``watermark``, dropping those with a null timestamp."""
    data_type = df.schema[time_column].dataType
    return df.filter(F.col(time_column) > time_literal(watermark, data_type))


def latest_ts(facts: DataFrame, txn_type: str) -> DataFrame:
    """Return one row with ``txn_type`` and its latest ``ts``, or 1970-01-01 if it has no facts."""
    max_ts = F.coalesce(F.max("ts"), time_literal(EPOCH, TIMESTAMP_NTZ))
    matching_facts = facts.filter(F.col("txn_type") == txn_type)
    return matching_facts.agg(F.lit(txn_type).alias("txn_type"), max_ts.alias("ts"))


def filter_after_latest_fact(
    bronze: DataFrame, facts: DataFrame, txn_type: str
) -> DataFrame:
    """Return the bronze rows newer than the latest fact of their type, without triggering a job."""
    # Convert inside the subquery so that the comparison can be pushed down to the Parquet scan.
    watermark = latest_ts(facts, txn_type).select(to_instant("ts")).scalar()
    return bronze.filter(F.col("created_on") > watermark)


def get_fact_watermarks(facts: DataFrame) -> dict[str, Micros]:
    """Return the latest ``ts`` for each transaction direction that has facts."""
    watermarks = (
        facts.filter(F.col("txn_type").isin(*DIRECTIONS))
        .groupBy("txn_type")
        .agg(F.unix_micros(to_instant(F.max("ts"))))
    )
    return dict(watermarks.collect())


def get_feed_watermarks(
    watermarks: DataFrame, feed_names: Sequence[str]
) -> dict[str, Micros]:
    """Return the stored watermark for each given feed, or 1970-01-01 if it is missing or null."""
    stored = watermarks.filter(F.col("source_name").isin(*feed_names)).dropna()
    rows = stored.select("source_name", F.unix_micros("last_processed_ts")).collect()
    return dict.fromkeys(feed_names, EPOCH) | dict(rows)


def lookup_by_feed(values: Mapping[str, Column]) -> Column:
    """Look up each row's value by ``source_name``, returning null for unmapped feeds."""
    return F.coalesce(
        *(F.when(F.col("source_name") == name, v) for name, v in values.items())
    )


def feed_watermark_column(watermarks: Mapping[str, Micros]) -> Column:
    """Return the watermark for each row's ``source_name`` as an instant."""
    return lookup_by_feed(
        {name: time_literal(watermark) for name, watermark in watermarks.items()}
    )


def summarize_load(accepted: DataFrame, watermarks: Mapping[str, Micros]) -> DataFrame:
    """Return each feed's ``inserted`` row count and new watermark, unchanged if the count is 0."""
    feeds = accepted.sparkSession.range(1).select(
        F.explode(F.lit(list(watermarks))).alias("source_name")
    )
    baseline = feeds.select(
        "source_name",
        feed_watermark_column(watermarks).alias("time"),
        F.lit(0).alias("rows"),
    )
    return (
        baseline.union(accepted.select("source_name", "created_on", F.lit(1)))
        .groupBy("source_name")
        .agg(F.sum("rows").alias("inserted"), F.max("time").alias("last_processed_ts"))
    )
