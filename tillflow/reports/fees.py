"""Pay-out fee reports, built from nested feed fields that the fact table omits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import MONEY_TYPE, text_to_money
from tillflow.functions.json_values import as_whole_number, text_at, value_at
from tillflow.functions.times import parse_utc, to_wall_clock
from tillflow.operators.joins import max_per_key
from tillflow.operators.pages import extract_all_records, filter_by_feeds
from tillflow.schemas import PAYOUTS, SUCCESS
from tillflow.sources.inputs import read_input


def payout_rail_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate successful pay-outs and their fees by day and payment rail.

    Pay-outs are deduplicated by id, keeping the record from the latest poll. Records without an id
    fall back to a key of raw merchant id, timestamp and amount. Pay-outs with no rail or no
    parseable timestamp are grouped under null. ``without_amount`` counts those with a missing or
    unparseable amount, and ``without_fee`` those with no fee in whole cents.
    """
    pages = filter_by_feeds(read_input(spark, data_dir, "feed_pages"), PAYOUTS.name)
    value_cols = ["status", "created_on", "txn_amount"]
    records = extract_all_records(pages).select(
        "poll_no",
        *(
            text_at("record", name).alias(name)
            for name in ("id", "merchant_id", *value_cols)
        ),
        value_at("record", ["rail", "name"], "string").alias("rail"),
        as_whole_number(value_at("record", ["rail", "fee", "cents"])).alias(
            "fee_cents"
        ),
    )
    fallback_key = F.when(
        F.col("id").isNull(), F.struct("merchant_id", "created_on", "txn_amount")
    )
    keyed = records.withColumn("stand_in", fallback_key)
    fees = F.sum(F.col("fee_cents").cast("decimal(19,0)")) / 100
    return (
        max_per_key(
            keyed, ["id", "stand_in"], ["poll_no", *value_cols, "rail", "fee_cents"]
        )
        .filter(F.col("status") == SUCCESS)
        .withColumn("amount", text_to_money("txn_amount"))
        .groupBy(
            to_wall_clock(parse_utc("created_on")).cast("date").alias("day"), "rail"
        )
        .agg(
            F.count("*").alias("payouts"),
            F.zeroifnull(F.sum("amount")).cast(MONEY_TYPE).alias("paid_out"),
            F.zeroifnull(fees).cast(MONEY_TYPE).alias("fees"),
            F.count_if(F.col("amount").isNull()).alias("without_amount"),
            F.count_if(F.col("fee_cents").isNull()).alias("without_fee"),
        )
    )
