"""Totals and rankings for dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillflow.functions.amounts import MONEY_TYPE, sum_amounts
from tillflow.functions.times import month_start, to_wall_clock
from tillflow.operators.joins import max_per_key, lookup_join
from tillflow.operators.merchants import current_merchants
from tillflow.operators.summary import rollup_aggregates, aggregate_facts
from tillflow.operators.transactions import filter_payable_facts
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import DOUBLE, FAILED, LONG, PAYIN, SUCCESS, TEXT, columns
from tillflow.sources.inputs import read_input

DAILY_FLOWS_SCHEMA = columns(
    day=DateType(),
    txn_type=TEXT,
    status=TEXT,
    txn_count=LONG,
    total_amount=DOUBLE,
    merchants=LONG,
    share_of_day=DOUBLE,
)


def aggregate_daily_flows(facts: DataFrame) -> DataFrame:
    """Aggregate counts, amounts and active merchants by day, direction and normalized status."""
    status = F.coalesce(
        F.nullif(F.upper(F.trim("status")), F.lit("")), F.lit("UNKNOWN")
    )
    totals = facts.groupBy(
        F.col("ts").cast("date").alias("day"), "txn_type", status.alias("status")
    ).agg(
        F.count("*").alias("txn_count"),
        sum_amounts("txn_amount").alias("total_amount"),
        F.count_distinct("merchant_id").alias("merchants"),
    )
    daily_txn_count = F.sum("txn_count").over(Window.partitionBy("day", "txn_type"))
    return totals.withColumn("share_of_day", F.col("txn_count") / daily_txn_count)


def daily_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily dashboard table of transaction counts, amounts and active merchants.

    Returns one row per day, direction and status. Statuses are trimmed and uppercased, and default
    to ``UNKNOWN``. ``share_of_day`` is the row's share of transactions for its day and direction.
    """
    table = Warehouse.create(spark).table("daily_flow_totals", DAILY_FLOWS_SCHEMA)
    table.replace(
        aggregate_daily_flows(read_input(spark, data_dir, "fact_transactions"))
    )
    return table.read()


def category_kyc_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum pay-ins and pay-outs by category and KYC status, with subtotals and a grand total.

    Each fact counts once, under its merchant's latest record; facts without a merchant are
    excluded. ``level`` is ``both``, ``category``, ``kyc`` or ``total``, which distinguishes a
    subtotal from a group whose category or status is actually null.
    """
    totals = aggregate_facts(
        read_input(spark, data_dir, "fact_transactions"), ["merchant_id"]
    )
    merchants = read_input(spark, data_dir, "bronze_merchants")
    level = F.lit(["both", "category", "kyc", "total"])[F.grouping_id()]
    cube = (
        totals.join(
            current_merchants(merchants, "category", "kyc_status"), "merchant_id"
        )
        .cube("category", "kyc_status")
        .agg(
            level.alias("level"), *rollup_aggregates(), F.count("*").alias("merchants")
        )
    )
    return cube.select("level", *(name for name in cube.columns if name != "level"))


def top_merchants_by_category(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank merchants by settled pay-in volume within each category and month.

    Uses each merchant's latest category and name, and breaks ties by merchant id. Returns the
    ``top_n`` merchants, each with its ``share`` of the category's volume in that month.
    """
    facts = read_input(spark, data_dir, "fact_transactions")
    merchants = read_input(spark, data_dir, "bronze_merchants")
    volumes = (
        filter_payable_facts(
            facts.filter((F.col("txn_type") == PAYIN) & (F.col("status") == SUCCESS))
        )
        .groupBy("merchant_id", month_start("ts").alias("month"))
        .agg(F.sum("amount").cast(MONEY_TYPE).alias("volume"))
        .join(current_merchants(merchants, "category", "name"), "merchant_id")
    )
    keys = ["month", "category"]
    totals = volumes.groupBy(*keys).agg(F.sum("volume").cast("double").alias("total"))
    # Spark applies the top-N limit within each task before the shuffle, so no single task
    # receives every row of a large category.
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("volume"), "merchant_id")
    )
    top_merchants = volumes.withColumn("place", rank).filter(F.col("place") <= top_n)
    return lookup_join(top_merchants, totals, keys).select(
        *keys,
        "place",
        "merchant_id",
        F.col("name").alias("merchant_name"),
        "volume",
        (F.col("volume") / F.col("total")).alias("share"),
    )


def payin_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly pay-in success rates by payment method and tag.

    Pay-ins are deduplicated by id, using the status, method and week of the latest row, and count
    under every tag found on any of their rows. ``success_rate`` is the share of successes among
    the pay-ins that either succeeded or failed.
    """
    payins = read_input(spark, data_dir, "bronze_payins").filter(
        F.col("id").isNotNull()
    )
    cleaned = payins.withColumns(
        {
            "status": F.upper(F.trim("status")),
            "pay_method": F.lower(F.trim("pay_method")),
        }
    )
    latest = max_per_key(cleaned, ["id"], ["created_on", "status", "pay_method"])
    tags = payins.select("id", F.explode("tags").alias("tag")).dropna().distinct()
    week = F.trunc(to_wall_clock("created_on").cast("date"), "week")
    succeeded, failed = (
        F.count_if(F.col("status") == status) for status in (SUCCESS, FAILED)
    )
    return (
        latest.join(tags, "id", "left")
        .groupBy(week.alias("week"), "pay_method", "tag")
        .agg(
            F.count("*").alias("payins"),
            succeeded.alias("succeeded"),
            failed.alias("failed"),
            F.try_divide(succeeded, succeeded + failed).alias("success_rate"),
        )
    )
