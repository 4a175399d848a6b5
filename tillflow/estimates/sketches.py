"""Estimate distinct counts, quantiles and heavy hitters with bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillflow.functions.amounts import is_finite
from tillflow.functions.times import month_start
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import LONG, SUCCESS, TEXT, columns
from tillflow.session import shuffle_partitions
from tillflow.sources.inputs import get_load_numbers, read_input
from tillflow.sources.table import Table

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# A frequent-items sketch of this size has an error below 0.05% of the row count.
TRACKED_PAYERS = 10_000

PAYER_SKETCHES_SCHEMA = columns(
    merchant_id=TEXT, payin_rows=LONG, payer_sketch=BinaryType()
)


def _distinct_sketch(column: str) -> Column:
    """Aggregate a column into an HLL sketch, hashing first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION
    )


def merge_payer_sketches(sketch_table: Table, batch_no: int, payins: DataFrame) -> None:
    """Merge a batch into each merchant's stored sketch, skipping already committed batches."""
    batch_sketches = (
        payins.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count("*"), _distinct_sketch("payer_id"))
    )
    by_merchant = sketch_table.read().union(batch_sketches).groupBy("merchant_id")
    sketch_table.replace(
        by_merchant.agg(
            F.sum("payin_rows").alias("payin_rows"),
            F.hll_union_agg("payer_sketch").alias("payer_sketch"),
        ),
        step=batch_no,
    )


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally estimate distinct payers per merchant without rereading earlier batches.

    Returns each merchant's exact pay-in row count and its estimated ``payers``, which is
    usually accurate to within 2%. Only one sketch per merchant is stored between batches.
    """
    payins = read_input(spark, data_dir, "bronze_payins")
    sketch_table = Warehouse.create(spark).table(
        "payer_sketches", PAYER_SKETCHES_SCHEMA
    )
    for batch_no in get_load_numbers("batch_no", payins):
        merge_payer_sketches(
            sketch_table, batch_no, payins.filter(F.col("batch_no") == batch_no)
        )
    payer_count = F.hll_sketch_estimate("payer_sketch").alias("payers")
    return sketch_table.read().select("merchant_id", "payin_rows", payer_count)


def approx_rolling_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many merchants had a successful transaction in the last 1, 7 and 30 days.

    Facts are pre-aggregated to one sketch per day and transaction type, so only the sketches are
    exploded across the rolling windows that include them.
    """
    window_days = (1, 7, 30)
    daily_sketches = (
        read_input(spark, data_dir, "fact_transactions")
        .filter((F.col("status") == SUCCESS) & F.col("merchant_id").isNotNull())
        .groupBy("txn_type", F.col("ts").cast("date").alias("traded_on"))
        .agg(_distinct_sketch("merchant_id").alias("sketch"))
    )

    def estimate_active_merchants(days: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(F.col("age") < days, F.col("sketch")), True
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"active_{days}d")

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.lit(list(range(max(window_days)))))
        )
        .groupBy("txn_type", F.date_add("traded_on", "age").alias("day"))
        .agg(*map(estimate_active_merchants, window_days))
        .filter(F.col("active_1d") > 0)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per transaction type and month.

    Includes all finite amounts, regardless of sign or status. Each estimate is a value present
    in the data, and ``txn_count`` is exact.
    """
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "txn_amount", [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    return (
        read_input(spark, data_dir, "fact_transactions")
        .filter(is_finite("txn_amount"))
        .groupBy("txn_type", month_start("ts").alias("month"))
        .agg(
            F.count("*").alias("txn_count"),
            *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
        )
    )


def approx_heavy_payers(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find payers that account for roughly ``min_share`` or more of all pay-in attempts.

    Returns their estimated ``attempts`` and the exact ``total_attempts``. The default threshold
    includes every payer at or above 0.2% and none below 0.1%.

    Each input partition shuffles a single sketch instead of all its payers, and the sketches
    are merged in as many groups as there are shuffle partitions.
    """
    payins = read_input(spark, data_dir, "bronze_payins").filter(
        F.col("payer_id").isNotNull()
    )
    top_payers = F.expr(f"approx_top_k(payer_id, {TRACKED_PAYERS}, {TRACKED_PAYERS})")
    return (
        payins.withColumn(
            "merger", F.pmod(F.spark_partition_id(), shuffle_partitions(spark))
        )
        .groupBy("merger")
        .agg(top_payers.alias("frequent"))
        .select(F.inline("frequent"))
        .groupBy(F.col("item").alias("payer_id"))
        .agg(F.sum("count").alias("attempts"))
        .withColumn("total_attempts", payins.agg(F.count("*")).scalar())
        .filter(F.col("attempts") >= min_share * F.col("total_attempts"))
    )
