"""Statements, balances and audit trails, in exact cents.

Balances include only settled transactions: successful pay-ins and pay-outs with a merchant id. A
matching merchant record is not required.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.amounts import MONEY_TYPE, is_payable, to_cents
from tillflow.functions.times import epoch_hours, month_start
from tillflow.operators.ordered import with_previous_values, running_sums
from tillflow.operators.transactions import filter_payable_facts, filter_settled_facts
from tillflow.schemas import PAYIN, PAYOUT
from tillflow.sources.inputs import read_input
from tillflow.workspace import materialize

# A payment is at least one cent, so each bucket holds at most ten million payments per direction.
_AMOUNT_PER_SLICE = 100_000


def merchant_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly statement of settled pay-ins and pay-outs for each merchant.

    From its first active month on, a merchant has a row for every month in which any merchant
    transacted, even if it was inactive itself. Each opening balance is the prior closing balance.
    """

    def sum_paid(txn_type: str) -> Column:
        return F.sum(
            F.when(F.col("txn_type") == txn_type, F.col("amount")).otherwise(0)
        )

    monthly = materialize(
        filter_settled_facts(read_input(spark, data_dir, "fact_transactions"))
        .groupBy("merchant_id", month_start("ts").alias("traded_in"))
        .agg(
            sum_paid(PAYIN).alias("paid_in"),
            sum_paid(PAYOUT).alias("paid_out"),
            F.count("*").alias("txn_count"),
        )
    )
    window = Window.partitionBy("merchant_id").orderBy("traded_in")
    balances = monthly.select(
        "*",
        F.sum(F.col("paid_in") - F.col("paid_out"))
        .over(window)
        .alias("closing_balance"),
        F.lead("traded_in").over(window).alias("trades_next"),
    ).withColumn("calendar", monthly.agg(F.collect_set("traded_in")).scalar())

    # Forward-fill each active month's balance up to the merchant's next active month.
    def is_in_range(month: Column) -> Column:
        before_next = F.coalesce(month < F.col("trades_next"), F.lit(True))
        return (month >= F.col("traded_in")) & before_next

    filled = balances.withColumn(
        "month", F.explode(F.filter("calendar", is_in_range))
    ).withColumns(
        {
            name: F.when(F.col("month") == F.col("traded_in"), F.col(name)).otherwise(0)
            for name in ("paid_in", "paid_out", "txn_count")
        }
    )
    opening_balance = F.col("closing_balance") - F.col("paid_in") + F.col("paid_out")
    return filled.select(
        "merchant_id",
        "month",
        opening_balance.cast(MONEY_TYPE).alias("opening_balance"),
        *(
            F.col(name).cast(MONEY_TYPE)
            for name in ("paid_in", "paid_out", "closing_balance")
        ),
        "txn_count",
    )


def merchant_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant's running balance as of each settled transaction.

    Transactions with the same timestamp share one balance. A pay-out that leaves the balance below
    zero is flagged as ``overdrawn``.
    """
    is_payout = F.col("txn_type") == PAYOUT
    base_cols = ["merchant_id", "id", "txn_type", "ts"]
    transactions = filter_settled_facts(
        read_input(spark, data_dir, "fact_transactions")
    ).select(
        *base_cols,
        F.when(is_payout, -F.col("amount"))
        .otherwise(F.col("amount"))
        .alias("signed_amount"),
    )
    sum_cols = {"balance": "signed_amount"}
    return running_sums(
        transactions, ["merchant_id"], ["ts"], sum_cols, epoch_hours("ts")
    ).select(
        *base_cols,
        F.col("signed_amount").cast(MONEY_TYPE),
        F.col("balance").cast(MONEY_TYPE),
        (is_payout & (F.col("balance") < 0)).alias("overdrawn"),
    )


def payout_fifo_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate pay-ins to pay-outs in FIFO order for settlement reports.

    Each transaction covers a range of the cumulative amount for its merchant and direction.
    Returns one row per pay-out and pay-in whose ranges overlap, with the ``amount`` of the overlap.
    Amounts paid out in excess of all pay-ins have a null pay-in. Exact duplicates count once.

    An overlap begins at the later of the two range starts. Sorting by start and pairing each range
    with the open range of the opposite direction finds every overlap exactly once, without a
    range join.
    """
    is_payin = F.col("txn_type") == PAYIN
    amount_range = F.struct("id", "ts", "end")
    ranges = _cumulative_amount_ranges(
        read_input(spark, data_dir, "fact_transactions")
    ).select(
        "merchant_id",
        "rough_start",
        "start",
        "txn_type",
        F.when(is_payin, amount_range).alias("payin"),
        F.when(~is_payin, amount_range).alias("payout"),
    )
    order_cols = ["rough_start", "start", "txn_type"]
    fill_cols = {"open_payin": "payin", "open_payout": "payout"}
    bucket = F.floor(F.col("rough_start") / _AMOUNT_PER_SLICE)
    pairs = with_previous_values(
        ranges, ["merchant_id"], order_cols, fill_cols, bucket
    ).withColumns(
        {
            current: F.coalesce(current, previous)
            for previous, current in fill_cols.items()
        }
    )
    overlap = F.least("payin.end", "payout.end") - F.col("start")
    return pairs.filter(F.col("payout").isNotNull() & (overlap > 0)).select(
        "merchant_id",
        F.col("payout.id").alias("payout_id"),
        F.col("payout.ts").alias("payout_ts"),
        F.col("payin.id").alias("payin_id"),
        F.col("payin.ts").alias("payin_ts"),
        overlap.cast(MONEY_TYPE).alias("amount"),
    )


def _cumulative_amount_ranges(facts: DataFrame) -> DataFrame:
    """Compute each transaction's cumulative start and end amount per merchant and direction."""
    keys = ["merchant_id", "txn_type"]
    order_cols = ["ts", "id", "txn_amount"]
    deduped = materialize(
        filter_settled_facts(facts)
        .filter(F.col("id").isNotNull() & is_payable("txn_amount"))
        .select("id", "ts", "txn_amount", *keys)
        .distinct()
        .withColumn("amount", to_cents("txn_amount"))
    )
    sum_cols = {"end": "amount"}
    cumulative = running_sums(
        deduped, keys, order_cols, sum_cols, epoch_hours("ts"), with_closings=True
    )
    # A trailing sentinel pay-in with a null id and end matches any unfunded pay-out amount.
    is_payment = F.col("id").isNotNull()
    ranges = cumulative.filter(is_payment | (F.col("txn_type") == PAYIN)).select(
        *keys,
        "id",
        "ts",
        (F.col("end") - F.zeroifnull("amount")).alias("start"),
        F.when(is_payment, F.col("end")).alias("end"),
    )
    # High-precision decimals sort slowly. A double sort key resolves nearly every comparison.
    return materialize(ranges.withColumn("rough_start", F.col("start").cast("double")))


def audit_monetary_sample(
    spark: SparkSession, data_dir: str, interval: int = 10_000
) -> DataFrame:
    """Select a deterministic monetary unit sample with the given sampling ``interval``.

    Transactions are summed per direction in time order, regardless of status. A transaction is
    selected when it takes the running total to or past a multiple of the interval, so larger
    amounts are more likely to be selected and amounts of at least one interval always are.
    ``picks`` counts the multiples reached.
    """
    order_cols = ["ts", "id", "merchant_id", "amount"]
    facts = filter_payable_facts(read_input(spark, data_dir, "fact_transactions"))
    # Add a unique row id as a tiebreaker so exact duplicates get separate running totals.
    numbered = materialize(
        facts.select(
            "txn_type", *order_cols, F.monotonically_increasing_id().alias("row_no")
        )
    )

    def count_intervals(total: Column) -> Column:
        return F.call_function("div", total.cast("bigint"), F.lit(interval))

    total = F.col("running_total")
    hit_count = count_intervals(total) - count_intervals(total - F.col("amount"))
    return (
        running_sums(
            numbered, ["txn_type"], [*order_cols, "row_no"], {"running_total": "amount"}
        )
        .filter(hit_count > 0)
        .select(
            "txn_type",
            "id",
            "merchant_id",
            "ts",
            F.col("amount").cast(MONEY_TYPE),
            total.cast(MONEY_TYPE),
            hit_count.alias("picks"),
        )
    )
