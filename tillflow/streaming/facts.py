"""Streaming jobs that load the fact table and maintain aggregates over it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.amounts import sum_amounts
from tillflow.functions.times import time_spans
from tillflow.operators.joins import anti_join_stored
from tillflow.operators.summary import (
    SUMMARY_KEYS,
    roll_up_totals,
    aggregate_facts,
    build_summary_from_totals,
)
from tillflow.operators.transactions import (
    conform_and_union,
    filter_valid_facts,
    has_bad_amount,
    filter_rejected_rows,
)
from tillflow.plans.silver import set_aside
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import (
    DOUBLE,
    FACT_SCHEMA,
    FAILED,
    LONG,
    SUMMARY_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
)
from tillflow.sources.inputs import read_input, read_input_stream
from tillflow.sources.table import Table
from tillflow.streaming.runner import (
    EVERY_FIVE_MINUTES,
    AVAILABLE_NOW,
    Trigger,
    start_stream,
)
from tillflow.workspace import cached

LIVE_SUMMARY_SCHEMA = columns(SUMMARY_SCHEMA, last_ts=TIMESTAMP_NTZ)
FIVE_MINUTE_TOTALS_SCHEMA = columns(
    window_start=TIMESTAMP_NTZ,
    txn_type=TEXT,
    txn_count=LONG,
    failed_count=LONG,
    total_amount=DOUBLE,
)


def live_summary(warehouse: Warehouse) -> Table:
    """Return the merchant summary table from ``start_live_summary``, including ``last_ts``."""
    return warehouse.table("live_merchant_pnl", LIVE_SUMMARY_SCHEMA)


def five_minute_totals(warehouse: Warehouse) -> Table:
    """Return the totals table maintained by ``start_five_minute_totals``."""
    return warehouse.table("five_minute_totals", FIVE_MINUTE_TOTALS_SCHEMA)


def start_fact_append(
    warehouse: Warehouse,
    payins: DataFrame,
    payouts: DataFrame,
    trigger: Trigger = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Append deduplicated transactions to the fact table and quarantine invalid amounts.

    A replayed row keeps its original timestamp however late it arrives, so deduplication only scans
    the days present in the micro-batch.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            if spans := time_spans(batch_df, "ts"):
                set_aside(
                    warehouse.quarantine(), filter_rejected_rows(batch_df).distinct()
                )
                facts = warehouse.facts()
                existing_df = facts.read(spans=spans)
                facts.append(
                    anti_join_stored(
                        filter_valid_facts(batch_df).distinct(),
                        existing_df,
                        FACT_SCHEMA.names,
                    )
                )

    stream_df = conform_and_union(payins, payouts)
    stream_df = stream_df.withColumn(
        "record", F.when(has_bad_amount(), F.col("record"))
    )
    return start_stream(warehouse, "fact_append", stream_df, process_batch, trigger)


def start_live_summary(
    warehouse: Warehouse,
    facts: DataFrame,
    merchants: DataFrame,
    trigger: Trigger = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Merge each micro-batch into the merchant summary without rereading earlier facts."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_last_ts = F.max("last_ts").alias("last_ts")
        totals_df = aggregate_facts(
            batch_df, ["merchant_id"], F.max("ts").alias("last_ts")
        )
        table = live_summary(warehouse)
        combined_df = table.read().union(
            build_summary_from_totals(totals_df, merchants, max_last_ts)
        )
        table.replace(
            roll_up_totals(combined_df, SUMMARY_KEYS, max_last_ts), step=batch_id
        )

    stream_df = facts.select("merchant_id", "txn_type", "txn_amount", "ts")
    return start_stream(warehouse, "live_summary", stream_df, process_batch, trigger)


def start_five_minute_totals(
    warehouse: Warehouse, facts: DataFrame, trigger: Trigger = EVERY_FIVE_MINUTES
) -> StreamingQuery:
    """Maintain counts and amounts per transaction type and five-minute window, including late data.

    State is one row per window and transaction type. It grows with time rather than data volume, so
    it is kept in Spark's state store.
    """
    totals_df = (
        facts.groupBy(F.window("ts", "5 minutes"), "txn_type")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(F.col("status") == FAILED).alias("failed_count"),
            sum_amounts("txn_amount").alias("total_amount"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            # Fully consume the batch, even on replay, so that Spark commits its state.
            if updates_df.count():
                five_minute_totals(warehouse).upsert(
                    updates_df.hint("rebalance"),
                    ["window_start", "txn_type"],
                    step=batch_id,
                )

    return start_stream(
        warehouse, "five_minute_totals", totals_df, process_batch, trigger, "update"
    )


def stream_fact_dedup_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze pay-ins and pay-outs into a new fact table, deduplicating replayed rows.

    Returns the table contents. Rows are deduplicated on all six columns, so a repeated ID with a
    different status or timestamp is a separate fact.
    """
    warehouse = Warehouse.create(spark)
    payins = read_input_stream(spark, data_dir, "bronze_payins")
    payouts = read_input_stream(spark, data_dir, "bronze_payouts")
    start_fact_append(warehouse, payins, payouts, AVAILABLE_NOW).awaitTermination()
    return warehouse.facts().read()


def stream_merchant_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts into an incrementally maintained merchant summary.

    Returns the summary, with each row's latest transaction timestamp in ``last_ts``.
    """
    warehouse = Warehouse.create(spark)
    facts = read_input_stream(spark, data_dir, "fact_transactions")
    merchants = read_input(spark, data_dir, "bronze_merchants")
    start_live_summary(warehouse, facts, merchants, AVAILABLE_NOW).awaitTermination()
    return live_summary(warehouse).read()


def stream_five_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact stream over five-minute tumbling windows.

    Returns one row per non-empty window and transaction type, with the transaction count, failed
    count and total amount across all statuses.
    """
    warehouse = Warehouse.create(spark)
    facts = read_input_stream(spark, data_dir, "fact_transactions")
    start_five_minute_totals(warehouse, facts, AVAILABLE_NOW).awaitTermination()
    return five_minute_totals(warehouse).read()
