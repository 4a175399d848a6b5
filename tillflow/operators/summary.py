"""The merchant summary: pay-in total, pay-out total and transaction count.

The summary joins each fact to every merchant row with the same id, so a duplicate merchant row
double-counts its transactions. Ids with the same name, category and KYC status are grouped
together, and all transaction statuses are included. ``quality.tables.summary_reconciliation``
reports the effect on the totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.amounts import sum_amounts
from tillflow.operators.joins import lookup_join
from tillflow.operators.merchants import filter_merchants_with_id
from tillflow.schemas import FACT_SCHEMA, PAYIN, PAYOUT

SUMMARY_KEYS = ("merchant_name", "category", "kyc_status")


def sum_amount_for(txn_type: str) -> Column:
    """Sum ``txn_amount`` for one transaction direction, returning 0 if it has no amounts."""
    return sum_amounts(F.when(F.col("txn_type") == txn_type, F.col("txn_amount")))


def aggregate_facts(
    facts: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Aggregate facts into ``total_payin``, ``total_payout``, ``txn_count`` and ``extra_aggs``."""
    return facts.groupBy(*keys).agg(
        sum_amount_for(PAYIN).alias("total_payin"),
        sum_amount_for(PAYOUT).alias("total_payout"),
        F.count("*").alias("txn_count"),
        *extra_aggs,
    )


def roll_up_totals(
    totals: DataFrame,
    keys: Sequence[str | Column],
    *extra_aggs: Column,
    times: str | None = None
) -> DataFrame:
    """Roll up ``aggregate_facts`` output to a coarser grain, weighted by the ``times`` column."""
    return totals.groupBy(*keys).agg(*rollup_aggregates(times), *extra_aggs)


def rollup_aggregates(times: str | None = None) -> list[Column]:
    """Return the aggregate expressions used by ``roll_up_totals``."""
    count = F.col("txn_count") * F.col(times) if times else F.col("txn_count")
    return [
        sum_amounts("total_payin", times).alias("total_payin"),
        sum_amounts("total_payout", times).alias("total_payout"),
        F.sum(count).alias("txn_count"),
    ]


def join_facts_to_merchants(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Join each fact to all matching merchant rows. Adaptive query execution handles skew."""
    return facts.join(_select_merchant_profiles(merchants), "merchant_id").select(
        *FACT_SCHEMA.names, *SUMMARY_KEYS
    )


def build_summary_from_totals(
    totals: DataFrame, merchants: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Build the summary from ``aggregate_facts`` output grouped by ``merchant_id``."""
    profiles = _select_merchant_profiles(merchants).groupBy(
        "merchant_id", *SUMMARY_KEYS
    )
    joined = lookup_join(
        profiles.agg(F.count("*").alias("copies")), totals, ["merchant_id"], "inner"
    )
    return roll_up_totals(joined, SUMMARY_KEYS, *extra_aggs, times="copies")


def build_merchant_summary(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build the merchant summary from ``facts``.

    Facts are pre-aggregated per merchant and duplicate merchant rows become a multiplier, which
    avoids both shuffling individual fact rows and join fan-out.
    """
    return build_summary_from_totals(aggregate_facts(facts, ["merchant_id"]), merchants)


def _select_merchant_profiles(merchants: DataFrame) -> DataFrame:
    profiles = filter_merchants_with_id(merchants).withColumn(
        "merchant_name", F.col("name")
    )
    return profiles.select("merchant_id", *SUMMARY_KEYS)
