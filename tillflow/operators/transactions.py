"""Conform bronze pay-ins and pay-outs to the fact schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.amounts import (
    is_payable,
    is_within_limit,
    parse_amount,
    amount_rejection_reason,
    to_cents,
)
from tillflow.functions.names import quoted
from tillflow.functions.times import to_wall_clock
from tillflow.schemas import (
    DIRECTIONS,
    FACT_SCHEMA,
    PAYIN,
    PAYOUT,
    QUARANTINE_SCHEMA,
    SUCCESS,
)

_RECORD_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def conform_bronze(bronze: DataFrame, txn_type: str) -> DataFrame:
    """Map bronze rows to the six fact columns, plus ``raw_amount`` and the full ``record`` as JSON.

    An unparseable amount yields a null ``txn_amount``; see ``has_bad_amount``. The two extra
    columns are pruned unless selected, so they add no cost otherwise.
    """
    raw_amount = F.col("txn_amount").cast("string")
    return bronze.select(
        F.col("id").cast("string"),
        F.col("merchant_id").cast("string"),
        parse_amount(raw_amount).alias("txn_amount"),
        F.col("status").cast("string"),
        F.lit(txn_type).alias("txn_type"),
        to_wall_clock("created_on").alias("ts"),
        raw_amount.alias("raw_amount"),
        F.to_json(F.struct(*map(quoted, bronze.columns)), _RECORD_JSON_OPTIONS).alias(
            "record"
        ),
    )


def conform_and_union(payins: DataFrame, payouts: DataFrame) -> DataFrame:
    """Conform and union pay-ins and pay-outs, keeping duplicates."""
    return conform_bronze(payins, PAYIN).unionByName(conform_bronze(payouts, PAYOUT))


def has_bad_amount() -> Column:
    """Check whether a conformed row's raw amount is not a finite number. Null amounts are valid."""
    return F.col("raw_amount").isNotNull() & F.col("txn_amount").isNull()


def filter_valid_facts(conformed: DataFrame) -> DataFrame:
    """Return the conformed rows that are valid for the fact table."""
    return conformed.filter(~has_bad_amount()).select(*FACT_SCHEMA.names)


def filter_rejected_rows(conformed: DataFrame) -> DataFrame:
    """Return rows with an invalid amount and their rejection reason, in the quarantine schema."""
    reason = amount_rejection_reason("raw_amount")
    return (
        conformed.filter(has_bad_amount())
        .withColumn("reason", reason)
        .select(*QUARANTINE_SCHEMA.names)
    )


def filter_payable_facts(facts: DataFrame) -> DataFrame:
    """Return the facts of at least one cent, with their exact ``amount``."""
    return facts.filter(is_payable("txn_amount")).withColumn(
        "amount", to_cents("txn_amount")
    )


def filter_settled_facts(facts: DataFrame) -> DataFrame:
    """Return successful facts that count towards a merchant's balance, with an exact ``amount``."""
    return facts.filter(
        F.col("txn_type").isin(*DIRECTIONS)
        & (F.col("status") == SUCCESS)
        & F.col("merchant_id").isNotNull()
        & is_within_limit("txn_amount")
    ).withColumn("amount", to_cents("txn_amount"))
