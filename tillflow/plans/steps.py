"""Individual steps of the recurring job, each runnable in isolation to inspect its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import parse_amount, amount_rejection_reason
from tillflow.functions.names import quoted
from tillflow.functions.times import Micros, parse_utc, to_wall_clock
from tillflow.operators import incremental, pages, records, summary, transactions
from tillflow.operators.columns import align_to_schema
from tillflow.operators.sets import union_all
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import DIRECTIONS, FACT_SCHEMA, FEEDS, PAYIN, PAYOUT, PAYOUTS
from tillflow.sources.inputs import get_load_numbers, read_input, read_watermarks


def unpack_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid pages into one row per record, with scan keys, page number and ``has_next``."""
    raw_records = pages.extract_record_fields(
        read_input(spark, data_dir, "feed_pages"), "id"
    )
    return raw_records.select(
        *pages.SCAN_KEYS, "page_no", "has_next", "record_no", "id"
    )


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any record on each page has the timestamp field; null if it has no records."""
    parsed = pages.parse_pages(read_input(spark, data_dir, "feed_pages"))
    has_column = F.when(
        F.col("record_count") > 0, pages.any_record_has_key("created_on")
    )
    return parsed.select("page_id", "source_name", has_column.alias("has_column"))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all records into one column per field, using dotted names for nested fields.

    Fields with mixed JSON types are serialized as JSON strings, and all-null fields become null
    string columns.
    """
    raw_records = pages.extract_all_records(read_input(spark, data_dir, "feed_pages"))
    declared_fields = list(
        dict.fromkeys(n for f in FEEDS for n in (*f.text_fields, f.time_field))
    )
    lineage_columns = ["page_id", "record_no", "source_name"]
    fields = records.infer_fields(raw_records, skip=declared_fields)
    flattened = raw_records.select(
        *lineage_columns,
        *records.flat_columns(fields, declared_fields, reserved=lineage_columns)
    )
    variant_columns = {
        name: F.to_json(quoted(name))
        for name, dtype in flattened.dtypes
        if "variant" in dtype
    }
    null_columns = {
        name: F.lit(None).cast("string")
        for name, dtype in flattened.dtypes
        if dtype == "void"
    }
    return flattened.withColumns(variant_columns | null_columns)


def parse_utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw timestamp and its parsed value, which is null if parsing fails."""
    return pages.extract_record_fields(
        read_input(spark, data_dir, "feed_pages"), "created_on"
    ).select(
        "page_id",
        "record_no",
        "source_name",
        F.col("created_on").alias("sent"),
        parse_utc("created_on").alias("created_on"),
    )


def newer_than_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all pages that are strictly after their feed's stored watermark."""
    return _read_records_after_watermarks(
        spark, data_dir, read_watermarks(spark, data_dir)
    ).drop("sent")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's count of landed records after its watermark, and its next watermark."""
    watermarks = read_watermarks(spark, data_dir)
    return incremental.summarize_load(
        _read_records_after_watermarks(spark, data_dir, watermarks), watermarks
    )


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bronze table of pay-outs batch by batch, creating it on the first write."""
    payouts = read_input(spark, data_dir, PAYOUTS.table_name)
    table = Warehouse.create(spark).bronze(PAYOUTS)
    for batch_no in get_load_numbers("batch_no", payouts):
        table.append(payouts.filter(F.col("batch_no") == batch_no), step=batch_no)
    return align_to_schema(table.read(), payouts.schema)


def strict_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and timestamp of every pay-out, before and after casting.

    An amount that the fact load would reject becomes null, with the reason in ``refusal``.
    """
    return read_input(spark, data_dir, "bronze_payouts").select(
        "id",
        F.col("txn_amount").alias("raw_amount"),
        parse_amount("txn_amount").alias("txn_amount"),
        "created_on",
        to_wall_clock("created_on").alias("ts"),
        amount_rejection_reason("txn_amount").alias("refusal"),
    )


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the bronze pay-ins to the fact schema and flag invalid amounts."""
    conformed = transactions.conform_bronze(
        read_input(spark, data_dir, "bronze_payins"), PAYIN
    )
    return conformed.select(
        *FACT_SCHEMA.names, transactions.has_bad_amount().alias("bad_amount")
    )


def union_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform and union the bronze pay-ins and pay-outs, keeping duplicates."""
    payins = read_input(spark, data_dir, "bronze_payins")
    payouts = read_input(spark, data_dir, "bronze_payouts")
    return transactions.conform_and_union(payins, payouts).select(*FACT_SCHEMA.names)


def latest_ts_or_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact load's watermarks: each direction's latest timestamp, or 1970-01-01."""
    facts = read_input(spark, data_dir, "fact_transactions")
    return union_all(incremental.latest_ts(facts, txn_type) for txn_type in DIRECTIONS)


def newer_than_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact load's backlog: bronze rows after the latest fact of their direction."""
    facts = read_input(spark, data_dir, "fact_transactions")
    return transactions.conform_and_union(
        incremental.filter_after_latest_fact(
            read_input(spark, data_dir, "bronze_payins"), facts, PAYIN
        ),
        incremental.filter_after_latest_fact(
            read_input(spark, data_dir, "bronze_payouts"), facts, PAYOUT
        ),
    ).select(*FACT_SCHEMA.names)


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a fact table from the valid bronze transactions, appending one direction at a time."""
    facts = Warehouse.create(spark).facts()
    for table_name, txn_type in (("bronze_payins", PAYIN), ("bronze_payouts", PAYOUT)):
        conformed = transactions.conform_bronze(
            read_input(spark, data_dir, table_name), txn_type
        )
        facts.append(transactions.filter_valid_facts(conformed))
    return facts.read()


def join_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the facts to all merchant rows on merchant id, dropping unmatched facts."""
    facts = read_input(spark, data_dir, "fact_transactions")
    return summary.join_facts_to_merchants(
        facts, read_input(spark, data_dir, "bronze_merchants")
    )


def conditional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum pay-ins and pay-outs and count transactions per merchant id, before the merchant join."""
    return summary.aggregate_facts(
        read_input(spark, data_dir, "fact_transactions"), ["merchant_id"]
    )


def grouped_txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per merchant name, category and KYC status."""
    return merchant_pnl(spark, data_dir).select(*summary.SUMMARY_KEYS, "txn_count")


def merchant_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant summary over the full history, without writing it."""
    facts = read_input(spark, data_dir, "fact_transactions")
    return summary.build_merchant_summary(
        facts, read_input(spark, data_dir, "bronze_merchants")
    )


def _read_records_after_watermarks(
    spark: SparkSession, data_dir: str, watermarks: dict[str, Micros]
) -> DataFrame:
    parsed = parse_utc_timestamp(spark, data_dir)
    return parsed.filter(
        F.col("created_on") > incremental.feed_watermark_column(watermarks)
    )
