"""Range scans of the fact table, and repairs for gaps and duplicates left by append-only loading.

Each repair is idempotent and runs as a single commit, so the table stays readable if the repair
fails.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import time_literal, time_span, to_micros
from tillflow.operators.joins import max_per_key, null_safe_semi_join, anti_join_stored
from tillflow.operators.sets import union_all
from tillflow.operators.transactions import (
    conform_bronze,
    conform_and_union,
    filter_valid_facts,
    has_bad_amount,
)
from tillflow.plans.silver import stored_marks
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import FACT_SCHEMA, PAYIN, PAYOUT
from tillflow.sources.inputs import read_input
from tillflow.sources.table import Table
from tillflow.workspace import ScratchSpace, materialize

log = logging.getLogger(__name__)

TRANSACTION_KEY = ["id", "txn_type"]
# Deduplication order: keep the latest row, breaking ties by the greatest of the other columns.
PRECEDENCE_COLUMNS = ["ts", "status", "merchant_id", "txn_amount"]


@dataclass(frozen=True)
class BackfillReport:
    """Counts of the missing rows that a backfill appended and skipped."""

    appended: int = 0
    left_out_for_bad_amounts: int = 0


def read_facts(
    facts: Table, txn_type: str | None = None, after: datetime | None = None
) -> DataFrame:
    """Read the facts, optionally for one direction and strictly after a timestamp (UTC if naive).

    Earlier months are never listed, partition pruning skips the other direction, and Parquet
    statistics skip the earlier rows of the first month.
    """
    df = facts.read(start=None if after is None else to_micros(after) + 1)
    return df if txn_type is None else df.filter(F.col("txn_type") == txn_type)


def backfill(facts: Table, payins: DataFrame, payouts: DataFrame) -> BackfillReport:
    """Append the bronze rows at or before the watermark that are missing from the fact table.

    Only the facts in the time range of those rows are read. Watermarks are unchanged.
    """
    bronze_by_type = {PAYIN: payins, PAYOUT: payouts}
    watermarks = stored_marks(facts)
    if not watermarks:
        return BackfillReport()
    candidates = union_all(
        conform_bronze(
            bronze_by_type[txn_type].filter(
                F.col("created_on") <= time_literal(watermark)
            ),
            txn_type,
        )
        for txn_type, watermark in watermarks.items()
    ).drop("record")
    span = time_span(candidates, "ts")
    if span is None:
        return BackfillReport()

    existing = facts.read(start=span.first, end=span.last)
    with ScratchSpace(facts.spark) as scratch:
        missing = scratch.materialize(
            anti_join_stored(candidates, existing, [*TRANSACTION_KEY, "ts"])
        )
        counts = missing.agg(
            F.count_if(~has_bad_amount()), F.count_if(has_bad_amount())
        )
        report = BackfillReport(*counts.first())
        if report.appended:
            facts.append(filter_valid_facts(missing))
    return report


def deduplicate_transactions(facts: DataFrame) -> DataFrame:
    """Return the latest row for each transaction, with its input row count as ``source_rows``.

    Rows with a null id can't be matched by key, so only their exact duplicates are removed.
    """
    null_id_key = F.when(F.col("id").isNull(), F.struct(*PRECEDENCE_COLUMNS))
    return (
        facts.groupBy(*TRANSACTION_KEY, null_id_key)
        .agg(
            F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("kept"),
            F.count("*").alias("source_rows"),
        )
        .select(*TRANSACTION_KEY, "kept.*", "source_rows")
        .select(*FACT_SCHEMA.names, "source_rows")
    )


def compact(facts: Table) -> DataFrame:
    """Overwrite the table with the output of ``deduplicate_transactions`` and return those rows."""
    compacted = materialize(deduplicate_transactions(facts.read()))
    facts.replace(compacted)
    return compacted


def merge_by_id(facts: Table, payins: DataFrame, payouts: DataFrame) -> DataFrame:
    """Upsert transactions in one commit: insert new ids and update those with a newer bronze row.

    Returns the changes, with their ``action`` and the number of ``replaced_rows``.
    """
    records_with_id = conform_and_union(payins, payouts).filter(F.col("id").isNotNull())
    incoming = max_per_key(records_with_id, TRANSACTION_KEY, PRECEDENCE_COLUMNS)
    existing = (
        null_safe_semi_join(facts.read(), records_with_id, TRANSACTION_KEY)
        .groupBy(*TRANSACTION_KEY)
        .agg(F.max("ts").alias("stored_ts"), F.count("*").alias("stored_rows"))
    )
    is_new = F.col("stored_ts").isNull()
    changes = materialize(
        incoming.join(existing, TRANSACTION_KEY, "left")
        .filter(is_new | (F.col("ts") > F.col("stored_ts")))
        .select(
            *FACT_SCHEMA.names,
            F.when(is_new, "insert").otherwise("update").alias("action"),
            F.coalesce("stored_rows", F.lit(0)).alias("replaced_rows"),
        )
    )
    # Most changes are inserts. Materialize the few updated keys separately so their size is known.
    updated_keys = materialize(
        changes.filter(F.col("action") == "update").select(*TRANSACTION_KEY)
    )
    facts.upsert(changes, TRANSACTION_KEY, replacing=updated_keys)
    return changes


def fact_range_scan(
    spark: SparkSession,
    data_dir: str,
    txn_type: str | None = PAYOUT,
    after: datetime | None = datetime(2024, 10, 1),
) -> DataFrame:
    """Write the facts partitioned by month and direction, then read one direction after a time.

    Returns the stored facts of ``txn_type`` strictly after ``after``, unchanged. Either filter may
    be None. Partition pruning takes the place of an index: the rest of the table isn't read.
    """
    facts = Warehouse.create(spark).facts()
    facts.replace(read_input(spark, data_dir, "fact_transactions"))
    return read_facts(facts, txn_type, after)


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the late-arriving transactions that the incremental load skipped.

    A bronze row is missing if it is no later than the latest fact of its direction and no fact
    matches its direction, id and timestamp. Returns the appended facts; missing rows with invalid
    amounts are skipped and their count is logged.
    """
    facts = Warehouse.create(spark, data_dir, "fact_transactions").facts()
    start_version = facts.version
    payins = read_input(spark, data_dir, "bronze_payins")
    report = backfill(facts, payins, read_input(spark, data_dir, "bronze_payouts"))
    if skipped_count := report.left_out_for_bad_amounts:
        log.warning("the backfill left out %s rows for bad amounts", skipped_count)
    return facts.read(since=start_version)


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table without duplicate and superseded rows.

    Keeps the latest row per direction and id. Returns the compacted rows, each with its input row
    count as ``source_rows``.
    """
    return compact(Warehouse.create(spark, data_dir, "fact_transactions").facts())


def fact_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending bronze rows into the fact table by transaction id and return the changes.

    The latest bronze row per direction and id is an ``insert`` if the id is new, and an ``update``
    if it is later than all existing facts for that id, which it replaces. Invalid amounts become
    null.
    """
    facts = Warehouse.create(spark, data_dir, "fact_transactions").facts()
    payins = read_input(spark, data_dir, "bronze_payins")
    return merge_by_id(facts, payins, read_input(spark, data_dir, "bronze_payouts"))
