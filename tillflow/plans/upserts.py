"""Current-state tables with one row per id, keeping late records and updates that watermarks drop.

Every record on a valid page is processed, regardless of its timestamp and even if the page is
outside its scan's page sequence. Pending polls are parsed together and deduplicated to one record
per poll and id. Each poll is then merged in its own commit, so a failed merge leaves the previous
state intact and a poll is never merged twice.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.amounts import parse_amount
from tillflow.functions.times import parse_utc
from tillflow.operators.joins import max_per_key, prefilter_by_key_hash
from tillflow.operators.merchants import current_merchants, filter_merchants_with_id
from tillflow.operators.pages import filter_by_feeds, extract_record_fields
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import (
    DOUBLE,
    TIMESTAMP,
    INT,
    MERCHANTS,
    PAYINS,
    PAYOUTS,
    TEXT,
    columns,
)
from tillflow.sources.inputs import get_load_numbers, read_input
from tillflow.sources.table import Table
from tillflow.workspace import ScratchSpace

CURRENT_TRANSACTIONS_SCHEMA = columns(
    source_name=TEXT,
    id=TEXT,
    merchant_id=TEXT,
    txn_amount=DOUBLE,
    status=TEXT,
    created_on=TIMESTAMP,
    first_poll=INT,
    last_poll=INT,
)
CURRENT_MERCHANTS_SCHEMA = columns(
    merchant_id=TEXT, name=TEXT, category=TEXT, kyc_status=TEXT, changed_in_poll=INT
)
# Deduplication order: for each poll and id, keep the record that sorts highest on these columns.
TRANSACTION_VALUE_COLUMNS = ("created_on", "status", "merchant_id", "txn_amount")
MERCHANT_VALUE_COLUMNS = ("name", "category", "kyc_status")


def transaction_table(warehouse: Warehouse) -> Table:
    """Open the table with one row per feed and id, partitioned by day to limit merge rewrites."""
    return warehouse.table(
        "current_transactions",
        CURRENT_TRANSACTIONS_SCHEMA,
        time_column="created_on",
        period="day",
    )


def merchant_table(warehouse: Warehouse) -> Table:
    """Open the table with one current row per merchant id."""
    return warehouse.table("current_merchants", CURRENT_MERCHANTS_SCHEMA)


def merge_transactions(table: Table, pages: DataFrame) -> None:
    """Upsert the pay-ins and pay-outs of each new poll by feed and id.

    Records without an id or a valid timestamp are dropped, and invalid amounts become null.
    Existing keys are scanned once for all pending polls, and each poll then rewrites only the
    files that contain its ids.
    """
    key_columns = ["id", "source_name"]
    pending_pages = filter_by_feeds(pages, PAYINS.name, PAYOUTS.name).filter(
        table.awaits("poll_no")
    )
    records = (
        extract_record_fields(pending_pages, "id", *TRANSACTION_VALUE_COLUMNS)
        .withColumn("created_on", parse_utc("created_on"))
        .withColumn("txn_amount", parse_amount("txn_amount"))
    )
    with ScratchSpace(table.spark) as scratch:
        deduplicated = max_per_key(
            records, [*key_columns, "poll_no"], TRANSACTION_VALUE_COLUMNS
        )
        # Nulls sort lowest, so the selected timestamp is null only if all in its group are null.
        deduplicated = scratch.materialize(deduplicated).dropna(
            subset=["id", "created_on"]
        )
        existing = table.read().select(*key_columns, "created_on", "first_poll")
        # Each id has at most one row per poll, plus its existing row, which sorts first.
        history = prefilter_by_key_hash(
            existing, deduplicated, key_columns
        ).unionByName(deduplicated, allowMissingColumns=True)
        history_window = Window.partitionBy(*key_columns).orderBy("poll_no")
        derived_columns = {
            "first_poll": F.first(F.coalesce("first_poll", "poll_no")).over(
                history_window
            ),
            "last_poll": F.col("poll_no"),
            "stored_at": F.lag("created_on").over(history_window),
        }
        upserts = history.withColumns(derived_columns).filter(
            F.col("poll_no").isNotNull()
        )
        upserts = scratch.materialize(upserts, partition_by=["poll_no"])
        for poll_no in get_load_numbers("poll_no", upserts):
            poll_upserts = upserts.filter(F.col("poll_no") == poll_no)
            replaced_keys = poll_upserts.select(
                *key_columns, F.col("stored_at").alias("created_on")
            ).dropna()
            table.upsert(
                poll_upserts,
                [*key_columns, "created_on"],
                replacing=replaced_keys,
                step=poll_no,
            )


def merge_merchants(table: Table, pages: DataFrame) -> None:
    """Upsert the merchant records of each new poll, tracking the poll in which values last changed.

    Each poll is a full snapshot of the merchants, so the whole table is overwritten. Merchants are
    never deleted.
    """
    pending_pages = filter_by_feeds(pages, MERCHANTS.name).filter(
        table.awaits("poll_no")
    )
    records = filter_merchants_with_id(
        extract_record_fields(pending_pages, "id", *MERCHANT_VALUE_COLUMNS)
    )
    values = F.struct(*MERCHANT_VALUE_COLUMNS)
    has_changed = ~F.col("polled").eqNullSafe(F.col("stored"))
    last_changed_poll = F.coalesce(
        F.when(has_changed, F.col("poll_no")), "changed_in_poll"
    )

    with ScratchSpace(table.spark) as scratch:
        deduplicated = records.groupBy("merchant_id", "poll_no").agg(
            F.max(values).alias("polled")
        )
        deduplicated = scratch.materialize(deduplicated)
        for poll_no in get_load_numbers("poll_no", deduplicated):
            merged = (
                table.read()
                .select("merchant_id", values.alias("stored"), "changed_in_poll")
                .join(
                    deduplicated.filter(F.col("poll_no") == poll_no),
                    "merchant_id",
                    "full",
                )
                .withColumn("current", F.coalesce("polled", "stored"))
                .select(
                    "merchant_id",
                    "current.*",
                    last_changed_poll.alias("changed_in_poll"),
                )
            )
            table.replace(merged, step=poll_no)


def feed_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the polled pay-ins and pay-outs into a table with one row per feed and id.

    Returns the table: each transaction's values from the last poll that contained it, with the
    ``first_poll`` and ``last_poll`` in which it was seen.
    """
    table = transaction_table(Warehouse.create(spark))
    merge_transactions(table, read_input(spark, data_dir, "feed_pages"))
    return table.read()


def merchant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current row per merchant, including updates that arrive with an old timestamp.

    The table is seeded with each merchant's latest bronze row. Returns it after all polls, with
    ``changed_in_poll``: the last poll, if any, that inserted the merchant or changed a value.
    """
    table = merchant_table(Warehouse.create(spark))
    initial_merchants = current_merchants(
        read_input(spark, data_dir, MERCHANTS.table_name), *MERCHANT_VALUE_COLUMNS
    )
    table.replace(initial_merchants.withColumn("changed_in_poll", F.lit(None)))
    merge_merchants(table, read_input(spark, data_dir, "feed_pages"))
    return table.read()
