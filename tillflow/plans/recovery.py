"""Manual recovery after a bad load: rerun one stage, or roll all tables back to a point in time."""

import logging
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import sum_amounts
from tillflow.functions.names import quoted
from tillflow.functions.times import (
    EPOCH,
    Micros,
    Span,
    time_literal,
    time_span,
    to_micros,
)
from tillflow.operators.incremental import get_fact_watermarks, lookup_by_feed
from tillflow.operators.sets import union_all
from tillflow.plans import bronze
from tillflow.plans.gold import rebuild_summary
from tillflow.plans.silver import BadAmount, run_silver
from tillflow.plans.warehouse import Warehouse, time_field
from tillflow.schemas import (
    DIRECTION_BY_FEED,
    DOUBLE,
    FEEDS,
    INT,
    LONG,
    MERCHANTS,
    PAYINS,
    PAYOUTS,
    TEXT,
    TIMESTAMP_NTZ,
    Feed,
    columns,
)
from tillflow.sources.inputs import get_load_numbers, read_input, create_small_dataframe
from tillflow.workspace import run_concurrently

log = logging.getLogger(__name__)

STAGE_METRICS_SCHEMA = columns(
    step_no=INT,
    stage=TEXT,
    outcome=TEXT,
    fact_rows=LONG,
    summary_rows=LONG,
    txn_count=LONG,
    total_payin=DOUBLE,
    total_payout=DOUBLE,
)


def run_stage(warehouse: Warehouse, stage: Literal["silver", "gold"]) -> str | None:
    """Run one stage on the stored tables. Returns the rejection reason, or None on success.

    A stage writes only to its own table. Gold is rebuilt from all facts even if none is new, so it
    can also run while silver is blocked.
    """
    with warehouse.exclusive_run():
        try:
            {"silver": run_silver, "gold": rebuild_summary}[stage](warehouse)
        except BadAmount as error:
            log.warning("%s was refused: %s", stage, error)
            return str(error)
    return None


def rewind(warehouse: Warehouse, instant: Micros) -> None:
    """Delete all bronze rows and facts after ``instant``, so that the next run reloads them.

    Each watermark is reset to the latest timestamp remaining in its bronze table, and the summary
    is rebuilt. Watermarks are reset only after the rows are deleted. If interrupted, run it again.
    """
    with warehouse.exclusive_run():
        facts = warehouse.facts()
        if warehouse.archive().version:
            archive_watermarks = get_fact_watermarks(warehouse.archive().read())
            retained_watermarks = get_fact_watermarks(facts.read(end=instant))
            if any(
                txn_type not in retained_watermarks or ts > instant
                for txn_type, ts in archive_watermarks.items()
            ):
                raise ValueError("can't rewind into the period that has been archived")
        # Commit an interrupted run's watermarks now, or they would later overwrite those set here.
        bronze.store_marks(warehouse, bronze.last_loads(warehouse))
        is_after_cutoff = F.col("ts") > time_literal(instant, TIMESTAMP_NTZ)
        facts.delete(is_after_cutoff, spans=[Span(instant, None)], notes={})
        tasks = (
            partial(_rewind_bronze, warehouse, feed, instant)
            for feed in warehouse.feeds
        )
        bronze.set_marks(
            warehouse.marks(), dict(run_concurrently(warehouse.spark, *tasks))
        )
        rebuild_summary(warehouse)


def _rewind_bronze(
    warehouse: Warehouse, feed: Feed, instant: Micros
) -> tuple[str, Micros]:
    table = warehouse.bronze(feed)
    table.delete(F.col(quoted(time_field(table))) > time_literal(instant), notes={})
    remaining_span = time_span(warehouse.records(feed), "created_on")
    return feed.name, remaining_span.last if remaining_span else EPOCH


def warehouse_stage_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate single-stage reruns: gold, silver and gold, then silver and gold on new rows.

    The warehouse starts with the facts and the first bronze batch; the other batches are appended
    after the third step. Returns each step's outcome (``ok`` or ``refused``), the row counts of the
    fact and summary tables, and the summary's grand totals.
    """
    warehouse = Warehouse.create(spark, data_dir, "fact_transactions")
    bronze_inputs = {
        f: read_input(spark, data_dir, f.table_name)
        for f in (PAYINS, PAYOUTS, MERCHANTS)
    }
    is_first_batch = F.col("batch_no") == min(
        get_load_numbers("batch_no", *bronze_inputs.values()), default=0
    )
    totals = [
        F.zeroifnull(F.sum("txn_count")),
        *map(sum_amounts, ["total_payin", "total_payout"]),
    ]
    metrics = []
    phases = [
        (is_first_batch, ["gold", "silver", "gold"]),
        (~is_first_batch, ["silver", "gold"]),
    ]
    for batch_filter, stages in phases:
        for feed, df in bronze_inputs.items():
            warehouse.bronze(feed).append(df.filter(batch_filter))
        for stage in stages:
            outcome = "refused" if run_stage(warehouse, stage) else "ok"
            fact_count = warehouse.facts().read().count()
            summary = warehouse.summary().read().agg(F.count("*"), *totals).first()
            metrics.append((len(metrics) + 1, stage, outcome, fact_count, *summary))
    return create_small_dataframe(spark, metrics, STAGE_METRICS_SCHEMA)


def warehouse_rewind(
    spark: SparkSession, data_dir: str, instant: datetime = datetime(2024, 12, 15)
) -> DataFrame:
    """Roll back the bronze tables, watermarks, facts and summary to ``instant`` (UTC if naive).

    Returns one row per feed with its old and new watermarks and the counts of bronze rows kept and
    removed. Pay-ins and pay-outs also have the counts of facts kept and removed, and their total in
    the rebuilt summary.
    """
    table_names = [
        "etl_watermark",
        "fact_transactions",
        *(feed.table_name for feed in FEEDS),
    ]
    warehouse = Warehouse.create(spark, data_dir, *table_names)
    before = _compute_feed_metrics(warehouse).toDF(
        "source_name", "old_mark", "bronze_rows", "fact_rows"
    )
    rewind(warehouse, to_micros(instant))
    after = _compute_feed_metrics(warehouse).toDF(
        "source_name", "new_mark", "bronze_kept", "facts_kept"
    )
    summary = warehouse.summary().read()
    totals = {
        n: summary.agg(sum_amounts(f"total_{n}")).scalar() for n in DIRECTION_BY_FEED
    }
    return after.join(before, "source_name", "left").select(
        "source_name",
        "old_mark",
        "new_mark",
        "bronze_kept",
        (F.zeroifnull("bronze_rows") - F.col("bronze_kept")).alias("bronze_removed"),
        "facts_kept",
        (F.zeroifnull("fact_rows") - F.col("facts_kept")).alias("facts_removed"),
        lookup_by_feed(totals).alias("summary_total"),
    )


def _compute_feed_metrics(warehouse: Warehouse) -> DataFrame:
    """Return each feed's watermark, bronze row count and, for transaction feeds, fact count."""
    fact_source_name = F.coalesce(
        *(
            F.when(F.col("txn_type") == txn_type, name)
            for name, txn_type in DIRECTION_BY_FEED.items()
        )
    )
    null_watermark = F.lit(None)
    combined = union_all(
        df.toDF("source_name", "mark", "table")
        for df in (
            warehouse.marks().read().select("*", F.lit("marks")),
            bronze.stored_records(warehouse).select(
                "source_name", null_watermark, F.lit("bronze")
            ),
            warehouse.facts()
            .read()
            .select(fact_source_name, null_watermark, F.lit("facts")),
        )
    )
    has_facts = F.col("source_name").isin(*DIRECTION_BY_FEED)
    return (
        combined.filter(
            F.col("source_name").isin([feed.name for feed in warehouse.feeds])
        )
        .groupBy("source_name")
        .agg(
            F.max("mark"),
            F.count_if(F.col("table") == "bronze"),
            F.when(has_facts, F.count_if(F.col("table") == "facts")),
        )
    )
