"""Monitor the fact stream for transactions that stay pending too long.

A transaction is keyed by type and ID. Its pending period starts at its earliest ``PENDING`` row and
is resolved by the first end event (a row with another status) at or after that time. Deadlines are
checked against the maximum event time seen in the stream, so replays are deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import (
    DAY,
    Micros,
    Span,
    interval_literal,
    time_literal,
    time_span,
    time_spans,
)
from tillflow.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    lookup_join,
)
from tillflow.operators.spreading import INPUT_BYTES_PER_TASK
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import PENDING, TEXT, TIMESTAMP_NTZ, columns
from tillflow.session import setting
from tillflow.sources.inputs import read_input_stream
from tillflow.sources.table import Table
from tillflow.streaming.runner import (
    EVERY_FIVE_MINUTES,
    AVAILABLE_NOW,
    Trigger,
    start_stream,
)
from tillflow.workspace import ScratchSpace

_TRANSACTION_KEY = ["id", "txn_type"]
_PENDING_PERIOD_KEY = [*_TRANSACTION_KEY, "pending_since"]
_END_EVENTS_SCHEMA = columns(txn_type=TEXT, id=TEXT, ended_at=TIMESTAMP_NTZ)
_OPEN_PENDING_PERIODS_SCHEMA = columns(
    txn_type=TEXT, id=TEXT, pending_since=TIMESTAMP_NTZ
)
OVERDUE_SCHEMA = columns(
    _OPEN_PENDING_PERIODS_SCHEMA, resolved_at=TIMESTAMP_NTZ, state=TEXT
)

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def overdue_transactions(warehouse: Warehouse) -> Table:
    """Return the table of overdue transactions, either still ``open`` or ``resolved_late``."""
    return warehouse.table(
        "overdue_transactions", OVERDUE_SCHEMA, time_column="pending_since"
    )


def start_pending_watch(
    warehouse: Warehouse,
    facts: DataFrame,
    trigger: Trigger = EVERY_FIVE_MINUTES,
    patience: Micros = DAY,
) -> StreamingQuery:
    """Maintain a table of pending transactions not resolved within the ``patience`` timeout.

    Late data can change either bound of a pending period and doesn't indicate when the transaction
    was last seen. Spark's state store therefore tracks four timestamps per transaction and emits
    only the transactions updated in each micro-batch. Their rows are replaced, and open periods
    that have just timed out are added. No batch scans the full history.
    """
    deadline = F.col("pending_since") + interval_literal(patience)
    is_open = F.col("resolved_at").isNull()

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        open_periods = warehouse.table(
            "open_waits", _OPEN_PENDING_PERIODS_SCHEMA, time_column="pending_since"
        )
        end_events = warehouse.table(
            "wait_endings", _END_EVENTS_SCHEMA, time_column="ended_at"
        )
        overdue = overdue_transactions(warehouse)
        with ScratchSpace(warehouse.spark) as scratch:
            # Fully consume the batch, even on replay, so that Spark commits its state.
            end_events_df, pending_df, span = _split_status_changes(updates_df, scratch)
            if overdue.holds(batch_id) or not span:
                return
            # Keep input partitions small, since each task sorts the end events it reads.
            with setting(
                end_events_df.sparkSession,
                _MAX_PARTITION_BYTES_CONF,
                INPUT_BYTES_PER_TASK,
            ):
                end_events.append(end_events_df, step=batch_id)
            periods_df = scratch.materialize(_add_resolved_at(pending_df, end_events))
            # Existing rows for an updated transaction are stored under one of its pending times.
            lookup_spans = time_spans(periods_df, "pending_since", "last_pending")

            def upsert_periods(table: Table, df: DataFrame, **notes: Micros) -> None:
                stale_df = null_safe_semi_join(
                    table.read(spans=lookup_spans), periods_df, _TRANSACTION_KEY
                )
                table.upsert(
                    df,
                    _PENDING_PERIOD_KEY,
                    replacing=stale_df,
                    step=batch_id,
                    notes=notes,
                )

            prev_max_ts = overdue.notes.get("clock", span.last)
            max_ts = max(prev_max_ts, span.last)
            # Read the snapshot before the upsert so that it excludes this batch's periods.
            timed_out_df = open_periods.read(
                start=prev_max_ts - patience, end=max_ts - patience - 1
            )
            upsert_periods(open_periods, periods_df.filter(is_open))
            overdue_df = periods_df.filter(
                deadline
                < F.coalesce("resolved_at", time_literal(max_ts, TIMESTAMP_NTZ))
            )
            overdue_df = overdue_df.unionByName(
                null_safe_anti_join(timed_out_df, periods_df, _TRANSACTION_KEY), True
            )
            state = F.when(is_open, "open").otherwise("resolved_late")
            upsert_periods(overdue, overdue_df.withColumn("state", state), clock=max_ts)

    return start_stream(
        warehouse,
        "pending_watch",
        _aggregate_status_changes(facts),
        process_batch,
        trigger,
        "update",
    )


def _aggregate_status_changes(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per transaction, plus one per distinct end event time (``ended_at``).

    Rows without a transaction ID only advance the maximum event time, via ``latest``.
    """
    is_pending = F.when(F.col("id").isNotNull(), F.col("status") == PENDING)
    pending_ts = F.when(is_pending, F.col("ts"))
    end_ts = F.when(~is_pending, F.col("ts"))
    return (
        facts.withColumn(
            "ended_at", F.explode(F.array_distinct(F.array(F.lit(None), end_ts)))
        )
        .groupBy(*_TRANSACTION_KEY, "ended_at")
        .agg(
            F.min(pending_ts).alias("pending_since"),
            F.max(pending_ts).alias("last_pending"),
            F.min(end_ts).alias("first_ending"),
            F.max(end_ts).alias("last_ending"),
            F.max("ts").alias("latest"),
        )
    )


def _split_status_changes(
    updates_df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, Span | None]:
    """Return a batch's end events, transactions that were ever pending, and ``latest`` time span.

    Both DataFrames are written in one pass to separate partitions, so each can be read without
    scanning the other. All other rows only advance the maximum event time and aren't written.
    """
    was_pending, staged_df = F.col("is_wait"), None

    def stage_updates(df: DataFrame) -> None:
        nonlocal staged_df
        filtered_df = (
            df.withColumn("is_wait", F.col("pending_since").isNotNull())
            .filter(was_pending | F.col("ended_at").isNotNull())
            .withColumns(
                {
                    c: F.when(was_pending, F.col(c))
                    for c in ("first_ending", "last_ending")
                }
            )
            .drop("latest")
        )
        # Allow more than two concurrent writers per task to avoid a sort by the partition column.
        with setting(df.sparkSession, _MAX_FILE_WRITERS_CONF, 3):
            staged_df = scratch.materialize(filtered_df, ["is_wait"])

    span = time_span(updates_df, "latest", during=stage_updates)
    return staged_df.filter(~was_pending), staged_df.filter(was_pending), span


def _add_resolved_at(pending_df: DataFrame, end_events: Table) -> DataFrame:
    """Add ``resolved_at``. Only periods that start between two end events need a table lookup."""
    pending_since = F.col("pending_since")
    needs_lookup_df = pending_df.filter(
        (F.col("first_ending") < pending_since)
        & (pending_since <= F.col("last_ending"))
    )
    candidates_df = end_events.read(
        spans=time_spans(needs_lookup_df, "pending_since", "last_ending")
    )
    resolutions_df = (
        lookup_join(
            candidates_df,
            needs_lookup_df.select(*_PENDING_PERIOD_KEY),
            _TRANSACTION_KEY,
            "inner",
        )
        .filter(F.col("ended_at") >= pending_since)
        .groupBy(*_TRANSACTION_KEY)
        .agg(F.min("ended_at").alias("found"))
    )
    first_end_ts = F.when(F.col("first_ending") >= pending_since, F.col("first_ending"))
    return lookup_join(pending_df, resolutions_df, _TRANSACTION_KEY).select(
        *_PENDING_PERIOD_KEY,
        "last_pending",
        F.coalesce(first_end_ts, "found").alias("resolved_at")
    )


def stream_stuck_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and report the transactions that stayed pending for over 24 hours.

    Returns one row per transaction with ``pending_since``, ``resolved_at`` and ``state``, which is
    ``open`` if it is still pending and ``resolved_late`` otherwise.
    """
    warehouse = Warehouse.create(spark)
    facts = read_input_stream(spark, data_dir, "fact_transactions")
    start_pending_watch(warehouse, facts, AVAILABLE_NOW).awaitTermination()
    return overdue_transactions(warehouse).read()
