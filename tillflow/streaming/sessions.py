"""Sessionize checkout attempts by payer and merchant using an inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import MINUTE, Micros, time_spans, time_windows
from tillflow.operators.joins import null_safe_semi_join
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import BOOLEAN, FAILED, TIMESTAMP, LONG, SUCCESS, TEXT, columns
from tillflow.sources.inputs import read_input_stream
from tillflow.sources.table import Table
from tillflow.streaming.runner import (
    EVERY_FIVE_MINUTES,
    AVAILABLE_NOW,
    Trigger,
    start_stream,
)
from tillflow.workspace import ScratchSpace

SESSION_GAP: Micros = 30 * MINUTE

SESSIONS_SCHEMA = columns(
    payer_id=TEXT,
    merchant_id=TEXT,
    session_start=TIMESTAMP,
    last_attempt=TIMESTAMP,
    attempts=LONG,
    failures=LONG,
    paid=BOOLEAN,
)
_PAYER_MERCHANT_KEY = ["payer_id", "merchant_id"]


def payer_sessions(warehouse: Warehouse) -> Table:
    """Return the sessions table: one row per session, partitioned by day to limit rewrites."""
    return warehouse.table(
        "payer_sessions", SESSIONS_SCHEMA, time_column="last_attempt", period="day"
    )


def start_payer_sessions(
    warehouse: Warehouse, payins: DataFrame, trigger: Trigger = EVERY_FIVE_MINUTES
) -> StreamingQuery:
    """Start a stream that sessionizes attempts by payer and merchant.

    A late-arriving attempt may merge two sessions. Each micro-batch recomputes only the stored
    sessions that match its keys and fall near its time ranges. Sessions are partitioned by end
    time, so the table metadata tracks the maximum session duration to bound the scan.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = payer_sessions(warehouse)
        if table.holds(batch_id) or not (spans := time_spans(batch_df, "created_on")):
            return
        max_duration = (
            table.notes["longest"]
            if "longest" in table.notes
            else _get_max_session_duration(table.read())
        )
        scan_spans = [
            span.widened(SESSION_GAP, SESSION_GAP + max_duration) for span in spans
        ]
        with ScratchSpace(warehouse.spark) as scratch:
            existing_df = scratch.materialize(
                null_safe_semi_join(
                    table.read(spans=scan_spans), batch_df, _PAYER_MERCHANT_KEY
                )
            )
            sessions_df = scratch.materialize(
                _merge_partial_sessions(
                    existing_df.unionByName(_build_partial_sessions(batch_df))
                )
            )
            metadata = {
                "longest": max(max_duration, _get_max_session_duration(sessions_df))
            }
            upsert_key = [*_PAYER_MERCHANT_KEY, "last_attempt"]
            table.upsert(
                sessions_df,
                upsert_key,
                replacing=existing_df,
                step=batch_id,
                notes=metadata,
            )

    attempts_df = payins.select(*_PAYER_MERCHANT_KEY, "status", "created_on").dropna(
        subset=_PAYER_MERCHANT_KEY
    )
    return start_stream(warehouse, "payer_sessions", attempts_df, upsert_batch, trigger)


def _get_max_session_duration(sessions_df: DataFrame) -> Micros:
    duration = F.unix_micros("last_attempt") - F.unix_micros("session_start")
    return sessions_df.agg(F.max(duration)).first()[0] or 0


def _build_partial_sessions(attempts_df: DataFrame) -> DataFrame:
    """Pre-aggregate attempts by payer and merchant into 30-minute tumbling windows.

    Attempts with the same key and window always share a session. Downstream steps therefore see
    at most two partial sessions per key per hour, even for hot keys.
    """
    status = F.col("status")
    return (
        attempts_df.groupBy(
            *_PAYER_MERCHANT_KEY, time_windows("created_on", SESSION_GAP)
        )
        .agg(
            F.min("created_on").alias("session_start"),
            F.max("created_on").alias("last_attempt"),
            F.count("*").alias("attempts"),
            F.count_if(status == FAILED).alias("failures"),
            F.bool_or(status.eqNullSafe(SUCCESS)).alias("paid"),
        )
        .drop("window")
    )


def _merge_partial_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_PAYER_MERCHANT_KEY).orderBy("session_start")
    max_previous_end = F.max("last_attempt").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
    return (
        partial_sessions_df.withColumn("after_break", gap > SESSION_GAP)
        .withColumn("session_no", F.count_if("after_break").over(window_spec))
        .groupBy(*_PAYER_MERCHANT_KEY, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_attempt").alias("last_attempt"),
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            F.bool_or("paid").alias("paid"),
        )
    )


def stream_payer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pay-ins into checkout sessions to track payment conversion.

    A gap of more than 30 minutes starts a new session. Returns one row per session, including
    open sessions, with first and last attempt times, attempt and failure counts, and a ``paid`` flag.
    """
    warehouse = Warehouse.create(spark)
    payins = read_input_stream(spark, data_dir, "bronze_payins")
    start_payer_sessions(warehouse, payins, AVAILABLE_NOW).awaitTermination()
    return payer_sessions(warehouse).read()
