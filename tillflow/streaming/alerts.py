"""Alerts for merchants with a high pay-in failure rate, e.g. from an outage or card testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import MINUTE, Micros, time_spans, time_windows
from tillflow.operators.joins import null_safe_semi_join
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import FAILED, TIMESTAMP, LONG, TEXT, columns
from tillflow.sources.inputs import read_input_stream
from tillflow.sources.table import Table
from tillflow.streaming.runner import (
    EVERY_FIVE_MINUTES,
    AVAILABLE_NOW,
    Trigger,
    start_stream,
)

ALERT_WINDOW: Micros = 15 * MINUTE
ALERT_SLIDE: Micros = 5 * MINUTE
MIN_FAILURES = 5

ALERTS_SCHEMA = columns(
    merchant_id=TEXT, window_start=TIMESTAMP, attempts=LONG, failures=LONG
)
_ALERT_KEY = ["merchant_id", "window_start"]
_SLOT_COUNTS_SCHEMA = columns(
    merchant_id=TEXT, slot=TIMESTAMP, attempts=LONG, failures=LONG
)


def failure_alerts(warehouse: Warehouse) -> Table:
    """Return the alerts table, with one row per merchant and window that triggered an alert."""
    return warehouse.table("failure_alerts", ALERTS_SCHEMA, time_column="window_start")


def start_failure_alerts(
    warehouse: Warehouse, payins: DataFrame, trigger: Trigger = EVERY_FIVE_MINUTES
) -> StreamingQuery:
    """Maintain an alert for each 15-minute window in which most of a merchant's pay-ins failed.

    Each micro-batch appends five-minute counts, then uses the stored counts to recompute only the
    affected merchants and windows. Late-arriving successes can therefore retract an alert.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot_counts = warehouse.table(
            "payin_slots", _SLOT_COUNTS_SCHEMA, time_column="slot"
        )
        slot_counts.append(_count_per_slot(batch_df), step=batch_id)
        if not (spans := time_spans(batch_df, "created_on")):
            return
        window_start = time_windows("created_on", ALERT_WINDOW, ALERT_SLIDE)["start"]
        affected_keys_df = batch_df.select(
            "merchant_id", window_start.alias("window_start")
        )
        counts_df = slot_counts.read(
            spans=[span.widened(ALERT_WINDOW, ALERT_WINDOW) for span in spans]
        )
        alerts_df = _compute_alerts(
            null_safe_semi_join(counts_df, batch_df, ["merchant_id"])
        )
        failure_alerts(warehouse).upsert(
            null_safe_semi_join(alerts_df, affected_keys_df, _ALERT_KEY),
            _ALERT_KEY,
            replacing=affected_keys_df,
            step=batch_id,
        )

    stream_df = payins.select("merchant_id", "status", "created_on").dropna(
        subset="merchant_id"
    )
    return start_stream(warehouse, "failure_alerts", stream_df, process_batch, trigger)


def _count_per_slot(payins: DataFrame) -> DataFrame:
    failures = F.count_if(F.col("status") == FAILED)
    return (
        payins.groupBy("merchant_id", time_windows("created_on", ALERT_SLIDE))
        .agg(F.count("*").alias("attempts"), failures.alias("failures"))
        .withColumn("slot", F.col("window.start"))
    )


def _compute_alerts(counts_df: DataFrame) -> DataFrame:
    attempts = F.col("attempts")
    failures = F.col("failures")
    return (
        counts_df.groupBy(
            "merchant_id", time_windows("slot", ALERT_WINDOW, ALERT_SLIDE)
        )
        .agg(F.sum(attempts).alias("attempts"), F.sum(failures).alias("failures"))
        .filter((failures >= MIN_FAILURES) & (2 * failures > attempts))
        .withColumn("window_start", F.col("window.start"))
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pay-ins and raise an alert when most of a merchant's attempts fail.

    Uses 15-minute windows sliding every five minutes. Returns one row per merchant and window where
    ``failures`` is at least five and more than half of ``attempts``.
    """
    warehouse = Warehouse.create(spark)
    payins = read_input_stream(spark, data_dir, "bronze_payins")
    start_failure_alerts(warehouse, payins, AVAILABLE_NOW).awaitTermination()
    return failure_alerts(warehouse).read()
