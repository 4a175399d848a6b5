"""Join the pay-out and pay-in streams to detect quickly refunded payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import DAY, SECOND, Micros, time_spans
from tillflow.operators.joins import null_safe_semi_join, anti_join_stored
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import TIMESTAMP, LONG, SUCCESS, TEXT, columns
from tillflow.sources.inputs import read_input_stream
from tillflow.sources.table import Table
from tillflow.streaming.runner import (
    EVERY_FIVE_MINUTES,
    AVAILABLE_NOW,
    Trigger,
    start_stream,
)

REFUND_HORIZON: Micros = 7 * DAY

QUICK_REFUNDS_SCHEMA = columns(
    payin_id=TEXT,
    payout_id=TEXT,
    paid_at=TIMESTAMP,
    refunded_at=TIMESTAMP,
    delay_seconds=LONG,
)
# Rows with a ``payout_id`` are refunds of ``payin_id``; the rest are pay-ins.
_PAYMENT_EVENTS_SCHEMA = columns(payin_id=TEXT, payout_id=TEXT, created_on=TIMESTAMP)


def quick_refunds(warehouse: Warehouse) -> Table:
    """Return the table with one row per pay-in and refund matched within ``REFUND_HORIZON``."""
    return warehouse.table(
        "quick_refunds", QUICK_REFUNDS_SCHEMA, time_column="refunded_at"
    )


def start_refund_match(
    warehouse: Warehouse,
    payins: DataFrame,
    payouts: DataFrame,
    trigger: Trigger = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Append successful refunds made up to seven days after their pay-in, without duplicates.

    Either side of the join may arrive first, so both are persisted. Each micro-batch looks up
    stored events for its pay-in IDs in the seven days before and after its event times.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (spans := time_spans(batch_df, "created_on")):
            return
        lookup_spans = [span.widened(REFUND_HORIZON, REFUND_HORIZON) for span in spans]
        events = warehouse.table(
            "payment_events", _PAYMENT_EVENTS_SCHEMA, time_column="created_on"
        )
        existing_df = events.read(spans=lookup_spans)
        events.append(batch_df, step=batch_id)

        matches_df = _match_refunds_to_payins(
            batch_df.union(null_safe_semi_join(existing_df, batch_df, ["payin_id"]))
        )
        table = quick_refunds(warehouse)
        new_matches_df = anti_join_stored(
            matches_df, table.read(spans=lookup_spans), QUICK_REFUNDS_SCHEMA.names
        )
        table.append(new_matches_df, step=batch_id)

    is_settled = (F.col("status") == SUCCESS) & F.col("id").isNotNull()
    refunds = payouts.filter(is_settled & F.col("refund_of").isNotNull())
    stream_df = (
        refunds.select("refund_of", "id", "created_on")
        .union(payins.filter(is_settled).select("id", F.lit(None), "created_on"))
        .toDF(*_PAYMENT_EVENTS_SCHEMA.names)
    )
    return start_stream(warehouse, "refund_match", stream_df, process_batch, trigger)


def _match_refunds_to_payins(events_df: DataFrame) -> DataFrame:
    """Join refunds to pay-ins on ID and week bucket, limiting fan-out when IDs are reused."""
    week = F.floor(F.unix_micros("created_on") / REFUND_HORIZON)
    is_refund = F.col("payout_id").isNotNull()
    payins = (
        events_df.filter(~is_refund)
        .distinct()
        .select("payin_id", week.alias("week"), F.col("created_on").alias("paid_at"))
    )
    delay_micros = F.unix_micros("refunded_at") - F.unix_micros("paid_at")
    return (
        events_df.filter(is_refund)
        .distinct()
        .withColumn("week", F.explode(F.array(week, week - 1)))
        .withColumnRenamed("created_on", "refunded_at")
        .join(payins, ["payin_id", "week"])
        .filter(delay_micros.between(0, REFUND_HORIZON))
        .withColumn("delay_seconds", F.floor(delay_micros / SECOND))
    )


def stream_refund_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pay-ins and pay-outs and find the payments that are refunded within seven days.

    Only successful transactions are matched, and duplicate input rows are ignored. Returns one row
    per pay-in and refund pair, with both timestamps and the ``delay_seconds`` between them.
    """
    warehouse = Warehouse.create(spark)
    payins = read_input_stream(spark, data_dir, "bronze_payins")
    payouts = read_input_stream(spark, data_dir, "bronze_payouts")
    start_refund_match(warehouse, payins, payouts, AVAILABLE_NOW).awaitTermination()
    return quick_refunds(warehouse).read()
