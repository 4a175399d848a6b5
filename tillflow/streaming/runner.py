"""Start streaming queries that write to warehouse tables.

These queries never drop late data, so they have no watermark and Spark would never evict their
state. State that can be looked up by time is therefore kept in time-partitioned tables, and each
micro-batch reads only the partitions it needs. Every table records its last committed batch ID, so
a batch replayed after a restart only updates the tables it had not yet committed to.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.plans.warehouse import Warehouse
from tillflow.session import apply_required_settings

Trigger = Mapping[str, object]

EVERY_FIVE_MINUTES: Trigger = {"processingTime": "5 minutes"}
AVAILABLE_NOW: Trigger = {"availableNow": True}


def start_stream(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with ``process_batch``, resuming from the named checkpoint."""
    apply_required_settings(warehouse.spark)
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint(checkpoint_name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
