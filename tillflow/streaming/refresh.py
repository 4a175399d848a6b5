"""Run the recurring refresh as a streaming job, from landed pages or directly from the feeds.

Micro-batches never overlap. The stream keeps running if a poll fails or a repair job holds the
warehouse lease.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.plans.full_run import AfterRun, log_run, run_live, run_polls
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import FEED_PAGES_SCHEMA
from tillflow.sources.files import Folder
from tillflow.sources.http_feeds import FeedClient
from tillflow.sources.inputs import get_load_numbers, read_input
from tillflow.sources.leases import RunInProgressError
from tillflow.streaming.runner import (
    EVERY_FIVE_MINUTES,
    AVAILABLE_NOW,
    Trigger,
    start_stream,
)
from tillflow.workspace import ScratchSpace, parquet_writer

log = logging.getLogger(__name__)


def land_polls(pages_df: DataFrame, landing_path: str) -> None:
    """Publish each poll to the landing directory atomically and in order, skipping existing ones.

    Reading a partial poll would advance the high-water mark past its remaining pages. Pages are
    therefore staged in a hidden directory, and each poll is published with a single rename.
    """
    folder = Folder(pages_df.sparkSession, landing_path)
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    output_df = pages_df.select(
        *FEED_PAGES_SCHEMA.names, F.col("poll_no").alias("poll")
    )
    parquet_writer(output_df).partitionBy("poll").parquet(
        f"{landing_path}/{staging_dir}"
    )
    for poll_dir in sorted(folder.names(staging_dir), key=_parse_poll_number):
        if not folder.exists(poll_dir):
            folder.publish(f"{staging_dir}/{poll_dir}", poll_dir)
    folder.remove_own(staging_dir)


def land_next_poll(
    warehouse: Warehouse, endpoints: DataFrame, client: FeedClient
) -> None:
    """Poll the feeds once and land the pages, numbered after the last landed or loaded poll."""
    landed_polls = map(
        _parse_poll_number, Folder(warehouse.spark, warehouse.landing).names()
    )
    poll_no = max([warehouse.marks().step or 0, *landed_polls]) + 1
    with ScratchSpace(warehouse.spark) as scratch:
        land_polls(client.fetch_poll(endpoints, poll_no, scratch), warehouse.landing)


def _parse_poll_number(folder_name: str) -> int:
    return int(folder_name.removeprefix("poll="))


def start_refresh(
    warehouse: Warehouse,
    trigger: Trigger = EVERY_FIVE_MINUTES,
    after_run: AfterRun = log_run,
) -> StreamingQuery:
    """Update the bronze tables, high-water marks, facts and summary as new polls land.

    Spark delivers each micro-batch only once, so it is retried while another run is in progress.
    """
    Folder(warehouse.spark, warehouse.landing).create()
    reader = warehouse.spark.readStream.schema(FEED_PAGES_SCHEMA).option(
        "recursiveFileLookup", "true"
    )
    query = None

    def process_batch(pages_df: DataFrame, _batch_id: int) -> None:
        while True:
            try:
                run_polls(warehouse, pages_df, after_run)
                return
            except RunInProgressError as exc:
                if query and not query.isActive:
                    raise
                log.warning("waiting: %s", exc)

    stream_df = reader.parquet(warehouse.landing)
    query = start_stream(warehouse, "refresh", stream_df, process_batch, trigger)
    return query


def start_polling(
    warehouse: Warehouse,
    endpoints: DataFrame,
    client: FeedClient,
    trigger: Trigger = EVERY_FIVE_MINUTES,
    after_run: AfterRun = log_run,
) -> StreamingQuery:
    """Fetch and load the feeds on every trigger without retaining the raw pages.

    Triggers that are missed or fire during another run are skipped; the next poll catches up.
    """
    ticks_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        try:
            run_live(warehouse, endpoints, client, after_run)
        except RunInProgressError as exc:
            log.warning("skipping a poll: %s", exc)

    return start_stream(warehouse, "polling", ticks_df, process_batch, trigger)


def stream_continuous_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed polls into empty tables, restarting from the checkpoint halfway through.

    Returns the stored merchant summary, which matches the result of ``scheduled_full_run``.
    """
    warehouse = Warehouse.create(spark)
    pages_df = read_input(spark, data_dir, "feed_pages")
    poll_numbers = get_load_numbers("poll_no", pages_df)
    midpoint = len(poll_numbers) // 2
    for poll_batch in (poll_numbers[:midpoint], poll_numbers[midpoint:]):
        land_polls(
            pages_df.filter(F.col("poll_no").isin(poll_batch)), warehouse.landing
        )
        start_refresh(warehouse, AVAILABLE_NOW).awaitTermination()
    return warehouse.summary().read()
