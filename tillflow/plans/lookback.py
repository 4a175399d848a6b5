"""Bronze ingestion with a lookback window, recovering tied and late records a watermark would drop.

Polls, pages and failures are handled as in ``intake``. A record is a candidate if its timestamp is
at or after its feed's watermark minus the lookback, and is loaded if the table has no row with the
same id and timestamp. Records without an id can't be deduplicated, so they must be strictly after
the watermark.

Recovered transactions are older than the latest fact. Use ``maintenance.backfill`` to load them
into the fact table.
"""

from dataclasses import asdict, replace
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.json_values import text_at
from tillflow.functions.times import DAY, Micros
from tillflow.operators.incremental import (
    get_feed_watermarks,
    feed_watermark_column,
    filter_after_watermark,
)
from tillflow.operators.joins import anti_join_stored
from tillflow.operators.pages import filter_by_feeds
from tillflow.operators.records import merged_shape
from tillflow.plans import intake
from tillflow.plans.bronze import store_marks, stored_records
from tillflow.plans.intake import FeedLoad
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import FEEDS, Feed
from tillflow.sources.inputs import read_input, read_watermarks
from tillflow.workspace import ScratchSpace, run_concurrently


def load_with_lookback(
    warehouse: Warehouse, pages: DataFrame, lookback: Micros
) -> None:
    """Sequentially load the complete polls in ``pages`` that the warehouse hasn't finished."""
    spark = warehouse.spark
    feeds = warehouse.feeds
    watermark_table = warehouse.marks()
    watermarks = get_feed_watermarks(
        watermark_table.read(), [feed.name for feed in feeds]
    )
    cutoffs = {name: watermark - lookback - 1 for name, watermark in watermarks.items()}
    with ScratchSpace(spark) as scratch:
        pending_pages = pages.filter(watermark_table.awaits("poll_no"))
        parsed_pages = intake.read_pages(pending_pages, feeds, cutoffs, scratch)
        # Only the outcomes can be precomputed. Watermarks depend on the rows already in the table.
        outcomes, _ = intake.follow_marks(
            feeds, watermarks, intake.offers_of(parsed_pages), {}
        )
        records = scratch.materialize(
            intake.records_of(parsed_pages), intake.POLL_AND_FEED
        )
        load_feed = partial(_load_feed, warehouse, records, lookback)
        for _, poll_outcomes in groupby(outcomes, key=lambda load: load.poll_no):
            tasks = [
                partial(load_feed, feed, replace(outcome, mark=watermarks[feed.name]))
                for feed, outcome in zip(feeds, poll_outcomes, strict=True)
            ]
            loads = run_concurrently(spark, *tasks)
            store_marks(warehouse, loads)
            watermarks = {load.source_name: load.mark for load in loads}


def _load_feed(
    warehouse: Warehouse,
    records: DataFrame,
    lookback: Micros,
    feed: Feed,
    start: FeedLoad,
) -> FeedLoad:
    """Append one poll's new records for a feed, resuming from any rows an interrupted run wrote."""
    table = warehouse.bronze(feed)
    progress = next(
        (load for load in intake.noted_loads(table) if load.key == start.key), start
    )
    if start.outcome != intake.LOADED:
        return replace(start, inserted=progress.inserted, mark=progress.mark)

    cutoff = start.mark - lookback - 1
    incoming = filter_by_feeds(records, feed.name).filter(
        F.col("poll_no") == start.poll_no
    )
    incoming = filter_after_watermark(incoming, "time", cutoff).withColumn(
        "id", text_at("record", "id")
    )
    first_record = F.min_by(
        "record", F.struct("endpoint_id", "page_no", "record_no")
    ).alias("record")
    deduplicated = (
        incoming.filter(F.col("id").isNotNull()).groupBy("id", "time").agg(first_record)
    )
    existing = filter_after_watermark(warehouse.records(feed), "created_on", cutoff)
    existing = existing.select("id", F.col("created_on").alias("time"))
    null_id_records = filter_after_watermark(
        incoming.filter(F.col("id").isNull()), "time", progress.mark
    )
    new_records = anti_join_stored(deduplicated, existing, ["id", "time"]).select(
        "time", "record"
    )

    with ScratchSpace(warehouse.spark) as scratch:
        new_records = scratch.materialize(
            new_records.union(null_id_records.select("time", "record"))
        )
        max_time_expr = F.unix_micros(F.max("time"))
        count, max_time, shape = new_records.agg(
            F.count("*"), max_time_expr, merged_shape()
        ).first()
        if not count:
            return progress
        load = replace(
            progress,
            inserted=progress.inserted + count,
            mark=max(progress.mark, max_time),
        )
        new_records = new_records.withColumn("poll_no", F.lit(load.poll_no))
        table.append(
            intake.bronze_rows(table, feed, new_records, shape),
            notes={"loads": [asdict(load)]},
        )
        return load


def bronze_lookback_ingest(
    spark: SparkSession, data_dir: str, lookback: Micros = 7 * DAY
) -> DataFrame:
    """Load the landed polls into the existing bronze tables with a lookback (default: one week).

    Returns one row per loaded record, read back from the tables: its feed, poll, ``id`` and
    ``created_on``, and a ``recovered`` flag for records at or before their poll's watermark.
    """
    table_names = [feed.table_name for feed in FEEDS]
    warehouse = Warehouse.create(spark, data_dir, "etl_watermark", *table_names)
    load_with_lookback(warehouse, read_input(spark, data_dir, "feed_pages"), lookback)

    previous_watermark = F.lag("last_processed_ts").over(
        Window.partitionBy("source_name").orderBy("poll_no")
    )
    watermark = F.coalesce(
        previous_watermark, feed_watermark_column(read_watermarks(spark, data_dir))
    ).alias("mark")
    poll_watermarks = (
        warehouse.load_log().read().select(*intake.POLL_AND_FEED, watermark)
    )
    loaded = stored_records(warehouse).join(poll_watermarks, ["source_name", "poll_no"])
    return loaded.withColumn("recovered", F.col("created_on") <= F.col("mark")).drop(
        "mark"
    )
