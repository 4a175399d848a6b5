"""Audits of the records that a strict watermark drops, and of how they could be recovered.

These replay the watermarks over the landed polls as if no poll had failed, using every valid page.
A poll's watermark is the maximum of its feed's stored watermark and the timestamps in that feed's
earlier polls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import DAY, HOUR, MINUTE, SECOND, Micros, parse_utc
from tillflow.operators.incremental import feed_watermark_column
from tillflow.operators.joins import lookup_join
from tillflow.operators.pages import filter_by_feeds, extract_record_fields
from tillflow.operators.sets import union_all
from tillflow.schemas import FEEDS
from tillflow.sources.inputs import read_input, read_watermarks
from tillflow.workspace import materialize

LOOKBACKS: Sequence[Micros] = (0, 5 * MINUTE, HOUR, DAY, 7 * DAY, 30 * DAY)

_FEED_POLL_KEYS = ["source_name", "poll_no"]


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a strict watermark silently drops.

    Returns record counts per feed, poll and ``verdict``. Records after the poll's watermark are
    ``loaded``. The others are not lost if their id was already ``seen`` in bronze or an earlier
    poll. Lost records have a ``bad_time``, ``tie`` with the watermark, or are ``late``. For late
    records, ``max_lag_seconds`` is the lookback needed to recover them.
    """
    lag_seconds = F.when(
        F.col("verdict") == "late", F.expr(f"(mark - time) DIV {SECOND}")
    )
    return (
        _classify_records(spark, data_dir)
        .groupBy(*_FEED_POLL_KEYS, "verdict")
        .agg(F.count("*").alias("records"), F.max(lag_seconds).alias("max_lag_seconds"))
    )


def lookback_coverage(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[Micros] = LOOKBACKS
) -> DataFrame:
    """Compare lookback windows for recovering tied and late records.

    Returns one row per feed and lookback, counting the dropped records that would be ``recovered``,
    those ``still_lost``, and the previously seen records that would be ``reread`` and deduplicated.
    """
    is_lost = F.col("verdict").isin("tie", "late")
    is_seen = F.col("verdict") == "seen"

    def build_coverage_metrics(lookback: Micros) -> Column:
        in_window = F.col("mark") - F.col("time") <= lookback
        return F.struct(
            F.lit(lookback // SECOND).cast("bigint").alias("lookback_seconds"),
            F.count_if(is_lost & in_window).alias("recovered"),
            F.count_if(is_lost & ~in_window).alias("still_lost"),
            F.count_if(is_seen & in_window).alias("reread"),
        )

    return (
        _classify_records(spark, data_dir)
        .groupBy("source_name")
        .agg(F.array(*map(build_coverage_metrics, lookbacks)).alias("outcomes"))
        .select("source_name", F.inline("outcomes"))
    )


def future_dated_records(
    spark: SparkSession, data_dir: str, clock_skew: Micros = HOUR
) -> DataFrame:
    """Find future-dated records, any one of which stalls its feed's ingestion until that date.

    A record is future-dated if its timestamp is more than ``clock_skew`` after its page was
    fetched. Returns the feeds and polls that contain or are blocked by such records, with the count
    of ``future_records``, their ``furthest_time``, and the count of ``held_back_records`` that
    would otherwise have loaded.
    """
    watermarks = read_watermarks(spark, data_dir)
    event_time = F.col("time")
    is_future = event_time > F.unix_micros("fetched_at") + clock_skew
    records = _with_poll_watermarks(
        _extract_timestamped_records(
            read_input(spark, data_dir, "feed_pages"), "fetched_at"
        ),
        watermarks,
        {"mark": event_time, "sound_mark": F.when(~is_future, event_time)},
    )
    is_blocked = (
        ~is_future & (event_time > F.col("sound_mark")) & (event_time <= F.col("mark"))
    )
    return (
        records.groupBy(*_FEED_POLL_KEYS)
        .agg(
            F.count_if(is_future).alias("future_records"),
            F.timestamp_micros(F.max(F.when(is_future, event_time))).alias(
                "furthest_time"
            ),
            F.count_if(is_blocked).alias("held_back_records"),
        )
        .filter(F.col("future_records") + F.col("held_back_records") > 0)
    )


def _extract_timestamped_records(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract the feed records with their ``time`` in microseconds, or null if it is invalid."""
    records = extract_record_fields(
        filter_by_feeds(pages, *(feed.name for feed in FEEDS)), "id", "created_on"
    )
    event_time = F.unix_micros(parse_utc("created_on"))
    return materialize(
        records.select(*_FEED_POLL_KEYS, *extra_columns, event_time.alias("time"))
    )


def _with_poll_watermarks(
    records: DataFrame,
    stored_watermarks: Mapping[str, Micros],
    time_columns: Mapping[str, Column],
) -> DataFrame:
    """Add a column per ``time_columns`` entry, holding the poll's watermark based on that time."""
    earlier_polls = (
        Window.partitionBy("source_name")
        .orderBy("poll_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_watermark = F.unix_micros(feed_watermark_column(stored_watermarks))
    poll_watermarks = records.groupBy(*_FEED_POLL_KEYS).agg(
        *(
            F.greatest(
                initial_watermark, F.max(F.max(event_time)).over(earlier_polls)
            ).alias(name)
            for name, event_time in time_columns.items()
        )
    )
    return records.join(materialize(poll_watermarks), _FEED_POLL_KEYS)


def _classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its ``time``, its poll's watermark (``mark``) and its ``verdict``."""
    records = _extract_timestamped_records(
        read_input(spark, data_dir, "feed_pages"), "id"
    )
    stored_ids = union_all(
        read_input(spark, data_dir, feed.table_name).select(
            "id", F.lit(feed.name).alias("source_name")
        )
        for feed in FEEDS
    )
    is_stored = F.bool_or(F.col("poll_no").isNull())
    first_seen = (
        records.unionByName(stored_ids, allowMissingColumns=True)
        .filter(F.col("id").isNotNull())
        .groupBy("id", "source_name")
        .agg(F.min("poll_no").alias("first_poll"), is_stored.alias("is_stored"))
        .filter(F.col("first_poll").isNotNull())
    )

    event_time = F.col("time")
    watermark = F.col("mark")
    classification = (
        F.when(event_time.isNull(), "bad_time")
        .when(event_time > watermark, "loaded")
        .when(F.col("is_stored") | (F.col("first_poll") < F.col("poll_no")), "seen")
        .when(event_time == watermark, "tie")
        .otherwise("late")
    )
    with_watermarks = _with_poll_watermarks(
        records, read_watermarks(spark, data_dir), {"mark": event_time}
    )
    return lookup_join(with_watermarks, first_seen, ["id", "source_name"]).withColumn(
        "verdict", classification
    )
