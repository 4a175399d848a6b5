"""Audits of the requests that fetched the landed pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import pages as paging
from tillflow.operators.joins import lookup_join
from tillflow.sources.http_pages import (
    NO_RESPONSE,
    THROTTLED_STATUSES,
    TRANSIENT_STATUSES,
    RetryPolicy,
)
from tillflow.sources.inputs import read_input
from tillflow.workspace import materialize


def retries_exhausted(policy: RetryPolicy) -> Column:
    """Check if ``failed_requests`` exceeds the retry limit or contains a non-retriable error."""

    def is_retriable(response: Column) -> Column:
        status = response["http_status"]
        throttled = (
            status.isin(*THROTTLED_STATUSES) & response["retry_after"].isNotNull()
        )
        return (status.isin(*TRANSIENT_STATUSES) | throttled).eqNullSafe(True)

    exceeds_retry_limit = F.array_size("failed_requests") > policy.retries
    return (
        exceeds_retry_limit | ~F.forall("failed_requests", is_retriable)
    ).eqNullSafe(True)


def paged_feed_scan(
    spark: SparkSession, data_dir: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Replay the pagination and retry rules over the landed pages to report why each scan ended.

    Returns one row per feed, poll and endpoint. The ``outcome`` is ``last_page``, ``no_data``,
    ``invalid_json``, ``http_error`` if ``policy`` would have abandoned a page, or ``unfinished``.
    Also counts the records a client would have read and the pages past the end of the scan.
    """
    body = F.when(~retries_exhausted(policy), F.col("body"))
    parsed = paging.parse_pages(
        read_input(spark, data_dir, "feed_pages").withColumn("body", body)
    )
    page_status = paging.classify_page(has_required_key=F.lit(True)).alias("verdict")
    pages = materialize(
        parsed.select(
            *paging.SCAN_KEYS, "page_no", "record_count", "has_next", page_status
        )
    )
    end_status = F.col("end_verdict")
    outcome = (
        F.when(end_status.isNull(), "unfinished")
        .when(end_status == paging.OK, "last_page")
        .when(end_status == paging.EMPTY, "no_data")
        .otherwise(end_status)
    )
    return (
        lookup_join(pages, paging.find_scan_ends(pages), paging.SCAN_KEYS)
        .groupBy(*paging.SCAN_KEYS, outcome.alias("outcome"))
        .agg(
            F.max(F.when(paging.is_within_scan(), F.col("page_no"))).alias(
                "end_page_no"
            ),
            F.sum(F.when(paging.is_within_scan(), F.col("record_count"))).alias(
                "records"
            ),
            F.count_if(~paging.is_within_scan()).alias("stray_pages"),
        )
    )


def feed_request_health(
    spark: SparkSession, data_dir: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Report request failures and retry wait time for each endpoint.

    Returns one row per feed and endpoint with the page count, failed requests in total and by
    cause, the ``abandoned_pages`` that ``policy`` stops retrying, and the ``waited_seconds``
    between attempts for the remaining pages. Response bodies are not read.
    """
    failures = F.coalesce("failed_requests", F.array())

    def count_failures(*statuses: int) -> Column:
        return F.sum(
            F.size(F.filter(failures, lambda x: x["http_status"].isin(*statuses)))
        )

    def get_retry_delay(response: Column, index: Column) -> Column:
        backoffs = F.lit([float(policy.backoff(n + 1)) for n in range(policy.retries)])
        return F.coalesce(F.nullifzero(response["retry_after"]), F.get(backoffs, index))

    delay = F.aggregate(
        F.transform(failures, get_retry_delay), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        read_input(spark, data_dir, "feed_pages")
        .withColumn("abandoned", retries_exhausted(policy))
        .groupBy("source_name", "endpoint_id")
        .agg(
            F.count("*").alias("pages"),
            F.sum(F.size(failures)).alias("failed_requests"),
            count_failures(NO_RESPONSE).alias("unanswered"),
            count_failures(*range(500, 600)).alias("server_errors"),
            count_failures(*THROTTLED_STATUSES).alias("throttled"),
            F.count_if("abandoned").alias("abandoned_pages"),
            F.sum(F.when(F.col("abandoned"), 0.0).otherwise(delay)).alias(
                "waited_seconds"
            ),
        )
    )
