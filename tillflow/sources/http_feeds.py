"""Fetch paginated JSON feeds over HTTP on the executors.

A feed reports only whether there is a next page, not the total page count. Pages are therefore
fetched in batches of increasing size until one reaches the last page. Anything fetched past the
end, including failed requests, is landed as usual and ignored by the load's pagination rules.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.operators.joins import null_safe_anti_join
from tillflow.schemas import (
    BOOLEAN,
    FEED_PAGES_SCHEMA,
    FEEDS,
    LONG,
    TEXT,
    Feed,
    columns,
)
from tillflow.sources import http_pages
from tillflow.sources.http_pages import HttpTransport, RetryPolicy
from tillflow.sources.inputs import create_small_dataframe
from tillflow.workspace import ScratchSpace

cloudpickle.register_pickle_by_value(http_pages)

ENDPOINT_SCHEMA = columns(source_name=TEXT, endpoint_id=LONG, url=TEXT)
_FETCHED_PAGES_SCHEMA = columns(FEED_PAGES_SCHEMA, ends_scan=BOOLEAN)


def build_endpoints(
    spark: SparkSession, base_urls: Sequence[str], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Build a DataFrame of feed endpoints with ``ENDPOINT_SCHEMA``.

    Uses each feed's ``urls`` if set, otherwise a path such as ``/payins`` under each base URL.
    """
    rows = []
    for feed in feeds:
        urls = feed.urls or [
            f"{base_url.rstrip('/')}/{feed.name}s" for base_url in base_urls
        ]
        if not urls:
            raise ValueError(f"the feed {feed.name} has no address")
        rows += [
            (feed.name, endpoint_id, url)
            for endpoint_id, url in enumerate(urls, start=1)
        ]
    return create_small_dataframe(spark, rows, ENDPOINT_SCHEMA)


@dataclass(frozen=True)
class FeedClient:
    """Fetches all pages of a poll, with at most ``connections`` concurrent requests.

    Each task reads ranges of ``pages_per_run`` consecutive pages and stops a range when pagination
    ends, so each range that starts past the last page costs one request.
    """

    policy: RetryPolicy = RetryPolicy()
    transport: Callable[[], HttpTransport] = HttpTransport
    connections: int = 8
    pages_per_run: int = 32
    first_wave_runs: int = 8
    widest_wave_runs: int = 4096

    def fetch_poll(
        self, endpoints: DataFrame, poll_no: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Fetch all pages from ``endpoints``; a page that couldn't be fetched has a null body.

        Each batch is written to ``scratch``, so later Spark actions don't repeat the requests.
        """
        spark = endpoints.sparkSession
        staging_path = scratch.new_path()
        pending = endpoints
        first_page = 1
        num_ranges = self.first_wave_runs
        while True:
            next_page = first_page + num_ranges * self.pages_per_run
            batch = self._fetch(
                self.page_runs(pending, poll_no, first_page, next_page - 1)
            )
            batch.write.mode("append").parquet(staging_path)
            fetched_pages = spark.read.schema(_FETCHED_PAGES_SCHEMA).parquet(
                staging_path
            )
            terminal_pages = fetched_pages.where("ends_scan")
            pending = null_safe_anti_join(
                endpoints, terminal_pages, ["source_name", "endpoint_id"]
            )
            if pending.isEmpty():
                return fetched_pages.drop("ends_scan")
            first_page = next_page
            num_ranges = min(num_ranges * 4, self.widest_wave_runs)

    def page_runs(
        self, endpoints: DataFrame, poll_no: int, first_page: int, last_page: int
    ) -> DataFrame:
        """Split ``first_page`` to ``last_page`` into ranges, one row per endpoint and range."""
        range_starts = F.sequence(
            F.lit(first_page), F.lit(last_page), F.lit(self.pages_per_run)
        )
        return endpoints.withColumn("first_page", F.explode(range_starts)).withColumns(
            {
                "last_page": F.col("first_page") + self.pages_per_run - 1,
                "poll_no": F.lit(poll_no),
            }
        )

    def _fetch(self, page_ranges: DataFrame) -> DataFrame:
        schema = to_arrow_schema(_FETCHED_PAGES_SCHEMA)
        fetch = partial(http_pages.fetch_runs, self.transport, self.policy, schema)
        pages = page_ranges.repartition(self.connections).mapInArrow(
            fetch, _FETCHED_PAGES_SCHEMA
        )
        page_id = F.xxhash64("source_name", "poll_no", "endpoint_id", "page_no")
        return pages.withColumn("page_id", page_id)
