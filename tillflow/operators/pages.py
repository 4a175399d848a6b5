"""Envelope parsing, validation and pagination rules for landed feed pages.

A page's body is ``{"data": [record, ...], "meta": {"hasNextPage": true}}``. A scan is the set of
pages that one poll fetched from one endpoint of one feed. Stray pages are those past a scan's end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json_values import value_at
from tillflow.functions.names import quoted
from tillflow.session import apply_required_settings

SCAN_KEYS = ("source_name", "poll_no", "endpoint_id")
ENVELOPE_SCHEMA_TEMPLATE = (
    "struct<data:array<{record_type}>,meta:struct<hasNextPage:variant>>"
)

OK = "ok"
EMPTY = "empty"
HTTP_ERROR = "http_error"
INVALID_JSON = "invalid_json"
MISSING_COLUMN = "missing_column"
ERROR_VERDICTS = (HTTP_ERROR, INVALID_JSON, MISSING_COLUMN)

_END_OF_BODY_SENTINEL = "end of body"


def filter_by_feeds(pages: DataFrame, *feed_names: str) -> DataFrame:
    """Filter pages or records to the given feeds."""
    return pages.filter(F.col("source_name").isin(*feed_names))


def spread(pages: DataFrame) -> DataFrame:
    """Rebalance pages so that every poll and feed is distributed across all tasks.

    A poll's pages are clustered in a few highly compressed files. Shuffling them is much cheaper
    than parsing them, and lets downstream per-poll or per-feed processing use the whole cluster.
    """
    return pages.hint("rebalance", "page_id")


def parse_pages(pages: DataFrame, record_type: str = "variant") -> DataFrame:
    """Parse page bodies, adding ``is_json_object``, ``records``, ``record_count`` and ``has_next``.

    Spark's parser ignores anything after the first complete JSON value. Wrapping the body in an
    array, followed by a sentinel element, makes such trailing text an error.
    """
    apply_required_settings(pages.sparkSession)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(f',"{_END_OF_BODY_SENTINEL}"]'))
    )
    is_fully_parsed = (
        F.try_variant_get("_wrapped", "$[1]", "string") == _END_OF_BODY_SENTINEL
    )
    envelope = F.try_variant_get(
        "_wrapped", "$[0]", ENVELOPE_SCHEMA_TEMPLATE.format(record_type=record_type)
    )
    return (
        pages.withColumn("_wrapped", wrapped)
        .withColumn("_page", F.when(is_fully_parsed, envelope))
        .withColumns(
            {
                "is_json_object": F.col("_page").isNotNull(),
                "records": F.col("_page.data"),
                "record_count": F.coalesce(F.array_size("_page.data"), F.lit(0)),
                "has_next": F.to_json("_page.meta.hasNextPage").eqNullSafe("true"),
            }
        )
        .drop("_wrapped", "_page")
    )


def count_records_with_key(key: str) -> Column:
    """Count a parsed page's records that have the top-level ``key``, even if its value is null."""
    matching_records = F.filter(
        "records", lambda record: value_at(record, [key]).isNotNull()
    )
    return F.coalesce(F.array_size(matching_records), F.lit(0))


def any_record_has_key(key: str) -> Column:
    """Check whether any record of a parsed page has the top-level ``key``. Short-circuits."""
    return F.exists("records", lambda record: value_at(record, [key]).isNotNull())


def classify_page(has_required_key: Column) -> Column:
    """Return the validation verdict for a parsed page. A null body means the fetch failed."""
    return (
        F.when(F.col("body").isNull(), HTTP_ERROR)
        .when(~F.col("is_json_object"), INVALID_JSON)
        .when(F.col("record_count") == 0, EMPTY)
        .when(~has_required_key, MISSING_COLUMN)
        .otherwise(OK)
    )


def find_scan_ends(pages: DataFrame) -> DataFrame:
    """Return each scan's ``end_page_no`` and ``end_verdict``, given pages with a ``verdict``.

    A scan ends at the first page that has an error, is empty or reports no next page. Scans without
    such a page are omitted.
    """
    terminal_pages = pages.filter((F.col("verdict") != OK) | ~F.col("has_next"))
    end_page = F.min(
        F.struct("page_no", ~F.col("verdict").isin(*ERROR_VERDICTS), "verdict")
    )
    return terminal_pages.groupBy(*SCAN_KEYS).agg(
        end_page["page_no"].alias("end_page_no"),
        end_page["verdict"].alias("end_verdict"),
    )


def is_within_scan() -> Column:
    """Check whether a page joined to ``find_scan_ends`` output is at or before its scan's end."""
    return F.coalesce(F.col("page_no") <= F.col("end_page_no"), F.lit(True))


def explode_records(pages: DataFrame) -> DataFrame:
    """Explode parsed pages to one row per record: page columns, ``record_no`` and ``record``."""
    # An inner explode would make Spark filter out empty arrays first, parsing each body again.
    exploded = pages.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    )
    return (
        exploded.filter(F.col("record_no").isNotNull())
        .withColumn("record_no", F.col("record_no") + 1)
        .drop("records")
    )


def extract_all_records(pages: DataFrame) -> DataFrame:
    """Return the records of all valid pages as parsed JSON, including pages past a scan's end."""
    return explode_records(parse_pages(pages))


def extract_record_fields(pages: DataFrame, *field_names: str) -> DataFrame:
    """Like ``extract_all_records``, but extract only the given top-level fields, as strings."""
    record_type = (
        f"struct<{','.join(f'{quoted(name)}:string' for name in field_names)}>"
    )
    return (
        explode_records(parse_pages(pages, record_type))
        .select("*", "record.*")
        .drop("record")
    )
