"""Read WARC web archives, and write pages to them with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import content_key
from tillflow.llm.warc_source import WarcSource
from tillflow.operators.joins import lookup_join
from tillflow.workspace import materialize

# Extension headers that link records to their source rows.
PAGE_ID_HEADER = "Page-ID"
ORIGINAL_PAGE_ID_HEADER = "Refers-To-Page-ID"

# The WARC profile URI for identical-payload revisits, and the RFC 4648 base32 alphabet.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def register_format(spark: SparkSession) -> None:
    """Register the ``warc`` data source in a session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read the records at ``path`` matching ``where``. See ``WarcSource`` for columns and options.

    Predicates on the record type, the other header columns, ``http_status`` and ``media_type`` are
    pushed down and applied before a payload is read. Filters added to the result are not pushed
    down, so it is safe to reuse across queries.
    """
    register_format(spark)
    records_df = spark.read.format("warc").options(**options).load(path).filter(where)
    # Pushdown barrier: always true, but Spark won't push filters past a non-deterministic one.
    return records_df.filter(F.spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame,
    path: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options: object,
) -> None:
    """Append a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``least_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a
    response, and the others as revisits that refer to it and contain only the HTTP head.

    A revisit never refers to its own page ID, so rows sharing the smallest ID are all responses.
    Null IDs sort last. The header for a null ID or URL is omitted. Other columns are ignored, and
    empty input produces an empty directory.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), content_key(payload).alias("key")
    )
    # The lookup lists only duplicated payloads, so the HTML is shuffled only if there are very many.
    originals_df = materialize(
        pages.filter(F.length("payload") >= least_revisit_bytes)
        .groupBy("key")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    records_df = _records(
        lookup_join(pages, originals_df, ["key"]), captured_at or datetime.now(UTC)
    )
    register_format(pages.sparkSession)
    records_df.write.format("warc").options(**options).mode("append").save(path)


def base32_sha1(content: Column) -> Column:
    """Return the SHA-1 of a value in WARC digest format: 32 uppercase base32 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in (1, 11, 21, 31)
        )
        digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
        return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)

    # Wrap the hash in a one-element array so it is computed once rather than once per chunk.
    return F.transform(F.array(F.sha1(content)), hex_to_base32)[0]


def _records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        PAGE_ID_HEADER: F.col("page_id"),
        ORIGINAL_PAGE_ID_HEADER: F.when(is_revisit, F.col("original")),
    }
    values = F.array(*(value.cast("string") for value in headers.values()))
    http_head = F.concat(
        F.lit(_HTTP_HEAD), F.length("payload"), F.lit("\r\n\r\n")
    ).cast("binary")
    return pages.select(
        F.map_from_arrays(F.lit(list(headers)), values).alias("headers"),
        F.when(is_revisit, http_head)
        .otherwise(F.concat(http_head, "payload"))
        .alias("block"),
    )


def _build_record_id(id_column: str) -> Column:
    """Build a name-based UUID from page ID and payload, so a revisit can derive its original's."""
    digest = F.md5(F.concat_ws(":", F.col(id_column).cast("string"), F.hex("key")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
