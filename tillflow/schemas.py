"""Feed definitions and table schemas."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()

PAYIN = "PAYIN"
PAYOUT = "PAYOUT"
DIRECTIONS = (PAYIN, PAYOUT)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
PENDING = "PENDING"


def columns(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A paginated JSON feed.

    ``text_fields`` always exist in the feed's bronze table and are stored as strings regardless of
    their JSON type, because downstream stages rely on them. All other columns are inferred.
    ``time_field`` is parsed as ISO-8601 or with any Spark datetime pattern in ``time_formats``.
    ``urls`` lists the feed's endpoints if it isn't served under a shared base URL.
    """

    name: str
    text_fields: tuple[str, ...] = ("id",)
    time_field: str = "created_on"
    time_formats: tuple[str, ...] = ()
    urls: tuple[str, ...] = ()

    @property
    def table_name(self) -> str:
        return f"bronze_{self.name}s"

    @property
    def minimal_schema(self) -> StructType:
        string_fields = dict.fromkeys(self.text_fields, TEXT)
        return columns(**string_fields, **{self.time_field: TIMESTAMP}, poll_no=INT)


PAYINS = Feed(
    "payin", ("id", "merchant_id", "txn_amount", "status", "payer_id", "retry_of")
)
PAYOUTS = Feed(
    "payout", ("id", "merchant_id", "txn_amount", "status", "account_id", "refund_of")
)
MERCHANTS = Feed("merchant", ("id", "name", "category", "kyc_status"))
ACCOUNTS = Feed("account", ("id", "merchant_id", "bank_code", "account_no"))

# Listed in load order: a failed feed blocks the ones after it.
FEEDS = (PAYINS, PAYOUTS, MERCHANTS, ACCOUNTS)
DIRECTION_BY_FEED = {PAYINS.name: PAYIN, PAYOUTS.name: PAYOUT}

FEED_PAGES_SCHEMA = columns(
    page_id=LONG,
    source_name=TEXT,
    poll_no=INT,
    endpoint_id=LONG,
    page_no=INT,
    fetched_at=TIMESTAMP,
    failed_requests=ArrayType(columns(http_status=INT, retry_after=INT)),
    body=TEXT,
)
WATERMARK_SCHEMA = columns(source_name=TEXT, last_processed_ts=TIMESTAMP)
LOAD_LOG_SCHEMA = columns(
    poll_no=INT,
    source_name=TEXT,
    outcome=TEXT,
    inserted=LONG,
    last_processed_ts=TIMESTAMP,
    fault=TEXT,
)

_TRANSACTION_SCHEMA = columns(id=TEXT, merchant_id=TEXT, txn_amount=TEXT, status=TEXT)
_LOAD_METADATA_FIELDS = {"created_on": TIMESTAMP, "batch_no": INT}
BRONZE_PAYINS_SCHEMA = columns(
    _TRANSACTION_SCHEMA,
    payer_id=TEXT,
    pay_method=TEXT,
    retry_of=TEXT,
    tags=ArrayType(TEXT),
    note=TEXT,
    **_LOAD_METADATA_FIELDS,
)
BRONZE_PAYOUTS_SCHEMA = columns(
    _TRANSACTION_SCHEMA,
    account_id=TEXT,
    refund_of=TEXT,
    note=TEXT,
    **_LOAD_METADATA_FIELDS,
)
BRONZE_MERCHANTS_SCHEMA = columns(
    id=TEXT, name=TEXT, category=TEXT, kyc_status=TEXT, **_LOAD_METADATA_FIELDS
)
BRONZE_ACCOUNTS_SCHEMA = columns(
    id=TEXT, merchant_id=TEXT, bank_code=TEXT, account_no=TEXT, **_LOAD_METADATA_FIELDS
)

FACT_SCHEMA = columns(
    id=TEXT,
    merchant_id=TEXT,
    txn_amount=DOUBLE,
    status=TEXT,
    txn_type=TEXT,
    ts=TIMESTAMP_NTZ,
)
QUARANTINE_SCHEMA = columns(
    id=TEXT,
    merchant_id=TEXT,
    raw_amount=TEXT,
    status=TEXT,
    txn_type=TEXT,
    ts=TIMESTAMP_NTZ,
    reason=TEXT,
    record=TEXT,
)
MERCHANT_TOTALS_SCHEMA = columns(
    merchant_id=TEXT, total_payin=DOUBLE, total_payout=DOUBLE, txn_count=LONG
)
ARCHIVED_TOTALS_SCHEMA = columns(
    merchant_id=TEXT, txn_type=TEXT, archived_rows=LONG, archived_amount=DOUBLE
)
SUMMARY_SCHEMA = columns(
    merchant_name=TEXT,
    category=TEXT,
    kyc_status=TEXT,
    total_payin=DOUBLE,
    total_payout=DOUBLE,
    txn_count=LONG,
)

INPUT_SCHEMAS = {
    "feed_pages": FEED_PAGES_SCHEMA,
    "etl_watermark": WATERMARK_SCHEMA,
    "bronze_payins": BRONZE_PAYINS_SCHEMA,
    "bronze_payouts": BRONZE_PAYOUTS_SCHEMA,
    "bronze_merchants": BRONZE_MERCHANTS_SCHEMA,
    "bronze_accounts": BRONZE_ACCOUNTS_SCHEMA,
    "fact_transactions": FACT_SCHEMA,
}
