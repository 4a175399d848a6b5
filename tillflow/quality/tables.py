"""Audits of the stored watermarks, bronze tables and fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.amounts import MONEY_TYPE, to_cents
from tillflow.functions.names import quoted
from tillflow.functions.times import (
    EPOCH,
    month_start,
    time_literal,
    time_span,
    to_wall_clock,
)
from tillflow.operators.incremental import get_fact_watermarks
from tillflow.operators.joins import lookup_join
from tillflow.operators.merchants import (
    get_first_recorded_times,
    filter_merchants_with_id,
)
from tillflow.operators.sets import union_all
from tillflow.operators.summary import sum_amount_for
from tillflow.operators.transactions import conform_and_union, has_bad_amount
from tillflow.schemas import (
    DIRECTION_BY_FEED,
    FACT_SCHEMA,
    FEEDS,
    LONG,
    PAYIN,
    PAYOUT,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
)
from tillflow.sources.inputs import (
    read_all_columns,
    read_input,
    read_watermarks,
    create_small_dataframe,
)
from tillflow.workspace import materialize

_VALUE_COUNTS_SCHEMA = columns(
    table_name=TEXT, column_name=TEXT, value=TEXT, count=LONG
)


def mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's stored watermark with its bronze table and the fact table.

    Returns one row per feed. The watermark is ``behind``, ``equal`` to or ``ahead`` of the latest
    bronze row. ``rows_past_mark`` counts rows that would be ingested again, and ``backlog_rows``
    counts rows newer than the latest fact, which are pending the silver load.
    """
    watermarks = read_watermarks(spark, data_dir)
    fact_watermarks = get_fact_watermarks(
        read_input(spark, data_dir, "fact_transactions")
    )
    created_on = F.col("created_on")
    max_bronze_ts = F.coalesce(F.max(created_on), time_literal(EPOCH))

    audits = []
    for feed in FEEDS:
        watermark = time_literal(watermarks[feed.name])
        state = F.when(watermark < max_bronze_ts, "behind").when(
            watermark > max_bronze_ts, "ahead"
        )
        max_fact_ts = backlog = F.lit(None)
        if feed.name in DIRECTION_BY_FEED:
            max_fact_ts = time_literal(
                fact_watermarks.get(DIRECTION_BY_FEED[feed.name], EPOCH)
            )
            backlog = F.count_if(created_on > max_fact_ts)
        audits.append(
            read_input(spark, data_dir, feed.table_name).agg(
                F.lit(feed.name).alias("source_name"),
                watermark.alias("stored_mark"),
                max_bronze_ts.alias("newest_bronze"),
                max_fact_ts.alias("newest_fact"),
                state.otherwise("equal").alias("state"),
                F.count_if(created_on > watermark).alias("rows_past_mark"),
                backlog.alias("backlog_rows"),
            )
        )
    return union_all(audits)


def profile_text_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the maximum length per string column.

    Each table is scanned once, and all metrics are derived from a single value-count aggregation.
    """
    value_dfs, placeholders = [], []
    for table_name, table in tables.items():
        string_cols = [name for name, dtype in table.dtypes if dtype == "string"]
        unpivoted = table.unpivot(
            [], list(map(quoted, string_cols)), "column_name", "value"
        )
        value_dfs.append(unpivoted.withColumn("table_name", F.lit(table_name)))
        placeholders += [(table_name, name, None, 0) for name in string_cols]
    counts = union_all(value_dfs).groupBy("table_name", "column_name", "value").count()
    with_empty_tables = counts.union(
        create_small_dataframe(counts.sparkSession, placeholders, _VALUE_COUNTS_SCHEMA)
    )

    value, trimmed = F.col("value"), F.trim("value")
    count_conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "blank_count": trimmed == "",
        "padded_count": (trimmed != "") & (trimmed != value),
    }
    return with_empty_tables.groupBy("table_name", "column_name").agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the bronze tables, which have no constraints.

    Returns one row per table and column with counts of null, blank (empty or only spaces),
    space-padded and distinct values, and the maximum length.
    """
    table_names = [feed.table_name for feed in FEEDS]
    return profile_text_columns(
        {n: read_all_columns(spark, data_dir, n) for n in table_names}
    )


def bronze_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze transactions against the fact table to find incomplete days.

    Returns one row per direction and day, with ``bronze_rows`` split into four counts. A row is
    ``loaded`` if it matches a fact one-to-one on all six columns. Otherwise it has a
    ``bad_amount``, is ``waiting`` for the next load, or is ``missing``: at or before the
    watermark, so only a backfill can load it.
    """
    bronze = conform_and_union(
        read_input(spark, data_dir, "bronze_payins"),
        read_input(spark, data_dir, "bronze_payouts"),
    )
    facts = read_input(spark, data_dir, "fact_transactions")
    watermarks = get_fact_watermarks(facts)
    if span := time_span(bronze, "ts"):
        facts = facts.filter(F.col("ts") >= time_literal(span.first, TIMESTAMP_NTZ))

    def get_watermark(txn_type: str) -> Column:
        return time_literal(watermarks.get(txn_type, EPOCH), TIMESTAMP_NTZ)

    origin = F.when(has_bad_amount(), "bad").otherwise("good")
    row_counts = (
        bronze.select(*FACT_SCHEMA.names, origin.alias("origin"))
        .union(facts.withColumn("origin", F.lit("facts")))
        .groupBy(*FACT_SCHEMA.names)
        .agg(
            *(
                F.count_if(F.col("origin") == n).alias(n)
                for n in ("good", "bad", "facts")
            )
        )
    )
    bronze_count = F.col("good") + F.col("bad")
    loaded_count = F.least("good", "facts")
    is_new = F.col("ts") > F.when(
        F.col("txn_type") == PAYIN, get_watermark(PAYIN)
    ).otherwise(get_watermark(PAYOUT))
    return (
        row_counts.filter(bronze_count > 0)
        .groupBy("txn_type", F.col("ts").cast("date").alias("day"))
        .agg(
            F.sum(bronze_count).alias("bronze_rows"),
            F.sum(loaded_count).alias("loaded_rows"),
            F.sum(F.when(is_new, F.col("good") - loaded_count).otherwise(0)).alias(
                "waiting_rows"
            ),
            F.sum(F.when(~is_new, F.col("good") - loaded_count).otherwise(0)).alias(
                "missing_rows"
            ),
            F.sum("bad").alias("bad_amount_rows"),
        )
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fact totals against summary totals, per direction and month.

    The summary drops facts without a matching merchant (``orphan``), and its join fans out on
    duplicate merchant ids (``extra``): summary = fact - orphan + extra.
    """
    monthly = (
        read_input(spark, data_dir, "fact_transactions")
        .groupBy("merchant_id", "txn_type", month_start("ts").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.coalesce(F.sum(to_cents("txn_amount")), F.lit(0)).alias("amount"),
        )
    )
    merchants = filter_merchants_with_id(
        read_input(spark, data_dir, "bronze_merchants")
    )
    match_count = F.coalesce("count", F.lit(0))
    weights = {
        "fact": F.lit(1),
        "orphan": (match_count == 0).cast("int"),
        "extra": F.greatest(match_count - 1, F.lit(0)),
        "summary": match_count,
    }
    return (
        lookup_join(monthly, merchants.groupBy("merchant_id").count(), ["merchant_id"])
        .groupBy("txn_type", "month")
        .agg(
            *(
                F.sum(F.col("rows") * w).alias(f"{name}_rows")
                for name, w in weights.items()
            ),
            *(
                F.sum(F.col("amount") * w).cast(MONEY_TYPE).alias(f"{name}_amount")
                for name, w in weights.items()
            ),
        )
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the merchant ids whose transactions lack a merchant record or precede the first one.

    Returns one row per id with the count, totals and time range of those transactions. The
    ``reason`` is ``no_id``, ``unknown`` or ``before_record``.
    """
    first_seen = materialize(
        get_first_recorded_times(read_input(spark, data_dir, "bronze_merchants"))
    )
    first_seen = first_seen.withColumn(
        "first_recorded", to_wall_clock("first_recorded")
    )
    reason = (
        F.when(F.col("merchant_id").isNull(), "no_id")
        .when(F.col("first_recorded").isNull(), "unknown")
        .when(F.col("ts") < F.col("first_recorded"), "before_record")
    )
    facts = lookup_join(
        read_input(spark, data_dir, "fact_transactions"), first_seen, ["merchant_id"]
    )
    orphans = facts.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return orphans.groupBy("merchant_id", "reason").agg(
        F.count("*").alias("txn_count"),
        sum_amount_for(PAYIN).alias("total_payin"),
        sum_amount_for(PAYOUT).alias("total_payout"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
