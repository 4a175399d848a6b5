"""Reports on merchant history, cohort retention and inactivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import month_start, to_wall_clock
from tillflow.operators.joins import max_per_key, lookup_join
from tillflow.operators.merchants import (
    get_first_recorded_times,
    filter_merchants_with_id,
)
from tillflow.operators.ordered import join_as_of, with_previous_values, running_sums
from tillflow.operators.summary import roll_up_totals, aggregate_facts
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import BOOLEAN, TIMESTAMP, INT, PAYIN, SUCCESS, TEXT, columns
from tillflow.sources.inputs import read_input
from tillflow.workspace import materialize

MERCHANT_HISTORY_SCHEMA = columns(
    merchant_id=TEXT,
    version_no=INT,
    name=TEXT,
    category=TEXT,
    kyc_status=TEXT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)


def _deduplicate_merchant_records(merchants: DataFrame, *value_cols: str) -> DataFrame:
    """Keep one row per merchant and ``created_on``, by latest batch and then greatest values."""
    keys = ["merchant_id", "created_on"]
    return max_per_key(
        filter_merchants_with_id(merchants), keys, ["batch_no", *value_cols]
    ).drop("batch_no")


def build_merchant_history(merchants: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each merchant's name, category and KYC status."""
    tracked_cols = ("name", "category", "kyc_status")
    records = materialize(
        _deduplicate_merchant_records(merchants, *tracked_cols)
    ).select(
        "merchant_id",
        F.col("created_on").alias("valid_from"),
        F.struct(*tracked_cols).alias("state"),
    )
    changes = materialize(
        with_previous_values(
            records, ["merchant_id"], ["valid_from"], {"before": "state"}
        )
        .filter(~F.col("state").eqNullSafe(F.col("before")))
        .select(*records.columns, F.lit(1).alias("one"))
    )
    versions = running_sums(
        changes, ["merchant_id"], ["valid_from"], {"version_no": "one"}
    )
    end_times = versions.select(
        "merchant_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["merchant_id", "version_no"], "left").select(
        "merchant_id",
        F.col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 merchant history table, with one row per version.

    A record starts a new version if its name, category or KYC status differs from the previous
    record. A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which
    is null for the current version.
    """
    table = Warehouse.create(spark).table("merchant_history", MERCHANT_HISTORY_SCHEMA)
    table.replace(
        build_merchant_history(read_input(spark, data_dir, "bronze_merchants"))
    )
    return table.read()


def pnl_as_of_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each merchant's pay-ins and pay-outs by KYC status as of the transaction time.

    Unlike in the summary, every transaction counts exactly once. Transactions that precede their
    merchant's first record, or have no merchant record, are grouped with ``registered`` false.
    """
    records = _deduplicate_merchant_records(
        read_input(spark, data_dir, "bronze_merchants"), "kyc_status"
    )
    statuses = records.select(
        "merchant_id", to_wall_clock("created_on").alias("at"), "kyc_status"
    )
    time_bounds = statuses.groupBy("merchant_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    # Null out timestamps before a merchant's first record and clamp those after its last, so
    # nearly all facts are pre-aggregated before the as-of join.
    as_of_ts = F.when(F.col("ts") >= F.col("first"), F.least("ts", "last"))
    facts = read_input(spark, data_dir, "fact_transactions")
    facts = lookup_join(facts, materialize(time_bounds), ["merchant_id"])
    totals = aggregate_facts(facts, ["merchant_id", as_of_ts.alias("at")])
    return roll_up_totals(
        join_as_of(totals, statuses, ["merchant_id"], "at"),
        [
            "merchant_id",
            F.col("version").isNotNull().alias("registered"),
            F.col("version.kyc_status").alias("kyc_status"),
        ],
    )


def merchant_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly merchant retention for each sign-up cohort.

    A merchant's ``cohort`` is the month of its first record, and it is ``active`` in a month with
    a successful pay-in. Returns one row per cohort and month with facts, from the cohort month on.
    """
    facts = read_input(spark, data_dir, "fact_transactions").withColumn(
        "month", month_start("ts")
    )
    cohorts = get_first_recorded_times(
        read_input(spark, data_dir, "bronze_merchants")
    ).select(
        "merchant_id", month_start(to_wall_clock("first_recorded")).alias("cohort")
    )
    active_counts = (
        facts.filter((F.col("txn_type") == PAYIN) & (F.col("status") == SUCCESS))
        .select("merchant_id", "month")
        .distinct()
        .join(cohorts, "merchant_id")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active"))
    )
    cohort_months = (
        cohorts.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("calendar", facts.agg(F.collect_set("month")).scalar())
        .select("cohort", F.explode("calendar").alias("month"), "cohort_size")
        .filter(F.col("month") >= F.col("cohort"))
    )
    filled = cohort_months.join(active_counts, ["cohort", "month"], "left").fillna(
        0, "active"
    )
    return filled.withColumn("retention", F.col("active") / F.col("cohort_size"))


def dormant_merchants(
    spark: SparkSession, data_dir: str, min_idle_days: int = 90
) -> DataFrame:
    """List dormant merchants and those with no transactions (the summary omits the latter).

    ``state`` is ``never``, or ``dormant`` after ``min_idle_days`` without a transaction. Idle days
    are counted up to the date of the latest fact, so the report doesn't depend on when it is run.
    """
    facts = read_input(spark, data_dir, "fact_transactions")
    activity = facts.groupBy("merchant_id").agg(
        F.count("*").alias("txn_count"), F.max("ts").alias("last_ts")
    )
    report_date = facts.agg(F.max("ts").cast("date")).scalar()
    never_transacted = F.col("last_ts").isNull()
    return (
        get_first_recorded_times(read_input(spark, data_dir, "bronze_merchants"))
        .join(activity, "merchant_id", "left")
        .withColumn("idle_days", F.datediff(report_date, F.col("last_ts").cast("date")))
        .filter(never_transacted | (F.col("idle_days") >= min_idle_days))
        .select(
            "merchant_id",
            F.when(never_transacted, "never").otherwise("dormant").alias("state"),
            "first_recorded",
            F.coalesce("txn_count", F.lit(0)).alias("txn_count"),
            "last_ts",
            "idle_days",
        )
    )
