"""Payment-level risk checks: amount outliers, velocity, double charges, retries and refunds."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.amounts import MONEY_TYPE, parse_amount, text_to_cents, to_cents
from tillflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    Micros,
    interval_literal,
    epoch_hours,
)
from tillflow.operators.graphs import find_roots
from tillflow.operators.joins import max_per_key, null_safe_semi_join, lookup_join
from tillflow.operators.ordered import join_as_of, with_previous_values, running_sums
from tillflow.operators.quantiles import exact_quantiles
from tillflow.operators.spreading import spread, estimate_task_count
from tillflow.operators.transactions import filter_payable_facts
from tillflow.schemas import SUCCESS
from tillflow.session import shuffle_partitions
from tillflow.sources.inputs import read_input
from tillflow.workspace import materialize

_MERCHANT_FLOW_KEYS = ["merchant_id", "txn_type"]
# Wrapping merchant and direction in the ``flow`` struct makes the join on them null-safe.
_PARTITION_KEYS = ["arrival_hour", "flow"]


def _read_merchant_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "fact_transactions").filter(
        F.col("merchant_id").isNotNull()
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, min_rows: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Flag unusually high transaction amounts per merchant using the interquartile range (IQR).

    Computes the quartiles ``q1`` and ``q3`` for each merchant and direction with at least
    ``min_rows`` positive amounts. Returns the transactions whose amount exceeds
    ``q3 + iqr_multiplier * (q3 - q1)``.
    """
    facts = filter_payable_facts(_read_merchant_facts(spark, data_dir))
    probabilities = {"q1": 0.25, "q3": 0.75}
    quartiles = materialize(
        exact_quantiles(
            facts, _MERCHANT_FLOW_KEYS, "txn_amount", probabilities, min_rows
        )
        .withColumns({name: to_cents(name) for name in probabilities})
        .withColumn("fence", F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1")))
    )
    money_cols = [F.col(name).cast(MONEY_TYPE) for name in ("amount", "q1", "q3")]
    return (
        lookup_join(facts, quartiles, _MERCHANT_FLOW_KEYS, "inner")
        .filter(F.col("amount") > F.col("fence"))
        .select("id", *_MERCHANT_FLOW_KEYS, "ts", *money_cols)
    )


def merchant_peak_velocity(
    spark: SparkSession, data_dir: str, span: Micros = DAY
) -> DataFrame:
    """Find each merchant's peak sliding window per direction, as a basis for transaction limits.

    Returns the maximum transaction count in any window of length ``span`` (24 hours by default),
    the end time and total amount of the earliest such window, and the merchant's total transaction
    count. All statuses are included.

    A transaction enters the window at its timestamp and exits one ``span`` later, so the sliding
    count is a running sum over entry and exit deltas. Rows with the same timestamp, including
    duplicates, are pre-aggregated. Hourly totals then identify the hours in which the peak window
    can end, and only those hours are evaluated event by event.
    """
    facts = _read_merchant_facts(spark, data_dir)
    tasks = estimate_task_count(facts)
    ts_keys = [*_MERCHANT_FLOW_KEYS, "ts"]
    hour_keys = [*_MERCHANT_FLOW_KEYS, "hour"]
    events = facts.withColumns(
        {
            "split": F.spark_partition_id(),
            "n": F.lit(1),
            "amount": to_cents("txn_amount"),
        }
    )
    agg_exprs = F.sum("n").alias("n"), F.zeroifnull(F.sum("amount")).alias("amount")
    # Repartitioning skips map-side aggregation, so also group by input split to avoid skew when
    # many rows share a timestamp.
    keys = [*ts_keys, "split"] if tasks else ts_keys
    events = _repartition_by_hour(
        spread(events, keys, tasks).groupBy(*keys).agg(*agg_exprs), tasks
    )
    deltas = _build_sliding_window_deltas(
        _find_candidate_peak_hours(events, span, tasks), events, span, tasks
    )

    sum_cols = {"held": "step", "money": "amount", "txn_count": "overall"}
    peak_sort_key = F.struct((-F.col("held")).alias("negated_count"), "ts", "money")
    hourly_peaks = (
        running_sums(
            deltas, _MERCHANT_FLOW_KEYS, ["ts"], sum_cols, "hour", has_openings=True
        )
        .filter(F.col("step") > 0)
        .groupBy(*hour_keys)
        .agg(F.min(peak_sort_key).alias("peak"), F.max("txn_count").alias("txn_count"))
    )
    peak = F.min("peak")
    return (
        spread(hourly_peaks, _MERCHANT_FLOW_KEYS, tasks)
        .groupBy(*_MERCHANT_FLOW_KEYS)
        .agg(
            (-peak["negated_count"]).alias("peak_count"),
            peak["ts"].alias("peak_end"),
            peak["money"].cast(MONEY_TYPE).alias("peak_amount"),
            F.max("txn_count").alias("txn_count"),
        )
    )


def _repartition_by_hour(events: DataFrame, tasks: int | None) -> DataFrame:
    """Add ``_PARTITION_KEYS`` and repartition, so the hourly totals and the join share a shuffle.

    Spark reuses an exchange only if its consumers read the same rows and columns. The hour column
    is therefore derived after the shuffle, and the join's implicit null filter is applied to both.
    """
    hour = epoch_hours("ts")
    flow = F.struct(*_MERCHANT_FLOW_KEYS)
    return (
        events.filter(hour.isNotNull())
        .repartition(tasks or shuffle_partitions(events.sparkSession), hour, flow)
        .withColumns({"arrival_hour": hour, "flow": flow})
        .select(*_PARTITION_KEYS, "ts", "n", "amount")
    )


def _find_candidate_peak_hours(
    events: DataFrame, span: Micros, tasks: int | None
) -> DataFrame:
    """Return the hours in which a merchant's earliest peak window can end.

    An hour's peak count is bounded above by the total of all hours its windows overlap, and below
    by the total of those its last window fully covers. An hour is pruned if its upper bound is
    below any hour's lower bound, or equal to an earlier hour's. Its opening count and amount are
    the totals of the earlier overlapping hours.
    """
    hourly_stats = (
        events.groupBy(*_PARTITION_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "amount")),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
        .select(
            "flow.*",
            F.col("arrival_hour").alias("hour"),
            "n",
            "amount",
            "first",
            "last",
        )
    )
    hour_window = Window.partitionBy(*_MERCHANT_FLOW_KEYS).orderBy("hour")
    preceding_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    overlap_window = hour_window.rangeBetween(-math.ceil(span / HOUR), 0)
    covered_window = hour_window.rangeBetween(1 - span // HOUR, 0)
    hourly_stats = spread(hourly_stats, _MERCHANT_FLOW_KEYS, tasks).withColumns(
        {
            "touched": F.sum("n").over(overlap_window),
            "covered": F.sum("n").over(covered_window) if span >= HOUR else F.lit(0),
            "opening_amount": F.sum("amount").over(overlap_window) - F.col("amount"),
            "overall": F.sum("n").over(full_window),
            **{
                f"oldest_{name}": F.first(name).over(overlap_window)
                for name in ("n", "first", "last")
            },
        }
    )
    # The oldest hour may exit the window by this hour's first event, or remain past its last.
    oldest_expired = F.col("oldest_last") + interval_literal(span) <= F.col("first")
    oldest_retained = F.col("oldest_first") + interval_literal(span) > F.col("last")
    upper_bound = F.col("touched") - F.when(
        oldest_expired, F.col("oldest_n")
    ).otherwise(0)
    max_lower_bound = F.max(
        F.when(oldest_retained, F.col("touched")).otherwise(F.col("covered"))
    )
    may_exceed_prior = F.coalesce(
        upper_bound > max_lower_bound.over(preceding_window), F.lit(True)
    )
    is_candidate = may_exceed_prior & (upper_bound >= max_lower_bound.over(full_window))
    return (
        hourly_stats.withColumns(
            {"may_peak": is_candidate, "opening_count": F.col("touched") - F.col("n")}
        )
        .filter("may_peak")
        .select(
            *_MERCHANT_FLOW_KEYS, "hour", "overall", "opening_count", "opening_amount"
        )
    )


def _build_sliding_window_deltas(
    candidate_hours: DataFrame, events: DataFrame, span: Micros, tasks: int | None
) -> DataFrame:
    """Build each candidate hour's opening row and its window entry and exit deltas.

    Only the opening row holds the ``overall`` count; a running sum propagates it to the other rows.
    """
    sign, hour = F.col("sign"), F.col("hour")
    sources = [(0, F.lit(None)), (1, hour)]
    sources += [
        (-1, hour - offset) for offset in {span // HOUR, math.ceil(span / HOUR)}
    ]
    structs = [
        F.struct(F.lit(src_sign).alias("sign"), src_hour.alias("arrival_hour"))
        for src_sign, src_hour in sources
    ]
    source_hours = candidate_hours.select(
        "*", F.struct(*_MERCHANT_FLOW_KEYS).alias("flow"), F.inline(F.array(*structs))
    )
    is_opening = sign == 0
    return (
        spread(source_hours.drop(*_MERCHANT_FLOW_KEYS), _PARTITION_KEYS, tasks)
        .join(events, _PARTITION_KEYS, "left")
        .filter(is_opening | F.col("ts").isNotNull())
        .select(
            "flow.*",
            "hour",
            F.when(sign < 0, F.col("ts") + interval_literal(span))
            .otherwise(F.col("ts"))
            .alias("ts"),
            F.coalesce(sign * F.col("n"), "opening_count").alias("step"),
            F.coalesce(sign * F.col("amount"), "opening_amount").alias("amount"),
            F.when(is_opening, F.col("overall")).otherwise(0).alias("overall"),
        )
    )


def double_charges(
    spark: SparkSession, data_dir: str, max_gap: Micros = 5 * MINUTE
) -> DataFrame:
    """Find payers who were charged the same amount twice by a merchant within ``max_gap``.

    Successful pay-ins with the same payer, merchant and amount are deduplicated by id, keeping the
    earliest timestamp, so duplicate rows aren't reported as double charges. Returns each pay-in
    made within ``max_gap`` of the previous one, along with the previous id and timestamp.
    """
    charge_keys = ["payer_id", "merchant_id", "txn_amount"]
    payins = materialize(
        read_input(spark, data_dir, "bronze_payins")
        .filter(F.col("status") == SUCCESS)
        .withColumn("txn_amount", parse_amount("txn_amount"))
        .dropna(subset=["id", *charge_keys])
        .groupBy(*charge_keys, "id")
        .agg(F.min("created_on").alias("created_on"))
    )
    lag_cols = {"previous_id": "id", "previous_created_on": "created_on"}
    return (
        with_previous_values(payins, charge_keys, ["created_on", "id"], lag_cols)
        .filter(
            F.unix_micros("created_on") - F.unix_micros("previous_created_on")
            <= max_gap
        )
        .select("id", "previous_id", *charge_keys, "created_on", "previous_created_on")
    )


def payin_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each pay-in retry to its first attempt and report whether the payment succeeded.

    Returns one row per pay-in that retries another: the ``root_id`` of its chain, its ``depth``,
    and whether any attempt in the chain succeeded. The ``outcome`` is ``complete``, ``dangling``
    if the root references a missing pay-in, or ``loop`` if a cycle leaves the chain without a root.
    """
    payins = read_input(spark, data_dir, "bronze_payins").filter(
        F.col("id").isNotNull()
    )
    # Few pay-ins belong to a retry chain, so filter to those before aggregating.
    edges = payins.filter(F.col("retry_of").isNotNull())
    node_ids = materialize(
        edges.select(F.explode(F.array("id", "retry_of")).alias("id"))
    )
    attempts = materialize(
        null_safe_semi_join(payins, node_ids, ["id"])
        .groupBy(F.col("id").alias("node"))
        .agg(
            F.min("retry_of").alias("parent"),
            F.bool_or(F.col("status").eqNullSafe(SUCCESS)).alias("paid"),
        )
    )
    retries = attempts.filter(F.col("parent").isNotNull())
    existing_ids = attempts.select(F.col("node").alias("parent"))
    node_roots = find_roots(lookup_join(retries, existing_ids, ["parent"], "left_semi"))
    dangling_roots = lookup_join(retries, existing_ids, ["parent"], "left_anti").select(
        "node", "node", F.lit(0)
    )
    chains = node_roots.union(dangling_roots).join(
        retries.select("node", "paid"), "node"
    )

    chain_status = chains.groupBy("root").agg(F.bool_or("paid").alias("retry_paid"))
    roots = chain_status.join(
        attempts.withColumnRenamed("node", "root"), "root"
    ).select(
        "root",
        F.when(F.col("parent").isNull(), "complete")
        .otherwise("dangling")
        .alias("outcome"),
        (F.col("paid") | F.col("retry_paid")).alias("recovered"),
    )
    return lookup_join(chains, roots, ["root"]).select(
        F.col("node").alias("id"),
        F.coalesce("outcome", F.lit("loop")).alias("outcome"),
        F.col("root").alias("root_id"),
        "depth",
        "recovered",
    )


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds against their original pay-ins to find over-refunds and unmatched refunds.

    Uses only successful rows, deduplicated by id to the maximum amount. Returns one row per
    refunded pay-in id: the count and sum of its refunds, the amount ``paid``, and a ``verdict`` of
    ``partial``, ``full``, ``over`` or ``no_payin``.
    """

    def read_successful(table_name: str) -> DataFrame:
        df = read_input(spark, data_dir, table_name).withColumn(
            "amount", text_to_cents("txn_amount")
        )
        return df.filter((F.col("status") == SUCCESS) & F.col("id").isNotNull())

    payins = (
        read_successful("bronze_payins")
        .groupBy(F.col("id").alias("payin_id"))
        .agg(F.max("amount").cast(MONEY_TYPE).alias("paid"))
    )
    refunds = (
        read_successful("bronze_payouts")
        .filter(F.col("refund_of").isNotNull())
        .groupBy(F.col("refund_of").alias("payin_id"), "id")
        .agg(F.max("amount").alias("amount"))
        .filter(F.col("amount").isNotNull())
        .groupBy("payin_id")
        .agg(
            F.count("*").alias("refunds"),
            F.sum("amount").cast(MONEY_TYPE).alias("refunded"),
        )
    )
    refunded, paid = F.col("refunded"), F.col("paid")
    refund_status = (
        F.when(paid.isNull(), "no_payin")
        .when(refunded < paid, "partial")
        .when(refunded == paid, "full")
        .otherwise("over")
    )
    return refunds.join(payins, "payin_id", "left").withColumn("verdict", refund_status)


def payout_account_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pay-outs sent to an account that the merchant didn't own at the time.

    An as-of join matches each pay-out to the account record in effect at its timestamp. Returns
    those with a ``finding``: ``unknown_account``, ``not_yet_registered``, or ``other_owner`` with
    the ``owner_id``.
    """
    accounts = (
        read_input(spark, data_dir, "bronze_accounts")
        .withColumnsRenamed({"id": "account_id", "merchant_id": "owner_id"})
        .filter(F.col("account_id").isNotNull())
    )
    payouts = (
        read_input(spark, data_dir, "bronze_payouts")
        .filter(F.col("account_id").isNotNull())
        .select(
            F.col("id").alias("payout_id"), "merchant_id", "account_id", "created_on"
        )
    )
    # Most pay-outs go to the account's current owner and can skip the as-of join.
    current_owners = max_per_key(accounts, ["account_id"], ["created_on", "owner_id"])
    current_owners = current_owners.toDF("account_id", "owned_since", "present_owner")
    is_current_owner = F.col("merchant_id") == F.col("present_owner")
    is_verified = is_current_owner & (F.col("created_on") >= F.col("owned_since"))
    unverified = lookup_join(payouts, current_owners, ["account_id"]).filter(
        ~is_verified.eqNullSafe(True)
    )

    owner_history = max_per_key(accounts, ["account_id", "created_on"], ["owner_id"])
    owner = F.col("version.owner_id")
    finding = (
        F.when(F.col("owned_since").isNull(), "unknown_account")
        .when(F.col("version").isNull(), "not_yet_registered")
        .when(~(owner == F.col("merchant_id")).eqNullSafe(True), "other_owner")
    )
    return (
        join_as_of(
            unverified.drop("present_owner"),
            owner_history,
            ["account_id"],
            "created_on",
        )
        .select(*payouts.columns, finding.alias("finding"), owner)
        .filter(F.col("finding").isNotNull())
    )
