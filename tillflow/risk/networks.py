"""Merchant link analysis based on names, bank accounts and pay-outs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import normal_name
from tillflow.operators.graphs import connected_components, find_nearest_sources
from tillflow.operators.joins import max_per_key, lookup_join
from tillflow.operators.merchants import filter_merchants_with_id
from tillflow.operators.similarity import find_one_edit_pairs
from tillflow.schemas import SUCCESS
from tillflow.sources.inputs import read_input
from tillflow.workspace import materialize

BANK_ACCOUNT_KEYS = ["account_no", "bank_code"]

# Node ids in the payment graph have a one-letter prefix that identifies the node type.
_MERCHANT_NODE_PREFIX = "m"
_ACCOUNT_NODE_PREFIX = "a"


def group_merchants(merchants: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``group_id`` and ``group_size`` of each merchant's connected component.

    ``merchants`` must be distinct, and ``edges`` holds ``(a, b)`` pairs of merchant ids.
    """
    components = connected_components(edges).toDF("merchant_id", "group_id")
    sizes = components.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    grouped = merchants.join(components, "merchant_id", "left")
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "merchant_id"))
    return lookup_join(grouped, sizes, ["group_id"]).fillna(1, "group_size")


def linked_merchant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchants that share bank accounts, directly or transitively, for KYC checks.

    Returns every merchant that has an account record, with the smallest id in its group as
    ``group_id`` and the ``group_size``. A merchant with no shared account is a group of one.
    """
    accounts = read_input(spark, data_dir, "bronze_accounts").dropna(
        subset="merchant_id"
    )
    holders = accounts.select(
        *BANK_ACCOUNT_KEYS, F.col("merchant_id").alias("a")
    ).dropna()
    # Link each holder to the account's smallest merchant id to avoid generating all pairs.
    min_holders = holders.groupBy(*BANK_ACCOUNT_KEYS).agg(F.min("a").alias("b"))
    edges = lookup_join(holders, min_holders, BANK_ACCOUNT_KEYS)
    return group_merchants(accounts.select("merchant_id").distinct(), edges)


def rejected_merchant_fund_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merchants reachable from KYC-rejected merchants in the payment graph.

    A merchant pays another through a successful pay-out to an account the other has ever owned.
    Returns the rejected merchants and all those reachable at any depth, with the minimum number of
    payments as ``hops`` and the smallest rejected id at that distance as ``source_id``.
    """
    records = filter_merchants_with_id(read_input(spark, data_dir, "bronze_merchants"))
    records = records.withColumn("is_rejected", F.col("kyc_status") == "REJECTED")
    latest = max_per_key(records, ["merchant_id"], ["created_on", "is_rejected"])
    rejected = latest.filter("is_rejected").select(
        _node_id(_MERCHANT_NODE_PREFIX, "merchant_id").alias("node")
    )
    edges = _build_payment_edges(
        read_input(spark, data_dir, "bronze_payouts"),
        read_input(spark, data_dir, "bronze_accounts"),
    )
    reachable = find_nearest_sources(edges, rejected).filter(
        F.col("node").startswith(_MERCHANT_NODE_PREFIX)
    )
    return reachable.select(
        F.substr("node", F.lit(2)).alias("merchant_id"),
        F.col("distance").alias("hops"),
        F.substr("source", F.lit(2)).alias("source_id"),
    )


def _node_id(prefix: str, id_column: str) -> Column:
    return F.concat(F.lit(prefix), id_column)


def _build_payment_edges(payouts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the payer-to-payee edges for ``find_nearest_sources``.

    An account that has had multiple owners becomes an intermediate node with zero-weight edges to
    each owner, so its edge count is the sum of its payers and owners rather than their product.
    """
    account_owners = accounts.select(
        F.col("id").alias("account_id"),
        _node_id(_MERCHANT_NODE_PREFIX, "merchant_id").alias("owner"),
    ).dropna()
    account_node = _node_id(_ACCOUNT_NODE_PREFIX, "account_id")
    payee = F.when(F.min("owner") == F.max("owner"), F.min("owner")).otherwise(
        account_node
    )
    payees = materialize(account_owners.groupBy("account_id").agg(payee.alias("payee")))

    successful_payouts = payouts.filter(F.col("status") == SUCCESS).join(
        payees, "account_id"
    )
    shared_accounts = account_owners.join(
        payees.filter(F.col("payee").startswith(_ACCOUNT_NODE_PREFIX)), "account_id"
    )
    return (
        successful_payouts.select(
            _node_id(_MERCHANT_NODE_PREFIX, "merchant_id"), "payee", F.lit(1)
        )
        .union(shared_accounts.select("payee", "owner", F.lit(0)))
        .toDF("parent", "node", "length")
    )


def similar_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and near-duplicate merchant names.

    The summary groups by name, so it merges duplicates and splits near-duplicates. Names are
    normalized with ``normal_name``. Returns one row at ``distance`` 0 for each name used by
    multiple ids, and one for each pair at edit distance 1, with the merchant count for each name.
    """
    names = materialize(
        filter_merchants_with_id(read_input(spark, data_dir, "bronze_merchants"))
        .groupBy(normal_name("name").alias("name"))
        .agg(F.count_distinct("merchant_id").alias("merchants"))
    ).filter(F.col("name") != "")
    duplicate_names = names.filter(F.col("merchants") > 1).select(
        "name", "name", F.lit(0)
    )
    pairs = (
        find_one_edit_pairs(names)
        .withColumn("distance", F.lit(1))
        .union(duplicate_names)
    )
    pairs_with_count_a = lookup_join(
        pairs, names.toDF("name_a", "merchants_a"), ["name_a"]
    )
    return lookup_join(
        pairs_with_count_a, names.toDF("name_b", "merchants_b"), ["name_b"]
    )
