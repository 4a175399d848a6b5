"""Entity resolution: group the merchant ids that belong to the same business.

No single signal is sufficient: unrelated shops share names, and platforms collect for many
merchants in one bank account. Two ids are linked if any of these rules match:

- ``name_and_account``: similar names and a shared bank account;
- ``name_and_trade``: similar names and the same category, unless their typical amounts differ by
  more than the tolerance;
- ``account_and_trade``: a shared account, the same category and typical amounts within a
  tolerance that tightens as more merchants use that account.

Names are similar if they differ only in case, punctuation, legal form or one typo. Short names are
often one edit apart by chance, so a fuzzy match on a short name also requires a shared account.

A merchant with too few pay-ins for a typical amount is linked by ``name_and_trade`` only to the
candidate with the most transactions, so it can't transitively merge candidates whose amounts
differ. Each business is a connected component of the resulting link graph.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import clean_label, core_name
from tillflow.models.features import log_amount
from tillflow.operators.joins import lookup_join
from tillflow.operators.merchants import current_merchants
from tillflow.operators.ordered import with_previous_values
from tillflow.operators.sets import union_all
from tillflow.operators.similarity import find_one_edit_pairs
from tillflow.operators.summary import roll_up_totals, aggregate_facts
from tillflow.risk.networks import BANK_ACCOUNT_KEYS, group_merchants
from tillflow.schemas import PAYIN
from tillflow.sources.inputs import read_input
from tillflow.workspace import materialize

# Allowed differences between typical amounts, as the natural log of their ratio.
LOOSE_AMOUNT_TOLERANCE = math.log(3)
STRICT_AMOUNT_TOLERANCE = math.log(1.25)
MIN_PAYINS = 5
MAX_SHORT_NAME_LENGTH = 7

_TOTAL_COLUMNS = ("total_payin", "total_payout", "txn_count")


def resolve_businesses(
    merchants: DataFrame, accounts: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per merchant id with its business, match ``evidence`` and business totals."""
    amount = F.when(F.col("txn_type") == PAYIN, log_amount())
    mean_log_amount = F.when(F.count(amount) >= MIN_PAYINS, F.avg(amount)).cast(
        "decimal(9,6)"
    )
    txn_stats = aggregate_facts(
        facts, ["merchant_id"], mean_log_amount.alias("typical")
    )
    profiles = materialize(
        current_merchants(merchants, "name", "category")
        .withColumns({"core": core_name("name"), "category": clean_label("category")})
        .join(txn_stats, "merchant_id", "left")
        .fillna(0, _TOTAL_COLUMNS)
    )
    blocks = materialize(_build_candidate_blocks(profiles, accounts))
    links = materialize(_link_neighbours(blocks).union(_link_to_busiest(blocks)))
    evidence = (
        links.select(F.explode(F.array("a", "b")).alias("merchant_id"), "rule")
        .groupBy("merchant_id")
        .agg(F.array_join(F.array_sort(F.collect_set("rule")), ", ").alias("evidence"))
    )

    members = materialize(group_merchants(profiles, links))
    canonical_name = F.max(F.struct(F.col("name").isNotNull(), "txn_count", "name"))[
        "name"
    ]
    businesses = roll_up_totals(members, ["group_id"], canonical_name.alias("name"))
    assignments = members.select("merchant_id", "group_id", "group_size")
    assignments = assignments.join(evidence, "merchant_id", "left")
    return lookup_join(assignments, businesses, ["group_id"]).select(
        "merchant_id",
        F.col("group_id").alias("business_id"),
        F.col("name").alias("business_name"),
        F.col("group_size").alias("business_size"),
        "evidence",
        *(F.col(total).alias(f"business_{total}") for total in _TOTAL_COLUMNS),
    )


def _build_candidate_blocks(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign merchants to blocks of candidate matches, each with an amount ``tolerance``."""
    names = (
        profiles.filter(F.col("core") != "")
        .select(F.col("core").alias("name"))
        .distinct()
    )
    # Each name gets its own blocking key, plus one shared with each name one edit away.
    exact_keys = names.select(
        "name", F.array("name").alias("spelling"), F.lit(True).alias("is_telling")
    )
    pair = F.array("name_a", "name_b")
    are_long = F.least(F.length("name_a"), F.length("name_b")) > MAX_SHORT_NAME_LENGTH
    fuzzy_keys = find_one_edit_pairs(names).select(F.explode(pair), pair, are_long)
    name_keys = exact_keys.union(fuzzy_keys).withColumnRenamed("name", "core")
    keyed_profiles = lookup_join(profiles, name_keys, ["core"], "inner")
    merchant_accounts = (
        accounts.select("merchant_id", *BANK_ACCOUNT_KEYS).dropna().distinct()
    )
    holder_counts = merchant_accounts.groupBy(*BANK_ACCOUNT_KEYS).agg(
        F.count("*").cast("double").alias("holders")
    )
    shared_accounts = lookup_join(
        merchant_accounts,
        holder_counts.filter(F.col("holders") > 1),
        BANK_ACCOUNT_KEYS,
        "inner",
    )
    account_tolerance = STRICT_AMOUNT_TOLERANCE / (
        F.col("holders") * (F.col("holders") - 1) / 2
    )

    def assign_blocks(
        df: DataFrame, rule: str, keys: list[str], tolerance: Column
    ) -> DataFrame:
        return df.dropna(subset=keys).select(
            F.to_json(F.struct(*keys)).alias("block"),
            F.lit(rule).alias("rule"),
            "merchant_id",
            "typical",
            "txn_count",
            tolerance.alias("tolerance"),
        )

    accounts_with_names = shared_accounts.join(keyed_profiles, "merchant_id")
    strong_name_candidates = keyed_profiles.filter("is_telling")
    accounts_with_amounts = shared_accounts.join(
        profiles.filter(F.col("typical").isNotNull()), "merchant_id"
    )
    return union_all(
        [
            assign_blocks(
                accounts_with_names,
                "name_and_account",
                ["spelling", *BANK_ACCOUNT_KEYS],
                F.lit(math.inf),
            ),
            assign_blocks(
                strong_name_candidates,
                "name_and_trade",
                ["spelling", "category"],
                F.lit(LOOSE_AMOUNT_TOLERANCE),
            ),
            assign_blocks(
                accounts_with_amounts,
                "account_and_trade",
                [*BANK_ACCOUNT_KEYS, "category"],
                account_tolerance,
            ),
        ]
    )


def _link_neighbours(blocks: DataFrame) -> DataFrame:
    """Sort each block by typical amount and link adjacent merchants that are within tolerance.

    This gives the same components as comparing all pairs, with one comparison per merchant.
    """
    blocks = blocks.filter(
        F.col("typical").isNotNull() | (F.col("tolerance") == math.inf)
    )
    lag_columns = {"b": "merchant_id", "typical_before": "typical"}
    pairs = with_previous_values(
        blocks, ["block"], ["typical", "merchant_id"], lag_columns
    )
    difference = F.zeroifnull(F.col("typical") - F.col("typical_before"))
    linked = pairs.filter(F.col("b").isNotNull() & (difference <= F.col("tolerance")))
    return linked.select(F.col("merchant_id").alias("a"), "b", "rule")


def _link_to_busiest(blocks: DataFrame) -> DataFrame:
    """Link each merchant without a typical amount to the candidate with the most transactions.

    Ties are broken by the lowest merchant id.
    """
    candidates = blocks.filter(F.col("rule") == "name_and_trade")
    sort_key = F.struct((-F.col("txn_count")).alias("idleness"), "merchant_id")
    top_candidates = candidates.groupBy("block").agg(F.min(sort_key).alias("leader"))
    return (
        lookup_join(
            candidates.filter(F.col("typical").isNull()), top_candidates, ["block"]
        )
        .groupBy(F.col("merchant_id").alias("a"))
        .agg(F.min("leader")["merchant_id"].alias("b"), F.first("rule").alias("rule"))
        .filter(F.col("a") != F.col("b"))
    )


def merchant_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every merchant id to a business, so that totals can be reported per business.

    A business takes its lowest member id and the name of the member with the most transactions.
    ``evidence`` lists the rules that linked the merchant, and is null for unmatched merchants.
    """
    tables = ("bronze_merchants", "bronze_accounts", "fact_transactions")
    return resolve_businesses(*(read_input(spark, data_dir, name) for name in tables))
