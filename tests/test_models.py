"""Tests for model accuracy on holdout data, data leakage, and detection of injected cases."""

import random
from datetime import timedelta

import numpy as np
import pytest

from tests import odd_tables
from tests.building import write_data_dir, utc, parse_naive_datetime
from tests.comparing import assert_same_result, sort_rows, to_sorted_rows
from tillflow.models.anomalies import transaction_anomaly_scores
from tillflow.models.businesses import merchant_entity_resolution
from tillflow.models.failures import payin_failure_model
from tillflow.models.forecast import category_volume_forecast
from tillflow.models.merchants import merchant_category_model, merchant_segments


def test_failure_model_meets_auc_and_calibration_thresholds(spark, large_data):
    scored_pdf = payin_failure_model(spark, large_data).toArrow().to_pandas()
    ranks = scored_pdf.failure_probability.rank()
    failed = scored_pdf.failed
    auc = (ranks[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
    assert auc >= 0.72
    assert scored_pdf.failure_probability.mean() == pytest.approx(
        failed.mean(), abs=0.02
    )


def test_failure_model_scores_settled_rows_without_label_leakage(
    spark, odd_data, tmp_path
):
    opposite_status = {"SUCCESS": "FAILED", "FAILED": "SUCCESS"}
    flipped_rows = [
        (
            row | {"status": opposite_status.get(row["status"])}
            if row["batch_no"] == 5
            else row
        )
        for row in odd_tables.generate_tables()["bronze_payins"]
    ]
    scored = payin_failure_model(spark, odd_data).drop("failed").toArrow()
    assert scored.num_rows == sum(
        row["batch_no"] == 5 and bool(row["status"]) for row in flipped_rows
    )
    assert all(0 <= value <= 1 for value in scored["failure_probability"].to_pylist())
    rescored_df = payin_failure_model(
        spark, write_data_dir(tmp_path, bronze_payins=flipped_rows)
    )
    assert_same_result(rescored_df.drop("failed"), scored)


@pytest.mark.parametrize("size", ["small_data", "large_data"])
def test_segments_form_compact_clusters(spark, request, size):
    merchants_pdf = (
        merchant_segments(spark, request.getfixturevalue(size)).toArrow().to_pandas()
    )
    features = merchants_pdf.drop(columns=["merchant_id", "segment"])
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(merchants_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == merchants_pdf.segment).mean() >= 0.97
    inertia = squared_distances[np.arange(len(features)), merchants_pdf.segment].sum()
    assert inertia <= 0.55 * (features**2).to_numpy().sum()


def test_category_model_meets_accuracy_threshold_on_newer_merchants(spark, large_data):
    labelled_pdf = (
        merchant_category_model(spark, large_data).toArrow().to_pandas().dropna()
    )
    assert len(labelled_pdf) >= 200
    assert (
        labelled_pdf.declared_category == labelled_pdf.predicted_category
    ).mean() >= 0.8


def test_declared_category_of_newer_merchants_does_not_affect_predictions(
    spark, tmp_path
):
    established = {
        "f1": ("food", 5),
        "f2": (" Food", 6),
        "t1": ("travel", 400),
        "blank": (" ", 5),
    }
    established["t2"] = ("travel", 500)
    facts = [
        row
        for name, (_, amount) in established.items()
        for row in make_transactions(name, amount)
    ]
    facts += (
        make_transactions("new", 450)
        + make_transactions("idle", 450, payins=9)
        + make_transactions("unrecorded", 450)
    )
    for declared_category in ("food", "games", None):
        merchants = [
            with_load_metadata(id=name, category=m[0])
            for name, m in established.items()
        ]
        merchants += [
            with_load_metadata(
                id=name, category=declared_category, created_on=utc("2024-04-01")
            )
            for name in ("new", "idle")
        ]
        data_dir = write_data_dir(
            tmp_path / str(declared_category),
            bronze_merchants=merchants,
            fact_transactions=facts,
        )
        expected = [("new", declared_category, "travel"), ("blank", None, "food")]
        assert to_sorted_rows(merchant_category_model(spark, data_dir)) == sort_rows(
            expected
        )


def test_holdout_counts_do_not_affect_forecast(spark, odd_data, tmp_path):
    tables = odd_tables.generate_tables()
    tables["fact_transactions"] += [
        f for f in tables["fact_transactions"] if f["ts"].month == 11
    ]
    doubled_df = category_volume_forecast(spark, write_data_dir(tmp_path, **tables))
    baseline_df = category_volume_forecast(spark, odd_data)
    assert_same_result(
        doubled_df, baseline_df.withColumn("actual", baseline_df.actual * 2).toArrow()
    )


def make_transactions(merchant_id: str, amount: float, payins: int = 10) -> list[dict]:
    return [
        {
            "merchant_id": merchant_id,
            "txn_type": "PAYIN",
            "txn_amount": amount * (0.75 + n % 3 / 4),
            "ts": parse_naive_datetime("2024-01-01 12:00") + timedelta(days=n),
        }
        for n in range(payins)
    ]


def with_load_metadata(**values) -> dict:
    return {"created_on": utc("2023-01-01"), "batch_no": 1} | values


def test_injected_anomalies_are_queued_with_expected_reason(spark, tmp_path):
    def make_payin(id, payer_id, amount, status="SUCCESS"):
        values = {
            "merchant_id": "m",
            "txn_amount": amount,
            "created_on": utc("2025-01-01 12:10"),
        }
        return with_load_metadata(id=id, payer_id=payer_id, status=status, **values)

    payins = [make_payin(f"usual{n}", f"p{n}", str(16 + n % 9)) for n in range(30)]
    payins += [payins[0], make_payin("huge", "q", "2000")]
    payins += [make_payin(f"probe{n}", "r", "20", "FAILED") for n in range(20)]
    payins += [make_payin(f"again{n}", "s", "20") for n in range(3)]
    data_dir = write_data_dir(
        tmp_path,
        bronze_payins=payins,
        bronze_merchants=[with_load_metadata(id="m", category="food")],
        fact_transactions=make_transactions("m", 20, payins=60),
    )
    queued = transaction_anomaly_scores(spark, data_dir).where("queued").collect()
    assert {(row.id.rstrip("0123456789"), row.main_reason) for row in queued} == {
        ("huge", "odd_amount_for_merchant"),
        ("probe", "failure_burst"),
        ("again", "repeated_charge"),
    }


def test_anomaly_scores_are_finite_for_all_edge_case_payins(spark, odd_data):
    scores = (
        transaction_anomaly_scores(spark, odd_data)
        .toArrow()["anomaly_score"]
        .to_numpy()
    )
    assert len(scores) == len(odd_tables.generate_tables()["bronze_payins"])
    assert np.isfinite(scores).all() and (scores >= 0).all()


def test_entity_resolution_requires_two_matching_signals(spark, tmp_path):
    merchants = {
        "a1": ("Harbour Bakery Ltd", "food", 10, None),
        "a2": ("HARBOUR  BAKERY", "Food", 12, None),
        "a3": ("Harbor Bakery", "food", None, "1"),
        "a4": ("Harbor Bakery, Inc.", "retail", 500, "1"),
        "b1": ("Harbour Bakery", "travel", 10, None),
        "c1": ("Harbour Bakery", "food", 900, None),
        "d1": ("North Cabs", "travel", 30, "2"),
        "d2": ("City Rides", "travel", 31, "2"),
        "e1": ("Far Tours", "travel", 800, "2"),
    }
    for n, letter in enumerate("fghij"):
        merchants[f"{letter}1"] = (letter * 9, "games", 5 + n / 2, "platform")
    data_dir = write_data_dir(
        tmp_path,
        bronze_merchants=[
            with_load_metadata(id=i, name=m[0], category=m[1])
            for i, m in merchants.items()
        ],
        bronze_accounts=[
            with_load_metadata(merchant_id=i, bank_code="B", account_no=m[3])
            for i, m in merchants.items()
        ],
        fact_transactions=[
            row
            for i, m in merchants.items()
            if m[2]
            for row in make_transactions(i, m[2])
        ],
    )
    resolved = merchant_entity_resolution(spark, data_dir).collect()
    assert {row.merchant_id: row.business_id for row in resolved} == {
        i: f"{i[0]}1" for i in merchants
    }
    assert {row.business_txn_count for row in resolved if row.business_id == "a1"} == {
        30
    }


@pytest.mark.parametrize("other_methods", [1, 1_100])
def test_failure_model_learns_rare_method_and_tag_at_high_cardinality(
    spark, tmp_path, other_methods
):
    def make_payin(index, method, tag, failed, batch_no=1):
        return {
            "id": f"{method} {tag}",
            "pay_method": method,
            "tags": [tag],
            "status": "FAILED" if failed else "SUCCESS",
            "created_on": utc("2025-01-01") + timedelta(weeks=index % 7),
            "batch_no": batch_no,
        }

    rng = random.Random(0)
    payins = [
        make_payin(
            n, f"card{n % other_methods}", f"t{n % 300}", rng.random() < n % 3 / 4
        )
        for n in range(12_000)
    ]
    payins += [make_payin(n, "pay_later", "t1", True) for n in range(20)]
    payins += [make_payin(n, "card0", "rare", True) for n in range(20)]
    cases = [("card0", "t0"), ("pay_later", "t0"), ("card0", "rare")]
    payins += [make_payin(0, method, tag, False, batch_no=2) for method, tag in cases]
    scored = payin_failure_model(
        spark, write_data_dir(tmp_path, bronze_payins=payins)
    ).collect()
    probabilities = {row.id: row.failure_probability for row in scored}
    assert (
        probabilities["card0 t0"] < 0.2
        and min(probabilities["pay_later t0"], probabilities["card0 rare"]) > 0.5
    )


def test_duplicate_charge_is_queued_regardless_of_window_boundaries(spark, tmp_path):
    times_by_payer = {
        "a": ["11:59", "12:01"],
        "b": ["12:29", "12:31"],
        "c": ["12:01", "12:32"],
    }
    payins = [
        with_load_metadata(
            id=payer + time, payer_id=payer, merchant_id="m", txn_amount="20"
        )
        | {"status": "SUCCESS", "created_on": utc(f"2025-01-01 {time}")}
        for payer in times_by_payer
        for time in times_by_payer[payer]
    ]
    tables = {
        "bronze_merchants": [with_load_metadata(id="m")],
        "fact_transactions": make_transactions("m", 20, 60),
    }
    data_dir = write_data_dir(tmp_path, bronze_payins=payins, **tables)
    scores_df = transaction_anomaly_scores(spark, data_dir)
    queued = to_sorted_rows(scores_df.where("queued").select("payer_id", "main_reason"))
    assert queued == [(payer, "repeated_charge") for payer in "aabb"]


def resolve_businesses(spark, base_dir, merchants: dict) -> dict:
    """Map each merchant ID to a business ID, given its (name, category, typical amount, account)."""
    data_dir = write_data_dir(
        base_dir,
        bronze_merchants=[
            with_load_metadata(id=i, name=m[0], category=m[1])
            for i, m in merchants.items()
        ],
        bronze_accounts=[
            with_load_metadata(merchant_id=i, bank_code="B", account_no=m[3])
            for i, m in merchants.items()
        ],
        fact_transactions=[
            row
            for i, m in merchants.items()
            if m[2]
            for row in make_transactions(i, m[2])
        ],
    )
    resolved = merchant_entity_resolution(spark, data_dir).collect()
    return {row.merchant_id: row.business_id for row in resolved}


def test_third_similar_name_does_not_split_matched_pairs(spark, tmp_path):
    merchants = {
        "a1": ("harbour cafe b", "food", 10, "1"),
        "a2": ("harbour cafe c", "food", 900, "1"),
        "b1": ("harbour cabe c", "travel", 10, None),
        "c1": ("Kiko", "food", 10, "2"),
        "c2": ("Kika", "games", 900, "2"),
        "d1": ("Miko", "food", 10, None),
    }
    assert resolve_businesses(spark, tmp_path, merchants) == {
        i: f"{i[0]}1" for i in merchants
    }


def test_linking_by_name_category_and_amount_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)
    amounts = [None, 2, 5, 11, 40, 100, 900]
    merchants = {
        f"m{n:02}": ("".join(["shopname", *rng.choices("xyz", k=3)]), rng.choice("ab"))
        + (rng.choice(amounts), None)
        for n in range(60)
    }

    def find_candidates(merchant):
        for other_id, (name, category, amount, _) in merchants.items():
            if category == merchant[1] and sum(map(str.__ne__, name, merchant[0])) <= 1:
                yield amount, other_id

    expected = {i: i for i in merchants}
    for i, merchant in merchants.items():
        if merchant[2]:
            linked_ids = [
                other_id
                for amount, other_id in find_candidates(merchant)
                if 1 / 3 <= (amount or 0) / merchant[2] <= 3
            ]
        else:
            linked_ids = [
                min(
                    (amount is None, other_id)
                    for amount, other_id in find_candidates(merchant)
                )[1]
            ]
        roots = {expected[member] for member in (i, *linked_ids)}
        expected = {
            m: min(roots) if root in roots else root for m, root in expected.items()
        }
    assert resolve_businesses(spark, tmp_path, merchants) == expected
    assert 5 < len(set(expected.values())) < 50
