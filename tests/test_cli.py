"""Test the CLI against a temporary warehouse."""

import json
import time

import pytest

from tests.building import body, write_data_dir, page, utc
from tests.comparing import to_sorted_rows
from tillflow import catalog
from tillflow.cli import main
from tillflow.functions.times import to_micros
from tillflow.sources.inputs import read_watermarks


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> tuple[int, str]:
        exit_code = main(list(map(str, args)), spark)
        return exit_code, capsys.readouterr().out

    return run_command


def test_lists_all_jobs(run):
    exit_code, stdout = run("list")
    assert exit_code == 0
    assert [line.split()[0] for line in stdout.splitlines()] == sorted(
        catalog.discover_jobs()
    )


def test_blocked_run_can_be_repaired_and_queried(spark, run, tmp_path):
    record = {"id": "m", "merchant_id": "m", "name": "Acme", "created_on": "2024-01-01"}
    payins = [record | {"txn_amount": amount} for amount in ("2.50", "n/a")]
    pages = [page("payin", body(payins)), page("merchant", body([record]))]
    pages_path = (
        f"{write_data_dir(tmp_path / 'data', feed_pages=pages)}/feed_pages.parquet"
    )
    root = tmp_path / "warehouse"

    exit_code, stdout = run("run", "--warehouse", root, "--pages", pages_path)
    assert exit_code == 1 and "payin +2" in stdout and "'n/a'" in stdout
    assert run("repair", "quarantine", "--warehouse", root)[0] == 0
    assert run("repack", "fact_transactions", "--warehouse", root)[0] == 0
    assert run("run", "--warehouse", root, "--pages", pages_path)[0] == 0
    assert "Acme" in run("sql", "TABLE gold_merchant_pnl", "--warehouse", root)[1]
    run("mark", "payin", "2023-05-06T07:00+01:00", "--warehouse", root)
    assert read_watermarks(spark, str(root))["payin"] == to_micros(
        utc("2023-05-06 06:00")
    )

    run("job", "category_kyc_cube", "--data", root, "--output", tmp_path / "cube")
    cube = spark.read.parquet(str(tmp_path / "cube"))
    assert to_sorted_rows(cube.filter("level = 'total'")) == [
        ("total", None, None, 2.5, 0.0, 1, 1)
    ]


RECORD = {"id": "m", "merchant_id": "m", "name": "Acme", "txn_amount": "2"}


def landing(data_dir, *polls: list[dict]) -> str:
    """Write feed pages for one merchant and each poll's pay-ins, and return the Parquet path."""
    pages = [page("merchant", body([RECORD | {"created_on": "2023-01-01"}]))]
    for poll_no, payins in enumerate(polls, start=1):
        pages.append(page("payin", body([RECORD | payin for payin in payins]), poll_no))
    return f"{write_data_dir(data_dir, feed_pages=pages)}/feed_pages.parquet"


def test_gold_is_rebuilt_while_silver_is_blocked(run, warehouse, tmp_path):
    root_args = ["--warehouse", warehouse.root]
    valid = {"created_on": "2024-01-01"}
    invalid = {"created_on": "2024-01-02", "txn_amount": "n/a"}
    run("stage", "bronze", "--pages", landing(tmp_path / "one", [valid]), *root_args)
    assert run("stage", "silver", *root_args) == (0, "silver: ok\n")
    run(
        "stage",
        "bronze",
        "--pages",
        landing(tmp_path / "two", [valid], [invalid]),
        *root_args,
    )
    assert run("stage", "silver", *root_args) == (
        1,
        "silver: bad amount in PAYIN m: 'n/a'\n",
    )
    assert warehouse.summary().version == 0
    assert run("stage", "gold", *root_args) == (0, "gold: ok\n")
    assert to_sorted_rows(warehouse.summary().read()) == [
        ("Acme", None, None, 2.0, 0.0, 1)
    ]


def test_summary_retains_archived_facts_after_repair_and_rewind(
    run, warehouse, tmp_path
):
    def run_and_count(*args) -> tuple[int, int]:
        assert run(*args, "--warehouse", warehouse.root)[0] == 0
        return (
            warehouse.facts().read().count(),
            warehouse.summary().read().first().txn_count,
        )

    payins = [{"id": month, "created_on": f"2024-0{month}-01"} for month in "156"]
    late_payin = {"id": "late", "created_on": "2024-05-31"}
    assert run_and_count("run", "--pages", landing(tmp_path / "one", payins)) == (3, 3)
    assert run_and_count("archive", "--keep-days", 60) == (2, 3)
    pages_path = landing(tmp_path / "two", payins, [*payins, late_payin])
    assert run_and_count(
        "stage", "bronze", "--pages", pages_path, "--lookback-hours", 24
    ) == (2, 3)
    assert run_and_count("repair", "backfill") == (3, 4)
    assert run_and_count("rewind", "2024-05-15") == (1, 2)
    with pytest.raises(ValueError, match="archived"):
        run_and_count("rewind", "2024-02-01")
