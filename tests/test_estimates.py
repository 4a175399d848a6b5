"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_right

import pytest

from tests.building import write_data_dir, utc
from tests.comparing import run_reference_sql
from tillflow.estimates import sketches


@pytest.fixture(params=["odd_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.04 * exact, 1)


def test_finds_heavy_hitters_when_payer_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    total = 100_000
    payers = [{0: "heavy", 1: "light"}.get(n % 500, str(n)) for n in range(total)]
    payers = [
        str(n) if p == "light" and n > 49_001 else p for n, p in enumerate(payers)
    ]
    assert (payers.count("heavy"), payers.count("light")) == (200, 99)
    common_fields = {"batch_no": 1, "created_on": utc("2024-01-01")}
    rows = [common_fields | {"payer_id": payer} for payer in [*payers, None]]
    data_dir = write_data_dir(tmp_path, bronze_payins=rows)
    [heavy_hitter] = sketches.approx_heavy_payers(spark, data_dir).collect()
    assert (heavy_hitter.payer_id, heavy_hitter.total_attempts) == ("heavy", total)
    assert abs(heavy_hitter.attempts - 200) <= 0.0005 * total
