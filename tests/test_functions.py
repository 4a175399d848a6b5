"""Tests for column expressions. The malformed amounts and timestamps are synthetic."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.building import utc, parse_naive_datetime
from tillflow.functions import amounts, text, times
from tillflow.schemas import DOUBLE, TIMESTAMP, TEXT, columns
from tillflow.sources.inputs import create_small_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, settings, request):
    """Evaluate a column expression over the given values, with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def evaluate(column_fn, values, data_type=TEXT) -> list:
        df = create_small_dataframe(
            spark, [(value,) for value in values], columns(value=data_type)
        )
        return df.select(column_fn("value")).toArrow().column(0).to_pylist()

    return evaluate


def test_parse_amount_accepts_only_finite_decimals(apply):
    valid = {
        " 12.5 ": 12.5,
        "+12.50": 12.5,
        "1250e-2": 12.5,
        "1E3": 1000,
        "-.5": -0.5,
        "5.": 5,
    }
    invalid = [
        "",
        " ",
        "abc",
        "1,000",
        "12d",
        "12f",
        "1e400",
        "NaN",
        "Infinity",
        "0x1p3",
        "1\n",
        "٣",
    ]
    assert apply(amounts.parse_amount, valid) == list(valid.values())
    assert set(apply(amounts.parse_amount, [*invalid, None])) == {None}


def test_strict_amount_raises_on_invalid_text_and_preserves_null(apply):
    assert apply(amounts.strict_amount, ["1e3", None]) == [1000.0, None]
    with pytest.raises(PySparkException, match="not an amount: '12d'"):
        apply(amounts.strict_amount, ["12d"])


def test_to_cents_rounds_half_away_from_zero(apply):
    values = [0.125, -0.125, 0.004, 999_999_999_999.999, 1e12, -1e12, math.nan, None]
    expected = [Decimal("0.13"), Decimal("-0.13"), 0, 10**12, None, None, None, None]
    assert apply(amounts.to_cents, values, DOUBLE) == expected


def test_to_cents_preserves_whole_cents_across_magnitudes(apply):
    rng = random.Random(1)
    cents = [
        rng.randrange(1 - 10**digits, 10**digits) for digits in [*range(1, 15)] * 100
    ]
    expected = [Decimal(c) / 100 for c in cents]
    assert apply(amounts.to_cents, [c / 100 for c in cents], DOUBLE) == expected


def test_text_to_cents_rounds_without_floating_point_error(apply):
    values = [
        "1.005",
        "1.00499999999999999999",
        " 1250e-2 ",
        "1e-999999999",
        "0e999",
        "1e12",
        "x",
    ]
    expected = [Decimal("1.01"), 1, Decimal("12.5"), 0, 0, None, None]
    assert apply(amounts.text_to_cents, values) == expected


def test_sums_of_whole_cents_are_exact_in_any_order(apply):
    cents = [random.Random(n).randrange(-(10**9), 10**9) for n in range(2000)]
    for ordering in (cents, sorted(cents)):
        assert apply(amounts.sum_amounts, [c / 100 for c in ordering], DOUBLE) == [
            sum(cents) / 100
        ]


def test_sum_amounts_handles_fractional_cents_and_special_values(apply):
    assert apply(amounts.sum_amounts, [None], DOUBLE) == [0.0]
    assert apply(amounts.sum_amounts, [1.0, 0.125], DOUBLE) == [1.125]
    assert apply(amounts.sum_amounts, [1e308, 1.0], DOUBLE) == [1e308]
    assert math.isnan(*apply(amounts.sum_amounts, [1.0, math.nan], DOUBLE))


def test_iso_timestamps_are_parsed_to_utc(apply):
    cases = {
        "2024-01-01T10:00:00+05:30": "2024-01-01 04:30",
        "2024-01-01T10:00:00-0100": "2024-01-01 11:00",
        "2024-01-01T10:00+02": "2024-01-01 08:00",
        "2024-03-10 02:30:00": "2024-03-10 02:30",
        "2024-01-01T10:00": "2024-01-01 10:00",
        "2024-01-01": "2024-01-01 00:00",
        "1969-12-31T23:59:59.9999999Z": "1969-12-31 23:59:59.999999",
    }
    assert apply(times.parse_utc, cases) == [utc(ts) for ts in cases.values()]


def test_parse_utc_returns_null_for_invalid_timestamps(apply):
    invalid = [
        "junk",
        "",
        "10:00:00",
        "1704103200",
        "2024",
        "2024-02-30",
        "2024-01-01T25:00",
        "now",
    ]
    assert set(apply(times.parse_utc, [*invalid, None])) == {None}


def test_parse_utc_accepts_additional_formats(apply):
    formats = ["dd/MM/yyyy HH:mm", "dd.MM.yyyy HH:mm XXX"]
    values = ["02/01/2024 10:00", "02.01.2024 12:00 +02:00", "2024-01-02T10:00:00Z"]
    assert set(apply(lambda col: times.parse_utc(col, formats), values)) == {
        utc("2024-01-02 10:00")
    }


def test_wall_clock_conversion_ignores_daylight_saving_time(apply):
    timestamps = [
        "2024-03-10 02:30:00.000001",
        "2024-11-03 03:45",
        "2024-11-03 04:45",
        "1960-01-01",
    ]
    instants = [utc(ts) for ts in timestamps]
    assert apply(times.to_wall_clock, instants, TIMESTAMP) == [
        parse_naive_datetime(ts) for ts in timestamps
    ]
    assert (
        apply(
            lambda col: times.to_instant(times.to_wall_clock(col)), instants, TIMESTAMP
        )
        == instants
    )


def test_names_are_normalised(apply):
    names = ["  CAFÉ   Rouge, Inc. ", "Ltd", "!", None]
    assert apply(text.normal_name, names) == ["café rouge, inc.", "ltd", "!", None]
    assert apply(text.core_name, names) == ["café rouge", "ltd", None, None]


def test_parse_utc_handles_uncommon_iso_formats(apply):
    cases = {
        "2024-01-01T10": "2024-01-01 10:00",
        "20240101T100000Z": "2024-01-01 10:00",
        "20240101T1030+0530": "2024-01-01 05:00",
        "2024-01-01T10:00:00,5Z": "2024-01-01 10:00:00.5",
    }
    assert apply(times.parse_utc, cases) == list(map(utc, cases.values()))
    assert set(apply(times.parse_utc, ["20240101", "2024010110", "20241301T10"])) == {
        None
    }
