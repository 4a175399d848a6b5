"""Parse, validate and sum monetary amounts."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.names import ColumnOrName, as_column

# Stricter than Spark's cast, which also accepts "12f", "0x1p3", "NaN" and "Infinity".
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Exact reports exclude amounts at or above this magnitude, which no real payment reaches.
AMOUNT_LIMIT = 1e12
ONE_CENT = 0.01
CENTS_TYPE = "decimal(15,2)"
MONEY_TYPE = "decimal(38,2)"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a decimal string (sign, exponent and spaces allowed) to a finite double, or null."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def strict_amount(text: ColumnOrName) -> Column:
    """Parse like ``parse_amount``, but fail the query on invalid input. Nulls pass through."""
    text = as_column(text)
    parse_error = F.raise_error(F.concat(F.lit("not an amount: '"), text, F.lit("'")))
    return F.when(text.isNotNull(), F.coalesce(parse_amount(text), parse_error))


def amount_rejection_reason(text: ColumnOrName) -> Column:
    """Return the reason an amount string is invalid, or null for valid or null input."""
    text = as_column(text)
    reason = (
        F.when(F.trim(text) == "", "empty_amount")
        .when(text.rlike(DECIMAL_PATTERN), "amount_out_of_range")
        .otherwise("amount_not_a_number")
    )
    return F.when(text.isNotNull() & parse_amount(text).isNull(), reason)


def is_within_limit(amount: ColumnOrName) -> Column:
    amount = as_column(amount)
    return (amount > -AMOUNT_LIMIT) & (amount < AMOUNT_LIMIT)


def is_payable(amount: ColumnOrName) -> Column:
    """Check that an amount is at least one cent and below ``AMOUNT_LIMIT``."""
    amount = as_column(amount)
    return (amount >= ONE_CENT) & (amount < AMOUNT_LIMIT)


def to_cents(amount: ColumnOrName) -> Column:
    """Round a double to a two-place decimal, half away from zero; return null if out of range."""
    amount = as_column(amount)
    cents = F.rint(amount * 100)
    # Spark casts a double to decimal via a string; whole-cent amounts can skip that conversion.
    fast_path = cents.try_cast("bigint").try_cast("decimal(15,0)") * F.lit(
        Decimal("0.01")
    )
    rounded = F.when(cents / 100 == amount, fast_path.try_cast(CENTS_TYPE)).otherwise(
        amount.try_cast(CENTS_TYPE)
    )
    return F.when(is_within_limit(amount), rounded)


def text_to_cents(text: ColumnOrName) -> Column:
    """Convert like ``to_cents``, but directly from a string to avoid floating-point error."""
    return _text_to_decimal(text, CENTS_TYPE, AMOUNT_LIMIT)


def text_to_money(text: ColumnOrName) -> Column:
    """Convert like ``text_to_cents``, but accept any amount that fits in ``MONEY_TYPE``."""
    return _text_to_decimal(text, MONEY_TYPE, 1e36)


def _text_to_decimal(text: ColumnOrName, decimal_type: str, limit: float) -> Column:
    magnitude = F.abs(parse_amount(text))
    # Near-zero values bypass the decimal cast, which can't handle extreme exponents.
    return F.when(magnitude < ONE_CENT / 10, F.lit(0).cast(decimal_type)).when(
        magnitude < limit, F.trim(text).try_cast(decimal_type)
    )


def sum_amounts(amount: ColumnOrName, times: ColumnOrName | None = None) -> Column:
    """Sum double amounts, optionally weighted by ``times``; return 0 if there are none.

    Whole-cent amounts are summed as integer cents, which doubles represent exactly up to 2**53,
    so their total is deterministic regardless of partitioning or batching.
    All other values, including NaN and infinities, are summed as is.
    """
    amount = as_column(amount)
    cents = F.rint(amount * 100)
    is_whole_cents = (cents / 100 == amount) & (F.abs(cents) < float(2**53))

    def weighted_sum(value: Column) -> Column:
        weighted = value if times is None else value * as_column(times)
        return F.coalesce(F.sum(weighted), F.lit(0.0))

    return weighted_sum(F.when(is_whole_cents, cents)) / 100 + weighted_sum(
        F.when(~is_whole_cents, amount)
    )
