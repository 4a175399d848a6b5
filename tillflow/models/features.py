"""Payment features shared by several models."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.amounts import is_payable
from tillflow.functions.names import ColumnOrName
from tillflow.schemas import FAILED, PAYIN


def filter_merchant_payins(facts: DataFrame) -> DataFrame:
    """Return the pay-in facts with a non-null ``merchant_id``."""
    return facts.filter((F.col("txn_type") == PAYIN) & F.col("merchant_id").isNotNull())


def log_amount(amount: ColumnOrName = "txn_amount") -> Column:
    """Return an amount's natural log, which is roughly normally distributed; null if not payable."""
    return F.when(is_payable(amount), F.ln(amount))


def time_of_day_angle(wall_clock: ColumnOrName = "ts") -> Column:
    """Encode the time of day as a cyclical angle, so that 23:59 is adjacent to 00:00."""
    return (F.hour(wall_clock) + F.minute(wall_clock) / 60) * (math.tau / 24)


def weekend_share() -> Column:
    """Return an aggregate expression for the fraction of facts on a Saturday or Sunday."""
    return F.count_if(F.weekday("ts") >= 5) / F.count("*")


def failed_share() -> Column:
    """Return an aggregate expression for the fraction of facts with a failed status."""
    return F.count_if(F.col("status") == FAILED) / F.count("*")


def shrunk_mean(
    total: ColumnOrName, count: ColumnOrName, prior: Column, weight: float
) -> Column:
    """Compute a mean shrunk towards ``prior``, as if ``weight`` extra rows had that value."""
    return (F.zeroifnull(total) + weight * prior) / (F.zeroifnull(count) + weight)
