"""Exact quantiles per key, without sorting all of a key's values or holding them in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.ordered import running_sums
from tillflow.workspace import materialize

BANDS_PER_DOUBLING = 4


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    min_rows: int = 1,
) -> DataFrame:
    """Return one row per key with at least ``min_rows`` rows, and a column per named probability.

    The quantile is the value at rank ``ceil(probability * row_count)`` in ascending order. Keys
    must not be null and values must be positive.

    A histogram of logarithmic bands, at most a few hundred per key, locates the band containing
    each quantile. Only the distinct values in those bands are then ranked.
    """
    banded = df.select(
        *keys,
        value_column,
        F.floor(F.log2(value_column) * BANDS_PER_DOUBLING).alias("band")
    )
    target_bands = materialize(
        _find_quantile_bands(banded, keys, probabilities, min_rows)
    )
    candidates = materialize(
        banded.join(target_bands, [*keys, "band"])
        .groupBy(*keys, "quantile", "place", value_column)
        .count()
    )
    ranked = running_sums(
        candidates, [*keys, "quantile"], [value_column], {"reached": "count"}
    )

    def aggregate_quantile(name: str) -> Column:
        return F.min(F.when(F.col("quantile") == name, F.col(value_column))).alias(name)

    at_or_above_rank = ranked.filter(F.col("reached") >= F.col("place"))
    return at_or_above_rank.groupBy(*keys).agg(*map(aggregate_quantile, probabilities))


def _find_quantile_bands(
    banded: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    min_rows: int,
) -> DataFrame:
    """Return the ``band`` and the rank within it (``place``) for each key and ``quantile``."""
    key_window = Window.partitionBy(*keys)
    count = F.col("count")
    probability_map = F.create_map(
        *(F.lit(item) for pair in probabilities.items() for item in pair)
    )
    return (
        banded.groupBy(*keys, "band")
        .count()
        .withColumn("below", F.sum(count).over(key_window.orderBy("band")) - count)
        .withColumn("rows", F.sum(count).over(key_window))
        .filter(F.col("rows") >= min_rows)
        .select("*", F.explode(probability_map).alias("quantile", "share"))
        .withColumn("place", F.ceil(F.col("share") * F.col("rows")) - F.col("below"))
        .filter(F.col("place").between(1, count))
        .select(*keys, "band", "quantile", "place")
    )
