"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.names import quoted

# As 64-bit hashes, this many keys make a broadcast table of about 250 MB.
MAX_BROADCAST_KEYS = 5_000_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution can only split a skewed partition when both sides of the join read
    directly from a shuffle, which is not the case for a table just aggregated by the same keys.
    Null-safe equality hashes the keys differently, so the join gets its own shuffles.

    No broadcast hint is applied. A materialized lookup table has a known size, so Spark avoids
    shuffling ``df`` if the table is small enough to broadcast.
    """
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using null-safe equality."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def prefilter_by_key_hash(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to rows whose key hash occurs in ``batch``. Triggers a batch count.

    For batches of up to ``MAX_BROADCAST_KEYS`` rows, the hashes are broadcast to avoid shuffling
    the table.
    """
    hashes = batch.select(F.xxhash64(*keys).alias("_key_hash"))
    if hashes.count() <= MAX_BROADCAST_KEYS:
        hashes = F.broadcast(hashes)
    return stored.join(hashes, F.xxhash64(*keys) == F.col("_key_hash"), "left_semi")


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join a batch against a much larger table, using null-safe equality.

    The table is first filtered to the batch's keys, so it is scanned without a shuffle whenever
    Spark considers those keys small enough to broadcast.
    """
    return null_safe_anti_join(batch, null_safe_semi_join(stored, batch, keys), keys)


def max_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the ``keys`` and ``order`` columns of each key's maximum row by ``order``.

    Strings compare by code point and nulls sort lowest. Unlike a ranking window, this uses partial
    aggregation to reduce a hot key before the shuffle.
    """
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*")
