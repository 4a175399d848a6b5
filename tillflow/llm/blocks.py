"""Partition distinct texts into size-bounded blocks and count fingerprints across the corpus.

Deduplication needs occurrence counts for billions of fingerprints. One row per fingerprint would
shuffle many times the size of the corpus. Instead, each block sends its distinct fingerprints once,
as packed arrays, to their hash buckets and receives the totals in the same order. A fingerprint
that appears in every document therefore costs only one entry per block.

Packing is only effective while a block has more fingerprints than there are blocks, so for very
large corpora the block size grows with the square root of the corpus size, up to a limit.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import binary_array, flatten_bytes
from tillflow.llm.columns import build_arrow_table, text_key, text_or_empty
from tillflow.session import shuffle_partitions
from tillflow.workspace import materialize

BLOCK_BYTES = 4 << 20
# A block's target text size per bucket, and the maximum factor by which it can grow to reach that.
_BYTES_PER_REQUEST = 64
_MAX_GROWTH_FACTOR = 16
_BYTES_PER_ROW = 64
_MAX_COUNT = np.iinfo(np.uint32).max

_KEY_FIELDS = [("block", pa.int32()), ("bucket", pa.int32())]
_REQUESTS_SCHEMA = pa.schema(
    [*_KEY_FIELDS, ("fingerprints", pa.binary()), ("counts", pa.binary())]
)
_TOTALS_SCHEMA = pa.schema([*_KEY_FIELDS, ("counts", pa.binary())])


class Block(NamedTuple):
    """Distinct texts stored as a flat byte array, in deterministic order."""

    number: int
    keys: pa.Array
    copies: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


class TextBlocks:
    """The texts of ``docs``, hash-partitioned into blocks sized by ``choose_block_bytes``.

    Duplicates hash to the same block, where they are deduplicated. Duplicate groups large enough
    to cause skew are pre-aggregated before the shuffle. All passes in a query reuse that shuffle.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        texts = docs.select(text_key(), text_or_empty().cast("binary").alias("text"))
        size = F.max(F.length("text") + _BYTES_PER_ROW).alias("size")
        key_stats = materialize(
            texts.groupBy("key").agg(F.count("*").alias("copies"), size)
        )
        group_bytes = F.col("copies") * F.col("size")
        is_skewed = (F.col("copies") > 1) & (group_bytes > block_bytes // 4)
        skewed_keys = materialize(key_stats.where(is_skewed).select("key"))
        shuffle_bytes = F.sum(F.when(is_skewed, F.col("size")).otherwise(group_bytes))

        self.total_bytes = key_stats.agg(shuffle_bytes).first()[0] or 0
        block_bytes = choose_block_bytes(self.total_bytes, block_bytes)
        self.count = max(
            shuffle_partitions(docs.sparkSession), self.total_bytes // block_bytes
        )
        unskewed_texts = texts.join(skewed_keys, "key", "left_anti").withColumn(
            "count", F.lit(1)
        )
        skewed_texts = (
            texts.join(skewed_keys, "key", "left_semi").groupBy("key", "text").count()
        )
        block_id = F.pmod(F.hash("key"), F.lit(self.count))
        self._texts = unskewed_texts.unionByName(skewed_texts).withColumn(
            "block", block_id
        )

    def totals(self, fingerprint_fn: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count fingerprints across all blocks. Use ``corpus_counts`` to read the result.

        Fingerprints must be uniformly distributed 64-bit values. Only 32 bits are compared within a
        bucket, so collisions can cause overcounting but never undercounting.
        """
        num_buckets = self.count

        def build_block_requests(texts: pa.Table) -> pa.Table:
            block = _build_block(texts)
            return _build_requests(block.number, fingerprint_fn(block), num_buckets)

        requests = self._texts.groupBy("block").applyInArrow(
            build_block_requests, from_arrow_schema(_REQUESTS_SCHEMA)
        )
        return requests.groupBy("bucket").applyInArrow(
            _sum_fingerprint_counts, from_arrow_schema(_TOTALS_SCHEMA)
        )

    def combine(
        self,
        side_input: DataFrame,
        block_fn: Callable[[Block, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup the texts with ``side_input`` by ``block`` and run ``block_fn`` on each group."""

        def process_block(texts: pa.Table, side_rows: pa.Table) -> pa.Table:
            return block_fn(_build_block(texts), side_rows)

        cogrouped = self._texts.groupBy("block").cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(process_block, from_arrow_schema(schema))


def choose_block_bytes(total_bytes: int, min_bytes: int = BLOCK_BYTES) -> int:
    """Return the block size: by default 4 MiB up to 256 GiB of text, capped at 64 MiB at 64 TiB."""
    return min(
        max(min_bytes, math.isqrt(total_bytes * _BYTES_PER_REQUEST)),
        _MAX_GROWTH_FACTOR * min_bytes,
    )


def corpus_counts(fingerprints: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each fingerprint's corpus-wide count in its block's rows of ``TextBlocks.totals``."""
    counts, _ = _unpack(totals.sort_by("bucket")["counts"])
    return counts[np.unique(fingerprints, return_inverse=True)[1]]


def _build_block(texts: pa.Table) -> Block:
    keys = np.frombuffer(flatten_bytes(texts["key"].combine_chunks())[0], "S16")
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    distinct = texts.take(first_indices)
    return Block(
        texts["block"][0].as_py(),
        distinct["key"].combine_chunks(),
        np.bincount(inverse, texts["count"].to_numpy()).astype(np.int64),
        *flatten_bytes(distinct["text"].combine_chunks()),
    )


def _build_requests(
    block_id: int, fingerprints: np.ndarray, num_buckets: int
) -> pa.Table:
    """Bucket fingerprints by their upper 32 bits and pack the lower 32 bits with local counts."""
    distinct, counts = np.unique(fingerprints, return_counts=True)
    buckets, starts = np.unique(
        (distinct >> 32) * np.uint64(num_buckets) >> 32, return_index=True
    )
    offsets = np.append(starts, len(distinct))
    columns = [
        np.full(len(buckets), block_id),
        buckets,
        _pack(distinct, offsets),
        _pack(counts, offsets),
    ]
    return build_arrow_table(columns, _REQUESTS_SCHEMA)


def _sum_fingerprint_counts(requests: pa.Table) -> pa.Table:
    fingerprints, offsets = _unpack(requests["fingerprints"])
    _, inverse = np.unique(fingerprints, return_inverse=True)
    totals = np.minimum(
        np.bincount(inverse, _unpack(requests["counts"])[0]), _MAX_COUNT
    )
    return build_arrow_table(
        [requests["block"], requests["bucket"], _pack(totals[inverse], offsets)],
        _TOTALS_SCHEMA,
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(values.astype("<u4"), 4 * offsets)


def _unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column.combine_chunks())
    return data.view("<u4"), offsets // 4
