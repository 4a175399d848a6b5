"""Hash sharding over a fixed number of virtual slots, using only built-in Spark expressions.

Each record's text is hashed to one of thousands of slots, and a small persisted map assigns slots
to shards. Rebalancing writes a new version of the map with a few slots reassigned, so only records
in those slots change shard. Only per-slot totals are collected to the driver.
"""

import bisect
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.columns import text_or_empty, temp_column_name
from tillflow.sources.files import Folder
from tillflow.workspace import materialize

NUM_SLOTS = 4096
# Buckets per slot for row numbering, so that no single task sorts an entire group of duplicates.
_LANES = 16


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map. ``spread`` lists hashes of skewed texts that need salting."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread: list[int]


class SlotMapStore:
    """A directory of slot map versions. Each version is written atomically and is immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        return [int(name.removesuffix(".json")) for name in self._folder.names()]

    def read(self, version: int | None = None) -> SlotMap:
        """Read a slot map version, defaulting to the latest."""
        text = self._folder.read_text(f"{version or max(self.versions()):08d}.json")
        return SlotMap(**json.loads(text))

    def rebalance(
        self,
        docs: DataFrame,
        shards: int,
        num_slots: int = NUM_SLOTS,
        tolerance: float = 0.01,
    ) -> SlotMap:
        """Write and return a new slot map version that balances ``docs`` over ``shards`` by bytes.

        The first version fixes the number of slots. Later versions start from the previous map and
        move slots only while the largest and smallest shards differ by more than ``tolerance``
        times the mean shard size.

        Identical texts share a slot unless they exceed half an average shard's bytes or rows, in
        which case they are salted by ``doc_id`` in this and all later versions. Records are never
        split, regardless of size. For empty input, slots are assigned round-robin.
        """
        if shards < 1:
            raise ValueError("there must be at least one shard")
        old_map = (
            self.read() if self.versions() else SlotMap(0, 0, [-1] * num_slots, [])
        )
        skewed_hashes = sorted(
            {*old_map.spread, *_skewed_text_hashes(docs, 2 * shards)}
        )
        slot = _salted_partition_id(len(old_map.shard_of_slot), skewed_hashes)
        bytes_by_slot = dict(docs.groupBy(slot).agg(F.sum(record_size())).collect())
        slot_sizes = [
            bytes_by_slot.get(i, 0) for i in range(len(old_map.shard_of_slot))
        ]
        assignments = balance(old_map.shard_of_slot, slot_sizes, shards, tolerance)
        new_map = SlotMap(old_map.version + 1, shards, assignments, skewed_hashes)
        self._folder.create_text(
            f"{new_map.version:08d}.json", json.dumps(asdict(new_map))
        )
        return self.read(new_map.version)


def record_size() -> Column:
    """Return a record's size in bytes: its UTF-8 text plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle.

    Null text is treated as an empty string. Null IDs and duplicate rows get no special handling.
    Existing columns with these names are overwritten; all others are preserved.
    """
    # Use a single JSON literal, parsed once, to avoid an expression with thousands of literals.
    shard_lookup = F.from_json(F.lit(json.dumps(slot_map.shard_of_slot)), "array<int>")
    slot = _salted_partition_id(len(slot_map.shard_of_slot), slot_map.spread)
    docs = docs.withColumn("virtual_slot", slot)
    return docs.withColumn("shard", F.get(shard_lookup, F.col("virtual_slot")))


def add_shard_positions(sharded_df: DataFrame) -> DataFrame:
    """Add ``position``, a contiguous zero-based row index within each shard.

    Rows are numbered within a hash bucket of their slot, then offset by the row count of the
    preceding buckets. The offsets are broadcast, as there are at most ``_LANES`` per slot. Ties on
    ``doc_id`` are broken by a hash of the row. All columns are shuffled, so drop unneeded ones
    first.
    """
    bucket_col = temp_column_name()
    offset_col = temp_column_name()
    tiebreaker = F.xxhash64(F.struct("*").cast("string"))
    salt = F.pmod(F.hash("doc_id"), F.lit(_LANES))
    df = sharded_df.withColumn(bucket_col, F.col("virtual_slot") * _LANES + salt)
    shard_window = Window.partitionBy("shard").orderBy(bucket_col)
    preceding_rows = F.sum("count").over(shard_window) - F.col("count")
    offsets_df = (
        df.groupBy("shard", bucket_col)
        .count()
        .select(bucket_col, preceding_rows.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy("doc_id", tiebreaker)
    )
    df = df.join(F.broadcast(offsets_df), bucket_col)
    return df.withColumn("position", F.col(offset_col) + row_number - 1).drop(
        bucket_col, offset_col
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, splitting large shards across tasks."""
    sharded_df = assign_shards(docs, slot_map)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def balance(
    shard_of_slot: Sequence[int],
    slot_sizes: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Return slot assignments that roughly equalize shard sizes while limiting data movement.

    Slots without a valid shard are assigned to the least loaded shard, largest first. Then the
    largest slot that can leave the most loaded shard without taking it below the mean is moved to
    the least loaded shard, repeatedly. A source shard therefore never becomes a target.
    """
    assignments = list(shard_of_slot)
    slots_by_shard = [[] for _ in range(shards)]
    loads = [0] * shards

    def assign_slot(slot: int, shard: int) -> None:
        assignments[slot] = shard
        loads[shard] += slot_sizes[slot]
        if slot_sizes[slot]:
            bisect.insort(slots_by_shard[shard], slot, key=slot_sizes.__getitem__)

    unassigned_slots = []
    for slot, shard in enumerate(shard_of_slot):
        if 0 <= shard < shards:
            assign_slot(slot, shard)
        else:
            unassigned_slots.append(slot)
    for slot in sorted(unassigned_slots, key=slot_sizes.__getitem__, reverse=True):
        assign_slot(
            slot, loads.index(min(loads)) if slot_sizes[slot] else slot % shards
        )

    while move := _next_rebalance_move(
        slots_by_shard, loads, slot_sizes, tolerance * sum(slot_sizes) / shards
    ):
        source_shard, index = move
        slot, target_shard = slots_by_shard[source_shard].pop(index), loads.index(
            min(loads)
        )
        loads[source_shard] -= slot_sizes[slot]
        assign_slot(slot, target_shard)
    return assignments


def _next_rebalance_move(
    slots_by_shard: list[list[int]],
    loads: list[int],
    slot_sizes: Sequence[int],
    max_gap: float,
) -> tuple[int, int] | None:
    """Return the most loaded shard with a movable slot and that slot's list index, or None."""
    min_load = min(loads)
    mean_load = sum(loads) / len(loads)
    for shard in sorted(range(len(loads)), key=lambda i: -loads[i]):
        gap = loads[shard] - min_load
        max_move_bytes = min(gap / 2, loads[shard] - mean_load)
        num_movable = bisect.bisect_right(
            slots_by_shard[shard], max_move_bytes, key=slot_sizes.__getitem__
        )
        if gap > max_gap and num_movable:
            return shard, num_movable - 1
    return None


def _salted_partition_id(num_slots: int, skewed_hashes: Sequence[int]) -> Column:
    text_hash = F.xxhash64(text_or_empty())
    salted_hash = F.when(
        text_hash.isin(list(skewed_hashes)), F.xxhash64(text_hash, "doc_id")
    ).otherwise(text_hash)
    return F.pmod(salted_hash, F.lit(num_slots)).cast("int")


def _skewed_text_hashes(docs: DataFrame, num_parts: int) -> list[int]:
    """Return hashes of duplicated texts that exceed ``1 / num_parts`` of all bytes or rows.

    Fewer than ``2 * num_parts`` texts can exceed this threshold.
    """
    text_stats = materialize(
        docs.groupBy(F.xxhash64(text_or_empty()).alias("hash")).agg(
            F.sum(record_size()).alias("bytes"), F.count("*").alias("copies")
        )
    )
    total_bytes, total_rows = text_stats.agg(F.sum("bytes"), F.sum("copies")).first()
    is_skewed = (F.col("bytes") * num_parts > total_bytes) | (
        F.col("copies") * num_parts > total_rows
    )
    return [
        row["hash"]
        for row in text_stats.filter(is_skewed & (F.col("copies") > 1)).collect()
    ]
