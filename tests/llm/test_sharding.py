import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    with_clashing_columns,
)
from tillflow.llm.queries import document_shards
from tillflow.llm.sharding import (
    SlotMapStore,
    assign_shards,
    balance,
    add_shard_positions,
    write_shards,
)


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [random_text(rng, int(rng.lognormvariate(2.5, 1))) for _ in range(4_000)]


def assert_shards_balanced(rows, num_shards):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row["shard"]] += len((row["text"] or "").encode()) + 1
    assert sorted(shard_sizes) == list(range(num_shards))
    assert max(shard_sizes.values()) <= 1.02 * min(shard_sizes.values())


def assert_contiguous_positions(rows, column):
    positions = defaultdict(list)
    for row in rows:
        positions[row["shard"]].append(row[column])
    assert all(
        sorted(values) == list(range(len(values))) for values in positions.values()
    )


def test_balance_assigns_largest_slots_first_and_limits_reassignment():
    assert balance([-1] * 5, [1, 6, 2, 3, 0], 2, 0) == [1, 0, 1, 1, 0]
    assert balance([0, 0, 0, 1], [5, 2, 1, 4], 2, 0) == [0, 1, 0, 1]
    assert balance([0, 1, 2], [3, 2, 1], 2, 0) == [0, 1, 1]


def test_scale_out_stays_balanced_and_moves_rows_only_to_new_shard(spark, store, texts):
    docs = documents(spark, texts)
    initial, rerun, scaled = (
        store.rebalance(docs, num_shards) for num_shards in (8, 8, 9)
    )
    before, after = (
        collect_by_id(assign_shards(docs, slot_map)) for slot_map in (initial, scaled)
    )
    assert_shards_balanced(before.values(), 8)
    assert_shards_balanced(after.values(), 9)
    assert {
        after[doc_id]["shard"] for doc_id in before if before[doc_id] != after[doc_id]
    } == {8}
    assert rerun.shard_of_slot == initial.shard_of_slot
    assert (store.versions(), store.read(1), store.read()) == (
        [1, 2, 3],
        initial,
        scaled,
    )


def test_duplicates_are_colocated_unless_they_would_skew_a_shard(spark, store, texts):
    hot_text = random_text(random.Random(1), 20)
    docs = documents(spark, texts + [hot_text] * 2_000 + ["a few copies"] * 30)
    rows = collect_by_id(assign_shards(docs, store.rebalance(docs, 8))).values()
    assert_shards_balanced(rows, 8)
    assert len({row["shard"] for row in rows if row["text"] == "a few copies"}) == 1


def test_handles_null_empty_duplicate_and_oversized_rows(spark, store, tmp_path):
    texts = [None, "", "twice", "twice", "long " * 400_000, "x"]
    docs = with_clashing_columns(documents(spark, texts, [0, None, 2, 2, 3, None]))
    slot_map = store.rebalance(docs, 3)
    rows = add_shard_positions(assign_shards(docs, slot_map)).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    assert_contiguous_positions(rows, "position")

    write_shards(docs, slot_map, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((r.text, r.shard) for r in written) == Counter(
        (r.text, r.shard) for r in rows
    )


def test_empty_table_produces_uniform_slot_map(spark, store):
    slot_map = store.rebalance(documents(spark, []), 4)
    assert set(Counter(slot_map.shard_of_slot).values()) == {1_024}
    assert (
        add_shard_positions(assign_shards(documents(spark, []), slot_map)).count() == 0
    )


def test_shards_sample_documents_without_python_workers(spark, small_data):
    shards = document_shards(spark, small_data)
    rows = shards.collect()
    assert_contiguous_positions(rows, "slot")
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) <= 1.01 * min(shard_sizes)
    plan = shards._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
