"""Tests for operators on skewed keys and deep graphs, checked against brute-force Python."""

import math
import random
from collections import defaultdict
from functools import partial
from itertools import combinations, product

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import sort_rows, to_sorted_rows
from tillflow.operators import graphs, ordered
from tillflow.operators.quantiles import exact_quantiles
from tillflow.operators.similarity import find_one_edit_pairs
from tillflow.schemas import DOUBLE, LONG, TEXT, columns
from tillflow.sources.inputs import create_small_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions", "small_slices")

few_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
ENTRIES_SCHEMA = columns(key=TEXT, time=LONG, value=LONG)
keys = st.sampled_from(["hot", "hot", "a", "z", None])
entries = st.lists(
    st.tuples(keys, st.integers(0, 6), st.integers(-9, 9)), min_size=40, max_size=120
)
TIED_TIMESTAMP_ENTRIES = [
    ("a", 1, 5),
    ("hot", 0, 7),
    *[("hot", 1, 2)] * 200,
    ("hot", 2, 1),
]


@few_examples
@given(entries)
@example(TIED_TIMESTAMP_ENTRIES)
@example([])
def test_running_sums_include_all_tied_rows(spark, rows):
    df = create_small_dataframe(spark, rows, ENTRIES_SCHEMA)
    expected = [
        (*row, sum(v for k, t, v in rows if k == row[0] and t <= row[1]))
        for row in rows
    ]
    for bucket in (None, F.floor(df.time / 2)):
        result_df = ordered.running_sums(
            df, ["key"], ["time"], {"sum": "value"}, bucket
        )
        assert to_sorted_rows(result_df) == sort_rows(expected)


@few_examples
@given(entries)
@example(TIED_TIMESTAMP_ENTRIES)
def test_running_sums_accumulate_per_row_with_unique_ordering(spark, rows):
    totals, expected = defaultdict(int), []
    for key, time, value in sorted(rows, key=lambda row: row[1:]):
        totals[key] += value
        expected.append((key, time, value, totals[key]))
    numbered_rows = [(*row, row_no) for row_no, row in enumerate(rows)]
    df = create_small_dataframe(
        spark, numbered_rows, columns(ENTRIES_SCHEMA, row_no=LONG)
    )
    result_df = ordered.running_sums(
        df, ["key"], ["time", "value", "row_no"], {"sum": "value"}
    )
    assert to_sorted_rows(result_df.drop("row_no")) == sort_rows(expected)


def test_running_sums_with_closings_add_one_total_row_per_key(spark):
    rows = [
        ("a", 0, 5),
        ("a", 9, 2),
        ("zero", 0, 3),
        ("zero", 4, -3),
        (None, 1, 4),
        (None, 1, 4),
    ]
    df = create_small_dataframe(spark, rows, ENTRIES_SCHEMA)
    compute_sums = partial(
        ordered.running_sums, df, ["key"], ["time"], {"sum": "value"}, df.time
    )
    total_rows = [("a", None, None, 7), ("zero", None, None, 0), (None, None, None, 8)]
    assert to_sorted_rows(compute_sums(with_closings=True)) == sort_rows(
        to_sorted_rows(compute_sums()) + total_rows
    )


def test_previous_value_is_forward_filled_across_slices(spark):
    rows = [("hot", time, time if time in (3, 250) else None) for time in range(400)]
    rows += [("a", 0, 1), ("z", 0, None), (None, 0, 8), (None, 1, None)]
    expected = [
        (
            *row,
            max(
                (v for k, t, v in rows if k == row[0] and t < row[1] and v),
                default=None,
            ),
        )
        for row in rows
    ]
    df = create_small_dataframe(spark, rows, ENTRIES_SCHEMA)
    for bucket in (None, F.floor(df.time / 10)):
        result_df = ordered.with_previous_values(
            df, ["key"], ["time"], {"before": "value"}, bucket
        )
        assert to_sorted_rows(result_df) == sort_rows(expected)


def test_as_of_join_includes_exact_matches_and_null_values(spark):
    versions_df = create_small_dataframe(
        spark, [("k", 2, 20), ("k", 4, None), ("other", 0, 1)], ENTRIES_SCHEMA
    )
    events_df = create_small_dataframe(
        spark, [("k", time, 0) for time in (1, 2, 3, 4)], ENTRIES_SCHEMA
    ).drop("value")
    result_df = ordered.join_as_of(events_df, versions_df, ["key"], "time")
    expected = [(1, None), (2, {"value": 20}), (3, {"value": 20}), (4, {"value": None})]
    assert to_sorted_rows(result_df.drop("key")) == sort_rows(expected)


def test_exact_quantiles_handle_dispersed_duplicate_and_clustered_values(spark):
    rng = random.Random(4)
    values_by_key = {
        "spread": [rng.lognormvariate(3, 4) for _ in range(2001)],
        "one price": [9.99] * 500,
        "one band": [64 + rng.randrange(900) / 100 for _ in range(1000)],
        "band edges": [2.0**power for power in range(-3, 5)],
        "too few": [1.0, 2.0],
    }
    quantiles = {"low": 0.25, "middle": 0.5, "top": 1.0}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in values_by_key.items()
        if len(values) >= 3
    ]
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    df = create_small_dataframe(spark, rows, columns(key=TEXT, value=DOUBLE))
    assert to_sorted_rows(
        exact_quantiles(df, ["key"], "value", quantiles, 3)
    ) == sort_rows(expected)


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(500, 600)),
        (7, 7),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    result_df = graphs.connected_components(
        create_small_dataframe(spark, edges, columns(a=LONG, b=LONG))
    )
    assert to_sorted_rows(result_df) == sort_rows(expected)


def test_find_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(2)
    parents = {n: n - 1 for n in range(1001, 1257)} | {
        n: rng.randrange(105) for n in range(100)
    }
    parents |= {500: 500, 501: 502, 502: 503, 503: 501, 504: 501}

    def find_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    df = create_small_dataframe(spark, parents.items(), columns(node=LONG, parent=LONG))
    assert to_sorted_rows(graphs.find_roots(df)) == sort_rows(
        (n, *find_root_and_depth(n)) for n in parents
    )


def test_find_nearest_sources_handles_long_chains_and_branches(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(160)]
    edges += [(5, 1000), *((n, n + 1) for n in range(1000, 1200)), (1200, 9)]
    edges += [(600, 601), (601, 600)]
    visited = frontier = {source: (0, source) for source in (5, 17, 40, 900)}
    while frontier:
        candidates = defaultdict(list)
        for parent, node in edges:
            if parent in frontier and node not in visited:
                candidates[node].append((frontier[parent][0] + 1, frontier[parent][1]))
        frontier = {node: min(paths) for node, paths in candidates.items()}
        visited = visited | frontier
    sources_df = create_small_dataframe(
        spark, [(5,), (5,), (17,), (40,), (900,)], columns(node=LONG)
    )
    edges_df = create_small_dataframe(spark, edges, columns(parent=LONG, node=LONG))
    result_df = graphs.find_nearest_sources(
        edges_df.selectExpr("*", "1 AS length"), sources_df
    )
    assert to_sorted_rows(result_df) == sort_rows(
        (node, *nearest) for node, nearest in visited.items()
    )


def test_one_edit_pairs_are_found_at_every_position_of_short_and_long_names(spark):
    def is_one_edit_apart(a, b):
        shorter, longer = sorted([a, b], key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    names = {
        "".join(letters)
        for n in (1, 2, 3)
        for letters in product("aé\U0001f600", repeat=n)
    }
    for length in (8, 16, 81):
        base_name = "".join(random.Random(length).choices("ab商 ", k=length))
        for i, insertion, num_deleted in product(range(length + 1), ("", "ß"), (0, 1)):
            names.add(base_name[:i] + insertion + base_name[i + num_deleted :])
    expected = [
        pair for pair in combinations(sorted(names), 2) if is_one_edit_apart(*pair)
    ]
    result_df = find_one_edit_pairs(
        create_small_dataframe(spark, [(name,) for name in names], columns(name=TEXT))
    )
    assert to_sorted_rows(result_df) == sort_rows(expected)
