import math
from collections import Counter
from unittest import mock

import numpy as np

from tests.llm.corpus import (
    collect_by_id,
    reference_component_ids,
    table,
    with_clashing_columns,
)
from tillflow.llm import embedding_dedup
from tillflow.llm.embedding_dedup import near_duplicate_vectors
from tillflow.llm.projections import calibrate, count_collisions

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def search(spark, vectors, **options):
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    rows_by_id = collect_by_id(near_duplicate_vectors(df, **options), "vec_id")
    return [rows_by_id[vec_id] for vec_id in range(len(vectors))]


def assert_matches_brute_force(spark, vectors, **options):
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    components = reference_component_ids(
        len(vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    actual = search(spark, vectors, **options)
    assert [row["n_links"] for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row["component_id"] for row in actual] == components
    assert [row["vec_id"] for row in actual if row["kept"]] == sorted(set(components))


def test_collision_windows_are_centred_on_each_query():
    queries, points = np.random.default_rng(0).standard_normal((2, 300, 7))
    expected = (np.abs(queries[:, None] - points) <= 0.5).sum(axis=2)
    assert (count_collisions(queries, points, 0.5) == expected).all()


def test_more_cells_require_more_routes_for_same_recall():
    few_cells = calibrate(0.9, 0.998, 8)
    many_cells = calibrate(0.9, 0.998, 8_000)
    assert few_cells.routes < many_cells.routes
    assert few_cells.least_collisions == many_cells.least_collisions


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.standard_normal((1_500, 64)))
    above = make_vectors_at_cosine(rng, base_vectors[:1_000], 0.9001)
    below = make_vectors_at_cosine(rng, base_vectors[1_000:], 0.8999)
    actual = search(
        spark, np.vstack([base_vectors, 3 * above, below]), cell_vectors=200
    )
    assert sum(row["n_links"] for row in actual[:1_000]) >= 990
    assert max(row["n_links"] for row in actual) == 1
    assert not any(row["n_links"] for row in actual[1_000:1_500])


def test_matches_brute_force_on_skewed_cell_duplicates_and_chain(spark):
    rng = np.random.default_rng(2)
    background = unit(rng.standard_normal((200, 32)))
    cluster = make_vectors_at_cosine(rng, np.repeat(background[:1], 150, axis=0), 0.99)
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:20], chain, background[[5] * 60]])
    )
    assert_matches_brute_force(spark, vectors, cell_vectors=20)


def test_large_cluster_skips_intra_cluster_comparisons(spark):
    rng = np.random.default_rng(3)
    background = unit(rng.standard_normal((300, 32)))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(background[:1], 1_500, axis=0), 0.995
    )
    outliers = make_vectors_at_cosine(rng, np.repeat(background[:1], 4, axis=0), 0.965)
    original_tiles = embedding_dedup._tiles
    rows_per_route = []

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        rows_per_route.extend(
            row["count"] for row in tiles_df.groupBy("route").count().collect()
        )
        return tiles_df

    with mock.patch.object(embedding_dedup, "_tiles", spy_on_tiles):
        assert_matches_brute_force(
            spark, np.vstack([background, cluster, outliers]), cell_vectors=20
        )
    assert max(rows_per_route) < 3 * 1_804


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [(20, [1e200, 0.0]), (21, [1e-200, 0.0]), (None, [2.0, 0.0])]
    rows += [(30, [1.0, 0.0, 0.0]), (30, [1.0, 0.0, 0.0])]
    result_df = near_duplicate_vectors(
        with_clashing_columns(table(spark, rows, SCHEMA))
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in range(12)]
        + [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
        + [(30, 1, 30, True)] * 2
    )
    assert near_duplicate_vectors(table(spark, [], SCHEMA)).count() == 0
