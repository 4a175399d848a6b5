"""Find near-duplicate vectors by collision counting on random one-dimensional projections.

On each projection, a vector collides with those inside a window centred on it. Similar vectors
collide on most projections, so cosine similarity is computed only for pairs that reach a count
calibrated for the target recall (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).

A window contains a fixed fraction of all vectors, so counting over a whole table would be
quadratic. Vectors are therefore first partitioned into cells of bounded expected size, using as
many independent partitionings (*routes*) as the recall requires, and collisions are counted per
cell. Tasks return link counts and one link per vector, never all pairs.

Exact duplicates count as one vector. A very large cluster of near-duplicates (the ``family``
column) is detected as a ball small enough that any two vectors in it meet the threshold. Its
members are then compared only with vectors outside it.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import list_array
from tillflow.llm.classes import with_component_ids
from tillflow.llm.columns import annotate, content_key, build_arrow_table
from tillflow.llm.projections import (
    Calibration,
    calibrate,
    count_collisions,
    scale_vectors,
)
from tillflow.operators.joins import lookup_join
from tillflow.operators.sets import union_all
from tillflow.workspace import materialize, materialize_and_count, releasing_shuffles

# Each route shuffles all vectors, so process a few at a time to bound disk usage.
_ROUTES_PER_PASS = 3
# Search for clusters in at most this many cells, each exceeding its expected size by this factor.
_MAX_CLUSTERS = 64
_SKEW_FACTOR = 8
# A cluster's part ids start at its id times this stride. Cluster 0 holds all unclustered vectors.
_PARTS_PER_CLUSTER = 1 << 32

_CELL_KEY = ["length", "route", "cell"]
_ROUTED_SCHEMA = pa.schema({"cells": pa.list_(pa.int64()), "family": pa.int64()})
_LINKS_SCHEMA = pa.schema(
    {"key": pa.binary(), "root": pa.binary(), "links": pa.int64()}
)


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.998,
    cell_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for every row.

    Rows are linked if the double-precision cosine similarity of their ``embedding`` is at least
    ``threshold``. There are no false positives. A pair exactly at the threshold is found with
    probability ``recall`` at any table size, and closer pairs with higher probability. Each
    component is identified by its smallest id, and that row is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are pairs of different dimensions. Every row counts as a vector, so duplicate rows are
    linked. Rows with a null id are never kept. Other columns are ignored, and empty input gives
    an empty result.
    """
    vector = F.col("embedding")
    key = F.when(_is_finite_nonzero(vector), content_key(vector.cast("string"))).alias(
        "key"
    )
    members = embeddings.select("vec_id", key, "embedding")
    distinct_df = members.where(F.col("key").isNotNull()).groupBy("key", "embedding")
    distinct_df, count = materialize_and_count(
        distinct_df.agg(F.count("*").alias("copies")), F.lit(True)
    )
    settings = calibrate(threshold, recall, count / cell_vectors, seed)
    links = _find_links(distinct_df, settings, cell_vectors)

    duplicate_counts = distinct_df.select("key", (F.col("copies") - 1).alias("links"))
    totals = (
        links.drop("root")
        .union(duplicate_counts)
        .groupBy("key")
        .agg(F.sum("links").alias("links"))
    )
    star_edges = links.select(F.col("key").alias("a"), F.col("root").alias("b"))
    members = lookup_join(members.drop("embedding"), totals, ["key"])
    return with_component_ids(members, star_edges, "vec_id").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias(
            "kept"
        ),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _find_links(
    distinct_df: DataFrame, settings: Calibration, cell_vectors: int
) -> DataFrame:
    """Return ``key``-to-``root`` edges with partial ``links`` counts, counting each link once."""
    centres = _find_cluster_centres(distinct_df, settings, _SKEW_FACTOR * cell_vectors)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("key").combine_chunks(), settings)

    link_dfs = (
        [_link_within_clusters(_with_routing(distinct_df, settings, range(0), centres))]
        if centres
        else []
    )
    with releasing_shuffles(distinct_df.sparkSession):
        for first_route in range(0, settings.routes, _ROUTES_PER_PASS):
            routes = range(
                first_route, min(first_route + _ROUTES_PER_PASS, settings.routes)
            )
            assignments = _seats(
                _with_routing(distinct_df, settings, routes, centres), first_route
            )
            tiles = _tiles(assignments, 2 * cell_vectors).groupBy(
                *_CELL_KEY, "left", "right"
            )
            link_dfs.append(
                materialize(
                    tiles.applyInArrow(search, from_arrow_schema(_LINKS_SCHEMA))
                )
            )
    return union_all(link_dfs)


def _with_routing(
    vectors: DataFrame, settings: Calibration, routes: range, centres: list[np.ndarray]
) -> DataFrame:
    route_fn = partial(_route_batch, settings=settings, routes=routes, centres=centres)
    return annotate(vectors, route_fn, _ROUTED_SCHEMA, F.col("embedding"))


def _route_batch(
    lists: pa.Array, settings: Calibration, routes: range, centres: list[np.ndarray]
) -> list:
    """Return each vector's cell on every given route, and the first cluster that contains it."""
    dims = lists.value_lengths().to_numpy()
    cells = np.zeros((len(lists), len(routes)), np.int64)
    cluster_ids = np.zeros(len(lists), np.int64)
    min_cosine = math.cos(math.acos(settings.threshold) / 2) + 1e-9
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        vectors, norms = scale_vectors(lists.take(rows))
        for column, route in enumerate(routes):
            cells[rows, column] = settings.cells(vectors, route)
        for cluster_id, centre in reversed(list(enumerate(centres, start=1))):
            if len(centre) == dim:
                cluster_ids[rows[vectors @ centre > min_cosine * norms]] = cluster_id
    return [
        list_array(cells.ravel(), len(routes) * np.arange(len(lists) + 1)),
        cluster_ids,
    ]


def _seats(routed_df: DataFrame, first_route: int) -> DataFrame:
    dim = F.size("embedding").alias("length")
    assignments = routed_df.select(
        "*", dim, F.posexplode("cells").alias("route", "cell")
    )
    return assignments.withColumn("route", F.col("route") + first_route).drop("cells")


def _find_cluster_centres(
    distinct_df: DataFrame, settings: Calibration, skew_threshold: int
) -> list[np.ndarray]:
    """Return median unit vectors for the first route's largest cells above ``skew_threshold``."""
    assignments = _seats(_with_routing(distinct_df, settings, range(1), []), 0)
    skewed_cells = (
        assignments.groupBy(_CELL_KEY).count().where(F.col("count") > skew_threshold)
    )
    top_cells = F.broadcast(
        skewed_cells.orderBy(F.desc("count"), *_CELL_KEY).limit(_MAX_CLUSTERS)
    )
    max_abs = F.array_max(F.transform("embedding", F.abs)).alias("largest")
    medians = (
        assignments.join(top_cells, _CELL_KEY)
        .select("count", *_CELL_KEY, "embedding", max_abs)
        .select("*", F.posexplode("embedding").alias("axis", "value"))
        .groupBy("count", *_CELL_KEY, "axis")
        .agg(
            F.percentile_approx(F.col("value") / F.col("largest"), 0.5).alias("median")
        )
        .groupBy("count", *_CELL_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "median")))["median"].alias(
                "centre"
            )
        )
    )
    centres = [np.array(row.centre) for row in sorted(medians.collect(), reverse=True)]
    return [centre / np.linalg.norm(centre) for centre in centres if centre.any()]


def _link_within_clusters(routed_df: DataFrame) -> DataFrame:
    members = materialize(
        routed_df.where(F.col("family") > 0).select("key", "family", "copies")
    )
    clusters = members.groupBy("family").agg(F.min("key"), F.sum("copies"))
    joined = lookup_join(members, clusters.toDF("family", "root", "rows"), ["family"])
    return joined.select(
        "key", "root", (F.col("rows") - F.col("copies")).alias("links")
    )


def _tiles(seats: DataFrame, part_vectors: int) -> DataFrame:
    """Split each cell into parts of bounded size and pair them, skipping intra-cluster pairs."""
    layouts = (
        seats.groupBy(*_CELL_KEY, "family")
        .agg(F.ceil(F.count("*") / part_vectors).alias("parts"))
        .groupBy(_CELL_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("family", "parts"))).alias(
                "layout"
            )
        )
        .where((F.size("layout") > 1) | ~F.col("layout")[0].eqNullSafe(1))
    )
    layout = F.coalesce("layout", F.create_map(F.lit(0), F.lit(1)))
    candidates = F.map_filter(
        layout,
        lambda cluster_id, _: (cluster_id == 0) | (cluster_id != F.col("family")),
    )

    def get_part_ids(entry: Column) -> Column:
        first_id = entry["key"] * _PARTS_PER_CLUSTER
        return F.sequence(first_id, first_id + entry["value"] - 1)

    part_id = F.col("family") * _PARTS_PER_CLUSTER + F.pmod(
        F.xxhash64("key"), layout[F.col("family")]
    )
    return (
        lookup_join(seats, materialize(layouts), _CELL_KEY)
        .withColumn("part", part_id)
        .withColumn(
            "other",
            F.explode(F.flatten(F.transform(F.map_entries(candidates), get_part_ids))),
        )
        .withColumns(
            {"left": F.least("part", "other"), "right": F.greatest("part", "other")}
        )
        .drop("layout", "family", "other")
    )


def _search_tile(tile: pa.Table, settings: Calibration) -> pa.Table:
    """Return the component root and number of linked rows for each linked vector in a tile."""
    vectors, norms = scale_vectors(tile["embedding"].chunk(0))
    projected = settings.project(vectors / norms[:, None])
    part_ids = tile["part"].to_numpy()
    left, right, route = (tile[name][0].as_py() for name in ("left", "right", "route"))
    queries = np.flatnonzero(part_ids == left)
    points = np.flatnonzero(part_ids == right)
    collisions = count_collisions(
        projected[queries], projected[points], settings.half_window
    )
    is_candidate = collisions >= settings.least_collisions
    if left == right:
        is_candidate = np.triu(is_candidate, 1)

    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    queries = queries[rows]
    points = points[columns]
    is_candidate = is_candidate[np.ix_(rows, columns)]
    cosines = (
        vectors[queries] @ vectors[points].T / np.outer(norms[queries], norms[points])
    )
    is_linked = is_candidate & (cosines >= settings.threshold)
    # Count each pair only on the first route where both vectors share a cell.
    for previous_route in range(route):
        if is_linked.any():
            cells = settings.cells(vectors[np.append(queries, points)], previous_route)
            is_linked &= cells[: len(queries), None] != cells[len(queries) :]
    rows, columns = np.nonzero(is_linked)
    a, b = queries[rows], points[columns]

    copies = tile["copies"].to_numpy()
    n_links = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    roots = tile["key"].take(_find_component_roots(len(tile), a, b))
    return build_arrow_table(
        [tile["key"], roots, n_links.astype(np.int64)], _LINKS_SCHEMA
    ).filter(n_links > 0)


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (needs_merge := roots[a] != roots[b]).any():
        a = roots[a[needs_merge]]
        b = roots[b[needs_merge]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
