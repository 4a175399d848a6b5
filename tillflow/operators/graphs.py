"""Graph algorithms implemented as iterative joins.

The number of iterations for a simple chain is logarithmic in its length. Each iteration is written
to shared storage, which keeps query plans small and limits recomputation after an executor loss to
one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    lookup_join,
)
from tillflow.workspace import IterationState, ScratchSpace, materialize, parquet_writer


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges ``(a, b)``.

    A component is identified by its smallest node, which is omitted from the output. The algorithm
    alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). Neither step increases the edge count or collects a node's neighbours, so
    high-degree nodes are safe.
    """

    def get_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
        return edges.groupBy(F.col("high").alias(node_column)).agg(
            F.min("low").alias("lowest")
        )

    state = IterationState(links.sparkSession)
    edges = links.filter(F.col("a") != F.col("b"))
    edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges, changed_count = state.advance(edges.distinct(), F.lit(True))
    while changed_count:
        large_star = lookup_join(
            edges, get_min_neighbours(edges, "low"), ["low"]
        ).select(
            "high",
            F.coalesce("lowest", "low").alias("low"),
            F.col("lowest").isNotNull().alias("moved"),
        )
        is_unchanged = F.col("low") == F.col("lowest")
        small_star = (
            lookup_join(large_star, get_min_neighbours(large_star, "high"), ["high"])
            .withColumn("moved", F.col("moved") | ~is_unchanged)
            .groupBy(
                F.when(is_unchanged, F.col("high"))
                .otherwise(F.col("low"))
                .alias("high"),
                F.col("lowest").alias("low"),
            )
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges, changed_count = state.advance(small_star, F.col("moved"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def find_roots(parents: DataFrame, length: str | None = None) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given one ``parent`` per node.

    A root is a parent with no row of its own. The depth is the number of edges to the root, or the
    sum of their ``length`` column. Root and depth are null if the chain leads into a cycle. Pointer
    jumping doubles the edges covered per iteration; once an iteration resolves no further nodes,
    only those in or leading into cycles remain.
    """
    state = IterationState(parents.sparkSession)
    pointers = parents.select(
        "node",
        F.col("parent").alias("root"),
        (F.col(length) if length else F.lit(1)).alias("depth"),
        F.lit(True).alias("is_open"),
    )
    pointers, unresolved_count = state.advance(pointers, F.col("is_open"))
    prev_unresolved_count = None
    while unresolved_count not in (0, prev_unresolved_count):
        next_pointers = pointers.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "is_open").alias("next"),
        )
        advanced = lookup_join(
            pointers.filter("is_open"), next_pointers, ["root"]
        ).select(
            "node",
            F.coalesce("next.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
            F.coalesce("next.is_open", F.lit(False)).alias("is_open"),
        )
        resolved = pointers.filter("NOT is_open")
        prev_unresolved_count = unresolved_count
        pointers, unresolved_count = state.advance(
            advanced.union(resolved), F.col("is_open")
        )
    result_columns = (
        F.when(~F.col("is_open"), F.col(name)).alias(name) for name in ("root", "depth")
    )
    return pointers.select("node", *result_columns)


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` by directed edges ``(parent, node, length)``.

    ``distance`` is the shortest path length from any source, and ``source`` is the smallest source
    at that distance. Chains of nodes with in-degree 1 are first contracted into longer edges, so
    the search takes one iteration per junction on a path rather than one per edge.
    """
    sources = materialize(sources.select("node").distinct())
    shortest_edges = (
        edges.filter(F.col("parent") != F.col("node"))
        .groupBy("parent", "node")
        .agg(F.min("length").alias("length"))
    )
    edges = materialize(null_safe_anti_join(shortest_edges, sources, ["node"]))
    incoming = edges.groupBy("node").agg(
        F.count("*").alias("edges"),
        *(F.min(name).alias(name) for name in ("parent", "length")),
    )
    chains = find_roots(incoming.filter(F.col("edges") == 1), "length")

    junction_edges = null_safe_anti_join(edges, chains, ["node"])
    contracted_edges = materialize(
        lookup_join(
            junction_edges, chains.withColumnRenamed("node", "parent"), ["parent"]
        ).select(
            "node",
            F.coalesce("root", "parent").alias("root"),
            (F.coalesce("depth", F.lit(0)) + F.col("length")).alias("depth"),
        )
    )

    initial_distances = sources.select(
        "node", F.lit(0).alias("distance"), F.col("node").alias("source")
    )
    distances = _relax_distances(contracted_edges, initial_distances)
    return distances.union(_extend_paths(chains, distances))


def _relax_distances(paths: DataFrame, start: DataFrame) -> DataFrame:
    """Relax distances along ``paths`` to convergence. Each iteration writes only improved nodes."""
    spark = paths.sparkSession
    cost = F.struct("distance", "source")
    frontier = start.union(_extend_paths(paths, start).limit(0))
    with ScratchSpace(spark) as scratch:
        scratch_dir = scratch.new_path()
        reader = spark.read.schema(frontier.schema)
        for iteration in count():
            parquet_writer(frontier).parquet(f"{scratch_dir}/pass={iteration}")
            frontier, reached = reader.parquet(
                f"{scratch_dir}/pass={iteration}"
            ), reader.parquet(scratch_dir)
            if frontier.isEmpty():
                nearest = reached.groupBy("node").agg(F.min(cost).alias("least"))
                return materialize(nearest.select("node", "least.*"))
            candidates = (
                _extend_paths(paths, frontier)
                .groupBy("node")
                .agg(F.min(cost).alias("offered"))
            )
            known = null_safe_semi_join(reached, candidates, ["node"]).groupBy("node")
            compared = lookup_join(
                candidates, known.agg(F.min(cost).alias("known")), ["node"]
            )
            is_improved = F.col("known").isNull() | (F.col("offered") < F.col("known"))
            frontier = compared.filter(is_improved).select("node", "offered.*")


def _extend_paths(paths: DataFrame, reached: DataFrame) -> DataFrame:
    """Propagate distances along ``paths`` from a reached ``root`` to ``node``, adding ``depth``."""
    root_distances = reached.select(F.col("node").alias("root"), "distance", "source")
    distance = (F.col("distance") + F.col("depth")).alias("distance")
    return lookup_join(paths, root_distances, ["root"], "inner").select(
        "node", distance, "source"
    )
