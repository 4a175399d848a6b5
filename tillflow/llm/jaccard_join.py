"""Exact Jaccard self-join on word shingles, implemented as a grouped prefix join.

Texts with the same size and prefix form a *group*. Groups are paired using the prefix, length and
position filters, and only the pairs that pass are expanded into their members and verified (Bouros
et al., "Spatio-Textual Similarity Joins", 2012).

Pairs of groups or texts are never shuffled. Similar texts are bucketed by the ``home`` column and
split into *chunks* of bounded size. A group is sent once to each chunk where it has a candidate
after filtering. Each task joins two chunks and, for ``classes``, returns at most one link per text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm import jaccard_cells as cells
from tillflow.llm.blocks import BLOCK_BYTES, TextBlocks
from tillflow.llm.classes import deduplicate_by_component, with_component_ids
from tillflow.llm.columns import text_key
from tillflow.llm.shingles import build_ordered_shingle_sets
from tillflow.operators.graphs import connected_components
from tillflow.operators.joins import lookup_join
from tillflow.workspace import materialize, materialize_and_count, releasing_shuffles

# In buckets with at most this many chunks, all chunks are paired with each other directly.
_SMALL_CHUNK_COUNT = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``words``
    words becomes a single shingle. A text that is null or has no words has no shingles and is never
    linked. The threshold is checked with integer arithmetic, so pairs exactly at it are linked.
    Shingles are compared by their 64-bit hashes.

    Every row is a document regardless of ``doc_id``: repeated rows are duplicates, and rows that
    only share an id are unrelated. Texts are never truncated, other columns are ignored, and empty
    input gives an empty result. Block and chunk sizes bound the memory used by each task and don't
    affect the results.
    """

    words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    chunk_texts: int = 1_000
    chunk_shingles: int = 500_000

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

        Each connected component is identified by its smallest non-null id.
        """
        return self._members(docs).select("doc_id", "n_shingles", "component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each component, with all its columns.

        Duplicate rows are reduced to one. Rows without words have no component and are all kept.
        """
        return deduplicate_by_component(docs, self._members(docs))

    def links(self, docs: DataFrame) -> DataFrame:
        """Return linked pairs of distinct texts: ``text_key`` values ``a`` < ``b`` and ``jaccard``.

        Exact duplicates share a key and are not expanded. Unlike ``classes``, the result is still
        quadratic in the size of a near-duplicate cluster.
        """
        shingle_sets = self._sets(docs)
        return self._verify(
            self._all_seats(shingle_sets), shingle_sets, cells.pairs, cells.PAIRS_SCHEMA
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows directly linked.

        Exact duplicates count, and rows without words have no links. Pairs never leave a task, but
        unlike ``classes``, this has to compare every pair within a near-duplicate cluster.
        """
        shingle_sets = self._sets(docs)
        duplicate_counts = shingle_sets.where(F.col("size") > 0).select(
            "key", F.col("copies") - 1
        )
        match_counts = self._verify(
            self._all_seats(shingle_sets),
            shingle_sets,
            cells.counts,
            cells.COUNTS_SCHEMA,
        )
        totals = (
            match_counts.union(duplicate_counts)
            .groupBy("key")
            .agg(F.sum("links").alias("links"))
        )
        doc_counts = lookup_join(docs.select("doc_id", text_key()), totals, ["key"])
        return doc_counts.select("doc_id", F.zeroifnull("links").alias("n_links"))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _sets(self, docs: DataFrame) -> DataFrame:
        blocks = TextBlocks(docs, self.block_bytes)
        with releasing_shuffles(docs.sparkSession):
            return materialize(
                build_ordered_shingle_sets(blocks, self.words, self._ratio)
            )

    def _members(self, docs: DataFrame) -> DataFrame:
        shingle_sets = self._sets(docs)
        sizes = shingle_sets.select("key", F.col("size").alias("n_shingles"))
        members = lookup_join(docs.select("doc_id", text_key()), sizes, ["key"])
        members = members.withColumn(
            "key", F.when(F.col("n_shingles") > 0, F.col("key"))
        )
        return with_component_ids(members, self._spanning_links(shingle_sets), "doc_id")

    def _spanning_links(self, shingle_sets: DataFrame) -> DataFrame:
        """Return edges between text keys with the same connected components as the full graph."""
        chunked, n_skewed_texts = self._chunk(_candidate_metadata(shingle_sets))
        if not n_skewed_texts:
            return self._verify(self._seats(chunked), shingle_sets)
        initial_links = materialize(
            self._verify(_assign_tree_cells(chunked), shingle_sets)
        )
        chunked, _ = self._chunk(
            self._with_families(_candidate_metadata(shingle_sets), initial_links)
        )
        return initial_links.union(self._verify(self._seats(chunked), shingle_sets))

    def _with_families(self, metadata: DataFrame, links: DataFrame) -> DataFrame:
        """Move each large component (``family``) to its own bucket, to skip comparisons within it.

        A very large near-duplicate cluster is then compared only with texts outside it.
        """
        components = connected_components(links).toDF("key", "family")
        large_components = (
            components.groupBy("family")
            .count()
            .where(F.col("count") >= self.chunk_texts)
        )
        metadata = lookup_join(
            metadata.drop("family"),
            lookup_join(components, large_components, ["family"], "left_semi"),
            ["key"],
        )
        return metadata.withColumn(
            "home", F.when(F.col("family").isNull(), F.col("home"))
        )

    def _chunk(self, metadata: DataFrame) -> tuple[DataFrame, int]:
        """Hash-partition each bucket into chunks, and count the texts in skewed buckets."""
        chunk_fraction = F.greatest(
            F.col("size") / self.chunk_shingles, F.lit(1 / self.chunk_texts)
        )
        buckets = metadata.groupBy("home", "family").agg(
            F.ceil(F.sum(chunk_fraction)).alias("parts")
        )
        chunked = (
            lookup_join(metadata, buckets, ["home", "family"])
            .withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
            .withColumn("chunk", F.xxhash64("home", "family", "part"))
        )
        return materialize_and_count(chunked, F.col("parts") > _SMALL_CHUNK_COUNT)

    def _all_seats(self, shingle_sets: DataFrame) -> DataFrame:
        """Assign texts to cells so that every linked pair is compared in exactly one cell."""
        return self._seats(self._chunk(_candidate_metadata(shingle_sets))[0])

    def _seats(self, chunked: DataFrame) -> DataFrame:
        """Filter groups against each chunk's per-shingle bounds, then assign their texts to cells.

        Whole clusters are checked first, so a group is never paired with its own cluster's chunks.
        """
        group_id = F.xxhash64("size", "prefix").alias("group")
        groups = (
            chunked.groupBy("chunk", "family", "size", "prefix")
            .count()
            .select("*", group_id)
        )
        postings = self._postings(groups)
        candidates = self._passing(postings, postings, ["family"])
        candidates = candidates.where(
            F.coalesce(F.col("family") != F.col("other_family"), F.lit(True))
        )
        group_chunk_pairs = (
            self._passing(candidates.drop("other_texts"), postings, ["family", "chunk"])
            .where(
                (F.col("chunk") != F.col("other_chunk")) | (F.col("other_texts") > 1)
            )
            .select("chunk", "group", F.col("other_chunk").alias("other"))
            .distinct()
        )
        members = chunked.select("key", "chunk", group_id)
        return lookup_join(
            members, group_chunk_pairs, ["chunk", "group"], "inner"
        ).select(
            "key",
            F.least("chunk", "other").alias("left"),
            F.greatest("chunk", "other").alias("right"),
            (F.col("chunk") <= F.col("other")).alias("probes"),
            (F.col("chunk") >= F.col("other")).alias("is_indexed"),
        )

    def _postings(self, groups: DataFrame) -> DataFrame:
        """Return one row per group and prefix shingle. ``rest`` is the inclusive suffix length."""
        ratio = self._ratio
        min_overlap = F.expr(
            f"(size * {ratio.numerator} - 1) DIV {ratio.denominator} + 1"
        )
        postings = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
        suffix_len = min_overlap + F.size("prefix") - 1 - F.col("place")
        return postings.withColumn("rest", suffix_len).drop("prefix", "place")

    def _passing(
        self, probes: DataFrame, postings: DataFrame, partition_cols: list[str]
    ) -> DataFrame:
        """Pair probes with each partition in which their shingle could produce a match.

        The probes must already identify the target value of all but the last of ``partition_cols``.
        """
        aliases = {name: f"other_{name}" for name in partition_cols}
        keys = ["shingle", *aliases.values()]
        aggregations = [
            F.min("size").alias("other_size"),
            F.max("rest").alias("other_rest"),
            F.sum("count").alias("other_texts"),
        ]
        bounds = postings.withColumnsRenamed(aliases).groupBy(keys).agg(*aggregations)
        size_sum = F.col("size") + F.col("other_size")
        is_candidate = cells.meets_threshold(
            F.least("rest", "other_rest"), size_sum, self._ratio
        )
        joined = lookup_join(probes, bounds, keys[:-1], "inner")
        return joined.where(is_candidate).drop("other_size", "other_rest")

    def _verify(
        self,
        assignments: DataFrame,
        shingle_sets: DataFrame,
        cell_fn: Callable[[pa.Table, Fraction], pa.Table] = cells.stars,
        schema: pa.Schema = cells.STAR_EDGES_SCHEMA,
    ) -> DataFrame:
        ratio = self._ratio

        def join_cell(cell: pa.Table) -> pa.Table:
            return cell_fn(cell.sort_by("key").combine_chunks(), ratio)

        candidate_sets = shingle_sets.where(F.col("home").isNotNull()).drop("home")
        grouped = assignments.join(candidate_sets, "key").groupBy("left", "right")
        return grouped.applyInArrow(join_cell, from_arrow_schema(schema))


def _candidate_metadata(shingle_sets: DataFrame) -> DataFrame:
    """Return the texts that may have a match, without their sets and with a null ``family``."""
    metadata = shingle_sets.where(F.col("home").isNotNull()).drop("shared", "copies")
    return metadata.withColumn("family", F.lit(None).cast("binary"))


def _assign_tree_cells(chunked: DataFrame) -> DataFrame:
    """In skewed buckets, group chunk ``n`` only with its children ``2n`` and ``2n + 1``."""
    cell_ids = F.array_distinct(F.array("part", F.shiftright("part", 1)))
    return chunked.where(F.col("parts") > _SMALL_CHUNK_COUNT).select(
        "key",
        F.col("home").alias("left"),
        F.explode(cell_ids).alias("right"),
        F.lit(True).alias("probes"),
        F.lit(True).alias("is_indexed"),
    )
