"""Find strings at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import lookup_join
from tillflow.workspace import materialize

_MIN_BLOCK_LENGTH = 8


def find_one_edit_pairs(names: DataFrame) -> DataFrame:
    """Return all pairs ``name_a < name_b`` at edit distance 1.

    The input ``name`` values must be distinct and non-empty.

    Each name generates one wildcard pattern per code point substitution and one per insertion
    position. Two names are one edit apart exactly when a substitution pattern of one is also a
    pattern of the other. Joining on hashed patterns therefore yields the matches directly, with no
    candidate set to filter, however many names share a prefix or suffix.
    """
    keyed = names.select(F.xxhash64("name").alias("name_key"), "name")
    patterns = materialize(_build_wildcard_patterns(_find_candidate_blocks(keyed)))
    substitutions = patterns.filter("gap = 0").select(
        "pattern", F.col("name_key").alias("other")
    )
    matches = (
        patterns.join(substitutions, "pattern")
        .filter(F.col("name_key") != F.col("other"))
        .select(
            F.least("name_key", "other").alias("x"),
            F.greatest("name_key", "other").alias("y"),
        )
        .distinct()
    )
    name_pairs = lookup_join(
        lookup_join(matches, keyed.toDF("x", "one"), ["x"]),
        keyed.toDF("y", "two"),
        ["y"],
    )
    not_a_hash_collision = F.levenshtein("one", "two", threshold=1) == 1
    return name_pairs.filter(not_a_hash_collision).select(
        F.least("one", "two").alias("name_a"), F.greatest("one", "two").alias("name_b")
    )


def _find_candidate_blocks(names: DataFrame) -> DataFrame:
    """Return each name's pattern blocks whose surrounding prefix and suffix match another name's.

    Only these blocks can contain an edit, which avoids hashing long names once per code point.
    ``gap`` is 1 for insertion patterns, which are one code point longer than their name.
    """
    gap = F.col("gap")
    size = F.col("size")
    start = F.col("start")
    block_length = F.greatest(F.lit(_MIN_BLOCK_LENGTH), F.sqrt(size).cast("int"))
    substring_length = F.least(block_length, size - start) - gap
    prefix = F.left("name", start)
    suffix = F.substr("name", start + substring_length + 1)
    blocks = (
        names.withColumn("gap", F.explode(F.lit([0, 1])))
        .withColumn("size", F.length("name") + gap)
        .withColumn("start", F.explode(F.sequence(F.lit(0), size - 1, block_length)))
        .select(
            "name_key",
            "gap",
            F.substr("name", start + 1, substring_length).alias("block"),
            F.xxhash64(size, start, prefix, suffix).alias("outside"),
        )
    )
    context_counts = blocks.groupBy("outside").agg(
        F.count("*").alias("names"), F.min("gap").alias("gap")
    )
    shared_contexts = context_counts.filter((F.col("names") > 1) & (gap == 0)).select(
        "outside"
    )
    return lookup_join(blocks, shared_contexts, ["outside"], "left_semi")


def _build_wildcard_patterns(blocks: DataFrame) -> DataFrame:
    gap, position = F.col("gap"), F.col("place")
    literal_chars = F.concat(
        F.left("block", position), F.substr("block", position + 2 - gap)
    )
    positions = F.explode(F.sequence(F.lit(0), F.length("block") + gap - 1))
    return blocks.withColumn("place", positions).select(
        "name_key",
        "gap",
        F.xxhash64("outside", position, literal_chars).alias("pattern"),
    )
