"""Cluster and deduplicate rows using connected components over their content keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.columns import text_key, temp_column_name
from tillflow.operators.graphs import connected_components
from tillflow.operators.joins import lookup_join
from tillflow.workspace import materialize, materialize_and_count

# Bitmap size in 64-bit words. Only non-zero words are broadcast.
_BITMAP_WORDS = 1 << 21


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the minimum id in each row's connected component.

    Rows with the same ``key`` are duplicates, and ``edges`` connects keys ``a`` and ``b``. A row
    with a null key is a singleton. Also adds ``component``, the minimum key in the component.
    """
    components = connected_components(edges.select("a", "b")).withColumnRenamed(
        "node", "key"
    )
    members = lookup_join(members, components, ["key"])
    members = materialize(
        members.withColumn("component", F.coalesce("component", "key"))
    )
    min_ids = members.filter(F.col("key").isNotNull()).groupBy("component")
    min_ids = min_ids.agg(F.min(id_column).alias("component_id"))
    joined = lookup_join(members, min_ids, ["component"])
    return joined.withColumn("component_id", F.coalesce("component_id", id_column))


def deduplicate_by_component(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the ``docs`` row with the lowest id (nulls last) for each ``component`` in ``members``.

    Rows that don't belong to a component are always kept.
    """

    def build_row_key(key):
        return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", key)

    row_key = temp_column_name()
    keep_flag = temp_column_name()
    row_num = temp_column_name()
    row_counts = members.filter(F.col("key").isNotNull()).groupBy(
        "component", build_row_key("key").alias(row_key)
    )
    row_counts = row_counts.count()
    canonical_rows = row_counts.groupBy("component").agg(F.min(row_key).alias("first"))
    # Materialise only the keys that need deduplicating: rows to drop and repeated canonical rows.
    duplicate_keys, num_repeated_canonical = materialize_and_count(
        lookup_join(row_counts, canonical_rows, ["component"])
        .withColumn(keep_flag, F.col(row_key) == F.col("first"))
        .filter(~F.col(keep_flag) | (F.col("count") > 1))
        .select(row_key, keep_flag),
        F.col(keep_flag),
    )
    docs = docs.withColumn(row_key, build_row_key(text_key()))
    candidates, unmatched = _split_by_bitmap(docs, duplicate_keys, row_key)
    deduplicated = unmatched.union(
        lookup_join(candidates, duplicate_keys, [row_key], "left_anti")
    )
    if num_repeated_canonical:
        # Spark limits each task to one row per key before the shuffle for this window.
        repeated = lookup_join(
            candidates, duplicate_keys.filter(F.col(keep_flag)), [row_key], "left_semi"
        )
        window = Window.partitionBy(row_key).orderBy(
            F.xxhash64(F.struct("*").cast("string"))
        )
        repeated = repeated.withColumn(row_num, F.row_number().over(window)).filter(
            F.col(row_num) == 1
        )
        deduplicated = deduplicated.union(repeated.drop(row_num))
    return deduplicated.drop(row_key)


def _split_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches in ``keys_df`` and definite misses, without shuffling it.

    Only the possible matches need an exact join. The bitmap is a fixed-size Bloom filter, so false
    positives send more rows to that join as it fills up.
    """
    word_column = temp_column_name()
    bits_column = temp_column_name()
    word_index = F.pmod(F.xxhash64(key), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(key))
    bitmap = keys_df.groupBy(word_index.alias(word_column)).agg(
        F.bit_or(bit_mask).alias(bits_column)
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col(word_column), "left")
    is_set = F.zeroifnull(bits_column).bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).drop(word_column, bits_column), joined.filter(
        ~is_set
    ).drop(word_column, bits_column)
