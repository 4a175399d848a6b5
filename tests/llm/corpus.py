"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.sources.inputs import create_small_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key block count size score spans chunk home part component overlap position shard"
)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from rows and a DDL schema."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema)).repartition(
        3
    )


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a documents DataFrame. Ids default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    return table(spark, zip(ids, texts, strict=True), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CLASHING_COLUMNS.split(), "a.b c"]}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.toArrow().to_pylist()}


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstuéß"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` random word substitutions."""
    tokens = text.split(" ")
    for word in words(rng, n_edits):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def reference_component_ids(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
