"""Five-stage pipeline that turns raw documents into token ids for training.

    spark-submit corpus_pipeline.py <data directory> <output directory>

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is written to Parquet and read back, so losing an executor recomputes at most one stage.
All stages accept empty tables and nulls in any column, and pass extra columns through.
"""

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import bpe
from tillflow.llm.columns import temp_column_name, valid_text
from tillflow.llm.decontamination import decontaminate
from tillflow.llm.jaccard_join import JaccardJoin
from tillflow.llm.language_id import filter_by_language_fit, learn_profiles
from tillflow.llm.queries import read_table
from tillflow.llm.secret_scan import redact_secrets
from tillflow.session import build_session
from tillflow.workspace import IterationState

log = logging.getLogger("tillflow.corpus")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column.

    Matching uses the text, so a document with a null or incorrect ``lang`` can still be kept.
    """
    return filter_by_language_fit(docs, learn_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Documents are linked if their 5-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are reduced to one.
    """
    return JaccardJoin(words=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Documents without secrets are unchanged."""
    original_hash_col = temp_column_name()
    masked_df = redact_secrets(docs.withColumn(original_hash_col, F.xxhash64("text")))
    is_changed = F.col(original_hash_col) != F.xxhash64("text")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Null text yields no tokens. Input columns with these names are overwritten, and an input
    column named ``decoded`` is dropped.
    """
    encoded_df = bpe.encode_and_decode(docs, bpe.Tokenizer(bpe.read_ranks()))
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == valid_text().cast("binary"),
    }
    return encoded_df.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output replaces the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState(spark)
    for name, stage in STAGES:
        docs, doc_count = state.advance(stage(spark, docs, sf_dir), F.lit(True))
        log.info("%s kept %d documents", name, doc_count)
    return docs


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(build_session(), data_folder).write.parquet(output_folder)
