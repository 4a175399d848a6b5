"""Queries that run each operator on a full table in a data directory and summarize the output.

Texts, token IDs and spans are reported as counts and digests so that runs are cheap to compare.
Call the operators directly for the full output.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import bpe, secret_scan, sharding, warc
from tillflow.llm.columns import is_held_out, text_key, text_or_empty
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.embedding_dedup import near_duplicate_vectors
from tillflow.llm.jaccard_join import JaccardJoin
from tillflow.llm.language_id import identify_language, learn_profiles
from tillflow.llm.suffix_dedup import remove_duplicate_substrings_by_text
from tillflow.llm.toxicity import fit_toxicity, score_toxicity
from tillflow.operators.joins import lookup_join
from tillflow.sources.inputs import input_path
from tillflow.workspace import make_temp_path


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, selecting the given columns (all by default)."""
    return spark.read.parquet(input_path(data_dir, table_name)).select(*columns or "*")


def load_sql_statement(query_name: str) -> str:
    """Load the reference DuckDB SQL that defines the expected output of the named query."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    digests = remove_duplicate_substrings_by_text(docs, length=200).select(
        "key",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return lookup_join(docs.select("doc_id", text_key()), digests, ["key"]).drop("key")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.9, its cluster and its keep flag."""
    embeddings = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return near_duplicate_vectors(embeddings, threshold=0.9)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and spans, training on all but the held-out third."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    train_labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").filter(
        ~is_held_out()
    )
    return score_toxicity(docs, fit_toxicity(docs, train_labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        _format_structs(F.col("toxic_spans"), "start", "end").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    overlap_df = find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    )
    return overlap_df.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, plus counts and a digest of the base rule findings.

    ``value_spans`` lists the same findings, excluding the leading keyword of each assignment.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = list(secret_scan.BASE_RULES)
    return secret_scan.scan_secrets(docs).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            _format_structs(filter_by_kind(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs(F.col("secrets"), "kind", "start", "end").alias("spans"),
        _format_structs(F.col("secrets"), "kind", "value_start", "end").alias(
            "value_spans"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training the profiles on all but the held-out third."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    profiles = learn_profiles(docs.filter(~is_held_out()))
    predictions = identify_language(docs.drop("lang"), profiles)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return JaccardJoin(words=4, threshold=0.85).classes(docs)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared directory, then read back and summarize each record."""
    path = make_temp_path(spark, "archives")
    warc.archive_pages(
        read_table(spark, data_dir, "pages"), path, least_revisit_bytes=0
    )
    is_capture = F.col("record_type").isin("response", "revisit")
    id_headers = f"{warc.PAGE_ID_HEADER},{warc.ORIGINAL_PAGE_ID_HEADER}"
    records = warc.read_warc(spark, path, where=is_capture, headers=id_headers)

    def select_by_record_type(computed: Column, declared: Column) -> Column:
        return F.when(F.col("record_type") == "response", computed).otherwise(declared)

    declared_bytes = F.col("http_headers")["content-length"].cast("long")
    declared_digest = F.substring_index("payload_digest", ":", -1)
    digest = select_by_record_type(warc.base32_sha1(F.col("payload")), declared_digest)
    return records.select(
        F.col("page_id").cast("long"),
        select_by_record_type(F.length("payload"), declared_bytes).alias(
            "payload_bytes"
        ),
        digest.alias("payload_digest"),
        "record_type",
        F.col("refers_to_page_id").cast("long").alias("refers_to"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return bpe.encode_and_decode(docs, bpe.Tokenizer(bpe.read_ranks())).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and position (``slot``) across 8 shards balanced by bytes.

    Assignment uses the stored slot map rather than the ID, so ``grown_shard`` cannot be predicted
    and is always null.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    store = sharding.SlotMapStore(spark, make_temp_path(spark, "slot-maps"))
    sharded_df = sharding.assign_shards(docs, store.rebalance(docs, shards=8)).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return sharding.add_shard_positions(sharded_df).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, joining fields with colons."""
    formatted = F.transform(
        structs, lambda item: F.concat_ws(":", *(item[name] for name in fields))
    )
    return F.array_join(formatted, ",")
