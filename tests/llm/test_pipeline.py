"""Tests for the corpus pipeline using injected test documents. The credential here is fake."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_near_duplicate,
    random_text,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(0)
CLEAN_TEXTS = [random_text(RNG, 120) for _ in range(20)] + [random_text(RNG, 60_000)]
BENCHMARK_QUESTION = random_text(RNG, 14)
TEXT_WITH_SECRET = f"{random_text(RNG, 50)} password = 'x7!pQ#r2'"
INJECTED_DOCS = [
    (100, None),
    (101, ""),
    (102, "12345 678"),
    (103, "漢字だけの文書"),
    (200, CLEAN_TEXTS[0]),
    (201, make_near_duplicate(RNG, CLEAN_TEXTS[1], 1)),
    (2, CLEAN_TEXTS[2]),
    (300, f"{random_text(RNG, 80)} {BENCHMARK_QUESTION}"),
    (400, TEXT_WITH_SECRET),
]


def write_corpus_dir(spark, data_dir, rows):
    docs = with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = table(
        spark, [(1, BENCHMARK_QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (*row, "xx", "web", len(row[1] or ""))
        for row in [*enumerate(CLEAN_TEXTS), *INJECTED_DOCS]
    ]
    rows.append((None, random_text(RNG, 90), None, None, None))
    return write_corpus_dir(spark, tmp_path_factory.mktemp("corpus"), rows)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", [100, 101, 102, 103]),
        ("near_duplicates", [2, 200, 201]),
        ("decontamination", [300]),
    ],
)
def test_filter_stage_drops_expected_rows_and_preserves_others(
    spark, folder, stage, dropped
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    missing_rows = docs.collect()
    for row in filtered_df.collect():
        missing_rows.remove(row)
    assert sorted(row.doc_id for row in missing_rows) == dropped
    assert filtered_df.dtypes == docs.dtypes


def test_masking_changes_only_documents_with_secrets(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    masked_df = corpus_pipeline.mask_secrets(spark, docs, folder)
    [changed_row] = set(masked_df.collect()) - set(docs.collect())
    assert changed_row.text == TEXT_WITH_SECRET.replace("x7!pQ#r2", "[SECRET]")
    assert changed_row.n_chars == len(changed_row.text)
    assert (masked_df.dtypes, masked_df.count()) == (docs.dtypes, docs.count())


def test_tokenize_handles_null_and_empty_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert all(row.round_trips and bool(row.n_tokens) == bool(row.text) for row in rows)


def test_pipeline_end_to_end(spark, folder):
    rows = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [None, *range(len(CLEAN_TEXTS)), 400]
    assert rows[-1].text.endswith("'[SECRET]'")
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, [])).count() == 0
    )
