"""Tests for the physical plan properties that the corpus operators need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tillflow.llm import queries
from tillflow.llm.blocks import TextBlocks, choose_block_bytes
from tillflow.llm.decontamination import decontaminate


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.benchmark_overlap,
        queries.secret_findings,
        queries.document_languages,
        queries.encoded_documents,
    ],
)
def test_scan_query_has_one_udf_evaluation_and_no_shuffle(spark, data_root, query):
    plan = final_plan(query(spark, str(data_root / "sf0.001")))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_decontamination_filter_evaluates_udf_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tables = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    assert final_plan(decontaminate(*tables)).count("ArrowEvalPython") == 1


def test_repeated_passages_reuses_one_exchange_across_three_passes(spark, data_root):
    plan = final_plan(queries.repeated_passages(spark, str(data_root / "sf0.001")))
    assert len(re.findall(r"ReusedExchange \[[^]]*text#", plan)) == 2


def test_heavily_duplicated_text_is_shuffled_once(spark):
    docs = documents(spark, ["the same"] * 1_000 + [f"text {n}" for n in range(2_000)])
    shuffled_df = TextBlocks(docs, block_bytes=10_000)._texts
    assert shuffled_df.agg(F.count("*"), F.max("count")).first() == (2_001, 1_000)


@pytest.mark.parametrize(
    ("corpus_gib", "block_mib"),
    [(0, 4), (256, 4), (1 << 10, 8), (64 << 10, 64), (1 << 20, 64)],
)
def test_block_size_scales_with_sqrt_of_corpus_size_within_bounds(
    corpus_gib, block_mib
):
    assert choose_block_bytes(corpus_gib << 30) == block_mib << 20
