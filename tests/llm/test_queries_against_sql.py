"""Tests that corpus queries expressible in SQL match their DuckDB reference results."""

import duckdb
import pytest

from tests.comparing import assert_same_result
from tillflow.llm import queries


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_classes]
)
def test_matches_reference_sql_on_sample_documents(spark, small_data, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_data}/{name}.parquet'"
            )
        expected = connection.sql(
            queries.load_sql_statement(query.__name__)
        ).to_arrow_table()
    assert_same_result(query(spark, small_data), expected)
