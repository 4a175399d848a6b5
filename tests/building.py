"""Helpers for building small test inputs. All ids, names and amounts in the tests are synthetic."""

import json
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.schemas import INPUT_SCHEMAS

_page_ids = count(1)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_naive_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def body(records: list, has_next: bool = False) -> str:
    return json.dumps({"data": records, "meta": {"hasNextPage": has_next}})


def page(
    source_name: str, text: str, poll_no=1, page_no=1, endpoint_id=1, failed=()
) -> dict:
    return {
        "page_id": next(_page_ids),
        "source_name": source_name,
        "poll_no": poll_no,
        "endpoint_id": endpoint_id,
        "page_no": page_no,
        "fetched_at": utc("2025-01-01"),
        "failed_requests": [{"http_status": s, "retry_after": r} for s, r in failed],
        "body": text,
    }


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any job that reads a row."""
    return df.where(F.assert_true(F.rand() > 2).isNull())
