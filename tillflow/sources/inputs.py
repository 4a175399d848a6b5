"""Readers for input tables.

A data directory stores each table as a Parquet file or directory named ``<name>.parquet``.
Read-only jobs also accept a warehouse root, in which case each poll is treated as a batch.
"""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.functions.times import Micros
from tillflow.operators.columns import align_to_schema
from tillflow.operators.incremental import get_feed_watermarks
from tillflow.operators.sets import union_all
from tillflow.schemas import FEEDS, INPUT_SCHEMAS
from tillflow.session import apply_required_settings
from tillflow.sources.files import Folder
from tillflow.sources.table import Table


def input_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and align it to its declared schema."""
    apply_required_settings(spark)
    schema = INPUT_SCHEMAS[table_name]
    if not _is_warehouse_table(spark, data_dir, table_name):
        return align_to_schema(
            spark.read.schema(schema).parquet(input_path(data_dir, table_name)), schema
        )
    df = read_all_columns(spark, data_dir, table_name)
    if batch_cols := [
        column for column in ("batch_no", "poll_no") if column in df.columns
    ]:
        df = df.withColumn("batch_no", F.coalesce(*batch_cols, F.lit(0)))
    return align_to_schema(df, schema)


def read_all_columns(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with all of its stored columns."""
    if _is_warehouse_table(spark, data_dir, table_name):
        return Table(
            spark, f"{data_dir}/{table_name}", INPUT_SCHEMAS[table_name]
        ).read()
    return spark.read.parquet(input_path(data_dir, table_name))


def _is_warehouse_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Detect a warehouse by its watermark table. ``feed_pages`` is always plain Parquet."""
    return table_name != "feed_pages" and Folder(spark, str(data_dir)).exists(
        "etl_watermark/commits"
    )


def read_watermarks(spark: SparkSession, data_dir: str) -> dict[str, Micros]:
    """Return the stored watermark for each feed, defaulting to 1970-01-01."""
    return get_feed_watermarks(
        read_input(spark, data_dir, "etl_watermark"), [feed.name for feed in FEEDS]
    )


def read_input_stream(
    spark: SparkSession, data_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = re.sub(r"t$", "[t]", input_path(data_dir, table_name))
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .options(**options)
        .parquet(glob_pattern)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of config or metadata rows; timestamps may be epoch microseconds."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_load_numbers(column: str, *dfs: DataFrame) -> list[int]:
    """Collect the distinct poll or batch numbers in ``dfs`` (one per load), in ascending order."""
    load_numbers = union_all(df.select(column) for df in dfs).distinct()
    return sorted(row[0] for row in load_numbers.collect())
