"""Column expressions for documents, and helpers for applying Arrow functions to a column."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.arrays import batch_slices

# Approximate batch size for array code, to bound its memory use. A longer text is passed whole.
BATCH_BYTES = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def content_key(content: Column) -> Column:
    """Return a 16-byte key for a string or binary value: the first half of its SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def text_key() -> Column:
    """Return the ``key`` column used to join per-text results back to their documents."""
    return content_key(text_or_empty()).alias("key")


def is_held_out() -> Column:
    """Return whether a row is in the third held out from all training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def build_arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    """Build a table with exactly this schema from lists, NumPy arrays or Arrow arrays."""
    return pa.Table.from_arrays(list(columns), schema=schema)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches sent to Python, since both sides buffer several."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 * BATCH_BYTES))


def annotate(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: pa.Schema,
    source: Column | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each batch of ``source``.

    The source defaults to ``text``, with nulls as empty strings and invalid UTF-8 as U+FFFD. Only
    the source leaves the JVM, and there is no shuffle. Columns with the same names are replaced.
    """

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for batch in iter_batches(values):
                yield from build_arrow_table(
                    compute(batch), schema
                ).to_struct_array().chunks

    limit_arrow_batches(df.sparkSession)
    # Mark as nondeterministic so that filtering on a new column doesn't evaluate the UDF twice.
    compute_udf = F.arrow_udf(
        compute_batches, from_arrow_schema(schema)
    ).asNondeterministic()
    result_col = temp_column_name()
    return (
        df.withColumn(
            result_col, compute_udf(valid_text() if source is None else source)
        )
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def valid_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced, so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def iter_batches(values: pa.Array) -> Iterator[pa.Array]:
    """Split strings, lists or structs with a leading string into batches of ~``BATCH_BYTES``."""
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_list(payload.type) else pc.binary_length
    )
    sizes = length_fn(payload).fill_null(0).to_numpy()
    return (values[batch_slice] for batch_slice in batch_slices(sizes, BATCH_BYTES))
