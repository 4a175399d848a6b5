"""Repartitioning that scales the task count with the input size.

Spark uses the session's partition count for every shuffle and coalesces partitions by compressed
size. A sort or aggregation that holds about one entry per row therefore needs more memory per task
as the table grows. These helpers increase the number of tasks instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillflow.session import shuffle_partitions
from tillflow.sources.files import input_bytes

# Parquet rows expand to about 20 times their on-disk size when sorted or grouped.
INPUT_BYTES_PER_TASK = 8 << 20


def estimate_task_count(rows: DataFrame) -> int | None:
    """Estimate the task count from input file size, or return None if Spark's default suffices."""
    spark = rows.sparkSession
    tasks = math.ceil(input_bytes(rows) / INPUT_BYTES_PER_TASK)
    default_tasks = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return tasks if tasks > default_tasks else None


def spread(rows: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, if given, before a window or aggregation.

    This replaces that operation's own shuffle, so all rows of a key go to one task without
    map-side aggregation.
    """
    return rows.repartition(tasks, *keys) if tasks else rows
