"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.session import apply_required_settings, runs_on_one_machine
from tillflow.sources.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    If it is unset, single-machine sessions fall back to a temporary directory and others raise.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Unlike a checkpoint, Parquet provides accurate size statistics and supports column pruning.
    A job's result may depend on the files, so they are kept until the Spark application ends.
    """
    scratch = ScratchSpace(rows.sparkSession)
    materialized_df = scratch.materialize(rows)
    scratch.clear_at_exit()
    return materialized_df


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same job."""
    return IterationState(rows.sparkSession).advance(rows, condition)


class ScratchSpace:
    """Context manager that stores intermediate results in the shared directory until exit.

    Recurring loads and streams use one per run to avoid leaking temporary files.
    """

    def __init__(self, spark: SparkSession):
        self._shared = Folder(spark, get_shared_dir(spark))
        self._own_names: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.clear()

    def clear(self) -> None:
        """Delete all paths allocated by this instance."""
        while self._own_names:
            self._shared.remove_own(self._own_names.pop())

    def clear_at_exit(self) -> None:
        """Register the paths allocated so far for deletion when the Spark application ends."""
        for name in self._own_names:
            self._shared.remove_own_at_exit(name)

    def new_path(self) -> str:
        """Return a unique output path and track it for cleanup."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._own_names.append(name)
        return f"{self._shared.path}/{name}"

    def materialize(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as Parquet and read them back to avoid recomputation."""
        path = self.new_path()
        parquet_writer(rows).partitionBy(*partition_by).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationState:
    """State of an iterative job. Each iteration's output is deleted once the next is written."""

    def __init__(self, spark: SparkSession):
        self._last_pass = ScratchSpace(spark)

    def advance(self, rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Materialize the next state and return it with the count of rows matching ``condition``."""
        observation = Observation()
        scratch = ScratchSpace(rows.sparkSession)
        state_df = scratch.materialize(
            rows.observe(observation, F.count_if(condition).alias("n"))
        )
        scratch.clear_at_exit()
        self._last_pass.clear()
        self._last_pass = scratch
        return state_df, observation.get["n"]


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for a new directory, with the ``_SUCCESS`` marker disabled.

    The marker is unnecessary because readers only learn the path after the write completes.
    """
    apply_required_settings(rows.sparkSession)
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``rows`` in the shared directory."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for reuse within the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query ends instead of waiting for garbage collection.

    Use for queries whose results are written to storage, so the shuffle files are never reused.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
