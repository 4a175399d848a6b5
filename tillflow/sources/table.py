"""Versioned Parquet tables with atomic commits.

With plain Parquet, a failed append can leave partial output and a failed overwrite loses the data.
Each change is therefore written to a new directory, then committed by writing a small JSON manifest
that lists the directories in the table::

    <table>/data/stored_write=v2-<id>/[stored_period=2024-01-01/]part-*.parquet
    <table>/commits/2.json

Committed files are never deleted or overwritten, so a DataFrame read from a snapshot stays valid.
Concurrency is optimistic: if two writers start from the same version, only the first can commit.
"""

import copy
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from pathlib import PurePosixPath
from typing import Literal
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructType, TimestampType

from tillflow.functions.times import (
    HOUR,
    Micros,
    Span,
    epoch_hours,
    month_start,
    time_literal,
    time_spans,
    to_wall_clock,
)
from tillflow.operators.columns import align_to_schema, merge_schemas
from tillflow.operators.joins import null_safe_semi_join, null_safe_anti_join
from tillflow.operators.sets import union_all
from tillflow.schemas import INT, TEXT, columns
from tillflow.session import shuffle_partitions
from tillflow.sources.files import Folder
from tillflow.sources.leases import check_leases
from tillflow.workspace import parquet_writer

_WRITE_COLUMN = "stored_write"
_PERIOD_COLUMN = "stored_period"
# Spark can't use Parquet statistics on TIMESTAMP_NTZ, so store the hour for predicate pushdown.
_HOUR_COLUMN = "stored_hour"
_FILE_COLUMN = "stored_file"
LAYOUT_COLUMNS = (_WRITE_COLUMN, _PERIOD_COLUMN, _HOUR_COLUMN, _FILE_COLUMN)

# A write has only a few large output partitions; a high shuffle partition count makes hash
# collisions between them unlikely.
_MIN_WRITE_PARTITIONS = 256
_ALL_TIME = (Span(None, None),)


@dataclass(frozen=True)
class _Part:
    """A directory or file of rows written up to ``version``. Adopted parts are external data."""

    path: str
    version: int
    schema_no: int
    start: Micros | None = None
    end: Micros | None = None
    adopted: bool = False
    packed: bool = False

    def may_hold(self, spans: Sequence[Span]) -> bool:
        """Return whether this part overlaps ``spans``. A part with no period matches any span."""
        return any(
            self.start is None
            or (
                (start is None or start <= self.end)
                and (end is None or self.start <= end)
            )
            for start, end in spans
        )


class Table:
    """A table snapshot, as of when it was opened or last modified through this instance.

    A missing table reads as empty and is created on first write. ``evolving`` enables schema
    evolution: appends may add columns to ``schema`` or widen their types. With a ``time_column``,
    which must be non-null, rows are partitioned by UTC ``period`` and sorted by time, so reads and
    upserts can prune partitions. An existing table keeps its stored schema and layout.

    Writes may pass a ``step``, the monotonically increasing poll number or batch ID. Steps that are
    already committed are skipped, which makes replays after a restart idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        evolving: bool = False,
        time_column: str | None = None,
        period: Literal["month", "day"] = "month",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._evolving = evolving
        self._time_column = time_column
        self._by_month = period == "month"
        self._partition_by = list(partition_by)
        self._commits = Folder(spark, f"{self.path}/commits")
        self._data = Folder(spark, f"{self.path}/data")

        self.version = 0
        self.step: int | None = None
        self.notes: dict = {}
        self._last_rewrite = 0
        self._schemas = [schema]
        self._parts: list[_Part] = []
        self._open(self._latest_version())

    @property
    def schema(self) -> StructType:
        return self._schemas[-1]

    def holds(self, step: int | None) -> bool:
        """Return whether ``step`` or a later step has been committed."""
        return step is not None and self.step is not None and step <= self.step

    def awaits(self, step_column: str) -> Column:
        """Return a predicate matching input rows whose step has not been committed yet."""
        return F.lit(True) if self.step is None else F.col(step_column) > self.step

    def only_grew_since(self, version: int) -> bool:
        """Return whether the table equals snapshot ``version`` plus ``read(since=version)``."""
        return self._last_rewrite <= version

    def newest_period_start(self) -> Micros | None:
        """Return the start of the latest time partition, or None if there is none."""
        return max(
            (part.start for part in self._parts if part.start is not None), default=None
        )

    def as_of(self, version: int) -> "Table":
        """Return the snapshot at ``version``, for time travel reads."""
        snapshot = copy.copy(self)
        snapshot.version, snapshot._parts = 0, []
        snapshot._open(version)
        return snapshot

    def periods_changed_since(self, version: int) -> list[Span] | None:
        """Return the periods whose files changed since ``version``, or None if any could have."""
        changed_parts = set(self._parts) ^ set(self.as_of(version)._parts)
        periods = {Span(part.start, part.end) for part in changed_parts}
        return None if periods & set(_ALL_TIME) else sorted(periods)

    def read(
        self,
        *,
        since: int = 0,
        start: Micros | None = None,
        end: Micros | None = None,
        spans: Sequence[Span] | None = None,
    ) -> DataFrame:
        """Read rows written after version ``since`` with a timestamp in ``[start, end]``.

        Pass ``spans`` instead to read several time ranges, pruning the partitions between them.
        The result may also include older rows unless ``only_grew_since(since)`` is true.
        """
        spans = [Span(start, end)] if spans is None else spans
        return self._scan([part for part in self._parts if part.version > since], spans)

    def adopt(self, path: str) -> None:
        """Register external Parquet files in the table. They are never copied or modified."""
        schemas, schema_no = self._schemas, 0
        if self._evolving:
            file_schema = self.spark.read.parquet(path).schema
            schemas, schema_no = [
                *schemas,
                file_schema,
                merge_schemas(self.schema, file_schema),
            ], len(schemas)
        part = _Part(path, self.version + 1, schema_no, adopted=True, packed=True)
        self._commit([part], schemas=schemas)

    def append(
        self,
        df: DataFrame,
        *,
        step: int | None = None,
        notes: Mapping | None = None,
        approve: Callable[[int], bool] = lambda row_count: True,
    ) -> int:
        """Append ``df``, matching columns by name, and return the number of rows appended.

        ``notes`` are stored as metadata in the same commit. ``approve`` is called with the row
        count before committing; if it returns False or raises, the staged files are deleted. An
        empty batch leaves no directory and is committed only if it has a step or notes to record.
        """
        if self.holds(step):
            return 0
        schema = (
            merge_schemas(self.schema, df.schema) if self._evolving else self.schema
        )
        schemas = self._schemas if schema == self.schema else [*self._schemas, schema]
        parts, row_count = self._write(df, schemas)
        is_approved = False
        try:
            is_approved = approve(row_count)
        finally:
            if parts and not is_approved:
                self._data.remove_own(parts[0].path.split("/")[0])
        if is_approved and (parts or notes or step is not None):
            self._commit(
                parts, schemas=schemas, step=step, notes={**self.notes, **(notes or {})}
            )
        return row_count if is_approved else 0

    def note(self, **notes: object) -> None:
        """Merge ``notes`` into the table metadata without changing any data."""
        self._commit([], notes={**self.notes, **notes})

    def replace(self, df: DataFrame, *, step: int | None = None) -> None:
        """Overwrite the table with ``df`` and clear its ``notes`` metadata."""
        if not self.holds(step):
            self._commit(
                self._write(df, self._schemas)[0], self._parts, step=step, notes={}
            )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        replacing: DataFrame | None = None,
        step: int | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Insert ``df``, replacing existing rows that match on ``keys``.

        If ``replacing`` is given, its keys select the rows to delete instead. Only files with
        matching rows are rewritten, so an insert-only upsert is an append. If ``keys`` includes the
        time column, only the matching time partitions are scanned.
        """
        if self.holds(step):
            return
        deletes_df = df if replacing is None else replacing
        can_prune = self._parts and self._time_column in keys
        spans = time_spans(deletes_df, self._time_column) if can_prune else _ALL_TIME
        affected_parts, matched_files, unmatched_files = self._locate(
            lambda target: null_safe_semi_join(target, deletes_df, keys), spans
        )
        retained_df = null_safe_anti_join(self._scan(matched_files), deletes_df, keys)
        new_parts, _ = self._write(
            retained_df.union(df.select(*self.schema.names)), self._schemas
        )
        self._commit(
            [*unmatched_files, *new_parts],
            affected_parts,
            step=step,
            notes={**self.notes, **(notes or {})},
        )

    def delete(
        self,
        condition: Column,
        *,
        spans: Sequence[Span] = _ALL_TIME,
        notes: dict | None = None,
    ) -> None:
        """Delete rows matching ``condition``, all of which must fall within ``spans``.

        Only files with matching rows are rewritten. ``notes`` replaces the stored metadata.
        """
        affected_parts, matched_files, unmatched_files = self._locate(
            lambda target: target.filter(condition), spans
        )
        if matched_files:
            retained_df = self._scan(matched_files).filter(~condition.eqNullSafe(True))
            self._commit(
                [*unmatched_files, *self._write(retained_df, self._schemas)[0]],
                affected_parts,
                notes=notes,
            )
        elif notes not in (None, self.notes):
            self._commit([], notes=notes)

    def repack(self) -> None:
        """Compact the files written since the last compaction.

        The output is tagged with the pre-compaction version, so incremental readers that are up to
        date see no new rows.
        """
        if uncompacted := [part for part in self._parts if not part.packed]:
            new_parts, _ = self._write(
                self._scan(uncompacted).hint("rebalance"), self._schemas
            )
            compacted = [
                replace(part, version=self.version, packed=True) for part in new_parts
            ]
            self._commit(compacted, uncompacted, same_rows=True)

    def unused_folders(self) -> list[str]:
        """List directories left by failed writes and old versions, for retention cleanup."""
        referenced = {
            part.path.split("/")[0] for part in self._parts if not part.adopted
        }
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in referenced
        ]

    @property
    def _time_type(self) -> DataType:
        return self.schema[self._time_column].dataType

    def _wall_clock(self) -> Column:
        ts = F.col(self._time_column)
        return to_wall_clock(ts) if isinstance(self._time_type, TimestampType) else ts

    def _period_start(self) -> Column:
        ts = self._wall_clock()
        return month_start(ts) if self._by_month else ts.cast("date")

    def _period_bounds(self, partition_dir: str) -> tuple[Micros, Micros]:
        """Return a partition's inclusive time bounds.

        Uses NumPy because feeds send years outside the range of ``datetime``.
        """
        period = np.datetime64(
            partition_dir.partition("=")[2], "M" if self._by_month else "D"
        )
        start, next_start = (
            np.array([period, period + 1], "datetime64[us]").astype(int).tolist()
        )
        return start, next_start - 1

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a directory listing.

        Relies on version numbers being contiguous.
        """
        version, stride = 0, 1
        while stride:
            if self._commits.exists(f"{version + stride}.json"):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def _open(self, version: int) -> None:
        if version:
            self._take_over(
                version, json.loads(self._commits.read_text(f"{version}.json"))
            )

    def _full_path(self, part: _Part) -> str:
        return part.path if part.adopted else f"{self._data.path}/{part.path}"

    def _scan(
        self,
        parts: Sequence[_Part],
        spans: Sequence[Span] = _ALL_TIME,
        with_file: bool = False,
    ) -> DataFrame:
        output_schema = (
            columns(self.schema, **{_FILE_COLUMN: TEXT}) if with_file else self.schema
        )
        path_groups = defaultdict(list)
        for part in parts:
            if part.may_hold(spans):
                path_groups[part.schema_no, part.adopted].append(self._full_path(part))
        if not path_groups:
            # The optimizer detects this empty relation and prunes joins and unions that use it.
            return align_to_schema(
                self.spark.sql("SELECT 1 WHERE false"), output_schema
            )
        scans = []
        for (schema_no, is_external), paths in path_groups.items():
            schema = _drop_null_type_fields(self._schemas[schema_no])
            if is_external:
                df = self.spark.read.schema(schema).parquet(*paths)
            else:
                reader = self.spark.read.schema(columns(schema, **{_HOUR_COLUMN: INT}))
                df = reader.option("basePath", self._data.path).parquet(*paths)
                df = _filter_by_spans(
                    df, _HOUR_COLUMN, spans, lambda ts: F.lit(ts // HOUR)
                )
            if with_file:
                df = df.withColumn(
                    _FILE_COLUMN, df.metadataColumn("_metadata")["file_path"]
                )
            scans.append(align_to_schema(df, output_schema))
        return _filter_by_spans(
            union_all(scans), self._time_column, spans, self._time_literal
        )

    def _locate(
        self, filter_rows: Callable[[DataFrame], DataFrame], spans: Sequence[Span]
    ) -> tuple[list[_Part], list[_Part], list[_Part]]:
        """Return the parts matched by ``filter_rows``, and their matched and unmatched files."""
        affected_parts = []
        matched_files = []
        unmatched_files = []
        if not (candidates := [part for part in self._parts if part.may_hold(spans)]):
            return affected_parts, matched_files, unmatched_files
        matches_df = filter_rows(self._scan(candidates, spans, with_file=True)).select(
            _FILE_COLUMN
        )
        matched_paths = {
            _strip_scheme_and_authority(unquote(file))
            for (file,) in matches_df.distinct().collect()
        }
        affected_paths = {
            str(parent)
            for file in matched_paths
            for parent in PurePosixPath(file).parents
        } | matched_paths
        for part in candidates:
            location = Folder(self.spark, self._full_path(part))
            if (
                _strip_scheme_and_authority(root := location.qualified_path())
                in affected_paths
            ):
                affected_parts.append(part)
                for file in location.data_files():
                    file_part = replace(part, path=part.path + file.removeprefix(root))
                    (
                        matched_files
                        if _strip_scheme_and_authority(file) in matched_paths
                        else unmatched_files
                    ).append(file_part)
        return affected_parts, matched_files, unmatched_files

    def _time_literal(self, ts: Micros) -> Column:
        return time_literal(ts, self._time_type)

    def _write(
        self, df: DataFrame, schemas: Sequence[StructType]
    ) -> tuple[list[_Part], int]:
        """Stage ``df`` in a new, uncommitted directory using the last of ``schemas``.

        Returns the written parts and the row count. An empty write leaves no directory.
        """
        if not self._evolving:
            df = df.select(*self.schema.names)
        df = align_to_schema(df, _drop_null_type_fields(schemas[-1]))
        version = self.version + 1
        schema_no = len(schemas) - 1
        write_dir = f"{_WRITE_COLUMN}=v{version}-{uuid.uuid4().hex}"
        partition_cols = self._partition_by
        observation = Observation()
        if self._time_column:
            partition_cols = [_PERIOD_COLUMN, *partition_cols]
            df = self._arranged(df, partition_cols)
        df = df.observe(observation, F.count("*").alias("rows"))
        parquet_writer(df).partitionBy(*partition_cols).parquet(
            f"{self._data.path}/{write_dir}"
        )
        if not (row_count := observation.get["rows"]):
            self._data.remove_own(write_dir)
            return [], 0
        if not self._time_column:
            return [_Part(write_dir, version, schema_no)], row_count
        return [
            _Part(
                f"{write_dir}/{period}",
                version,
                schema_no,
                *self._period_bounds(period),
            )
            for period in self._data.names(write_dir)
        ], row_count

    def _arranged(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Add the period and hour columns, and rebalance and sort ``df`` for writing.

        Rebalancing splits large periods across tasks and coalesces small ones.
        """
        ts = self._wall_clock()
        num_partitions = max(shuffle_partitions(self.spark), _MIN_WRITE_PARTITIONS)
        return (
            df.withColumn(_PERIOD_COLUMN, self._period_start())
            .hint("rebalance", num_partitions, *partition_cols)
            .sortWithinPartitions(*partition_cols, self._time_column)
            .withColumn(_HOUR_COLUMN, epoch_hours(ts))
        )

    def _commit(
        self,
        added_parts: Sequence[_Part],
        removed_parts: Sequence[_Part] = (),
        *,
        schemas: list[StructType] | None = None,
        step: int | None = None,
        notes: dict | None = None,
        same_rows: bool = False,
    ) -> None:
        """Commit the next version. Omitted values carry over from the current version."""
        check_leases(self.path)
        version = self.version + 1
        removed = set(removed_parts)
        last_rewrite = self._last_rewrite
        if removed:
            last_rewrite = self.version if same_rows else version
        commit = {
            "step": self.step if step is None else step,
            "notes": self.notes if notes is None else notes,
            "last_rewrite": last_rewrite,
            "layout": [
                self._evolving,
                self._time_column,
                self._by_month,
                self._partition_by,
            ],
            "schemas": [schema.jsonValue() for schema in schemas or self._schemas],
            "parts": [
                asdict(part)
                for part in (*self._parts, *added_parts)
                if part not in removed
            ],
        }
        self._commits.create_text(f"{version}.json", json.dumps(commit))
        self._take_over(version, commit)

    def _take_over(self, version: int, commit: Mapping) -> None:
        self.version, self.step, self.notes = version, commit["step"], commit["notes"]
        self._last_rewrite = commit["last_rewrite"]
        if layout := commit.get("layout"):
            self._evolving, self._time_column, self._by_month, self._partition_by = (
                layout
            )
        self._schemas = [StructType.fromJson(schema) for schema in commit["schemas"]]
        self._parts = [_Part(**part) for part in commit["parts"]]


def _drop_null_type_fields(schema: StructType) -> StructType:
    """Drop ``NullType`` fields: these all-null columns have no type yet and aren't written."""
    return StructType(
        [field for field in schema if not isinstance(field.dataType, NullType)]
    )


def _strip_scheme_and_authority(uri: str) -> str:
    """Strip the URI scheme and authority, which Spark and Hadoop format differently."""
    return re.sub(r"^\w+:(//[^/]*)?", "", uri)


def _filter_by_spans(
    df: DataFrame,
    column: str,
    spans: Sequence[Span],
    to_literal: Callable[[Micros], Column],
) -> DataFrame:
    def build_predicate(ranges: Sequence[Span]) -> Column:
        if len(ranges) > 1:
            return build_predicate(ranges[: len(ranges) // 2]) | build_predicate(
                ranges[len(ranges) // 2 :]
            )
        [(start, end)] = ranges
        start_filter = (
            F.lit(True) if start is None else F.col(column) >= to_literal(start)
        )
        return (
            start_filter
            if end is None
            else start_filter & (F.col(column) <= to_literal(end))
        )

    return df if tuple(spans) == _ALL_TIME else df.filter(build_predicate(spans))
