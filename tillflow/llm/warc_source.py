"""The ``warc`` format for ``spark.read`` and ``DataFrame.write``, as a Python data source."""

import io
import operator
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.http_codings import decode_body
from tillflow.llm.warc_format import (
    HEADER_COLUMNS,
    HTTP_COLUMNS,
    encode_record,
    find_record_start,
    gzip_member,
    read_records,
)

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "media_type": pa.string(),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

# Crawlers roll over files at about 1 GB, so their output is not split by default.
_SPLIT_BYTES = 2 << 30
_BUFFER_BYTES = 4 << 20
_BYTES_PER_RECORD = 2 << 10
_NULL_SAFE_FILTERS = (api.IsNull, api.IsNotNull, api.EqualNullSafe)
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcSource(api.DataSource):
    """Data source for a WARC file or directory on any filesystem that Arrow supports.

    Reads return the columns of ``RECORD_SCHEMA``, with lowercase header names. Options:
    ``partitionBytes`` (input bytes per task, default 32 MiB), ``payload`` (``false`` skips reading
    payloads) and ``headers`` (extra headers to expose as columns with filter pushdown:
    ``WARC-IP-Address,Page-ID`` adds ``warc_ip_address`` and ``page_id``). A corrupt archive fails
    the read with an error that names the file.

    Payloads are returned as stored. If ``decodeBytes`` is above 0, chunked and compressed HTTP
    bodies are decoded. A body that fails to decode, or would decompress beyond that size, is
    returned as stored, with the reason in the extra ``decode_error`` column.

    A file larger than ``splitBytes`` (default 2 GiB) is split across tasks at record boundaries,
    unless it is compressed as a single stream. If a split boundary falls inside a payload that is
    itself an archive, the read fails rather than return the nested records. Increase
    ``splitBytes`` to avoid this.

    Spark 4.1 caches the filters last pushed down to a Python source and applies them to every scan
    of the same ``load()``. Call ``load()`` per filter, or use ``read_warc``, which prevents this.

    Writes take ``headers`` (map) and ``block`` (binary) columns and are append-only. Options:
    ``fileBytes`` (file rollover size, default 128 MiB) and ``gzipLevel`` (default 3; 0 writes
    uncompressed files).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(self.reader(None).schema)

    def reader(self, schema: StructType | None) -> "WarcReader":
        extra_headers = (
            self.options.get("headers", "").lower().replace(",", " ").split()
        )
        return WarcReader(
            self.options["path"],
            int(self.options.get("partitionBytes", 32 << 20)),
            self.options.get("payload", "true").lower() == "true",
            {name.replace("-", "_"): name for name in extra_headers},
            split_bytes=int(self.options.get("splitBytes", _SPLIT_BYTES)),
            decode_bytes=int(self.options.get("decodeBytes", 0)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or name a new folder"
            )
        return WarcWriter(
            self.options["path"],
            int(self.options.get("fileBytes", 128 << 20)),
            int(self.options.get("gzipLevel", 3)),
        )


@dataclass
class Split:
    """A byte range of a file, read from its first record boundary up to the next split's."""

    path: str
    start: int
    end: int

    def of(self, file: pa.NativeFile) -> io.BufferedIOBase:
        """Return a stream over this split's records in ``file``."""
        start = find_record_start(file, self.start, self.end) if self.start else 0
        if start is None:
            return io.BytesIO()
        end = find_record_start(file, self.end, file.size()) or file.size()
        file.seek(start)
        return io.BufferedReader(_BoundedReader(file, end), _BUFFER_BYTES)


class _BoundedReader(io.RawIOBase):
    """A file wrapper that reports EOF at offset ``end``."""

    def __init__(self, file: pa.NativeFile, end: int):
        self._file, self._end = file, end

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = (0, self._file.tell(), self._end)[whence]
        return self._file.seek(min(origin + offset, self._end))

    def readinto(self, buffer: memoryview) -> int:
        return self._file.readinto(memoryview(buffer)[: self._end - self._file.tell()])


@dataclass
class WarcReader(api.DataSourceReader):
    """Packs file splits into partitions and applies pushed-down filters to record headers."""

    path: str
    partition_bytes: int
    with_payload: bool
    further_headers: dict[str, str] = field(default_factory=dict)
    pushed: tuple[api.Filter, ...] = ()
    split_bytes: int = _SPLIT_BYTES
    decode_bytes: int = 0

    def __post_init__(self):
        if self.split_bytes < 1 or self.decode_bytes < 0:
            raise ValueError(
                "splitBytes must be positive, and decodeBytes not negative"
            )

    @property
    def schema(self) -> pa.Schema:
        extra_columns = [
            *self.further_headers,
            *(["decode_error"] if self.decode_bytes else []),
        ]
        return pa.schema(
            [*RECORD_SCHEMA, *((name, pa.string()) for name in extra_columns)]
        )

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self.pushed = tuple(filter(self._is_on_headers, filters))
        return [
            condition for condition in filters if not self._is_on_headers(condition)
        ]

    def _is_on_headers(self, condition: api.Filter) -> bool:
        columns = (
            *HEADER_COLUMNS,
            *self.further_headers,
            "content_length",
            *HTTP_COLUMNS,
        )
        return _get_filter_column(condition) in columns

    def partitions(self) -> list[api.InputPartition]:
        split_groups, size = [[]], 0
        for file in sorted(
            _list_archives(self.path), key=lambda file: (-file.size, file.path)
        ):
            for start in range(0, file.size, self.split_bytes):
                end = min(start + self.split_bytes, file.size)
                if split_groups[-1] and size + end - start > self.partition_bytes:
                    split_groups.append([])
                    size = 0
                split_groups[-1].append(Split(file.path, start, end))
                size += end - start
        return [api.InputPartition(splits) for splits in split_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        batch, size = [], 0
        for record in chain.from_iterable(map(self._records, partition.value)):
            batch.append(record)
            size += _BYTES_PER_RECORD + len(record.get("payload", b""))
            if size >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(batch, self.schema)
                batch, size = [], 0
        if batch:
            yield pa.RecordBatch.from_pylist(batch, self.schema)

    def _records(self, split: Split) -> Iterator[dict]:
        filters = [
            (_get_filter_column(condition), condition) for condition in self.pushed
        ]

        def matches_filters(record: dict) -> bool:
            return all(
                _evaluate_filter(condition, record)
                for column, condition in filters
                if column in record
            )

        filesystem, _ = _locate(self.path)
        columns = HEADER_COLUMNS | self.further_headers
        with filesystem.open_input_file(split.path) as file:
            try:
                for record in read_records(
                    split.of(file), matches_filters, self.with_payload, columns
                ):
                    yield record | {"file": split.path} | self._decoded(record)
            except (ValueError, EOFError, OSError, zlib.error) as error:
                hint = "; if it is sound, raise splitBytes" * (
                    file.size() > self.split_bytes
                )
                raise OSError(
                    f"can't read the archive {split.path}: {error}{hint}"
                ) from error

    def _decoded(self, record: dict) -> dict:
        payload = record.get("payload")
        headers = record.get("http_headers")
        if not (self.decode_bytes and payload and headers):
            return {}
        try:
            return {"payload": decode_body(payload, headers, self.decode_bytes)}
        except ValueError as error:
            return {"decode_error": str(error)}


@dataclass
class StagedFiles(api.WriterCommitMessage):
    """Files written by one task attempt, prefixed with an underscore until the job commits."""

    names: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    """Writes hidden staging files and renames those of successful task attempts on commit."""

    path: str
    file_bytes: int
    gzip_level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        filesystem, output_dir = _locate(self.path)
        filesystem.create_dir(output_dir)
        records = chain.from_iterable(map(self._encode, iterator))
        names = []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.gzip_level else ''}")
            with filesystem.open_output_stream(
                f"{output_dir}/_{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return StagedFiles(names)

    def _encode(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        rows = zip(
            batch["headers"].to_pylist(), batch["block"].to_pylist(), strict=True
        )
        for headers, block in rows:
            record = encode_record(headers or [], block or b"")
            yield gzip_member(record, self.gzip_level) if self.gzip_level else record

    def commit(self, messages: list[StagedFiles | None]) -> None:
        filesystem, output_dir = _locate(self.path)
        filesystem.create_dir(output_dir)
        for name in _staged_file_names(messages):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[StagedFiles | None]) -> None:
        filesystem, output_dir = _locate(self.path)
        for name in _staged_file_names(messages):
            filesystem.delete_file(f"{output_dir}/_{name}")


def _staged_file_names(messages: list[StagedFiles | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")


def _list_archives(path: str) -> list[fs.FileInfo]:
    """Return the file at ``path``, or recursively list the non-hidden WARC files under it."""
    filesystem, location = _locate(path)
    if (file_info := filesystem.get_file_info(location)).is_file:
        return [file_info]
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(location, recursive=True))
        if file.is_file
        and file.base_name.endswith((".warc", ".warc.gz"))
        and not file.base_name.startswith(("_", "."))
    ]


def _get_filter_column(condition: api.Filter) -> str | None:
    """Return the filter's column, or ``None`` if ``_evaluate_filter`` can't handle the filter."""
    if isinstance(condition, api.Not):
        return _get_filter_column(condition.child)
    is_supported = isinstance(condition, (*_NULL_SAFE_FILTERS, *_COMPARISONS))
    return ".".join(condition.attribute) if is_supported else None


def _evaluate_filter(condition: api.Filter, record: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning ``None`` for unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = record[condition.attribute[0]]
    if isinstance(condition, api.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_SAFE_FILTERS):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
