"""UTC timestamp helpers that are independent of the session and system time zones.

Bronze tables store instants (``timestamp``) and fact tables store UTC wall-clock times
(``timestamp_ntz``). Python code represents both as epoch microseconds, because source feeds contain
years outside the range of ``datetime``.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from tillflow.functions.names import ColumnOrName, as_column

Micros = int

EPOCH: Micros = 0
SECOND: Micros = 1_000_000
MINUTE: Micros = 60 * SECOND
HOUR: Micros = 60 * MINUTE
DAY: Micros = 24 * HOUR

_DATE = r"\d{4}-\d{2}-\d{2}"
_MINUTES = r"[T ]\d{2}:\d{2}"
_SECONDS = r":\d{2}(\.\d+)?"
_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"
# ISO-8601 timestamps that omit separators or minutes, or use a decimal comma.
_ISO_VARIANTS = (
    r"(\d{4})-?(\d{2})-?(\d{2})T(\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
    + _ZONE
    + "?"
)


def parse_utc(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO-8601 date or timestamp, falling back to ``formats``; return null on failure.

    Offsets are honoured, and values without a time zone are treated as UTC. The format is validated
    before casting, because Spark would cast a bare time to today's date and a number to a year.
    """
    text = as_column(text)

    def matches_format(*parts: str) -> Column:
        return text.rlike("^" + "".join(parts) + r"\z")

    normalized = (
        F.when(matches_format(_DATE, _MINUTES, _SECONDS, _ZONE), text)
        .when(matches_format(_DATE, _MINUTES, _SECONDS), F.concat(text, F.lit("Z")))
        .when(matches_format(_DATE), F.concat(text, F.lit("T00:00:00Z")))
        .when(matches_format(_DATE, _MINUTES), F.concat(text, F.lit(":00Z")))
        .when(
            matches_format(_DATE, _MINUTES, _ZONE),
            F.regexp_replace(text, _MINUTES, "$0:00"),
        )
        .when(matches_format(_ISO_VARIANTS), _normalize_iso_timestamp(text))
    )
    return F.coalesce(
        normalized.try_cast("timestamp"), *(_parse_as(text, f) for f in formats)
    )


def _normalize_iso_timestamp(text: Column) -> Column:
    def extract_group(group: int, default: str) -> Column:
        extracted = F.regexp_extract(text, _ISO_VARIANTS, group)
        return F.coalesce(F.nullif(extracted, F.lit("")), F.lit(default))

    parts = [
        *(extract_group(group, "00") for group in range(1, 8)),
        extract_group(8, "Z"),
    ]
    return F.format_string("%s-%s-%sT%s:%s:%s.%s%s", *parts)


def _parse_as(text: Column, pattern: str) -> Column:
    pattern_letters = re.sub(r"'[^']*'", "", pattern)
    if re.search("[OVXZxz]", pattern_letters):
        return F.try_to_timestamp(text, F.lit(pattern))
    return F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_wall_clock(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _ntz_epoch())


def to_instant(wall_clock: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp``."""
    seconds = (as_column(wall_clock) - _ntz_epoch()).cast("decimal(20,6)")
    return F.timestamp_seconds(seconds)


def interval_literal(length: Micros) -> Column:
    """Build an interval literal for arithmetic on wall-clock timestamps."""
    return F.expr(f"INTERVAL {length} MICROSECONDS")


def time_windows(
    time_column: ColumnOrName, length: Micros, slide: Micros | None = None
) -> Column:
    """Build a ``window`` grouping key for UTC windows of ``length``, starting every ``slide``."""
    return F.window(
        time_column, f"{length} microseconds", f"{slide or length} microseconds"
    )


def calendar_date(wall_clock: ColumnOrName) -> Column:
    """Return the date part of a wall-clock timestamp."""
    return as_column(wall_clock).cast("date")


def epoch_hours(wall_clock: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(calendar_date(wall_clock)) * 24 + F.hour(wall_clock)


def month_start(wall_clock: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(calendar_date(wall_clock), "month")


def to_micros(dt: datetime) -> Micros:
    """Convert a ``datetime`` to epoch microseconds, treating naive values as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def time_literal(micros: Micros, data_type: DataType = TimestampType()) -> Column:
    """Build a timestamp literal matching a column's type, to allow predicate pushdown."""
    instant = F.timestamp_micros(F.lit(micros))
    return (
        to_wall_clock(instant) if isinstance(data_type, TimestampNTZType) else instant
    )


class Span(NamedTuple):
    """A time range with inclusive bounds."""

    first: Micros
    last: Micros

    def widened(self, before: Micros, after: Micros) -> "Span":
        return Span(self.first - before, self.last + after)


def time_span(
    df: DataFrame, column: str, during: Callable[[DataFrame], object] | None = None
) -> Span | None:
    """Return the min and max of a timestamp column, or None if it has no non-null values.

    Triggers a Spark job. To avoid an extra scan, pass an action that already reads every row, such
    as a write, as ``during``. The bounds are then collected as observed metrics.
    """
    aggs = [
        expr.alias(name)
        for name, expr in zip(Span._fields, _time_bounds(df, column, column))
    ]
    if during is None:
        bounds = df.agg(*aggs).first().asDict()
    else:
        observation = Observation()
        during(df.observe(observation, *aggs))
        bounds = observation.get
    return None if bounds["first"] is None else Span(**bounds)


def time_spans(df: DataFrame, column: str, end_column: str | None = None) -> list[Span]:
    """Return time ranges covering every value of a column, split at gaps longer than a day.

    If ``end_column`` is given, each row covers the range from ``column`` to ``end_column``.
    Triggers a Spark job that collects at most one row per calendar day.
    """
    min_time, max_time = _time_bounds(df, column, end_column or column)
    by_date = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("date"))
    return merge_time_spans(
        Span(*bounds) for _, *bounds in by_date.agg(min_time, max_time).collect()
    )


def merge_time_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge those that are at most one day apart."""
    merged: list[Span] = []
    for span in sorted(spans):
        if merged and span.first - merged[-1].last <= DAY:
            merged[-1] = Span(merged[-1].first, max(merged[-1].last, span.last))
        else:
            merged.append(span)
    return merged


def _time_bounds(df: DataFrame, start_column: str, end_column: str) -> list[Column]:
    bounds = [F.min(start_column), F.max(end_column)]
    if isinstance(df.schema[start_column].dataType, TimestampNTZType):
        bounds = [to_instant(bound) for bound in bounds]
    return [F.unix_micros(bound) for bound in bounds]
