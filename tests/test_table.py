"""Test atomic table commits and partition-level reads and rewrites."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.building import make_failing_df, utc
from tests.comparing import to_sorted_rows
from tillflow.functions.times import DAY, time_spans, to_micros
from tillflow.schemas import DOUBLE, TIMESTAMP, LONG, TEXT, columns
from tillflow.sources.inputs import create_small_dataframe
from tillflow.sources.table import Table

EVENTS_SCHEMA = columns(key=TEXT, time=TIMESTAMP)
JANUARY = utc("2024-01-31 23:59:59.999999")
FEBRUARY = utc("2024-02-01")
MARCH = utc("2024-03-05")


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: Table(
        spark, str(tmp_path / "a table"), EVENTS_SCHEMA, **options
    )


@pytest.fixture
def events(spark):
    return lambda **times_by_key: create_small_dataframe(
        spark, times_by_key.items(), EVENTS_SCHEMA
    )


def keys(df) -> str:
    return "".join(sorted(row[0] for row in to_sorted_rows(df)))


def list_input_dirs(df) -> list[str]:
    return sorted(Path(file).parent.name for file in df.inputFiles())


def test_missing_table_reads_as_empty(open_table):
    df = open_table().read()
    assert df.schema == EVENTS_SCHEMA and df.count() == 0


def test_failed_write_leaves_table_unchanged(open_table, events):
    table = open_table()
    table.append(events(a=JANUARY))
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="not true"):
            write(events(b=JANUARY).union(make_failing_df(table.read())))
    assert keys(open_table().read()) == "a"


def test_append_skips_replayed_and_stale_steps(open_table, events):
    for step, key in [(0, "a"), (0, "b"), (2, "c"), (1, "d")]:
        open_table().append(events(**{key: JANUARY}), step=step)
    assert keys(open_table().read()) == "ac"
    assert keys(open_table().read(since=1)) == "c"


def test_only_first_concurrent_writer_commits(open_table, events):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(events(a=JANUARY))
    with pytest.raises(FileExistsError):
        second_writer.append(events(b=JANUARY))
    assert keys(open_table().read()) == "a"


def test_reads_have_snapshot_isolation(open_table, events):
    table = open_table()
    table.append(events(a=JANUARY))
    snapshot_df = table.read()
    table.replace(events(b=JANUARY))
    assert (keys(snapshot_df), keys(table.read())) == ("a", "b")
    assert len(table.unused_folders()) == 1


def test_time_range_read_prunes_partitions(open_table, events):
    table = open_table(time_column="time")
    table.append(events(a=JANUARY, b=FEBRUARY, c=MARCH))
    february_df = table.read(start=to_micros(FEBRUARY), end=to_micros(FEBRUARY))
    assert keys(february_df) == "b"
    assert list_input_dirs(february_df) == ["stored_period=2024-02-01"]
    assert table.newest_period_start() == to_micros(utc("2024-03-01"))


def test_upsert_rewrites_only_affected_partitions(open_table, events):
    table = open_table(time_column="time")
    table.append(events(a=JANUARY, b=FEBRUARY, c=FEBRUARY, d=FEBRUARY))
    january_files = table.read(end=to_micros(JANUARY)).inputFiles()
    table.upsert(
        events(b=MARCH, e=MARCH), ["key"], replacing=events(b=MARCH, d=MARCH, e=MARCH)
    )
    assert to_sorted_rows(table.read()) == [
        ("a", JANUARY),
        ("b", MARCH),
        ("c", FEBRUARY),
        ("e", MARCH),
    ]
    assert table.read(end=to_micros(JANUARY)).inputFiles() == january_files


def test_daily_partitions_support_extreme_years_and_single_day_rewrites(
    open_table, events
):
    far_future = to_micros(utc("9999-12-31")) + 2 * DAY
    table = open_table(time_column="time", period="day")
    table.append(events(a=JANUARY, b=FEBRUARY, c=far_future, d=-far_future))
    assert keys(table.read(start=far_future).select("key")) == "c"
    assert keys(table.read(end=-far_future).select("key")) == "d"
    table.upsert(events(e=FEBRUARY), ["time"])
    assert keys(table.read().select("key")) == "acde"
    assert list_input_dirs(table.read(since=1)) == ["stored_period=2024-02-01"]


def test_table_detects_append_only_history(open_table, events):
    table = open_table()
    table.append(events(a=JANUARY))
    table.append(events(b=JANUARY))
    assert table.only_grew_since(0)
    table.upsert(events(a=MARCH), ["key"])
    table.append(events(c=MARCH))
    assert [open_table().only_grew_since(version) for version in (2, 3, 4)] == [
        False,
        True,
        True,
    ]


def test_external_files_are_never_modified(spark, open_table, events, tmp_path):
    external_path = str(tmp_path / "outside")
    events(a=JANUARY, b=JANUARY).write.parquet(external_path)
    table = open_table(time_column="time")
    table.adopt(external_path)
    table.upsert(events(b=MARCH), ["key"])
    assert to_sorted_rows(table.read()) == [("a", JANUARY), ("b", MARCH)]
    assert to_sorted_rows(spark.read.parquet(external_path)) == [
        ("a", JANUARY),
        ("b", JANUARY),
    ]


def test_compaction_preserves_rows_and_commit_metadata(open_table, events):
    table = open_table()
    table.append(events(a=JANUARY), step=1, notes={"n": 1})
    table.append(events(b=MARCH), step=2)
    table.repack()
    reopened = open_table()
    assert (keys(reopened.read()), reopened.step, reopened.notes) == ("ab", 2, {"n": 1})
    assert len(reopened.read().inputFiles()) == 1


def test_compaction_rewrites_only_new_files_and_adds_no_incremental_rows(
    open_table, events
):
    table = open_table(time_column="time")
    table.append(events(a=JANUARY))
    table.repack()
    compacted_files = table.read().inputFiles()
    table.append(events(b=MARCH))
    table.append(events(c=MARCH))
    version_before = table.version
    table.repack()
    assert keys(table.read()) == "abc" and len(table.read().inputFiles()) == 2
    assert table.read(end=to_micros(JANUARY)).inputFiles() == compacted_files
    assert (
        table.only_grew_since(version_before)
        and keys(table.read(since=version_before)) == ""
    )
    assert not table.only_grew_since(version_before - 1)


def test_schema_evolution_adds_and_widens_columns(spark, open_table):
    def append_and_read(key, value, data_type):
        df = create_small_dataframe(
            spark, [(value, key)], columns(**{"risk.score": data_type}, key=TEXT)
        )
        open_table(evolving=True).append(df)
        return open_table(evolving=True).read().orderBy("key")

    append_and_read("a", 2**53 + 1, LONG)
    widened_df = append_and_read("b", Decimal("1.5"), DecimalType(2, 1))
    assert to_sorted_rows(widened_df) == [("a", None, 2**53 + 1), ("b", None, 1.5)]
    append_and_read("c", 0.25, DOUBLE)
    mixed_df = append_and_read("d", "high", TEXT).select(F.to_json("`risk.score`"))
    assert [row[0] for row in mixed_df.collect()] == [
        str(2**53 + 1),
        "1.5",
        "0.25",
        '"high"',
    ]


def test_empty_batch_records_step_without_writing_data(open_table, events):
    for options in ({}, {"time_column": "time"}):
        open_table(**options).append(events())
    assert open_table().version == 0
    open_table().append(events(), step=3)
    assert open_table().holds(3) and not list(Path(open_table().path, "data").iterdir())


def test_rejected_write_leaves_no_commit_or_orphan_files(open_table, events):
    assert open_table().append(events(a=JANUARY), approve=lambda count: count != 1) == 0
    assert open_table().version == 0 and not open_table().unused_folders()


def test_upsert_rewrites_only_files_with_matching_keys(open_table, events, tmp_path):
    external_path = str(tmp_path / "50% of history")
    for key in "ab":
        events(**{key: JANUARY}).write.parquet(external_path, mode="append")
    table = open_table(time_column="time", partition_by=["key"])
    table.adopt(external_path)
    table.append(events(c=JANUARY, d=JANUARY))
    files_before = set(table.read().inputFiles())
    version = table.version
    table.upsert(events(e=JANUARY), ["key"])
    assert files_before < set(table.read().inputFiles()) and table.only_grew_since(
        version
    )

    table.upsert(events(a=MARCH, c=MARCH), ["key"])
    assert len(files_before - set(table.read().inputFiles())) == 2
    table.upsert(events(d=FEBRUARY), ["key"])
    expected = {"a": MARCH, "b": JANUARY, "c": MARCH, "d": FEBRUARY, "e": JANUARY}
    assert to_sorted_rows(table.read()) == list(expected.items())
    assert keys(table.as_of(version).read()) == "abcd"


def test_multi_range_read_prunes_intermediate_partitions(open_table, events):
    table = open_table(time_column="time")
    table.append(events(a=JANUARY, b=FEBRUARY, c=MARCH))
    result_df = table.read(spans=time_spans(events(x=JANUARY, y=MARCH), "time"))
    assert keys(
        result_df
    ) == "ac" and "stored_period=2024-02-01" not in list_input_dirs(result_df)
    assert table.read(spans=[]).isEmpty()
