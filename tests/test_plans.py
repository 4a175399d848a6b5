"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import write_data_dir
from tests.comparing import to_sorted_rows
from tillflow import workspace
from tillflow.operators import graphs, spreading
from tillflow.operators.columns import align_to_schema
from tillflow.operators.joins import lookup_join
from tillflow.operators.ordered import running_sums
from tillflow.plans import maintenance, steps
from tillflow.reports.balances import merchant_running_balance, payout_fifo_funding
from tillflow.reports.dashboards import top_merchants_by_category
from tillflow.risk.payments import merchant_peak_velocity
from tillflow.schemas import FACT_SCHEMA

# Enough rows to be split into multiple slices at the default slice size.
HOT_ROWS = 1_300_000


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read from files. The plan must have a single scan and no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_file_scans(df: DataFrame) -> int:
    """Count the plan's file scans. After ``collect``, a scan under a reused exchange counts once."""
    return explain_plan(df).partition("== Initial Plan ==")[0].count("- Scan parquet")


def test_summary_prunes_columns_and_aggregates_before_shuffle(spark, small_data):
    plan = explain_plan(steps.merchant_pnl(spark, small_data))
    assert (
        "ReadSchema: struct<merchant_id:string,txn_amount:double,txn_type:string>"
        in plan
    )
    assert not re.search(r"Exchange\nInput.*txn_amount", plan)


def test_fact_range_scan_prunes_month_and_txn_type_partitions(spark, small_data):
    df = maintenance.fact_range_scan(spark, small_data)
    plan = explain_plan(df)
    assert re.search(r"PartitionFilters:.*txn_type#\d+ = PAYOUT", plan)
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(ts,2024-10-01T00:00:00.000001", plan
    )
    months = {re.search(r"stored_period=([\d-]+)", file)[1] for file in df.inputFiles()}
    assert months == {"2024-10-01", "2024-11-01", "2024-12-01"}


def test_range_filter_skips_most_rows_within_month_partition(spark, warehouse):
    month_df = spark.range(300_000).selectExpr(
        "'PAYIN' AS txn_type",
        "TIMESTAMP_NTZ '2024-03-01' + id * INTERVAL 8 SECONDS AS ts",
    )
    warehouse.facts().append(align_to_schema(month_df, FACT_SCHEMA))
    last_day_df = maintenance.read_facts(warehouse.facts(), after=datetime(2024, 3, 28))
    assert last_day_df.count() == 300_000 - 27 * 86_400 // 8 - 1
    assert count_scanned_rows(last_day_df) < 300_000 / 10


@pytest.mark.parametrize("job", [steps.newer_than_mark])
def test_page_json_is_parsed_once(spark, small_data, job):
    assert explain_plan(job(spark, small_data)).count("parseJson") == 1


def test_top_n_ranking_applies_partial_limit_before_shuffle(spark, small_data):
    plan = explain_plan(top_merchants_by_category(spark, small_data))
    assert "row_number(), 10, Partial" in plan


def test_lookup_join_against_aggregate_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 30_000, numPartitions=8).select(
        join_key, F.xxhash64("id").alias("payload")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in explain_plan(joined_df)


@pytest.mark.parametrize(
    ("order", "different_totals"),
    [(["id"], HOT_ROWS), (["instant", "id"], HOT_ROWS), (["instant"], 1)],
    ids=["spread over time", "numbered within one instant", "all tied"],
)
def test_running_sum_distributes_hot_key_across_partitions(
    spark, many_partitions, order, different_totals
):
    df = spark.range(HOT_ROWS, numPartitions=64)
    df = df.selectExpr("id", "'hot' key", "0 instant", "1 one")
    sums_df = running_sums(df, ["key"], order, {"total": "one"})
    result_pdf = (
        sums_df.select("total", F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
    )
    assert result_pdf.task.value_counts().max() < HOT_ROWS / 4
    assert (result_pdf.total.nunique(), result_pdf.total.max()) == (
        different_totals,
        HOT_ROWS,
    )


def test_running_sum_shuffles_rows_once(spark, small_data):
    plan = explain_plan(merchant_running_balance(spark, small_data))
    assert len(re.findall(r"\) Exchange\nInput.*\bid#", plan)) == 1


@pytest.mark.parametrize("job", [merchant_running_balance, merchant_peak_velocity])
def test_running_sum_is_lazy_and_scans_facts_twice(spark, small_data, job):
    spark.sparkContext.setJobGroup(job.__name__, "")
    plan = explain_plan(job(spark, small_data))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__)
    assert len(re.findall(r"Location:.*fact_transactions", plan)) == 2


def write_skewed_data_dir(spark, data_dir, interval_seconds: int) -> str:
    facts_df = spark.range(50_000).selectExpr(
        "'hot' merchant_id",
        "1d txn_amount",
        "'SUCCESS' status",
        "'PAYIN' txn_type",
        f"TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL {interval_seconds} SECONDS AS ts",
    )
    align_to_schema(facts_df, FACT_SCHEMA).write.parquet(
        str(data_dir / "fact_transactions.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize("seconds_apart", [600, 5], ids=["a year", "three days"])
def test_running_balance_distributes_hot_merchant_across_partitions(
    spark, many_partitions, tmp_path, seconds_apart
):
    balances_df = merchant_running_balance(
        spark, write_skewed_data_dir(spark, tmp_path, seconds_apart)
    )
    result_pdf = (
        balances_df.select("balance", F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
    )
    assert result_pdf.task.value_counts().max() < 50_000 / 4
    assert sorted(result_pdf.balance) == list(range(1, 50_001))


def test_peak_velocity_aggregates_duplicate_timestamps_before_sorting(spark, tmp_path):
    with mock.patch(
        "tillflow.risk.payments.running_sums", wraps=running_sums
    ) as running_sums_spy:
        [peak] = merchant_peak_velocity(
            spark, write_skewed_data_dir(spark, tmp_path, 0)
        ).collect()
    assert (peak.peak_count, peak.peak_amount, peak.txn_count) == (
        50_000,
        50_000,
        50_000,
    )
    assert running_sums_spy.call_args.args[0].count() == 2


@pytest.mark.parametrize("most", [4, 1], ids=["a burst", "the same every day"])
def test_peak_velocity_processes_only_candidate_hours(spark, tmp_path, most):
    burst = [datetime(2024, 1, 5, 9, minute) for minute in range(most)]
    daily = [datetime(2024, 3, day, 17, 30) for day in range(1, 31)]
    facts = [
        {"merchant_id": "m", "txn_type": "PAYOUT", "ts": ts} for ts in burst + daily
    ]
    with mock.patch(
        "tillflow.risk.payments.running_sums", wraps=running_sums
    ) as running_sums_spy:
        peaks_df = merchant_peak_velocity(
            spark, write_data_dir(tmp_path, fact_transactions=facts)
        )
    [peak] = peaks_df.collect()
    assert (peak.peak_count, peak.peak_end, peak.txn_count) == (
        most,
        burst[-1],
        len(facts),
    )
    assert running_sums_spy.call_args.args[0].count() == 1 + len(burst)
    assert count_file_scans(peaks_df) == 1


@pytest.mark.parametrize("bytes_per_task", [spreading.INPUT_BYTES_PER_TASK, 50_000])
def test_fifo_funding_needs_no_extra_scan_for_shortfalls_or_open_intervals(
    spark, small_data, bytes_per_task
):
    with (
        mock.patch.object(spreading, "INPUT_BYTES_PER_TASK", bytes_per_task),
        mock.patch(
            "tillflow.reports.balances.materialize", wraps=workspace.materialize
        ) as materialize_spy,
    ):
        funding_df = payout_fifo_funding(spark, small_data)
    assert funding_df.collect()
    materialized_dfs = [call.args[0] for call in materialize_spy.call_args_list]
    assert [count_file_scans(df) for df in (*materialized_dfs, funding_df)] == [1, 2, 1]


@pytest.mark.parametrize(
    "job", [merchant_peak_velocity, merchant_running_balance, payout_fifo_funding]
)
def test_running_sum_partition_count_scales_with_input_size(spark, tmp_path, job):
    facts_df = spark.range(3_000, numPartitions=3).selectExpr(
        "sha2(string(id), 256) id",
        "string(id % 5) merchant_id",
        "1 + id % 97 * 12.5d txn_amount",
        "'SUCCESS' status",
        "if(id % 3 = 0, 'PAYOUT', 'PAYIN') txn_type",
        "TIMESTAMP_NTZ '2024-01-01' + id % 700 * INTERVAL 7 MINUTES AS ts",
    )
    data_dir = str(tmp_path / "100% of facts")
    align_to_schema(facts_df, FACT_SCHEMA).write.parquet(
        f"{data_dir}/fact_transactions.parquet"
    )
    with mock.patch.object(spreading, "INPUT_BYTES_PER_TASK", 10_000):
        result_df = job(spark, data_dir)
    partition_counts = re.findall(
        r"Arguments: hashpartitioning\(.*, (\d+)\), [A-Z_]+", explain_plan(result_df)
    )
    assert min(map(int, partition_counts)) > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert to_sorted_rows(result_df) == to_sorted_rows(job(spark, data_dir))


def test_find_nearest_sources_writes_node_only_when_distance_decreases(spark):
    edges_df = spark.range(1, 13).selectExpr(
        "id node", "explode(array(id - 1, id - 2)) parent"
    )
    original_writer = graphs.parquet_writer
    row_counts = []

    def counting_writer(df):
        row_counts.append(df.count())
        return original_writer(df)

    with mock.patch.object(graphs, "parquet_writer", counting_writer):
        sources_df = spark.range(1).toDF("node")
        result_df = graphs.find_nearest_sources(
            edges_df.withColumn("length", F.lit(1)), sources_df
        )
    assert {row.node: row.distance for row in result_df.collect()} == {
        n: -(-n // 2) for n in range(13)
    }
    assert row_counts == [1, *[2] * 6, 0]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = workspace.materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = mock.Mock(conf={"spark.master": "yarn"})
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)
