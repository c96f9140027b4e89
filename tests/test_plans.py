"""Test the physical plan properties that determine whether a job scales to a large ledger."""

import re
from collections import Counter
from unittest.mock import Mock

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from ledgerlake.jobs import all_jobs
from ledgerlake.operators import ordered, skew
from ledgerlake.operators.graphs.page_rank import page_rank
from ledgerlake.plans.report_suite import REPORTS
from ledgerlake.sources import scratch
from ledgerlake.sources.store import TableStore
from tests.support import (
    make_account,
    assert_same_rows,
    equivalent_sql,
    run_sql,
    settings,
    make_transaction,
    make_user,
    write_ledger,
)

JOBS = all_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("reports", "monitoring", "integrity")
]

# These jobs may broadcast once: the starting totals of a hot key's slices. The slice count depends only on cluster size.
SLICED_JOBS = {
    "account_running_totals",
    "duplicate_postings",
    "pass_through_alerts",
    "rank_all_customers",
    "repair_transaction_details",
    "split_deposit_alerts",
    "withdrawal_outliers_to_date",
}


@pytest.fixture
def stored(monkeypatch):
    """Record every scratch table write."""
    monkeypatch.setattr(scratch, "_stored", spy := Mock(wraps=scratch._stored))
    return spy


@pytest.fixture
def sampled(monkeypatch):
    """Record every sampling pass used to find hot keys or range boundaries."""
    spy = Mock(wraps=skew.bounded_sample)
    for module in (skew, ordered):
        monkeypatch.setattr(module, "bounded_sample", spy)
    return spy


@pytest.fixture
def scanned(spark, monkeypatch):
    """Record the root path of every scan in the plans executed by a Parquet write, count or collect."""
    folders = []

    def patch_action(cls, name, get_df=lambda df: df):
        action = getattr(cls, name)

        def wrapper(self, *args, **kwargs):
            leaves = get_df(self)._jdf.queryExecution().optimizedPlan().collectLeaves()
            tables = (
                leaf
                for leaf in map(leaves.apply, range(leaves.size()))
                if leaf.nodeName() == "LogicalRelation"
            )
            folders.extend(
                [
                    table.relation().location().rootPaths().head().toUri().getPath()
                    for table in tables
                ]
            )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for name in ("count", "collect"):
        patch_action(type(spark.range(0)), name)
    return folders


@pytest.fixture
def plan_of(spark, sample, capsys, stored):
    """Provide a function that returns the physical plans of a job's result and its scratch tables."""

    def explain_job(name):
        result = JOBS[name](spark, sample)
        for df in [*(call.args[0] for call in stored.call_args_list), result]:
            df.explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    ("name", "sample_passes", "scratch_tables"),
    [
        ("reconcile_audit", 2, 0),
        ("suspicious_transactions", 2, 0),
        ("transactions_with_owner", 2, 0),
        ("account_ranking", 1, 1),
        ("monthly_behaviour_shifts", 0, 1),
        ("withdrawal_outliers", 2, 2),
        ("post_transfers", 4, 4),
        ("load_transactions", 3, 4),
    ],
)
def test_sampling_passes_and_scratch_writes_are_bounded(
    spark, sample, no_broadcast, sampled, stored, name, sample_passes, scratch_tables
):
    JOBS[name](spark, sample)
    assert sampled.call_count <= sample_passes and stored.call_count <= scratch_tables


def test_repair_scans_large_tables_at_most_six_times(spark, sample, tmp_path, scanned):
    JOBS["repair_transaction_details"](spark, sample).write.parquet(
        str(tmp_path / "result")
    )
    sizes = [ds.dataset(folder).count_rows() for folder in scanned]
    assert sum(size > max(sizes) / 2 for size in sizes) <= 6


def test_reports_share_aggregates_with_skewed_and_invalid_keys(
    spark, tmp_path, no_broadcast, scanned
):
    hot_key_rows = [make_transaction(id, 1, id % 3 + 1, id) for id in range(300)]
    edge_cases = [
        (7, 1, 1, 90000),
        (7, 1, 1, 90000),
        (8, None, 2, 5),
        (9, 2, None, 6),
        (10, 99, 1, 7),
        (11, 3, 2, 8),
    ]
    source = write_ledger(
        tmp_path / "source",
        bank_users=[make_user(1), make_user(2)],
        bank_accounts=[
            make_account(1),
            make_account(2),
            make_account(3),
            make_account(4, owner=1),
        ],
        bank_transactions=hot_key_rows + [make_transaction(*row) for row in edge_cases],
    )
    JOBS["run_report_suite"](spark, source, tmp_path / "output")
    assert sum("bank_transactions" in folder for folder in scanned) <= 7
    store = TableStore(spark, tmp_path / "output")
    for report in REPORTS:
        assert_same_rows(
            store.read(report.__name__), run_sql(source, equivalent_sql(report))
        )


def test_finds_hot_keys_and_slice_counts_from_row_counts(spark):
    counts = spark.range(1001).selectExpr("id", "IF(id = 7, 1000000000, 1) AS rows")
    (hot_key_hash,) = counts.filter("id = 7").select(skew.key_hash(["id"])).first()
    assert skew.find_hot_keys_from_counts(counts, ["id"]) == {
        hot_key_hash: skew.max_sample_size(spark) // skew.SAMPLES_PER_SLICE
    }
    assert skew.find_hot_keys_from_counts(counts.filter("id != 7"), ["id"]) == {}
    assert skew.find_hot_keys_from_counts(counts.limit(0), ["id"]) == {}


def test_salting_preserves_column_pruning(plan_of, no_broadcast):
    assert "fraud_label" not in plan_of("transactions_with_owner")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cartesian_product_python_udf_or_unexpected_broadcast(
    plan_of, name, no_broadcast
):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|MapIn", plan)
    assert len(re.findall(r"^\(\d+\) BroadcastExchange", plan, re.MULTILINE)) <= (
        name in SLICED_JOBS
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("top_depositors")
    assert "EqualTo(type_id,2)" in plan
    assert (
        "ReadSchema: struct<account_id:bigint,type_id:bigint,amount:decimal(15,2)>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["top_customers_by_volume", "top_depositors", "account_ranking"]
)
def test_top_n_jobs_use_take_ordered(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


def test_per_bank_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_customers_per_bank"))


def test_sorting_alerts_does_not_recompute_join(spark, sample, capsys, no_broadcast):
    JOBS["suspicious_transactions"](spark, sample).explain()
    sort_input_plan = (
        capsys.readouterr()
        .out.partition("Exchange rangepartitioning")[2]
        .partition("Exchange")[0]
    )
    assert sort_input_plan and "Join" not in sort_input_plan


def test_dashboard_scans_transactions_once(plan_of):
    assert plan_of("kpi_dashboard").count("bank_transactions.parquet") == 1


@pytest.mark.parametrize("name", ["check_not_null", "check_type_bounds"])
def test_payloads_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 1


def test_page_rank_iterations_do_not_broadcast(spark, stored, capsys):
    edges = spark.range(1, 4).selectExpr("id AS src", "0L AS dst", "1D AS weight")
    page_rank(spark.range(4).toDF("node"), edges, damping=0.85, tolerance=0.5)
    iteration_dfs = [
        call.args[0] for call in stored.call_args_list if "next" in call.args[0].columns
    ]
    for df in iteration_dfs:
        df.explain()
    assert iteration_dfs and "Broadcast" not in capsys.readouterr().out


@pytest.fixture
def many_tasks_worth(spark, tmp_path, monkeypatch):
    """A ledger with 100 customers per core and one deposit each, with the sort target lowered to 20 rows per task."""
    monkeypatch.setattr(skew, "SORTED_ROWS", 20, raising=False)
    ids = range(100 * spark.sparkContext.defaultParallelism)
    deposits = [make_transaction(id, id, 2, id) for id in ids]
    return write_ledger(
        tmp_path,
        bank_accounts=[make_account(id) for id in ids],
        bank_transactions=deposits,
    )


def assert_complete_in_small_partitions(result):
    partition_sizes = Counter(
        row[-1] for row in result.select("*", spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total()
        == 100 * result.sparkSession.sparkContext.defaultParallelism
    )
    assert max(partition_sizes.values()) <= 50


def test_balance_history_scales_partition_count_with_input(spark, many_tasks_worth):
    assert_complete_in_small_partitions(
        JOBS["customer_balance_history"](spark, many_tasks_worth)
    )


def test_joining_materialized_balances_keeps_partitions_small(
    spark, many_tasks_worth, no_broadcast
):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert_complete_in_small_partitions(
            JOBS["customer_balance_history"](spark, many_tasks_worth)
        )


def test_audit_reconciliation_scales_partition_count_with_input(
    spark, many_tasks_worth
):
    assert_complete_in_small_partitions(
        JOBS["reconcile_audit"](spark, many_tasks_worth)
    )
