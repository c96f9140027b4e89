"""Test model scores for held-out accuracy and data leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, lit, when

from ledgerlake import Ledger
from ledgerlake.models.behaviour import behaviour_anomaly_scores
from ledgerlake.models.dormancy import dormancy_risk
from ledgerlake.models.fraud import fraud_risk_scores, score_with_saved_model
from ledgerlake.models.segments import customer_segments
from ledgerlake.sources.equivalent_sql import TRANSACTIONS_WITH_CUSTOMER
from tests.support import (
    make_account,
    assert_same_rows,
    run_sql,
    make_transaction,
    collect_tuples,
    make_user,
    write_ledger,
)

LATEST_TRANSACTION_TIME_SQL = "(SELECT max(transaction_date) FROM bank_transactions)"


def area_under_roc(labels, scores):
    is_positive = np.asarray(labels, dtype=bool)
    ranks = pd.Series(np.asarray(scores)).rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def before(folder, days):
    """Return a predicate matching transactions more than `days` days older than the latest one."""
    ((cutoff,),) = collect_tuples(
        run_sql(folder, f"SELECT {LATEST_TRANSACTION_TIME_SQL} - INTERVAL {days} DAY")
    )
    return expr(f"transaction_date < TIMESTAMP_NTZ '{cutoff}'")


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"], indirect=True)
def test_every_recent_transaction_gets_a_fraud_probability(spark, folder):
    scored = fraud_risk_scores(spark, folder).toArrow()
    expected_sql = f"""SELECT id AS transaction_id, account_id, amount, fraud_label FROM bank_transactions
                 WHERE transaction_date >= {LATEST_TRANSACTION_TIME_SQL} - INTERVAL 180 DAY"""
    assert_same_rows(scored.drop_columns("risk_score"), run_sql(folder, expected_sql))
    assert all(0 <= score <= 1 for (score,) in collect_tuples(scored, "risk_score"))


def test_fraud_scores_outperform_amount_baseline_on_held_out_labels(spark, data_dir):
    labelled = (
        fraud_risk_scores(spark, data_dir / "sf0.1")
        .where("fraud_label IS NOT NULL")
        .toPandas()
    )
    baseline_auc = area_under_roc(labelled.fraud_label, labelled.amount.astype(float))
    assert area_under_roc(labelled.fraud_label, labelled.risk_score) > max(
        baseline_auc, 0.9
    )


def test_fraud_scores_ignore_held_out_labels_and_match_saved_model(
    spark, sample, tmp_path
):
    def collect_scores(df):
        return dict(collect_tuples(df, "transaction_id", "risk_score"))

    ledger = Ledger(spark, sample)
    relabelled_df = ledger.transactions.withColumn(
        "fraud_label", when(before(sample, 180), col("fraud_label")).otherwise(1)
    )
    original_scores = collect_scores(fraud_risk_scores(spark, ledger, tmp_path))
    assert (
        collect_scores(
            fraud_risk_scores(
                spark, ledger.with_tables({"bank_transactions": relabelled_df})
            )
        )
        == original_scores
    )
    assert (
        collect_scores(score_with_saved_model(spark, ledger, tmp_path))
        == original_scores
    )


def test_fraud_scores_are_constant_with_single_class_training_data(spark, sample):
    ledger = Ledger(spark, sample)
    no_fraud_ledger = ledger.with_tables(
        {"bank_transactions": ledger.transactions.withColumn("fraud_label", lit(0))}
    )
    assert (
        len(
            set(collect_tuples(fraud_risk_scores(spark, no_fraud_ledger), "risk_score"))
        )
        == 1
    )


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"], indirect=True)
def test_every_recently_active_account_gets_a_dormancy_probability(spark, folder):
    scored = dormancy_risk(spark, folder).toArrow()
    expected_sql = f"""
        SELECT account_id, count(*) FILTER (is_recent) AS recent_count,
               max(transaction_date) FILTER (is_recent) AS last_txn_at,
               bool_and(transaction_date < cutoff) AS went_silent
        FROM (SELECT *, transaction_date >= cutoff - INTERVAL 90 DAY AND transaction_date < cutoff AS is_recent
              FROM (SELECT *, {LATEST_TRANSACTION_TIME_SQL} - INTERVAL 90 DAY AS cutoff FROM bank_transactions))
        WHERE account_id IN (SELECT id FROM bank_accounts) GROUP BY account_id HAVING recent_count > 0"""
    assert_same_rows(scored.drop_columns("risk_score"), run_sql(folder, expected_sql))
    assert all(0 <= score <= 1 for (score,) in collect_tuples(scored, "risk_score"))


def test_dormancy_scores_outperform_recency_baseline(spark, data_dir):
    scored = dormancy_risk(spark, data_dir / "sf0.1").toPandas()
    baseline_auc = area_under_roc(
        scored.went_silent, -scored.last_txn_at.astype("int64")
    )
    assert area_under_roc(scored.went_silent, scored.risk_score) > baseline_auc + 0.05


def test_dormancy_scores_ignore_activity_after_cutoff(spark, sample):
    ledger = Ledger(spark, sample)
    reassigned_df = ledger.transactions.withColumn(
        "account_id", when(before(sample, 90), col("account_id")).otherwise(-1)
    )
    original_df, altered_df = (
        dormancy_risk(spark, source)
        for source in (ledger, ledger.with_tables({"bank_transactions": reassigned_df}))
    )
    assert dict(collect_tuples(altered_df, "account_id", "risk_score")) == dict(
        collect_tuples(original_df, "account_id", "risk_score")
    )


def test_dormancy_windows_are_start_inclusive_and_short_histories_get_constant_score(
    spark, tmp_path
):
    end = datetime(2025, 1, 1)
    period = timedelta(days=90)
    microsecond = timedelta(microseconds=1)
    timestamps_by_account = {
        1: [end - 2 * period, end - period],
        2: [end - period - microsecond],
        3: [end - period],
        9: [end],
    }
    rows = [
        make_transaction(10 * id + n, id, 1, 5, timestamp)
        for id, timestamps in timestamps_by_account.items()
        for n, timestamp in enumerate(timestamps)
    ]
    folder = write_ledger(
        tmp_path,
        bank_accounts=[make_account(id) for id in (1, 2, 3)],
        bank_transactions=rows,
    )
    scored = dormancy_risk(spark, folder)
    assert sorted(
        collect_tuples(scored, "account_id", "went_silent", "risk_score")
    ) == [(1, False, 0.5), (2, True, 0.5)]


@pytest.mark.parametrize("folder", ["sample", "awkward"], indirect=True)
def test_segments_are_compact_and_assign_customers_to_nearest_centroid(spark, folder):
    result = customer_segments(spark, folder).toArrow()
    features_sql = ", ".join(
        f"count(*) FILTER (type_id = {id}) AS {name}_count, "
        f"coalesce(sum(abs(amount)) FILTER (type_id = {id}), 0) AS {name}_volume"
        for id, name in enumerate(("withdrawal", "deposit", "transfer"), start=1)
    )
    expected = run_sql(
        folder,
        f"SELECT owner AS user_id, {features_sql} FROM {TRANSACTIONS_WITH_CUSTOMER} WHERE type_id IN (1, 2, 3) GROUP BY owner",
    )
    assert_same_rows(result.drop_columns("segment"), expected)

    assignments = result["segment"].to_numpy()
    points = np.log1p(
        result.drop_columns(["user_id", "segment"]).to_pandas().to_numpy(float)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(assignments) == set(range(5))
    squared_distances = np.stack(
        [
            ((points - points[assignments == segment_id].mean(axis=0)) ** 2).sum(axis=1)
            for segment_id in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == assignments).mean() >= 0.95
    assert np.choose(assignments, squared_distances).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize(
    "amounts", [[], [7] * 3, [7, 7, 90], [7] * 200 + [8, 9, 10, 10**9]]
)
def test_few_distinct_feature_vectors_each_get_own_segment(spark, tmp_path, amounts):
    ids = range(len(amounts))
    folder = write_ledger(
        tmp_path,
        bank_users=[make_user(id) for id in ids],
        bank_accounts=[make_account(id) for id in ids],
        bank_transactions=[make_transaction(id, id, 2, amounts[id]) for id in ids],
    )
    actual = set(
        collect_tuples(customer_segments(spark, folder), "segment", "deposit_volume")
    )
    assert actual == set(enumerate(sorted(set(amounts))))


def test_month_with_injected_anomaly_scores_highest(spark, tmp_path):
    rng, ids = random.Random(3), range(1, 31)
    baseline_transactions = [
        (
            id,
            rng.randint(1, 3),
            id**2 * rng.randint(5, 15),
            datetime(2024, month, rng.randint(1, 28), rng.randint(9, 18)),
        )
        for id in ids
        for month in range(1, 13)
        for _ in range(200 if id == 1 else 12)
    ]
    night_withdrawals = [
        (7, 1, 500, datetime(2024, 5, 9, 3, minute)) for minute in range(8)
    ]
    folder = write_ledger(
        tmp_path,
        bank_users=[make_user(id) for id in ids],
        bank_accounts=[make_account(id) for id in ids],
        bank_transactions=[
            make_transaction(id, *row)
            for id, row in enumerate(baseline_transactions + night_withdrawals)
        ],
    )
    top_anomaly = (
        behaviour_anomaly_scores(spark, folder).orderBy(desc("anomaly_score")).first()
    )
    assert (top_anomaly.user_id, top_anomaly.month, top_anomaly.top_trait) == (
        7,
        "2024-05",
        "night_count",
    )


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"], indirect=True)
def test_every_active_month_gets_a_finite_anomaly_score(spark, folder):
    scored = behaviour_anomaly_scores(spark, folder).toArrow()
    expected_sql = f"""SELECT owner AS user_id, strftime(transaction_date, '%Y-%m') AS month, count(*) AS txn_count,
                 sum(amount) AS total_amount FROM {TRANSACTIONS_WITH_CUSTOMER} GROUP BY ALL"""
    assert_same_rows(
        scored.drop_columns(["anomaly_score", "top_trait"]),
        run_sql(folder, expected_sql),
    )
    assert np.isfinite(scored["anomaly_score"].to_numpy()).all()
