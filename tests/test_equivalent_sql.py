"""Test that every job with an equivalent SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlake.jobs import all_jobs
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    equivalent_sql,
    run_sql,
    settings,
)

ORDERED_JOBS = {
    "top_customers_by_volume",
    "top_depositors",
    "monthly_deposit_trend",
    "account_ranking",
    "suspicious_transactions",
    "withdrawal_outliers",
    "monthly_behaviour_shifts",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark):
    """Run the selected jobs concurrently in one Spark session and return the ledger folder and a future per job.

    Broadcast joins are disabled for the edge-case (`awkward`) ledger to simulate large tables.
    """
    folder = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    jobs = [case["job"] for case in cases if case["runs"] == request.param]
    with settings(
        spark, NO_BROADCAST if request.param == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        return folder, {
            job: pool.submit(lambda job: job(spark, folder).toArrow(), job)
            for job in jobs
        }


@pytest.mark.parametrize(
    "job", [job for job in all_jobs().values() if equivalent_sql(job)]
)
def test_job_matches_equivalent_sql(runs, job, empty):
    folder, futures = runs
    expected = run_sql(folder, equivalent_sql(job))
    assert len(expected) > 0 or folder == empty
    assert_same_rows(
        futures[job].result(), expected, ordered=job.__name__ in ORDERED_JOBS
    )
