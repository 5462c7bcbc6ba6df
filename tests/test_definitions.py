"""Check that each job with reference SQL returns the same rows, column names and types as that SQL.

Each job runs on three datasets: the sample data, dirty data with all skew handling enabled and
broadcast joins disabled, and a dataset whose tables are all empty.
"""

import pytest

from registrum.jobs import get_all_jobs, get_reference_sql
from tests.support import (
    SKEW_SPLIT_CONF,
    assert_tables_equal,
    physical_plan,
    run_cases_concurrently,
    sql_table,
)

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}
ORDERED_JOBS = {
    "accounts_by_last_login",
    "course_cooccurrence_matrix",
    "course_outcomes",
    "largest_payments",
    "newest_accounts_page",
    "student_profile",
    "student_spending_page",
    "teacher_workload",
    "unacknowledged_schedules",
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, untidy_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "untidy": untidy_dir, "empty": empty_dir}

    def run_case(name: str, data: str):
        session = spark.newSession()
        job = JOBS_WITH_SQL[name]
        if data == "untidy":
            for key, value in SKEW_SPLIT_CONF.items():
                session.conf.set(key, value)
        result_df = job(session, data_dirs[data])
        return (
            result_df.toArrow(),
            sql_table(data_dirs[data], get_reference_sql(job)),
            physical_plan(result_df),
        )

    yield from run_cases_concurrently(request, test_job_matches_its_sql, run_case)


@pytest.mark.parametrize("data", ["sample", "untidy", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(outcomes, name, data):
    actual, expected, plan = outcomes(name=name, data=data)
    assert_tables_equal(actual, expected, ordered=name in ORDERED_JOBS)
    assert actual.num_rows or data == "empty", "the data set does not exercise this job"
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
