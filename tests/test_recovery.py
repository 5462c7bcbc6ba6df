"""Tests that results can be recomputed after executor loss."""

import pytest

from registrum.jobs import get_all_jobs, get_reference_sql
from tests.support import assert_tables_equal, sql_table


def drop_shuffle_output(spark) -> None:
    """Unregister all shuffle output to simulate the loss of a worker node."""
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)


@pytest.mark.parametrize(
    "name", ["bill_tuition", "student_transcripts", "course_pairs"]
)
def test_recomputes_same_rows_after_shuffle_output_loss(splitting, untidy_dir, name):
    job = get_all_jobs()[name]
    cached_rdd_count = splitting.sparkContext._jsc.getPersistentRDDs().size()
    result = job(splitting, untidy_dir)
    result.toArrow()
    assert splitting.sparkContext._jsc.getPersistentRDDs().size() <= cached_rdd_count

    drop_shuffle_output(splitting)
    assert_tables_equal(result.toArrow(), sql_table(untidy_dir, get_reference_sql(job)))
