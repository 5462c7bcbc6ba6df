"""Test that key check parallelism scales with row count, even with few session shuffle partitions."""

import pytest

from registrum import quality
from registrum.session import (
    HOT_KEY_THRESHOLD_CONF,
    overridden,
    shuffle_partitions,
    create_sized_session,
)
from tests.support import measured, write_export

ENROLLMENT_COUNT = 1_200_000


@pytest.fixture(scope="module")
def many_stays(spark, tmp_path_factory) -> str:
    data_dir = write_export(tmp_path_factory.mktemp("stays"))
    enrollments_df = spark.range(ENROLLMENT_COUNT).selectExpr(
        "id AS enrollment_id",
        "xxhash64(id) AS student_id",
        "1L AS group_id",
        "timestamp_ntz'2026-03-01' AS start_at",
        "CAST(NULL AS timestamp_ntz) AS end_at",
    )
    enrollments_df.write.parquet(f"{data_dir}/enrollment.parquet", mode="overwrite")
    return data_dir


@pytest.mark.parametrize(
    "check",
    [quality.validate_dataset, quality.duplicate_keys, quality.orphan_references],
)
def test_keys_are_distributed_across_tasks(spark, many_stays, check):
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}), measured(
        spark
    ) as metrics:
        result_df = check(spark, many_stays)
        result_df.count()
        assert result_df.sparkSession is spark and shuffle_partitions(spark) == 1
    assert 0 < metrics["one_task"] < 0.7 * ENROLLMENT_COUNT


def test_sized_session_preserves_finer_partitioning_and_other_config(spark):
    overrides = {HOT_KEY_THRESHOLD_CONF: "7", "spark.sql.files.maxPartitionBytes": "1k"}
    with overridden(spark, overrides):
        small_session = create_sized_session(spark, 0)
        large_session = create_sized_session(spark, 10**9)
    assert [large_session.conf.get(key) for key in overrides] == ["7", "1024"]
    assert large_session.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert [*map(shuffle_partitions, (small_session, large_session))] == [
        shuffle_partitions(spark),
        2000,
    ]
