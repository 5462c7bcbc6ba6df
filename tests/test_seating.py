"""Tests for parallel seat allocation against a sequential reference implementation."""

import random
from collections import Counter

import pytest

from registrum.changes import seat_admitted_students
from registrum.changes.seating import UNSEATED_TABLE
from registrum.operators import allocation
from registrum.operators.allocation import allocate_first_come_first_served
from registrum.operators.frames import create_literal_df
from registrum.sources.store import Store
from tests.support import march_datetime, rows, table


def allocate_sequentially(requests: list[tuple], capacities: dict) -> list[tuple]:
    granted = {}
    remaining_capacity = Counter(capacities)
    for priority, (claimant, resource) in enumerate(requests):
        if claimant not in granted and remaining_capacity[resource] > 0:
            granted[claimant] = (priority, claimant, resource)
            remaining_capacity[resource] -= 1
    return sorted(granted.values())


def allocate_with_spark(spark, requests: list[tuple], capacities: dict) -> list[tuple]:
    request_rows = [(priority, *request) for priority, request in enumerate(requests)]
    requests_df = create_literal_df(
        spark, request_rows, "turn bigint, claimant bigint, resource bigint"
    )
    capacities_df = create_literal_df(
        spark, capacities.items(), "resource bigint, places bigint"
    )
    return rows(allocate_first_come_first_served(requests_df, capacities_df))


@pytest.mark.parametrize("walked", [3, 1000])
def test_skewed_random_requests_match_sequential_allocation(
    splitting, monkeypatch, walked
):
    monkeypatch.setattr(allocation, "_WALKED_PER_PASS", walked)
    rng = random.Random(walked)
    requests = [
        (rng.randrange(300), max(rng.randrange(-30, 60), 0)) for _ in range(900)
    ]
    capacities = {resource: rng.randrange(-1, 7) for resource in range(55)} | {0: 60}
    assert allocate_with_spark(
        splitting, requests, capacities
    ) == allocate_sequentially(requests, capacities)


def test_rejection_chains_are_resolved_in_parallel(spark, monkeypatch):
    """Each claimant loses their first choice to the previous one and takes the next one's."""
    passes = []
    original_filter = allocation._still_waiting
    monkeypatch.setattr(allocation, "_WALKED_PER_PASS", 40)
    monkeypatch.setattr(
        allocation, "_still_waiting", lambda *a: passes.append(1) or original_filter(*a)
    )
    requests = [
        (chain_start + (step + 1) // 2, chain_start + step // 2)
        for step in range(40)
        for chain_start in range(0, 2000, 100)
    ]
    capacities = dict.fromkeys(range(2000), 1)
    assert allocate_with_spark(spark, requests, capacities) == allocate_sequentially(
        requests, capacities
    )
    assert len(passes) == 2


def test_seating_assigns_expected_groups_and_is_idempotent(spark, export, out_dir):
    data_dir = export(
        user_account=[*[{}] * 7, {"account_role": "TEACHER"}],
        study_group=table(
            "group_id course_id capacity academic_year",
            (1, 1, 2, 2027),
            (2, 1, 1, 2027),
            (3, 2, 1, 2027),
            (4, 2, 9, 2026),
            (5, 1, -3, 2027),
        ),
        enrollment=table(
            "enrollment_id student_id group_id end_at",
            (3, 99, 1, None),
            (4, 99, 1, None),
            (5, 6, 4, None),
            (9, 7, 4, march_datetime(2)),
        ),
        entrance_exam=table(
            "student_user_id course_id taken_at admitted",
            (3, 1, march_datetime(3), True),
            (2, 1, march_datetime(2), True),
            (1, 1, march_datetime(2), True),
            (1, 2, march_datetime(4), True),
            (3, 2, march_datetime(5), True),
            (4, 2, march_datetime(6), True),
            (3, 1, march_datetime(7), True),
            (5, 1, march_datetime(1), False),
            (6, 1, march_datetime(1), True),
            (7, 2, march_datetime(1), True),
            (8, 1, march_datetime(1), True),
        ),
    )
    options = {"term": (2027, 1), "as_of": march_datetime(20)}
    assert rows(seat_admitted_students(spark, data_dir, out_dir, **options)) == [
        (1, 3, 1, "no_seat", None, None),
        (2, 2, 1, "seated", 1, 10),
        (3, 1, 1, "seated", 2, 11),
        (4, 1, 2, "already_seated", None, None),
        (5, 3, 2, "seated", 3, 12),
        (6, 4, 2, "no_seat", None, None),
        (7, 3, 1, "already_seated", None, None),
    ]
    enrollments = rows(Store(spark, out_dir).read("student_group_enrollment"))
    assert enrollments[:4] == rows(spark.read.parquet(f"{data_dir}/enrollment.parquet"))
    assert enrollments[4:] == [
        (*ids, march_datetime(20), None) for ids in ((10, 2, 1), (11, 1, 2), (12, 3, 3))
    ]
    assert rows(Store(spark, out_dir).read(UNSEATED_TABLE)) == [
        (4, 1, march_datetime(6))
    ]

    rerun_df = seat_admitted_students(spark, data_dir, out_dir, **options)
    assert rows(rerun_df) == [(6, 4, 2, "no_seat", None, None)]
    assert rows(Store(spark, out_dir).read("student_group_enrollment")) == enrollments
