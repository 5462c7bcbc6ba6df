"""Tests that random sampling is valid, uniform, and deterministic per seed in any row order."""

from collections import Counter, defaultdict

import pytest

from registrum.derive import assign_group_teachers
from registrum.derive.teaching import UnstaffedCourseError
from registrum.lookups import second_marking_sample
from registrum.sources.store import Store
from registrum.students import sample_students_per_course
from registrum.timetable import eligible_rooms
from tests.support import rows, sql_rows


def test_assigned_teachers_are_qualified(splitting, untidy_dir, out_dir):
    offers = defaultdict(set)
    offers_sql = "SELECT course_id, teacher_id, tuition_price FROM teacher_course"
    for course, *offer in sql_rows(untidy_dir, offers_sql):
        offers[course].add(tuple(offer))
    assignments = rows(assign_group_teachers(splitting, untidy_dir, out_dir))
    groups = sql_rows(
        untidy_dir, "SELECT group_id, course_id FROM study_group ORDER BY ALL"
    )
    assert [row[:2] for row in assignments] == groups
    for _, course, count, *offer in assignments:
        assert count == len(offers[course])
        assert tuple(offer) in (offers[course] or {(None, None)})

    unstaffed_counts = Counter(course for _, course in groups if not offers[course])
    unstaffed_df = Store(splitting, out_dir).read("unstaffed_course")
    assert dict(rows(unstaffed_df, "course_id", "group_count")) == unstaffed_counts
    with pytest.raises(UnstaffedCourseError):
        assign_group_teachers(splitting, untidy_dir, strict=True)


@pytest.mark.parametrize("seats", [[], [-1, 0, 5, 10, 10, 32767]])
def test_selected_rooms_have_sufficient_capacity(spark, export, seats):
    sizes = [-32768, -1, 0, 1, 5, 6, 10, 11, 32767]
    data_dir = export(
        classroom=[{"capacity": n} for n in seats],
        study_group=[{"capacity": n} for n in sizes],
    )
    actual = rows(eligible_rooms(spark, data_dir))
    assert [row[1] for row in actual] == sizes
    for _, group_size, count, min_capacity, room in actual:
        eligible = {i: n for i, n in enumerate(seats, 1) if n >= group_size}
        assert (count, min_capacity) == (
            len(eligible),
            min(eligible.values(), default=None),
        )
        assert room in (eligible or {None})


def test_samples_are_drawn_without_replacement(spark, untidy_dir):
    enrolled_sql = """SELECT course_id, list(DISTINCT student_id) FROM enrollment
        JOIN study_group USING (group_id) WHERE end_at IS NULL GROUP BY ALL"""
    sample = rows(sample_students_per_course(spark, untidy_dir, size=3))
    populations = dict(sql_rows(untidy_dir, enrolled_sql))
    assert {row[0] for row in sample} == populations.keys()
    for course, students in populations.items():
        _, draw_numbers, sampled_ids, sizes = zip(
            *(row for row in sample if row[0] == course)
        )
        assert draw_numbers == (1, 2, 3)[: len(students)] and set(sizes) == {
            len(students)
        }
        assert len(set(sampled_ids)) == len(sampled_ids) and set(sampled_ids) <= set(
            students
        )


@pytest.mark.parametrize(
    ("job", "choice", "picks"),
    [
        (assign_group_teachers, "teacher_id", 600),
        (eligible_rooms, "classroom_id", 600),
        (sample_students_per_course, "student_id", 1200),
        (second_marking_sample, "grade_id % 4 + 1", 100),
    ],
)
def test_sampling_is_uniform_and_deterministic(spark, export, job, choice, picks):
    ids = (1, 1, 1, 1, 2, 3, 4)
    tables = {
        "study_group": [{"group_id": g, "course_id": g} for g in range(600)],
        "teacher_course": [
            {"teacher_id": t, "course_id": c} for c in range(600) for t in ids
        ],
        "enrollment": [
            {"student_id": s, "group_id": g} for g in range(600) for s in ids
        ],
        "classroom": [{"classroom_id": i, "capacity": 10 * i} for i in range(1, 5)],
        "exam_grade": [{"grade_id": 4 * i + k} for i in range(600) for k in ids],
    }
    data_dir = export(**tables)
    result = job(spark, data_dir)
    counts = Counter(value for (value,) in rows(result, choice))
    assert counts.total() == picks and counts.keys() == {1, 2, 3, 4}
    # Chi-square test for uniformity: 16.3 is the critical value at p = 0.001 for four categories.
    assert sum((n - picks / 4) ** 2 / (picks / 4) for n in counts.values()) < 16.3

    reversed_dir = export(**{name: records[::-1] for name, records in tables.items()})
    assert (
        rows(job(spark, reversed_dir))
        == rows(result)
        != rows(job(spark, data_dir, seed=1))
    )
