"""Tests that timetables are valid, maximal (no further lesson fits) and deterministic."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from registrum.operators.frames import create_literal_df
from registrum.session import HOT_KEY_THRESHOLD_CONF, overridden
from registrum.sources.dataset import Dataset, open_tables
from registrum.timetable import build_timetable
from registrum.timetable.placement import TimetableClashError, build_validated_lessons
from tests.support import SKEW_SPLIT_CONF, rows, sql_rows

WEEK = list(product(range(1, 8), range(1, 7)))


def assert_valid_and_maximal(data_dir: str, lessons: list[tuple]) -> None:
    term_groups_sql = "FROM study_group WHERE academic_year = 2026 AND semester = 1"
    group_rows = sql_rows(
        data_dir, f"SELECT group_id, course_id, capacity {term_groups_sql}"
    )
    groups = {group: rest for group, *rest in group_rows}
    room_capacities = dict(
        sql_rows(data_dir, "SELECT classroom_id, capacity FROM classroom")
    )
    teachers_by_course = defaultdict(set)
    for course, teacher in sql_rows(
        data_dir, "SELECT course_id, teacher_id FROM teacher_course"
    ):
        teachers_by_course[course].add(teacher)

    assert [lesson[:2] for lesson in lessons] == list(product(sorted(groups), (1, 2)))
    assert len({(lesson[0], lesson[3]) for lesson in lessons}) == len(groups)
    bookings = Counter()
    for group, _, course, teacher, day, period, room in lessons:
        assert course == groups[group][0]
        assert teacher in (teachers_by_course[course] or {None})
        if room is None:
            assert (day, period) == (None, None)
        else:
            assert (
                teacher is not None
                and (day, period) in WEEK
                and room_capacities[room] >= groups[group][1]
            )
            bookings.update(
                (resource, day, period)
                for resource in (("g", group), ("t", teacher), ("r", room))
            )
    assert set(bookings.values()) <= {1}

    for group, _, _, teacher, _, _, room in lessons:
        if room is None and teacher is not None:
            eligible_rooms = [
                r
                for r, capacity in room_capacities.items()
                if capacity >= groups[group][1]
            ]
            for slot, candidate_room in product(WEEK, eligible_rooms):
                required_resources = (
                    ("g", group),
                    ("t", teacher),
                    ("r", candidate_room),
                )
                assert any(bookings[resource, *slot] for resource in required_resources)


@pytest.mark.parametrize("data", ["sample_dir", "untidy_dir", "empty_dir"])
def test_timetable_is_published_as_new_version(request, spark, out_dir, data):
    data_dir = request.getfixturevalue(data)
    lessons = rows(build_timetable(spark, data_dir, out_dir))
    assert_valid_and_maximal(data_dir, lessons)

    tables = open_tables(spark, out_dir)
    version = max(tables["schedule_version"].collect())
    assert (version.academic_year, version.semester, version.is_active) == (
        2026,
        1,
        False,
    )
    published_df = tables["schedule_item"].filter(f"schedule_version_id = {version[0]}")
    placed = sorted(
        (lesson[0], *lesson[4:]) for lesson in lessons if lesson[6] is not None
    )
    assert (
        rows(published_df, "group_id", "day_of_week", "pair_no", "classroom_id")
        == placed
    )
    assert tables.store.read("unplaced_lesson").count() == len(lessons) - len(placed)


def test_timetable_is_valid_and_deterministic_with_few_rooms_and_overloaded_teacher(
    spark, export
):
    groups = [
        {
            "group_id": i,
            "course_id": 1 if i < 30 else i % 5,
            "capacity": (4, 10, 10, 20, 99)[i % 5],
        }
        for i in range(90)
    ]
    tables = {
        "teacher_course": [
            {"teacher_id": t, "course_id": min(t, 4)} for t in range(1, 7)
        ],
        "classroom": [{"capacity": capacity} for capacity in (5, 10, 20)],
    }
    data_dir = export(study_group=groups, **tables)
    lessons = rows(build_timetable(spark, data_dir))
    assert_valid_and_maximal(data_dir, lessons)
    with overridden(spark, SKEW_SPLIT_CONF | {HOT_KEY_THRESHOLD_CONF: "100"}):
        assert (
            rows(build_timetable(spark, export(study_group=groups[::-1], **tables)))
            == lessons
        )


def test_double_booked_teacher_fails_validation(spark, empty_dir, out_dir):
    schema = (
        "group_id int, lesson_no int, course_id int, teacher_id int, classroom_id int"
    )
    lessons_df = create_literal_df(spark, [(1, 1, 1, 5, 1), (2, 1, 1, 5, 2)], schema)
    lessons_df = lessons_df.selectExpr("*", "1 AS day_of_week", "1 AS pair_no")
    with pytest.raises(TimetableClashError, match="teacher 5"):
        build_validated_lessons(
            Dataset.for_change(spark, empty_dir, out_dir), lessons_df, 1
        )
