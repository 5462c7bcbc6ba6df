"""Tests for the standard reports against hand-calculated results."""

from datetime import datetime
from decimal import Decimal

from registrum import reports
from registrum.session import overridden
from tests.support import measured, physical_plan, rows


def teacher(**columns) -> dict:
    return {
        "account_role": "TEACHER",
        "fio": "Берг",
        "qualification": "Lead",
        **columns,
    }


def test_course_outcomes(spark, export):
    data_dir = export(
        schedule_version=[{}, {}, {}],
        user_account=[
            teacher(fio="Яров"),
            teacher(),
            teacher(),
            teacher(qualification=None),
        ],
        course=[{"course_name": "SQL"}],
        teacher_course=[{"course_id": 1}] * 4,
        study_group=[
            {"course_id": 1},
            {"course_id": 1},
            {"course_id": 2},
            {"course_id": 3},
        ],
        enrollment=[
            *(
                {"student_id": student_id, "group_id": 1}
                for student_id in (11, 11, 12, 13)
            ),
            {"student_id": 11, "group_id": 3},
            {"student_id": 11, "group_id": 4, "end_at": datetime(2026, 4, 1)},
        ],
        exam_grade=[
            {"student_user_id": 11, "passed": False},
            {"student_user_id": 11, "passed": True, "retake": {"attempt_no": 1}},
            {"student_user_id": 12, "passed": False},
        ],
    )
    third_pct = Decimal("33.33")
    expected = [
        (1, "SQL", "Берг (Lead), Яров (Lead)", 3, 2, third_pct, third_pct, third_pct),
        (2, None, "—", 1, 1, 0, 0, 0),
    ]
    assert rows(reports.course_outcomes(spark, data_dir, term=(2026, 1))) == expected
    assert rows(reports.course_outcomes(spark, data_dir, term_offset=2)) == expected
    assert reports.course_outcomes(spark, data_dir).isEmpty()


def test_teacher_workload(spark, export):
    slot = {"academic_year": 2026, "semester": 1, "day_of_week": 3, "pair_no": 1}
    tables = {
        "user_account": [
            teacher(),
            teacher(workslots=[slot, slot, slot | {"semester": 2}]),
        ],
        "study_group": [
            {"curator_teacher_id": 2},
            {"academic_year": 2025, "curator_teacher_id": 1},
        ],
        "enrollment": [
            {"student_id": 11, "group_id": 1},
            {"student_id": 12, "group_id": 2},
        ],
        "schedule_item": [
            {"day_of_week": 5},
            {"day_of_week": 2, "group_id": 2, "course_id": 2},
        ],
    }
    actual = rows(
        reports.teacher_workload(spark, export(schedule_version=[{}], **tables))
    )
    assert [row[3:] for row in actual] == [
        (2, 1, 0, 2, 1, 2, 1, "Нет"),
        (0, 0, 1, -1, 0, -1, 0, "Да"),
    ]
    without_version = rows(reports.teacher_workload(spark, export(**tables)))
    assert [row[3:] for row in without_version] == [(0, 0, 0, -1, 0, -1, 0, "Нет")] * 2


def test_cooccurrence_matrix_infers_columns_when_courses_is_none(spark, export):
    programs = {1: [7, 8], 2: [7, 8], 3: [8], 4: [9], 5: []}
    courses = [
        {"programs": [{"program_id": p} for p in ids]} for ids in programs.values()
    ]
    data_dir = export(course=courses)
    matrix_df = reports.course_cooccurrence_matrix(spark, data_dir, courses=None)
    assert matrix_df.columns == ["row_course", "c_1", "c_2", "c_3", "c_4"]
    assert rows(matrix_df) == [(1, 0, 1, 1, 0), (2, 1, 0, 1, 0), (3, 1, 1, 0, 0)]


def test_cooccurrence_matrix_has_a_column_per_course_in_large_catalogue(spark, export):
    courses = [{"programs": [{"program_id": max(i, 1)}]} for i in range(10_001)]
    matrix_df = reports.course_cooccurrence_matrix(
        spark, export(course=courses), courses=None
    )
    assert rows(matrix_df) == [(1, 0, 1, *[0] * 9999), (2, 1, 0, *[0] * 9999)]


def test_outcomes_scan_attempts_once_and_shuffle_only_the_cohort(spark, export):
    history = [{"student_user_id": student_id} for student_id in range(1, 5001)]
    data_dir = export(study_group=[{}], enrollment=[{}], exam_grade=history)
    with measured(spark) as metrics:
        outcomes_df = reports.course_outcomes(spark, data_dir, term=(2026, 1))
        assert rows(outcomes_df, "enrolled_students", "passed_pct", "retake_pct") == [
            (1, 100, 0)
        ]
    assert metrics["read"] < 5100 and metrics["shuffled"] < 100


def test_student_profile(spark, export):
    payment = {"payment_id": 1, "student_id": 2, "price": Decimal(100)}
    data_dir = export(
        user_account=[{}, {}],
        course=[{"course_name": "SQL"}, {"course_name": "Go"}],
        enrollment=[{"student_id": 2}],
        schedule_version=[{}, {"version_no": 2, "is_active": False}],
        schedule_item=[{"day_of_week": 7}, {"schedule_version_id": 2, "course_id": 2}],
        payment=[payment, payment, payment | {"payment_id": 2, "status": "REFUND"}],
        exam_grade=[
            {"student_user_id": 2, "course_id": 2, "grade_value": score}
            for score in (70, 75, None)
        ],
    )
    assert [row[4:] for row in rows(reports.student_profile(spark, data_dir))] == [
        (None, 0, 0, 0, "Да", None, "Нет"),
        ("Go", 1, 0, 100, "Нет", Decimal("72.50"), "Да"),
    ]


def test_acknowledgement_requires_seen_or_approved_for_current_version(spark, export):
    acks = [(1, "SEEN"), (1, "APPROVED"), (1, "REJECTED"), (1, None), (9, "APPROVED")]
    data_dir = export(
        schedule_version=[{}],
        user_account=[
            teacher(acks=[{"schedule_version_id": v, "status": s}]) for v, s in acks
        ],
        course=[{"course_name": "SQL"}],
        schedule_item=[
            *({"teacher_id": i} for i in range(1, 6)),
            {"teacher_id": 5, "course_id": 9},
        ],
    )
    actual = rows(
        reports.unacknowledged_schedules(spark, data_dir),
        "teacher_id",
        "unacknowledged_pct",
    )
    assert actual == [(3, 100), (4, 100), (5, 50)]


def test_teacher_workload_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(reports.teacher_workload(spark, sample_dir))
    scans = [line for line in plan.splitlines() if "schedule_item.parquet" in line]
    assert scans and all("EqualTo(schedule_version_id," in scan for scan in scans)
    assert "IsNull(end_at)" in plan
    assert "password_hash" not in plan and "interests" not in plan
