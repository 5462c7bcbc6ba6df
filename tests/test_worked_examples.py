"""Test jobs on small inputs against hand-calculated results. All personal data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from registrum import catalogue, changes, derive, finance, ingest, quality, students
from registrum.sources.store import Store
from tests.support import DAY, csv_lines, march_datetime, rows, table, write_export


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory) -> str:
    """Write an export with known violations: teacher (1), students (2, 4), invalid role (3)."""
    retake = {"attempt_no": 0, "is_free": True, "fee": Decimal(0), "pay_status": "SEEN"}
    certificate = {"certificate_number": "C" * 31, "issued_at": None}
    grade = {
        "grade_id": 1,
        "student_user_id": 2,
        "retake": retake,
        "certificate": certificate,
    }
    payment = {
        "payment_id": 1,
        "student_id": 3,
        "price": Decimal("-0.01"),
        "status": "PAID ",
    }
    return write_export(
        tmp_path_factory.mktemp("faulty"),
        user_account=table(
            "account_role login fio is_active work_start_date",
            ("TEACHER", "same", "я" * 150, False, date(2026, 7, 2)),
            ("STUDENT", "same", "", True),
            ("student", "Same", "🎓" * 151, False),
            ("STUDENT", None, "Берг", False),
        ),
        course=table(
            "direction course_hours prereq_course_ids", ("IT", 0, [1, 1, 9, 9, None])
        ),
        teacher_course=[{"tuition_price": Decimal(0)}],
        study_group=table(
            "group_name capacity curator_teacher_id curator_staff_id",
            ("A", 11),
            ("B", 10, 1, 1),
        ),
        enrollment=table(
            "student_id end_at",
            (2, None),
            (2, DAY),
            (2, None),
            (2, datetime(2026, 1, 1)),
        ),
        schedule_version=table(
            "version_no is_active", (1, True), (2, False), (3, True)
        ),
        payment=[payment, payment],
        entrance_exam=[{"student_user_id": 2, "passed": False}],
        exam_grade=[grade, grade],
    )


EXPECTED_ROWS = {
    quality.missing_required_values: [
        ("course", "1", "prereq_course_ids"),
        ("exam_grade", "1", "certificate"),
        ("exam_grade", "1", "grade_value"),
        ("user_account", "1", "qualification"),
        ("user_account", "4", "login"),
    ],
    quality.duplicate_keys: [
        ("exam_grade", "grade_id", "1", 2),
        ("payment", "payment_id", "1", 2),
        ("user_account", "login", "same", 2),
    ],
    quality.single_active_violations: [
        ("enrollment", "2", 2, 1, 3),
        ("schedule_version", "2026/1", 2, 1, 3),
    ],
    quality.orphan_references: [
        ("course", "prereq_course_ids", "9", 1),
        ("payment", "student_id", "3", 1),
        ("study_group", "curator_staff_id", "1", 1),
    ],
    quality.range_violations: [
        ("course", "1", "course_hours", "0"),
        ("exam_grade", "1", "retake.attempt_no", "0"),
        ("payment", "1", "price", "-0.01"),
        ("study_group", "1", "capacity", "11"),
        ("user_account", "1", "work_start_date", "2026-07-02"),
    ],
    quality.cross_column_violations: [
        ("course", 1, "requires_itself"),
        ("enrollment", 4, "ends_before_start"),
        ("entrance_exam", 1, "admitted_without_pass"),
        ("study_group", 1, "no_curator"),
        ("study_group", 2, "two_curators"),
    ],
    quality.enum_violations: [
        ("exam_grade", "retake.pay_status", "SEEN", 1, 1),
        ("payment", "status", "PAID ", 1, 1),
        ("user_account", "account_role", "student", 1, 3),
    ],
    quality.overlong_text: [
        ("exam_grade", 1, "certificate.certificate_number", 31, 30),
        ("user_account", 3, "fio", 151, 150),
    ],
    changes.account_delete_blockers: [
        (1, "exam_grade.examiner_teacher_id", 1),
        (1, "payment.teacher_id", 1),
        (1, "study_group.curator_staff_id", 1),
        (1, "study_group.curator_teacher_id", 1),
        (1, "teacher_course.teacher_id", 1),
        (3, "payment.student_id", 1),
        (4, "none", 0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS, ids=lambda job: job.__name__)
def test_job_reports_only_expected_violations(spark, faulty_dir, job):
    assert rows(job(spark, faulty_dir)) == EXPECTED_ROWS[job]


def test_group_occupancy_counts_distinct_active_students(spark, export):
    enrollments = table(
        "student_id start_at end_at",
        (1, march_datetime(1), march_datetime(5)),
        (1, march_datetime(2), march_datetime(4)),
        (2, march_datetime(3), None),
        (3, march_datetime(5), None),
        (4, march_datetime(4), march_datetime(4)),
    )
    data_dir = export(study_group=[{"capacity": 1}, {}], enrollment=enrollments)
    assert rows(students.group_occupancy(spark, data_dir)) == [
        (1, 1, 2, 2, march_datetime(3), True),
        (2, 10, 0, 0, None, False),
    ]


def test_admission_funnel_counts_students_at_each_stage(spark, export):
    exam_attempts = [
        (1, march_datetime(2), False, True),
        (1, march_datetime(3), True, True),
        (2, march_datetime(2), True, False),
    ]
    exam_attempts += [
        (student_id, march_datetime(2), True, True) for student_id in (3, 4, 5)
    ]
    data_dir = export(
        entrance_exam=table("student_user_id taken_at passed admitted", *exam_attempts),
        study_group=[{}],
        enrollment=table(
            "student_id start_at",
            (3, march_datetime(1)),
            (4, march_datetime(4)),
            (5, march_datetime(2)),
        ),
        exam_grade=table(
            "student_user_id exam_date",
            (3, march_datetime(9)),
            (4, march_datetime(3)),
            (5, march_datetime(2)),
        ),
    )
    assert rows(students.admission_funnel(spark, data_dir)) == [(1, 5, 4, 3, 2, 1)]


def test_cohort_retention_counts_reenrollment_after_gap(spark, export):
    data_dir = export(
        study_group=table("academic_year semester", (2024, 2), (2026, 1), (2023, 3)),
        enrollment=table(
            "student_id group_id", (1, 1), (2, 1), (3, 1), (1, 2), (1, 2), (2, 3)
        ),
    )
    assert rows(students.cohort_retention(spark, data_dir)) == [
        (2024, 2, 0, 3, 3, 100),
        (2024, 2, 3, 3, 1, Decimal("33.33")),
    ]


def test_fee_ledger_breaks_ties_by_kind_and_sorts_null_dates_last(
    spark, export, out_dir
):
    payments = [
        (1, 100, "PAID"),
        (1, 100, "PAID"),
        (2, 50, "REFUND"),
        (3, None, "PAID"),
    ]
    data_dir = export(
        payment=table("payment_id price status", *payments),
        entrance_exam=[{"fee": Decimal(-7)}],
        exam_grade=[{"retake": {"fee": Decimal(20), "pay_status": "PAID"}}],
    )
    expected = [
        ("entrance", 1, 1, DAY, -7, -7),
        ("retake", 1, 1, None, 20, 113),
        ("tuition", 1, 1, DAY, 100, 93),
    ]
    assert rows(finance.fee_ledger(spark, data_dir, out_dir)) == expected
    assert rows(Store(spark, out_dir).read("fee_ledger")) == expected


def test_monthly_revenue_aggregates_by_payment_status(spark, export):
    payments = [(1, 90, "PAID")] * 2 + [
        (2, 100, "PAID"),
        (3, 30, "REFUND"),
        (4, 5, "paid"),
    ]
    data_dir = export(
        payment=table("payment_id price status", *payments),
        teacher_course=[{"teacher_id": 1, "tuition_price": Decimal(100)}] * 2,
    )
    assert rows(finance.monthly_revenue(spark, data_dir)) == [
        (DAY.date(), 1, 1, 4, 190, 30, 0, 1, 1)
    ]


def test_grade_exams_stores_earliest_non_null_score_with_new_id(spark, export, out_dir):
    scores = [
        (-3, march_datetime(1), None),
        (-3, march_datetime(2), 49),
        (-3, march_datetime(3), 99),
    ]
    scores += [(4, DAY, 50), (5, DAY, 70)]
    data_dir = export(
        study_group=[{}],
        enrollment=table("student_id end_at", (-3, None), (4, None), (5, DAY)),
        teacher_course=table("teacher_id", (8,), (7,)),
        exam_grade=table("student_user_id exam_date grade_value", *scores),
    )
    assert rows(derive.grade_exams(spark, data_dir, out_dir, pass_mark=50)) == [
        (-3, 1, 8, None, march_datetime(2), 49, False),
        (4, 1, 7, None, DAY, 50, True),
    ]
    stored_df = Store(spark, out_dir).read("graded_attempt")
    assert rows(stored_df, "grade_id", "student_user_id", "grade_value") == [
        (6, -3, 49),
        (7, 4, 50),
    ]


def test_program_overview_compares_price_to_lowest_course_tuition(spark, export):
    def build_program_entries(*entries: tuple) -> list[dict]:
        return table("program_id seq_no", *entries)

    data_dir = export(
        program=table(
            "program_name price", ("Both", 100), ("Unpriced", 5), ("Draft", None)
        ),
        course=table(
            "course_hours programs",
            (10, build_program_entries((1, None))),
            (-4, build_program_entries((1, 9), (1, 2), (2, 1))),
            (None, build_program_entries((2, 1))),
        ),
        teacher_course=table(
            "teacher_id course_id tuition_price",
            (1, 1, 0),
            (2, 1, 70),
            (2, 2, 50),
            (3, 2, 60),
        ),
        program_teacher=table(
            "program_id teacher_id price", (1, 1, 8), (1, 1, 8), (1, 9, None)
        ),
        study_group=[{"program_id": 1}] * 2,
        enrollment=table("student_id group_id end_at", (1, 1), (1, 2), (2, 1, DAY)),
    )
    assert rows(catalogue.program_overview(spark, data_dir)) == [
        (1, "Both", 100, 2, "2,1", 6, 120, 20, 2, 8, 1, 1),
        (2, "Unpriced", 5, 2, "2,3", -4, None, None, 0, 0, 2, 0),
        (3, "Draft", None, 0, "", 0, None, None, 0, 0, 0, 0),
    ]


def test_reconcile_delivery_compares_only_columns_in_header(spark, export, out_dir):
    records = ["1,Old,5,", "1.0,Берг,5,", "2,Яров,5,", "3,Учитель,5,", "x,Bad,5,"]
    data_dir = export(
        user_account=table(
            "fio phone email account_role",
            ("Берг", None, "kept@example.test"),
            (" Яров", "007"),
            ("Учитель", None, None, "TEACHER"),
        ),
        csv_line=csv_lines(student=["user_id,fio,group_id,phone", *records]),
    )
    assert rows(ingest.reconcile_delivery(spark, data_dir, out_dir)) == [
        ("student", "1", 3, "same", ""),
        ("student", "2", 4, "changed", "fio,phone"),
        ("student", "3", 5, "new", ""),
    ]
    store = Store(spark, out_dir)
    assert rows(store.read("delivery_difference")) == [
        ("student", "2", 4, "fio", " Яров", "Яров"),
        ("student", "2", 4, "phone", "007", None),
    ]
    counts = rows(store.read("delivery_outcome_count"))
    assert len(counts) == 11 and ("student", 1, 1, 1, 1) in counts
