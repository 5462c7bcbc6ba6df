"""Test each lookup against hand-computed results on a small school dataset. All people are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from registrum import lookups
from tests.support import (
    DAY,
    march_datetime,
    rows,
    run_cases_concurrently,
    table,
    write_export,
)

LONG_ID = 1_234_567
OVERPAID = Decimal("100.01")
SMALL_CHANGE = Decimal("0.05")
WEEK = [(day, pair) for day in range(1, 8) for pair in range(1, 7)]

SCHOOL_TABLES = {
    "user_account": table(
        "account_role fio is_active last_login_at phone email qualification work_start_date",
        (
            *("TEACHER", "Берг", True, datetime(2026, 6, 30, 23, 59), None),
            *(" Berg@School.Example\xa0", "Доцент", date(2020, 12, 31)),
        ),
        ("TEACHER", "Ким", False, None, None, "kim@school"),
        ("ADMIN", "Лан", True),
        ("STUDENT", "Орёл", True, march_datetime(2), "007"),
        ("STUDENT", None, True, march_datetime(5), ""),
        ("student", "Чужой", False),
    ),
    "course": table(
        "course_name direction course_hours",
        *[("Алгебра", "Math", 3), ("Логика", "IT", 0), ("Сети", "IT", None)],
    ),
    "teacher_course": table(
        "teacher_id course_id tuition_price",
        *[
            (1, 1, 100),
            (1, 1, 100),
            (2, 1, 50),
            (1, 2, 10),
            (2, 2, 10),
            (1, 3, 0),
            (2, 3, None),
        ],
    ),
    "study_group": table(
        "group_name course_id capacity curator_staff_id curator_teacher_id",
        *[("A", 1, 10, 3), ("B", 1, 5, 1, 1), ("C", 9, 7)],
    ),
    "enrollment": table(
        "student_id group_id start_at end_at",
        *[
            (4, 1, DAY, march_datetime(2)),
            (4, 2, march_datetime(2)),
            (4, 3, march_datetime(2)),
            (6, 1, DAY),
        ],
    ),
    "classroom": [{}],
    "schedule_version": table(
        "academic_year semester is_active",
        (2026, 1, True),
        (2026, 2, False),
        (2025, 2, True),
    ),
    "schedule_item": table(
        "schedule_version_id day_of_week pair_no teacher_id course_id",
        *[
            (1, 1, 1, 1, 1),
            (1, 1, 1, 1, 1),
            (1, 6, 2, 1, 2),
            (2, 7, 1, 2, 1),
            (3, 8, 1, 2, 1),
        ],
    ),
    "payment": table(
        "payment_id student_id teacher_id course_id price status accepted_by_staff_user_id",
        *[(1, 4, 1, 1, OVERPAID, "PAID", 3)] * 2,
        (2, 4, 1, 1, 100, "PAID", None),
        (3, 4, 1, 2, None, "PAID", None),
        (4, 5, 2, 1, 60, "REFUND", 3),
        (5, 5, 2, 1, 60, "paid", 3),
        (LONG_ID, 6, 2, 1, SMALL_CHANGE, "PAID", 3),
    ),
    "entrance_exam": table(
        "student_user_id course_id grade_value passed admitted pay_status",
        (4, 1, 60, True, True, "PAID"),
        (5, 1, None, False, True, "UNPAID"),
        (5, 2, 59, False, False, "NOT_REQUIRED"),
    ),
    "exam_grade": table(
        "grade_id student_user_id course_id examiner_teacher_id grade_value passed",
        *[(1, 4, 1, 1, 55, False), (4, 5, 2, 2, None, False)] * 2,
        (2, 4, 1, 1, 60, False),
        (3, 5, 1, 1, 54, True),
    ),
    "events": table("user_id event_type props ts", (3, "login", None, DAY)),
}

# Maps a lookup name and optional columns to compare (default: all) to the expected sorted rows.
EXPECTED_ROWS = {
    "near_misses": [(1, 4, 1, 55)],
    "doubtful_pass_flags": [(2, 60, False), (3, 54, True)],
    "course_average_grades": [(1, Decimal("56.33")), (2, None)],
    "examiner_pass_rates": [(1, Decimal("33.33")), (2, 0)],
    "students_per_examiner": [(1, 2), (2, 1)],
    "struggling_students": [(4, 1, 2)],
    "second_marking_sample grade_id": [(1,), (2,), (3,), (4,)],
    "exam_history exam_kind exam_id grade_value": [
        *[("entrance", 1, 60), ("entrance", 2, None), ("entrance", 3, 59)],
        *[("final", 1, 55), ("final", 2, 60), ("final", 3, 54), ("final", 4, None)],
    ],
    "entrance_results": [(1, 1, 1, 1), (2, 0, 1, 0)],
    "admission_notices": [(1, "Да", "Да"), (2, "Нет", "Да"), (3, "Нет", "Нет")],
    "exam_paper_variants student_id group_id variant_no": [
        (4, 2, 3),
        (4, 3, 4),
        (6, 1, 4),
    ],
    "running_enrollments enrollment_id": [(2,), (3,), (4,)],
    "class_lists": [(2, "B", "Алгебра", 4, "Орёл")],
    "group_curators": [(1, "Лан", None), (2, None, "Берг"), (3, None, None)],
    "course_seats": [(1, "Алгебра", 15), (9, None, 7)],
    "enrollment_destinations": [(1, 4, 1, 3), (2, 4, 2, 3), (3, 4, 3, 3), (4, 6, 1, 1)],
    "current_timetable schedule_item_id": [(1,), (2,), (3,)],
    "weekend_lessons schedule_item_id": [(3,), (4,)],
    "lessons_per_slot": [(1, 1, 1, 2), (1, 6, 2, 1), (2, 7, 1, 1), (3, 8, 1, 1)],
    "scheduled_offers": [(1, 1), (1, 2), (2, 1)],
    "weekly_teaching_load": [(1, 2, 0, 0, 0, 0, 1, 0)],
    "idle_teachers": [(2, "Ким")],
    "free_room_slots": [(1, *slot) for slot in WEEK if slot not in ((1, 1), (6, 2))],
    "reversed_payments payment_id": [(4,)],
    "overpayments": [(1, 1, 1, OVERPAID, 100)],
    "payer_standing": [(4, True), (5, False), (6, True)],
    "cashier_takings": [(None, 100), (3, Decimal("100.06"))],
    "instalment_habits": [(1, 2), (2, 1)],
    "receipts receipt_number": [
        (f"RCPT-{n}",) for n in ("000001", "000002", "000003", "1234567")
    ],
    "bank_export": [
        *[(1, DAY.date(), 10_001), (2, DAY.date(), 10_000)],
        *[(3, DAY.date(), None), (LONG_ID, DAY.date(), 5)],
    ],
    "entrance_fee_deadlines": [(2, 5, 0, datetime(2026, 2, 26))],
    "cheapest_offers course_id teacher_id tuition_price": [(1, 2, 50), (2, 1, 10)],
    "premium_offers": [(1, 1, 100)],
    "hourly_prices": [
        *[(1, 1, Decimal("33.33")), (1, 2, None), (1, 3, None)],
        *[(2, 1, Decimal("16.67")), (2, 2, None), (2, 3, None)],
    ],
    "teacher_directory": [(1, "Берг", "Доцент", 2020), (2, "Ким", None, None)],
    "teacher_badges": [(1, "Берг (Доцент)"), (2, None)],
    "teacher_subjects": [(1, "IT, Math"), (2, "IT, Math")],
    "student_contacts": [(4, "Орёл", "007", "—"), (5, "—", "", "—")],
    "mailing_addresses": [
        (1, "berg@school.example", "school.example"),
        (2, "kim@school", None),
    ],
    "student_activity": [(4, True, True, False), (5, False, False, True)],
    "teacher_student_contacts": [(1, 4), (1, 5), (2, 5), (2, 6)],
    "account_idle_days user_id idle_days": [(1, 1), (3, 122), (4, 121), (5, 118)],
    "audit_entries": [(1, 3, "login", None, DAY)],
}


@pytest.fixture(scope="module")
def school_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("school"), **SCHOOL_TABLES)


@pytest.fixture(scope="module")
def answer(request, spark, school_dir):
    def run_lookup(question: str) -> list[tuple]:
        lookup_name, *columns = question.split()
        return rows(getattr(lookups, lookup_name)(spark, school_dir), *columns)

    yield from run_cases_concurrently(request, test_answer, run_lookup)


@pytest.mark.parametrize("question", EXPECTED_ROWS)
def test_answer(answer, question):
    assert answer(question=question) == EXPECTED_ROWS[question]


def test_largest_payments_sorts_by_price_desc_nulls_last(spark, school_dir):
    payments = lookups.largest_payments(spark, school_dir, count=3).collect()
    assert [row.payment_id for row in payments] == [1, 2, LONG_ID]


def test_accounts_by_last_login_sorts_nulls_first_within_role(spark, school_dir):
    accounts = lookups.accounts_by_last_login(spark, school_dir).collect()
    assert [row.user_id for row in accounts] == [3, 5, 4, 2, 1, 6]


def test_newest_accounts_page_returns_partial_last_page(spark, school_dir):
    page_df = lookups.newest_accounts_page(spark, school_dir, offset=4, size=3)
    assert rows(page_df, "user_id", "place") == [(5, 5), (6, 6)]
