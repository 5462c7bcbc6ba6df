"""Common administrative lookup queries and their reference SQL."""

from registrum.lookups.exams import (
    admission_notices,
    course_average_grades,
    doubtful_pass_flags,
    entrance_results,
    exam_history,
    exam_paper_variants,
    examiner_pass_rates,
    near_misses,
    second_marking_sample,
    struggling_students,
    students_per_examiner,
)
from registrum.lookups.groups import (
    class_lists,
    course_seats,
    current_timetable,
    enrollment_destinations,
    free_room_slots,
    group_curators,
    idle_teachers,
    lessons_per_slot,
    running_enrollments,
    scheduled_offers,
    weekend_lessons,
    weekly_teaching_load,
)
from registrum.lookups.money import (
    bank_export,
    cashier_takings,
    cheapest_offers,
    entrance_fee_deadlines,
    hourly_prices,
    instalment_habits,
    largest_payments,
    overpayments,
    payer_standing,
    premium_offers,
    receipts,
    reversed_payments,
)
from registrum.lookups.people import (
    account_idle_days,
    accounts_by_last_login,
    audit_entries,
    mailing_addresses,
    newest_accounts_page,
    student_activity,
    student_contacts,
    teacher_badges,
    teacher_directory,
    teacher_student_contacts,
    teacher_subjects,
)

__all__ = [
    "account_idle_days",
    "accounts_by_last_login",
    "admission_notices",
    "audit_entries",
    "bank_export",
    "cashier_takings",
    "cheapest_offers",
    "class_lists",
    "course_average_grades",
    "course_seats",
    "current_timetable",
    "doubtful_pass_flags",
    "enrollment_destinations",
    "entrance_fee_deadlines",
    "entrance_results",
    "exam_history",
    "exam_paper_variants",
    "examiner_pass_rates",
    "free_room_slots",
    "group_curators",
    "hourly_prices",
    "idle_teachers",
    "instalment_habits",
    "largest_payments",
    "lessons_per_slot",
    "mailing_addresses",
    "near_misses",
    "newest_accounts_page",
    "overpayments",
    "payer_standing",
    "premium_offers",
    "receipts",
    "reversed_payments",
    "running_enrollments",
    "scheduled_offers",
    "second_marking_sample",
    "struggling_students",
    "student_activity",
    "student_contacts",
    "students_per_examiner",
    "teacher_badges",
    "teacher_directory",
    "teacher_student_contacts",
    "teacher_subjects",
    "weekend_lessons",
    "weekly_teaching_load",
]
