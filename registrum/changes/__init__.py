"""Inserts, updates and deletes. Each job publishes the next state of the tables it changes."""

from registrum.changes.accounts import (
    insert_new_accounts,
    register_students,
    update_student_details,
)
from registrum.changes.children import copy_child_tables
from registrum.changes.deletes import (
    account_delete_blockers,
    delete_audit_entries,
    delete_invalid_grades,
    delete_schedule_versions,
    delete_unused_courses,
    delete_unused_programs,
)
from registrum.changes.enrollments import (
    close_finished_enrollments,
    merge_enrollment_history,
)
from registrum.changes.payments import append_payments, upsert_tuition_prices
from registrum.changes.seating import seat_admitted_students
from registrum.changes.setup import activate_schedule_versions, load_classrooms

__all__ = [
    "account_delete_blockers",
    "activate_schedule_versions",
    "append_payments",
    "close_finished_enrollments",
    "copy_child_tables",
    "delete_audit_entries",
    "delete_invalid_grades",
    "delete_schedule_versions",
    "delete_unused_courses",
    "delete_unused_programs",
    "insert_new_accounts",
    "load_classrooms",
    "merge_enrollment_history",
    "register_students",
    "seat_admitted_students",
    "update_student_details",
    "upsert_tuition_prices",
]
