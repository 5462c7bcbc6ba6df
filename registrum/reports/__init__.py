"""The five standard reports on courses, teachers and students."""

from registrum.reports.acknowledgements import unacknowledged_schedules
from registrum.reports.cooccurrence import course_cooccurrence_matrix
from registrum.reports.outcomes import course_outcomes
from registrum.reports.profiles import student_profile
from registrum.reports.workload import teacher_workload

__all__ = [
    "course_cooccurrence_matrix",
    "course_outcomes",
    "student_profile",
    "teacher_workload",
    "unacknowledged_schedules",
]
