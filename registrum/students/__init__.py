"""Student enrollment, retention, exam and progress analytics."""

from registrum.students.enrollment import (
    cohort_retention,
    daily_enrollment_headcount,
    group_occupancy,
    sample_students_per_course,
)
from registrum.students.progress import (
    admission_funnel,
    missing_prerequisites,
    student_transcripts,
    top_students_per_course,
)

__all__ = [
    "admission_funnel",
    "cohort_retention",
    "daily_enrollment_headcount",
    "group_occupancy",
    "missing_prerequisites",
    "sample_students_per_course",
    "student_transcripts",
    "top_students_per_course",
]
