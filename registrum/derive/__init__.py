"""Jobs that derive payments, exams, certificates and teaching assignments from existing records."""

from registrum.derive.billing import bill_tuition
from registrum.derive.certificates import issue_certificates, issue_program_certificates
from registrum.derive.exams import assign_entrance_exams, derive_retakes, grade_exams
from registrum.derive.teaching import (
    assign_group_teachers,
    derive_acknowledgements,
    derive_workslots,
)

__all__ = [
    "assign_entrance_exams",
    "assign_group_teachers",
    "bill_tuition",
    "derive_acknowledgements",
    "derive_retakes",
    "derive_workslots",
    "grade_exams",
    "issue_certificates",
    "issue_program_certificates",
]
