"""Schemas and load stages for the eleven CSV file types in a delivery."""

from dataclasses import replace
from decimal import Decimal

from registrum.model import relational as flat
from registrum.model.declarations import ID, index_by_name, required

# Student files require a non-null group_id.
STUDENT = replace(
    flat.STUDENT,
    fields=tuple(
        required("group_id", ID) if field.name == "group_id" else field
        for field in flat.STUDENT.fields
    ),
)

# Program teacher files have no price column; the price is supplied at load time.
PROGRAM_TEACHER = replace(
    flat.PROGRAM_TEACHER,
    fields=tuple(
        field for field in flat.PROGRAM_TEACHER.fields if field.name != "price"
    ),
)
PROGRAM_TEACHER_PRICE = Decimal("3000.00")

STAGES = {
    1: (flat.ACCOUNT,),
    2: (flat.TEACHER, flat.ADMIN_STAFF),
    3: (flat.COURSE, flat.COURSE_PREREQ),
    4: (flat.PROGRAM, flat.PROGRAM_COURSE, PROGRAM_TEACHER),
    5: (flat.TEACHER_COURSE,),
    6: (flat.STUDY_GROUP, STUDENT),
}

FILE_KINDS = index_by_name(*(table for tables in STAGES.values() for table in tables))
