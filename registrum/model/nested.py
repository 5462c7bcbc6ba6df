"""The nested layout: eleven tables that embed small child tables as arrays or structs.

This is the export format of the records system. The source system populates ids, dates and flags
and enforces most primary keys, so only the remaining constraints are declared here. Foreign keys
reference parent tables in the relational model.
"""

from registrum.model import relational as flat
from registrum.model.declarations import (
    DATE,
    BOOLEAN,
    ID,
    MONEY,
    SMALL,
    TEXT,
    TIMESTAMP,
    CrossColumnCheck,
    Field,
    ForeignKey,
    Table,
    Unique,
    index_by_name,
    foreign_key_to,
    required,
    unique,
)

_IS_TEACHER = "account_role = 'TEACHER'"
_IS_STAFF = "account_role = 'ADMIN'"
_TERM_FIELDS = (
    Field("academic_year", SMALL),
    Field("semester", SMALL, bounds=flat.SEMESTER_BOUNDS),
)

USER_ACCOUNT = Table(
    "user_account",
    (
        Field("user_id", ID),
        required("login", TEXT, 50),
        Field("password_hash", TEXT, 255),
        Field("account_role", TEXT, labels=flat.ACCOUNT_ROLES),
        Field("is_active", BOOLEAN),
        Field("created_at", TIMESTAMP),
        Field("last_login_at", TIMESTAMP),
        required("fio", TEXT, 150),
        Field("phone", TEXT, 30),
        Field("email", TEXT, 254),
        Field("staff_position", TEXT, 80, required_if=_IS_STAFF),
        Field("qualification", TEXT, 60, required_if=_IS_TEACHER),
        Field(
            "work_start_date", DATE, required_if=_IS_TEACHER, bounds=flat.NOT_IN_FUTURE
        ),
        Field("interests", TEXT),
        Field(
            "workslots",
            members=(*flat.TERM_FIELDS, *flat.SLOT_FIELDS),
            repeated=True,
            distinct_by=("academic_year", "semester", "day_of_week", "pair_no"),
        ),
        Field(
            "acks",
            members=(
                required("schedule_version_id", ID),
                required("status", TEXT, labels=flat.ACK_STATUSES),
            ),
            repeated=True,
            distinct_by=("schedule_version_id",),
        ),
    ),
    key=("user_id",),
    key_is_enforced=True,
    uniques=(
        unique("login"),
        Unique(
            "email", ("account_role", "email"), where=f"{_IS_TEACHER} OR {_IS_STAFF}"
        ),
    ),
    foreign_keys=(
        ForeignKey(
            "acks", ("acks.schedule_version_id",), "schedule_version", each=True
        ),
    ),
)

COURSE = Table(
    "course",
    (
        Field("course_id", ID),
        Field("course_name", TEXT, 150),
        required("direction", TEXT, 60),
        required("course_hours", SMALL, bounds=flat.POSITIVE),
        Field("prereq_course_ids", ID, repeated=True),
        Field(
            "programs",
            members=(
                required("program_id", ID),
                required("seq_no", SMALL, bounds=flat.POSITIVE),
            ),
            repeated=True,
            distinct_by=("program_id",),
        ),
    ),
    key=("course_id",),
    key_is_enforced=True,
    uniques=(
        unique("course_name"),
        Unique("seq_no", ("program_id", "seq_no"), each="programs"),
    ),
    foreign_keys=(
        ForeignKey("prereq_course_ids", ("prereq_course_ids",), "course", each=True),
    ),
    cross_checks=(
        CrossColumnCheck(
            "self_prerequisite",
            {"requires_itself": "array_contains(prereq_course_ids, course_id)"},
        ),
    ),
)

TEACHER_COURSE = Table(
    "teacher_course",
    (
        Field("teacher_id", ID),
        Field("course_id", ID),
        required("tuition_price", MONEY, bounds=flat.NOT_NEGATIVE),
        Field("note", TEXT),
    ),
    key=("teacher_id", "course_id"),
    foreign_keys=flat.TEACHER_COURSE.foreign_keys,
    at_least_once=True,
)

STUDY_GROUP = Table(
    "study_group",
    (
        Field("group_id", ID),
        Field("group_name", TEXT, 50),
        *_TERM_FIELDS,
        Field("capacity", SMALL, bounds=flat.GROUP_SIZE_BOUNDS),
        Field("course_id", ID),
        Field("program_id", ID),
        Field("curator_staff_id", ID),
        Field("curator_teacher_id", ID),
    ),
    key=("group_id",),
    key_is_enforced=True,
    uniques=(
        unique("group_name"),
        unique("curator_teacher_id", "academic_year", "semester"),
    ),
    foreign_keys=(
        *(fk for fk in flat.STUDY_GROUP.foreign_keys if fk.parent != "program"),
        ForeignKey(
            "program_id", ("program_id",), "program_course", target=("program_id",)
        ),
    ),
    cross_checks=flat.STUDY_GROUP.cross_checks,
)

ENROLLMENT = Table(
    "enrollment",
    (
        Field("enrollment_id", ID),
        Field("student_id", ID),
        Field("group_id", ID),
        Field("start_at", TIMESTAMP),
        Field("end_at", TIMESTAMP),
    ),
    key=("enrollment_id",),
    key_is_enforced=True,
    uniques=flat.ENROLLMENT.uniques,
    foreign_keys=flat.ENROLLMENT.foreign_keys,
    cross_checks=flat.ENROLLMENT.cross_checks,
)

CLASSROOM = Table(
    "classroom",
    (
        Field("classroom_id", ID),
        Field("room_number", TEXT, 20),
        Field("capacity", SMALL, bounds=flat.POSITIVE),
    ),
    key=("classroom_id",),
    key_is_enforced=True,
    uniques=flat.CLASSROOM.uniques,
)

SCHEDULE_VERSION = Table(
    "schedule_version",
    (
        Field("schedule_version_id", ID),
        *_TERM_FIELDS,
        Field("version_no", SMALL, bounds=flat.POSITIVE),
        Field("is_active", BOOLEAN),
        Field("created_at", TIMESTAMP),
    ),
    key=("schedule_version_id",),
    key_is_enforced=True,
    uniques=flat.SCHEDULE_VERSION.uniques,
)

SCHEDULE_ITEM = Table(
    "schedule_item",
    (
        Field("schedule_item_id", ID),
        Field("schedule_version_id", ID),
        Field("day_of_week", SMALL, bounds=flat.DAY_OF_WEEK_BOUNDS),
        Field("pair_no", SMALL, bounds=flat.POSITIVE),
        Field("group_id", ID),
        Field("teacher_id", ID),
        Field("course_id", ID),
        Field("classroom_id", ID),
    ),
    key=("schedule_item_id",),
    key_is_enforced=True,
    uniques=flat.SCHEDULE_ITEM.uniques,
    foreign_keys=flat.SCHEDULE_ITEM.foreign_keys,
)

PAYMENT = Table(
    "payment",
    (
        Field("payment_id", ID),
        Field("student_id", ID),
        Field("teacher_id", ID),
        Field("course_id", ID),
        required("price", MONEY, bounds=flat.POSITIVE),
        Field("paid_at", TIMESTAMP),
        Field("status", TEXT, labels=flat.PAYMENT_STATUSES),
        Field("accepted_by_staff_user_id", ID),
    ),
    key=("payment_id",),
    foreign_keys=(
        foreign_key_to("student_id", "student"),
        flat.OFFER_FOREIGN_KEY,
        foreign_key_to("accepted_by_staff_user_id", "admin_staff"),
    ),
    at_least_once=True,
)

ENTRANCE_EXAM = Table(
    "entrance_exam",
    (
        Field("entrance_exam_id", ID),
        Field("student_user_id", ID),
        Field("course_id", ID),
        Field("schedule_item_id", ID),
        Field("taken_at", TIMESTAMP),
        Field("grade_value", SMALL),
        Field("passed", BOOLEAN),
        Field("admitted", BOOLEAN),
        Field("fee", MONEY, bounds=flat.NOT_NEGATIVE),
        Field("pay_status", TEXT, labels=flat.FEE_STATUSES),
        Field("paid_at", TIMESTAMP),
    ),
    key=("entrance_exam_id",),
    key_is_enforced=True,
    uniques=flat.ENTRANCE_EXAM.uniques,
    foreign_keys=flat.ENTRANCE_EXAM.foreign_keys,
    cross_checks=flat.ENTRANCE_EXAM.cross_checks,
)

EXAM_GRADE = Table(
    "exam_grade",
    (
        Field("grade_id", ID),
        Field("student_user_id", ID),
        Field("course_id", ID),
        Field("examiner_teacher_id", ID),
        Field("exam_date", TIMESTAMP),
        required("grade_value", SMALL),
        Field("passed", BOOLEAN),
        Field("retake", members=flat.RETAKE_FIELDS),
        Field("certificate", members=flat.CERTIFICATE_ISSUE_FIELDS),
    ),
    key=("grade_id",),
    uniques=(
        Unique(
            "certificate", ("certificate.certificate_number",), held_by="certificate"
        ),
    ),
    foreign_keys=flat.EXAM_GRADE.foreign_keys,
    at_least_once=True,
)

TABLES = index_by_name(
    USER_ACCOUNT,
    COURSE,
    TEACHER_COURSE,
    STUDY_GROUP,
    ENROLLMENT,
    CLASSROOM,
    SCHEDULE_VERSION,
    SCHEDULE_ITEM,
    PAYMENT,
    ENTRANCE_EXAM,
    EXAM_GRADE,
)

# The export also includes two raw inputs: the audit log and the lines of incoming CSV files.
EVENTS = Table(
    "events",
    (
        Field("event_id", ID),
        Field("ts", TIMESTAMP),
        Field("user_id", ID),
        Field("event_type", TEXT),
        Field("props", TEXT),
    ),
    key=("event_id",),
    at_least_once=True,
)

CSV_LINE = Table(
    "csv_line",
    (
        Field("line_id", ID),
        Field("file_kind", TEXT),
        Field("file_name", TEXT),
        Field("line_text", TEXT),
    ),
    key=("line_id",),
    key_is_enforced=True,
)

# Three optional tables, missing from older exports. No nested-layout constraints apply to them.
PROGRAM = Table(
    "program",
    (
        Field("program_id", ID),
        Field("program_name", TEXT),
        Field("direction", TEXT),
        Field("price", MONEY),
    ),
    key=("program_id",),
)
PAPER_CERTIFICATE = Table(
    "paper_certificate", flat.CERTIFICATE.fields, key=("certificate_id",)
)
OPTIONAL_TABLES = index_by_name(PROGRAM, flat.PROGRAM_TEACHER, PAPER_CERTIFICATE)

EXPORT_TABLES = {**TABLES, **index_by_name(EVENTS, CSV_LINE), **OPTIONAL_TABLES}
