"""The relational model: 23 flat tables in dependency order, parents before children.

Jobs are written against these tables, regardless of the storage layout.
"""

from registrum.model.declarations import (
    DATE,
    BOOLEAN,
    ID,
    MONEY,
    NOW,
    SMALL,
    TEXT,
    TIMESTAMP,
    CrossColumnCheck,
    Field,
    ForeignKey,
    OnDelete,
    Table,
    Unique,
    index_by_name,
    foreign_key_to,
    required,
    unique,
)

# Allowed values for the role and status columns.
ACCOUNT_ROLES = ("STUDENT", "TEACHER", "ADMIN")
PAYMENT_STATUSES = ("PAID", "CANCELED", "REFUND")
ACK_STATUSES = ("SEEN", "APPROVED", "REJECTED")
FEE_STATUSES = ("NOT_REQUIRED", "UNPAID", "PAID")

POSITIVE = "> 0"
NOT_NEGATIVE = ">= 0"
NOT_IN_FUTURE = f"<= date({NOW})"
SEMESTER_BOUNDS = "IN (1, 2)"
DAY_OF_WEEK_BOUNDS = "BETWEEN 1 AND 7"
GROUP_SIZE_BOUNDS = "BETWEEN 1 AND 10"

PASS_MARK = 60
VALID_SCORE = "grade_value BETWEEN 0 AND 100"

TERM_FIELDS = (
    required("academic_year", SMALL),
    required("semester", SMALL, bounds=SEMESTER_BOUNDS),
)
SLOT_FIELDS = (
    required("day_of_week", SMALL, bounds=DAY_OF_WEEK_BOUNDS),
    required("pair_no", SMALL, bounds=POSITIVE),
)
OFFER_FOREIGN_KEY = ForeignKey("offer", ("teacher_id", "course_id"), "teacher_course")

ACCOUNT = Table(
    "account",
    (
        required("user_id", ID),
        required("login", TEXT, 50),
        required("password_hash", TEXT, 255),
        required("role", TEXT, labels=ACCOUNT_ROLES),
        required("is_active", BOOLEAN, default="true"),
        required("created_at", TIMESTAMP, default=NOW),
        Field("last_login_at", TIMESTAMP),
    ),
    key=("user_id",),
    uniques=(unique("login"),),
)

TEACHER = Table(
    "teacher",
    (
        required("user_id", ID),
        required("fio", TEXT, 150),
        required("work_start_date", DATE, bounds=NOT_IN_FUTURE),
        required("qualification", TEXT, 60),
        Field("interests", TEXT),
        Field("email", TEXT, 254),
        Field("phone", TEXT, 30),
    ),
    key=("user_id",),
    uniques=(unique("email"),),
    foreign_keys=(foreign_key_to("user_id", "account"),),
)

ADMIN_STAFF = Table(
    "admin_staff",
    (
        required("user_id", ID),
        required("fio", TEXT, 150),
        required("position", TEXT, 80),
        Field("phone", TEXT, 30),
        Field("email", TEXT, 254),
    ),
    key=("user_id",),
    uniques=(unique("email"),),
    foreign_keys=(foreign_key_to("user_id", "account"),),
)

AUDIT_LOG = Table(
    "audit_log",
    (
        required("log_id", ID),
        required("user_id", ID),
        required("action", TEXT, 50),
        Field("details", TEXT),
        required("created_at", TIMESTAMP, default=NOW),
    ),
    key=("log_id",),
    foreign_keys=(foreign_key_to("user_id", "account"),),
)

CLASSROOM = Table(
    "classroom",
    (
        required("classroom_id", ID),
        required("room_number", TEXT, 20),
        required("capacity", SMALL, bounds=POSITIVE),
    ),
    key=("classroom_id",),
    uniques=(unique("room_number"),),
)

COURSE = Table(
    "course",
    (
        required("course_id", ID),
        required("name", TEXT, 150),
        required("direction", TEXT, 60),
        required("hours", SMALL, bounds=POSITIVE),
    ),
    key=("course_id",),
    uniques=(unique("name"),),
)

COURSE_PREREQ = Table(
    "course_prereq",
    (required("course_id", ID), required("prereq_course_id", ID)),
    key=("course_id", "prereq_course_id"),
    foreign_keys=(
        foreign_key_to("course_id", "course", OnDelete.CASCADE),
        foreign_key_to("prereq_course_id", "course", OnDelete.CASCADE),
    ),
    cross_checks=(
        CrossColumnCheck(
            "self_prerequisite", {"requires_itself": "course_id = prereq_course_id"}
        ),
    ),
)

PROGRAM = Table(
    "program",
    (
        required("program_id", ID),
        required("name", TEXT, 120),
        required("direction", TEXT, 60),
        required("price", MONEY, bounds=NOT_NEGATIVE),
    ),
    key=("program_id",),
    uniques=(unique("name"),),
)

PROGRAM_COURSE = Table(
    "program_course",
    (
        required("program_id", ID),
        required("course_id", ID),
        required("seq_no", SMALL, bounds=POSITIVE),
    ),
    key=("program_id", "course_id"),
    uniques=(Unique("seq_no", ("program_id", "seq_no")),),
    foreign_keys=(
        foreign_key_to("program_id", "program", OnDelete.CASCADE),
        foreign_key_to("course_id", "course"),
    ),
)

PROGRAM_TEACHER = Table(
    "program_teacher",
    (
        required("program_id", ID),
        required("teacher_id", ID),
        required("price", MONEY, bounds=NOT_NEGATIVE),
    ),
    key=("program_id", "teacher_id"),
    foreign_keys=(
        foreign_key_to("program_id", "program", OnDelete.CASCADE),
        foreign_key_to("teacher_id", "teacher"),
    ),
)

TEACHER_COURSE = Table(
    "teacher_course",
    (
        required("teacher_id", ID),
        required("course_id", ID),
        required("tuition_price", MONEY, bounds=NOT_NEGATIVE),
        Field("note", TEXT),
    ),
    key=("teacher_id", "course_id"),
    foreign_keys=(
        foreign_key_to("teacher_id", "teacher"),
        foreign_key_to("course_id", "course"),
    ),
    at_least_once=True,
)

STUDY_GROUP = Table(
    "study_group",
    (
        required("group_id", ID),
        required("name", TEXT, 50),
        *TERM_FIELDS,
        required("capacity", SMALL, bounds=GROUP_SIZE_BOUNDS, default="10"),
        required("course_id", ID),
        Field("program_id", ID),
        Field("curator_staff_id", ID),
        Field("curator_teacher_id", ID),
    ),
    key=("group_id",),
    uniques=(unique("name"), unique("curator_teacher_id", "academic_year", "semester")),
    foreign_keys=(
        foreign_key_to("course_id", "course"),
        foreign_key_to("program_id", "program"),
        foreign_key_to("curator_staff_id", "admin_staff"),
        foreign_key_to("curator_teacher_id", "teacher"),
    ),
    cross_checks=(
        CrossColumnCheck(
            "curator",
            {
                "two_curators": "curator_staff_id IS NOT NULL AND curator_teacher_id IS NOT NULL",
                "no_curator": "curator_staff_id IS NULL AND curator_teacher_id IS NULL",
            },
        ),
    ),
)

# group_id is the group given in the imported data. Actual membership is recorded in enrollment.
STUDENT = Table(
    "student",
    (
        required("user_id", ID),
        required("fio", TEXT, 150),
        Field("group_id", ID, carried=True),
        Field("phone", TEXT, 30),
        Field("email", TEXT, 254),
    ),
    key=("user_id",),
    foreign_keys=(
        foreign_key_to("user_id", "account"),
        foreign_key_to("group_id", "study_group"),
    ),
)

ENROLLMENT = Table(
    "student_group_enrollment",
    (
        required("enrollment_id", ID),
        required("student_id", ID),
        required("group_id", ID),
        required("start_at", TIMESTAMP, default=NOW),
        Field("end_at", TIMESTAMP),
    ),
    key=("enrollment_id",),
    uniques=(unique("student_id", where="end_at IS NULL"),),
    foreign_keys=(
        foreign_key_to("student_id", "student"),
        foreign_key_to("group_id", "study_group"),
    ),
    cross_checks=(
        CrossColumnCheck("period", {"ends_before_start": "end_at < start_at"}),
    ),
)

PAYMENT = Table(
    "payment",
    (
        required("payment_id", ID),
        required("student_id", ID),
        required("teacher_id", ID),
        required("course_id", ID),
        required("price", MONEY, bounds=POSITIVE),
        required("paid_at", TIMESTAMP, default=NOW),
        required("status", TEXT, labels=PAYMENT_STATUSES, default="'PAID'"),
        Field("accepted_by_staff_user_id", ID),
    ),
    key=("payment_id",),
    foreign_keys=(
        foreign_key_to("student_id", "student"),
        OFFER_FOREIGN_KEY,
        ForeignKey("course_id", ("course_id",), "course", implied=True),
        foreign_key_to("accepted_by_staff_user_id", "admin_staff"),
    ),
    at_least_once=True,
)

SCHEDULE_VERSION = Table(
    "schedule_version",
    (
        required("schedule_version_id", ID),
        *TERM_FIELDS,
        required("version_no", SMALL, bounds=POSITIVE),
        required("is_active", BOOLEAN, default="false"),
        required("created_at", TIMESTAMP, default=NOW),
    ),
    key=("schedule_version_id",),
    uniques=(
        Unique("version_no", ("academic_year", "semester", "version_no")),
        Unique("is_active", ("academic_year", "semester"), where="is_active"),
    ),
)

SCHEDULE_ITEM = Table(
    "schedule_item",
    (
        required("schedule_item_id", ID),
        required("schedule_version_id", ID),
        *SLOT_FIELDS,
        required("group_id", ID),
        required("teacher_id", ID),
        required("course_id", ID),
        required("classroom_id", ID),
    ),
    key=("schedule_item_id",),
    uniques=tuple(
        unique(resource, "schedule_version_id", "day_of_week", "pair_no")
        for resource in ("group_id", "teacher_id", "classroom_id")
    ),
    foreign_keys=(
        foreign_key_to("schedule_version_id", "schedule_version", OnDelete.CASCADE),
        foreign_key_to("group_id", "study_group"),
        foreign_key_to("teacher_id", "teacher"),
        foreign_key_to("course_id", "course"),
        foreign_key_to("classroom_id", "classroom"),
        OFFER_FOREIGN_KEY,
    ),
)

TEACHER_WORKSLOT = Table(
    "teacher_workslot",
    (
        required("workslot_id", ID),
        required("teacher_id", ID),
        *TERM_FIELDS,
        *SLOT_FIELDS,
    ),
    key=("teacher_id", "academic_year", "semester", "day_of_week", "pair_no"),
    foreign_keys=(foreign_key_to("teacher_id", "teacher"),),
    serial="workslot_id",
)

# answer_no orders an account's responses. It is null for responses recorded by the office.
SCHEDULE_ACK = Table(
    "schedule_ack",
    (
        required("schedule_version_id", ID),
        required("teacher_id", ID),
        required("status", TEXT, labels=ACK_STATUSES),
        Field("answer_no", "int", carried=True),
    ),
    key=("schedule_version_id", "teacher_id"),
    foreign_keys=(
        foreign_key_to("schedule_version_id", "schedule_version", OnDelete.CASCADE),
        foreign_key_to("teacher_id", "teacher"),
    ),
)

ENTRANCE_EXAM = Table(
    "entrance_exam",
    (
        required("entrance_exam_id", ID),
        required("student_user_id", ID),
        required("course_id", ID),
        Field("schedule_item_id", ID),
        required("taken_at", TIMESTAMP, default=NOW),
        Field("grade_value", SMALL),
        required("passed", BOOLEAN, default="false"),
        required("admitted", BOOLEAN, default="false"),
        required("fee", MONEY, bounds=NOT_NEGATIVE),
        required("pay_status", TEXT, labels=FEE_STATUSES, default="'UNPAID'"),
        Field("paid_at", TIMESTAMP),
    ),
    key=("entrance_exam_id",),
    uniques=(unique("student_user_id", "course_id"),),
    foreign_keys=(
        foreign_key_to("student_user_id", "student"),
        foreign_key_to("course_id", "course"),
        foreign_key_to("schedule_item_id", "schedule_item", OnDelete.SET_NULL),
    ),
    cross_checks=(
        CrossColumnCheck(
            "admission", {"admitted_without_pass": "admitted AND NOT passed"}
        ),
    ),
)

EXAM_GRADE = Table(
    "exam_grade",
    (
        required("grade_id", ID),
        required("student_user_id", ID),
        required("course_id", ID),
        required("examiner_teacher_id", ID),
        required("exam_date", TIMESTAMP, default=NOW),
        required("grade_value", SMALL),
        required("passed", BOOLEAN, default="false"),
    ),
    key=("grade_id",),
    foreign_keys=(
        foreign_key_to("student_user_id", "student"),
        foreign_key_to("course_id", "course"),
        foreign_key_to("examiner_teacher_id", "teacher"),
    ),
    at_least_once=True,
)

RETAKE_FIELDS = (
    required("attempt_no", SMALL, bounds=POSITIVE),
    required("is_free", BOOLEAN, default="true"),
    required("fee", MONEY, bounds=NOT_NEGATIVE),
    required("pay_status", TEXT, labels=FEE_STATUSES, default="'NOT_REQUIRED'"),
    Field("paid_at", TIMESTAMP),
)

RETAKE = Table(
    "retake",
    (
        required("retake_id", ID),
        required("grade_id", ID),
        required("student_user_id", ID),
        required("course_id", ID),
        required("examiner_teacher_id", ID),
        required("taken_at", TIMESTAMP, default=NOW),
        *RETAKE_FIELDS,
    ),
    key=("grade_id",),
    foreign_keys=(foreign_key_to("grade_id", "exam_grade"), *EXAM_GRADE.foreign_keys),
    at_least_once=True,
    serial="retake_id",
)

CERTIFICATE_ISSUE_FIELDS = (
    required("certificate_number", TEXT, 30),
    required("issued_at", TIMESTAMP, default=NOW),
)

CERTIFICATE = Table(
    "certificate",
    (
        required("certificate_id", ID),
        *CERTIFICATE_ISSUE_FIELDS,
        required("student_user_id", ID),
        Field("course_id", ID),
        Field("program_id", ID),
        Field("grade_id", ID),
    ),
    key=("certificate_number",),
    serial="certificate_id",
    foreign_keys=(
        foreign_key_to("student_user_id", "student"),
        foreign_key_to("course_id", "course"),
        foreign_key_to("program_id", "program"),
        foreign_key_to("grade_id", "exam_grade", OnDelete.SET_NULL),
    ),
    cross_checks=(
        CrossColumnCheck(
            "award",
            {
                "course_and_program": "course_id IS NOT NULL AND program_id IS NOT NULL",
                "nothing_awarded": "course_id IS NULL AND program_id IS NULL",
            },
        ),
    ),
)

TABLES = index_by_name(
    ACCOUNT,
    TEACHER,
    ADMIN_STAFF,
    AUDIT_LOG,
    CLASSROOM,
    COURSE,
    COURSE_PREREQ,
    PROGRAM,
    PROGRAM_COURSE,
    PROGRAM_TEACHER,
    TEACHER_COURSE,
    STUDY_GROUP,
    STUDENT,
    ENROLLMENT,
    PAYMENT,
    SCHEDULE_VERSION,
    SCHEDULE_ITEM,
    TEACHER_WORKSLOT,
    SCHEDULE_ACK,
    ENTRANCE_EXAM,
    EXAM_GRADE,
    RETAKE,
    CERTIFICATE,
)
