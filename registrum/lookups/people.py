"""Lookup queries for accounts, teachers and students."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.csv_values import trim_sql
from registrum.functions.literals import literal
from registrum.functions.text import (
    format_label,
    coalesce_to_dash,
    concat_sorted_distinct,
)
from registrum.model.calendar import AS_OF
from registrum.operators.joins import with_exists_flag
from registrum.operators.ranking import page
from registrum.sources import views
from registrum.sources.dataset import open_tables


def teacher_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teachers for the notice board, with Russian column names."""
    return open_tables(spark, data_dir)["teacher"].select(
        F.col("user_id").alias("Номер"),
        F.col("fio").alias("ФИО"),
        F.col("qualification").alias("Квалификация"),
        F.year("work_start_date").alias("Работает с"),
    )


TEACHER_DIRECTORY_SQL = """
SELECT user_id AS "Номер", fio AS "ФИО", qualification AS "Квалификация",
       year(work_start_date)::int AS "Работает с"
FROM user_account WHERE account_role = 'TEACHER'
"""


def teacher_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teacher's badge text, or null if the name or qualification is null."""
    teachers = views.teachers(open_tables(spark, data_dir), "fio", "qualification")
    return teachers.select(
        "teacher_id", format_label("fio", "qualification").alias("badge")
    )


TEACHER_BADGES_SQL = """
SELECT user_id AS teacher_id, fio || ' (' || qualification || ')' AS badge
FROM user_account WHERE account_role = 'TEACHER'
"""


def teacher_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct subject areas of the courses each teacher is qualified to teach."""
    tables = open_tables(spark, data_dir)
    areas = (
        tables["teacher_course"]
        .join(tables["course"], "course_id")
        .dropna(subset="direction")
    )
    return areas.groupBy("teacher_id").agg(
        concat_sorted_distinct("direction").alias("directions")
    )


TEACHER_SUBJECTS_SQL = """
SELECT teacher_id, string_agg(DISTINCT direction, ', ' ORDER BY direction) AS directions
FROM teacher_course JOIN course USING (course_id) WHERE direction IS NOT NULL GROUP BY ALL
"""


def student_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each student's contact details, replacing nulls with a dash."""
    contact_columns = ("fio", "phone", "email")
    students = views.students(open_tables(spark, data_dir), *contact_columns)
    return students.withColumns(
        {name: coalesce_to_dash(name) for name in contact_columns}
    )


STUDENT_CONTACTS_SQL = """
SELECT user_id AS student_id, coalesce(fio, '—') AS fio, coalesce(phone, '—') AS phone,
       coalesce(email, '—') AS email
FROM user_account WHERE account_role = 'STUDENT'
"""


def mailing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize email addresses and extract the domain from those with a valid format."""
    accounts = (
        open_tables(spark, data_dir).nested("user_account").dropna(subset="email")
    )
    normalized = accounts.selectExpr(
        "user_id", f"lower({trim_sql('email')}) AS address"
    )
    is_valid = F.col("address").rlike(r"\A[^@ ]+@[^@ ]+\.[^@ ]+\z")
    return normalized.withColumn(
        "domain", F.when(is_valid, F.substring_index("address", "@", -1))
    )


MAILING_ADDRESSES_SQL = r"""
SELECT user_id,
       lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address,
       if(regexp_full_match(address, '[^@ ]+@[^@ ]+\.[^@ ]+'), split_part(address, '@', 2), NULL)
           AS domain
FROM user_account WHERE email IS NOT NULL
"""


def student_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each student has ever enrolled, paid and passed an exam."""
    tables = open_tables(spark, data_dir)
    passed_exams = (
        tables["exam_grade"]
        .filter("passed")
        .selectExpr("student_user_id AS student_id")
    )
    students = views.students(tables)
    for flag_name, activity_df in {
        "has_enrolled": tables["student_group_enrollment"],
        "has_paid": tables["payment"].filter("status = 'PAID'"),
        "has_passed": passed_exams,
    }.items():
        students = with_exists_flag(students, activity_df, ["student_id"], flag_name)
    return students


STUDENT_ACTIVITY_SQL = """
SELECT user_id AS student_id,
       user_id IN (SELECT student_id FROM enrollment) AS has_enrolled,
       user_id IN (SELECT student_id FROM payment WHERE status = 'PAID') AS has_paid,
       user_id IN (SELECT student_user_id FROM exam_grade WHERE passed) AS has_passed
FROM user_account WHERE account_role = 'STUDENT'
"""


def teacher_student_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct teacher-student pairs linked by a payment or an exam, for feedback forms."""
    tables = open_tables(spark, data_dir)
    payment_pairs = tables["payment"].select("teacher_id", "student_id")
    exam_pairs = tables["exam_grade"].select("examiner_teacher_id", "student_user_id")
    return payment_pairs.union(exam_pairs).distinct()


TEACHER_STUDENT_CONTACTS_SQL = """
SELECT teacher_id, student_id FROM payment
UNION SELECT examiner_teacher_id, student_user_id FROM exam_grade
"""


def accounts_by_last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort accounts by role, then by last login descending, with nulls (never logged in) first."""
    accounts = open_tables(spark, data_dir)["account"].select(
        "role", "last_login_at", "user_id"
    )
    return accounts.orderBy("role", F.desc_nulls_first("last_login_at"), "user_id")


ACCOUNTS_BY_LAST_LOGIN_SQL = """
SELECT account_role AS role, last_login_at, user_id FROM user_account
ORDER BY role, last_login_at DESC NULLS FIRST, user_id
"""


def account_idle_days(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Count days since each active account was last used. `as_of=None` uses the current time."""
    checked_at = F.localtimestamp() if as_of is None else literal(as_of)
    idle_days = F.datediff(checked_at, F.coalesce("last_login_at", "created_at"))
    accounts = open_tables(spark, data_dir)["account"].filter("is_active")
    return accounts.select(
        "user_id", idle_days.alias("idle_days"), checked_at.alias("checked_at")
    )


ACCOUNT_IDLE_DAYS_SQL = """
SELECT user_id, (DATE '2026-07-01' - coalesce(last_login_at, created_at)::date)::int AS idle_days,
       TIMESTAMP '2026-07-01' AS checked_at
FROM user_account WHERE is_active
"""


def newest_accounts_page(
    spark: SparkSession, data_dir: str, *, offset: int = 50, size: int = 50
) -> DataFrame:
    """Return one page of accounts, ordered by creation time descending."""
    accounts = open_tables(spark, data_dir)["account"].select(
        "user_id", "login", "created_at"
    )
    return page(accounts, [F.desc("created_at"), "user_id"], offset, size)


NEWEST_ACCOUNTS_PAGE_SQL = """
SELECT user_id, login, created_at, row_number() OVER (ORDER BY created_at DESC, user_id) AS place
FROM user_account
ORDER BY place LIMIT 50 OFFSET 50
"""


def audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered audit log."""
    return open_tables(spark, data_dir)["audit_log"]


AUDIT_ENTRIES_SQL = """
SELECT event_id AS log_id, user_id, event_type AS action, props AS details, ts AS created_at
FROM events
"""
