"""Common views over the source tables, shared across jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.model.calendar import Term
from registrum.operators.rosters import Roster
from registrum.sources.dataset import Tables


class Version(NamedTuple):
    """A timetable version and its term. Both are None if the version does not exist."""

    id: int | None
    term: Term | None

    @property
    def matches(self) -> str:
        """SQL predicate matching rows in this version."""
        return "false" if self.id is None else f"schedule_version_id = {self.id}"

    @property
    def in_term(self) -> str:
        """SQL predicate matching rows in this version's term."""
        return "false" if self.term is None else self.term.matches


def active_versions(tables: Tables) -> DataFrame:
    """Return the active timetable versions, latest first."""
    newest_first = map(F.desc, ("academic_year", "semester", "schedule_version_id"))
    return tables["schedule_version"].filter("is_active").orderBy(*newest_first)


def current_version(tables: Tables) -> Version:
    """Collect the latest term's active version to the driver to enable predicate pushdown."""
    row = active_versions(tables).first()
    if row is None:
        return Version(None, None)
    return Version(row.schedule_version_id, Term(row.academic_year, row.semester))


def teachers(tables: Tables, *columns: str) -> DataFrame:
    """Select `teacher_id` and the given columns from the teacher table."""
    return tables["teacher"].selectExpr("user_id AS teacher_id", *columns)


def students(tables: Tables, *columns: str) -> DataFrame:
    """Select `student_id` and the given columns from the student table."""
    return tables["student"].selectExpr("user_id AS student_id", *columns)


def course_names(tables: Tables) -> DataFrame:
    """Return `course_id` and `course_name` for every course."""
    return tables["course"].selectExpr("course_id", "name AS course_name")


def group_courses(tables: Tables) -> DataFrame:
    """Return `group_id` and `course_id` for every group."""
    return tables["study_group"].select("group_id", "course_id")


def open_enrollments(tables: Tables) -> DataFrame:
    """Return `student_id` and `group_id` for enrollments with no end date. May contain duplicates."""
    enrollments = tables["student_group_enrollment"]
    return enrollments.filter("end_at IS NULL").select("student_id", "group_id")


def paid_payments(tables: Tables, *columns: str) -> DataFrame:
    """Return deduplicated PAID payments with `payment_id` and the given columns."""
    return (
        tables["payment"]
        .filter("status = 'PAID'")
        .select("payment_id", *columns)
        .distinct()
    )


def offers(tables: Tables) -> DataFrame:
    """Return distinct combinations of teacher, course and tuition price."""
    return (
        tables["teacher_course"]
        .select("teacher_id", "course_id", "tuition_price")
        .distinct()
    )


def course_teachers(tables: Tables) -> Roster:
    """Return a roster of teachers and their prices per course, ordered by `teacher_id`."""
    return Roster(offers(tables), order=["teacher_id"], keys=["course_id"])


def program_courses(tables: Tables) -> DataFrame:
    """Return distinct (`program_id`, `course_id`) pairs."""
    return tables["program_course"].select("program_id", "course_id").distinct()


def prerequisite_links(tables: Tables) -> DataFrame:
    """Return prerequisite edges, excluding self-references and unknown prerequisites."""
    known_courses = tables["course"].selectExpr("course_id AS prereq_course_id")
    edges = tables["course_prereq"].filter("course_id != prereq_course_id")
    return edges.join(known_courses, "prereq_course_id", "left_semi").select(
        *edges.columns
    )


def first_passes(tables: Tables) -> DataFrame:
    """Return the earliest passing exam date per `student_id` and `course_id` as `passed_at`."""
    passing_grades = (
        tables["exam_grade"]
        .filter("passed")
        .withColumnRenamed("student_user_id", "student_id")
    )
    return passing_grades.groupBy("student_id", "course_id").agg(
        F.min("exam_date").alias("passed_at")
    )
