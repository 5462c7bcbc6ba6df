"""Student progress through admission, prerequisites and exams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.model.relational import VALID_SCORE
from registrum.operators.joins import lookup_join, tiled_join
from registrum.operators.ranking import first_per_key, top_per_key
from registrum.operators.skew import apply_per_key
from registrum.operators.windows import (
    ROW_NUMBER,
    WindowFrame,
    WindowAggregate,
    windowed,
)
from registrum.sources import views
from registrum.sources.dataset import open_tables

_STUDENT_COURSE_KEY = ["student_user_id", "course_id"]


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number exam attempts per student and course, adding the previous grade and final result.

    Attempts are ordered by date and then id, since ids alone reflect only insertion order.
    """
    columns = ["grade_id", *_STUDENT_COURSE_KEY, "exam_date", "grade_value"]
    attempts = open_tables(spark, data_dir)["exam_grade"].select(*columns, "passed")
    attempt_struct = "struct(exam_date, grade_id, grade_value)"
    aggregates = {
        "place": ROW_NUMBER,
        "previous": WindowAggregate("max", attempt_struct, WindowFrame.BEFORE),
        "final": WindowAggregate("max", attempt_struct, WindowFrame.WHOLE),
        "ever_passed": WindowAggregate("max", "passed", WindowFrame.WHOLE),
    }

    def with_attempt_history(df: DataFrame, hot: str) -> DataFrame:
        return windowed(
            df.distinct(),
            _STUDENT_COURSE_KEY,
            ["exam_date", "grade_id"],
            aggregates,
            hot=hot,
        )

    return apply_per_key(
        attempts, _STUDENT_COURSE_KEY, with_attempt_history
    ).selectExpr(
        *columns,
        "int(place) AS attempt_no",
        "previous.grade_value AS previous_grade",
        "final.grade_value AS final_grade",
        "ever_passed",
    )


def top_students_per_course(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return each course's top students by best passing score, breaking ties by earliest exam."""
    output_columns = ["student_user_id", "grade_id", "grade_value", "exam_date"]
    passing_grades = open_tables(spark, data_dir)["exam_grade"].filter(
        f"passed AND {VALID_SCORE}"
    )
    order_by = [F.desc("grade_value"), "exam_date", "grade_id"]
    best_grades = first_per_key(
        passing_grades.select("course_id", *output_columns),
        _STUDENT_COURSE_KEY,
        order_by,
    )
    ranked = top_per_key(best_grades, ["course_id"], order_by, places, "place")
    return ranked.select("course_id", "place", *output_columns)


def admission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each course's applicants per funnel stage, from entrance exam to passed final exam.

    Only an applicant's first entrance exam counts, and stages must occur in chronological order.
    """
    tables = open_tables(spark, data_dir)
    first_attempts = first_per_key(
        tables["entrance_exam"], _STUDENT_COURSE_KEY, ["taken_at", "entrance_exam_id"]
    ).selectExpr(
        *_STUDENT_COURSE_KEY, "taken_at", "passed", "passed AND admitted AS admitted"
    )
    enrollments = (
        tables["student_group_enrollment"]
        .join(views.group_courses(tables), "group_id")
        .withColumnRenamed("student_id", "student_user_id")
    )
    enrollment_starts = (
        lookup_join(enrollments, first_attempts, _STUDENT_COURSE_KEY, "inner")
        .filter("admitted AND start_at >= taken_at")
        .groupBy(*_STUDENT_COURSE_KEY)
        .agg(F.expr("min(start_at) AS started_at"))
    )
    last_passes = (
        tables["exam_grade"]
        .filter("passed")
        .groupBy(*_STUDENT_COURSE_KEY)
        .agg(F.expr("max(exam_date) AS last_passed_at"))
    )
    return (
        first_attempts.join(enrollment_starts, _STUDENT_COURSE_KEY, "left")
        .join(last_passes, _STUDENT_COURSE_KEY, "left")
        .groupBy("course_id")
        .agg(
            F.expr("count(*) AS applicants"),
            F.expr("count_if(passed) AS passed_entrance"),
            F.expr("count_if(admitted) AS admitted"),
            F.expr("count(started_at) AS enrolled"),
            F.expr("count_if(last_passed_at >= started_at) AS completed"),
        )
    )


def missing_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the enrollments that began before the student had passed a direct prerequisite."""
    tables = open_tables(spark, data_dir)
    prereq_passes = views.first_passes(tables).withColumnRenamed(
        "course_id", "prereq_course_id"
    )
    enrollments = tables["student_group_enrollment"].join(
        views.group_courses(tables), "group_id"
    )
    enrollment_prereqs = tiled_join(
        enrollments, views.prerequisite_links(tables), ["course_id"]
    )
    return (
        lookup_join(
            enrollment_prereqs, prereq_passes, ["student_id", "prereq_course_id"]
        )
        .filter("passed_at IS NULL OR passed_at > start_at")
        .selectExpr(
            "enrollment_id",
            "prereq_course_id",
            "student_id",
            "course_id",
            "passed_at AS passed_later_at",
        )
    )
