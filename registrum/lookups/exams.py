"""Lookup queries for exams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.numbers import (
    SEED,
    seeded_hash_sql,
    exact_mean,
    percentage,
    sum_modulo_sql,
)
from registrum.functions.text import format_yes_no
from registrum.model.relational import PASS_MARK
from registrum.operators.ranking import page
from registrum.sources import views
from registrum.sources.dataset import open_tables


def _read_distinct_attempts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated exam attempts, selecting `grade_id` and the given columns."""
    return (
        open_tables(spark, data_dir)["exam_grade"]
        .select("grade_id", *columns)
        .distinct()
    )


def near_misses(spark: SparkSession, data_dir: str, *, margin: int = 5) -> DataFrame:
    """List the attempts that scored below the pass mark by at most `margin` points."""
    attempts = _read_distinct_attempts(
        spark, data_dir, "student_user_id", "course_id", "grade_value"
    )
    return attempts.filter(
        f"grade_value >= {PASS_MARK - margin} AND grade_value < {PASS_MARK}"
    )


NEAR_MISSES_SQL = """
SELECT DISTINCT grade_id, student_user_id, course_id, grade_value
FROM exam_grade WHERE grade_value BETWEEN 55 AND 59
"""


def doubtful_pass_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attempts whose pass flag is inconsistent with their score, excluding null scores."""
    passed = F.col("passed")
    meets_pass_mark = F.col("grade_value") >= PASS_MARK
    attempts = _read_distinct_attempts(spark, data_dir, "grade_value", "passed")
    return attempts.filter((passed & ~meets_pass_mark) | (~passed & meets_pass_mark))


DOUBTFUL_PASS_FLAGS_SQL = """
SELECT DISTINCT grade_id, grade_value, passed FROM exam_grade WHERE passed <> (grade_value >= 60)
"""


def course_average_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score per course, rounded to two decimal places using exact arithmetic."""
    mean = exact_mean("sum(grade_value)", "count(grade_value)").alias("avg_grade")
    return (
        _read_distinct_attempts(spark, data_dir, "course_id", "grade_value")
        .groupBy("course_id")
        .agg(mean)
    )


COURSE_AVERAGE_GRADES_SQL = """
SELECT course_id,
       (round(100 * sum(grade_value) / count(grade_value)) / 100)::decimal(7, 2) AS avg_grade
FROM (SELECT DISTINCT * FROM exam_grade) GROUP BY ALL
"""


def examiner_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of passing attempts per examiner."""
    attempts = _read_distinct_attempts(spark, data_dir, "examiner_teacher_id", "passed")
    pass_rate = percentage("count_if(passed)", "count(*)").alias("passed_pct")
    return attempts.groupBy("examiner_teacher_id").agg(pass_rate)


EXAMINER_PASS_RATES_SQL = """
SELECT examiner_teacher_id,
       (round(10000 * count(*) FILTER (passed) / count(*)) / 100)::decimal(5, 2) AS passed_pct
FROM (SELECT DISTINCT * FROM exam_grade) GROUP BY ALL
"""


def students_per_examiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count of distinct students per examiner."""
    by_examiner = open_tables(spark, data_dir)["exam_grade"].groupBy(
        "examiner_teacher_id"
    )
    return by_examiner.agg(F.count_distinct("student_user_id").alias("students"))


STUDENTS_PER_EXAMINER_SQL = """
SELECT examiner_teacher_id, count(DISTINCT student_user_id) AS students FROM exam_grade GROUP BY ALL
"""


def struggling_students(
    spark: SparkSession, data_dir: str, *, failures: int = 2
) -> DataFrame:
    """Find the students who failed a course at least `failures` times and never passed it."""
    return (
        _read_distinct_attempts(
            spark, data_dir, "student_user_id", "course_id", "passed"
        )
        .groupBy("student_user_id", "course_id")
        .agg(F.expr("count(*) AS attempts"), F.bool_or("passed").alias("passed"))
        .filter(f"attempts >= {failures} AND NOT passed")
        .drop("passed")
    )


STRUGGLING_STUDENTS_SQL = """
SELECT student_user_id, course_id, count(DISTINCT grade_id) AS attempts
FROM exam_grade GROUP BY ALL HAVING attempts >= 2 AND NOT bool_or(passed)
"""


def second_marking_sample(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of all attempts for second marking."""
    attempts = _read_distinct_attempts(
        spark, data_dir, "course_id", "examiner_teacher_id", "grade_value"
    )
    return page(
        attempts,
        [F.expr(seeded_hash_sql(seed, "grade_id")), "grade_id"],
        0,
        size,
        "draw_no",
    )


def exam_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of entrance exams and final exams."""
    common_columns = ("student_user_id", "course_id", "grade_value", "passed")
    entrance_exams = open_tables(spark, data_dir)["entrance_exam"].selectExpr(
        "'entrance' AS exam_kind",
        "entrance_exam_id AS exam_id",
        "taken_at",
        *common_columns,
    )
    final_exams = _read_distinct_attempts(
        spark, data_dir, "exam_date", *common_columns
    ).selectExpr(
        "'final' AS exam_kind",
        "grade_id AS exam_id",
        "exam_date AS taken_at",
        *common_columns,
    )
    return entrance_exams.unionByName(final_exams)


EXAM_HISTORY_SQL = """
SELECT 'entrance' AS exam_kind, entrance_exam_id AS exam_id, taken_at, student_user_id, course_id,
       grade_value, passed
FROM entrance_exam
UNION SELECT 'final', grade_id, exam_date, student_user_id, course_id, grade_value, passed
FROM exam_grade
"""


def entrance_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed, failed and unpaid entrance exams per course."""
    by_course = open_tables(spark, data_dir)["entrance_exam"].groupBy("course_id")
    return by_course.agg(
        F.expr("count_if(passed) AS passes"),
        F.expr("count_if(NOT passed) AS failures"),
        F.expr("count_if(pay_status = 'UNPAID') AS unpaid"),
    )


ENTRANCE_RESULTS_SQL = """
SELECT course_id, count(*) FILTER (passed) AS passes, count(*) FILTER (NOT passed) AS failures,
       count(*) FILTER (pay_status = 'UNPAID') AS unpaid
FROM entrance_exam GROUP BY ALL
"""


def admission_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format entrance results for admission notices. Null scores count as below the pass mark."""
    return open_tables(spark, data_dir)["entrance_exam"].select(
        "entrance_exam_id",
        format_yes_no(f"grade_value >= {PASS_MARK}").alias("reached_mark"),
        format_yes_no("admitted").alias("admitted"),
    )


ADMISSION_NOTICES_SQL = """
SELECT entrance_exam_id, if(grade_value >= 60, 'Да', 'Нет') AS reached_mark,
       if(admitted, 'Да', 'Нет') AS admitted
FROM entrance_exam
"""


def exam_paper_variants(
    spark: SparkSession, data_dir: str, *, variants: int = 4
) -> DataFrame:
    """Assign an exam paper variant to each actively enrolled student in each group."""
    variant_index_sql = sum_modulo_sql(["student_id", "group_id"], str(variants))
    enrollments = views.open_enrollments(open_tables(spark, data_dir)).distinct()
    return enrollments.withColumn("variant_no", F.expr(f"int({variant_index_sql}) + 1"))


EXAM_PAPER_VARIANTS_SQL = """
SELECT DISTINCT student_id, group_id,
       (((student_id::hugeint + group_id) % 4 + 4) % 4 + 1)::int AS variant_no
FROM enrollment WHERE end_at IS NULL
"""
