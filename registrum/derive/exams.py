"""Build entrance exam, final exam and retake records from scores.

Scores are an input: a DataFrame with one `grade_value` per `student_user_id` and `course_id`, or
a SQL expression over those two columns. Students without a score get no record.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.literals import subtract_days, literal_sql
from registrum.functions.numbers import sum_modulo_sql
from registrum.model.calendar import AS_OF
from registrum.model.declarations import MONEY
from registrum.model.relational import ENTRANCE_EXAM, PASS_MARK
from registrum.operators.frames import union_all
from registrum.operators.joins import anti_join
from registrum.operators.mutations import conform_to_table
from registrum.operators.ranking import with_global_row_number
from registrum.operators.rosters import Roster
from registrum.sources import views
from registrum.sources.dataset import Dataset

Scores = DataFrame | str

NO_SCORE = "NULL"
# Placeholder scores for simulating a term before the real scores are submitted.
PLACEHOLDER_SCORE = "40 + pmod(student_user_id, 61)"
PLACEHOLDER_RETAKE_SCORE = "70 + pmod(student_user_id, 31)"

ENTRANCE_FEE = Decimal("700.00")
# Entrance exams are dated within this many days before the as-of time.
ENTRANCE_DAYS = 60
# Number of days before the as-of time that a retake is graded and recorded, respectively.
RETAKE_GRADED_DAYS = 5
RETAKE_RECORDED_DAYS = 4

EXAM_KEY = ["student_user_id", "course_id"]


def with_scores(
    attempts: DataFrame, scores: Scores, pass_mark: int = PASS_MARK
) -> DataFrame:
    """Add `grade_value` and `passed`, dropping attempts without a score."""
    if isinstance(scores, str):
        scored = attempts.withColumn("grade_value", F.expr(f"smallint({scores})"))
    else:
        submitted_scores = scores.selectExpr(
            *EXAM_KEY, "smallint(grade_value) AS grade_value"
        )
        scored = attempts.join(submitted_scores, EXAM_KEY)
    passed = F.expr(f"grade_value >= {pass_mark}")
    return scored.filter("grade_value IS NOT NULL").withColumn("passed", passed)


def assign_entrance_exams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scores: Scores = PLACEHOLDER_SCORE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Record an entrance exam for each enrolled student in a course other than their group's.

    Existing (student, course) entrance exams are skipped, so the job is idempotent.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    enrollments = views.open_enrollments(dataset).join(
        views.group_courses(dataset), "group_id"
    )
    exams = build_entrance_exams(dataset, enrollments, scores, as_of)
    dataset.publish(append={"entrance_exam": exams})
    return exams.drop("entrance_exam_id")


def build_entrance_exams(
    dataset: Dataset, enrollments: DataFrame, scores: Scores, as_of: datetime
) -> DataFrame:
    """Build entrance exams with sequential IDs from (student, group, course) `enrollments`.

    Each enrollment is assigned one of the other courses round-robin. Listing those per student
    would be quadratic, so the course is looked up by an index into the full catalogue that skips
    the enrollment's own course.
    """
    catalogue = Roster(dataset["course"].select("course_id"), order=["course_id"])
    course_positions = catalogue.members.withColumnRenamed("position", "own")
    index_sql = sum_modulo_sql(
        ["student_id", "group_id"], "courses - int(own IS NOT NULL)"
    )
    indexed_enrollments = catalogue.with_size(enrollments, "courses").join(
        course_positions, "course_id", "left"
    )
    assignments = catalogue.at(
        indexed_enrollments.withColumn("turn", F.expr(index_sql)),
        "turn + IF(turn >= own, 1, 0)",
        {"other": "course_id"},
    ).selectExpr(
        "student_id AS student_user_id", "coalesce(other, course_id) AS course_id"
    )

    new_exams = with_scores(
        anti_join(assignments.distinct(), dataset["entrance_exam"], EXAM_KEY), scores
    )
    numbered = with_global_row_number(
        new_exams, EXAM_KEY, "entrance_exam_id", dataset.next_id("entrance_exam")
    )
    schedule_item_id = (
        dataset["schedule_item"].agg(F.min("schedule_item_id")).first()[0]
    )
    taken_at = subtract_days(as_of, f"pmod(student_user_id, {ENTRANCE_DAYS})")
    exams = numbered.withColumns(
        {"taken_at": taken_at, "paid_at": taken_at}
    ).selectExpr(
        "*",
        f"{literal_sql(schedule_item_id)} AS schedule_item_id",
        "passed AS admitted",
        f"{literal_sql(ENTRANCE_FEE)} AS fee",
        "'PAID' AS pay_status",
    )
    return conform_to_table(ENTRANCE_EXAM, exams)


def with_examiners(
    dataset: Dataset, attempts: DataFrame, assignment_keys: dict[str, list[str]]
) -> DataFrame:
    """Add an examiner column per entry of `assignment_keys`, chosen from the course's teachers.

    The teacher's index is the sum of the entry's expressions modulo the number of teachers. If the
    course has no teacher, the examiner columns are null and `substitute_teacher_id` is set instead.
    """
    teachers = views.course_teachers(dataset)
    assigned = teachers.with_size(attempts, "qualified")
    for column, key_exprs in assignment_keys.items():
        assigned = teachers.at(
            assigned, sum_modulo_sql(key_exprs, "qualified"), {column: "teacher_id"}
        )
    substitute = F.when(
        F.expr("qualified = 0"), dataset["teacher"].agg(F.min("user_id")).scalar()
    )
    return assigned.withColumn("substitute_teacher_id", substitute).drop("qualified")


def grade_exams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pass_mark: int = PASS_MARK,
) -> DataFrame:
    """Turn submitted scores into one graded attempt per enrolled student and course.

    Scores are read from existing attempts, keeping the earliest per student and course. The pass
    flag and the examiner are recomputed. The result is published as `graded_attempt`.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    enrollments = (
        views.open_enrollments(dataset)
        .join(views.group_courses(dataset), "group_id")
        .selectExpr("student_id AS student_user_id", "course_id", "true AS enrolled")
    )
    submitted_scores = (
        dataset["exam_grade"]
        .filter("grade_value IS NOT NULL")
        .selectExpr(*EXAM_KEY, "struct(exam_date, grade_id, grade_value) AS score")
    )
    earliest_scores = (
        union_all([enrollments, submitted_scores])
        .groupBy(*EXAM_KEY)
        .agg(F.expr("bool_or(enrolled) AS enrolled"), F.expr("min(score) AS score"))
        .filter("enrolled AND score IS NOT NULL")
    )
    assigned = with_examiners(
        dataset, earliest_scores, {"examiner_teacher_id": ["student_user_id"]}
    )
    graded = assigned.selectExpr(
        *EXAM_KEY,
        "examiner_teacher_id",
        "substitute_teacher_id",
        "score.exam_date",
        "score.grade_value",
        f"score.grade_value >= {pass_mark} AS passed",
    )
    attempts = with_global_row_number(
        graded, EXAM_KEY, "grade_id", dataset.next_id("exam_grade")
    )
    return dataset.publish(replace={"graded_attempt": attempts})["graded_attempt"].drop(
        "grade_id"
    )


def derive_retakes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scores: Scores = PLACEHOLDER_RETAKE_SCORE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Create a new grade for every failed attempt, and a free retake that references it.

    Not idempotent: later attempts and existing retakes are not checked, so every run creates the
    retakes again.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    retakes = build_retakes(
        dataset, dataset["exam_grade"], dataset.next_id("exam_grade"), scores, as_of
    )
    dataset.publish(append=split_retakes_by_table(retakes))
    return retakes


def build_retakes(
    dataset: Dataset,
    attempts: DataFrame,
    first_id: int,
    scores: Scores,
    as_of: datetime,
) -> DataFrame:
    """Build one row per failed attempt, holding both its new grade and its retake record."""
    failed = attempts.filter("NOT passed").selectExpr(
        "grade_id AS failed_grade_id", *EXAM_KEY
    )
    assignment_keys = {
        "grade_examiner_id": EXAM_KEY,
        "retake_examiner_id": ["student_user_id", "3"],
    }
    assigned = with_examiners(
        dataset, with_scores(failed.distinct(), scores), assignment_keys
    )
    numbered = with_global_row_number(
        assigned, ["student_user_id", "failed_grade_id"], "grade_id", first_id
    )
    return numbered.select(
        "failed_grade_id",
        "grade_id",
        *EXAM_KEY,
        "grade_value",
        "passed",
        *assignment_keys,
        "substitute_teacher_id",
        subtract_days(as_of, RETAKE_GRADED_DAYS).alias("exam_date"),
        subtract_days(as_of, RETAKE_RECORDED_DAYS).alias("taken_at"),
        F.expr("1S AS attempt_no"),
        F.expr("true AS is_free"),
        F.expr(f"CAST(0 AS {MONEY}) AS fee"),
        F.expr("'NOT_REQUIRED' AS pay_status"),
    )


def split_retakes_by_table(retakes: DataFrame) -> dict[str, DataFrame]:
    """Split the result of `build_retakes` into the rows to append to `exam_grade` and `retake`."""
    examiner_columns = {
        "exam_grade": "grade_examiner_id",
        "retake": "retake_examiner_id",
    }
    return {
        table: retakes.withColumn(
            "examiner_teacher_id", F.coalesce(column, "substitute_teacher_id")
        )
        for table, column in examiner_columns.items()
    }
