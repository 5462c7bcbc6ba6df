"""Report on exam outcomes for each course's cohort in one term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.numbers import percentage
from registrum.functions.text import (
    format_label,
    coalesce_to_dash,
    concat_sorted_distinct,
)
from registrum.model.calendar import Term
from registrum.operators.frames import union_all
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import Tables, open_tables


def course_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    term: Term | None = None,
    term_offset: int = 3
) -> DataFrame:
    """Report each course's teachers, cohort size and pass, fail and retake rates for one term.

    `term` defaults to the term of the active schedule version at `term_offset` from the oldest;
    if there is no such version, the report is empty. The cohort is the students with an open
    enrollment in the term's groups. Outcomes use all their attempts at the course, on any date.
    """
    tables = open_tables(spark, data_dir)
    term = term or _active_term(tables, term_offset)
    groups = tables["study_group"].filter(Term(*term).matches if term else "false")
    groups = groups.select("group_id", "course_id")

    counts = (
        union_all([_cohort_results(tables, groups), groups])
        .groupBy("course_id")
        .agg(
            F.expr("count(student_id) AS enrolled_students"),
            F.expr("count(group_id) AS group_count"),
            F.expr("count_if(passed) AS passed"),
            F.expr("count_if(NOT passed) AS failed"),
            F.expr("count_if(retaken) AS retaken"),
        )
        .filter("enrolled_students > 0")
    )
    return (
        counts.join(views.course_names(tables), "course_id", "left")
        .join(_teacher_lists(tables), "course_id", "left")
        .select(
            "course_id",
            "course_name",
            coalesce_to_dash("teachers").alias("teachers"),
            "enrolled_students",
            "group_count",
            percentage("passed", "enrolled_students").alias("passed_pct"),
            percentage("failed", "enrolled_students").alias("failed_pct"),
            percentage("retaken", "enrolled_students").alias("retake_pct"),
        )
        .orderBy("course_id")
    )


def _active_term(tables: Tables, offset: int) -> Term | None:
    terms = tables["schedule_version"].filter("is_active").select(*Term._fields)
    row = terms.orderBy(*Term._fields).offset(offset).first()
    return Term(*row) if row else None


def _cohort_results(tables: Tables, groups: DataFrame) -> DataFrame:
    """Return one row per course and enrolled student. `passed` is null if there is no attempt."""
    join_keys = ["course_id", "student_id"]
    student_id_sql = "student_user_id AS student_id"
    # Materialize so the planner knows the cohort's size; a small one can filter the attempts scan.
    cohort = materialize(
        views.open_enrollments(tables).join(groups, "group_id").select(*join_keys)
    )
    if tables.is_nested("exam_grade"):
        attempts = tables.nested("exam_grade").withColumn(
            "retaken", F.expr("retake IS NOT NULL")
        )
    else:
        retakes = tables["retake"].withColumn("retaken", F.lit(True))
        attempts = union_all([tables["exam_grade"], retakes])
    attempts = attempts.selectExpr("course_id", student_id_sql, "passed", "retaken")
    facts = union_all([cohort, attempts.join(cohort, join_keys, "left_semi")])
    flag_aggs = [F.bool_or(flag).alias(flag) for flag in ("passed", "retaken")]
    return facts.groupBy(*join_keys).agg(*flag_aggs)


def _teacher_lists(tables: Tables) -> DataFrame:
    labels = views.teachers(tables, "fio", "qualification").select(
        "teacher_id", format_label("fio", "qualification").alias("label")
    )
    course_teachers = tables["teacher_course"].join(
        labels.filter("label IS NOT NULL"), "teacher_id"
    )
    return course_teachers.groupBy("course_id").agg(
        concat_sorted_distinct("label").alias("teachers")
    )
