"""Report on each student's last course, purchases and progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.numbers import exact_mean, money_or_zero, percentage
from registrum.functions.text import format_yes_no
from registrum.operators.frames import union_all
from registrum.operators.joins import lookup_join
from registrum.operators.skew import apply_per_key
from registrum.sources import views
from registrum.sources.dataset import Tables, open_tables


def student_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every student's last course, purchases, completion rate, average grade and flags.

    A course is bought once a payment for it is PAID, and completed once an attempt at it is
    passed. Refunds are not subtracted, but any payment that is not PAID sets `all_paid` to no.
    The average covers all attempts, whether or not the course was bought.
    """
    tables = open_tables(spark, data_dir)
    return (
        views.students(tables, "fio", "email", "phone")
        .join(_student_progress(tables), "student_id", "left")
        .join(_last_courses(tables), "student_id", "left")
        .join(views.course_names(tables), "course_id", "left")
        .select(
            "student_id",
            "fio",
            "email",
            "phone",
            F.expr("course_name AS last_course"),
            F.expr("coalesce(bought, 0) AS courses_bought"),
            percentage("completed", "bought", if_empty=0).alias("completion_pct"),
            money_or_zero("paid").alias("total_paid"),
            format_yes_no("unsettled IS NOT TRUE").alias("all_paid"),
            "avg_grade",
            format_yes_no("completed < bought").alias("has_unfinished"),
        )
        # A global sort samples its input. Shuffle first so that the joins are not computed twice.
        .hint("rebalance")
        .orderBy("student_id")
    )


def _last_courses(tables: Tables) -> DataFrame:
    """Return the course of each student's latest lesson across their groups and all versions."""
    lesson_sort_key = (
        "struct(academic_year, semester, version_no, day_of_week, pair_no, course_id)"
    )
    latest_per_group = (
        tables["schedule_item"]
        .join(tables["schedule_version"], "schedule_version_id")
        .groupBy("group_id")
        .agg(F.expr(f"max({lesson_sort_key}) AS lesson"))
    )
    enrollments = lookup_join(
        tables["student_group_enrollment"], latest_per_group, ["group_id"], "inner"
    )
    return enrollments.groupBy("student_id").agg(
        F.expr("max(lesson).course_id AS course_id")
    )


def _student_progress(tables: Tables) -> DataFrame:
    payments = tables["payment"].selectExpr(
        "student_id",
        "course_id",
        "payment_id AS id",
        "status = 'PAID' AS settled",
        "price",
    )
    attempts = tables["exam_grade"].selectExpr(
        "student_user_id AS student_id",
        "course_id",
        "grade_id AS id",
        "grade_value",
        "passed",
    )
    return apply_per_key(
        union_all([payments, attempts]), ["student_id"], _aggregate_student_facts
    )


def _aggregate_student_facts(facts: DataFrame, _hot: str) -> DataFrame:
    """Deduplicate payments and attempts, then aggregate per course and roll up per student."""
    per_course = (
        facts.distinct()
        .groupBy("student_id", "course_id")
        .agg(
            F.expr("bool_or(settled) AS bought"),
            F.expr("bool_or(NOT settled) AS unsettled"),
            F.expr("sum(IF(settled, price, NULL)) AS paid"),
            F.expr("bool_or(passed) AS passed"),
            F.expr("sum(grade_value) AS points"),
            F.expr("count(grade_value) AS scores"),
        )
    )
    return per_course.groupBy("student_id").agg(
        F.expr("count_if(bought) AS bought"),
        F.expr("count_if(bought AND passed) AS completed"),
        F.expr("bool_or(unsettled) AS unsettled"),
        F.expr("sum(paid) AS paid"),
        exact_mean("sum(points)", "sum(scores)").alias("avg_grade"),
    )
