"""Summary metrics for each program."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.numbers import money_or_zero
from registrum.operators.frames import union_all
from registrum.operators.joins import with_exists_flag, lookup_join
from registrum.operators.overlaps import filter_overlapping_pairs
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import Tables, open_tables

_PROGRAM_COURSE_KEY = ["program_id", "course_id"]


def program_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each program's curriculum, hours, staffing, student count and price saving.

    The saving is relative to buying each course from its cheapest teacher, and is null if a course
    has no positive price. A course is uncovered if none of the program's teachers may teach it.
    Students are counted if they have an open enrollment in one of the program's groups.
    """
    tables = open_tables(spark, data_dir)
    groups = tables["study_group"].filter("program_id IS NOT NULL")
    students = views.open_enrollments(tables).join(groups, "group_id")
    facts = [
        _get_program_courses(tables),
        tables["program_teacher"].distinct().withColumnRenamed("price", "fee"),
        students.select("program_id", "student_id").distinct(),
    ]
    sort_key_sql = (
        "IF(course_id IS NULL, NULL, struct(seq_no IS NULL, seq_no, course_id))"
    )
    separate_price_sql = "IF(count(cheapest) = count(course_id), sum(cheapest), NULL)"
    totals = (
        union_all([tables["program"].select("program_id"), *facts])
        .groupBy("program_id")
        .agg(
            F.expr("count(course_id) AS course_count"),
            F.expr(f"sort_array(collect_list({sort_key_sql})).course_id AS course_ids"),
            F.expr("coalesce(sum(hours), 0) AS total_hours"),
            F.expr(f"{separate_price_sql} AS separate_price"),
            F.expr("count(teacher_id) AS teacher_count"),
            F.expr("sum(fee) AS fees"),
            F.expr("count_if(NOT covered) AS uncovered_courses"),
            F.expr("count(student_id) AS student_count"),
        )
    )
    return (
        tables["program"]
        .join(totals, "program_id")
        .select(
            "program_id",
            F.expr("name AS program_name"),
            "price",
            "course_count",
            F.expr("array_join(CAST(course_ids AS array<string>), ',') AS curriculum"),
            "total_hours",
            "separate_price",
            F.expr("CAST(separate_price - price AS decimal(20,2)) AS saving"),
            "teacher_count",
            money_or_zero("fees").alias("teacher_fees"),
            "uncovered_courses",
            "student_count",
        )
    )


def _get_program_courses(tables: Tables) -> DataFrame:
    """Return each program's courses with `seq_no`, hours, `cheapest` price and a `covered` flag."""
    program_courses = (
        tables["program_course"]
        .groupBy(*_PROGRAM_COURSE_KEY)
        .agg(F.min("seq_no").alias("seq_no"))
    )
    program_courses = materialize(program_courses)
    teacher_courses = tables["teacher_course"]
    min_price = F.min("tuition_price").alias("cheapest")
    prices = (
        teacher_courses.filter("tuition_price > 0").groupBy("course_id").agg(min_price)
    )
    covered = filter_overlapping_pairs(
        program_courses.select(*_PROGRAM_COURSE_KEY),
        tables["program_teacher"].select("program_id", "teacher_id"),
        teacher_courses.select("course_id", "teacher_id"),
    )
    courses = (
        tables["course"].select("course_id", "hours").join(prices, "course_id", "left")
    )
    return with_exists_flag(
        lookup_join(program_courses, courses, ["course_id"]),
        covered,
        _PROGRAM_COURSE_KEY,
        "covered",
    )
