"""Report on each teacher's workload in the current schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.text import format_yes_no
from registrum.operators.frames import union_all
from registrum.operators.overlaps import count_reachable_members
from registrum.sources import views
from registrum.sources.dataset import open_tables

NO_DAY = -1


def teacher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each teacher's courses, students, working days, busiest/lightest day and curator flag.

    Lessons come from the current schedule version; students, work slots and curated groups come
    from its term. The busiest and lightest day are chosen among days with lessons, with ties going
    to the earlier day. Both are -1 for a teacher without lessons.
    """
    tables = open_tables(spark, data_dir)
    version = views.current_version(tables)
    lessons = tables["schedule_item"].filter(version.matches)
    groups = tables["study_group"].filter(version.in_term)
    slots = tables["teacher_workslot"].filter(version.in_term)

    student_counts = count_reachable_members(
        lessons.join(groups, "group_id", "left_semi").select("teacher_id", "group_id"),
        views.open_enrollments(tables).join(groups, "group_id", "left_semi"),
        owner="teacher_id",
        group="group_id",
        member="student_id",
        name="student_count",
    )
    return (
        views.teachers(tables, "fio", "qualification")
        .join(_count_teacher_duties(lessons, slots, groups), "teacher_id", "left")
        .join(student_counts, "teacher_id", "left")
        .join(_busiest_and_lightest_days(lessons), "teacher_id", "left")
        .withColumn("is_curator", format_yes_no("curates"))
        .selectExpr(
            "teacher_id",
            "fio",
            "qualification",
            "coalesce(course_count, 0) AS course_count",
            "coalesce(student_count, 0) AS student_count",
            "coalesce(working_days, 0) AS working_days",
            f"coalesce(busiest.day_of_week, {NO_DAY}) AS busiest_day",
            "coalesce(busiest.lessons, 0) AS busiest_day_lessons",
            f"coalesce(lightest.day_of_week, {NO_DAY}) AS lightest_day",
            "coalesce(lightest.lessons, 0) AS lightest_day_lessons",
            "is_curator",
        )
        .orderBy("teacher_id")
    )


def _count_teacher_duties(
    lessons: DataFrame, slots: DataFrame, groups: DataFrame
) -> DataFrame:
    """Count distinct courses and working days per teacher, and flag curators, in one pass."""
    duties = union_all(
        [
            lessons.select("teacher_id", "course_id"),
            slots.select("teacher_id", "day_of_week"),
            groups.selectExpr("curator_teacher_id AS teacher_id", "true AS curates"),
        ]
    )
    return (
        duties.distinct()
        .groupBy("teacher_id")
        .agg(
            F.expr("count(course_id) AS course_count"),
            F.expr("count(day_of_week) AS working_days"),
            F.expr("bool_or(curates) AS curates"),
        )
    )


def _busiest_and_lightest_days(lessons: DataFrame) -> DataFrame:
    daily_counts = lessons.groupBy("teacher_id", "day_of_week").agg(
        F.expr("count(*) AS lessons")
    )
    return daily_counts.groupBy("teacher_id").agg(
        F.expr("min(struct(-lessons, day_of_week, lessons)) AS busiest"),
        F.expr("min(struct(lessons, day_of_week)) AS lightest"),
    )
