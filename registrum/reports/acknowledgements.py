"""Report on teachers who have not acknowledged the current schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.numbers import percentage
from registrum.functions.text import concat_sorted_distinct
from registrum.operators.joins import anti_join
from registrum.sources import views
from registrum.sources.dataset import open_tables


def unacknowledged_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teachers who have not acknowledged the current schedule, with the affected courses.

    Only SEEN or APPROVED for the current version counts as an acknowledgement. It covers all of a
    teacher's courses, so the percentage is below 100 only if a lesson references an unknown course.
    """
    tables = open_tables(spark, data_dir)
    version = views.current_version(tables)
    acknowledgements = (
        tables["schedule_ack"]
        .filter(version.matches)
        .filter("status IN ('SEEN', 'APPROVED')")
    )
    pending_teachers = anti_join(
        views.teachers(tables, "fio", "qualification"), acknowledgements, ["teacher_id"]
    )
    courses_per_teacher = (
        tables["schedule_item"]
        .filter(version.matches)
        .select("teacher_id", "course_id")
        .distinct()
        .join(views.course_names(tables), "course_id", "left")
        .groupBy("teacher_id")
        .agg(
            F.expr("count(course_name) AS unacknowledged_count"),
            concat_sorted_distinct("course_name").alias("courses"),
            percentage("count(course_name)", "count(*)").alias("unacknowledged_pct"),
        )
        .filter("unacknowledged_count > 0")
    )
    return pending_teachers.join(courses_per_teacher, "teacher_id").orderBy(
        F.desc("unacknowledged_count"), "teacher_id"
    )
