"""Detect double bookings of groups, teachers and rooms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.text import concat_sorted_distinct
from registrum.operators.joins import lookup_join
from registrum.sources.dataset import open_tables

RESOURCE_COLUMNS = {
    "group": "group_id",
    "teacher": "teacher_id",
    "room": "classroom_id",
}
SLOT_KEY = ["schedule_version_id", "day_of_week", "pair_no"]
BOOKING_KEY = [*SLOT_KEY, "resource_kind", "resource_id"]


def timetable_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every group, teacher or room that is double-booked in a slot of a schedule version."""
    return find_clashes(open_tables(spark, data_dir)["schedule_item"])


def find_clashes(lessons: DataFrame) -> DataFrame:
    """Return the booking keys shared by multiple lessons, with the lesson count and ids."""
    bookings = explode_bookings(lessons)
    counts = bookings.groupBy(*BOOKING_KEY).agg(F.expr("count(*) AS lesson_count"))
    clashes = lookup_join(
        bookings, counts.filter("lesson_count > 1"), BOOKING_KEY, "inner"
    )
    lesson_ids = concat_sorted_distinct("schedule_item_id", ",").alias("lesson_ids")
    return clashes.groupBy(*BOOKING_KEY, "lesson_count").agg(lesson_ids)


def explode_bookings(lessons: DataFrame) -> DataFrame:
    """Unpivot each lesson into one row per booked resource: group, teacher and room."""
    resource_columns = [
        F.col(column).alias(kind) for kind, column in RESOURCE_COLUMNS.items()
    ]
    return lessons.unpivot(
        ["schedule_item_id", *SLOT_KEY],
        resource_columns,
        "resource_kind",
        "resource_id",
    )
