"""Lookup queries for groups, lessons and rooms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.model.calendar import DAYS_PER_WEEK, PAIRS_PER_DAY
from registrum.operators.joins import anti_join
from registrum.operators.windows import WindowFrame, WindowAggregate, windowed
from registrum.sources import views
from registrum.sources.dataset import Tables, open_tables


def _current_lessons(tables: Tables) -> DataFrame:
    return tables["schedule_item"].filter(views.current_version(tables).matches)


def running_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active enrollments (those with a null `end_at`)."""
    enrollments = open_tables(spark, data_dir)["student_group_enrollment"]
    return enrollments.filter(F.isnull("end_at")).drop("end_at")


RUNNING_ENROLLMENTS_SQL = (
    "SELECT * EXCLUDE (end_at) FROM enrollment WHERE end_at IS NULL"
)


def class_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active enrollments to their group, course and student names, dropping unmatched rows."""
    tables = open_tables(spark, data_dir)
    return (
        tables["student_group_enrollment"]
        .filter("end_at IS NULL")
        .join(tables["study_group"], "group_id")
        .join(views.course_names(tables), "course_id")
        .join(views.students(tables, "fio"), "student_id")
        .selectExpr(
            "enrollment_id", "name AS group_name", "course_name", "student_id", "fio"
        )
    )


CLASS_LISTS_SQL = """
SELECT enrollment_id, group_name, course_name, student_id, fio
FROM enrollment JOIN study_group USING (group_id) JOIN course USING (course_id)
JOIN user_account ON user_id = student_id AND account_role = 'STUDENT'
WHERE end_at IS NULL
"""


def group_curators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's staff and teacher curator names, with nulls for missing curators."""
    tables = open_tables(spark, data_dir)
    staff = tables["admin_staff"].selectExpr(
        "user_id AS curator_staff_id", "fio AS staff_fio"
    )
    teachers = tables["teacher"].selectExpr(
        "user_id AS curator_teacher_id", "fio AS teacher_fio"
    )
    return (
        tables["study_group"]
        .join(staff, "curator_staff_id", "left")
        .join(teachers, "curator_teacher_id", "left")
        .select("group_id", "staff_fio", "teacher_fio")
    )


GROUP_CURATORS_SQL = """
SELECT group_id, s.fio AS staff_fio, t.fio AS teacher_fio
FROM study_group
LEFT JOIN user_account s ON s.user_id = curator_staff_id AND s.account_role = 'ADMIN'
LEFT JOIN user_account t ON t.user_id = curator_teacher_id AND t.account_role = 'TEACHER'
"""


def course_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum group capacity per course, including courses missing from the course table."""
    tables = open_tables(spark, data_dir)
    seats = (
        tables["study_group"].groupBy("course_id").agg(F.sum("capacity").alias("seats"))
    )
    return views.course_names(tables).join(seats, "course_id", "right")


COURSE_SEATS_SQL = """
SELECT course_id, course_name, sum(capacity)::bigint AS seats
FROM study_group LEFT JOIN course USING (course_id) GROUP BY ALL
"""


def enrollment_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrollment with the group from that student's latest enrollment."""
    order_by = ["start_at", "enrollment_id"]
    enrollments = open_tables(spark, data_dir)["student_group_enrollment"].drop(
        "end_at"
    )
    aggregates = {
        "last": WindowAggregate(
            "max", f"struct({', '.join(order_by)}, group_id)", WindowFrame.WHOLE
        )
    }
    return windowed(enrollments, ["student_id"], order_by, aggregates).selectExpr(
        "enrollment_id", "student_id", "group_id", "last.group_id AS last_group_id"
    )


ENROLLMENT_DESTINATIONS_SQL = """
SELECT enrollment_id, student_id, group_id,
       first_value(group_id) OVER (
           PARTITION BY student_id ORDER BY start_at DESC, enrollment_id DESC
       ) AS last_group_id
FROM enrollment
"""


def current_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lessons in the latest term's active schedule version."""
    return _current_lessons(open_tables(spark, data_dir))


CURRENT_TIMETABLE_SQL = """
WITH
-- include sources/current_version
SELECT * EXCLUDE (academic_year, semester) FROM current_lesson
"""


def weekend_lessons(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: int = 6,
    last_day: int = DAYS_PER_WEEK,
) -> DataFrame:
    """List the weekend lessons across all schedule versions."""
    lessons = open_tables(spark, data_dir)["schedule_item"]
    return lessons.filter(F.col("day_of_week").between(first_day, last_day))


WEEKEND_LESSONS_SQL = "SELECT * FROM schedule_item WHERE day_of_week IN (6, 7)"


def lessons_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent lessons per schedule version and time slot."""
    lessons = open_tables(spark, data_dir)["schedule_item"]
    by_slot = lessons.groupBy("schedule_version_id", "day_of_week", "pair_no")
    return by_slot.agg(F.expr("count(*) AS lesson_count"))


LESSONS_PER_SLOT_SQL = """
SELECT schedule_version_id, day_of_week, pair_no, count(*) AS lesson_count
FROM schedule_item GROUP BY ALL
"""


def scheduled_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct teacher-course pairs across all schedule versions."""
    lessons = open_tables(spark, data_dir)["schedule_item"]
    return lessons.select("teacher_id", "course_id").distinct()


SCHEDULED_OFFERS_SQL = "SELECT DISTINCT teacher_id, course_id FROM schedule_item"


def weekly_teaching_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current lessons per scheduled teacher, pivoted by day of the week."""
    day_columns = [f"day_{day}" for day in range(1, DAYS_PER_WEEK + 1)]
    lessons = _current_lessons(open_tables(spark, data_dir))
    lesson_days = lessons.selectExpr("teacher_id", "'day_' || day_of_week AS day")
    return lesson_days.groupBy("teacher_id").pivot("day", day_columns).count().fillna(0)


WEEKLY_TEACHING_LOAD_SQL = """
WITH
-- include sources/current_version
SELECT teacher_id,
       count(*) FILTER (day_of_week = 1) AS day_1, count(*) FILTER (day_of_week = 2) AS day_2,
       count(*) FILTER (day_of_week = 3) AS day_3, count(*) FILTER (day_of_week = 4) AS day_4,
       count(*) FILTER (day_of_week = 5) AS day_5, count(*) FILTER (day_of_week = 6) AS day_6,
       count(*) FILTER (day_of_week = 7) AS day_7
FROM current_lesson GROUP BY ALL
"""


def idle_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teachers who have no lesson in the current timetable."""
    tables = open_tables(spark, data_dir)
    return anti_join(
        views.teachers(tables, "fio"), _current_lessons(tables), ["teacher_id"]
    )


IDLE_TEACHERS_SQL = """
WITH
-- include sources/current_version
SELECT teacher_id, fio FROM teacher WHERE teacher_id NOT IN (SELECT teacher_id FROM current_lesson)
"""


def free_room_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each room's unbooked weekly time slots in the current timetable."""
    tables = open_tables(spark, data_dir)
    room_slots = (
        tables["classroom"]
        .selectExpr(
            "classroom_id", f"explode(sequence(1S, {DAYS_PER_WEEK}S)) AS day_of_week"
        )
        .selectExpr("*", f"explode(sequence(1S, {PAIRS_PER_DAY}S)) AS pair_no")
    )
    return anti_join(room_slots, _current_lessons(tables), room_slots.columns)


FREE_ROOM_SLOTS_SQL = """
WITH
-- include sources/current_version
SELECT classroom_id, (slot // 6 + 1)::smallint AS day_of_week, (slot % 6 + 1)::smallint AS pair_no
FROM (SELECT classroom_id, unnest(range(42)) AS slot FROM classroom)
EXCEPT SELECT classroom_id, day_of_week, pair_no FROM current_lesson
"""
