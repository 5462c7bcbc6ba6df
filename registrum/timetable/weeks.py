"""Weekly teacher and student timetables, and diffs between schedule versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrum.model.calendar import DAYS_PER_WEEK, IS_VALID_SLOT, PAIRS_PER_DAY, Term
from registrum.operators.frames import union_all
from registrum.operators.joins import tiled_join
from registrum.operators.skew import ALL_ROWS, NO_ROWS, build_hot_key_predicate
from registrum.operators.windows import WindowFrame, WindowAggregate, windowed
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import Dataset, open_tables

_BOOKING_COLUMNS = [
    "group_id",
    "teacher_id",
    "course_id",
    "classroom_id",
    "day_of_week",
    "pair_no",
]


def teacher_free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each teacher's weekly availability grid for the current schedule version.

    A slot is `busy` if they teach in it, else `available` if they declared it, else `off`.
    """
    tables = open_tables(spark, data_dir)
    version = views.current_version(tables)

    def slot_index_sql(pair_no: int | str) -> str:
        return f"(day_of_week - 1) * {PAIRS_PER_DAY} + {pair_no} - 1"

    # A weekly slot bitmask is partially aggregated before the shuffle and joined as one row.
    def to_slot_masks(df: DataFrame, alias: str) -> DataFrame:
        mask = f"shiftleft(1L, {slot_index_sql('pair_no')}) AS {alias}"
        return df.filter(IS_VALID_SLOT).selectExpr("teacher_id", mask)

    busy_masks = to_slot_masks(tables["schedule_item"].filter(version.matches), "busy")
    declared_masks = to_slot_masks(
        tables["teacher_workslot"].filter(version.in_term), "declared"
    )
    weekly_masks = (
        union_all([busy_masks, declared_masks])
        .groupBy("teacher_id")
        .agg(F.expr("bit_or(busy) AS busy"), F.expr("bit_or(declared) AS declared"))
    )
    pair_numbers = range(1, PAIRS_PER_DAY + 1)
    status_columns = [
        f"""CASE WHEN bit_get(busy, {slot_index_sql(pair_no)}) = 1 THEN 'busy'
                 WHEN bit_get(declared, {slot_index_sql(pair_no)}) = 1 THEN 'available'
                 ELSE 'off' END AS pair_{pair_no}""" for pair_no in pair_numbers
    ]
    available_count = " + ".join(
        f"int(pair_{pair_no} = 'available')" for pair_no in pair_numbers
    )
    return (
        views.teachers(tables)
        .filter(F.lit(version.id is not None))
        .join(weekly_masks, "teacher_id", "left")
        .selectExpr("*", f"explode(sequence(1S, {DAYS_PER_WEEK}S)) AS day_of_week")
        .selectExpr("teacher_id", "day_of_week", *status_columns)
        .selectExpr("*", f"{available_count} AS available_count")
    )


def student_timetables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every enrolled student's weekly timetable, overwriting the previous output.

    It lists the current version's lessons for the student's groups of the current term, and
    flags those that share a slot with another of the student's lessons.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    version = views.current_version(dataset)
    lessons = materialize(
        dataset["schedule_item"]
        .filter(version.matches)
        .join(dataset["study_group"].filter(version.in_term), "group_id", "left_semi")
        .join(views.course_names(dataset), "course_id", "left")
        .join(views.teachers(dataset, "fio AS teacher_fio"), "teacher_id", "left")
        .join(dataset["classroom"], "classroom_id", "left")
        .select(
            "schedule_item_id",
            "group_id",
            "day_of_week",
            "pair_no",
            "course_name",
            "teacher_fio",
            "room_number",
        )
    )
    enrollments = views.open_enrollments(dataset)
    student_lessons = tiled_join(enrollments.distinct(), lessons, ["group_id"])
    # A student is a hot key only if they have many groups or one of their groups has many lessons.
    has_hot_groups = build_hot_key_predicate(lessons, ["group_id"]) != NO_ROWS
    lessons_with_counts = windowed(
        student_lessons,
        ["student_id", "day_of_week", "pair_no"],
        ["schedule_item_id"],
        {"at_once": WindowAggregate("sum", "1", WindowFrame.WHOLE)},
        hot=(
            ALL_ROWS
            if has_hot_groups
            else build_hot_key_predicate(enrollments, ["student_id"])
        ),
    )
    timetables = lessons_with_counts.selectExpr(
        "student_id", *lessons.columns, "at_once > 1 AS clashes"
    )
    return dataset.publish(replace={"student_timetable": timetables})[
        "student_timetable"
    ]


def schedule_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings added and removed in each version relative to the previous one.

    A term's versions are ordered by number, then id. A moved lesson is both removed and added.
    """
    tables = open_tables(spark, data_dir)
    term_window = Window.partitionBy(*Term._fields).orderBy(
        "version_no", "schedule_version_id"
    )
    # Explode each pair into both versions, so one join and one shuffle find additions and removals.
    version_pairs = (
        tables["schedule_version"]
        .withColumn("earlier", F.lag("schedule_version_id").over(term_window))
        .filter("earlier IS NOT NULL")
        .selectExpr("schedule_version_id AS later", "earlier")
        .selectExpr("*", "explode(array(later, earlier)) AS schedule_version_id")
    )
    return (
        tables["schedule_item"]
        .join(version_pairs, "schedule_version_id")
        .groupBy("later", "earlier", *_BOOKING_COLUMNS)
        .agg(
            F.expr("bool_or(schedule_version_id = later) AS in_later"),
            F.expr("bool_or(schedule_version_id = earlier) AS in_earlier"),
        )
        .filter("in_later != in_earlier")
        .selectExpr(
            "later AS schedule_version_id",
            "earlier AS previous_version_id",
            *_BOOKING_COLUMNS,
            "IF(in_later, 'added', 'removed') AS change_kind",
        )
    )
