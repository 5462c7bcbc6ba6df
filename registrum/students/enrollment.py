"""Headcounts over time, computed from enrollment intervals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrum.functions.literals import literal_sql
from registrum.functions.numbers import SEED, seeded_hash_sql, percentage
from registrum.functions.text import coalesce_to_dash
from registrum.model.relational import SEMESTER_BOUNDS
from registrum.operators.frames import unpivot_where
from registrum.operators.joins import lookup_join
from registrum.operators.ranking import top_per_key
from registrum.operators.skew import apply_per_key
from registrum.operators.windows import WindowAggregate, windowed
from registrum.sources import views
from registrum.sources.dataset import open_tables

FIRST_DAY = date(2023, 9, 1)
LAST_DAY = date(2026, 6, 30)

# +1 when a student's active enrollment count rises from zero, -1 when it drops back to zero.
_PRESENCE_CHANGE = "int(stays > 0) - int(stays - change > 0)"


def group_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's capacity with its current and peak headcount.

    Enrollment intervals are half-open: [start, end). A student's overlapping intervals count once.
    """
    tables = open_tables(spark, data_dir)
    enrollments = tables["student_group_enrollment"].filter(
        "end_at IS NULL OR end_at > start_at"
    )
    start_event = ("true", {"at": "start_at", "change": 1})
    end_event = ("end_at IS NOT NULL", {"at": "end_at", "change": -1})
    events = unpivot_where(
        enrollments, ["group_id", "student_id"], [start_event, end_event]
    )
    return (
        tables["study_group"]
        .join(apply_per_key(events, ["group_id"], _peak_enrollment), "group_id", "left")
        .selectExpr(
            "group_id",
            "capacity",
            "coalesce(remaining, 0) AS open_students",
            "coalesce(peak.present, 0) AS peak_students",
            "peak.at AS peak_at",
            "coalesce(peak.present, 0) > capacity AS overbooked",
        )
    )


def _peak_enrollment(moves: DataFrame, hot: str) -> DataFrame:
    """Compute final and peak headcounts from running sums of events, per student then per group."""
    running_total = WindowAggregate("sum", "change")
    student_deltas = moves.groupBy("group_id", "student_id", "at").agg(
        F.expr("sum(change) AS change")
    )
    group_deltas = (
        windowed(
            student_deltas,
            ["group_id", "student_id"],
            ["at"],
            {"stays": running_total},
            hot=hot,
        )
        .groupBy("group_id", "at")
        .agg(F.expr(f"sum({_PRESENCE_CHANGE}) AS change"))
    )
    return (
        windowed(
            group_deltas, ["group_id"], ["at"], {"present": running_total}, hot=hot
        )
        .groupBy("group_id")
        .agg(
            F.expr("sum(change) AS remaining"),
            F.expr("min(struct(-present, at, present)) AS peak"),
        )
    )


def daily_enrollment_headcount(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count the enrollments and students in each subject area at the start of every day.

    Each enrollment becomes two deltas instead of one row per day, and only the totals are exploded
    into dates. Deltas are summed per day first, so a window partition has at most one row per day.
    """
    tables = open_tables(spark, data_dir)
    exclusive_end = f"date_add({literal_sql(last_day)}, 1)"

    def ceil_to_date_sql(timestamp: str) -> str:
        return f"date_add(date({timestamp} - INTERVAL 1 MICROSECOND), 1)"

    group_directions = views.group_courses(tables).join(tables["course"], "course_id")
    intervals = (
        tables["student_group_enrollment"]
        .join(group_directions, "group_id", "left")
        .select(
            coalesce_to_dash("direction").alias("direction"),
            "student_id",
            F.expr(
                f"greatest({ceil_to_date_sql('start_at')}, {literal_sql(first_day)}) AS since"
            ),
            F.expr(f"least({ceil_to_date_sql('end_at')}, {exclusive_end}) AS until"),
        )
        .filter("since < until")
    )
    student_window = Window.partitionBy("direction", "student_id").orderBy("day")
    direction_window = Window.partitionBy("direction").orderBy("day")
    return (
        intervals.selectExpr("*", "stack(2, since, 1, until, -1) AS (day, change)")
        .groupBy("direction", "student_id", "day")
        .agg(F.expr("sum(change) AS change"))
        .withColumn("stays", F.sum("change").over(student_window))
        .groupBy("direction", "day")
        .agg(
            F.expr("sum(change) AS stays"),
            F.expr(f"sum({_PRESENCE_CHANGE}) AS arrivals"),
        )
        .withColumns(
            {
                "enrollments": F.sum("stays").over(direction_window),
                "students": F.sum("arrivals").over(direction_window),
                "until": F.lead("day").over(direction_window),
            }
        )
        .filter("enrollments > 0")
        .selectExpr(
            "direction",
            "day",
            "explode(sequence(0, datediff(until, day) - 1)) AS later",
            "enrollments",
            "students",
        )
        .selectExpr(
            "direction",
            "date_add(day, later) AS calendar_day",
            "enrollments",
            "students",
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student retention by cohort and term.

    A student is active in every term in which they have a group. The first defines their cohort.
    """
    tables = open_tables(spark, data_dir)
    group_terms = (
        tables["study_group"]
        .filter(f"semester {SEMESTER_BOUNDS}")
        .selectExpr("group_id", "2 * academic_year + semester - 1 AS term")
    )
    # A student's set of terms is bounded by the calendar, not by their number of enrollments.
    active_counts = (
        tables["student_group_enrollment"]
        .join(group_terms, "group_id")
        .groupBy("student_id")
        .agg(F.expr("collect_set(term) AS terms"))
        .selectExpr("array_min(terms) AS cohort", "explode(terms) AS term")
        .groupBy("cohort", "term")
        .agg(F.expr("count(*) AS active_students"))
    )
    cohort_size = F.first("active_students").over(
        Window.partitionBy("cohort").orderBy("term")
    )
    return active_counts.withColumn("cohort_size", cohort_size).select(
        F.expr("smallint(floor(cohort / 2)) AS cohort_year"),
        F.expr("smallint(pmod(cohort, 2) + 1) AS cohort_semester"),
        F.expr("term - cohort AS terms_since"),
        "cohort_size",
        "active_students",
        percentage("active_students", "cohort_size").alias("retention_pct"),
    )


def sample_students_per_course(
    spark: SparkSession, data_dir: str, *, size: int = 2, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of each course's enrolled students, without replacement."""
    tables = open_tables(spark, data_dir)
    course_students = (
        views.open_enrollments(tables)
        .join(views.group_courses(tables), "group_id")
        .select("course_id", "student_id")
        .distinct()
    )
    hash_order = [
        F.expr(seeded_hash_sql(seed, "course_id", "student_id")),
        "student_id",
    ]
    sampled = top_per_key(course_students, ["course_id"], hash_order, size, "draw_no")
    population_sizes = course_students.groupBy("course_id").agg(
        F.expr("count(*) AS population")
    )
    return lookup_join(sampled, population_sizes, ["course_id"], "inner").select(
        "course_id", "draw_no", "student_id", "population"
    )
