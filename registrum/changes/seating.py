"""Allocate the free seats in a term's groups to the students admitted to their courses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.model.calendar import AS_OF, TERM, Term
from registrum.model.relational import ENROLLMENT
from registrum.operators.allocation import allocate_first_come_first_served
from registrum.operators.joins import anti_join
from registrum.operators.mutations import conform_to_table
from registrum.operators.ranking import with_global_row_number
from registrum.operators.windows import ROW_NUMBER, WindowAggregate, windowed
from registrum.scratch import materialize, release
from registrum.sources import views
from registrum.sources.dataset import Dataset

UNSEATED_TABLE = "unseated_applicant"


def seat_admitted_students(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    term: Term = TERM,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Enroll admitted students in the term's groups, first come, first served, up to capacity.

    An entrance exam marked passed and admitted counts as an application, unless the student has an
    open enrollment or was ever in a group of that course. Outcomes match processing applications
    sequentially by exam time: `already_seated` by an earlier application, `seated`, or `no_seat`.
    A course's groups fill in id order. New enrollments get ids in application order and start at
    `as_of`, so a rerun enrolls no further students.

    Applicants who get no seat in any course are published in `unseated_applicant`.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    applications = with_global_row_number(
        _get_eligible_applications(dataset), ["taken_at", "entrance_exam_id"], "turn"
    )
    groups = materialize(_get_groups_with_free_seats(dataset, Term(*term)))
    allocations = allocate_first_come_first_served(
        applications.selectExpr(
            "turn", "student_id AS claimant", "course_id AS resource"
        ),
        groups.groupBy(F.col("course_id").alias("resource")).agg(
            F.sum("free").alias("places")
        ),
    )
    assignments = _assign_to_groups(
        allocations.toDF("turn", "student_id", "course_id"), groups
    )
    enrollments = with_global_row_number(
        assignments, ["turn"], "enrollment_id", dataset.next_id(ENROLLMENT.name)
    )
    release(groups, assignments)

    seats = enrollments.selectExpr(
        "student_id", "struct(turn, group_id, enrollment_id) AS seat"
    )
    outcomes = applications.join(seats, "student_id", "left")
    unseated = outcomes.filter("seat IS NULL").groupBy(
        F.col("student_id").alias("student_user_id")
    )
    waitlist = unseated.agg(
        F.count("*").alias("applications"), F.min("taken_at").alias("since")
    )
    dataset.publish(
        append={ENROLLMENT.name: conform_to_table(ENROLLMENT, enrollments, as_of)},
        report={UNSEATED_TABLE: waitlist},
    )
    return outcomes.selectExpr(
        "entrance_exam_id",
        "student_id AS student_user_id",
        "course_id",
        """CASE WHEN seat.turn < turn THEN 'already_seated'
                WHEN seat.turn = turn THEN 'seated'
                ELSE 'no_seat' END AS outcome""",
        "IF(seat.turn = turn, seat.group_id, NULL) AS group_id",
        "IF(seat.turn = turn, seat.enrollment_id, NULL) AS enrollment_id",
    )


def _get_eligible_applications(dataset: Dataset) -> DataFrame:
    admitted = dataset["entrance_exam"].filter("passed AND admitted")
    admitted = admitted.selectExpr(
        "entrance_exam_id", "student_user_id AS student_id", "course_id", "taken_at"
    )
    unenrolled_students = anti_join(
        views.students(dataset), views.open_enrollments(dataset), ["student_id"]
    )
    course_history = dataset[ENROLLMENT.name].join(
        views.group_courses(dataset), "group_id"
    )
    new_to_course = anti_join(admitted, course_history, ["student_id", "course_id"])
    return new_to_course.join(unenrolled_students, "student_id", "left_semi")


def _get_groups_with_free_seats(dataset: Dataset, term: Term) -> DataFrame:
    occupancy = views.open_enrollments(dataset).distinct().groupBy("group_id").count()
    return (
        dataset["study_group"]
        .filter(term.matches)
        .join(occupancy, "group_id", "left")
        .selectExpr("group_id", "course_id", "capacity - coalesce(count, 0) AS free")
        .filter("free > 0")
    )


def _assign_to_groups(allocations: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign the n-th student of each course to its n-th free seat, filling groups in id order."""
    running_totals = windowed(
        groups, ["course_id"], ["group_id"], {"so_far": WindowAggregate("sum", "free")}
    )
    seats = running_totals.selectExpr(
        "course_id",
        "group_id",
        "explode(sequence(so_far - free + 1, so_far)) AS seat_no",
    )
    ranked_students = windowed(
        allocations, ["course_id"], ["turn"], {"seat_no": ROW_NUMBER}
    )
    return materialize(ranked_students.join(seats, ["course_id", "seat_no"]))
