"""Keep the enrollment history in sync with the calendar and with incoming group assignments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.literals import literal_sql
from registrum.model.calendar import AS_OF, TERM, Term
from registrum.model.relational import ENROLLMENT
from registrum.operators.frames import union_all
from registrum.operators.joins import with_exists_flag
from registrum.operators.mutations import conform_to_table, holds, update_where
from registrum.operators.ranking import with_global_row_number
from registrum.scratch import materialize
from registrum.sources.csv_files import open_delivery
from registrum.sources.csv_records import (
    LINE_COLUMNS,
    POSITION_COLUMNS,
    IS_VALID,
    Delivery,
    quarantined,
)
from registrum.sources.dataset import Dataset


def _close(enrollments: DataFrame, condition: str, as_of: datetime) -> DataFrame:
    """Close matching open enrollments at the later of `as_of` and `start_at`; flag `closed_now`."""
    flagged = enrollments.withColumn(
        "closed_now", holds(f"end_at IS NULL AND ({condition})")
    )
    end_at_sql = f"greatest(start_at, {literal_sql(as_of)})"
    updated = update_where(flagged, "closed_now", {"end_at": end_at_sql})
    return updated.select(*ENROLLMENT.columns, "closed_now")


def close_finished_enrollments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    term: Term = TERM,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Close all enrollments that are still open in groups of terms before `term`."""
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    past_groups = (
        dataset["study_group"]
        .filter(Term(*term).earlier)
        .selectExpr("group_id", "true AS finished")
    )
    enrollments = _close(
        dataset[ENROLLMENT.name].join(past_groups, "group_id", "left"),
        "finished",
        as_of,
    )
    dataset.publish(replace={ENROLLMENT.name: enrollments.drop("closed_now")})
    return enrollments


def merge_enrollment_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge incoming group assignments into the enrollment history (SCD Type 2).

    Every assigned student ends up with exactly one open enrollment, in the group of their last
    valid record. Their oldest open enrollment in that group is kept, or a new one is opened, and
    any others are closed. Returns the full next state, each row marked kept, closed or opened.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    delivery = open_delivery(spark, csv_dir or data_dir, ["student", "study_group"])
    records = _validate_group_assignments(dataset, delivery)
    latest_group = F.expr("max_by(group_id, line_id) AS group_id")
    latest_assignments = (
        records.filter(IS_VALID).groupBy("student_id").agg(latest_group)
    )
    oldest_open = (
        dataset[ENROLLMENT.name]
        .filter("end_at IS NULL")
        .groupBy("student_id", "group_id")
        .agg(F.expr("min(enrollment_id) AS staying_id"))
    )
    assignments = materialize(
        latest_assignments.join(oldest_open, ["student_id", "group_id"], "left")
    )

    assigned_students = assignments.selectExpr(
        "student_id", "staying_id", "true AS assigned"
    )
    existing = _close(
        dataset[ENROLLMENT.name].join(assigned_students, "student_id", "left"),
        "assigned AND NOT (enrollment_id <=> staying_id)",
        as_of,
    ).selectExpr(*ENROLLMENT.columns, "IF(closed_now, 'closed', 'kept') AS outcome")
    new_assignments = assignments.filter("staying_id IS NULL")
    opened = with_global_row_number(
        new_assignments,
        ["student_id"],
        "enrollment_id",
        dataset.next_id(ENROLLMENT.name),
    )
    history = existing.unionByName(
        conform_to_table(ENROLLMENT, opened, as_of, keep=["'opened' AS outcome"])
    )
    dataset.publish(
        replace={ENROLLMENT.name: history.drop("outcome")},
        report={"assignment_quarantine": quarantined(records)},
    )
    return history


def _validate_group_assignments(dataset: Dataset, delivery: Delivery) -> DataFrame:
    """Return student records, marking valid ones orphaned if neither source has their group."""
    groups = union_all(
        df.select("group_id")
        for df in (
            dataset["study_group"],
            delivery.records("study_group").filter(IS_VALID),
        )
    )
    records = with_exists_flag(
        delivery.records("student"), groups, ["group_id"], "known_group"
    )
    validated = update_where(
        records,
        f"{IS_VALID} AND NOT known_group",
        {"outcome": "'orphaned'", "reason": "'group_id'"},
    )
    return materialize(
        validated.selectExpr(
            *LINE_COLUMNS,
            *POSITION_COLUMNS,
            "outcome",
            "reason",
            "user_id AS student_id",
            "group_id",
        )
    )
