"""Tuition payments for enrolled students."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.literals import subtract_days
from registrum.model.calendar import AS_OF
from registrum.operators.joins import lookup_join
from registrum.operators.ranking import with_global_row_number
from registrum.operators.rosters import Roster
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import Dataset

# Payments are dated within this many days before the as-of time.
BILLING_DAYS = 30


def bill_tuition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Create one payment per enrolled student and group, at the price of the group's teacher.

    The teacher is taken from the group's first lesson in its course. Students who cannot be billed
    are reported with a reason. Non-positive prices are billed as is and also reported.
    Not idempotent: existing payments are not checked, so every run bills again.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    first_lessons = (
        dataset["schedule_item"]
        .groupBy("group_id", "course_id")
        .agg(F.expr("min_by(teacher_id, schedule_item_id) AS teacher_id"))
    )
    groups = views.group_courses(dataset).join(
        first_lessons, ["group_id", "course_id"], "left"
    )
    group_prices = lookup_join(
        groups, views.offers(dataset), ["teacher_id", "course_id"]
    )
    enrollments = materialize(
        lookup_join(
            views.open_enrollments(dataset).distinct(), group_prices, ["group_id"]
        )
    )

    payments = build_payments(dataset, enrollments, as_of)
    unbilled = enrollments.filter("tuition_price IS NULL").selectExpr(
        "student_id",
        "group_id",
        """CASE WHEN course_id IS NULL THEN 'unknown_group'
                WHEN teacher_id IS NULL THEN 'no_lesson'
                ELSE 'no_price' END AS reason""",
    )
    dataset.publish(
        append={"payment": payments},
        report={
            "unbilled_student": unbilled,
            "nonpositive_bill": payments.filter("price <= 0"),
        },
    )
    return payments


def build_payments(
    dataset: Dataset, enrollments: DataFrame, as_of: datetime
) -> DataFrame:
    """Build PAID payments with sequential IDs for the `enrollments` that have a `tuition_price`.

    Each enrollment holds a student, group, course and teacher. Cashiers are assigned round-robin
    from the admin staff.
    """
    billable = enrollments.filter("tuition_price IS NOT NULL")
    numbered = with_global_row_number(
        billable, ["student_id", "group_id"], "payment_id", dataset.next_id("payment")
    )
    staff = Roster(dataset["admin_staff"].select("user_id"), order=["user_id"])
    return staff.in_turn(
        numbered, ["student_id", "group_id"], {"cashier": "user_id"}
    ).select(
        "payment_id",
        "student_id",
        "group_id",
        "teacher_id",
        "course_id",
        F.expr("tuition_price AS price"),
        subtract_days(as_of, f"pmod(student_id, {BILLING_DAYS})").alias("paid_at"),
        F.expr("'PAID' AS status"),
        F.expr("cashier AS accepted_by_staff_user_id"),
    )
