"""Tuition reports by month, student and course pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.numbers import money_or_zero, money_total
from registrum.operators.frames import union_all
from registrum.operators.joins import with_exists_flag, lookup_join
from registrum.operators.overlaps import filter_overlapping_pairs, find_recurring_pairs
from registrum.operators.ranking import page
from registrum.operators.skew import build_hot_key_predicate, apply_per_key
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import open_tables

_MONTHLY_KEY = ["paid_month", "teacher_id", "course_id"]
_COURSE_PAIR_KEY = ["course_a", "course_b"]


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tuition per status by month, teacher and course, and count payments below list price."""
    tables = open_tables(spark, data_dir)
    month = F.expr("trunc(date(paid_at), 'month')")
    payments = tables["payment"].withColumn("paid_month", month)
    payments = payments.drop("paid_at", "accepted_by_staff_user_id")
    with_list_price = lookup_join(
        payments, views.offers(tables), ["teacher_id", "course_id"]
    )
    return apply_per_key(
        with_list_price,
        _MONTHLY_KEY,
        _aggregate_monthly_totals,
        build_hot_key_predicate(payments, _MONTHLY_KEY),
    )


def _aggregate_monthly_totals(payments: DataFrame, _hot: str) -> DataFrame:
    is_paid = "status = 'PAID'"
    return (
        payments.distinct()
        .groupBy(*_MONTHLY_KEY)
        .agg(
            F.expr("count(*) AS payment_count"),
            money_total("price", is_paid).alias("paid_total"),
            money_total("price", "status = 'REFUND'").alias("refund_total"),
            money_total("price", "status = 'CANCELED'").alias("canceled_total"),
            F.expr(
                f"count(DISTINCT IF({is_paid}, student_id, NULL)) AS paying_students"
            ),
            F.expr(
                f"count_if({is_paid} AND price < tuition_price) AS below_list_count"
            ),
        )
    )


def tuition_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile enrollments with payments, flagging unpaid enrollments and unmatched payments."""
    tables = open_tables(spark, data_dir)
    enrollments = tables["student_group_enrollment"].join(
        views.group_courses(tables), "group_id"
    )
    payments = tables["payment"].filter("status = 'PAID'")
    key_columns = ["student_id", "course_id"]
    finding = """CASE WHEN payment_count = 0 THEN 'unpaid'
                      WHEN group_count = 0 THEN 'not_enrolled'
                      ELSE 'matched' END"""
    return (
        union_all(
            [
                enrollments.select(*key_columns, "group_id"),
                payments.select(*key_columns, "payment_id", "price"),
            ]
        )
        .distinct()
        .groupBy(*key_columns)
        .agg(
            F.expr("count(group_id) AS group_count"),
            F.expr("count(payment_id) AS payment_count"),
            money_total("price").alias("paid_total"),
        )
        .withColumn("finding", F.expr(finding))
    )


def student_spending_page(
    spark: SparkSession, data_dir: str, *, offset: int = 100, size: int = 100
) -> DataFrame:
    """Return one page of all students, ranked by total paid and then by name and ID."""
    tables = open_tables(spark, data_dir)
    spending = (
        views.paid_payments(tables, "student_id", "price")
        .groupBy("student_id")
        .agg(F.expr("sum(price) AS paid"))
    )
    students = (
        views.students(tables, "fio")
        .join(spending, "student_id", "left")
        .select("student_id", "fio", money_or_zero("paid").alias("total_paid"))
    )
    order_by = [F.desc("total_paid"), F.asc_nulls_last("fio"), "student_id"]
    return page(students, order_by, offset, size).select("place", *students.columns)


def courses_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students who bought each pair of courses, and flag pairs that share a program.

    Only pairs of known courses with at least two common buyers are returned.
    """
    tables = open_tables(spark, data_dir)
    purchases = materialize(
        tables["payment"]
        .filter("status = 'PAID'")
        .select("student_id", "course_id")
        .distinct()
        .join(tables["course"], "course_id", "left_semi")
    )
    pairs = find_recurring_pairs(purchases, group="student_id", item="course_id")
    pairs = pairs.toDF(*_COURSE_PAIR_KEY, "both_buyers")
    buyer_counts = purchases.groupBy("course_id").count()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            buyer_counts.toDF(f"course_{side}", f"buyers_{side}"),
            [f"course_{side}"],
        )
    pairs = materialize(pairs)
    program_courses = tables["program_course"].select("course_id", "program_id")
    same_program_pairs = filter_overlapping_pairs(
        pairs.select(*_COURSE_PAIR_KEY), program_courses, program_courses
    )
    flagged_pairs = with_exists_flag(
        pairs, same_program_pairs, _COURSE_PAIR_KEY, "share_program"
    )
    return flagged_pairs.select(
        *_COURSE_PAIR_KEY, "both_buyers", "buyers_a", "buyers_b", "share_program"
    )
