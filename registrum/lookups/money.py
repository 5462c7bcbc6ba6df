"""Lookup queries for prices and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.numbers import money_total
from registrum.functions.text import format_serial_number
from registrum.model.declarations import MONEY
from registrum.operators.joins import lookup_join
from registrum.operators.ranking import first_per_key
from registrum.sources import views
from registrum.sources.dataset import open_tables


def reversed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cancellations and refunds."""
    payments = open_tables(spark, data_dir)["payment"]
    return payments.filter(F.col("status").isin("CANCELED", "REFUND")).distinct()


REVERSED_PAYMENTS_SQL = (
    "SELECT DISTINCT * FROM payment WHERE status IN ('CANCELED', 'REFUND')"
)


def largest_payments(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """List the top `count` completed payments by amount, to help spot data entry errors."""
    payments = views.paid_payments(open_tables(spark, data_dir), "student_id", "price")
    return payments.orderBy(F.desc_nulls_last("price"), "payment_id").limit(count)


LARGEST_PAYMENTS_SQL = """
SELECT DISTINCT payment_id, student_id, price FROM payment WHERE status = 'PAID'
ORDER BY price DESC NULLS LAST, payment_id LIMIT 20
"""


def overpayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the completed payments that exceed the list price for their teacher and course."""
    tables = open_tables(spark, data_dir)
    join_keys = ["teacher_id", "course_id"]
    return (
        lookup_join(
            tables["payment"].filter("status = 'PAID'"),
            views.offers(tables),
            join_keys,
            "inner",
        )
        .filter("price > tuition_price")
        .select("payment_id", *join_keys, "price", "tuition_price")
        .distinct()
    )


OVERPAYMENTS_SQL = """
SELECT DISTINCT payment_id, teacher_id, course_id, price, tuition_price
FROM payment JOIN teacher_course USING (teacher_id, course_id)
WHERE status = 'PAID' AND price > tuition_price
"""


def payer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each student with payments, flag whether all of them have status PAID."""
    by_student = open_tables(spark, data_dir)["payment"].groupBy("student_id")
    return by_student.agg(F.expr("bool_and(status = 'PAID') AS all_paid"))


PAYER_STANDING_SQL = """
SELECT DISTINCT student_id,
       student_id NOT IN (SELECT student_id FROM payment WHERE status <> 'PAID') AS all_paid
FROM payment
"""


def cashier_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum completed payments per cashier. A null `cashier_id` represents online payments."""
    payments = views.paid_payments(
        open_tables(spark, data_dir), "accepted_by_staff_user_id", "price"
    )
    by_cashier = payments.groupBy(
        F.col("accepted_by_staff_user_id").alias("cashier_id")
    )
    return by_cashier.agg(money_total("price").alias("takings"))


CASHIER_TAKINGS_SQL = """
SELECT accepted_by_staff_user_id AS cashier_id, coalesce(sum(price), 0)::decimal(20, 2) AS takings
FROM (SELECT DISTINCT * FROM payment WHERE status = 'PAID') GROUP BY ALL
"""


def instalment_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by the number of instalments paid."""
    return (
        views.paid_payments(open_tables(spark, data_dir), "student_id", "course_id")
        .groupBy("student_id", "course_id")
        .agg(F.expr("count(*) AS instalments"))
        .groupBy("instalments")
        .agg(F.expr("count(*) AS purchases"))
    )


INSTALMENT_HABITS_SQL = """
SELECT instalments, count(*) AS purchases
FROM (
    SELECT count(DISTINCT payment_id) AS instalments
    FROM payment WHERE status = 'PAID' GROUP BY student_id, course_id
)
GROUP BY ALL
"""


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a receipt number to each completed payment."""
    payments = views.paid_payments(open_tables(spark, data_dir), "student_id", "price")
    return payments.withColumn(
        "receipt_number", format_serial_number("RCPT-", "payment_id")
    )


RECEIPTS_SQL = """
SELECT DISTINCT payment_id, student_id, price, printf('RCPT-%06d', payment_id) AS receipt_number
FROM payment WHERE status = 'PAID'
"""


def bank_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """List completed payments in bank statement format: value date and integer minor units."""
    return views.paid_payments(open_tables(spark, data_dir), "paid_at", "price").select(
        "payment_id",
        F.col("paid_at").cast("date").alias("value_date"),
        (F.col("price") * 100).cast("bigint").alias("minor_units"),
    )


BANK_EXPORT_SQL = """
SELECT DISTINCT payment_id, paid_at::date AS value_date, (price * 100)::bigint AS minor_units
FROM payment WHERE status = 'PAID'
"""


def entrance_fee_deadlines(
    spark: SparkSession, data_dir: str, *, days_ahead: int = 3
) -> DataFrame:
    """List the unpaid entrance fees with their due time, `days_ahead` days before the exam."""
    unpaid = open_tables(spark, data_dir)["entrance_exam"].filter(
        "pay_status = 'UNPAID'"
    )
    due_at = F.col("taken_at") - F.make_dt_interval(F.lit(days_ahead))
    return unpaid.select(
        "entrance_exam_id", "student_user_id", "fee", due_at.alias("due_at")
    )


ENTRANCE_FEE_DEADLINES_SQL = """
SELECT entrance_exam_id, student_user_id, fee, taken_at - INTERVAL 3 DAY AS due_at
FROM entrance_exam WHERE pay_status = 'UNPAID'
"""


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest positive-priced offer per course, breaking ties by lowest teacher ID."""
    offers = (
        open_tables(spark, data_dir)["teacher_course"]
        .filter("tuition_price > 0")
        .drop("note")
    )
    return first_per_key(offers, ["course_id"], ["tuition_price", "teacher_id"])


CHEAPEST_OFFERS_SQL = """
SELECT teacher_id, course_id, tuition_price FROM teacher_course WHERE tuition_price > 0
QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY tuition_price, teacher_id) = 1
"""


def premium_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offers priced above the average for their course."""
    offers = views.offers(open_tables(spark, data_dir)).dropna()
    course_totals = offers.groupBy("course_id").agg(
        F.expr("sum(tuition_price) AS total"), F.expr("count(*) AS offers")
    )
    offers_with_totals = lookup_join(offers, course_totals, ["course_id"], "inner")
    return offers_with_totals.filter("tuition_price * offers > total").select(
        *offers.columns
    )


PREMIUM_OFFERS_SQL = """
SELECT teacher_id, course_id, tuition_price FROM (SELECT DISTINCT * FROM teacher_course)
WINDOW peers AS (PARTITION BY course_id)
QUALIFY tuition_price * count(tuition_price) OVER peers > sum(tuition_price) OVER peers
"""


def hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's price per course hour, or null if the course has zero hours."""
    tables = open_tables(spark, data_dir)
    price_per_hour = (
        F.expr("tuition_price / nullif(hours, 0)").cast(MONEY).alias("price_per_hour")
    )
    offers = lookup_join(views.offers(tables), tables["course"], ["course_id"], "inner")
    return offers.select("teacher_id", "course_id", price_per_hour)


HOURLY_PRICES_SQL = """
SELECT DISTINCT teacher_id, course_id,
       (round((tuition_price * 100)::bigint / nullif(course_hours, 0)) / 100)::decimal(10, 2)
           AS price_per_hour
FROM teacher_course JOIN course USING (course_id)
"""
