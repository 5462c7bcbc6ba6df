"""Split incoming payments into accepted and quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.model.relational import PAYMENT, PAYMENT_STATUSES
from registrum.operators.joins import with_exists_flag
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import Dataset

_CASHIER_COLUMN = "accepted_by_staff_user_id"
_REJECTION_RULES = {
    "missing_price": "price IS NULL",
    "bad_price": "price <= 0",
    "bad_status": f"status NOT IN {PAYMENT_STATUSES}",
    "unknown_student": "NOT known_student",
    "unknown_offer": "NOT known_offer",
    "unknown_cashier": f"{_CASHIER_COLUMN} IS NOT NULL AND NOT known_cashier",
}


def quarantine_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate payments, store the valid ones and quarantine the rest with all rejection reasons.

    Payments are deduplicated, and each is written to either `accepted_payment` or
    `payment_quarantine`. Both tables are overwritten together, so reruns are idempotent.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    cashiers = dataset["admin_staff"].selectExpr(f"user_id AS {_CASHIER_COLUMN}")
    payments = (
        dataset["payment"].groupBy(*PAYMENT.columns).agg(F.expr("count(*) AS copies"))
    )
    payments = with_exists_flag(
        payments, views.students(dataset), ["student_id"], "known_student"
    )
    payments = with_exists_flag(
        payments, dataset["teacher_course"], ["teacher_id", "course_id"], "known_offer"
    )
    payments = with_exists_flag(payments, cashiers, [_CASHIER_COLUMN], "known_cashier")

    reasons_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _REJECTION_RULES.items()
    )
    validated_df = materialize(
        payments.selectExpr(
            *PAYMENT.columns, "copies", f"concat_ws(',', {reasons_sql}) AS reasons"
        )
    )
    dataset.publish(
        replace={
            "accepted_payment": validated_df.filter("reasons = ''").select(
                *PAYMENT.columns
            )
        },
        report={"payment_quarantine": validated_df.filter("reasons != ''")},
    )
    return validated_df.selectExpr(
        "payment_id", "copies", "reasons = '' AS accepted", "reasons"
    )
