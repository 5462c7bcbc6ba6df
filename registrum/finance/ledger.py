"""Consolidated ledger of all student payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.operators.frames import union_all
from registrum.operators.skew import apply_per_key
from registrum.operators.windows import WindowAggregate, windowed
from registrum.sources.dataset import Dataset

_ENTRY_COLUMNS = ["fee_kind", "source_id", "student_id", "paid_at", "amount"]

# Maps each fee kind to its source table and its status, ID, student and amount columns.
_FEE_SOURCES = {
    "tuition": ("payment", "status", "payment_id", "student_id", "price"),
    "entrance": (
        "entrance_exam",
        "pay_status",
        "entrance_exam_id",
        "student_user_id",
        "fee",
    ),
    "retake": ("retake", "pay_status", "grade_id", "student_user_id", "fee"),
}


def fee_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine paid tuition, entrance fees and retake fees, with a running total per student.

    Items with a null `paid_at` sort last. Refunds are not subtracted.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    items = union_all(
        dataset[table]
        .filter(f"{status_col} = 'PAID' AND {amount_col} IS NOT NULL")
        .selectExpr(f"'{fee_kind}'", id_col, student_col, "paid_at", amount_col)
        .toDF(*_ENTRY_COLUMNS)
        for fee_kind, (
            table,
            status_col,
            id_col,
            student_col,
            amount_col,
        ) in _FEE_SOURCES.items()
    )
    ledger = apply_per_key(items, ["student_id"], _with_running_totals)
    return dataset.publish(replace={"fee_ledger": ledger})["fee_ledger"]


def _with_running_totals(items: DataFrame, hot: str) -> DataFrame:
    order_by = [F.asc_nulls_last("paid_at"), "fee_kind", "source_id"]
    aggregates = {"total": WindowAggregate("sum", "amount")}
    running_totals = windowed(
        items.distinct(), ["student_id"], order_by, aggregates, hot=hot
    )
    return running_totals.selectExpr(
        *_ENTRY_COLUMNS, "CAST(total AS decimal(20,2)) AS running_total"
    )
