"""Append payments and upsert tuition prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.literals import literal_sql
from registrum.functions.numbers import money_total
from registrum.model.calendar import YEAR_START
from registrum.model.relational import PAYMENT, TEACHER_COURSE
from registrum.operators.mutations import delete_where, upsert
from registrum.operators.ranking import first_per_key
from registrum.scratch import materialize
from registrum.sources.csv_files import open_delivery
from registrum.sources.csv_records import IS_VALID, quarantined
from registrum.sources.dataset import Dataset
from registrum.sources.store import check_columns


def append_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_dir: str | None = None,
    since: datetime = YEAR_START,
) -> DataFrame:
    """Append a batch of payments to the stored table and return monthly reconciliation totals.

    The batch is read from the Parquet files in `batch_dir`. If that is omitted, payments on or after
    `since` form the batch and the rest form the base table. Totals come from the stored table.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    dataset.check_schema(PAYMENT.name)
    if batch_dir:
        batch = spark.read.parquet(batch_dir, mergeSchema=True)
    else:
        payments = dataset["payment"]
        batch_condition = f"paid_at >= {literal_sql(since)}"
        dataset.publish(replace={"payment": delete_where(payments, batch_condition)})
        batch = payments.filter(batch_condition)
    append_batch(dataset, batch)
    return (
        dataset["payment"]
        .groupBy(F.expr("trunc(date(paid_at), 'month') AS paid_month"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT payment_id) AS payment_count"),
            F.expr("min(payment_id) AS min_payment_id"),
            F.expr("max(payment_id) AS max_payment_id"),
            money_total("price").alias("price_total"),
        )
    )


def append_batch(dataset: Dataset, batch: DataFrame) -> None:
    """Append payments as is, preserving ids and duplicates, without rewriting existing files.

    A missing column, extra column or type mismatch raises `SchemaMismatch`; nothing is published.
    """
    check_columns(PAYMENT.name, dict(batch.dtypes), PAYMENT.column_types)
    dataset.publish(append={PAYMENT.name: batch})


def upsert_tuition_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert a price list: insert new teacher-course rows and update only the price of matches.

    The last valid record per key is applied. Returns the next state with each row's outcome.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    name = TEACHER_COURSE.name
    key = TEACHER_COURSE.key
    records = materialize(open_delivery(spark, csv_dir or data_dir, [name]).records())
    valid_records = records.filter(IS_VALID).select("line_id", *TEACHER_COURSE.columns)
    changes = first_per_key(valid_records, key, [F.desc("line_id")])
    merged = materialize(
        upsert(dataset[name].distinct(), changes, key, update=["tuition_price"])
    )
    dataset.publish(
        replace={name: merged.drop("outcome")},
        report={"price_quarantine": quarantined(records)},
    )
    return merged
