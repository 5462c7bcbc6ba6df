"""Streaming views of the payment feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from registrum.functions.numbers import money_total
from registrum.operators.frames import union_all
from registrum.operators.skew import NO_ROWS, build_hot_key_predicate
from registrum.operators.windows import WindowAggregate, windowed
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import open_tables
from registrum.sources.store import Store
from registrum.streaming.periods import stored_day_filter_sql, distinct_days
from registrum.streaming.repeats import deduplicate_stream
from registrum.streaming.replay import BATCHES, Replay
from registrum.streaming.sink import Changes, StreamTable, build_batch_writer

GRACE_DAYS = 30

DAILY_REVENUE = StreamTable(
    "daily_revenue",
    "paid_day date, status string, payment_count bigint, online_count bigint,"
    " price_total decimal(20,2)",
    key=("paid_day", "status"),
)
PAID_TUITION = StreamTable(
    "paid_tuition",
    "student_id bigint, course_id bigint, payment_id bigint, at timestamp_ntz",
    dated_by="at",
)
ENROLLMENT_PAYMENT = StreamTable(
    "enrollment_payment",
    "enrollment_id bigint, student_id bigint, course_id bigint, at timestamp_ntz,"
    " payment_id bigint, paid_at timestamp_ntz, unpaid boolean",
    key=("enrollment_id",),
    dated_by="at",
)
_PURCHASE_KEY = ["student_id", "course_id"]
_ENROLLMENT_COLUMNS = ["enrollment_id", *_PURCHASE_KEY, "at"]


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain daily payment totals by status, handling duplicate and late-arriving records."""
    payments = open_tables(spark, data_dir)["payment"]
    replay = Replay(spark, out_dir, DAILY_REVENUE.name, batches)
    replay.add_table("payment", payments)
    store = replay.run(
        keep_daily_revenue, hot=build_hot_key_predicate(payments, ["payment_id"])
    )
    return DAILY_REVENUE.read(store)


def keep_daily_revenue(
    payments: DataFrame, store: Store, hot: str = NO_ROWS
) -> DataStreamWriter:
    """Build a writer that deduplicates payments and upserts totals by payment date and status."""
    totals = (
        deduplicate_stream(payments, ["payment_id"], hot)
        .groupBy(F.expr("date(paid_at) AS paid_day"), "status")
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr("count_if(accepted_by_staff_user_id IS NULL) AS online_count"),
            money_total("price").alias("price_total"),
        )
    )
    return build_batch_writer(
        totals, store, DAILY_REVENUE.name, lambda batch: {DAILY_REVENUE: batch}
    )


def stream_unpaid_enrollments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Match enrollment and payment streams to flag enrollments with no payment near their start."""
    tables = open_tables(spark, data_dir)
    replay = Replay(spark, out_dir, ENROLLMENT_PAYMENT.name, batches)
    replay.add_table("enrollment", tables["student_group_enrollment"])
    replay.add_table("payment", tables["payment"])
    store = replay.run(keep_enrollment_payments, groups=views.group_courses(tables))
    return ENROLLMENT_PAYMENT.read(store).drop("at")


def keep_enrollment_payments(
    enrollments: DataFrame,
    payments: DataFrame,
    store: Store,
    groups: DataFrame,
    grace_days: int = GRACE_DAYS,
) -> DataStreamWriter:
    """Build a writer that upserts each enrollment with its earliest eligible payment.

    A payment is eligible if it is PAID and within `grace_days` of the enrollment's start.
    A stream-stream outer join requires a watermark and cannot retract a match. Instead, both sides
    are stored in date order, and each batch rematches enrollments for the affected students and
    courses. It reads only the date ranges around its own records, however late they arrive.
    """
    enrollment_events = (
        enrollments.join(groups, "group_id")
        .withColumnRenamed("start_at", "at")
        .select(*_ENROLLMENT_COLUMNS)
    )
    payment_events = payments.filter("status = 'PAID'").selectExpr(
        *_PURCHASE_KEY, "payment_id", "paid_at AS at"
    )

    def update_matches(batch: DataFrame) -> Changes:
        batch = materialize(batch.distinct(), store.spark)
        if not (affected_days := distinct_days(batch, "at")):
            return {}

        def read_affected_rows(table: StreamTable, margin_days: int) -> DataFrame:
            return table.read(
                store,
                stored_day_filter_sql(affected_days, margin_days),
                batch.select(*_PURCHASE_KEY),
            )

        new_payments = batch.filter("payment_id IS NOT NULL").select(
            *payment_events.columns
        )
        stored_enrollments = read_affected_rows(
            ENROLLMENT_PAYMENT, grace_days
        ).selectExpr(*_ENROLLMENT_COLUMNS, "struct(payment_id) AS stored")
        events = union_all(
            [
                batch,
                stored_enrollments,
                read_affected_rows(PAID_TUITION, 2 * grace_days),
            ]
        )
        matches = _earliest_payments(materialize(events), grace_days)
        return {PAID_TUITION: new_payments, ENROLLMENT_PAYMENT: matches}

    return build_batch_writer(
        union_all([enrollment_events, payment_events]),
        store,
        ENROLLMENT_PAYMENT.name,
        update_matches,
    )


def _earliest_payments(events: DataFrame, grace_days: int) -> DataFrame:
    """As-of join enrollments to payments, using a window per purchase key to avoid a pairwise join.

    Each enrollment is ordered by the start of its grace period. A running minimum in descending
    time order finds the next payment, which matches if it falls within that period. Enrollments
    whose `stored` match is unchanged are omitted.
    """
    grace_interval = f"INTERVAL {grace_days} DAYS"
    timeline = events.withColumn(
        "moment", F.expr(f"IF(payment_id IS NULL, at - {grace_interval}, at)")
    )
    order = [F.desc("moment"), F.asc_nulls_first("enrollment_id"), "payment_id"]
    next_payment = WindowAggregate(
        "min", "IF(payment_id IS NULL, NULL, struct(at AS paid_at, payment_id))"
    )
    return (
        windowed(timeline, _PURCHASE_KEY, order, {"upcoming": next_payment})
        .filter("enrollment_id IS NOT NULL")
        .selectExpr(
            "*",
            f"IF(upcoming.paid_at <= at + {grace_interval}, upcoming, NULL) AS found",
        )
        .filter("stored IS NULL OR NOT (found.payment_id <=> stored.payment_id)")
        .selectExpr(
            *_ENROLLMENT_COLUMNS,
            "found.payment_id",
            "found.paid_at",
            "found IS NULL AS unpaid",
        )
    )
