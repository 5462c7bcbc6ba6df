"""Stream a directory of CSV files into a typed student table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from registrum.scratch import materialize
from registrum.sources import csv_files
from registrum.sources.csv_records import IS_VALID, quarantined
from registrum.sources.store import Store
from registrum.streaming.replay import BATCHES, Replay
from registrum.streaming.sink import Changes, StreamTable, build_batch_writer

_RECORD_COLUMNS = ["file_order", "line_id", "fio", "group_id", "phone", "email"]


def _latest_student_records(records: DataFrame) -> DataFrame:
    """Return each student's latest record and record count. Safe to reapply to partial results."""
    latest_record = F.max(F.struct(*_RECORD_COLUMNS)).alias("last")
    record_count = F.sum("record_count").alias("record_count")
    return (
        records.groupBy("user_id")
        .agg(latest_record, record_count)
        .select("user_id", "last.*", "record_count")
    )


# `file_order` is the file name for plain CSVs, and empty for numbered CSVs, which have line ids.
DELIVERED_STUDENT = StreamTable(
    "delivered_student",
    "user_id bigint, file_order string, line_id bigint, fio string, group_id bigint,"
    " phone string, email string, record_count bigint",
    combine=_latest_student_records,
)
STUDENT_QUARANTINE = StreamTable(
    "student_quarantine",
    "line_id bigint, file_kind string, file_name string, line_text string, line_no bigint,"
    " line_count bigint, outcome string, reason string",
)


def stream_csv_students(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Incrementally update a typed student table as CSV files arrive in a directory."""
    replay = Replay(spark, out_dir, DELIVERED_STUDENT.name, batches)
    replay.add_files("student", csv_files.open_delivery(spark, data_dir, ["student"]))
    return DELIVERED_STUDENT.read(replay.run(keep_students)).drop("file_order")


def keep_students(text: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that keeps each student's latest valid record and quarantines invalid ones.

    `text` is `readStream.text` over a plain or numbered CSV directory, where files must appear
    atomically. Arrival order does not matter; plain files are ordered by name. A micro-batch never
    reads stored students: its rows are merged with earlier ones on read or during compaction.
    """
    is_numbered = "file_kind" in text.columns
    file_order = F.lit("") if is_numbered else F.col("file_name")

    def process_batch(batch: DataFrame) -> Changes:
        lines = materialize(batch, store.spark) if is_numbered else batch
        delivery = csv_files.read_delivery(lines, store.spark, is_numbered, ["student"])
        records = materialize(delivery.records().withColumn("file_order", file_order))
        valid_records = records.filter(IS_VALID).selectExpr(
            "user_id", *_RECORD_COLUMNS, "1L AS record_count"
        )
        return {
            DELIVERED_STUDENT: _latest_student_records(valid_records),
            STUDENT_QUARANTINE: quarantined(records),
        }

    return build_batch_writer(
        csv_files.with_file_metadata(text), store, DELIVERED_STUDENT.name, process_batch
    )
