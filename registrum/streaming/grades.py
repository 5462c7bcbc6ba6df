"""Streaming views of exam results, which arrive with the nested schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from registrum.derive.certificates import COURSE_PREFIX
from registrum.functions.text import format_serial_number
from registrum.operators.frames import union_all
from registrum.operators.skew import NO_ROWS, build_hot_key_predicate
from registrum.scratch import materialize
from registrum.sources.dataset import Tables, open_tables
from registrum.sources.store import Store
from registrum.streaming.repeats import deduplicate_stream
from registrum.streaming.replay import BATCHES, Replay
from registrum.streaming.sink import Changes, StreamTable, build_batch_writer

COURSE_PROGRESS = StreamTable(
    "course_progress",
    "student_user_id bigint, course_id bigint, attempts bigint, retakes bigint,"
    " best_grade smallint, last_exam_date timestamp_ntz, last_grade smallint, standing string",
    key=("student_user_id", "course_id"),
)
PRINTABLE_CERTIFICATE = StreamTable(
    "printable_certificate",
    "grade_id bigint, certificate_number string, student_user_id bigint, fio string,"
    " course_name string, exam_date timestamp_ntz",
)
GRADE_QUARANTINE = StreamTable(
    "grade_set_aside",
    "grade_id bigint, student_user_id bigint, course_id bigint, reason string",
)
# Snapshot of the certificate lookup data, taken when the stream first starts.
CERTIFICATE_FACT = "certificate_fact"
# Maps each lookup to its join key column in the passing grades.
_LOOKUPS = {
    "issued": "certificate_number",
    "fio": "student_user_id",
    "course_name": "course_id",
}


def stream_course_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Update each student's progress in each course as exam results arrive."""
    grades = open_tables(spark, data_dir).nested("exam_grade")
    replay = Replay(spark, out_dir, COURSE_PROGRESS.name, batches)
    replay.add_table("exam_grade", grades)
    store = replay.run(
        keep_course_progress, hot=build_hot_key_predicate(grades, ["grade_id"])
    )
    return COURSE_PROGRESS.read(store)


def keep_course_progress(
    grades: DataFrame, store: Store, hot: str = NO_ROWS
) -> DataStreamWriter:
    """Build a writer that aggregates deduplicated exam attempts per student and course.

    A late-arriving attempt is counted but never replaces a newer one as the latest attempt.
    """
    latest_attempt_sql = "max(struct(exam_date, grade_id, grade_value))"
    attempts = grades.selectExpr("*", "retake IS NOT NULL AS retaken").drop(
        "retake", "certificate"
    )
    progress = (
        deduplicate_stream(attempts, ["grade_id"], hot)
        .groupBy(*COURSE_PROGRESS.key)
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count_if(retaken) AS retakes"),
            F.expr("max(grade_value) AS best_grade"),
            F.expr(f"{latest_attempt_sql}.exam_date AS last_exam_date"),
            F.expr(f"{latest_attempt_sql}.grade_value AS last_grade"),
            F.expr("IF(bool_or(passed), 'passed', 'failed') AS standing"),
        )
    )
    job = COURSE_PROGRESS.name
    return build_batch_writer(
        progress, store, job, lambda batch: {COURSE_PROGRESS: batch}
    )


def stream_certificates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Issue each missing certificate exactly once as passing grades arrive, ready to print."""
    tables = open_tables(spark, data_dir)
    replay = Replay(spark, out_dir, PRINTABLE_CERTIFICATE.name, batches)
    replay.add_table("exam_grade", tables["exam_grade"])
    hot_key_predicate = build_hot_key_predicate(tables["exam_grade"], ["grade_id"])
    return PRINTABLE_CERTIFICATE.read(
        replay.run(keep_certificates, tables=tables, hot=hot_key_predicate)
    )


def keep_certificates(
    grades: DataFrame, store: Store, tables: Tables, hot: str = NO_ROWS
) -> DataStreamWriter:
    """Build a writer that appends a certificate for each passing grade.

    Certificate numbers issued before the stream started are skipped. Grades with a missing student
    name or unknown course are quarantined with a reason. A stream-static join would rescan the
    lookup tables every batch, so they are loaded into the state store once, in the first batch.
    Each passing grade updates three state keys, which emits their lookup values in the same batch.
    """
    if CERTIFICATE_FACT not in store:
        store.publish(replace={CERTIFICATE_FACT: _certificate_lookup_records(tables)})
    reader = store.spark.readStream.schema(store.read(CERTIFICATE_FACT).schema)
    passing_grades = grades.filter("passed").select(
        "grade_id", "student_user_id", "course_id", "exam_date"
    )
    passing_grades = passing_grades.withColumn(
        "certificate_number", format_serial_number(COURSE_PREFIX, "grade_id")
    )
    stack_args = ", ".join(
        f"'{lookup_name}', string({column})" for lookup_name, column in _LOOKUPS.items()
    )
    lookup_keys = passing_grades.selectExpr(
        f"stack({len(_LOOKUPS)}, {stack_args}) AS (fact, key)"
    )
    lookup_values = (
        union_all([reader.parquet(*store.folders(CERTIFICATE_FACT)), lookup_keys])
        .groupBy("fact", "key")
        .agg(F.max("value").alias("value"))
    )

    def issue_certificates(batch: DataFrame) -> Changes:
        batch = materialize(batch, store.spark)
        candidates = batch.filter("fact IS NULL").select(*passing_grades.columns)
        for lookup_name, column in _LOOKUPS.items():
            join_key = (
                F.col("key").try_cast(candidates.schema[column].dataType).alias(column)
            )
            lookup = batch.filter(f"fact = '{lookup_name}'").select(
                join_key, F.col("value").alias(lookup_name)
            )
            candidates = candidates.join(lookup, column, "left")
        candidates = candidates.filter("issued IS NULL")
        candidates = materialize(candidates)
        is_printable = "fio IS NOT NULL AND course_name IS NOT NULL"
        return {
            PRINTABLE_CERTIFICATE: candidates.filter(is_printable).select(
                "grade_id",
                "certificate_number",
                "student_user_id",
                "fio",
                "course_name",
                "exam_date",
            ),
            GRADE_QUARANTINE: candidates.filter(f"NOT ({is_printable})").selectExpr(
                "grade_id",
                "student_user_id",
                "course_id",
                "IF(fio IS NULL, 'no_student_name', 'unknown_course') AS reason",
            ),
        }

    deduplicated = deduplicate_stream(passing_grades, ["grade_id"], hot)
    return build_batch_writer(
        union_all([lookup_values, deduplicated]),
        store,
        PRINTABLE_CERTIFICATE.name,
        issue_certificates,
    )


def _certificate_lookup_records(tables: Tables) -> DataFrame:
    sources = {
        "issued": tables["certificate"].selectExpr("certificate_number", "''"),
        "fio": tables["student"].selectExpr("string(user_id)", "fio"),
        "course_name": tables["course"].selectExpr("string(course_id)", "name"),
    }
    lookups = (
        df.toDF("key", "value").withColumn("fact", F.lit(name))
        for name, df in sources.items()
    )
    return union_all(lookups).dropna()
