"""Normalize an export's nested child rows into separate tables."""

from pyspark.sql import DataFrame, SparkSession

from registrum.functions.text import key_text_sql
from registrum.model.relational import CERTIFICATE, RETAKE, TEACHER_WORKSLOT
from registrum.operators.frames import union_all
from registrum.sources.dataset import Dataset, open_tables
from registrum.sources.store import Store


def copy_child_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    before_year: int | None = None,
) -> DataFrame:
    """Copy work slots, retakes and certificates into separate tables with stable surrogate keys.

    Rows already in `out_dir` are unchanged, and new rows get ids after the current maximum.
    `before_year` limits the run to slots and exams before that year. The three tables are
    published together, and the result lists all their rows.
    """
    source = open_tables(spark, data_dir)
    target = Dataset(Store(spark, out_dir))
    slots = source[TEACHER_WORKSLOT.name].dropna(subset=TEACHER_WORKSLOT.key)
    retakes = source[RETAKE.name]
    certificates = source[CERTIFICATE.name]
    if before_year is not None:
        exams = source["exam_grade"].filter(f"year(exam_date) < {before_year}")
        slots = slots.filter(f"academic_year < {before_year}")
        retakes = retakes.join(exams, "grade_id", "left_semi")
        certificates = certificates.join(exams, "grade_id", "left_semi")

    inserts_by_table = {}
    for table, df, key in (
        (TEACHER_WORKSLOT, slots, TEACHER_WORKSLOT.key),
        (RETAKE, retakes, RETAKE.key),
        (CERTIFICATE, certificates, ("grade_id", *CERTIFICATE.key)),
    ):
        # A struct join key is null-safe, so certificates with a null number also match.
        join_key_sql = f"struct({', '.join(key)}) AS identity"
        existing_keys = target[table.name].selectExpr(join_key_sql)
        incoming = df.drop(table.serial).distinct().selectExpr("*", join_key_sql)
        inserts_by_table[table.name] = incoming.join(
            existing_keys, "identity", "left_anti"
        )
    target.publish(append=inserts_by_table)

    projections = (
        (
            TEACHER_WORKSLOT,
            ("teacher_id", "bigint(NULL)", key_text_sql(TEACHER_WORKSLOT.key[1:])),
        ),
        (RETAKE, ("student_user_id", "grade_id", "string(attempt_no)")),
        (CERTIFICATE, ("student_user_id", "grade_id", "certificate_number")),
    )
    return union_all(
        target[table.name]
        .selectExpr(f"'{table.name}'", table.serial, *select_exprs)
        .toDF("table_name", "row_id", "user_id", "grade_id", "detail")
        for table, select_exprs in projections
    )
