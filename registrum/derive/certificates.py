"""Certificates for passed courses and completed programs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.text import format_serial_number
from registrum.model.calendar import AS_OF
from registrum.model.relational import CERTIFICATE
from registrum.operators.joins import anti_join, lookup_join, tiled_join
from registrum.operators.mutations import conform_to_table
from registrum.operators.ranking import with_global_row_number
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import Dataset, Tables

COURSE_PREFIX = "CERT-"
PROGRAM_PREFIX = "PROG-"


def issue_certificates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Issue a course certificate for every passing attempt whose certificate number is unused.

    The number is derived from the grade ID, so the job is idempotent.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    new_certificates = materialize(build_course_certificates(dataset, as_of))
    dataset.publish(append={"certificate": new_certificates})
    return new_certificates.select(
        "certificate_number",
        "grade_id",
        "student_user_id",
        "course_id",
        "program_id",
        "issued_at",
    )


def build_course_certificates(tables: Tables, as_of: datetime) -> DataFrame:
    """Build certificate rows for the passing attempts that do not have one yet."""
    passes = (
        tables["exam_grade"]
        .filter("passed")
        .select("grade_id", "student_user_id", "course_id")
    )
    return conform_to_table(
        CERTIFICATE,
        get_uncertified_passes(passes.distinct(), tables["certificate"]),
        as_of,
    )


def get_uncertified_passes(passes: DataFrame, certificates: DataFrame) -> DataFrame:
    """The passes with their `certificate_number`, without those whose number is taken."""
    numbered = passes.withColumn(
        "certificate_number", format_serial_number(COURSE_PREFIX, "grade_id")
    )
    return anti_join(numbered, certificates, ["certificate_number"])


def issue_program_certificates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Issue a program certificate to every student who has passed all courses of a program.

    Serial numbers continue from the highest existing one. Students who already have the program's
    certificate are skipped.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    key_columns = ["student_user_id", "program_id"]
    existing = dataset["certificate"]
    serial = F.regexp_substr(
        "certificate_number", F.lit(f"(?<=^{PROGRAM_PREFIX})[0-9]+$")
    )
    last_serial = existing.agg(F.max(serial.try_cast("bigint"))).first()[0] or 0

    uncertified = anti_join(_get_completed_programs(dataset), existing, key_columns)
    new_certificates = with_global_row_number(
        uncertified, key_columns, "serial", last_serial + 1
    ).select(
        *key_columns,
        F.expr("bigint(NULL) AS course_id"),
        "course_count",
        "completed_at",
        format_serial_number(PROGRAM_PREFIX, "serial").alias("certificate_number"),
    )
    dataset.publish(
        append={"certificate": conform_to_table(CERTIFICATE, new_certificates, as_of)}
    )
    return new_certificates


def _get_completed_programs(tables: Tables) -> DataFrame:
    """Return the (student, program) pairs where the student has passed every course.

    Joining passes to programs directly would fan out a popular course's students across all its
    programs. To avoid this, candidates are first filtered to students who passed the program's
    least-passed course and enough courses in total, then checked against the remaining courses.
    """
    passes = materialize(views.first_passes(tables))
    program_courses = views.program_courses(tables)
    programs = (
        lookup_join(program_courses, passes.groupBy("course_id").count(), ["course_id"])
        .groupBy("program_id")
        .agg(
            F.expr("min(struct(count, course_id)).course_id AS course_id"),
            F.expr("count(*) AS course_count"),
        )
    )
    rarest_course_passes = tiled_join(passes, materialize(programs), ["course_id"])
    candidates = materialize(
        lookup_join(
            rarest_course_passes,
            passes.groupBy("student_id").count(),
            ["student_id"],
            "inner",
        )
        .filter("count >= course_count")
        .select("student_id", "program_id", "course_count")
    )
    return (
        tiled_join(candidates, program_courses, ["program_id"])
        .join(passes, ["student_id", "course_id"])
        .groupBy(F.expr("student_id AS student_user_id"), "program_id", "course_count")
        .agg(F.expr("count(*) AS passed"), F.expr("max(passed_at) AS completed_at"))
        .filter("passed = course_count")
    )
