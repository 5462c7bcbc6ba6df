"""Teacher assignments, schedule acknowledgements and work slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.literals import literal_sql
from registrum.functions.numbers import SEED, seeded_hash_sql
from registrum.model.relational import SCHEDULE_ACK, TEACHER_WORKSLOT
from registrum.operators.frames import union_all
from registrum.operators.joins import anti_join, with_exists_flag
from registrum.operators.mutations import conform_to_table
from registrum.scratch import materialize
from registrum.sources import views
from registrum.sources.dataset import Dataset
from registrum.sources.views import Version


class UnstaffedCourseError(ValueError):
    """Raised when a course has groups but no qualified teacher."""


def assign_group_teachers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Pick one qualified teacher at random for each group, with that teacher's price.

    The assignment is deterministic given the seed, the group ID and the course's teachers. A course
    with groups but no teacher is reported as an error, which is raised if `strict` is set.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    teachers = views.course_teachers(dataset)
    assignments = teachers.at(
        teachers.with_size(views.group_courses(dataset), "candidate_count"),
        f"pmod({seeded_hash_sql(seed, 'group_id')}, nullif(candidate_count, 0))",
        {"teacher_id": "teacher_id", "tuition_price": "tuition_price"},
    ).select("group_id", "course_id", "candidate_count", "teacher_id", "tuition_price")
    staged = dataset.store.stage("group_teacher_pick", assignments)
    errors = (
        staged.rows.filter("candidate_count = 0")
        .groupBy("course_id")
        .agg(
            F.expr("count(*) AS group_count"),
            F.lit("no qualified teacher").alias("error"),
        )
    )
    if strict and (first_error := errors.orderBy("course_id").first()):
        raise UnstaffedCourseError(
            f"course {first_error.course_id} has groups but no teacher"
        )
    dataset.publish(
        replace={"group_teacher_pick": staged}, report={"unstaffed_course": errors}
    )
    return staged.rows


def derive_acknowledgements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    status: str = "APPROVED",
) -> DataFrame:
    """Insert an acknowledgement for every teacher in the current schedule who does not have one.

    Returns both the existing and the new acknowledgements for the schedule version. If a teacher
    responded more than once, the first response is used.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    version = views.current_version(dataset)
    acks = materialize(
        build_acknowledgements(dataset, version, dataset["schedule_item"], status)
    )
    dataset.publish(append={"schedule_ack": acks.filter("inserted")})
    return acks


def build_acknowledgements(
    dataset: Dataset, version: Version, lessons: DataFrame, status: str
) -> DataFrame:
    """Build one acknowledgement per teacher for `version`, flagging new rows as `inserted`."""
    key_columns = list(SCHEDULE_ACK.key)
    existing_acks = dataset["schedule_ack"].filter(version.matches)
    valid_acks = (
        with_exists_flag(
            existing_acks, views.teachers(dataset), ["teacher_id"], "from_teacher"
        )
        .filter("from_teacher OR answer_no IS NULL")
        .selectExpr(*key_columns, "struct(answer_no, status) AS answer")
    )
    return (
        union_all([valid_acks, lessons.filter(version.matches).select(*key_columns)])
        .groupBy(*key_columns)
        .agg(F.min("answer").alias("answer"))
        .selectExpr(
            *key_columns,
            f"IF(answer IS NULL, {literal_sql(status)}, answer.status) AS status",
            "answer IS NULL AS inserted",
        )
    )


def derive_workslots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge teachers' scheduled slots into their declared availability for the current term.

    A slot that is taught but not declared is a lesson outside the teacher's stated availability.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    version = views.current_version(dataset)
    existing_slots = (
        dataset["teacher_workslot"]
        .filter(version.in_term)
        .dropna(subset=TEACHER_WORKSLOT.key)
    )
    declared_slots = with_exists_flag(
        existing_slots, views.teachers(dataset), ["teacher_id"], "declared"
    )
    slots = materialize(
        union_all(
            [
                declared_slots,
                get_taught_slots(dataset, version).withColumn("taught", F.lit(True)),
            ]
        )
        .groupBy(*TEACHER_WORKSLOT.key)
        .agg(
            F.expr("count(taught) > 0 AS taught"),
            F.expr("count_if(declared) > 0 AS declared"),
            F.expr("count(declared) > 0 AS stored"),
        )
    )
    dataset.publish(append={"teacher_workslot": slots.filter("NOT stored")})
    return slots.filter("taught OR declared").drop("stored")


def get_taught_slots(dataset: Dataset, version: Version) -> DataFrame:
    """Return the version's lessons as work slots in its term. Double bookings yield duplicates."""
    year, semester = map(literal_sql, version.term or (None, None))
    lessons = dataset["schedule_item"].filter(version.matches)
    term_lessons = lessons.selectExpr(
        "*", f"{year} AS academic_year", f"{semester} AS semester"
    )
    return conform_to_table(TEACHER_WORKSLOT, term_lessons)


def build_new_workslots(
    dataset: Dataset, version: Version, declared_slots: DataFrame | None
) -> DataFrame:
    """Return the deduplicated union of taught and declared slots, excluding existing ones."""
    candidate_slots = get_taught_slots(dataset, version)
    if declared_slots is not None:
        candidate_slots = candidate_slots.unionByName(
            conform_to_table(TEACHER_WORKSLOT, declared_slots)
        )
    slots = candidate_slots.select(*TEACHER_WORKSLOT.key).distinct()
    return anti_join(slots, dataset["teacher_workslot"], TEACHER_WORKSLOT.key)
