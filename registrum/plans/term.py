"""End-to-end pipeline from CSV files to a term's timetable, payments, exams and certificates."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.changes.setup import activate_first_versions, plan_classroom_load
from registrum.derive import exams
from registrum.derive.billing import build_payments
from registrum.derive.certificates import build_course_certificates
from registrum.derive.teaching import build_acknowledgements, build_new_workslots
from registrum.functions.literals import subtract_days
from registrum.functions.numbers import SEED
from registrum.ingest.imports import enroll
from registrum.model import relational
from registrum.model.calendar import TERM, Term
from registrum.operators.frames import create_literal_df, union_all
from registrum.operators.joins import anti_join
from registrum.operators.ranking import with_global_row_number
from registrum.plans.delivery import DELIVERED_GROUP, load_delivery
from registrum.plans.progress import LoadSettings
from registrum.scratch import materialize
from registrum.session import run_concurrently
from registrum.sources import views
from registrum.sources.csv_files import ensure_csv_folder
from registrum.sources.dataset import Change, Dataset, open_tables
from registrum.timetable import placement

log = logging.getLogger(__name__)

GROUP_TEACHER = "group_teacher"
# First attempts are dated within this many days before the as-of time.
EXAM_DAYS = 20
# Synthetic scores for simulated terms, derived from student ids.
PLACEHOLDER_SCORES = {
    "entrance_scores": exams.PLACEHOLDER_SCORE,
    "exam_scores": exams.PLACEHOLDER_SCORE,
    "retake_scores": exams.PLACEHOLDER_RETAKE_SCORE,
}


@dataclass(frozen=True)
class TermSettings:
    """Term inputs that the CSV files do not provide. No data is generated for missing inputs.

    `rooms` uses the `classroom` schema. `availability` uses the `teacher_workslot` schema and holds
    the slots that teachers declared. A student without a score gets no exam record.
    """

    term: Term = TERM
    rooms: DataFrame | None = None
    availability: DataFrame | None = None
    entrance_scores: exams.Scores = exams.NO_SCORE
    exam_scores: exams.Scores = exams.NO_SCORE
    retake_scores: exams.Scores = exams.NO_SCORE
    seed: int = SEED


def load_and_derive_term(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, term: Term = TERM
) -> DataFrame:
    """Simulate a term from the delivery and rooms in `data_dir`; return a per-student summary."""
    return summarize_term(simulate_term(spark, data_dir, out_dir, Term(*term)))


def simulate_term(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, term: Term = TERM
) -> Dataset:
    """Run the pipeline from scratch on an export's delivery and rooms, with placeholder scores."""
    load_settings = LoadSettings(ensure_csv_folder(spark, data_dir))
    settings = TermSettings(
        term, open_tables(spark, data_dir)["classroom"], **PLACEHOLDER_SCORES
    )
    return load_term(spark, load_settings, out_dir, settings, reset=True)


def load_term(
    spark: SparkSession,
    load_settings: LoadSettings,
    out_dir: str | None,
    settings: TermSettings = TermSettings(),
    *,
    reset: bool = False,
) -> Dataset:
    """Load a CSV directory, then derive the term's records in stages.

    A failure rolls back only the failed stage, and a rerun resumes from there. After a complete
    run, reruns are incremental and add only missing records, such as grades for newly submitted
    scores. `out_dir` can then be used as input to any job in the library.
    """
    progress = load_delivery(
        spark, load_settings, out_dir, reset=reset, student_groups=False
    )
    stages, (year, semester) = (
        _TermStages(Dataset(progress.store), load_settings, settings),
        settings.term,
    )
    is_incremental = not progress.is_pending(f"audit {year}/{semester}")
    # Stages in the same level don't read each other's tables, so they run concurrently.
    for level in (
        (stages.enrollments, stages.rooms),
        (stages.timetable,),
        (stages.workslots, stages.payments, stages.entrance_exams, stages.grades),
        (stages.certificates, stages.audit),
    ):
        stages_by_name = {
            f"{stage.__name__} {year}/{semester}": stage for stage in level
        }
        pending = {
            name: stage
            for name, stage in stages_by_name.items()
            if progress.is_pending(name) or (is_incremental and stage != stages.audit)
        }
        changes = run_concurrently(spark, lambda stage: stage(), pending.values())
        for name, change in zip(pending, changes, strict=True):
            change["marks"] = change.get("marks", {}) | progress.finishing(name)
            stages.data.publish(**change)
            log.info("stage published: %s", name)
    return stages.data


class _TermStages:
    """Term pipeline stages. Each reads only published tables and returns a `Change` to publish."""

    def __init__(
        self, data: Dataset, load_settings: LoadSettings, settings: TermSettings
    ):
        self.data = data
        self._as_of = load_settings.as_of
        self._csv_dir = str(load_settings.csv_dir)
        self._settings = settings

    def enrollments(self) -> Change:
        delivered_groups = self.data.store.read(DELIVERED_GROUP)
        students = delivered_groups.join(self.data["student"], "user_id", "left_semi")
        return Change(
            append={
                "student_group_enrollment": enroll(self.data, students, self._as_of)
            }
        )

    def rooms(self) -> Change:
        if self._settings.rooms is None:
            return Change(append={"classroom": self.data["classroom"].limit(0)})
        return plan_classroom_load(self.data, self._settings.rooms)

    def timetable(self) -> Change:
        """Build the timetable, or keep a published one and report newer groups as unplaced."""
        data = self.data
        term = self._settings.term
        seed = self._settings.seed
        term_df = create_literal_df(
            data.spark, [term], "academic_year smallint, semester smallint"
        )
        outcomes, versions = activate_first_versions(data, term_df, self._as_of)
        version = views.Version(outcomes.first().schedule_version_id, term)
        if version.id is None:
            raise ValueError(f"version 1 of {term} cannot be made active")

        groups = materialize(self._staffed_groups())
        term_groups = groups.join(
            data["study_group"].filter(term.matches), "group_id", "left_semi"
        )
        change = Change(
            replace={"schedule_version": versions, GROUP_TEACHER: groups},
            marks={"schedule_version_id": version.id},
        )
        if not (published := data["schedule_item"].filter(version.matches)).isEmpty():
            missing_lessons = placement.find_missing_lessons(term_groups, published)
            return change | Change(report={"unplaced_lesson": missing_lessons})

        plan = placement.place_lessons(term_groups, data["classroom"], seed)
        lessons = placement.build_validated_lessons(data, plan, version.id)
        acks = build_acknowledgements(data, version, lessons, "APPROVED").filter(
            "inserted"
        )
        return change | Change(
            append={"schedule_item": lessons, "schedule_ack": acks},
            report={"unplaced_lesson": placement.unplaced_lessons(plan)},
        )

    def workslots(self) -> Change:
        """Build teacher work slots from scheduled lessons and declared availability."""
        version = views.Version(
            self.data.store.marks["schedule_version_id"], self._settings.term
        )
        slots = build_new_workslots(self.data, version, self._settings.availability)
        return Change(append={"teacher_workslot": slots})

    def payments(self) -> Change:
        unpaid = anti_join(
            self._places(), self.data["payment"], ["student_id", "course_id"]
        )
        unbilled = unpaid.filter("tuition_price IS NULL").selectExpr(
            "student_id", "group_id", "'no_teacher' AS reason"
        )
        return Change(
            append={"payment": build_payments(self.data, unpaid, self._as_of)},
            report={"unbilled_student": unbilled},
        )

    def entrance_exams(self) -> Change:
        examined_students = self.data["entrance_exam"].selectExpr(
            "student_user_id AS student_id"
        )
        pending_enrollments = anti_join(
            self._places(), examined_students, ["student_id"]
        )
        scores = self._settings.entrance_scores
        new_exams = exams.build_entrance_exams(
            self.data, pending_enrollments, scores, self._as_of
        )
        return Change(append={"entrance_exam": new_exams})

    def grades(self) -> Change:
        data = self.data
        first_id = self.data.next_id("exam_grade")
        enrolled = self._places().selectExpr(
            "student_id AS student_user_id", "course_id"
        )
        ungraded = anti_join(enrolled, data["exam_grade"], exams.EXAM_KEY)
        scored = exams.with_scores(ungraded, self._settings.exam_scores)
        with_examiner = exams.with_examiners(
            data, scored, {"examiner": ["student_user_id"]}
        )
        attempts = with_global_row_number(
            with_examiner, exams.EXAM_KEY, "grade_id", first_id
        ).withColumns(
            {
                "examiner_teacher_id": F.expr(
                    "coalesce(examiner, substitute_teacher_id)"
                ),
                "exam_date": subtract_days(
                    self._as_of, f"pmod(student_user_id, {EXAM_DAYS})"
                ),
            }
        )
        graded = union_all([attempts, data["exam_grade"]])
        retake_candidates = anti_join(graded, data["retake"], exams.EXAM_KEY)
        retakes = exams.build_retakes(
            data,
            retake_candidates,
            first_id + attempts.count(),
            self._settings.retake_scores,
            self._as_of,
        )
        retake_tables = exams.split_retakes_by_table(retakes)
        return Change(
            append=retake_tables
            | {"exam_grade": union_all([attempts, retake_tables["exam_grade"]])}
        )

    def certificates(self) -> Change:
        return Change(
            append={"certificate": build_course_certificates(self.data, self._as_of)}
        )

    def audit(self) -> Change:
        """Log the import and timetable publication under the lowest staff user id, if any."""
        data, (year, semester) = self.data, self._settings.term
        author_id = data["admin_staff"].agg(F.min("user_id")).first()[0]
        actions = {
            "IMPORT_CSV": f"Loaded the delivery in {self._csv_dir}",
            "PUBLISH_SCHEDULE": f"Published version 1 of the timetable for {year}/{semester}",
        }
        entries = [
            (log_id, author_id, action, details, self._as_of.isoformat())
            for log_id, (action, details) in enumerate(
                actions.items(), data.next_id("audit_log")
            )
            if author_id is not None
        ]
        audit_df = create_literal_df(data.spark, entries, relational.AUDIT_LOG.schema)
        return Change(append={"audit_log": audit_df})

    def _staffed_groups(self) -> DataFrame:
        """Return every group with its teacher, preserving assignments from earlier loads."""
        data, seed = self.data, self._settings.seed
        if GROUP_TEACHER not in data.store:
            return placement.assign_teachers(data, data["study_group"], seed)
        assigned_groups = data.store.read(GROUP_TEACHER)
        new_groups = data["study_group"].join(assigned_groups, "group_id", "left_anti")
        return assigned_groups.unionByName(
            placement.assign_teachers(data, new_groups, seed)
        )

    def _places(self) -> DataFrame:
        """Return open enrollments joined to their group's course, teacher and price."""
        groups = self.data.store.read(GROUP_TEACHER)
        return views.open_enrollments(self.data).join(groups, "group_id")


def summarize_term(data: Dataset) -> DataFrame:
    """Return one summary row per loaded student from the pipeline's output tables."""
    student_id_expr = "student_user_id AS student_id"
    retake_flags = data["retake"].selectExpr("grade_id", "true AS retaken")
    scores = (
        data["exam_grade"]
        .join(retake_flags, "grade_id", "left")
        .groupBy(F.expr(student_id_expr))
        .agg(
            F.expr("max(IF(retaken, NULL, grade_value)) AS first_score"),
            F.expr("max(IF(retaken, grade_value, NULL)) AS retake_score"),
        )
    )
    summary = views.open_enrollments(data).join(
        data.store.read(GROUP_TEACHER), "group_id"
    )
    for facts in (
        data["payment"].select("student_id", "price", "accepted_by_staff_user_id"),
        data["entrance_exam"].selectExpr(
            student_id_expr, "course_id AS entrance_course_id"
        ),
        scores,
        data["certificate"].selectExpr(student_id_expr, "certificate_number"),
    ):
        summary = summary.join(facts, "student_id", "left")
    return summary.selectExpr(
        "student_id",
        "group_id",
        "course_id",
        "teacher_id",
        "price",
        "price IS NOT NULL AS billed",
        "accepted_by_staff_user_id AS cashier_id",
        "entrance_course_id",
        "first_score",
        "retake_score",
        "certificate_number",
    )
