"""Idempotent setup jobs for classrooms and schedule versions."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.rules import violated_rules_sql, build_row_rules
from registrum.model.calendar import AS_OF, Term
from registrum.model.relational import CLASSROOM, SCHEDULE_VERSION, SEMESTER_BOUNDS
from registrum.operators.frames import union_all
from registrum.operators.mutations import conform_to_table, update_where
from registrum.operators.ranking import first_per_key, with_global_row_number
from registrum.scratch import materialize
from registrum.sources.dataset import Change, Dataset, open_tables
from registrum.sources.store import Store

log = logging.getLogger(__name__)


def load_classrooms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load classrooms from `data_dir` into `out_dir` if the target table is empty."""
    target = Dataset(Store(spark, out_dir))
    seed_classrooms(target, open_tables(spark, data_dir)["classroom"])
    return target["classroom"]


def seed_classrooms(target: Dataset, incoming: DataFrame) -> None:
    """Insert the incoming rooms if the target has none. Report rejected rows or a skipped load."""
    target.publish(**plan_classroom_load(target, incoming))


def plan_classroom_load(target: Dataset, incoming: DataFrame) -> Change:
    """Build the `Change` that loads the incoming rooms into the target.

    Rooms get new ids in the order of their source `classroom_id`. Rows that fail validation are
    rejected, and the rest are deduplicated by room number.
    """
    if not target["classroom"].isEmpty():
        log.warning("the room table is not empty, so the offered rooms were skipped")
        return Change(marks={"room_load_skipped": True})
    validated = incoming.withColumn(
        "reason", F.expr(violated_rules_sql(build_row_rules(CLASSROOM, AS_OF)))
    )
    rooms = first_per_key(
        validated.filter("reason = ''"), ["room_number"], ["classroom_id"]
    )
    return Change(
        append={
            "classroom": with_global_row_number(rooms, ["classroom_id"], "classroom_id")
        },
        report={"refused_classroom": validated.filter("reason != ''")},
        marks={"room_load_skipped": False},
    )


def activate_schedule_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Activate schedule version 1 for every term that has groups, creating it if missing.

    A term is rejected if its semester is out of range or another of its versions is active.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    terms = dataset["study_group"].select(*Term._fields).distinct()
    outcomes, versions = activate_first_versions(dataset, terms, as_of)
    dataset.publish(replace={"schedule_version": versions})
    return outcomes


def activate_first_versions(
    dataset: Dataset, terms: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return each term's outcome (refused, updated or inserted) and the versions' next state."""
    term_key = list(Term._fields)
    existing = dataset["schedule_version"]
    term_status = existing.groupBy(*term_key).agg(
        F.expr("bool_or(is_active AND version_no != 1) AS taken"),
        F.expr(
            "min(IF(version_no = 1, struct(schedule_version_id, created_at), NULL)) AS first"
        ),
    )
    reject_condition = f"semester NOT {SEMESTER_BOUNDS} OR taken"
    requests = materialize(
        terms.join(term_status, term_key, "left")
        .selectExpr(
            *term_key,
            f"IF({reject_condition}, 'refused', IF(first IS NULL, 'inserted', 'updated')) AS outcome",
            f"IF({reject_condition}, NULL, first) AS first",
        )
        .select(*term_key, "outcome", "first.*")
    )

    new_versions = requests.filter("outcome = 'inserted'").selectExpr(
        *term_key, "outcome", "1 AS version_no", "true AS is_active"
    )
    new_versions = with_global_row_number(
        new_versions,
        term_key,
        "schedule_version_id",
        dataset.next_id("schedule_version"),
    )
    inserted = conform_to_table(SCHEDULE_VERSION, new_versions, as_of, keep=["outcome"])
    version_outcomes = requests.select("schedule_version_id", "outcome")
    joined = existing.join(version_outcomes, "schedule_version_id", "left")
    updated = update_where(joined, "outcome = 'updated'", {"is_active": "true"})

    outcomes = union_all([requests.filter("outcome != 'inserted'"), inserted])
    versions = union_all([updated, inserted])
    return outcomes.select(*requests.columns), versions.select(
        *SCHEDULE_VERSION.columns
    )
