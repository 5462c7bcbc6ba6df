"""Schedule all lessons of a term in one batch, without double bookings.

Placement alternates two parallel steps. First, distinct free slots are proposed for each teacher's
pending lessons; a group has one teacher, so this also prevents group clashes. Then each slot's
rooms are assigned, largest first, to the proposals with the fewest eligible rooms. If a lesson
gets no room, that slot is excluded for it and it is retried in another slot in the next iteration.

Rooms are assigned in rank order, so the only state needed is a used room count per slot and a
bitmask of busy slots per teacher.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.numbers import SEED, seeded_hash_sql
from registrum.model.calendar import AS_OF, DAYS_PER_WEEK, SLOTS_PER_WEEK, TERM, Term
from registrum.model.relational import SCHEDULE_ITEM, SCHEDULE_VERSION
from registrum.operators.frames import create_literal_df, union_all
from registrum.operators.joins import lookup_join
from registrum.operators.mutations import conform_to_table
from registrum.operators.ranking import (
    first_per_key,
    with_global_row_number,
    top_per_key,
)
from registrum.operators.skew import ALL_ROWS, NO_ROWS
from registrum.operators.windows import (
    ROW_NUMBER,
    WindowFrame,
    WindowAggregate,
    windowed,
)
from registrum.scratch import materialize, replace_materialized
from registrum.session import get_hot_key_threshold
from registrum.sources import views
from registrum.sources.dataset import Dataset, Tables
from registrum.timetable.clashes import BOOKING_KEY, explode_bookings
from registrum.timetable.rooms import RoomCapacityIndex

LESSONS_PER_WEEK = 2
# Slots are numbered across the days first, so a group's successive slots fall on different days.
DAY_AND_PAIR = (
    f"smallint(1 + slot % {DAYS_PER_WEEK}) AS day_of_week",
    f"smallint(1 + slot div {DAYS_PER_WEEK}) AS pair_no",
)
_LESSON_KEY = ["group_id", "lesson_no"]


class TimetableClashError(RuntimeError):
    """Raised when a timetable about to be published contains a double booking."""


def build_timetable(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    term: Term = TERM,
    seed: int = SEED,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Schedule two weekly lessons for every group of a term, with a teacher and an eligible room.

    A lesson stays unplaced only if its course has no teacher, or if no slot is left in which its
    teacher and a large enough room are both free; such lessons are reported. Placed lessons are
    published as a new, inactive version of the term's timetable.
    """
    dataset = Dataset.for_change(spark, data_dir, out_dir)
    term = Term(*term)
    groups = assign_teachers(dataset, dataset["study_group"].filter(term.matches), seed)
    placements = place_lessons(groups, dataset["classroom"], seed)

    version_id = _unused_version_id(dataset)
    max_version_no = (
        dataset["schedule_version"]
        .filter(term.matches)
        .agg(F.max("version_no"))
        .first()[0]
    )
    version_row = (
        version_id,
        *term,
        max(max_version_no or 0, 0) + 1,
        False,
        as_of.isoformat(),
    )
    dataset.publish(
        append={
            "schedule_version": create_literal_df(
                spark, [version_row], SCHEDULE_VERSION.schema
            ),
            "schedule_item": build_validated_lessons(dataset, placements, version_id),
        },
        report={"unplaced_lesson": unplaced_lessons(placements)},
    )
    return placements


def _unused_version_id(dataset: Dataset) -> int:
    """Return the next version id that no orphaned lesson or acknowledgment references."""
    version_id = dataset.next_id("schedule_version")
    references = union_all([dataset["schedule_item"], dataset["schedule_ack"]])
    candidates = references.filter(f"schedule_version_id >= {version_id}").selectExpr(
        f"""stack(3, schedule_version_id, true, try_add(schedule_version_id, 1), false,
                  {version_id}L, false) AS (id, taken)"""
    )
    unused_ids = (
        candidates.groupBy("id")
        .agg(F.bool_or("taken").alias("taken"))
        .filter("NOT taken")
    )
    return unused_ids.selectExpr(f"coalesce(min(id), {version_id}L)").first()[0]


def assign_teachers(tables: Tables, groups: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each course's groups to its teachers round-robin, from a seeded random offset.

    Adds `teacher_id` and `tuition_price`, which are null if the course has no teacher.
    """
    groups = groups.select("group_id", "course_id", "capacity")
    numbered_groups = windowed(
        groups, ["course_id"], ["group_id"], {"turn": ROW_NUMBER}
    )
    column_mapping = {"teacher_id": "teacher_id", "tuition_price": "tuition_price"}
    offset = seeded_hash_sql(seed, "course_id")
    return (
        views.course_teachers(tables)
        .in_turn(numbered_groups, ["turn", offset], column_mapping)
        .drop("turn")
    )


def place_lessons(
    groups: DataFrame, classrooms: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return the staffed groups' lessons with their day, period and room, or nulls if unplaced."""
    room_index = RoomCapacityIndex(classrooms)
    lessons = materialize(
        room_index.fit(groups).selectExpr(
            "group_id",
            f"explode(sequence(1, {LESSONS_PER_WEEK})) AS lesson_no",
            "course_id",
            "teacher_id",
            "eligible_count",
        )
    )
    # Any slot may receive most proposals, so treat all slots as hot keys above the threshold.
    hot = (
        ALL_ROWS
        if lessons.count() > get_hot_key_threshold(groups.sparkSession)
        else NO_ROWS
    )
    used_room_counts = [0] * SLOTS_PER_WEEK
    staffed_lessons = lessons.filter("teacher_id IS NOT NULL").selectExpr(
        "*", "0L AS busy"
    )
    pending = _with_open_slots(staffed_lessons, used_room_counts)
    placed_batches = []
    while True:
        placed_batches.append(
            materialize(
                _assign_rooms(_propose_slots(pending, seed), used_room_counts, hot)
            )
        )
        for slot, max_rank in (
            placed_batches[-1].groupBy("slot").agg(F.max("room_rank")).collect()
        ):
            used_room_counts[slot] = max_rank
        pending = replace_materialized(
            pending,
            _with_open_slots(
                _remaining_lessons(pending, placed_batches[-1]), used_room_counts
            ),
        )
        if pending.isEmpty():
            break

    placements = room_index.room_at_rank(union_all(placed_batches)).drop("teacher_id")
    return lessons.join(placements, _LESSON_KEY, "left").selectExpr(
        *_LESSON_KEY,
        "course_id",
        "teacher_id",
        *DAY_AND_PAIR,
        "classroom_id",
    )


def build_validated_lessons(
    dataset: Dataset, placements: DataFrame, version_id: int
) -> DataFrame:
    """Build a version's `schedule_item` rows from placed lessons, raising on a double booking."""
    placed = placements.filter("classroom_id IS NOT NULL")
    numbered = with_global_row_number(
        placed, _LESSON_KEY, "schedule_item_id", dataset.next_id("schedule_item")
    )
    items = conform_to_table(
        SCHEDULE_ITEM, numbered.withColumn("schedule_version_id", F.lit(version_id))
    )
    if (
        clash := explode_bookings(items)
        .groupBy(*BOOKING_KEY)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise TimetableClashError(
            f"{clash.resource_kind} {clash.resource_id} is booked twice"
        )
    return items


def unplaced_lessons(placements: DataFrame) -> DataFrame:
    """Return the lessons that could not be placed, with the reason."""
    reason = "IF(teacher_id IS NULL, 'no_teacher', 'no_free_slot') AS reason"
    unplaced = placements.filter("classroom_id IS NULL")
    return unplaced.selectExpr(*_LESSON_KEY, "course_id", "teacher_id", reason)


def find_missing_lessons(groups: DataFrame, published: DataFrame) -> DataFrame:
    """Return the staffed groups' lessons missing from `published`, in `unplaced_lessons` format."""
    lesson_counts = lookup_join(
        groups, published.groupBy("group_id").count(), ["group_id"]
    )
    expected = lesson_counts.selectExpr(
        "*", f"explode(sequence(1, {LESSONS_PER_WEEK})) AS lesson_no"
    )
    reason = (
        "IF(teacher_id IS NULL, 'no_teacher', 'not_in_published_timetable') AS reason"
    )
    missing = expected.filter("lesson_no > coalesce(count, 0)")
    return missing.selectExpr(*_LESSON_KEY, "course_id", "teacher_id", reason)


def _used_rooms_sql(used_room_counts: list[int], slot: str) -> str:
    return f"array({', '.join(f'{count}L' for count in used_room_counts)})[{slot}]"


def _remaining_lessons(pending: DataFrame, placed: DataFrame) -> DataFrame:
    """Return the lessons still pending after an iteration, with updated teacher `busy` bitmasks."""
    busy_masks = placed.groupBy("teacher_id").agg(
        F.expr("bit_or(shiftleft(1L, slot)) AS taken")
    )
    remaining = lookup_join(
        pending.join(placed, _LESSON_KEY, "left_anti"), busy_masks, ["teacher_id"]
    )
    return remaining.withColumn("busy", F.expr("busy | coalesce(taken, 0)")).drop(
        "taken"
    )


def _with_open_slots(pending: DataFrame, used_room_counts: list[int]) -> DataFrame:
    """Add the slots where the teacher and an eligible room are free; drop lessons with none."""
    is_open = f"bit_get(busy, s) = 0 AND {_used_rooms_sql(used_room_counts, 's')} < eligible_count"
    open_slots = f"filter(sequence(0, {SLOTS_PER_WEEK - 1}), s -> {is_open})"
    return pending.withColumn("open", F.expr(open_slots)).filter("size(open) > 0")


def _propose_slots(pending: DataFrame, seed: int) -> DataFrame:
    """Propose successive open slots for each teacher's lessons, with a hash offset to spread load.

    Proposals per teacher are capped at the slots in a week; the rest wait for the next iteration.
    """
    order_by = ["eligible_count", *_LESSON_KEY]
    ranked = top_per_key(pending, ["teacher_id"], order_by, SLOTS_PER_WEEK, "turn")
    offset = f"pmod({seeded_hash_sql(seed, 'teacher_id')}, size(open))"
    proposals = ranked.withColumn(
        "slot", F.expr(f"open[int(({offset} + turn) % size(open))]")
    )
    return first_per_key(
        proposals.drop("open", "busy"), ["teacher_id", "slot"], ["turn"]
    )


def _assign_rooms(
    proposals: DataFrame, used_room_counts: list[int], hot: str
) -> DataFrame:
    """Assign each slot's free rooms to its proposals, those with the fewest eligible rooms first.

    The i-th proposal gets the next room unless it is too small, so the used room count is
    used[i] = min(used[i - 1] + 1, eligible_count[i]). Subtracting i gives a running minimum, which
    a window function computes for all proposals at once.
    """
    order_by = ["eligible_count", *_LESSON_KEY]
    min_slack = WindowAggregate("min", "eligible_count - i", WindowFrame.BEFORE)
    ranked = windowed(proposals, ["slot"], order_by, {"i": ROW_NUMBER}, hot=hot)
    return (
        windowed(ranked, ["slot"], order_by, {"slack": min_slack}, hot=hot)
        .withColumn(
            "room_rank",
            F.expr(f"i + least({_used_rooms_sql(used_room_counts, 'slot')}, slack)"),
        )
        .filter("room_rank <= eligible_count")
        .select(*_LESSON_KEY, "teacher_id", "slot", "room_rank")
    )
