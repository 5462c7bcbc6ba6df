"""Room eligibility and utilization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.numbers import SEED, seeded_hash_sql, percentage
from registrum.model.calendar import IS_VALID_SLOT, SLOTS_PER_WEEK
from registrum.operators.frames import create_literal_df
from registrum.operators.ranking import with_global_row_number
from registrum.sources import views
from registrum.sources.dataset import open_tables


class RoomCapacityIndex:
    """Rooms ranked by descending capacity, so a group's eligible rooms have ranks 1 to N.

    One count per group replaces a non-equi join of every group with every large enough room.
    """

    def __init__(self, classrooms: DataFrame):
        rooms = classrooms.select("classroom_id", "capacity")
        ranked = with_global_row_number(
            rooms, [F.desc("capacity"), "classroom_id"], "room_rank"
        )
        self._ranked = ranked.drop("capacity")
        # Safe to collect: capacity is a smallint, so there are at most 65,536 distinct values.
        self._rooms_by_capacity = sorted(rooms.groupBy("capacity").count().collect())

    def fit(self, groups: DataFrame) -> DataFrame:
        """Add `eligible_count` and `smallest_capacity` of the rooms large enough for each group."""
        capacity_ranges = []
        eligible_count = sum(count for _, count in self._rooms_by_capacity)
        min_capacity = lower_bound = (
            self._rooms_by_capacity[0].capacity if eligible_count else 0
        )
        for capacity, count in self._rooms_by_capacity:
            capacity_ranges.append((lower_bound, capacity, eligible_count))
            lower_bound = capacity + 1
            eligible_count = eligible_count - count
        schema = "low int, smallest_capacity smallint, eligible_count bigint"
        capacity_lookup = create_literal_df(
            groups.sparkSession, capacity_ranges, schema
        ).selectExpr(
            "explode(sequence(low, int(smallest_capacity))) AS seats",
            "eligible_count",
            "smallest_capacity",
        )
        return (
            groups.withColumn(
                "seats", F.expr(f"greatest(int(capacity), {min_capacity})")
            )
            .join(F.broadcast(capacity_lookup), "seats", "left")
            .drop("seats")
            .fillna(0, ["eligible_count"])
        )

    def room_at_rank(self, df: DataFrame) -> DataFrame:
        """Replace `room_rank` with the corresponding `classroom_id`."""
        return df.join(self._ranked, "room_rank", "left").drop("room_rank")


def eligible_rooms(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Count each group's eligible rooms, find their smallest capacity, and pick one at random.

    Bookings are ignored. The selection is deterministic given the seed, the group and the rooms.
    """
    tables = open_tables(spark, data_dir)
    room_index = RoomCapacityIndex(tables["classroom"])
    random_rank = f"1 + pmod({seeded_hash_sql(seed, 'group_id', 'capacity')}, nullif(eligible_count, 0))"
    groups = room_index.fit(tables["study_group"].select("group_id", "capacity"))
    return room_index.room_at_rank(groups.withColumn("room_rank", F.expr(random_rank)))


def room_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's weekly utilization and count the lessons that exceed its capacity.

    Only the current version's lessons in valid slots count. A double booking counts as one slot.
    """
    tables = open_tables(spark, data_dir)
    lessons = (
        tables["schedule_item"]
        .filter(views.current_version(tables).matches)
        .filter(IS_VALID_SLOT)
    )
    group_capacities = tables["study_group"].selectExpr(
        "group_id", "capacity AS needed"
    )
    usage = (
        lessons.join(group_capacities, "group_id", "left")
        .join(tables["classroom"], "classroom_id")
        .groupBy("classroom_id")
        .agg(
            F.expr("count(*) AS lessons"),
            F.expr("count(DISTINCT day_of_week, pair_no) AS slots"),
            F.expr("count_if(needed > capacity) AS cramped"),
        )
    )
    return (
        tables["classroom"]
        .join(usage, "classroom_id", "left")
        .select(
            "classroom_id",
            "room_number",
            "capacity",
            F.expr("coalesce(lessons, 0) AS lesson_count"),
            F.expr("coalesce(slots, 0) AS booked_slots"),
            percentage("coalesce(slots, 0)", str(SLOTS_PER_WEEK)).alias(
                "utilization_pct"
            ),
            F.expr("coalesce(cramped, 0) AS too_small_lessons"),
        )
    )
