"""Streaming detection of double bookings in the timetable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from registrum.operators.frames import union_all
from registrum.operators.joins import lookup_join
from registrum.scratch import materialize
from registrum.sources.dataset import open_tables
from registrum.sources.store import Store
from registrum.streaming.replay import BATCHES, Replay
from registrum.streaming.sink import Changes, StreamTable, build_batch_writer
from registrum.timetable.clashes import BOOKING_KEY, explode_bookings


def _with_latest_holder(claims: DataFrame) -> DataFrame:
    holders = claims.groupBy(*BOOKING_KEY).agg(
        F.min("holder_item_id").alias("holder_item_id")
    )
    return lookup_join(
        claims.drop("holder_item_id"), holders, BOOKING_KEY, "inner"
    ).select(*claims.columns)


# All lessons in a booking clash, including the holder. `holder_item_id` is as of write time.
CLASH_FLAG = StreamTable(
    "clash_flag",
    "schedule_version_id bigint, day_of_week smallint, pair_no smallint, resource_kind string,"
    " resource_id bigint, schedule_item_id bigint, holder_item_id bigint",
    combine=_with_latest_holder,
)


def stream_timetable_clashes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Flag double bookings by checking incoming lessons against all lessons seen so far."""
    replay = Replay(spark, out_dir, CLASH_FLAG.name, batches)
    replay.add_table("schedule_item", open_tables(spark, data_dir)["schedule_item"])
    return read_clash_flags(replay.run(keep_clash_flags))


def read_clash_flags(store: Store) -> DataFrame:
    """Return the lesson and resource pairs where another lesson holds the booking."""
    flags = CLASH_FLAG.read(store).filter("schedule_item_id != holder_item_id")
    return flags.select(
        "schedule_item_id", "resource_kind", "resource_id", "holder_item_id"
    )


def keep_clash_flags(lessons: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that assigns each booking to the lowest lesson ID and flags the others.

    A late-arriving lower ID becomes the new holder. The state store keeps three aggregates per
    booking, so a batch reads no stored lessons and writes at most two rows per incoming booking.
    """
    bookings = explode_bookings(lessons)
    booking_stats = bookings.groupBy(*BOOKING_KEY).agg(
        F.expr("count(*) AS claims"),
        F.expr("min(schedule_item_id) AS holder_item_id"),
        F.expr("bit_xor(schedule_item_id) AS all_ids"),
    )

    def flag_clashes(batch: DataFrame) -> Changes:
        batch = materialize(batch, store.spark)
        new_bookings = batch.filter("schedule_item_id IS NOT NULL").select(
            *bookings.columns
        )
        clashes = lookup_join(
            new_bookings,
            batch.filter("claims > 1").select(*booking_stats.columns),
            BOOKING_KEY,
            "inner",
        )
        # A lesson with no previous clash has no row yet. Recover its ID by XORing out the new IDs.
        previous_holders = (
            clashes.groupBy(*booking_stats.columns)
            .agg(
                F.expr("count(*) AS added"),
                F.expr("bit_xor(schedule_item_id) AS new_ids"),
            )
            .filter("claims - added = 1")
            .withColumn("schedule_item_id", F.expr("all_ids ^ new_ids"))
        )
        flags = union_all([clashes, previous_holders])
        return {
            CLASH_FLAG: flags.select(*BOOKING_KEY, "schedule_item_id", "holder_item_id")
        }

    return build_batch_writer(
        union_all([booking_stats, bookings]), store, CLASH_FLAG.name, flag_clashes
    )
