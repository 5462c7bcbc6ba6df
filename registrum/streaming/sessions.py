"""Streaming sessionization of the audit log."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from registrum.operators.frames import union_all
from registrum.operators.skew import NO_ROWS, build_hot_key_predicate
from registrum.scratch import materialize
from registrum.sources.dataset import open_tables
from registrum.sources.store import Store
from registrum.streaming.periods import STORED_DAY, stored_day_filter_sql, distinct_days
from registrum.streaming.repeats import deduplicate_stream
from registrum.streaming.replay import BATCHES, Replay
from registrum.streaming.sink import Changes, StreamTable, build_batch_writer

GAP_MINUTES = 30

# A session merged into an earlier one is replaced by a tombstone (`entry_count` = 0).
# `STORED_DAY` is the session's start date, or NULL for the rare sessions longer than a day.
AUDIT_SESSION = StreamTable(
    "audit_session",
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, entry_count bigint",
    key=("user_id", "session_start"),
    dated_by="IF(session_end <= session_start + INTERVAL 1 DAY, session_start, NULL)",
)
_ENTRY_COLUMNS = ["log_id", "user_id", "created_at"]


def stream_audit_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Sessionize the audit log stream by user."""
    entries = open_tables(spark, data_dir)["audit_log"].select(*_ENTRY_COLUMNS)
    replay = Replay(spark, out_dir, AUDIT_SESSION.name, batches)
    replay.add_table("audit_log", entries)
    return read_sessions(
        replay.run(keep_sessions, hot=build_hot_key_predicate(entries, _ENTRY_COLUMNS))
    )


def read_sessions(
    store: Store, where: str = "true", users: DataFrame | None = None
) -> DataFrame:
    """Read the current sessions, excluding tombstones."""
    return AUDIT_SESSION.read(store, where, users).filter("entry_count > 0")


def keep_sessions(
    entries: DataFrame, store: Store, gap_minutes: int = GAP_MINUTES, hot: str = NO_ROWS
) -> DataStreamWriter:
    """Build a writer that sessionizes entries with a maximum inactivity gap of `gap_minutes`.

    Spark's session windows require a watermark to emit results. This writer accepts arbitrarily
    late entries, which may merge two stored sessions. Each batch reads only the sessions near
    its own dates, plus those longer than a day.
    """
    deduplicated = deduplicate_stream(
        entries.select(*_ENTRY_COLUMNS).dropna(), _ENTRY_COLUMNS, hot
    )
    margin_days = 1 + ceil(timedelta(minutes=2 * gap_minutes) / timedelta(days=1))

    def merge_sessions(batch: DataFrame) -> Changes:
        spans = materialize(_aggregate_spans(batch, gap_minutes), store.spark)
        if not (affected_days := distinct_days(spans, "session_start")):
            return {}
        date_predicate = f"{STORED_DAY} IS NULL OR {stored_day_filter_sql(affected_days, margin_days)}"
        stored_sessions = read_sessions(store, date_predicate, spans.select("user_id"))
        return {AUDIT_SESSION: _changed_sessions(stored_sessions, spans, gap_minutes)}

    return build_batch_writer(deduplicated, store, AUDIT_SESSION.name, merge_sessions)


def _aggregate_spans(entries: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each user's entries into time buckets of `gap_minutes`.

    Entries in a bucket always belong to the same session. The output size per user is bounded
    by the time range, regardless of the number of entries.
    """
    # Unlike `timestampdiff`, subtraction does not depend on the Spark session time zone.
    elapsed_sql = "(created_at - TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    time_bucket = F.expr(f"{elapsed_sql} div INTERVAL {gap_minutes} MINUTES AS stretch")
    return (
        entries.groupBy("user_id", time_bucket)
        .agg(
            F.expr("min(created_at) AS session_start"),
            F.expr("max(created_at) AS session_end"),
            F.expr("count(*) AS entry_count"),
        )
        .drop("stretch")
    )


def _changed_sessions(
    stored_sessions: DataFrame, spans: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return new or updated sessions, plus tombstones for stored sessions merged into them."""
    intervals = union_all([stored_sessions.withColumn("stored", F.lit(True)), spans])
    user_window = Window.partitionBy("user_id").orderBy("session_start", "stored")
    previous_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        f"(session_start <= reached + INTERVAL {gap_minutes} MINUTES) IS NOT TRUE"
    )
    session_window = Window.partitionBy("user_id", "opened_at")
    return (
        intervals.withColumn("reached", previous_max_end)
        .withColumn("opens", F.expr(is_new_session))
        .withColumn(
            "opened_at", F.expr("max(IF(opens, session_start, NULL))").over(user_window)
        )
        .withColumns(
            {
                "closed_at": F.max("session_end").over(session_window),
                "entries": F.sum("entry_count").over(session_window),
                "changed": F.expr("bool_or(stored IS NULL)").over(session_window),
            }
        )
        .filter("changed AND (opens OR (stored AND session_start > opened_at))")
        .selectExpr(
            "user_id",
            "session_start",
            "closed_at AS session_end",
            "IF(opens, entries, 0) AS entry_count",
        )
    )
