"""Publish each micro-batch's changes to a store exactly once."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from registrum.operators.frames import create_literal_df
from registrum.operators.joins import semi_join
from registrum.operators.ranking import first_per_key
from registrum.scratch import short_lived
from registrum.sources.store import Store
from registrum.streaming.periods import STORED_DAY

# Number of directories in the same tier that triggers compaction. This keeps a table's directory
# count and write amplification logarithmic in the number of batches.
COMPACT_AFTER = 16


class StreamTable(NamedTuple):
    """An append-only, merge-on-read table, so each batch writes only its changes.

    With `key`, rows are upserts and the latest batch takes precedence. With `combine`, that
    function merges rows across batches instead. With `dated_by`, a SQL timestamp expression,
    rows are sorted by its date so that predicates on `STORED_DAY` benefit from data skipping.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    dated_by: str | None = None

    def read(
        self, store: Store, where: str = "true", filter_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with `filter_keys` on all its columns.

        Both filters are applied before deduplication to allow file skipping. If a row matches
        them, all its later versions must also match, or a stale version could be returned.
        """
        if self.name not in store:
            return create_literal_df(store.spark, [], self.schema).limit(0)
        stored = store.read(self.name)
        rows = stored.filter(where)
        if filter_keys is not None:
            rows = semi_join(rows, filter_keys, filter_keys.columns).select(
                *stored.columns
            )
        return self._current(rows)

    def as_written(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add `batch_id` and, if `dated_by` is set, add `STORED_DAY` and sort each partition by it."""
        rows = rows.selectExpr("*", f"{batch_id}L AS batch_id")
        if self.dated_by:
            rows = rows.withColumn(STORED_DAY, F.to_date(F.expr(self.dated_by)))
            rows = rows.sortWithinPartitions(STORED_DAY)
        return rows

    def compact(self, store: Store, batch_id: int) -> None:
        """Compact a tier once it has `COMPACT_AFTER` directories, cascading to higher tiers."""
        write_count = store.writes(self.name)
        num_folders = 1
        while write_count % COMPACT_AFTER == 0:
            write_count = write_count // COMPACT_AFTER
            num_folders = num_folders + COMPACT_AFTER - 1

        def merge(stored: DataFrame) -> DataFrame:
            rows = self._current(stored)
            partitioned = (
                rows.repartitionByRange(F.expr(self.dated_by))
                if self.dated_by
                else rows
            )
            return self.as_written(partitioned, batch_id)

        if num_folders > 1:
            store.compact(self.name, num_folders, merge)

    def _current(self, rows: DataFrame) -> DataFrame:
        if self.key:
            rows = first_per_key(rows, self.key, [F.desc("batch_id")])
        rows = rows.drop("batch_id", STORED_DAY)
        return self.combine(rows) if self.combine else rows


Changes = Mapping[StreamTable, DataFrame]


def build_batch_writer(
    stream: DataFrame,
    store: Store,
    job: str,
    compute_changes: Callable[[DataFrame], Changes],
) -> DataStreamWriter:
    """Build an idempotent writer that commits each batch's changes atomically with its batch ID.

    Spark retries the last batch after a failure; the stored ID shows if it was already committed.
    """
    last_batch_key = f"{job}_batch"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(last_batch_key, -1):
            # An already committed batch must still be evaluated to update Spark's state store.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived(store.spark):
            changes = compute_changes(batch)
            appends = {
                table.name: table.as_written(changes[table], batch_id)
                for table in changes
            }
            store.publish(append=appends, marks={last_batch_key: batch_id})
        for table in changes:
            table.compact(store, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(publish_batch)
    return writer.option("checkpointLocation", f"{store.root}/_checkpoints/{job}")
