"""Replay stored data through a file source to backfill or test a streaming job."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from registrum.files import HadoopFileSystem
from registrum.session import overridden, shuffle_partitions
from registrum.sources.csv_files import NUMBERED_SCHEMA, split_large_files, write_parts
from registrum.sources.csv_records import FILE_KEY, Delivery
from registrum.sources.store import Store

BATCHES = 3

# Deduplication state can outgrow the heap, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Each state partition adds a commit per batch, so use fewer partitions for small inputs.
_FEED_BYTES_PER_PARTITION = 2**20


class Replay:
    """Stages batches under the output directory and moves them to a landing directory one by one.

    Rows are assigned round-robin, so duplicates span batches and records arrive out of order.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None, job: str, batches: int = BATCHES
    ):
        self.spark = spark
        self._out_dir = Store(spark, out_dir).root
        self._folder = f"{self._out_dir}/feeds/{job}"
        self._files = HadoopFileSystem(spark, self._folder)
        if self._files.exists(self._folder):
            raise FileExistsError(f"{job} was already replayed into {self._out_dir}")
        self._deal = F.expr(
            f"int(pmod(monotonically_increasing_id(), {batches})) AS batch"
        )
        self._batches = batches
        self._feeds: dict[str, Callable[[str], DataFrame]] = {}

    def add_table(self, name: str, df: DataFrame) -> None:
        """Stage `df` as a Parquet streaming source with the same schema."""
        df.select("*", self._deal).write.partitionBy("batch").parquet(
            self._waiting(name)
        )
        reader = self.spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        self._feeds[name] = reader.parquet

    def add_files(self, name: str, delivery: Delivery) -> None:
        """Stage numbered CSV files as a text streaming source, keeping each file in one batch."""
        batch_assignments = delivery.headers.select("header_id", self._deal)
        parts = split_large_files(delivery).join(batch_assignments, "header_id")
        write_parts(parts, self._waiting(name), ["batch", *FILE_KEY, "part"])
        reader = self.spark.readStream.schema(f"{NUMBERED_SCHEMA}, batch int")
        self._feeds[name] = reader.option("lineSep", "\n").text

    def run(self, build_writer: Callable[..., DataStreamWriter], **options) -> Store:
        """Run `build_writer(*streams, store, **options)` on all batches, restarting before the last."""
        for name in self._feeds:
            self._files.make_folder(self._landed(name))
        batches = range(self._batches)
        for batch_range in (batches[:-1], batches[-1:]):
            self._run_batches(partial(build_writer, **options), batch_range)
        return Store(self.spark, self._out_dir)

    def _run_batches(
        self, build_writer: Callable[..., DataStreamWriter], batches: range
    ) -> None:
        query = None
        try:
            for batch_id in batches:
                self._land(batch_id)
                if query is None:
                    streams = [
                        read(self._landed(name)) for name, read in self._feeds.items()
                    ]
                    writer = build_writer(*streams, Store(self.spark, self._out_dir))
                    with overridden(self.spark, self._state_settings()):
                        query = writer.start()
                query.processAllAvailable()
        finally:
            if query is not None:
                query.stop()

    def _land(self, batch_id: int) -> None:
        for name in self._feeds:
            if self._files.exists(source := f"{self._waiting(name)}/batch={batch_id}"):
                self._files.move(source, f"{self._landed(name)}/batch={batch_id}")

    def _state_settings(self) -> dict[str, str]:
        _, size_bytes = self._files.extent(self._folder)
        target_partitions = max(2, math.ceil(size_bytes / _FEED_BYTES_PER_PARTITION))
        settings = {
            k: self.spark.conf.get(k, None) or v for k, v in _STATE_DEFAULTS.items()
        }
        num_partitions = min(target_partitions, shuffle_partitions(self.spark))
        return settings | {"spark.sql.shuffle.partitions": str(num_partitions)}

    def _waiting(self, name: str) -> str:
        return f"{self._folder}/waiting/{name}"

    def _landed(self, name: str) -> str:
        return f"{self._folder}/landed/{name}"
