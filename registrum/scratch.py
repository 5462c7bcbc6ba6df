"""Materialize intermediate data in a shared scratch directory to truncate lineage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from registrum.files import HadoopFileSystem

# Directories that are only read after the write has returned need no `_SUCCESS` marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_current_scope: ContextVar[list[str] | None] = ContextVar("open_block", default=None)
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Name a fresh folder that every executor can reach, under `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder of its own machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="registrum-"))
        root = sc.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/registrum-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new scratch directory and read them back, using `spark` if given.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    actual data size, so small results are broadcast and larger ones are shuffled.
    The directory is deleted by `release`, or otherwise when the application or an enclosing
    `short_lived` scope exits.
    """
    spark = spark or rows.sparkSession
    scratch_dir = new_scratch_dir(spark, "step")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
        scratch_dir, partitionBy=list(partition_by) or None
    )
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _materialized_dirs[materialized_df] = scratch_dir
    _register_cleanup(spark, scratch_dir, _current_scope.get())
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the directories backing `materialize` results. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _materialized_dirs.pop(df, None):
            HadoopFileSystem(df.sparkSession, scratch_dir).remove(scratch_dir)


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize a loop's next state, and release the state that it replaces."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the directories that `materialize` creates within this scope on exit.

    Yields a function that retains a materialized DataFrame by moving it to the outer scope.
    """
    outer_scope, scope_dirs = _current_scope.get(), []

    def retain(materialized_df: DataFrame) -> DataFrame:
        scope_dirs.remove(_materialized_dirs[materialized_df])
        _register_cleanup(spark, _materialized_dirs[materialized_df], outer_scope)
        return materialized_df

    token = _current_scope.set(scope_dirs)
    try:
        yield retain
    finally:
        _current_scope.reset(token)
        for scratch_dir in scope_dirs:
            HadoopFileSystem(spark, scratch_dir).remove(scratch_dir)


def _register_cleanup(
    spark: SparkSession, scratch_dir: str, scope: list[str] | None
) -> None:
    if scope is None:
        HadoopFileSystem(spark, scratch_dir).remove_on_exit(scratch_dir)
    else:
        scope.append(scratch_dir)
