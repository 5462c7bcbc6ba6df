"""Inject a failure to verify on real data that an interrupted load can be resumed."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.model.delivery import FILE_KINDS, STAGES
from registrum.operators.frames import create_literal_df, union_all
from registrum.plans.delivery import load_delivery, resume_load
from registrum.plans.progress import LoadSettings, read_finished_stages
from registrum.scratch import new_scratch_dir
from registrum.sources.csv_files import ensure_csv_folder
from registrum.sources.store import Store


class _SimulatedFailure(Exception):
    """Raised to interrupt the first run."""


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stop_after: str = "program",
) -> DataFrame:
    """Interrupt a load mid-stage, resume it, and report the data visible after each run.

    The first run fails after the `stop_after` table is written but before its stage is published.
    The second run receives only the output directory and skips finished stages.
    """

    def inject_failure(name: str) -> None:
        if name == stop_after:
            raise _SimulatedFailure

    out_dir = out_dir or new_scratch_dir(spark, "output")
    settings = LoadSettings(ensure_csv_folder(spark, data_dir))
    with suppress(_SimulatedFailure):
        load_delivery(spark, settings, out_dir, reset=True, on_written=inject_failure)
    interrupted_store = Store(spark, out_dir)
    final_store = resume_load(spark, out_dir).store

    run_by_stage = read_finished_stages(final_store)
    stages = create_literal_df(
        spark,
        [
            (kind.name, stage, run_by_stage[str(stage)])
            for stage, kinds in STAGES.items()
            for kind in kinds
        ],
        "table_name string, stage int, run int",
    )
    interrupted_dfs = [
        interrupted_store.read(name).selectExpr(
            f"'{name}' AS table_name", "true AS early"
        )
        for name in FILE_KINDS
        if name in interrupted_store
    ]
    final_dfs = [
        final_store.read(name).selectExpr(
            f"'{name}' AS table_name", f"{kind.columns[0]} AS id"
        )
        for name, kind in FILE_KINDS.items()
    ]
    return (
        union_all([*final_dfs, *interrupted_dfs, stages])
        .groupBy("table_name")
        .agg(
            F.expr("max(stage) AS stage"),
            F.expr("count(early) AS rows_after_stop"),
            F.expr("max(run) AS committed_by_run"),
            F.expr("count(id) AS final_rows"),
            F.expr("coalesce(sum(CAST(id AS decimal(38,0))), 0) AS id_sum"),
        )
    )
