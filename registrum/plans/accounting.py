"""Reconcile physical line counts between a delivery's source files and the written tables.

Lines are counted on read, before multiline records are assembled, and again as rows are written to
each table and the quarantine. The second counts are observed metrics of the writes themselves, so
they need no extra scan and always match what was written.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from registrum.model.delivery import STAGES
from registrum.operators.frames import union_all
from registrum.plans.screening import DeliveryValidator
from registrum.sources.csv_records import (
    FILE_KEY,
    POSITION_COLUMNS,
    Delivery,
    per_kind_sql,
)

# Each physical line of a file is counted in exactly one of these columns.
LINE_COUNT_COLUMNS = (
    "header_lines",
    "empty_lines",
    "loaded_lines",
    "quarantined_lines",
)

_STAGE_BY_KIND = {kind.name: stage for stage, kinds in STAGES.items() for kind in kinds}
# Observed metrics are only totals, so a checksum weighted by this hash ties lines to their file.
_FILE_HASH_SQL = f"pmod(xxhash64({', '.join(FILE_KEY)}), {1 << 20})"


class LineCountMismatch(RuntimeError):
    """Raised when the line counts written by a load do not match the counts it read."""


class LineReconciler:
    """Reconciles line counts for one load. Write each DataFrame it returns before calling `check`."""

    def __init__(self, delivery: Delivery, validator: DeliveryValidator):
        self._delivery = delivery
        self._screening = validator
        self._kinds = [kind.name for kind in delivery.kinds]
        self._stage = F.expr(
            per_kind_sql(delivery.kinds, lambda kind: str(_STAGE_BY_KIND[kind.name]))
        )
        self._tables = {name: Observation() for name in self._kinds}
        self._quarantine = Observation()
        self._files = Observation()

    def loaded(self, kind: str) -> DataFrame:
        """Return the accepted records for one file kind."""
        metric = F.expr(f"{_count_and_checksum_sql('line_count')} AS lines")
        return self._screening.accepted([kind]).observe(self._tables[kind], metric)

    def quarantined(self) -> DataFrame:
        """Return the rejected records and malformed lines, with their `stage`."""
        metrics = (
            F.expr(f"{_count_and_checksum_sql('line_count', n)} AS stage_{n}")
            for n in STAGES
        )
        rejected = self._screening.rejected(self._kinds).withColumn(
            "stage", self._stage
        )
        return rejected.observe(self._quarantine, *metrics)

    def per_file(self) -> DataFrame:
        """Return `physical_lines`, the `LINE_COUNT_COLUMNS` and `stage` for each file."""
        partial_counts = (
            self._delivery.headers.select(
                *FILE_KEY, "physical_lines", "header_lines", "empty_lines"
            ),
            self._screening.records.selectExpr(*FILE_KEY, "line_count AS loaded_lines"),
            self._screening.rejected(self._kinds).selectExpr(
                *FILE_KEY,
                "-line_count AS loaded_lines",
                "line_count AS quarantined_lines",
            ),
        )
        sum_exprs = (
            f"coalesce(sum({c}), 0) AS {c}"
            for c in ("physical_lines", *LINE_COUNT_COLUMNS)
        )
        file_counts = (
            union_all(partial_counts).groupBy(*FILE_KEY).agg(*map(F.expr, sum_exprs))
        )

        missing_sql = f"physical_lines - {' - '.join(LINE_COUNT_COLUMNS)}"
        mismatch_sql = f"struct(file_name, physical_lines, {missing_sql} AS missing)"
        metrics = (f"""struct(
                {_count_and_checksum_sql("loaded_lines", n)} AS loaded,
                {_count_and_checksum_sql("quarantined_lines", n)} AS quarantined,
                min(IF(stage = {n} AND {missing_sql} != 0, {mismatch_sql}, NULL)) AS unbalanced
            ) AS stage_{n}""" for n in STAGES)
        return file_counts.withColumn("stage", self._stage).observe(
            self._files, *map(F.expr, metrics)
        )

    def per_line(self) -> DataFrame:
        """Return `outcome`, `row_id` and `stage` per header, empty line, malformed line and record."""
        headers = self._delivery.headers.selectExpr(
            *FILE_KEY,
            "1L AS line_no",
            "header_lines AS line_count",
            "'header' AS outcome",
        )
        empty_lines = self._delivery.body().filter("line_text = ''")
        empty_lines = empty_lines.selectExpr(
            *FILE_KEY, *POSITION_COLUMNS, "'empty' AS outcome", "line_id"
        )
        row_id_sql = per_kind_sql(self._delivery.kinds, lambda kind: kind.columns[0])
        loaded = self._screening.accepted(self._kinds).selectExpr(
            *FILE_KEY,
            *POSITION_COLUMNS,
            "'loaded' AS outcome",
            f"{row_id_sql} AS row_id",
            "line_id",
        )
        rejected = self._screening.rejected(self._kinds).select(
            *FILE_KEY, *POSITION_COLUMNS, "outcome", "line_id"
        )
        return union_all([loaded, rejected, headers, empty_lines]).withColumn(
            "stage", self._stage
        )

    def check(self, stage: int) -> None:
        """Raise `LineCountMismatch` unless a stage's per-file counts add up and match its writes."""
        expected, quarantined = (
            by_stage[f"stage_{stage}"] for by_stage in self._observed
        )
        if mismatch := expected.unbalanced:
            raise LineCountMismatch(
                f"stage {stage}: {mismatch.file_name} has {mismatch.physical_lines} lines, but"
                f" {mismatch.physical_lines - mismatch.missing} are accounted for"
            )
        table_metrics = (self._tables[kind.name].get["lines"] for kind in STAGES[stage])
        written = {
            "loaded": [sum(totals) for totals in zip(*table_metrics)],
            "quarantined": quarantined,
        }
        for outcome, actual in written.items():
            if actual != expected[outcome]:
                raise LineCountMismatch(
                    f"stage {stage}: the {actual[0]} lines that were written are not the"
                    f" {expected[outcome][0]} that count as {outcome}"
                )

    @cached_property
    def _observed(self) -> tuple[dict, dict]:
        return self._files.get, self._quarantine.get


def _count_and_checksum_sql(count_col: str, stage: int | None = None) -> str:
    """Build SQL for a line total and its checksum weighted by file hash, for one stage or all."""
    count_sql = count_col if stage is None else f"IF(stage = {stage}, {count_col}, 0)"
    return f"array(coalesce(sum({count_sql}), 0), coalesce(sum({count_sql} * {_FILE_HASH_SQL}), 0))"
