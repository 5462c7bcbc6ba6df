"""Validate a delivery's records to determine which can be loaded."""

from collections.abc import Iterable
from datetime import datetime
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.functions.text import key_text_sql, concat_sorted_distinct
from registrum.model.declarations import Table, index_by_name
from registrum.model.delivery import FILE_KINDS
from registrum.operators.frames import union_all
from registrum.operators.joins import lookup_join
from registrum.scratch import materialize
from registrum.sources.csv_records import (
    MIN_LINE_ID,
    LINE_COLUMNS,
    POSITION_COLUMNS,
    IS_VALID,
    Delivery,
    filter_by_kinds,
    per_kind_sql,
    quarantined,
)
from registrum.sources.store import Store

_RECORD_KEY = ["file_kind", "line_id"]
_UNIQUE_KEY_COLUMNS = ["file_kind", "subject", "key_value"]


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Topologically sort tables into levels that reference only earlier or external tables."""
    tables_by_name = index_by_name(*tables)
    parents = {
        name: {rule.parent for rule in table.foreign_keys}
        for name, table in tables_by_name.items()
    }
    sorter = TopologicalSorter(
        {name: deps & tables_by_name.keys() for name, deps in parents.items()}
    )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([tables_by_name[name] for name in sorted(ready)])
        sorter.done(*ready)
    return levels


class DeliveryValidator:
    """Split a delivery's records into those to load into a store and those to quarantine.

    A valid record is a duplicate if it shares a unique key with a stored row or an earlier valid
    record. It is orphaned if it references a row that is neither stored nor being loaded, so
    rejections cascade. Both checks use only keys and cover multiple file kinds at once. Records
    are partitioned by file kind, so downstream steps read only the partitions they need.
    """

    def __init__(self, delivery: Delivery, store: Store, as_of: datetime):
        self.records = materialize(
            delivery.records(as_of=as_of), partition_by=["file_kind"]
        )
        kinds = [
            kind
            for kind in FILE_KINDS.values()
            if kind in delivery.kinds or kind.name in store
        ]
        stored_dfs = [
            store.read(name).selectExpr(
                "*", f"'{name}' AS file_kind", f"{MIN_LINE_ID}L AS line_id"
            )
            for name in FILE_KINDS
            if name in store
        ]
        combined = union_all([self.records.filter(IS_VALID), *stored_dfs])

        rejected = materialize(_duplicates(combined, delivery.kinds))
        for level in group_by_dependency_level(delivery.kinds):
            if children := [kind for kind in level if kind.foreign_keys]:
                remaining = combined.join(rejected, _RECORD_KEY, "left_anti")
                orphans = materialize(_find_orphans(remaining, children, kinds))
                rejected = rejected.unionByName(orphans)

        reasons = concat_sorted_distinct("subject", ",").alias("reason")
        outcomes = rejected.groupBy(*_RECORD_KEY, "outcome").agg(reasons)
        rejected_lines = self.records.select(*LINE_COLUMNS, *POSITION_COLUMNS).join(
            outcomes, _RECORD_KEY
        )
        self._rejected = materialize(
            quarantined(self.records).unionByName(rejected_lines)
        )

    def accepted(self, kinds: list[str]) -> DataFrame:
        """Return the records of the given file kinds that passed validation."""
        records = self.records.filter(F.col("file_kind").isin(kinds))
        return records.join(self.rejected(kinds), _RECORD_KEY, "left_anti")

    def rejected(self, kinds: list[str]) -> DataFrame:
        """Return the rejected lines of the given file kinds, with their outcome and reason."""
        return self._rejected.filter(F.col("file_kind").isin(kinds))


def _duplicates(df: DataFrame, kinds: list[Table]) -> DataFrame:
    def unique_keys_sql(kind: Table) -> str:
        key_structs = (
            f"named_struct('subject', '{rule.subject}', 'key_value', {key_text_sql(rule.columns)})"
            for rule in kind.unique_keys
        )
        return f"array({', '.join(key_structs)})"

    explode_expr = f"inline({per_kind_sql(kinds, unique_keys_sql)})"
    key_values = filter_by_kinds(df, kinds).selectExpr(*_RECORD_KEY, explode_expr)
    duplicate_keys = (
        key_values.groupBy(*_UNIQUE_KEY_COLUMNS)
        .agg(F.expr("min(line_id) AS first_line"), F.expr("count(key_value) AS claims"))
        .filter("claims > 1")
    )
    duplicates = lookup_join(
        key_values, duplicate_keys, _UNIQUE_KEY_COLUMNS, "inner"
    ).filter("line_id > first_line")
    return duplicates.selectExpr(*_RECORD_KEY, "'duplicate' AS outcome", "subject")


def _find_orphans(
    df: DataFrame, children: list[Table], kinds: list[Table]
) -> DataFrame:
    def foreign_keys_sql(kind: Table) -> str:
        key_structs = (
            f"named_struct('subject', '{rule.subject}', 'parent', '{rule.parent}',"
            f" 'parent_id', {rule.columns[0]})"
            for rule in kind.foreign_keys
        )
        return f"array({', '.join(key_structs)})"

    parent_names = {rule.parent for kind in children for rule in kind.foreign_keys}
    parents = [kind for kind in kinds if kind.name in parent_names]
    parent_keys = filter_by_kinds(df, parents).selectExpr(
        "file_kind AS parent",
        f"{per_kind_sql(parents, lambda kind: kind.key[0])} AS parent_id",
    )
    references = filter_by_kinds(df, children).selectExpr(
        *_RECORD_KEY, f"inline({per_kind_sql(children, foreign_keys_sql)})"
    )
    orphans = references.filter("parent_id IS NOT NULL").join(
        parent_keys, parent_keys.columns, "left_anti"
    )
    return orphans.selectExpr(*_RECORD_KEY, "'orphaned' AS outcome", "subject")
