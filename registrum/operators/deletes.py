"""Deletes that apply the relational model's ON DELETE actions."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from registrum.model.declarations import ForeignKey, OnDelete, Table
from registrum.model.relational import TABLES
from registrum.operators.frames import union_all
from registrum.operators.joins import lookup_join
from registrum.operators.mutations import update_where
from registrum.scratch import materialize


@dataclass
class DeletePlan:
    """The effects of a delete. `cause` is the key of the deleted row that triggered a change.

    `matched` pairs each targeted key with each `blocker` (table.column) that prevents its
    deletion, or with null if there is none. `deleted` holds the deleted rows per table, and
    `cleared` holds the rows whose foreign key is set to null.
    """

    matched: DataFrame
    deleted: dict[str, DataFrame] = field(default_factory=dict)
    cleared: dict[str, DataFrame] = field(default_factory=dict)
    next_state: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def blocked(self) -> DataFrame:
        return self.matched.filter("blocker IS NOT NULL")


def find_referencing_keys(
    parent: Table, on_delete: OnDelete
) -> Iterator[tuple[Table, ForeignKey]]:
    """Yield each (child table, foreign key) referencing `parent` with the given delete action."""
    for child in TABLES.values():
        for foreign_key in child.foreign_keys:
            if foreign_key.parent == parent.name and foreign_key.on_delete is on_delete:
                yield child, foreign_key


def plan_delete(
    read_table: Callable[[str], DataFrame], table: Table, target_rows: DataFrame
) -> DeletePlan:
    """Plan the deletion of `target_rows` from a table, loading tables by name with `read_table`.

    Rows referenced by a RESTRICT foreign key are retained and the rest are deleted. Their child
    rows are handled according to each foreign key's action, CASCADE or SET NULL.
    """
    key_columns = list(table.key)
    target_keys = target_rows.select(*key_columns).distinct()
    blocking_refs = [
        read_table(child.name)
        .selectExpr(*foreign_key.columns, f"'{child.name}.{foreign_key.subject}'")
        .toDF(*key_columns, "blocker")
        for child, foreign_key in find_referencing_keys(table, OnDelete.RESTRICT)
    ]
    if blocking_refs:
        matched = materialize(
            target_keys.join(union_all(blocking_refs).distinct(), key_columns, "left")
        )
    else:
        matched = materialize(
            target_keys.selectExpr(*key_columns, "string(NULL) AS blocker")
        )

    plan = DeletePlan(matched)
    keys_to_delete = matched.filter("blocker IS NULL").selectExpr(
        *key_columns, f"struct({', '.join(key_columns)}) AS cause"
    )
    _cascade_delete(plan, read_table, table, keys_to_delete)
    return plan


def _cascade_delete(
    plan: DeletePlan,
    read_table: Callable[[str], DataFrame],
    table: Table,
    keys_to_delete: DataFrame,
) -> None:
    """Delete the rows matching `keys_to_delete`, then apply CASCADE and SET NULL to child rows."""

    def get_current_state(table_name: str) -> DataFrame:
        return (
            plan.next_state[table_name]
            if table_name in plan.next_state
            else read_table(table_name)
        )

    def record_changes(
        changes: dict[str, DataFrame], table_name: str, df: DataFrame
    ) -> None:
        changes[table_name] = (
            changes[table_name].unionByName(df) if table_name in changes else df
        )

    join_keys = [column for column in keys_to_delete.columns if column != "cause"]
    deleted = lookup_join(
        get_current_state(table.name), keys_to_delete, join_keys, "inner"
    )
    record_changes(plan.deleted, table.name, deleted)
    remaining = lookup_join(
        get_current_state(table.name), keys_to_delete, join_keys, "left_anti"
    )
    plan.next_state[table.name] = remaining.select(*table.columns)

    deleted_keys = deleted.select(*table.key, "cause")
    if table.at_least_once:
        deleted_keys = deleted_keys.distinct()
    for child, foreign_key in find_referencing_keys(table, OnDelete.CASCADE):
        _cascade_delete(
            plan, read_table, child, deleted_keys.toDF(*foreign_key.columns, "cause")
        )
    for child, foreign_key in find_referencing_keys(table, OnDelete.SET_NULL):
        fk_columns = foreign_key.columns
        flagged = lookup_join(
            get_current_state(child.name),
            deleted_keys.toDF(*fk_columns, "cause"),
            fk_columns,
        )
        record_changes(plan.cleared, child.name, flagged.filter("cause IS NOT NULL"))
        updated = update_where(
            flagged, "cause IS NOT NULL", dict.fromkeys(fk_columns, "NULL")
        )
        plan.next_state[child.name] = updated.select(*child.columns)
