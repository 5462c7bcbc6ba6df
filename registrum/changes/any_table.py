"""Ad hoc inserts, updates and deletes on any table of the relational model."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from registrum.model.calendar import AS_OF
from registrum.model.relational import TABLES
from registrum.operators.deletes import DeletePlan, plan_delete
from registrum.operators.mutations import Condition, conform_to_table, update_where
from registrum.operators.ranking import with_global_row_number
from registrum.sources.dataset import Dataset


def insert_rows(
    dataset: Dataset, name: str, df: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Append rows and return them as stored, applying defaults and generating ids if absent."""
    table = TABLES[name]
    if table.identity and table.identity not in df.columns:
        df = with_global_row_number(
            df, df.columns, table.identity, dataset.next_id(name)
        )
    inserted = conform_to_table(table, df, as_of)
    dataset.publish(append={name: inserted})
    return inserted


def update_rows(
    dataset: Dataset, name: str, condition: Condition, values: Mapping[str, str]
) -> None:
    """Set columns to SQL expressions in the rows that match a condition."""
    updated = update_where(dataset[name], condition, values)
    dataset.publish(replace={name: conform_to_table(TABLES[name], updated)})


def delete_rows(
    dataset: Dataset, name: str, matching: Condition | DataFrame
) -> DeletePlan:
    """Delete rows by condition or by a DataFrame of keys, applying foreign key delete rules.

    All affected tables are published together. Rows whose deletion is blocked are reported in
    `blocked_<name>_delete`.
    """
    if not isinstance(matching, DataFrame):
        matching = dataset[name].filter(matching)
    plan = plan_delete(dataset.__getitem__, TABLES[name], matching)
    dataset.publish(
        replace=plan.next_state, report={f"blocked_{name}_delete": plan.blocked}
    )
    return plan
