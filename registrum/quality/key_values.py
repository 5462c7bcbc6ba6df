"""Validate unique keys or foreign keys across many tables using shared shuffles.

Each key value is projected to one narrow row: its rule index and its key columns as integers.
Names and formatted keys are added only to the few values that violate a constraint.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.rules import iter_leaf_fields
from registrum.functions.text import key_text_sql
from registrum.model import nested, relational
from registrum.model.declarations import ID, SMALL, ForeignKey, Table, Unique
from registrum.operators.frames import union_all, unpivot_where
from registrum.session import create_sized_session
from registrum.sources import layouts
from registrum.sources.dataset import Tables

Reader = Callable[[str], DataFrame]

# The relational tables that have one row for each row of a nested table.
PRIMARY_TABLES = tuple(
    layouts.FLAT_TABLES_BY_NESTED.get(name, (name,))[0] for name in nested.TABLES
)

_PARENT_TABLE_INDEX = {name: index for index, name in enumerate(relational.TABLES)}


def create_key_check_session(
    tables: Tables, table_names: Iterable[str] = PRIMARY_TABLES
) -> SparkSession:
    """Create a session whose shuffle partition count scales with these relational tables' rows.

    Child tables embedded in their parents are skipped to avoid exploding them just for a count.
    """
    stored_names = (
        name
        for name in table_names
        if not (name in layouts.PARENT_KEY_BY_TABLE and tables.is_embedded(name))
    )
    combined_df = union_all(
        tables[name].selectExpr("1 AS one") for name in stored_names
    )
    return create_sized_session(tables.spark, combined_df.count())


def find_duplicate_keys(
    read_table: Reader,
    table_rules: Iterable[tuple[Table, Sequence[Unique]]],
    flat_tables: Tables,
) -> DataFrame:
    """Return the key values that violate one of the given unique constraints.

    Exact duplicate rows violate the primary key, but count as one row for any other unique key.
    """
    indexed_rules, key_dfs = [], []
    for table, unique_rules in table_rules:
        df = read_table(table.name)
        raw_cases = []
        dedup_cases = []
        for rule in unique_rules:
            condition = (
                f"({rule.where or 'true'}) AND {_all_not_null_sql(rule.columns)}"
            )
            case = (
                condition,
                {
                    "rule_no": len(indexed_rules),
                    **_key_expressions(table, rule.columns),
                },
            )
            indexed_rules.append((table, rule))
            if rule.held_by:
                source_df = flat_tables[rule.held_by].selectExpr(
                    f"struct(*) AS {rule.held_by}"
                )
                key_dfs.append(unpivot_where(source_df, [], [case]))
            elif table.at_least_once and rule != table.primary_key:
                dedup_cases.append(case)
            else:
                raw_cases.append(case)
        if raw_cases:
            key_dfs.append(unpivot_where(df, [], raw_cases))
        if dedup_cases:
            key_dfs.append(
                unpivot_where(df, table.key, dedup_cases).distinct().drop(*table.key)
            )
    return _format_violations(
        _count_key_values(key_dfs).filter("row_count > 1"), indexed_rules
    )


def find_orphaned_keys(
    read_table: Reader, child_tables: Iterable[Table], parent_tables: Tables
) -> DataFrame:
    """Return the foreign key values with no parent row. Each row counts once per distinct value.

    Values are aggregated before the join, so a frequently referenced key is looked up only once.
    """
    indexed_rules, key_dfs = [], []
    for table in child_tables:
        df, cases = read_table(table.name), []
        if table.at_least_once:
            fk_columns = [
                column for rule in table.foreign_keys for column in rule.columns
            ]
            df = df.select(*dict.fromkeys([*table.key, *fk_columns])).distinct()
        for rule in table.foreign_keys:
            labels = {
                "rule_no": len(indexed_rules),
                "parent_no": _PARENT_TABLE_INDEX[rule.parent],
            }
            indexed_rules.append((table, rule))
            if rule.each:
                exploded_df = df.selectExpr(
                    f"explode(array_distinct({rule.columns[0]})) AS id"
                )
                case = ("id IS NOT NULL", labels | _id_pair_expressions(["id"]))
                key_dfs.append(unpivot_where(exploded_df, [], [case]))
            else:
                cases.append(
                    (
                        _all_not_null_sql(rule.columns),
                        labels | _id_pair_expressions(rule.columns),
                    )
                )
        if cases:
            key_dfs.append(unpivot_where(df, [], cases))

    rule_by_parent = {rule.parent: rule for _, rule in indexed_rules}
    parent_keys = union_all(
        _parent_keys(rule, parent_tables[name]) for name, rule in rule_by_parent.items()
    )
    return _format_violations(
        _count_key_values(key_dfs).join(parent_keys, parent_keys.columns, "left_anti"),
        indexed_rules,
    )


def _parent_keys(rule: ForeignKey, parent_df: DataFrame) -> DataFrame:
    table = relational.TABLES[rule.parent]
    key_exprs = {
        "parent_no": _PARENT_TABLE_INDEX[table.name],
        **_id_pair_expressions(rule.target or table.key),
    }
    keys = parent_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in key_exprs.items())
    )
    return keys.distinct() if table.at_least_once or rule.target else keys


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def _key_expressions(table: Table, columns: Sequence[str]) -> dict[str, str]:
    """Encode a key as bigint columns if all its parts are integers, or else as one string column."""
    types = {path: field.type for path, field in iter_leaf_fields(table)}
    if all(types[column] in (ID, SMALL) for column in columns):
        return {f"part_{i}": f"bigint({column})" for i, column in enumerate(columns)}
    return {"part_text": key_text_sql(columns)}


def _id_pair_expressions(columns: Sequence[str]) -> dict[str, str]:
    """Pad a key of one or two IDs to two non-null columns, so all join keys share one schema."""
    first, second = columns if len(columns) > 1 else (*columns, "0L")
    return {"part_0": first, "part_1": second}


def _count_key_values(key_dfs: list[DataFrame]) -> DataFrame:
    keys = union_all(key_dfs)
    return keys.groupBy(*keys.columns).agg(F.expr("count(*) AS row_count"))


def _format_violations(
    violations: DataFrame, indexed_rules: list[tuple[Table, Unique | ForeignKey]]
) -> DataFrame:
    """Return `table_name`, `subject`, `key_name`, `key_value` and `row_count` per violation."""
    rule_structs = []
    for table, rule in indexed_rules:
        key_name = "/".join(column.rpartition(".")[2] for column in rule.columns)
        rule_structs.append(
            f"struct('{table.name}' AS table_name, '{rule.subject}' AS subject,"
            f" '{key_name}' AS key_name, {len(rule.columns)} AS width)"
        )
    key_parts_sql = ", ".join(
        f"string({c})" for c in sorted(violations.columns) if c.startswith("part_")
    )
    return violations.selectExpr(
        "*", f"array({', '.join(rule_structs)})[rule_no] AS rule"
    ).selectExpr(
        "rule.table_name",
        "rule.subject",
        "rule.key_name",
        f"array_join(slice(array_compact(array({key_parts_sql})), 1, rule.width), '/') AS key_value",
        "row_count",
    )
