"""Insert, upsert, update and delete as transformations that return the new state of a table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrum.functions.literals import literal_sql
from registrum.model.calendar import AS_OF
from registrum.model.declarations import NOW, Field, Table
from registrum.operators.frames import union_all
from registrum.operators.graphs import connected_components
from registrum.operators.joins import anti_join, lookup_join, semi_join
from registrum.operators.ranking import top_per_key
from registrum.scratch import materialize, release, replace_materialized

Condition = str | Column

_UNIQUE_KEY_COLUMNS = ["_key_no", "_key"]
_WALKED_PER_PASS = 1000


def holds(condition: Condition) -> Column:
    """Convert a condition to a boolean column, treating null as false."""
    condition = F.expr(condition) if isinstance(condition, str) else condition
    return F.coalesce(condition, F.lit(False))


def delete_where(df: DataFrame, condition: Condition) -> DataFrame:
    """Remove rows that match the condition. Rows where it evaluates to null are kept."""
    return df.filter(~holds(condition))


def update_where(
    df: DataFrame, condition: Condition, assignments: Mapping[str, str]
) -> DataFrame:
    """Set columns of matching rows to SQL expressions, all evaluated against the original row."""
    matches = holds(condition)
    return df.withColumns(
        {
            name: F.when(matches, F.expr(expr)).otherwise(F.col(name))
            for name, expr in assignments.items()
        }
    )


def default_sql(field: Field, as_of: datetime) -> str:
    """Return the SQL default for a column that is omitted from an insert."""
    return (field.default or "NULL").replace(NOW, literal_sql(as_of))


def conform_to_table(
    table: Table, df: DataFrame, as_of: datetime = AS_OF, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match the table schema, followed by the `keep` columns.

    Missing columns are filled with their defaults. Explicit nulls are preserved.
    """
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in input_columns else default_sql(field, as_of)}"
            f" AS {field.sql_type}) AS {field.name}"
            for field in table.fields
        ),
        *keep,
    )


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys, and overwrite only the `update` columns for existing keys.

    Both inputs must be unique on `keys`. Adds `outcome`: inserted, updated or unchanged.
    """
    value_columns = [column for column in target.columns if column not in keys]
    struct_sql = f"struct({', '.join(value_columns)})"
    joined = target.selectExpr(*keys, f"{struct_sql} AS _old").join(
        changes.selectExpr(*keys, f"{struct_sql} AS _new"), list(keys), "full"
    )
    merge_exprs = {
        column: (
            f"IF(_new IS NULL, _old.{column}, _new.{column}) AS {column}"
            if column in update
            else f"IF(_old IS NULL, _new.{column}, _old.{column}) AS {column}"
        )
        for column in value_columns
    }
    unchanged_sql = " AND ".join(
        f"_old.{column} <=> _new.{column}" for column in update
    )
    return joined.selectExpr(
        *(merge_exprs.get(column, column) for column in target.columns),
        f"""CASE WHEN _old IS NULL THEN 'inserted'
                 WHEN _new IS NULL OR ({unchanged_sql}) THEN 'unchanged'
                 ELSE 'updated' END AS outcome""",
    )


def flag_insert_conflicts(
    target: DataFrame, batch: DataFrame, keys: Sequence[Sequence[str]], order: str
) -> DataFrame:
    """Flag unique key violations exactly as if the batch were inserted row by row, in `order`.

    Adds `conflict`: the index in `keys` of the first key that matches an existing or previously
    inserted row, or null if the row is inserted. Skipped rows do not block later ones, and keys
    containing a null never conflict. The `order` column must be unique within the batch.
    """
    batch_keys = _explode_unique_keys(batch, keys, order)
    target_conflicts = materialize(
        semi_join(batch_keys, _explode_unique_keys(target, keys), _UNIQUE_KEY_COLUMNS)
    )
    inserted_keys = _resolve_key_conflicts(
        anti_join(batch_keys, target_conflicts, [order]), order
    )
    batch_matches = batch_keys.join(
        inserted_keys.withColumnRenamed(order, "_holder"), _UNIQUE_KEY_COLUMNS
    )
    conflicts = (
        union_all([target_conflicts, batch_matches.filter(f"_holder < {order}")])
        .groupBy(order)
        .agg(F.min("_key_no").alias("conflict"))
    )
    return batch.join(conflicts, order, "left")


def _explode_unique_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], *keep: str
) -> DataFrame:
    """Explode each row into one row per unique key, dropping keys that contain a null."""
    key_exprs = [
        f"array({', '.join(f'string({column})' for column in key)})" for key in keys
    ]
    row_keys = df.selectExpr(
        *keep, f"posexplode(array({', '.join(key_exprs)})) AS (_key_no, _key)"
    )
    return row_keys.filter("forall(_key, part -> part IS NOT NULL)")


def _resolve_key_conflicts(pending: DataFrame, order: str) -> DataFrame:
    """Resolve conflicts within a batch and return the exploded keys of the rows to insert.

    A row that is the earliest for all of its keys is always inserted, and rows that conflict with
    it are skipped. Each pass resolves all such rows at once. The first pass leaves conflict chains,
    which would shrink by only one link per pass, so later passes resolve all chains in parallel.
    They also scan the earliest rows sequentially to make progress on more complex conflict graphs.
    If one scan is not enough, the remaining rows are split into connected components, which are
    then scanned in parallel.
    """
    pass_results = []
    pending = materialize(pending)
    while True:
        if pass_results:
            chains = _resolve_conflict_chains(pending, order)
            inserted_ids = (
                chains.filter("agrees")
                .select(order)
                .union(_resolve_earliest_rows(pending, order))
            )
            inserted_keys = replace_materialized(
                chains, pending.join(inserted_ids, order, "left_semi")
            )
        else:
            first_ids = pending.groupBy(*_UNIQUE_KEY_COLUMNS).agg(
                F.min(order).alias("_first")
            )
            blocked_ids = (
                lookup_join(pending, first_ids, _UNIQUE_KEY_COLUMNS)
                .filter(f"{order} > _first")
                .select(order)
            )
            inserted_keys = materialize(pending.join(blocked_ids, order, "left_anti"))
        pass_results.append(inserted_keys.drop("_tangle"))
        resolved = pending.join(
            inserted_keys.select(*_UNIQUE_KEY_COLUMNS), _UNIQUE_KEY_COLUMNS, "left_semi"
        )
        pending = replace_materialized(
            pending, pending.join(resolved.select(order), order, "left_anti")
        )
        if pending.isEmpty():
            release(pending)
            return union_all(pass_results)
        if len(pass_results) == 1:
            deduplicated = _deduplicate_key_sets(pending, order)
            pending = replace_materialized(
                pending, deduplicated.withColumn("_tangle", F.lit(0))
            )
        elif len(pass_results) == 2:
            pending = replace_materialized(
                pending, _with_component_ids(pending.drop("_tangle"), order)
            )


def _with_component_ids(row_keys: DataFrame, order: str) -> DataFrame:
    """Label each connected component of conflicts by its first row. Components are independent."""
    first_ids = row_keys.groupBy(*_UNIQUE_KEY_COLUMNS).agg(F.min(order).alias("dst"))
    edges = lookup_join(row_keys, first_ids, _UNIQUE_KEY_COLUMNS).selectExpr(
        f"{order} AS src", "dst"
    )
    return row_keys.join(
        connected_components(edges).toDF(order, "_tangle"), order, "left"
    )


def _deduplicate_key_sets(row_keys: DataFrame, order: str) -> DataFrame:
    """Keep the earliest row per key set. Later ones conflict with it or with whatever blocks it."""
    key_sets = row_keys.groupBy(order).agg(
        F.sort_array(F.collect_list(F.struct(*_UNIQUE_KEY_COLUMNS))).alias("_keys")
    )
    return row_keys.join(
        key_sets.groupBy("_keys").agg(F.min(order).alias(order)), order, "left_semi"
    )


def _resolve_conflict_chains(pending: DataFrame, order: str) -> DataFrame:
    """Resolve chains in which each row depends on at most one other, using pointer jumping.

    Each row has the opposite outcome of its predecessor. `agrees` tracks whether a row has the same
    outcome as its ancestor `_rival`, and each jump doubles the distance to that ancestor until it
    passes the start of the chain. Rows with an ancestor that has several predecessors are dropped.
    In the result, `agrees` is true for rows that are inserted.
    """
    first_two = top_per_key(pending, _UNIQUE_KEY_COLUMNS, [order], 2, "_turn")
    predecessor = F.nullif(
        F.min(order).over(Window.partitionBy(*_UNIQUE_KEY_COLUMNS)), F.col(order)
    )
    pointers = materialize(
        union_all([pending, first_two.withColumn("_rival", predecessor)])
        .groupBy(order)
        .agg(
            F.min("_rival").alias("_rival"),
            F.expr(
                "2 * count(_turn) = count(*) AND min(_rival) <=> max(_rival) AS _simple"
            ),
        )
        .filter("_simple")
        .selectExpr(order, "_rival", "_rival IS NULL AS agrees")
    )

    def jump_pointers(df: DataFrame) -> DataFrame:
        advanced = df.join(df.toDF("_rival", "_next", "_follows"), "_rival")
        advanced = advanced.selectExpr(
            order, "_next AS _rival", "agrees = _follows AS agrees"
        )
        return df.filter("_rival IS NULL").union(advanced)

    while not pointers.filter("_rival IS NOT NULL").isEmpty():
        pointers = replace_materialized(
            pointers, jump_pointers(jump_pointers(pointers))
        )
    return pointers


def _resolve_earliest_rows(pending: DataFrame, order: str) -> DataFrame:
    """Return which of each component's earliest rows to insert. Later rows cannot affect them."""
    keys_agg = F.expr("collect_list(_key_no || to_json(_key)) AS claims")
    key_sets = pending.groupBy("_tangle", order).agg(keys_agg)
    inserted_ids_sql = f"""aggregate(
        queue,
        slice(queue, 1, 0),
        (won, row) -> IF(arrays_overlap(flatten(won.claims), row.claims), won, won || array(row))
    ).{order}"""
    return (
        top_per_key(key_sets, ["_tangle"], [order], _WALKED_PER_PASS, "_turn")
        .groupBy("_tangle")
        .agg(F.expr(f"sort_array(collect_list(struct({order}, claims))) AS queue"))
        .selectExpr(f"explode({inserted_ids_sql}) AS {order}")
    )
