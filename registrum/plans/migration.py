"""Migrate historical data to the 23 relational tables, quarantining rows that violate a rule."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.rules import violated_rules_sql, build_row_rules
from registrum.functions.text import key_text_sql, concat_sorted_distinct
from registrum.model import relational
from registrum.model.calendar import AS_OF
from registrum.model.declarations import Table
from registrum.operators.frames import create_literal_df, union_all
from registrum.operators.joins import lookup_join
from registrum.operators.mutations import conform_to_table
from registrum.operators.ranking import with_global_row_number
from registrum.plans.screening import group_by_dependency_level
from registrum.quality.key_values import create_key_check_session
from registrum.quality.validation import with_declared_rules, count_violations
from registrum.scratch import materialize, short_lived, replace_materialized
from registrum.session import Result, run_concurrently
from registrum.sources import layouts
from registrum.sources.dataset import Dataset, Tables, open_tables
from registrum.sources.store import StagedWrite, Store

log = logging.getLogger(__name__)

QUARANTINE = "migration_quarantine"
OUTCOME = "migration_outcome"
BALANCE = "migration_balance"

_TABLES = [
    with_declared_rules(table, numbered=True) for table in relational.TABLES.values()
]
_CLAIM = ["table_name", "rule", "key"]


class MigrationFailed(RuntimeError):
    """Raised when the written tables violate a rule or fail row count reconciliation."""


def migrate_stored_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Migrate all source rows to the 23 relational tables and return outcome counts per source row.

    Every row, copy, profile and list element becomes a candidate row for its target table,
    unmodified. It is `invalid` if it violates a row-level rule, a `duplicate` if it shares a unique
    key with an earlier row that is not invalid, and `orphaned` if it references a row that was not
    `loaded`, so rejections cascade. Rows are ordered by `source_id` (the first column of the source
    row), then by list position; paper certificates sort last. Generated child row ids start above
    the highest supplied id.

    Rejected rows are written to `migration_quarantine` with their values as JSON and every rule
    they violate. The tables atomically replace the contents of `out_dir`, but only if they pass
    validation and the written and quarantined counts add up to the candidate count, as recorded in
    `migration_balance`.
    """
    session = create_key_check_session(open_tables(spark, data_dir), relational.TABLES)
    source = open_tables(session, data_dir)
    store = Store.apart_from(session, out_dir, data_dir)
    with short_lived(session):
        candidates = _MigrationCandidates(source, as_of)
        staged = candidates.load(store)
        staged |= store.stage_all(
            {QUARANTINE: candidates.quarantined(), OUTCOME: candidates.outcomes()}
        )
        draft = Dataset(store.preview(staged))
        checks = (
            partial(_reconcile_row_counts, draft, candidates.rows),
            partial(_check_rules, draft, as_of),
        )
        staged[BALANCE], _ = run_concurrently(session, lambda check: check(), checks)
    store.publish(replace=staged, reset=True)
    return Store(spark, store.root).preview(staged).read(OUTCOME)


class _MigrationCandidates:
    """Candidate rows for each target table, identified by `row_no`, and their validation outcomes.

    Each table has its own DataFrame, so rows carry only their own columns. Keys are first reduced
    to the few duplicate or missing values, and only those are joined back to the rows. A heavily
    referenced parent is therefore looked up once, and full rows are shuffled only if there are too
    many rejected keys to broadcast.
    """

    def __init__(self, source: Tables, as_of: datetime):
        def read_with_row_ids(table: Table) -> DataFrame:
            candidates = _read_candidate_rows(source, table, as_of)
            return materialize(
                candidates.withColumn("row_no", F.monotonically_increasing_id())
            )

        self._spark = source.spark
        self.rows = self._each(read_with_row_ids, _TABLES)
        self._loaded: dict[str, StagedWrite] = {}
        self._refused: dict[str, DataFrame] = {}
        self._missing: dict[str, DataFrame] = {}

    def load(self, store: Store) -> dict[str, StagedWrite]:
        """Validate and stage all tables in dependency order, without publishing them."""
        duplicates = self._duplicates()

        def validate_and_stage(table: Table) -> StagedWrite:
            self._refused[table.name] = self._refusals(table, duplicates)
            staged = store.stage(table.name, self._with_ids(table))
            if referenced_keys := self._references_to(table):
                self._missing[table.name] = _find_missing_parent_keys(
                    union_all(referenced_keys), staged.rows
                )
            return staged

        for level in group_by_dependency_level(_TABLES):
            self._loaded |= self._each(validate_and_stage, level)
        return dict(self._loaded)

    def quarantined(self) -> DataFrame:
        return _union_with_table_name(
            self._refused, "source_id", "outcome", "rules", "row_values"
        )

    def outcomes(self) -> DataFrame:
        def count_loaded_rows(table: Table) -> DataFrame:
            first_column = table.columns[0]
            if table.name in layouts.PARENT_KEY_BY_TABLE or table.key != (
                first_column,
            ):
                return self._accepted(table).groupBy("source_id").count()
            # The source id is the primary key, so it is unique among loaded rows.
            return self._loaded[table.name].rows.selectExpr(
                f"{first_column} AS source_id", "1L AS count"
            )

        counts = {table.name: count_loaded_rows(table) for table in _TABLES}
        accepted = _union_with_table_name(
            counts, "source_id", "'loaded' AS outcome", "count"
        )
        rejected = _union_with_table_name(self._refused, "source_id", "outcome")
        outcome_counts = accepted.unionByName(
            rejected.groupBy(*rejected.columns).count()
        )
        return outcome_counts.withColumnRenamed("count", "row_count")

    def _each(
        self, action: Callable[[Table], Result], tables: list[Table]
    ) -> dict[str, Result]:
        results = run_concurrently(self._spark, action, tables)
        return {
            table.name: result for table, result in zip(tables, results, strict=True)
        }

    def _accepted(self, table: Table) -> DataFrame:
        return self.rows[table.name].join(
            self._refused[table.name], "row_no", "left_anti"
        )

    def _with_ids(self, table: Table) -> DataFrame:
        df = self._accepted(table).select("source_id", *table.columns)
        if serial := table.serial:
            first_id = (
                max(self.rows[table.name].agg(F.max(serial)).first()[0] or 0, 0) + 1
            )
            without_id = df.filter(f"{serial} IS NULL")
            order_by = ["source_id", *table.key]
            df = df.filter(f"{serial} IS NOT NULL")
            df = df.unionByName(
                with_global_row_number(without_id, order_by, serial, first_id)
            )
        return df.drop("source_id")

    def _duplicates(self) -> DataFrame:
        """Return each row and unique `rule` for which an earlier valid row has the same key."""
        candidates = materialize(
            _union_with_table_name(self._each(self._rivals, _TABLES), "*")
        )
        first_row = F.expr("min(struct(turn, row_no)) AS first")
        first_valid = candidates.filter("broken = ''").groupBy(*_CLAIM).agg(first_row)
        duplicates = lookup_join(candidates, first_valid, _CLAIM).filter(
            "struct(turn, row_no) > first"
        )
        return materialize(
            duplicates.select("table_name", "row_no", "rule"),
            partition_by=["table_name"],
        )

    def _rivals(self, table: Table) -> DataFrame:
        """Find potential duplicates by key hash. Only these need an exact comparison on `key`."""
        hash_exprs, key_cases = [], []
        for rule_no, rule in enumerate(table.uniques):
            conditions = [
                f"({rule.where or 'true'})",
                *(f"{c} IS NOT NULL" for c in rule.columns),
            ]
            hash_exprs.append(
                f"IF({' AND '.join(conditions)}, {_hash_sql(rule_no, rule.columns)}, NULL)"
            )
            key_cases.append(f"WHEN {rule_no} THEN {key_text_sql(rule.columns)}")
        explode_expr = (
            f"posexplode(array({', '.join(hash_exprs)})) AS (rule_no, key_hash)"
        )
        hashed = (
            self.rows[table.name]
            .selectExpr("*", explode_expr)
            .filter("key_hash IS NOT NULL")
        )
        duplicate_hashes = materialize(
            hashed.groupBy("key_hash").count().filter("count > 1")
        )
        return hashed.join(duplicate_hashes, "key_hash", "left_semi").select(
            F.lit([f"unique:{u.subject}" for u in table.uniques])[
                F.col("rule_no")
            ].alias("rule"),
            F.expr(f"CASE rule_no {' '.join(key_cases)} END AS key"),
            "broken",
            "turn",
            "row_no",
        )

    def _references_to(self, parent: Table) -> list[DataFrame]:
        """Return the `parent` keys referenced by candidate rows, one DataFrame per foreign key."""
        return [
            self.rows[child.name].select(*rule.columns).toDF(*parent.key).dropna()
            for child in _TABLES
            for rule in child.foreign_keys
            if rule.parent == parent.name
        ]

    def _refusals(self, table: Table, duplicates: DataFrame) -> DataFrame:
        """Return a table's rejected rows with their outcomes. Its parents must be loaded first."""
        table_duplicates = duplicates.filter(F.col("table_name") == table.name).groupBy(
            "row_no"
        )
        table_duplicates = materialize(
            table_duplicates.agg(concat_sorted_distinct("rule", ",").alias("repeated"))
        )
        df = self.rows[table.name].join(table_duplicates, "row_no", "left")
        violation_cols = ["repeated"]
        for rule_no, rule in enumerate(table.foreign_keys):
            violation_cols.append(violation_col := f"unmet_{rule_no}")
            missing_keys = self._missing[rule.parent].toDF(*rule.columns)
            missing_keys = missing_keys.withColumn(
                violation_col, F.lit(f"reference:{rule.subject}")
            )
            df = df.join(missing_keys, list(rule.columns), "left")

        rules_expr = f"split(concat_ws(',', nullif(broken, ''), {', '.join(violation_cols)}), ',')"
        rejected = df.filter(
            f"broken != '' OR coalesce({', '.join(violation_cols)}) IS NOT NULL"
        )
        outcomes = rejected.selectExpr(
            "row_no",
            "source_id",
            """CASE WHEN broken != '' THEN 'invalid'
                    WHEN repeated IS NOT NULL THEN 'duplicate'
                    ELSE 'orphaned' END AS outcome""",
            f"array_join(sort_array(array_distinct({rules_expr})), ',') AS rules",
            f"{_json_sql(table)} AS row_values",
        )
        return replace_materialized(table_duplicates, outcomes)


def _read_candidate_rows(source: Tables, table: Table, as_of: datetime) -> DataFrame:
    """Read a table's source rows with their sort key (`turn`) and row violations (`broken`)."""
    name = table.name
    if name in layouts.PARENT_KEY_BY_TABLE and source.is_embedded(name):
        df = layouts.flatten_raw(name, source.nested)
    else:
        lineage = f"coalesce({layouts.PARENT_KEY_BY_TABLE.get(name, 'NULL')}, {table.columns[0]}) AS source_id"
        df = source[name].selectExpr("*", lineage, f"{table.serial or 0} AS place")
    df = df.withColumn("on_paper", F.lit(False))
    if name == relational.CERTIFICATE.name and not source.is_flat:
        lineage = ["certificate_id AS source_id", "true AS on_paper"]
        df = union_all(
            [
                df,
                conform_to_table(
                    table, source.nested("paper_certificate"), keep=lineage
                ),
            ]
        )

    position_col = {"audit_log": "user_id", "schedule_ack": "answer_no"}.get(
        name, "place"
    )
    # Break ties on a hash of the row values so that deduplication is deterministic.
    tiebreaker = f"xxhash64({', '.join(table.columns)})"
    rules = [
        rule for rule in build_row_rules(table, as_of) if rule.subject != table.serial
    ]
    return df.selectExpr(
        "source_id",
        f"struct(on_paper, source_id, bigint({position_col}) AS place, {tiebreaker} AS tie) AS turn",
        f"{violated_rules_sql(rules)} AS broken",
        *table.columns,
    )


def _find_missing_parent_keys(
    referenced_keys: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return the distinct referenced keys missing from `parents`, without a sort or broadcast."""
    key_cols = referenced_keys.columns
    all_keys = union_all(
        [referenced_keys, parents.selectExpr(*key_cols, "true AS known")]
    )
    parent_counts = all_keys.groupBy(*key_cols).agg(F.expr("count(known) AS holders"))
    return materialize(parent_counts.filter("holders = 0").select(*key_cols))


def _union_with_table_name(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of each table, prepending a `table_name` column."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", *columns)
        for name, df in tables.items()
    )


def _hash_sql(rule_no: int, columns: Sequence[str]) -> str:
    return f"xxhash64({rule_no}, {', '.join(columns)})"


def _json_sql(table: Table) -> str:
    options = "'ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'"
    return f"to_json(struct({', '.join(table.columns)}), map({options}))"


def _reconcile_row_counts(
    draft: Dataset, offered: Mapping[str, DataFrame]
) -> StagedWrite:
    """Stage per-table row counts, raising unless written plus quarantined equals the input."""
    store = draft.store
    parts = [
        create_literal_df(
            draft.spark, [(name,) for name in offered], "table_name string"
        ),
        _union_with_table_name(offered, "1 AS offered"),
        store.read(QUARANTINE).selectExpr("table_name", "1 AS quarantined"),
        _union_with_table_name(
            {name: store.read(name) for name in offered}, "1 AS written"
        ),
    ]
    totals = (
        F.expr(f"nvl(sum({c}), 0) AS {c}")
        for c in ("offered", "written", "quarantined")
    )
    reconciliation = store.stage(
        BALANCE, union_all(parts).groupBy("table_name").agg(*totals)
    )
    for row in sorted(reconciliation.rows.collect()):
        summary = "{}: {} rows offered, {} written and {} quarantined".format(*row)
        if row.offered != row.written + row.quarantined:
            raise MigrationFailed(summary)
        log.info(summary)
    return reconciliation


def _check_rules(draft: Dataset, as_of: datetime) -> None:
    violations = count_violations(draft.store.read, _TABLES, draft, as_of)
    if violated_rules := violations.filter("violations > 0").collect():
        raise MigrationFailed(
            f"the written tables break rules: {sorted(map(tuple, violated_rules))}"
        )
