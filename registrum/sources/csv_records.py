"""Parse the lines of a CSV delivery into typed, validated records.

Each file maps fields to columns using its own header, and each value is validated separately.
Spark's CSV reader applies one header to all files and only reports errors per record, so lines are
parsed here with column expressions instead. All file kinds are read in a single pass.
"""

from collections.abc import Callable, Iterable
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.functions import csv_values as values
from registrum.functions.rules import violated_rules_sql, build_row_rules
from registrum.model.calendar import AS_OF
from registrum.model.declarations import Table
from registrum.model.delivery import FILE_KINDS
from registrum.operators.frames import evaluate_once
from registrum.scratch import materialize

FILE_KEY = ["file_kind", "file_name"]
LINE_COLUMNS = ["line_id", *FILE_KEY, "line_text"]
# A record's starting line number in its file (if it has no source ID) and its line count.
POSITION_COLUMNS = ["line_no", "line_count"]
MIN_LINE_ID = -(2**63)

IS_VALID = "outcome = 'sound'"
IS_READABLE = "outcome NOT IN ('broken', 'unreadable')"

# Default SQL expressions for optional columns missing from the input lines.
_OPTIONAL_COLUMN_DEFAULTS = {
    "line_no": "bigint(NULL)",
    "line_count": "1L",
    "physical_lines": "bigint(NULL)",
    "given_name": "string(NULL)",
    "opens": "false",
}


def per_kind_sql(kinds: Iterable[Table], build_expr: Callable[[Table], str]) -> str:
    """Build a CASE expression on `file_kind` that is null for kinds not listed."""
    branches = " ".join(f"WHEN '{kind.name}' THEN {build_expr(kind)}" for kind in kinds)
    return f"(CASE file_kind {branches} END)"


class Delivery:
    """CSV lines for a set of file kinds, with one row of header metadata per file.

    `headers` contains:

    - `header_id`, `header_text`, `header`: the header's line ID, raw text and column names.
    - `file_lines`, `fingerprint`: the row count and checksum of the file's lines.
    - `declared`, `omitted`: the columns declared for the kind, and those missing from the header.
    - `positions`: the index in the header of each of the delivery's columns.
    - `physical_lines`, `header_lines`, `empty_lines`, `open_lines`: the file's line counts.

    Each row of `lines` is a complete record. Merged multiline records carry `POSITION_COLUMNS` and
    the file's `physical_lines` count from before the merge. An optional `given_name` overrides
    `file_name` for the whole file, and an optional `opens` flags lines that end in an open field.
    """

    def __init__(self, lines: DataFrame, kinds: Iterable[str] = FILE_KINDS):
        self.kinds = [FILE_KINDS[name] for name in kinds]
        # A column has the same type in every kind that declares it.
        self._types = {
            field.name: field.type for kind in self.kinds for field in kind.fields
        }
        default_exprs = (
            f"{expr} AS {c}"
            for c, expr in _OPTIONAL_COLUMN_DEFAULTS.items()
            if c not in lines.columns
        )
        self.lines = filter_by_kinds(lines, self.kinds).selectExpr("*", *default_exprs)
        self._files = materialize(self._read_headers())

    @property
    def headers(self) -> DataFrame:
        return _restore_file_name(self._files)

    def only(self, kinds: Iterable[str]) -> "Delivery":
        """Return a copy filtered to the given file kinds, without rereading the headers."""
        subset = copy(self)
        subset.kinds = [FILE_KINDS[name] for name in kinds]
        subset.lines, subset._files = (
            filter_by_kinds(df, subset.kinds) for df in (self.lines, self._files)
        )
        return subset

    def body(self) -> DataFrame:
        """Return the non-header lines joined with their file's header metadata."""
        lines = self.lines.select(*LINE_COLUMNS, *POSITION_COLUMNS).join(
            self._files, FILE_KEY
        )
        return _restore_file_name(lines.filter("line_id > header_id"))

    def records(self, name: str | None = None, as_of: datetime = AS_OF) -> DataFrame:
        """Parse and validate the records of one file kind, or of all kinds by default.

        Returns the line columns, `omitted`, the typed columns, `outcome` and `reason`. The outcome
        is `broken` for quoting errors, `unreadable` for invalid UTF-8 or a malformed or oversized
        value, `invalid` for a missing required value or failed check, and `sound` otherwise.
        Key constraints are not checked.
        """
        kinds = [FILE_KINDS[name]] if name else self.kinds
        text_exprs = {}
        cast_exprs = {}
        error_exprs = ["IF(is_valid_utf8(line_text), NULL, 'not_utf8')"]
        for column in dict.fromkeys(
            column for kind in kinds for column in kind.columns
        ):
            text_column = f"text_{column}"
            sql_type = self._types[column]
            text_exprs[text_column] = _field_text_sql(list(self._types).index(column))
            cast_exprs[column] = values.try_cast_sql(
                text_column, sql_type, _max_length_sql(kinds, column)
            )
            error_sql = f"{values.cast_error_sql(text_column, sql_type)} || ':{column}'"
            error_exprs.append(
                f"IF({text_column} IS NOT NULL AND {column} IS NULL, {error_sql}, NULL)"
            )

        def violations_sql(kind: Table) -> str:
            return violated_rules_sql(
                [r for r in build_row_rules(kind, as_of) if r.kind != "length"]
            )

        errors_by_outcome = {
            "broken": "coalesce(quoting_fault, '')",
            "unreadable": f"concat_ws(',', {', '.join(error_exprs)})",
            "invalid": per_kind_sql(kinds, violations_sql),
        }
        outcome_branches = " ".join(
            f"WHEN {outcome} != '' THEN '{outcome}'" for outcome in errors_by_outcome
        )
        reason_branches = " ".join(
            f"WHEN {outcome} != '' THEN {outcome}" for outcome in errors_by_outcome
        )
        status_exprs = {
            "outcome": f"CASE {outcome_branches} ELSE 'sound' END",
            "reason": f"CASE {reason_branches} ELSE '' END",
        }
        df = self._split().filter(f"file_kind = '{name}'" if name else "true")
        for exprs in (text_exprs, cast_exprs, errors_by_outcome):
            df = df.selectExpr(
                "*", *(f"{expr} AS {column}" for column, expr in exprs.items())
            )
        return evaluate_once(
            df,
            [*LINE_COLUMNS, *POSITION_COLUMNS, "omitted"],
            {c: c for c in cast_exprs} | status_exprs,
        )

    def values(self) -> DataFrame:
        """Validate each value independently, returning one row per record and declared column.

        `value_text` is the cleaned text, `verdict` is 'null', 'malformed', 'too_large' or 'good',
        and `typed_text` is the canonical string form of a valid value.
        """

        def per_type_sql(build_expr: Callable[[str], str]) -> str:
            branches = (
                f"WHEN '{t}' THEN {build_expr(t)}"
                for t in sorted({*self._types.values()})
            )
            return f"CASE sql_type {' '.join(branches)} END"

        typed_text_sql = per_type_sql(
            lambda t: f"string({values.try_cast_sql('value_text', t, 'max_length')})"
        )
        error_sql = per_type_sql(lambda t: values.cast_error_sql("value_text", t))
        status_sql = f"IF(value_text IS NULL, 'null', IF(typed_text IS NULL, {error_sql}, 'good'))"
        parsed_values = (
            self._split()
            .selectExpr("*", f"inline({per_kind_sql(self.kinds, self._columns_sql)})")
            .selectExpr("*", f"{_field_text_sql('column_no')} AS value_text")
            .selectExpr("*", f"{typed_text_sql} AS typed_text")
        )
        output_exprs = {
            "value_text": "value_text",
            "typed_text": "typed_text",
            "verdict": status_sql,
        }
        return evaluate_once(
            parsed_values, ["line_id", "file_kind", "column_name"], output_exprs
        )

    def _split(self) -> DataFrame:
        fields_sql = f"{values.trimmed_fields_sql('line_text')} AS fields"
        error_sql = f"{values.quoting_error_sql('line_text')} AS quoting_fault"
        return (
            self.body().filter("line_text != ''").selectExpr("*", fields_sql, error_sql)
        )

    def _columns_sql(self, kind: Table) -> str:
        """Build a SQL array of a kind's declared columns, each with its index into `positions`."""
        columns = (
            f"named_struct('column_no', {list(self._types).index(field.name)},"
            f" 'column_name', '{field.name}', 'sql_type', '{field.type}',"
            f" 'max_length', int({field.max_length or 'NULL'}))"
            for field in kind.fields
        )
        return f"array({', '.join(columns)})"

    def _read_headers(self) -> DataFrame:
        names_sql = f"transform({values.split_fields_sql('header_text')}, f -> {values.unquote_sql('f')})"
        declared_sql = per_kind_sql(
            self.kinds, lambda kind: _string_array_sql(kind.columns)
        )
        last_index_sql = (
            "int(size(header) - nullif(array_position(reverse(header), name), 0))"
        )
        position_sql = f"IF(array_contains(declared, name), {last_index_sql}, NULL)"
        line_hash_sql = "CAST(xxhash64(line_id, file_name, line_text) AS decimal(20,0))"
        # A split file repeats its header in every part; count only the first occurrence.
        duplicate_headers_sql = f"greatest(count_if(line_id = {MIN_LINE_ID}L) - 1, 0)"
        blank_headers_sql = (
            f"IF(min_by(line_text, line_id) = '', 1 + {duplicate_headers_sql}, 0)"
        )
        return (
            self.lines.groupBy(*FILE_KEY)
            .agg(
                F.expr("min(line_id) AS header_id"),
                F.expr("min_by(line_text, line_id) AS header_text"),
                F.expr("count(*) AS file_lines"),
                F.expr(f"sum({line_hash_sql}) AS fingerprint"),
                F.expr("coalesce(max(given_name), file_name) AS given_name"),
                F.expr(
                    f"coalesce(max(physical_lines), count(*)) - {duplicate_headers_sql} AS physical_lines"
                ),
                F.expr("min_by(line_count, line_id) AS header_lines"),
                F.expr(
                    f"count_if(line_text = '') - {blank_headers_sql} AS empty_lines"
                ),
                F.expr("count_if(opens) AS open_lines"),
            )
            .selectExpr("*", f"{names_sql} AS header", f"{declared_sql} AS declared")
            .selectExpr(
                "*",
                f"transform({_string_array_sql(self._types)}, name -> {position_sql}) AS positions",
                "array_except(declared, header) AS omitted",
            )
        )


def filter_by_kinds(df: DataFrame, kinds: Iterable[Table]) -> DataFrame:
    """Filter rows to the given file kinds."""
    return df.filter(F.col("file_kind").isin([kind.name for kind in kinds]))


def quarantined(records: DataFrame, accept_condition: str = IS_VALID) -> DataFrame:
    """Return records that fail `accept_condition`, with their raw text, position and reason."""
    return records.filter(f"NOT ({accept_condition})").select(
        *LINE_COLUMNS, *POSITION_COLUMNS, "outcome", "reason"
    )


def _restore_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", F.col("given_name")).drop("given_name")


def _field_text_sql(column_index: int | str) -> str:
    return values.null_if_blank_sql(f"get(fields, positions[{column_index}])")


def _max_length_sql(kinds: list[Table], column: str) -> str:
    limits = {k.name: f.max_length for k in kinds for f in k.fields if f.name == column}
    if len(distinct_limits := set(limits.values())) == 1:
        return str(distinct_limits.pop() or "NULL")
    return per_kind_sql(kinds, lambda kind: str(limits.get(kind.name) or "NULL"))


def _string_array_sql(names: Iterable[str]) -> str:
    return f"array({', '.join(map(repr, names))})"
