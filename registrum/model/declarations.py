"""Types and helpers for declaring table schemas and constraints.

Predicates are Spark SQL strings, so declarations can be imported without a SparkSession.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

ID = "bigint"
SMALL = "smallint"
MONEY = "decimal(10,2)"
TEXT = "string"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"

# Placeholder for the job's as-of timestamp in defaults and bounds.
NOW = "{as_of}"


class OnDelete(Enum):
    """Referential action applied to a child row when its parent row is deleted."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set_null"


@dataclass(frozen=True)
class Field:
    """A column or nested struct field.

    `required_if` is the predicate under which null is a violation, and `bounds` is the right-hand
    side of a comparison that values must satisfy. A field with `members` is a struct. A
    `repeated` field is an array whose elements must be unique on the `distinct_by` members.
    A `carried` field is passed through from the source and is not part of the stored schema.
    """

    name: str
    type: str = ""
    max_length: int | None = None
    required_if: str | None = None
    labels: tuple[str, ...] = ()
    bounds: str | None = None
    default: str | None = None
    members: tuple[Field, ...] = ()
    repeated: bool = False
    distinct_by: tuple[str, ...] = ()
    carried: bool = False

    @property
    def sql_type(self) -> str:
        members_ddl = ",".join(
            f"{member.name}:{member.sql_type}" for member in self.members
        )
        element_type = f"struct<{members_ddl}>" if members_ddl else self.type
        return f"array<{element_type}>" if self.repeated else element_type


def required(
    name: str, data_type: str, max_length: int | None = None, **options
) -> Field:
    """Create a non-nullable field."""
    return Field(name, data_type, max_length, required_if="true", **options)


@dataclass(frozen=True)
class Unique:
    """A unique constraint. Keys containing a null are never treated as duplicates.

    `where` limits the constraint to matching rows. With `each`, the columns are fields of that
    array's elements. With `held_by`, the values come from that relational table, which a struct
    may only partially represent.
    """

    subject: str
    columns: tuple[str, ...]
    where: str | None = None
    each: str | None = None
    held_by: str | None = None


def unique(*columns: str, where: str | None = None) -> Unique:
    """Create a unique constraint named after its first column."""
    return Unique(columns[0], columns, where)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key to the primary key of `parent`. Keys containing a null are not checked.

    With `each`, the single column is an array and every element must match. `target` overrides
    the referenced parent columns. An `implied` key is satisfied whenever the other keys are.
    """

    subject: str
    columns: tuple[str, ...]
    parent: str
    on_delete: OnDelete = OnDelete.RESTRICT
    each: bool = False
    target: tuple[str, ...] = ()
    implied: bool = False


def foreign_key_to(
    column: str, parent: str, on_delete: OnDelete = OnDelete.RESTRICT
) -> ForeignKey:
    """Create a single-column foreign key named after its column."""
    return ForeignKey(column, (column,), parent, on_delete)


@dataclass(frozen=True)
class CrossColumnCheck:
    """A multi-column check constraint, defined by named violation predicates."""

    subject: str
    faults: dict[str, str]


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    `at_least_once` marks feeds that may contain exact duplicate rows. `serial` is a surrogate key
    assigned when rows are stored in a standalone table rather than nested in a parent.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    uniques: tuple[Unique, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    cross_checks: tuple[CrossColumnCheck, ...] = ()
    at_least_once: bool = False
    key_is_enforced: bool = False
    serial: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    @property
    def column_types(self) -> dict[str, str]:
        """SQL types of the columns the stored table must have, keyed by column name."""
        return {
            field.name: field.sql_type for field in self.fields if not field.carried
        }

    @property
    def carried(self) -> list[str]:
        return [field.name for field in self.fields if field.carried]

    @property
    def identity(self) -> str | None:
        """The identity column, if any. Its value is generated when omitted on insert."""
        is_foreign_key = any(fk.columns == self.key for fk in self.foreign_keys)
        first = self.fields[0]
        is_identity = (
            self.key == (first.name,) and first.type == ID and not is_foreign_key
        )
        return first.name if is_identity else None

    @property
    def primary_key(self) -> Unique:
        return Unique("primary_key", self.key)

    @property
    def unique_keys(self) -> tuple[Unique, ...]:
        """Unique keys to validate, including the primary key unless the source enforces it."""
        return (
            self.uniques if self.key_is_enforced else (self.primary_key, *self.uniques)
        )


def index_by_name(*tables: Table) -> dict[str, Table]:
    """Index tables by name, preserving their order."""
    return {table.name: table for table in tables}
