"""Unified access to the provider's tables, regardless of storage location or layout."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.files import HadoopFileSystem
from registrum.model import nested, relational
from registrum.model.declarations import Table
from registrum.operators.frames import create_literal_df
from registrum.operators.mutations import conform_to_table
from registrum.operators.ranking import with_global_row_number
from registrum.sources import layouts
from registrum.sources.store import Store, Writes, check_columns

log = logging.getLogger(__name__)

KEY_COUNTER = "key_counter"
_BASE = "base"


class Change(TypedDict, total=False):
    """Keyword arguments for `Dataset.publish`, used to prepare changes before publishing."""

    replace: Writes
    append: Mapping[str, DataFrame]
    report: Mapping[str, DataFrame]
    marks: dict[str, Any]


class Export:
    """A read-only folder of `<table>.parquet` files or folders in the nested layout."""

    # Whether child rows are stored in separate tables with their own IDs.
    is_flat = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a relational table by name."""
        if name == "program" and not self._has(name):
            program_ids = self["program_course"].select("program_id").distinct()
            return conform_to_table(relational.PROGRAM, program_ids)
        return layouts.flatten(name, self.nested)

    def nested(self, name: str) -> DataFrame:
        """Return a nested table, or an empty DataFrame if it is optional and missing."""
        if name in nested.OPTIONAL_TABLES and not self._has(name):
            return _create_empty_df(self.spark, nested.EXPORT_TABLES[name])
        return self._read(nested.EXPORT_TABLES[name])

    def is_nested(self, name: str) -> bool:
        """Return whether a nested table is read directly rather than built from flat tables."""
        return not self.is_flat

    def is_embedded(self, name: str) -> bool:
        """Return whether a relational child table is stored only within its parent's rows."""
        return not self.is_flat

    def check_schema(self, name: str) -> None:
        """Raise `SchemaMismatch` if a relational table's files differ from the declared schema."""
        source_table = nested.EXPORT_TABLES[
            layouts.NESTED_TABLE_BY_FLAT.get(name, name)
        ]
        if source_table.name in nested.TABLES:
            _check_file_schema(self.spark, source_table, self._path(source_table.name))

    @property
    def has_delivery(self) -> bool:
        """Whether the export includes a CSV delivery as a `csv_line` table."""
        return self._has(nested.CSV_LINE.name)

    def _read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, memoized so its files are listed only once."""
        if table.name not in self._opened:
            reader = self.spark.read.schema(table.schema)
            self._opened[table.name] = reader.parquet(self._path(table.name))
        return self._opened[table.name]

    def _has(self, name: str) -> bool:
        return HadoopFileSystem(self.spark, self.folder).exists(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


class FlatExport(Export):
    """A read-only folder with a `<table>.parquet` for each of the 23 relational tables."""

    is_flat = True

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(relational.TABLES[name])

    def nested(self, name: str) -> DataFrame:
        if name in layouts.FLAT_TABLES_BY_NESTED or name in relational.TABLES:
            return layouts.nest(name, self.__getitem__)
        return super().nested(name)

    def check_schema(self, name: str) -> None:
        _check_file_schema(self.spark, relational.TABLES[name], self._path(name))


class Dataset:
    """Tables published to a store, overlaid on a read-only base dataset.

    A table is read from the store if it has been published there, and from the base otherwise.
    Jobs that share an output folder see each other's changes, and the base is never modified.
    """

    def __init__(self, store: Store, base_dir: str | None = None):
        self.spark = store.spark
        self.store = store
        self._base_dir = base_dir or store.marks.get(_BASE)
        self._base = open_tables(self.spark, self._base_dir) if self._base_dir else None

    @classmethod
    def for_change(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> Dataset:
        """Open `data_dir` for a job that publishes to `out_dir`, which may be the same store."""
        target = Store(spark, out_dir)
        source = Store(spark, data_dir)
        if target.root == source.root:
            if not target.version:
                raise ValueError(f"{data_dir} is read-only; name another output folder")
            return cls(target)
        if target.marks.get(_BASE, source.root) != source.root:
            raise ValueError(
                f"{out_dir} holds changes to {target.marks[_BASE]}, not to {data_dir}"
            )
        return cls(target, source.root)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a relational table by name, or an empty DataFrame if it does not exist."""
        if name in self.store:
            return conform_to_table(relational.TABLES[name], self.store.read(name))
        return (
            self._base[name]
            if self._base
            else _create_empty_df(self.spark, relational.TABLES[name])
        )

    def nested(self, name: str) -> DataFrame:
        """Return a nested table from the base with any published changes applied."""
        if self._base is None:
            return layouts.nest(name, self.__getitem__)
        base_df = self._base.nested(name)
        changed_tables = self._changed_parts(name)
        return (
            layouts.nest(name, self.__getitem__, base_df, changed_tables)
            if changed_tables
            else base_df
        )

    def is_nested(self, name: str) -> bool:
        """Return whether a nested table is read directly rather than built from flat tables."""
        return not (self.is_flat or self._changed_parts(name)) and self._base.is_nested(
            name
        )

    def is_embedded(self, name: str) -> bool:
        """Return whether a relational child table is stored only within its parent's rows."""
        return not (self.is_flat or name in self.store) and self._base.is_embedded(name)

    def check_schema(self, name: str) -> None:
        """Raise `SchemaMismatch` if a relational table's files differ from the declared schema."""
        for folder in self.store.folders(name):
            _check_file_schema(self.spark, relational.TABLES[name], folder)
        if self._base and name not in self.store:
            self._base.check_schema(name)

    @property
    def is_flat(self) -> bool:
        """Whether child rows are stored in separate tables with their own IDs."""
        return self._base is None or self._base.is_flat

    @property
    def has_delivery(self) -> bool:
        """Whether the base includes a CSV delivery as a `csv_line` table."""
        return self._base is not None and self._base.has_delivery

    def next_id(self, name: str) -> int:
        """Return the next ID above the table's current maximum and any stored high-water mark."""
        if not self._base and name not in self.store:
            return 1
        table = relational.TABLES[name]
        used_ids = self[name].select(table.serial or table.key[0])
        if KEY_COUNTER in self.store and not table.serial:
            counter_name = layouts.NESTED_TABLE_BY_FLAT.get(name, name)
            counter = self.store.read(KEY_COUNTER).filter(
                F.col("table_name") == counter_name
            )
            used_ids = used_ids.union(counter.select("max_id"))
        max_id = used_ids.toDF("id").agg(F.max("id")).first()[0]
        return 1 if max_id is None else max_id + 1

    def publish(
        self,
        *,
        replace: Writes | None = None,
        append: Mapping[str, DataFrame] | None = None,
        report: Mapping[str, DataFrame] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> dict[str, DataFrame]:
        """Publish changes in one commit and return the replaced tables and reports as written.

        `append` adds rows to relational tables; the first append to a table also copies its
        base rows. `report` tables list rows that need attention and log a warning if non-empty.
        """
        replace, report = dict(replace or {}), report or {}
        appends = {
            name: self._addition(name, df) for name, df in (append or {}).items()
        }
        marks = {**({_BASE: self._base_dir} if self._base else {}), **(marks or {})}
        written = self.store.publish(
            replace=replace | dict(report), append=appends, marks=marks
        )
        for name in report:
            if count := written[name].count():
                log.warning(
                    "%s: %d rows, in %s", name, count, self.store.folders(name)[0]
                )
        return {name: written[name] for name in (*replace, *report)}

    def _addition(self, name: str, df: DataFrame) -> DataFrame:
        """Conform new rows to the stored schema, assigning child row IDs in the flat layout."""
        table = relational.TABLES[name]
        df = conform_to_table(table, df)
        if table.serial and self.is_flat:
            sort_columns = sorted(
                df.drop(table.serial).columns, key=lambda column: column != "grade_id"
            )
            df = with_global_row_number(
                df, sort_columns, table.serial, self.next_id(name)
            )
        if name in self.store:
            return df.drop(
                *(c for c in table.carried if c not in self.store.columns(name))
            )
        return self[name].unionByName(df) if self._base else df.drop(*table.carried)

    def _changed_parts(self, name: str) -> list[str]:
        return [
            flat_name
            for flat_name in layouts.FLAT_TABLES_BY_NESTED.get(name, (name,))
            if flat_name in self.store
        ]


Tables = Export | Dataset


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open an export, or the output folder of a load or another job, for reading."""
    store = Store(spark, data_dir)
    if store.version:
        return Dataset(store)
    is_flat = HadoopFileSystem(spark, store.root).exists(
        f"{store.root}/{relational.ACCOUNT.name}.parquet"
    )
    return (FlatExport if is_flat else Export)(spark, store.root)


def register_views(tables: Tables) -> None:
    """Register each relational table as a temporary view of the same name."""
    for name in relational.TABLES:
        tables[name].createOrReplaceTempView(name)


def _check_file_schema(spark: SparkSession, table: Table, path: str) -> None:
    stored_df = spark.read.parquet(path, mergeSchema=True).drop(*table.carried)
    check_columns(table.name, dict(stored_df.dtypes), table.column_types)


def _create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    return create_literal_df(spark, [], table.schema).limit(0)
