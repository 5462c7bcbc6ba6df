"""An output directory with atomic commits across multiple Parquet tables.

Data is always written to new subdirectories and becomes visible when a versioned manifest
listing each table's subdirectories is committed. Nothing is overwritten or deleted, so a job that
fails midway leaves the previous snapshot readable, and an append never rewrites existing rows.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from copy import copy
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from registrum.files import HadoopFileSystem
from registrum.scratch import NO_SUCCESS_MARKER_OPTIONS, new_scratch_dir
from registrum.session import run_concurrently

MANIFEST_DIR = "_published"


class SchemaMismatch(ValueError):
    """The data's columns or types do not match the table's declared schema."""


class StagedWrite(NamedTuple):
    """Data that has been written but not yet committed."""

    folder: str
    rows: DataFrame


Writes = Mapping[str, DataFrame | StagedWrite]


class Store:
    """A snapshot of a directory's tables, as of when this instance was opened or last committed.

    `root` defaults to a new directory under the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        root = str(root or new_scratch_dir(spark, "output"))
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.absolute(root)
        self.version = self._latest_version()
        self._tables: dict[str, dict] = {}
        self.marks: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(self._files.read_text(self._manifest(self.version)))
            self._tables = manifest["tables"]
            self.marks = manifest["marks"]

    @classmethod
    def apart_from(
        cls, spark: SparkSession, root: str | None, data_dir: str
    ) -> "Store":
        """Open an output store, raising if its root is the input directory `data_dir`."""
        store = cls(spark, root)
        if store.root == HadoopFileSystem(spark, str(data_dir)).absolute(str(data_dir)):
            raise ValueError(f"{data_dir} is the input; name another output folder")
        return store

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, or an empty list if it was never published."""
        folders = self._tables[name]["folders"] if name in self else []
        return [f"{self.root}/{folder}" for folder in folders]

    def columns(self, name: str) -> dict[str, str]:
        """Return a table's published schema as a mapping of column name to type."""
        return self._tables[name]["columns"]

    def writes(self, name: str) -> int:
        """Return the number of writes to a table, counting from its last replacement."""
        return self._tables[name].get("writes", 1)

    def read(self, name: str, last_n_folders: int = 0) -> DataFrame:
        """Read a table, or only its `last_n_folders` most recent directories if nonzero."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        schema = ", ".join(f"`{c}` {dtype}" for c, dtype in self.columns(name).items())
        return self.spark.read.schema(schema).parquet(
            *self.folders(name)[-last_n_folders:]
        )

    def stage(self, name: str, data: DataFrame | StagedWrite) -> StagedWrite:
        """Write data for a table without committing it."""
        if isinstance(data, StagedWrite):
            return data
        folder = self.fresh_folder(name)
        data.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(f"{self.root}/{folder}")
        return self._staged(folder, data.schema)

    def stage_parts(
        self, name: str, df: DataFrame, column: str, values: Iterable[int]
    ) -> dict[int, StagedWrite]:
        """Stage `df` in one pass, partitioned by `column`, so partitions can be published separately."""
        folder = self.fresh_folder(name)
        schema = df.drop(column).schema
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.root}/{folder}", partitionBy=column
        )
        partition_dirs = {value: f"{folder}/{column}={value}" for value in values}
        for path in partition_dirs.values():
            self._files.make_folder(f"{self.root}/{path}")
        return {
            value: self._staged(path, schema) for value, path in partition_dirs.items()
        }

    def fresh_folder(self, name: str) -> str:
        """Generate a unique subdirectory path, invisible to readers until a manifest lists it."""
        return f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def stage_all(self, writes: Writes) -> dict[str, StagedWrite]:
        """Write multiple tables concurrently without committing them."""
        staged = list(
            run_concurrently(
                self.spark, lambda write: self.stage(*write), writes.items()
            )
        )
        return dict(zip(writes, staged))

    def publish(
        self,
        *,
        replace: Writes | None = None,
        append: Writes | None = None,
        marks: Mapping[str, Any] | None = None,
        reset: bool = False,
    ) -> dict[str, DataFrame]:
        """Atomically replace some tables and append to others; return the newly written rows.

        `marks` is metadata saved in the same commit, such as a completed stage. `reset` drops all
        existing tables and marks from the manifest. Fails if another writer committed first.
        """
        replace, append = replace or {}, append or {}
        tables = {} if reset else dict(self._tables)
        for name in append.keys() & tables.keys():
            df = (
                append[name].rows
                if isinstance(append[name], StagedWrite)
                else append[name]
            )
            check_columns(name, dict(df.dtypes), tables[name]["columns"])

        staged = self.stage_all({**replace, **append})
        for name, write in staged.items():
            if name in append and name in tables:
                folders = [*tables[name]["folders"], write.folder]
                tables[name] = {
                    **tables[name],
                    "folders": folders,
                    "writes": self.writes(name) + 1,
                }
            else:
                tables[name] = _manifest_entry(write)

        self._commit(tables, {**({} if reset else self.marks), **(marks or {})})
        return {name: write.rows for name, write in staged.items()}

    def preview(self, staged: Mapping[str, StagedWrite]) -> "Store":
        """Return a view of the store with only the staged tables, for validation before commit."""
        snapshot = copy(self)
        snapshot._tables, snapshot.marks = {
            name: _manifest_entry(write) for name, write in staged.items()
        }, {}
        return snapshot

    def compact(
        self, name: str, last_n_folders: int, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact a table's `last_n_folders` most recent directories into one using `merge`."""
        merged = self.stage(name, merge(self.read(name, last_n_folders)))
        folders = [*self._tables[name]["folders"][:-last_n_folders], merged.folder]
        self._commit(
            {**self._tables, name: {**self._tables[name], "folders": folders}},
            self.marks,
        )

    def _staged(self, folder: str, schema: StructType) -> StagedWrite:
        return StagedWrite(
            folder, self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
        )

    def _commit(self, tables: dict[str, dict], marks: dict[str, Any]) -> None:
        manifest = json.dumps({"tables": tables, "marks": marks}, indent=1)
        self._files.create(self._manifest(self.version + 1), manifest.encode())
        self.version, self._tables, self.marks = self.version + 1, tables, marks

    def _manifest(self, version: int) -> str:
        return f"{self.root}/{MANIFEST_DIR}/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no file listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _manifest_entry(staged: StagedWrite) -> dict:
    return {"columns": dict(staged.rows.dtypes), "folders": [staged.folder]}


def check_columns(
    name: str, actual: Mapping[str, str], expected: Mapping[str, str]
) -> None:
    """Raise `SchemaMismatch` if column names or types differ, ignoring column order."""
    differences = [
        f"{column} is {actual.get(column, 'missing')}, not {expected.get(column, 'declared')}"
        for column in {**expected, **actual}
        if actual.get(column) != expected.get(column)
    ]
    if differences:
        raise SchemaMismatch(f"{name}: {'; '.join(differences)}")
