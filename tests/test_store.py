"""Tests for publishing tables atomically and overlaying them on a base dataset."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from registrum.files import HadoopFileSystem
from registrum.model import nested, relational
from registrum.model.declarations import OnDelete
from registrum.operators.deletes import find_referencing_keys
from registrum.scratch import (
    materialize,
    release,
    new_scratch_dir,
    short_lived,
    replace_materialized,
)
from registrum.sources import layouts
from registrum.sources.dataset import Dataset, open_tables
from registrum.sources.store import SchemaMismatch, Store
from tests.support import assert_tables_equal, rows


def test_failed_write_publishes_no_tables(spark, out_dir):
    Store(spark, out_dir).publish(replace={"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).selectExpr("bigint(raise_error('stop')) AS id")
    with pytest.raises(PySparkException):
        Store(spark, out_dir).publish(
            replace={"a": spark.range(5), "b": failing_df}, marks={"x": 1}
        )
    store = Store(spark, out_dir)
    assert (rows(store.read("a")), rows(store.read("b")), store.marks) == (
        [(0,)],
        [(0,)],
        {},
    )


def test_append_validates_schema_and_preserves_existing_files(spark, out_dir):
    store = Store(spark, out_dir)
    store.publish(append={"a": spark.range(2)})
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(out_dir).rglob("*.parquet")
    }
    with pytest.raises(SchemaMismatch, match="id is int, not bigint"):
        store.publish(append={"a": spark.range(1).selectExpr("int(id)")})
    store.publish(append={"a": spark.range(1)})
    assert rows(Store(spark, out_dir).read("a")) == [(0,), (0,), (1,)]
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes


def test_publish_from_stale_writer_is_rejected(spark, out_dir):
    first_writer = Store(spark, out_dir)
    stale_writer = Store(spark, out_dir)
    first_writer.publish(marks={"winner": 1})
    with pytest.raises(FileExistsError):
        stale_writer.publish(marks={"winner": 2})
    assert Store(spark, out_dir).marks == {"winner": 1}


def test_store_opens_latest_version(spark, out_dir):
    for version in range(10):
        store = Store(spark, out_dir)
        assert store.version == version
        store.publish()


def test_reset_clears_store_without_breaking_open_readers(spark, out_dir):
    store = Store(spark, out_dir)
    snapshot_df = store.publish(replace={"a": spark.range(1)}, marks={"x": 1})["a"]
    store.publish(reset=True)
    assert (Store(spark, out_dir).names, store.marks, rows(snapshot_df)) == (
        [],
        {},
        [(0,)],
    )


def test_changes_overlay_base_dataset_in_both_layouts(spark, export, out_dir):
    base_dir = export(course=[{"prereq_course_ids": [2]}, {}, {}])
    dataset = Dataset.for_change(spark, base_dir, out_dir)
    dataset.publish(
        append={"course_prereq": spark.sql("SELECT 1 course_id, 3 prereq_course_id")}
    )

    updated = open_tables(spark, out_dir)
    assert rows(updated["course_prereq"]) == [(1, 2), (1, 3)]
    assert updated.nested("course").filter(
        "course_id = 1"
    ).first().prereq_course_ids == [2, 3]
    assert rows(open_tables(spark, base_dir)["course_prereq"]) == [(1, 2)]
    with pytest.raises(ValueError, match="read-only"):
        Dataset.for_change(spark, base_dir, base_dir)
    with pytest.raises(ValueError, match="holds changes to"):
        Dataset.for_change(spark, export(), out_dir)


@pytest.mark.parametrize("name", layouts.NESTED_TABLE_BY_FLAT)
def test_nest_and_flatten_round_trip_preserves_rows(spark, untidy_dir, name):
    tables = open_tables(spark, untidy_dir)
    flattened_df = layouts.flatten(
        name, lambda parent: layouts.nest(parent, tables.__getitem__)
    )
    assert_tables_equal(flattened_df.toArrow(), tables[name].toArrow())


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_its_own_dirs(spark):
    outer_df = materialize(spark.range(1))
    with short_lived(spark):
        temp_files = materialize(outer_df).inputFiles()
    assert temp_files and not any(
        HadoopFileSystem(spark, file).exists(file) for file in temp_files
    )
    assert rows(outer_df) == [(0,)]


def test_only_materialized_dataframes_are_released(spark, out_dir):
    spark.range(1).write.parquet(out_dir)
    source_df = spark.read.parquet(out_dir)
    first_df = replace_materialized(source_df, source_df)
    files = first_df.inputFiles()
    second_df = replace_materialized(first_df, first_df)
    release(second_df.filter("true"))
    assert files and not any(
        HadoopFileSystem(spark, file).exists(file) for file in files
    )
    assert rows(source_df) == rows(second_df) == [(0,)]


def test_open_tables_preserves_session_config(spark, export):
    session = spark.newSession()
    original_conf = dict(session.conf.getAll)
    open_tables(session, export())
    assert dict(session.conf.getAll) == original_conf


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_model_is_topologically_sorted_and_cascades_are_unrestricted():
    names = list(relational.TABLES)
    assert (len(names), len(nested.TABLES)) == (23, 11)
    for table in relational.TABLES.values():
        assert all(
            names.index(key.parent) < names.index(table.name)
            for key in table.foreign_keys
        )
        for child, _ in find_referencing_keys(table, OnDelete.CASCADE):
            assert not list(find_referencing_keys(child, OnDelete.RESTRICT))


def test_retained_result_is_released_by_enclosing_scope(spark):
    def has_files(df) -> bool:
        return any(
            HadoopFileSystem(spark, file).exists(file) for file in df.inputFiles()
        )

    with short_lived(spark):
        with short_lived(spark) as retain:
            temp_df = materialize(spark.range(1))
            retained_df = retain(materialize(spark.range(2)))
        assert (has_files(temp_df), has_files(retained_df)) == (False, True)
    assert not has_files(retained_df)


def test_staged_partitions_are_published_independently(spark, out_dir):
    store = Store(spark, out_dir)
    staged = store.stage_parts(
        "t", spark.range(4).selectExpr("id", "id % 2 AS n"), "n", range(3)
    )
    store.publish(append={"t": staged[2]})
    assert rows(store.read("t")) == [] and rows(
        store.preview({"t": staged[0]}).read("t")
    )
    store.publish(append={"t": staged[1]})
    assert rows(Store(spark, out_dir).read("t")) == [(1,), (3,)]
