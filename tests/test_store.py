"""Tests for table commits and the storage of intermediate results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clientbook.sources.folders import (
    Location,
    RollingMaterializer,
    materialize,
    materialize_with_metrics,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from clientbook.sources.store import Store, Table
from tests.builders import collect_sorted_rows

NUMBERS = Table("numbers", {"id": "bigint", "note": "string"})
OTHERS = Table("others", {"id": "bigint"})


def test_unwritten_table_is_empty(store):
    assert store.read(NUMBERS).dtypes == list(NUMBERS.schema.items())
    assert store.read(NUMBERS).isEmpty()


def test_batch_commits_writes_atomically(spark, store):
    with store.batch() as batch:
        batch.append(NUMBERS, spark.range(2))
        batch.replace(OTHERS, spark.range(1))
        assert (
            batch.read(NUMBERS).count(),
            store.read(NUMBERS).count(),
            store.read(OTHERS).count(),
        ) == (2, 0, 0)
    reopened_store = Store(spark, store.root)
    assert (
        reopened_store.read(NUMBERS).count(),
        reopened_store.read(OTHERS).count(),
    ) == (2, 1)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    store.initialize(OTHERS, spark.range(2))
    store.initialize(OTHERS, spark.range(9))
    snapshot_df = store.read(OTHERS)
    with store.batch() as batch:
        batch.replace(OTHERS, snapshot_df.selectExpr("id + 10 AS id"))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(store.read(OTHERS)),
    ) == ([(0,), (1,)], [(10,), (11,)])


def test_only_new_keys_are_appended(spark, store):
    store.initialize(OTHERS, spark.range(2))
    with store.batch() as batch:
        assert collect_sorted_rows(
            batch.append_unseen(OTHERS, spark.range(3), ["id"])
        ) == [(2,)]
    assert store.read(OTHERS).count() == 3


def test_releasing_partition_removes_only_its_rows(spark, store):
    partitioned_table = Table("divided", OTHERS.schema, subfolder=("tens", "id div 10"))
    store.initialize(partitioned_table, spark.range(8, 12))
    with store.batch() as batch:
        batch.release(
            partitioned_table,
            [
                name
                for name in batch.folders(partitioned_table)
                if name.endswith("tens=0")
            ],
        )
    assert collect_sorted_rows(store.read(partitioned_table)) == [(10,), (11,)]


def test_frozen_snapshot_ignores_later_writes(spark, store):
    store.initialize(OTHERS, spark.range(2))
    snapshot = store.frozen()
    store.initialize(NUMBERS, spark.range(3))
    assert (snapshot.read(OTHERS).count(), snapshot.read(NUMBERS).count()) == (2, 0)


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.batch() as outer_batch:
        outer_batch.append(OTHERS, spark.range(5))
        with store.batch() as inner_batch:
            inner_batch.append(OTHERS, spark.range(1))
    assert store.read(OTHERS).count() == 1


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


@pytest.mark.parametrize(
    ("condition", "expected"),
    [("id < 4", (4, 6)), ("id < 0", (0, None)), ("false", (0, None))],
)
def test_materialize_reports_metrics_even_for_empty_input(spark, condition, expected):
    df = spark.range(9).distinct().filter(condition)
    materialized_df, metrics = materialize_with_metrics(
        df, rows=F.count("*"), total=F.sum("id")
    )
    assert (
        metrics.rows,
        metrics.total,
    ) == expected and materialized_df.count() == metrics.rows


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    before = scratch_folder(spark, "test")
    with scratch_scope():
        inside = scratch_folder(spark, "test")
    after = scratch_folder(spark, "test")
    assert [Location(spark, folder).exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_rolling_materializer_keeps_only_latest_result(spark):
    with scratch_scope():
        materializer = RollingMaterializer()
        first_df = materializer.store(spark.range, 3)
        second_df = materializer.store(first_df.where, "id > 0")
        files = [Location(spark, df.inputFiles()[0]) for df in (first_df, second_df)]
        assert [file.exists() for file in files] == [
            False,
            True,
        ] and second_df.count() == 2
    assert not files[1].exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=spark_context
            )
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
