"""Tests for atomic FolderTable writes."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from claimpost.schemas import LONG, STRING, SchemaError, schema_of
from claimpost.sources.files import NewFolder
from claimpost.sources.folder_table import FolderTable
from claimpost.sources.workspace import materialized, get_shared_folder
from tests.support import as_multiset, make_df

SCHEMA = schema_of(key=STRING, value=LONG)


def test_append_is_atomic_and_idempotent(spark, out_dir):
    table = FolderTable.starting_with(make_df(spark, [("a", 1)], SCHEMA), out_dir)
    failing_df = spark.range(4).select(
        F.expr("if(id = 3, raise_error('lost'), id)").alias("value")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "batch-0")
    assert as_multiset(table.read()) == as_multiset([("a", 1)])

    assert table.append(make_df(spark, [("b", 2)], SCHEMA), "batch-0").row_count == 1
    assert table.append(make_df(spark, [("b", 2)], SCHEMA), "batch-0") is None
    assert as_multiset(table.read()) == as_multiset([("a", 1), ("b", 2)])


def test_reads_have_snapshot_isolation(spark, out_dir):
    table = FolderTable.starting_with(
        make_df(spark, [("a", 1)], SCHEMA), out_dir, key=["key"]
    )
    snapshot_df = table.read()
    table.upsert(snapshot_df.withColumn("value", F.lit(2)))
    table.compact()
    assert as_multiset(snapshot_df) == as_multiset([("a", 1)])
    assert as_multiset(table.read()) == as_multiset([("a", 2)])


def test_upserts_replace_and_delete_by_key_and_survive_compaction(spark, out_dir):
    initial_df = make_df(
        spark, [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4), ("e", 5)], SCHEMA
    )
    table = FolderTable.starting_with(initial_df, out_dir, key=["key"])
    table.upsert(
        make_df(spark, [("a", 6), (None, 7)], SCHEMA),
        delete=initial_df.where("value in (2, 3)"),
    )
    table.upsert(make_df(spark, [("a", 8), ("a", 8), ("b", 9)], SCHEMA), "last")
    expected = as_multiset([("a", 8), ("a", 8), ("b", 9), (None, 7), ("e", 5)])
    assert as_multiset(table.read()) == expected

    table.compact(max_writes=3)
    assert table.superseded_paths() == []
    table.compact()
    assert len(table.superseded_paths()) == 2
    assert table.upsert(initial_df, "last") is None
    assert as_multiset(table.read()) == expected


def test_compaction_does_not_rewrite_compacted_files(spark, out_dir):
    table = FolderTable.ensure(spark, out_dir, SCHEMA)
    for batch_id in range(6):
        table.append(make_df(spark, [("a", batch_id)], SCHEMA), f"batch-{batch_id}")
        table.compact(max_writes=1)
    compacted_counts = [
        spark.read.parquet(str(path)).count() for path in Path(out_dir).glob("*.merged")
    ]
    assert compacted_counts == [2, 2, 2]
    assert as_multiset(table.read()) == as_multiset(
        ("a", batch_id) for batch_id in range(6)
    )


def test_ensure_rejects_folder_with_unrelated_data(spark, out_dir):
    spark.range(1).write.parquet(out_dir)
    with pytest.raises(FileExistsError):
        FolderTable.ensure(spark, out_dir, SCHEMA)


def test_rejects_missing_tables_and_unknown_columns(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, out_dir)
    with pytest.raises(SchemaError, match="no column.* id"):
        FolderTable.ensure(spark, out_dir, SCHEMA).append(spark.range(1))


def test_new_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = MagicMock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_materialized_writes_to_shared_folder_and_cleans_up(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    with materialized(spark, spark.range(3)) as (df, row_count):
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert row_count == 3
        assert all(file.is_relative_to(shared_dir) for file in files)
    assert files and not any(file.exists() for file in files)


def test_counts_unkeyed_table_without_scan(spark, out_dir, monkeypatch):
    df = make_df(spark, [(1,), (1,), (None,)], "id long")
    table = FolderTable.ensure(spark, out_dir, df.schema)
    monkeypatch.delattr(FolderTable, "read")
    assert table.count() == 0
    for label in ("first", "first", "second"):
        table.append(df, label)
    table.compact()
    table.append(df.limit(0))
    table.append(df)
    assert table.count() == 9
