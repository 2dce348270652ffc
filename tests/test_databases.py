"""Test that extracts read a consistent snapshot and loads are atomic and exactly-once.

All databases are embedded and need no server: Derby over JDBC, and file-based SQLite and DuckDB.
"""

import sqlite3
import time
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from claimpost.cli import main
from claimpost.plans.sync.snapshots import claim_snapshot_sync
from claimpost.sources import jdbc
from claimpost.sources.catalog import CatalogTable, PublishedTable
from claimpost.sources.jdbc import JdbcTable
from claimpost.sources.tables import create_catalog_location, open_target
from tests.support import as_multiset, write_tables

# A synthetic value that resembles SQL, padded to the maximum parameter length.
NOTE = "O'Vale; @note ? -- 100% \\".ljust(256, "😀")
TYPED_ROW = (date(1900, 1, 1), Decimal("12345678901234567.89"), b"\x00\xff'", NOTE)
TYPES = ["date", "decimal(19,2)", "binary", "string"]


def count_work_tables(database):
    return database.numbers(
        "SELECT COUNT(*) FROM sys.systables WHERE tablename LIKE 'CLAIMPOST%'"
    )


def make_numbered_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=6).select(F.lit("n"), F.col("id") % 50)


def test_snapshot_evaluates_query_once_and_ignores_concurrent_writes(spark, database):
    database.execute(
        "CREATE TABLE losses (id BIGINT)", "CREATE SEQUENCE readings START WITH 0"
    )
    skewed_df = spark.range(100).select(F.greatest("id", F.lit(90)))
    JdbcTable(database, "losses").append(skewed_df)
    with database.snapshot(
        "SELECT id, NEXT VALUE FOR readings AS reading FROM losses;"
    ) as snapshot_df:
        database.execute(
            "UPDATE losses SET id = 200 - id", "DELETE FROM losses WHERE id < 105"
        )
        assert as_multiset(snapshot_df.select("id")) == as_multiset(skewed_df)
        assert as_multiset(snapshot_df.select(F.spark_partition_id())) == {
            (partition,): 25 for partition in range(4)
        }
    assert database.numbers("VALUES NEXT VALUE FOR readings") == [(100,)]
    assert count_work_tables(database) == [(0,)]


def test_task_retry_after_commit_does_not_duplicate_rows(
    spark, database_table, monkeypatch
):
    @F.arrow_udf("boolean")
    def is_first_attempt(batch: pa.Array) -> pa.Array:
        return pa.repeat(TaskContext.get().attemptNumber() == 0, len(batch))

    def record_staged_count(table, staging_table):
        staged_counts.extend(
            table.database.numbers(f"SELECT COUNT(*) FROM {staging_table}")
        )
        return original_whole_attempts(table, staging_table)

    failure_expr = F.when(
        is_first_attempt("amount") & (F.col("amount") == 45), F.raise_error("task lost")
    )
    task_marker = jdbc._running_task()
    original_whole_attempts = JdbcTable._whole_attempts
    staged_counts = []
    monkeypatch.setattr(
        jdbc, "_running_task", lambda: failure_expr.otherwise(task_marker)
    )
    monkeypatch.setattr(JdbcTable, "_whole_attempts", record_staged_count)
    # With isolation level NONE, each batch in a task is committed separately.
    autocommit_db = replace(
        database_table.database, options={"isolationLevel": "NONE"}, batch_rows=10
    )
    JdbcTable(autocommit_db, "serving").append(df := make_numbered_df(spark, 600))
    assert staged_counts[0][0] > 600 and as_multiset(
        database_table.read().drop("note")
    ) == as_multiset(df)


def counting_connection(folder):
    """Open a SQLite connection with a UDF that appends a marker to a file for each evaluated row."""

    def record_evaluation(value):
        with open(folder / "evaluated", "a") as marker_file:
            marker_file.write("|")
        return value

    connection = sqlite3.connect(folder / "source.db")
    connection.create_function("counted", 1, record_evaluation)
    return connection


def test_published_snapshot_can_be_rolled_back(spark, tmp_path):
    location = create_catalog_location(spark, "serving")
    for row_count in (1, 2, 3):
        data_dir = write_tables(
            tmp_path / str(row_count), claims=[(n,) for n in range(row_count)]
        )
        assert claim_snapshot_sync(spark, data_dir, location).count() == row_count
    table = PublishedTable(spark, f"{location.removeprefix('catalog:')}.claim_snapshot")
    assert [spark.read.parquet(path).count() for path in table.superseded_paths()] == [
        1
    ]
    for row_count in (2, 1, 0):
        assert main(["roll-back", table.name]) == 0 and table.count() == row_count
    assert main(["roll-back", table.name]) == 1


def test_partitioned_managed_and_in_place_tables_are_not_published(spark, tmp_path):
    df = spark.range(2).withColumn("part", F.col("id"))
    df.write.partitionBy("part").saveAsTable("in_parts", path=f"{tmp_path}/parts")
    df.write.saveAsTable("to_erase_from", path=f"{tmp_path}/plain")
    df.write.saveAsTable("managed")
    for name, in_place in [
        ("in_parts", False),
        ("managed", False),
        ("to_erase_from", True),
    ]:
        table = open_target(
            spark, "catalog:default", name, df.schema, in_place=in_place
        )
        assert type(table) is CatalogTable
