"""Tests for guarded refreshes and positional loads across all target types.

Both databases are embedded: in-memory Derby in the test JVM and an SQLite file. Neither needs a
server or a port.
"""

import sqlite3
import uuid
from datetime import date

import pytest

from claimpost.plans.letters.datasets import denial_dataset
from claimpost.plans.sync.snapshots import (
    claim_snapshot_capped_sync,
    claim_snapshot_sync,
    positional_load,
)
from claimpost.schemas import INPUT_SCHEMAS, LONG, STRING, schema_of
from claimpost.sources.catalog import CatalogTable, PublishedTable
from claimpost.sources.files import Folder
from claimpost.sources.identifiers import validate_table_name
from claimpost.sources.jdbc import Database, JdbcTable
from claimpost.sources.parquet_table import ParquetTable
from tests.support import as_multiset, make_df

EXISTING_ROWS = [("old", 1), ("old", 1), ("older", 2)]


@pytest.fixture
def parquet_table(spark, out_dir):
    return ParquetTable.ensure(
        spark, out_dir, schema_of(name=STRING, amount=LONG, note=STRING)
    )


@pytest.fixture
def catalog_table(spark):
    name = f"serving_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} (name STRING, amount BIGINT, note STRING) USING parquet"
    )
    return CatalogTable(spark, name)


@pytest.fixture
def published_table(spark, out_dir):
    schema = schema_of(name=STRING, amount=LONG, note=STRING)
    return PublishedTable.create(spark, f"serving_{uuid.uuid4().hex}", schema, out_dir)


@pytest.fixture(
    params=["parquet_table", "catalog_table", "published_table", "database_table"]
)
def target(spark, request):
    table = request.getfixturevalue(request.param)
    table.append(make_df(spark, EXISTING_ROWS, "name string, amount long"))
    return table


def read_target_rows(target):
    return as_multiset(target.read().select("name", "amount"))


def test_capped_sync_overwrites_snapshot_with_100_claims(spark, awkward_dir, out_dir):
    all_rows = as_multiset(claim_snapshot_sync(spark, awkward_dir, out_dir))
    capped_rows = as_multiset(claim_snapshot_capped_sync(spark, awkward_dir, out_dir))
    assert capped_rows.total() == 100 and capped_rows < all_rows


@pytest.mark.parametrize("moves_before_the_stop", [0, 1])
def test_replace_recovers_from_interruption_between_file_moves(
    spark, out_dir, monkeypatch, moves_before_the_stop
):
    table = ParquetTable.starting_with(spark.range(4), out_dir)
    original_move = Folder.move
    interrupt_flags = iter([False] * moves_before_the_stop + [True])

    def move_until_interrupted(folder, names, target):
        if next(interrupt_flags):
            original_move(folder, names[:1], target)
            raise KeyboardInterrupt
        original_move(folder, names, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_until_interrupted)
        table.replace(spark.range(10, 14))
    assert as_multiset(ParquetTable(spark, out_dir).read()) == as_multiset(
        spark.range(10, 14)
    )


def test_reads_input_tables_from_jdbc_or_catalog(spark, database):
    tables = {
        "claims": [(1, "C1", "P1", date(2024, 1, 1), "Ada")],
        "vehicles": [(1, "V1", 2020, "Alpha", "Van")],
        "coverages": [
            (policy, "v1", "BI", 1, 2, 3, 4, "NY") for policy in ("P1", "P2")
        ],
    }
    spark.sql("CREATE DATABASE source_system")
    for name, rows in tables.items():
        df = make_df(spark, rows, INPUT_SCHEMAS[name])
        df.write.saveAsTable(f"source_system.{name}")
        columns_ddl = df.schema.toDDL().replace("STRING", "VARCHAR(20)")
        database.execute(f"CREATE TABLE {name} ({columns_ddl})")
        JdbcTable(database, name).append(df)
    for location in (database.url, "catalog:source_system"):
        actual_df = denial_dataset(spark, location).select(
            "vehicle", "coverage_description"
        )
        assert as_multiset(actual_df) == as_multiset(
            [("2020 Alpha Van", "Coverage limits: BI 1/2, PD ")]
        )


@pytest.mark.parametrize(
    "name", ["claims", "dbo.[Open Claims]", 'serving."Claims"', "a.b.`c`"]
)
def test_valid_table_names(name):
    assert validate_table_name(name) == name


# The SQL injection payloads below are synthetic test data.
@pytest.mark.parametrize(
    "name", ["", "a b", "a;DROP TABLE b", "a--", "[a]];x", "a\n", "a.b.c.d"]
)
def test_invalid_table_names(database, name):
    with pytest.raises(ValueError, match="not a valid table name"):
        JdbcTable(database, name)


def test_jdbc_options_include_cte_parameters_and_limits(spark):
    cte = "-- (@id's\nWITH a (x) AS (SELECT ')' FROM t WHERE x = @id), [SELECT] AS (SELECT 1) "
    sql = f"{cte}SELECT :note, '@id', @@ROWCOUNT FROM a; -- done"
    # Synthetic parameter values that intentionally look like SQL.
    options = Database(spark, "jdbc:sqlserver://db.test").query_options(
        sql, {"id": "x' OR 1=1 --", "note": "@id"}
    )
    assert options["prepareQuery"] == cte.replace("= @id", "= N'x'' OR 1=1 --'")
    assert (
        options["dbtable"] == "(SELECT N'@id', '@id', @@ROWCOUNT FROM a\n) result_rows"
    )
    assert (options["queryTimeout"], options["batchsize"]) == ("180", "10000")
    with pytest.raises(ValueError, match="id is longer than 256"):
        Database(spark, "jdbc:sqlserver://db.test").query_options(
            sql, {"id": "n" * 257}
        )
