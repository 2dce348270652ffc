"""Test helpers for building input tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimpost.schemas import INPUT_SCHEMAS
from claimpost.statements import get_statement


def write_input_file(path, table_name, rows):
    """Write an input table to Parquet. Each row is a tuple of the table's leading columns."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, INPUT_SCHEMAS[table_name]), path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_input_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_statement(data_dir, name):
    """Run one of the library's SQL statements and return its rows as dicts."""
    columns, rows = run_sql(data_dir, get_statement(name))
    return [dict(zip(columns, row)) for row in rows]


def as_multiset(rows):
    """Convert rows or a DataFrame to a Counter for order-independent comparison."""

    def normalize(value):
        if isinstance(value, list):
            return tuple(value)
        return round(value, 9) if isinstance(value, float) else value

    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(normalize, row)) for row in rows)


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert as_multiset(df) == as_multiset(rows)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def get_planned_broadcasts(df):
    """Return each planned broadcast hash join's build-side column names, excluding fingerprints."""
    broadcasts = []
    nodes = [df._jdf.queryExecution().sparkPlan()]
    while nodes:
        node = nodes.pop()
        children = node.children()
        nodes.extend(children.apply(index) for index in range(children.size()))
        if node.nodeName() == "BroadcastHashJoin":
            build_side = (
                node.left()
                if node.buildSide().toString() == "BuildLeft"
                else node.right()
            )
            names = [
                name
                for name in build_side.schema().fieldNames()
                if "fingerprint" not in name
            ]
            broadcasts.append({name.removeprefix("_right_") for name in names})
    return broadcasts


def record_scans(monkeypatch):
    """Return a list that records the Parquet directory or file names scanned by Parquet writes."""
    scans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in (leaves.apply(index) for index in range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                roots = leaf.relation().location().rootPaths()
                scans.extend(
                    roots.apply(index).getName() for index in range(roots.size())
                )
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return scans


def file_bytes_read(spark):
    """Return the total bytes this process has read from files; see the ``counted_reads`` fixture."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def least_connected(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_df(spark, rows, schema):
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def _to_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
