"""Path-based Spark bucketed tables that do not require a persistent catalog.

Joins on the bucket key avoid a shuffle. Filters on a few keys benefit from bucket pruning and,
because the files are sorted, read roughly one row group per key.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.sources.files import Folder

ROWS_PER_BUCKET = 4_000_000
# Spark's upper limit on the number of buckets.
MAX_BUCKETS = 100_000

# Target number of row groups per bucket, and minimum number of rows per row group.
_ROW_GROUPS, _MIN_GROUP_ROWS = 64, 500
_BUCKET_SPEC_FILE = "_buckets.json"


def compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return a bucket count that keeps tasks reasonably sized, with at least one per core."""
    num_buckets = max(
        math.ceil(row_count / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    return min(num_buckets, MAX_BUCKETS)


def write_bucketed(df: DataFrame, path: str, key: str, row_count: int) -> None:
    """Write ``df`` to a new folder, bucketed and sorted by ``key``.

    ``row_count`` is an estimate used for sizing. Skewed buckets are written by multiple tasks.
    """
    spark = df.sparkSession
    num_buckets = compute_bucket_count(spark, row_count)
    rows_per_group = max(row_count // num_buckets // _ROW_GROUPS, _MIN_GROUP_ROWS)
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        # For IN lists of more than ten keys, Parquet prunes by Bloom filter instead of sort order.
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": rows_per_group,
        f"parquet.bloom.filter.fpp#{key}": 0.0001,
    }
    bucket_id = F.pmod(F.hash(key), F.lit(num_buckets))
    rebalanced_df = (
        df.withColumn("_bucket", bucket_id).hint("rebalance", "_bucket").drop("_bucket")
    )
    with _temp_table_name(spark) as table_name:
        writer = (
            rebalanced_df.write.bucketBy(num_buckets, key)
            .sortBy(key)
            .options(**options)
        )
        writer.saveAsTable(
            table_name, "parquet", path=Folder(spark, path).qualified_path
        )
    bucket_spec = {
        "columns": df.schema.toNullable().toDDL(),
        "key": key,
        "buckets": num_buckets,
    }
    Folder(spark, path).write_json(_BUCKET_SPEC_FILE, bucket_spec)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_bucketed``, exposing its bucket spec to the query planner."""
    folder = Folder(spark, path)
    ddl = (
        "CREATE TABLE {name} ({columns}) USING parquet"
        " CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION :path"
    )
    with _temp_table_name(spark) as table_name:
        bucket_spec = folder.read_json(_BUCKET_SPEC_FILE)
        spark.sql(
            ddl.format(name=table_name, **bucket_spec), {"path": folder.qualified_path}
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Dropping an external table does not affect its files or existing DataFrames.
    """
    table_name = f"claimpost_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
