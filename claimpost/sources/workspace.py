"""Working storage in the shared folder that ``spark.checkpoint.dir`` names.

Results that a job reads more than once are written there as Parquet. Unlike cached blocks they
outlive any executor, and they tell the planner their true size.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimpost.session import default_settings
from claimpost.sources.files import NewFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Once a result is written, its shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. The setting is optional only in local mode."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="claimpost-"))
    return context.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Return a unique directory name. Names with the same prefix sort by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:16]}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/claimpost/{make_unique_name(prefix)}"
    )


def write_and_count(
    rows: DataFrame, folder: NewFolder, partition_by: Sequence[str] = ()
) -> int:
    """Write rows as Parquet, counting them in the same pass."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        observed_df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
    return observation.get["rows"]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` until the application exits; return the result and its row count."""
    spark = rows.sparkSession
    folder = NewFolder(spark, make_unique_path(spark, "scratch"))
    folder.remove_at_exit()
    row_count = write_and_count(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder.path), row_count


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet files that are deleted when the application exits."""
    return materialize_and_count(rows)[0]


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame
) -> Iterator[tuple[DataFrame, int]]:
    """Materialize ``rows`` for a ``with`` block; yield them bound to ``spark`` with their count."""
    folder = NewFolder(spark, make_unique_path(spark, "scratch"))
    try:
        row_count = write_and_count(rows, folder)
        yield spark.read.schema(rows.schema).parquet(folder.path), row_count
    finally:
        folder.remove()
