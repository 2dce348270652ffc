"""Parquet streaming sources for input tables and for data staged between pipeline steps."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimpost.schemas import conform_to_schema
from claimpost.sources.files import Folder
from claimpost.sources.tables import Location, MappedSource, read_table, table_path

BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
ALL_FILES = 2**31 - 1

# Small enough that each batch of a large table is still distributed across many tasks.
_MAX_ROWS_PER_FILE = 250_000

# By default Spark ignores files a week older than the newest one, which could skip restored files.
_UNLIMITED_FILE_AGE = "36500000d"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, reading each once regardless of age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


class StagingFolder:
    """A plain Parquet directory that stages rows for a streaming query.

    A restarted writer may append the same rows again, so the query must tolerate duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._schema = schema.toNullable()
        self.folder = Folder(spark, path)
        self.folder.create()

    def append(self, df: DataFrame) -> None:
        conform_to_schema(df, self._schema).write.mode("append").parquet(
            self.folder.path
        )

    def is_new(self) -> bool:
        return not self.read().inputFiles()

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self.folder.path)

    def stream(self) -> DataFrame:
        """Stream the staged rows. Each micro-batch reads all files pending when it starts."""
        return read_stream(self._spark, self.folder.path, self._schema, ALL_FILES)


def backfill_stream(
    spark: SparkSession,
    data_dir: Location,
    name: str,
    work_dir: str,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream a stored table in several micro-batches to backfill a streaming job.

    A directory is streamed in place, so later runs read only new files. A single file is first
    split into several files under ``work_dir``, and is split again whenever it has changed.
    """
    if isinstance(data_dir, MappedSource):
        if name in data_dir.tables:
            raise ValueError(
                f"{name} is streamed from files, which must have the declared names"
            )
        data_dir = data_dir.location
    df = read_table(spark, data_dir, name)
    folder = Folder(spark, table_path(str(data_dir), name))
    if folder.is_file():
        folder = Folder(spark, f"{work_dir}/inbox/{name}")
        _cut(df, folder, num_batches)
        df = spark.read.schema(df.schema).parquet(folder.path)
    files_per_batch = min(
        math.ceil(len(df.inputFiles()) / num_batches), MAX_FILES_PER_BATCH
    )
    return read_stream(spark, folder.path, df.schema, max(files_per_batch, 1))


def _cut(df: DataFrame, out_dir: Folder, num_batches: int) -> None:
    modified_at = F.max(F.unix_millis("_metadata.file_modification_time"))
    row_count, version = df.agg(F.count("*"), modified_at).first()
    marker = f"_CUT-{version}-{row_count}"
    if not out_dir.contains(marker):
        rows_per_file = min(math.ceil(row_count / num_batches), _MAX_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            out_dir.path
        )
        out_dir.write_text(marker)
