"""Readers for the input tables, stored as ``<name>.parquet`` files or directories in one data directory."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.epoch import floor_to
from tickloom.sources.files import FileSystemClient
from tickloom.sources.versioned import VersionedTable

TABLE_SCHEMAS = {
    "raw_frames": schemas.RAW_FRAMES_SCHEMA,
    "trade_records": schemas.TRADE_RECORDS_SCHEMA,
    "trades": schemas.TRADES_SCHEMA,
    "metric_writes": schemas.METRIC_WRITES_SCHEMA,
    "polls": schemas.POLLS_SCHEMA,
    "clock_probes": schemas.CLOCK_PROBES_SCHEMA,
    "markets": schemas.MARKETS_SCHEMA,
    "run_trades": schemas.RUN_TRADES_SCHEMA,
    "run_stores": schemas.RUN_STORES_SCHEMA,
}

MESSAGE_TABLES = ("raw_frames", "trade_records")

# Spark's minimum file split size, and the minimum input size that justifies the overhead of a task.
_MIN_BYTES_PER_SPLIT = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_MESSAGES_PER_RUN = 500


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def open_archive(spark: SparkSession, path: str) -> VersionedTable:
    """Open the trade archive at ``path``, maintained by the jobs in :mod:`tickloom.jobs.archive`."""
    return VersionedTable(
        spark, path, schemas.ARCHIVE_SCHEMA, schemas.ARCHIVE_PARTITION_COLUMNS
    )


def read_with_partitions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like :func:`read_table`, but include its partition columns to allow partition pruning."""
    path = table_path(data_dir, name)
    if name == "trades" and (archive := open_archive(spark, path)).exists():
        return archive.read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from :data:`TABLE_SCHEMAS`. ``trades`` may be plain Parquet or an archive."""
    return read_with_partitions(spark, data_dir, name).select(
        *TABLE_SCHEMAS[name].names
    )


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON messages, partitioned for parallel parsing."""
    return spread(read_table(spark, data_dir, name), table_path(data_dir, name))


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the number of tasks for ``size_bytes`` of Parquet, capped at the default parallelism."""
    return max(
        1, min(spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK)
    )


def spread(messages: DataFrame, path: str) -> DataFrame:
    """Repartition frames or records across cores if the files at ``path`` are too small to be split.

    Parsing a message costs far more than shuffling it. Large tables already have enough splits and are unchanged.
    Messages are partitioned in chunks of consecutive positions. This avoids key skew and keeps adjacent messages
    together, so they can still be partially aggregated before the next shuffle.
    """
    spark = messages.sparkSession
    size_bytes = FileSystemClient(spark, path).size(path)
    num_tasks = estimate_task_count(spark, size_bytes)
    num_splits = ceil(size_bytes / _MIN_BYTES_PER_SPLIT)
    if not num_tasks >= 2 * num_splits > 0:
        return messages
    if "frame_id" in messages.columns:
        return messages.repartition(num_tasks, floor_to("frame_id", _MESSAGES_PER_RUN))
    return messages.repartition(
        num_tasks, "partition_no", floor_to("record_offset", _MESSAGES_PER_RUN)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or the existing and future Parquet files in a directory."""
    fs = FileSystemClient(spark, path)
    if not fs.exists(path):
        fs.make_folder(path)
    elif fs.is_file(path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**options).parquet(path)
