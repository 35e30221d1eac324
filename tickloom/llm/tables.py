"""Readers for corpus tables, stored as ``<name>.parquet`` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tickloom.sources.files import FileSystemClient
from tickloom.sources.tables import table_path, estimate_task_count

# Below this many Parquet bytes per core, a table has too few row groups to keep all cores busy.
_SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it for parallelism if small. Large tables have enough input splits."""
    docs = read_corpus(spark, data_dir, "documents")
    path = table_path(data_dir, "documents")
    size_bytes = FileSystemClient(spark, path).size(path)
    n_partitions = estimate_task_count(spark, size_bytes)
    should_repartition = (
        n_partitions > 1
        and size_bytes < _SMALL_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        docs.repartition(n_partitions, xxhash64("doc_id", "text"))
        if should_repartition
        else docs
    )
