"""Working directories on shared storage, so that intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local
from tickloom.sources.files import FileSystemClient

# Takes a DataFrame, a table name and optional partition columns, and returns the materialized DataFrame.
Materializer = Callable[..., DataFrame]


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/tickloom/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    Like a checkpoint, this truncates the lineage. Parquet also preserves column pruning and gives the
    planner accurate size statistics, so the table is broadcast if and only if it is small enough.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, parent: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` that uses a scratch directory under ``parent``, deleted on exit.

    Useful when a micro-batch plan uses the same shuffle twice: Spark does not reuse exchanges that read cached data.
    """
    scratch_dir = f"{parent}/scratch-{uuid.uuid4().hex}"

    def materialize_table(
        rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        rows.write.partitionBy(*partition_by).parquet(f"{scratch_dir}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(
            f"{scratch_dir}/{name}"
        )

    try:
        yield materialize_table
    finally:
        FileSystemClient(spark, scratch_dir).remove_folder(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Suitable for micro-batches, as it leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
