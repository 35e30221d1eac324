"""Replay historical data through a streaming job to backfill its output or test it before going live."""

from collections.abc import Iterator, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, when

from tickloom.session import disk_state_conf
from tickloom.sources.files import FileSystemClient
from tickloom.sources.tables import (
    MESSAGE_TABLES,
    TABLE_SCHEMAS,
    read_table,
    spread,
    stream_parquet,
    table_path,
)
from tickloom.streaming.runner import SHUFFLE_PARTITIONS_KEY, Streams
from tickloom.workspace import materialize, new_work_dir

# Compressed input bytes per task in each chunk.
_BYTES_PER_TASK = 64 << 20

# Tracking the RocksDB state row count costs a lookup per write, and the metric is not monitored during a replay.
_NO_STATE_ROW_COUNT_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

# Each chunk is a subdirectory of the inbox.
INBOX_OPTIONS = {"recursiveFileLookup": "true"}


class Replay:
    """A single replay of a table, with its own working directory for checkpoints, state and output.

    Rows are delivered to the job unchanged, in chunks. The job is stopped and restarted between chunks.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: str):
        self.spark = spark
        self.source = table_path(data_dir, table)
        self.schema = TABLE_SCHEMAS[table]
        self._holds_messages = table in MESSAGE_TABLES
        self.rows = self._for_parsing(read_table(spark, data_dir, table))
        self.work_dir = new_work_dir(spark, f"replay-{table}")
        self.inbox = self.path("inbox")
        self._files = FileSystemClient(spark, self.work_dir)
        self._tasks = spark.sparkContext.defaultParallelism
        self._bytes = FileSystemClient(spark, self.source).size(self.source)

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def streams(
        self, interval: str | None = None, relaxed_interval: str | None = None
    ) -> Streams:
        """Create a job runner with on-disk state, using the session's shuffle partition count or else one per core."""
        shuffle_conf = {
            SHUFFLE_PARTITIONS_KEY: self.spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
            or str(self._tasks)
        }
        conf = shuffle_conf | disk_state_conf(self.spark) | _NO_STATE_ROW_COUNT_CONF
        return Streams(
            self.spark, self.path("progress"), interval, conf, relaxed_interval
        )

    def at_once(self) -> DataFrame:
        """Stream the whole table directly from its source, without staging. Intended for stateless jobs."""
        return self._for_parsing(stream_parquet(self.spark, self.source, self.schema))

    def with_event_time(self, parsed: DataFrame) -> DataFrame:
        """Materialize the original message columns and ``event_time`` from ``parsed`` for reuse."""
        return materialize(
            parsed.select(*self.schema.names, "event_time"), "timed-messages"
        )

    def stage(self, chunk_id: Column, rows: DataFrame | None = None) -> DataFrame:
        """Stage the table in numbered chunks and return a stream over the inbox they will be delivered to.

        ``rows`` is the table with any additional columns that ``chunk_id`` references.
        """
        chunked = (self.rows if rows is None else rows).select(
            *self.schema.names, chunk_id.alias("delivery")
        )
        chunked.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(
            self.path("staged")
        )
        self._files.make_folder(self.inbox)
        return self._for_parsing(
            stream_parquet(self.spark, self.inbox, self.schema, **INBOX_OPTIONS)
        )

    def deliver(self, chunk_id: int) -> None:
        """Move a staged chunk into the inbox. Empty chunks have no directory and are skipped."""
        staged_dir = self.path(f"staged/delivery={chunk_id}")
        if self._files.exists(staged_dir):
            self._files.move(staged_dir, f"{self.inbox}/{chunk_id}")

    def cuts(self, rows: DataFrame, time_col: str, at_least: int = 2) -> list[int]:
        """Return the quantiles of ``time_col`` that split ``rows`` into equal-sized chunks, regardless of outliers.

        Larger tables get more chunks, so peak state size depends on the size of the
        cluster rather than the length of the history.
        """
        num_chunks = max(at_least, ceil(self._bytes / (self._tasks * _BYTES_PER_TASK)))
        percentiles = [i / num_chunks for i in range(1, num_chunks)]
        return rows.agg(
            percentile_approx(time_col, percentiles, 100 * num_chunks)
        ).first()[0] or [0] * len(percentiles)

    def in_order_of(
        self, time_col: str, at_least: int = 2, rows: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Deliver chunks in ``time_col`` order, yielding the stream after each one for the caller to run the job."""
        rows = self.rows if rows is None else rows
        boundaries = self.cuts(rows, time_col, at_least)
        stream = self.stage(bucket_index(time_col, boundaries), rows)
        for chunk_id in range(len(boundaries) + 1):
            self.deliver(chunk_id)
            yield stream

    def _for_parsing(self, rows: DataFrame) -> DataFrame:
        return spread(rows, self.source) if self._holds_messages else rows


def bucket_index(time_col: str, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Count the sorted ``boundaries`` below ``time_col`` using binary search. Null timestamps map to 0."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper = bucket_index(time_col, boundaries[mid + 1 :], offset + mid + 1)
    return when(col(time_col) > boundaries[mid], upper).otherwise(
        bucket_index(time_col, boundaries[:mid], offset)
    )


def get_time_bounds(rows: DataFrame, time_col: str) -> tuple[int, int]:
    """Return the minimum and maximum of ``time_col``, or ``(0, 0)`` if it has no non-null values."""
    min_time, max_time = rows.agg(F.min(time_col), F.max(time_col)).first()
    return (0, 0) if min_time is None else (min_time, max_time)


def equal_width_bucket(rows: DataFrame, time_col: str, num_buckets: int) -> Column:
    """Return the equal-width bucket index of ``time_col`` over its range in ``rows``, clamping out-of-range values."""
    min_time, max_time = get_time_bounds(rows, time_col)
    bucket_expr = f"{num_buckets} * (CAST({time_col} AS DECIMAL(20)) - {min_time}) DIV {max_time - min_time + 1}"
    return expr(f"least(greatest({bucket_expr}, 0), {num_buckets - 1})")
