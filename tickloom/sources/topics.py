"""Topics of keyed records, backed by a Kafka cluster or a Parquet directory.

Both backends accept rows of ``topic``, ``record_key`` and ``record_value`` and return rows matching
:data:`tickloom.schemas.TRADE_RECORDS_SCHEMA`, so every job runs unchanged on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from tickloom.schemas import LONG, TRADE_RECORDS_SCHEMA, schema_of
from tickloom.sources.files import FileSystemClient
from tickloom.sources.tables import spread, stream_parquet
from tickloom.sources.versioned import VersionedTable

# Start position of a new consumer. An integer is an exclusive timestamp in epoch milliseconds.
Position = Literal["earliest", "latest"] | int

# Producers wait for all in-sync replicas and batch records for 10 ms.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.linger.ms": "10",
    "kafka.enable.idempotence": "true",
}
# Consumers look for new topics and partitions every 10 seconds.
CONSUMER_OPTIONS = {"kafka.metadata.max.age.ms": "10000", "groupIdPrefix": "tickloom"}


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster, with at-least-once publishing. Requires Spark's ``spark-sql-kafka`` package."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    records_per_task: int = 1_000_000

    def consumer_options(self, pattern: str, start: Position) -> dict[str, str]:
        start_options = (
            {"startingOffsets": start}
            if isinstance(start, str)
            else {
                "startingTimestamp": str(start + 1),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribePattern": pattern,
            # Records are keyed by symbol, so a hot symbol skews one partition. Split it across several tasks.
            "maxRecordsPerPartition": str(self.records_per_task),
            **start_options,
            **CONSUMER_OPTIONS,
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def read(self, spark: SparkSession, pattern: str = ".*") -> DataFrame:
        """Read all retained records from topics whose name fully matches ``pattern``."""
        return from_kafka(
            spark.read.format("kafka")
            .options(**self.consumer_options(pattern, "earliest"))
            .load()
        )

    def subscribe(
        self, spark: SparkSession, pattern: str, start: Position, checkpoint_dir: str
    ) -> DataFrame:
        """Stream records from topics whose name fully matches ``pattern``."""
        options = self.consumer_options(pattern, self.pin(spark, start, checkpoint_dir))
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def pin(
        self, spark: SparkSession, start: Position, checkpoint_dir: str
    ) -> Position:
        """Resolve ``start``, pinning ``latest`` to the time of the job's first run for all of its queries."""
        now_df = spark.range(1).select(unix_millis(current_timestamp()))
        return (
            _get_or_save_start_position(now_df, checkpoint_dir)
            if start == "latest"
            else start
        )

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .options(**self.producer_options())
        )

    def publish(self, records: DataFrame) -> None:
        to_kafka(records).write.format("kafka").options(
            **self.producer_options()
        ).save()


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema."""
    return messages.select(
        col("offset").alias("record_offset"),
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        unix_millis("timestamp").alias("append_ms"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the schema expected by Spark's Kafka sink."""
    return records.selectExpr("topic", "record_key AS key", "record_value AS value")


@dataclass(frozen=True)
class FileTopics:
    """Topics in a Parquet directory, either exported from a broker or used in place of one.

    A directory is written by one stream (exactly once) or by batch jobs, but not both: when reading
    a stream's output, Spark only sees the files committed by that stream.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, pattern: str = ".*") -> DataFrame:
        """Read all records published so far to topics whose name fully matches ``pattern``."""
        records = (
            spark.read.schema(TRADE_RECORDS_SCHEMA)
            .options(**self.options)
            .parquet(self.path)
        )
        return _with_log_position(records).filter(_topic_matches(pattern))

    def subscribe(
        self, spark: SparkSession, pattern: str, start: Position, checkpoint_dir: str
    ) -> DataFrame:
        """Stream records from topics whose name fully matches ``pattern``, including partitions added later."""
        records = _with_log_position(
            stream_parquet(spark, self.path, TRADE_RECORDS_SCHEMA, **self.options)
        )
        records = spread(records, self.path).filter(_topic_matches(pattern))
        after_ms = self.pin(spark, start, checkpoint_dir)
        return (
            records.filter(col("append_ms") > after_ms)
            if isinstance(after_ms, int)
            else records
        )

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            _with_append_time(records)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def publish(self, records: DataFrame) -> None:
        _with_append_time(records).write.mode("append").parquet(self.path)

    def pin(
        self, spark: SparkSession, start: Position, checkpoint_dir: str
    ) -> Position:
        """Resolve ``start``, pinning ``latest`` to the end of the log on the job's first run for all of its queries."""
        if start != "latest":
            return start
        if not (fs := FileSystemClient(spark, self.path)).exists(self.path):
            fs.make_folder(self.path)
        return _get_or_save_start_position(
            self.read(spark).agg(F.max("append_ms")), checkpoint_dir
        )


def _get_or_save_start_position(
    position_df: DataFrame, checkpoint_dir: str
) -> Position:
    """Persist the single value in ``position_df`` on first use and always return it, so restarts skip no records."""
    start_table = VersionedTable(
        position_df.sparkSession, f"{checkpoint_dir}/start", schema_of(after_ms=LONG)
    )
    if not start_table.exists():
        start_table.replace(position_df.toDF("after_ms"))
    position = start_table.read().first().after_ms
    return "earliest" if position is None else position


def _topic_matches(pattern: str) -> Column:
    return col("topic").rlike(rf"\A(?s:{pattern})\z")


def _with_log_position(records: DataFrame) -> DataFrame:
    """Fill in missing partition numbers and offsets from the file name hash and the row index."""
    return records.withColumns(
        {
            "partition_no": expr(
                "coalesce(partition_no, xxhash64(_metadata.file_name) >>> 1)"
            ),
            "record_offset": expr("coalesce(record_offset, _metadata.row_index)"),
        }
    )


def _with_append_time(records: DataFrame) -> DataFrame:
    now_ms = unix_millis(current_timestamp())
    return records.select(
        "topic", now_ms.alias("append_ms"), "record_key", "record_value"
    )


Topics = KafkaTopics | FileTopics


def open_topics(address: str, options: Mapping[str, str] | None = None) -> Topics:
    """Open Kafka topics for ``kafka://host:port,host:port``; treat any other address as a directory."""
    if address.startswith("kafka://"):
        return KafkaTopics(address.removeprefix("kafka://"), options or {})
    return FileTopics(address, options or {})
