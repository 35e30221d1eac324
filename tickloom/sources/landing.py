"""Landing zone readers for exchange messages that collectors write to Parquet files, text files or a topic."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import RAW_FRAMES_SCHEMA
from tickloom.sources.tables import stream_parquet

# ``parquet`` files use RAW_FRAMES_SCHEMA. ``text`` files contain one message per line and may be compressed.
FrameFormat = Literal["parquet", "text"]


def read_frames(
    spark: SparkSession, path: str, file_format: FrameFormat = "parquet"
) -> DataFrame:
    """Read the frames at ``path`` as a batch DataFrame."""
    if file_format == "text":
        return _frames_from_lines(spark.read.text(path))
    return spark.read.schema(RAW_FRAMES_SCHEMA).parquet(path)


def stream_frames(
    spark: SparkSession, path: str, file_format: FrameFormat = "parquet"
) -> DataFrame:
    """Read existing and newly arriving frames at ``path`` as a streaming DataFrame."""
    if file_format == "text":
        return _frames_from_lines(spark.readStream.text(path))
    return stream_parquet(spark, path, RAW_FRAMES_SCHEMA)


def frames_from_records(records: DataFrame) -> DataFrame:
    """Convert topic records containing raw messages to frames, using the partition number as the collector ID."""
    return records.selectExpr(
        "record_offset AS frame_id",
        "partition_no AS collector_id",
        "CAST(NULL AS BIGINT) AS connection_id",
        "append_ms AS received_ms",
        "CAST(record_value AS STRING) AS frame_text",
    )


def _frames_from_lines(lines: DataFrame) -> DataFrame:
    """Convert text lines to frames with null IDs, using the file modification time as ``received_ms``."""
    null_id_exprs = (
        f"CAST(NULL AS BIGINT) AS {name}"
        for name in ("frame_id", "collector_id", "connection_id")
    )
    return lines.selectExpr(
        *null_id_exprs,
        "unix_millis(_metadata.file_modification_time) AS received_ms",
        "value AS frame_text",
    )
