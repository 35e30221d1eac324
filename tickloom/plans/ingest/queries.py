"""Queries that ingest frames and records and maintain the trade archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from tickloom.jobs.archive import (
    backfill,
    compute_hourly_inventory,
    load_trades,
    merge_records,
)
from tickloom.jobs.quarantine import Quarantine
from tickloom.operators.frames import select_accepted_trades, parse_frames
from tickloom.operators.records import (
    decode_dead_letters,
    decode_records,
    encode_trades,
    filter_by_topic,
    select_rejected_records,
)
from tickloom.schemas import TRADES_SCHEMA
from tickloom.sources.tables import open_archive, read_messages, read_table
from tickloom.sources.topics import FileTopics
from tickloom.streaming.replay import Replay
from tickloom.streaming.service import start_ingest
from tickloom.workspace import new_work_dir


def _run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion on the raw frames and return all published records."""
    replay = Replay(spark, data_dir, "raw_frames")
    topics = FileTopics(replay.path("topics"))
    with replay.streams() as streams:
        start_ingest(streams, replay.at_once(), topics)
    return topics.read(spark)


def frame_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each frame as a valid trade, a non-trade message or a reject with a reason.

    Returns one row per frame. ``outcome`` is ``accepted``, ``skipped`` for non-trade messages, or the first
    validation error: ``bad_json``, ``bad_number``, ``no_symbol`` or ``no_event_time``. Rejected frames are also
    written to a quarantine table with their raw payload, so a malformed frame never fails a load.
    """
    quarantine = Quarantine(spark, new_work_dir(spark, "quarantine"))
    parsed_frames = quarantine.screen_frames(
        read_messages(spark, data_dir, "raw_frames")
    )
    return parsed_frames.select("frame_id", "kind", "outcome")


def trade_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw frames to the seven-column trade schema in a single pass, without writing any data.

    Returns one row per accepted frame, including duplicates. A missing price or quantity defaults to 0.0.
    """
    return select_accepted_trades(
        parse_frames(read_messages(spark, data_dir, "raw_frames"))
    )


def frame_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stream of frames as JSON trade records keyed by symbol, and read them back.

    Returns one decoded row per published record, with its key cast to a string. Rejected frames go to a
    dead-letter topic in the same commit, and non-trade messages are skipped.
    """
    records = decode_records(filter_by_topic(_run_ingest(spark, data_dir)))
    return records.select(col("record_key").cast("string"), *TRADES_SCHEMA.names)


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List frames rejected by streaming ingestion, with their full payload and rejection reason.

    Returns one row per frame on the dead-letter topic. These frames can be replayed once the cause is fixed.
    """
    return decode_dead_letters(_run_ingest(spark, data_dir))


def trade_record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the trade topic's records into typed columns and an event timestamp.

    Returns one row per record. A field with the wrong JSON type becomes null without affecting other fields.
    ``is_valid`` flags the records all other jobs use: those with an event time, symbol, price and quantity.
    """
    records = decode_records(
        filter_by_topic(read_messages(spark, data_dir, "trade_records"))
    )
    return records.select(
        "partition_no", "record_offset", *TRADES_SCHEMA.names, "ts", "is_valid"
    )


def record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trade topic records excluded from all metrics, with their partition, offset and rejection reason.

    Returns one row per record that is not a JSON object (``bad_json``) or lacks a required field (e.g. ``no_price``).
    """
    rejected_records = select_rejected_records(
        decode_records(filter_by_topic(read_messages(spark, data_dir, "trade_records")))
    )
    return rejected_records.select(
        "partition_no", "record_offset", "append_ms", "reason"
    )


def history_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish archived trades as keyed JSON records to backfill a topic, and read them back.

    Returns one row per archived row, including those without an event time. The JSON contains all seven fields,
    including nulls, and round-trips losslessly.
    """
    topics = FileTopics(new_work_dir(spark, "topics"))
    topics.publish(encode_trades(read_table(spark, data_dir, "trades")))
    return (
        topics.read(spark)
        .select(col("record_key").cast("string"), col("record_value").cast("string"))
        .withColumn(
            "trade", from_json("record_value", "event_time bigint, trade_id bigint")
        )
        .select("record_key", "record_value", "trade.*")
    )


def frame_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill raw frames into an archive partitioned by date and hour, and summarize its contents.

    Returns one row per UTC event-time hour and symbol. The load is idempotent: it overwrites the hours it covers
    in a single commit and leaves all other hours unchanged.
    """
    work_dir = new_work_dir(spark, "backfill")
    archive = open_archive(spark, f"{work_dir}/archive")
    backfill(
        read_messages(spark, data_dir, "raw_frames"),
        archive,
        Quarantine(spark, f"{work_dir}/quarantine"),
    )
    return compute_hourly_inventory(archive.read())


def trade_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's trades into the archive, keeping one row per trade.

    Trades are deduplicated by symbol and ID, keeping the version with the latest event time. Trades without an
    ID are deduplicated on all columns. ``merge_action`` records whether the row was ``inserted``, ``updated`` or
    ``kept``. Invalid rows from either input are quarantined.
    """
    work_dir = new_work_dir(spark, "merge")
    archive = open_archive(spark, f"{work_dir}/archive")
    quarantine = Quarantine(spark, f"{work_dir}/quarantine")
    load_trades(read_table(spark, data_dir, "trades"), archive, quarantine)
    merge_records(
        filter_by_topic(read_messages(spark, data_dir, "trade_records")),
        archive,
        quarantine,
    )
    return (
        archive.read()
        .select(*TRADES_SCHEMA.names, "merge_action")
        .fillna({"merge_action": "kept"})
    )
