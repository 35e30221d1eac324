"""Queries that audit each pipeline stage for data loss, latency and corruption."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import frames, lateness, quality, store_audits, topic_load
from tickloom.operators.metrics import filter_valid_time, filter_invalid_time
from tickloom.operators.records import (
    decode_records,
    filter_by_topic,
    decode_valid_trades,
)
from tickloom.sources.tables import read_messages, read_table


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_time(
        decode_valid_trades(read_messages(spark, data_dir, "trade_records"))
    )


def connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frames received on each feed connection and the collector downtime that followed.

    Returns one row per connection with frame counts by outcome. Trades sent during downtime were never received.
    """
    return frames.summarize_connection_health(
        frames.parse_frames(read_messages(spark, data_dir, "raw_frames"))
    )


def frame_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types of each message type to detect schema drift.

    Ingestion silently drops unknown keys. Returns one row per message type, top-level key and JSON type, with
    its occurrence count and first and last seen times.
    """
    return frames.profile_json_keys(read_messages(spark, data_dir, "raw_frames"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received trades against the topic to find missing, extra and altered records.

    Returns one row per symbol and trade ID in the event-time range covered by both sources. ``status`` is
    ``not_published``, ``no_frame``, ``altered``, ``count_differs`` or ``matched``.
    """
    received_trades = frames.select_accepted_trades(
        frames.parse_frames(read_messages(spark, data_dir, "raw_frames"))
    )
    return quality.reconcile_trades(
        received_trades, _read_valid_records(spark, data_dir)
    )


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure throughput, peak rate and key skew per topic partition and minute.

    Intended for broker capacity planning. Includes all records from all topics without decoding them.
    """
    return topic_load.partition_throughput(read_table(spark, data_dir, "trade_records"))


def partition_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List intervals longer than 30 seconds in which a topic partition received no records.

    Returns one row per stall, with a null ``resumed_ms`` if it is ongoing. A stalled partition's backlog
    arrives behind the watermark.
    """
    return topic_load.partition_stalls(read_table(spark, data_dir, "trade_records"))


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that records are keyed by symbol and that each symbol stays in one partition to preserve ordering.

    Returns per-symbol counts of valid records with a missing or mismatched key, or outside the busiest partition.
    """
    return topic_load.audit_record_keys(
        decode_records(filter_by_topic(read_messages(spark, data_dir, "trade_records")))
    )


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trades that arrived behind the watermark and the windows they missed.

    Returns one row per valid record more than 3 seconds behind the maximum event time appended before it, with
    the number of sliding windows it missed and whether it missed its candle.
    """
    return lateness.find_late_trades(_read_valid_records(spark, data_dir))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare watermark delays by the number of trades and candles affected by dropping late data.

    A longer delay drops less data but adds latency. Returns one row for each of six delays from 0 to 5 minutes.
    """
    return lateness.compare_watermark_delays(_read_valid_records(spark, data_dir))


def candle_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute candles that were published without their late trades.

    Returns one row per symbol and minute that closed before all its trades arrived, with the published
    ``live_`` values and the corrected ``final_`` values.
    """
    return lateness.candle_corrections(_read_valid_records(spark, data_dir))


def open_close_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles whose open or close differs between event-time order and arrival order.

    Returns one row per affected candle, with both versions. A consumer processing trades in arrival order would
    compute these candles incorrectly.
    """
    return lateness.open_close_order_audit(_read_valid_records(spark, data_dir))


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the archive per symbol and measure their impact on VWAP.

    Returns one row per symbol covering missing timestamps and IDs, zero amounts, duplicates and conflicting IDs.
    ``clean_vwap`` excludes the duplicates and defaulted prices that ``raw_vwap`` includes.
    """
    return quality.build_quality_report(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "markets")
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trade ID ranges missing from the archive so they can be backfilled.

    Returns one row per gap in a symbol's ID sequence, with the event times before and after the gap.
    """
    return quality.find_id_gaps(read_table(spark, data_dir, "trades"))


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete, malformed, inconsistent and stale snapshots in the metric store.

    Returns one row per key. ``is_torn`` flags a candle whose open or close is outside its low-high range,
    suggesting that its fields come from different minutes. Ages are relative to the latest write in the log.
    """
    return store_audits.audit_store(read_table(spark, data_dir, "metric_writes"))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trade counter resets after restarts and total the counts across all runs.

    Returns one row per key. A decrease from the previous write is assumed to mean the job lost its state.
    """
    return store_audits.counter_resets(read_table(spark, data_dir, "metric_writes"))


def candle_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between the end of each minute and its candles being written to the store.

    Returns one row per minute with the minimum, median and maximum delay, using only each candle's first write.
    """
    return store_audits.candle_publish_delay(
        read_table(spark, data_dir, "metric_writes")
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each streaming run's final store state against a batch recomputation from the same trades.

    Returns one row per run, key and stored or expected field. ``status`` is ``missing``, ``unexpected``,
    ``malformed``, ``matched`` or ``differs``. Each run has its own totals and watermark.
    """
    trades, stores = (
        read_table(spark, data_dir, name) for name in ("run_trades", "run_stores")
    )
    return store_audits.reconcile_stores(trades, stores, by=["run_id"])


def trade_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived trades excluded from all windows and candles, with the rejection reason.

    A trade is rejected if its event time is missing or more than 142,000 years from the Unix epoch.
    """
    return filter_invalid_time(read_table(spark, data_dir, "trades"))
