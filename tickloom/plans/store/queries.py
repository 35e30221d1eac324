"""Queries that populate the metric store and serve its contents."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tickloom.jobs.store_rebuild import (
    LOG_WRITER,
    REBUILD_WRITER,
    load_store,
    rebuild_store,
)
from tickloom.operators import snapshots
from tickloom.operators.feed import compute_landing_latencies
from tickloom.operators.frames import get_first_receipts, parse_frames
from tickloom.operators.records import decode_records, decode_valid_trades
from tickloom.operators.store import (
    FIELD_KEY,
    WRITE_ORDER,
    compute_metric_writes,
    get_stored_fields,
    with_split_value,
)
from tickloom.schemas import POLLS_SCHEMA
from tickloom.sources.metric_store import LoggedStore, MetricStore, Store
from tickloom.sources.tables import read_table, read_with_partitions
from tickloom.sources.topics import FileTopics, Position, Topics
from tickloom.streaming.replay import (
    INBOX_OPTIONS,
    Replay,
    bucket_index,
    get_time_bounds,
)
from tickloom.streaming.service import (
    STREAM_WRITER,
    WINDOW_INTERVAL,
    start_metrics,
    start_service,
    start_upserts,
)
from tickloom.streaming.watch import observing
from tickloom.workspace import materialize, new_work_dir


def _run_metric_job(
    replay: Replay, store: Store, deliveries: range, start: Position = "earliest"
) -> None:
    """Publish each of the staged ``deliveries`` to the topic and restart the metric job to process it."""
    for delivery in deliveries:
        replay.deliver(delivery)
        with replay.streams() as streams:
            topics = FileTopics(replay.inbox, INBOX_OPTIONS)
            start_metrics(
                streams, topics, store, replay.path("quarantine"), start=start
            )


def _read_stored_values(store: MetricStore) -> DataFrame:
    return with_split_value(store.read()).select(
        *FIELD_KEY, "text_value", "number_value"
    )


def metric_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 14 metrics from the trade topic in one streaming job and return the resulting store.

    Returns one row per key and field. Values are stored as strings; decimals are returned in ``number_value`` and
    everything else in ``text_value``. Window metrics appear once their window closes. Invalid records are
    quarantined.
    """
    replay = Replay(spark, data_dir, "trade_records")
    records = replay.with_event_time(decode_records(replay.rows))
    store = MetricStore(spark, replay.path("store"))
    boundaries = replay.cuts(records, "event_time")
    replay.stage(bucket_index("event_time", boundaries), records)
    _run_metric_job(replay, store, range(len(boundaries) + 1))
    return _read_stored_values(store)


def metric_store_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a new metric job from the latest offset, halfway through the log, against an existing store.

    Returns one row per key and field. ``origin`` is ``live`` for fields written by this run, whose totals start
    from zero, and ``kept`` for fields that retain their previous value. Each write is also logged with its write time.
    """
    replay = Replay(spark, data_dir, "trade_records")
    records = replay.with_event_time(decode_records(replay.rows))
    store = MetricStore(spark, replay.path("store"))
    load_store(read_table(spark, data_dir, "metric_writes"), store)
    is_after_midpoint = (
        col("append_ms") > sum(get_time_bounds(records, "append_ms")) // 2
    )
    boundaries = replay.cuts(records.filter(is_after_midpoint), "event_time")
    replay.stage(
        when(is_after_midpoint, 1 + bucket_index("event_time", boundaries)).otherwise(
            0
        ),
        records,
    )
    _run_metric_job(
        replay,
        LoggedStore(store, replay.path("log")),
        range(len(boundaries) + 2),
        start="latest",
    )
    is_live = col("writer") != LOG_WRITER
    origin = when(is_live, "live").otherwise("kept").alias("origin")
    return with_split_value(store.read(), is_live).select(
        *FIELD_KEY, origin, "text_value", "number_value"
    )


def metric_store_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the metric job at the event-time midpoint, restart it, and return the store after each run.

    Exercises checkpoint recovery. ``phase`` is ``stopped`` or ``resumed``. The resumed store must match that of an
    uninterrupted job: totals carry over, and windows spanning the restart include trades from both runs.
    """
    replay = Replay(spark, data_dir, "trade_records")
    midpoint_ms = (
        sum(get_time_bounds(decode_valid_trades(replay.rows), "event_time")) // 2
    )
    records = replay.with_event_time(decode_records(replay.rows))
    store = MetricStore(spark, replay.path("store"))
    boundaries = sorted([midpoint_ms, *replay.cuts(records, "event_time")])
    replay.stage(bucket_index("event_time", boundaries), records)
    first_run_deliveries = range(boundaries.index(midpoint_ms) + 1)
    _run_metric_job(replay, store, first_run_deliveries)
    stopped_df = materialize(
        _read_stored_values(store).select(lit("stopped").alias("phase"), "*"),
        "stopped-store",
    )
    _run_metric_job(
        replay, store, range(first_run_deliveries.stop, len(boundaries) + 1)
    )
    return stopped_df.unionByName(
        _read_stored_values(store).withColumn("phase", lit("resumed"))
    )


def frames_to_market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service end to end, from frames through the topic and the store to one typed row per symbol.

    Like a screen, the board is parsed from the store's string values, so a missing metric defaults to 0.0 and a
    missing candle to ``N/A`` and ``Pending``.
    """
    replay = Replay(spark, data_dir, "raw_frames")
    topics = FileTopics(replay.path("topics"))
    store = MetricStore(spark, replay.path("store"))
    for frames in replay.in_order_of(
        "event_time", rows=replay.with_event_time(parse_frames(replay.rows))
    ):
        with replay.streams() as streams:
            start_service(streams, frames, topics, store, replay.path("quarantine"))
    return snapshots.typed_snapshots(store.read())


def live_market_service(
    spark: SparkSession,
    data_dir: str,
    topics: Topics | None = None,
    store: Store | None = None,
    deliveries: int = 4,
) -> DataFrame:
    """Load-test the live service with recorded traffic and measure the latency seen by a polling observer.

    The service runs continuously, as in production. All frames and broker log records are replayed in arrival
    order, in at least ``deliveries`` equal batches, and the service stops once they are processed. Pass a broker's
    ``topics`` and an external ``store`` to measure a real deployment; both default to file-based implementations.

    Returns one row per symbol and observed event time, with its ``delivery``. Latency is the recorded time from
    the exchange to arrival plus the measured time from arrival to observation.
    """
    frame_replay = Replay(spark, data_dir, "raw_frames")
    record_replay = Replay(spark, data_dir, "trade_records")
    topics = topics or FileTopics(frame_replay.path("topics"))
    store = store or MetricStore(spark, frame_replay.path("store"))
    topic_receipts = decode_valid_trades(record_replay.rows).select(
        "symbol", "event_time", col("append_ms").alias("received_ms")
    )
    receipts_by_event = (
        get_first_receipts(parse_frames(frame_replay.rows))
        .unionByName(topic_receipts)
        .groupBy("symbol", "event_time")
    )
    receipts = materialize(
        receipts_by_event.agg(F.min("received_ms").alias("received_ms")), "receipts"
    )
    symbols = materialize(receipts.select("symbol").distinct(), "watched-symbols")
    boundaries = frame_replay.cuts(receipts, "received_ms", deliveries)
    polls_dir = frame_replay.path("polls")
    delivery_times_ms = []
    frame_stream = frame_replay.stage(bucket_index("received_ms", boundaries))
    record_stream = record_replay.stage(bucket_index("append_ms", boundaries))

    with frame_replay.streams("0 seconds", WINDOW_INTERVAL) as streams:
        start_service(
            streams,
            frame_stream,
            topics,
            store,
            frame_replay.path("quarantine"),
            relayed=record_stream,
        )
        with observing(store, symbols, 0, polls_dir):
            for delivery in range(len(boundaries) + 1):
                delivery_times_ms.append(time.time_ns() // 1_000_000)
                frame_replay.deliver(delivery)
                record_replay.deliver(delivery)
                streams.catch_up("ingest", "cumulative")
        streams.catch_up()
        streams.stop()
    delivery_receipts = receipts.withColumn(
        "delivery", bucket_index("received_ms", boundaries)
    )
    polls = spark.read.schema(POLLS_SCHEMA).parquet(polls_dir)
    return compute_landing_latencies(
        polls,
        delivery_receipts.withColumn(
            "landed_ms", lit(delivery_times_ms)[col("delivery")]
        ),
    )


def metric_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of metric writes into a store over several deliveries, then compact it.

    Returns one row per key and field with a non-null value. The write with the highest timestamp and ID wins,
    regardless of arrival order. A null is a tombstone that deletes the field unless a newer write follows.
    """
    replay = Replay(spark, data_dir, "metric_writes")
    store = MetricStore(spark, replay.path("store"))
    for writes in replay.in_order_of("write_id"):
        with replay.streams() as streams:
            start_upserts(streams, writes, store)
    store.compact(STREAM_WRITER)
    store.vacuum(STREAM_WRITER)
    return store.read().select(*FIELD_KEY, "metric_value", *WRITE_ORDER)


def all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 14 store metrics from the trade archive in batch.

    Returns one row per key and field, with the same columns as ``metric_store_stream``. Compare the two to
    validate a live store.
    """
    writes = compute_metric_writes(
        read_with_partitions(spark, data_dir, "trades")
    ).filter("metric_value IS NOT NULL")
    return with_split_value(writes).select(*FIELD_KEY, "text_value", "number_value")


def metric_store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all 14 metrics from the archive in batch and merge them into the existing store.

    Use this to recover a corrupted or lost store. Returns one row per key and field. ``origin`` is ``rebuilt``, or
    ``kept`` if the archive yields no value for the field, such as for a symbol without a closed window.
    """
    store = MetricStore(spark, new_work_dir(spark, "store"))
    load_store(read_table(spark, data_dir, "metric_writes"), store)
    rebuild_store(read_with_partitions(spark, data_dir, "trades"), store)
    is_rebuilt = col("writer") == REBUILD_WRITER
    origin = when(is_rebuilt, "rebuilt").otherwise("kept").alias("origin")
    return with_split_value(store.read(), is_rebuilt).select(
        *FIELD_KEY, origin, "text_value", "number_value"
    )


def snapshot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all stored fields for the symbols that observers poll.

    Returns one row per polled symbol found in the store, with its sorted field names and their raw values.
    Values are not parsed, so unknown and malformed fields are returned unchanged.
    """
    stored_fields = get_stored_fields(read_table(spark, data_dir, "metric_writes"))
    return snapshots.look_up_snapshots(
        stored_fields, read_table(spark, data_dir, "polls")
    )


def typed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the store's string values into one typed row per symbol, with defaults and the candle trend.

    Missing fields default to 0, 0.0 or ``N/A``. Symbols with any malformed number are dropped because a partial
    snapshot would be misleading.
    """
    return snapshots.typed_snapshots(
        get_stored_fields(read_table(spark, data_dir, "metric_writes"))
    )


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each symbol's stored metrics as display labels.

    Returns the rows of ``typed_snapshots`` as strings: prices to 2 decimal places, volumes and volatility to 4,
    commas as thousands separators, and timestamps in UTC.
    """
    return snapshots.with_metric_labels(typed_snapshots(spark, data_dir))
