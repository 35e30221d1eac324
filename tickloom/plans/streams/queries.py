"""Queries that replay a table through a streaming job and return the job's output.

Each table is split into at least two deliveries (input batches), regardless of size. The job is stopped
after each delivery and restarted from its checkpoint for the next.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.operators.clocks import clock_offsets
from tickloom.operators.feed import FEED_STATE_COLUMNS
from tickloom.operators.metrics import cumulative_metrics
from tickloom.operators.records import decode_records, decode_valid_trades
from tickloom.operators.snapshots import SNAPSHOT_COLUMNS
from tickloom.operators.topic_load import (
    TOPIC_PARTITION_KEY,
    summarize_consumed_offsets,
)
from tickloom.schemas import TRADE_TOPIC
from tickloom.sources.tables import read_table
from tickloom.sources.topics import FileTopics
from tickloom.streaming import windows
from tickloom.streaming.alerts import start_price_alerts
from tickloom.streaming.feed import start_feed_states, start_screens
from tickloom.streaming.repeats import start_unique_trades
from tickloom.streaming.replay import (
    INBOX_OPTIONS,
    Replay,
    equal_width_bucket,
    get_time_bounds,
)
from tickloom.streaming.revisions import start_revisions
from tickloom.streaming.silences import get_current_silences, start_silences
from tickloom.workspace import materialize

log = logging.getLogger(__name__)


def _replay_closed_windows(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replay trades in event-time order, append the closed windows from ``transform`` to a table, and return it."""
    replay = Replay(spark, data_dir, "trades")
    for trades in replay.in_order_of("event_time"):
        with replay.streams() as streams:
            windows.start_windows(
                streams, "windows", trades, transform, replay.path("windows")
            )
    return spark.read.schema(transform(trades).schema).parquet(replay.path("windows"))


def cumulative_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per symbol on a stream and return each symbol's latest revision.

    State never expires, so late trades are always counted and the result matches ``cumulative_metrics``.
    """
    replay = Replay(spark, data_dir, "trades")
    for trades in replay.in_order_of("event_time"):
        with replay.streams() as streams:
            totals = start_revisions(
                streams,
                "totals",
                cumulative_metrics(trades),
                ["symbol"],
                replay.path("totals"),
            )
    return totals.read()


def sliding_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each symbol's sliding metrics once, when their window closes.

    Returns one row per symbol and window that the watermark has passed. The watermark delay is 3 seconds.
    A window's state is evicted when it is emitted.
    """
    return _replay_closed_windows(spark, data_dir, windows.sliding_metrics)


def minute_candles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each symbol's one-minute candle once, when its window closes.

    Returns one row per symbol and minute that the watermark has passed. The watermark delay is 3 seconds.
    Emitted candles are final, so consumers can act on them immediately.
    """
    return _replay_closed_windows(spark, data_dir, windows.candles)


def trading_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts and emit each burst once, when it closes.

    A gap of more than 5 seconds ends a burst. Returns one row per closed burst, with its first and last event
    times, trade count, volume and VWAP.
    """
    return _replay_closed_windows(spark, data_dir, windows.trading_bursts)


def price_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each trade that deviates by more than 1% from the previous minute's VWAP.

    Returns one row per such trade with a valid price and quantity. No alert is emitted if the symbol had no
    trades in the previous minute, or while that minute's window is still open.
    """
    replay = Replay(spark, data_dir, "trades")
    for trades in replay.in_order_of("event_time"):
        with replay.streams() as streams:
            alerts = start_price_alerts(streams, trades, replay.path("alerts"))
    return alerts.results()


def quiet_symbols_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect symbols whose window metrics are stale because they have not traded for over a minute.

    Returns one row per inactivity gap. A gap is emitted with a null ``resumed_ms`` once the watermark confirms
    it, then updated by the symbol's next trade.
    """
    replay = Replay(spark, data_dir, "trades")
    for trades in replay.in_order_of("event_time"):
        with replay.streams() as streams:
            reports = start_silences(streams, trades, replay.path("reports"))
    return get_current_silences(reports)


def trade_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades that the topic delivered more than once.

    Duplicates would inflate volumes and counts. Two records are duplicates if they have a trade ID and match on
    all seven fields. Trades without an ID are always kept because they cannot be identified as duplicates.
    """
    replay = Replay(spark, data_dir, "trade_records")
    for records in replay.in_order_of(
        "event_time", rows=replay.with_event_time(decode_records(replay.rows))
    ):
        with replay.streams() as streams:
            deduplicated_trades = start_unique_trades(
                streams, decode_valid_trades(records), replay.path("unique")
            )
    return deduplicated_trades.read()


def late_trades_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 8
) -> DataFrame:
    """Aggregate sliding windows in arrival order, counting late trades only in windows that are still open.

    The log is split into equal-width append-time buckets, delivered sequentially. Returns one row per symbol and
    closed window, with its totals at closing. The number of dropped late updates is logged.
    """
    replay = Replay(spark, data_dir, "trade_records")
    records = replay.stage(
        equal_width_bucket(decode_valid_trades(replay.rows), "append_ms", deliveries)
    )
    window_counts = windows.compute_sliding_counts(decode_valid_trades(records))
    num_dropped = 0
    for delivery in range(deliveries):
        replay.deliver(delivery)
        with replay.streams() as streams:
            streams.append("windows", window_counts, replay.path("windows"))
        num_dropped += streams.dropped_as_late()
    log.log(
        logging.WARNING if num_dropped else logging.INFO,
        "Dropped %d late updates in all.",
        num_dropped,
    )
    return spark.read.schema(window_counts.schema).parquet(replay.path("windows"))


def feed_states_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track latency and the Active or Idle state per observer and symbol on a stream of polls.

    Returns the same rows as ``feed_states``, each appended once when its poll arrives.
    """
    replay = Replay(spark, data_dir, "polls")
    offsets = clock_offsets(read_table(spark, data_dir, "clock_probes"))
    for polls in replay.in_order_of("poll_ms"):
        with replay.streams() as streams:
            states = start_feed_states(
                streams, polls, lambda: offsets, replay.path("states")
            )
    return states.results().drop("latest_event_ms")


def live_screens_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each observer's full screen on every poll: metrics, trend, latency and feed state.

    Returns one row per poll, using the store as of the poll time on the exchange's clock. Metrics and feed state
    are populated only for ``shown`` screens, not ``waiting`` or ``unreadable`` ones. The feed state is derived
    from the displayed event time.
    """
    replay = Replay(spark, data_dir, "polls")
    writes = read_table(spark, data_dir, "metric_writes")
    offsets = materialize(
        clock_offsets(read_table(spark, data_dir, "clock_probes")), "offsets"
    )
    for polls in replay.in_order_of("poll_ms"):
        with replay.streams() as streams:
            screens = start_screens(
                streams, polls, lambda: offsets, lambda: writes, replay.path("screens")
            )
    status_columns = ("offset_ms", "screen", *FEED_STATE_COLUMNS)
    return screens.results().select(
        "poll_id",
        "observer_id",
        "symbol",
        "poll_ms",
        *status_columns,
        *SNAPSHOT_COLUMNS
    )


def topic_tail_stream(
    spark: SparkSession, data_dir: str, pattern: str = TRADE_TOPIC
) -> DataFrame:
    """Subscribe from the latest offset halfway through the log and summarize consumption per partition.

    Returns one row per matching partition, with the offsets and records consumed after subscribing. ``is_new``
    marks partitions that did not exist at subscription time and were discovered later.
    """
    replay = Replay(spark, data_dir, "trade_records")
    is_after_midpoint = (
        col("append_ms") > sum(get_time_bounds(replay.rows, "append_ms")) // 2
    )
    replay.stage(is_after_midpoint.cast("int"))
    topics = FileTopics(replay.inbox, INBOX_OPTIONS)
    for delivery in range(2):
        replay.deliver(delivery)
        with replay.streams() as streams:
            records = decode_records(
                topics.subscribe(spark, pattern, "latest", streams.progress_dir)
            )
            consumed_offsets = start_revisions(
                streams,
                "tail",
                summarize_consumed_offsets(records),
                TOPIC_PARTITION_KEY,
                replay.path("tail"),
            )
    existing_partitions = (
        replay.rows.filter(~is_after_midpoint)
        .select(*TOPIC_PARTITION_KEY, lit(False).alias("is_new"))
        .distinct()
    )
    return (
        consumed_offsets.read()
        .join(existing_partitions, list(TOPIC_PARTITION_KEY), "left")
        .fillna({"is_new": True})
    )
