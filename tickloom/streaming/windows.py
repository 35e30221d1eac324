"""Stateful transformations on a trade stream, with state bounded by the watermark.

Batch jobs pre-aggregate trades into panes. Streaming jobs must not: a pane would close before the windows
that contain it, so late trades would be dropped from windows that are still open.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    session_window,
    timestamp_millis,
    unix_millis,
)

from tickloom.functions.epoch import MAX_EVENT_MS, format_duration, utc_text
from tickloom.functions.prices import vwap
from tickloom.operators.metrics import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    candle_aggregates,
    sliding_aggregates,
    filter_valid_time,
    filter_invalid_time,
)
from tickloom.streaming.runner import Streams

BURST_GAP_MS = 5_000
_NO_WATERMARK = -(2**63)

# Without this, all trades for a symbol are shuffled to a single task before session windows are merged.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def with_watermark(
    trades: DataFrame, delay_ms: int = DEFAULT_WINDOW_CONFIG.delay_ms, shift_ms: int = 0
) -> DataFrame:
    """Keep trades with a valid event time and set a global watermark on ``ts`` (event time plus ``shift_ms``)."""
    timestamped_trades = filter_valid_time(trades).withColumn(
        "ts", timestamp_millis(col("event_time") + shift_ms)
    )
    return timestamped_trades.withWatermark("ts", format_duration(delay_ms))


def compute_watermark(rows: DataFrame, delay_ms: int) -> int:
    """Compute the watermark from the maximum ``event_time`` in ``rows``, for jobs that manage their own state."""
    max_event_time = rows.agg(F.max("event_time")).first()[0]
    return _NO_WATERMARK if max_event_time is None else max_event_time - delay_ms


def _epoch_shift_ms(step_ms: int) -> int:
    """Return a multiple of ``step_ms`` that makes all valid event times positive; Spark's watermark starts at 1970."""
    return (MAX_EVENT_MS // step_ms + 1) * step_ms


def _aggregate_windows(
    trades: DataFrame, windowing: WindowConfig, slide_ms: int, aggregates: list[Column]
) -> DataFrame:
    window = F.window(
        "ts", format_duration(windowing.size_ms), format_duration(slide_ms)
    )
    shift_ms = _epoch_shift_ms(windowing.size_ms)
    windowed_df = (
        with_watermark(trades, windowing.delay_ms, shift_ms)
        .groupBy("symbol", window)
        .agg(*aggregates)
    )
    return windowed_df.select(
        "symbol",
        (unix_millis("window.end") - shift_ms).alias("window_end_ms"),
        *windowed_df.columns[2:],
    )


def sliding_metrics(
    trades: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute sliding-window metrics per symbol, for ``append`` output mode."""
    return _aggregate_windows(
        trades, windowing, windowing.slide_ms, sliding_aggregates()
    )


def compute_sliding_counts(
    trades: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute the trade count and volume of each sliding window at the time it closes."""
    aggregates = [count("*").alias("trade_rows"), F.sum("quantity").alias("volume_1m")]
    return _aggregate_windows(trades, windowing, windowing.slide_ms, aggregates)


def candles(
    trades: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute candle metrics over tumbling windows (one minute by default), for ``append`` output mode."""
    candles_df = _aggregate_windows(
        trades, windowing, windowing.size_ms, candle_aggregates()
    )
    return candles_df.withColumn("candle_end_time", utc_text("window_end_ms"))


def trading_bursts(
    trades: DataFrame,
    gap_ms: int = BURST_GAP_MS,
    delay_ms: int = DEFAULT_WINDOW_CONFIG.delay_ms,
) -> DataFrame:
    """Sessionize each symbol's trades with a maximum gap of ``gap_ms``. Run with :data:`LOCAL_SESSION_MERGE_CONF`."""
    return (
        with_watermark(trades, delay_ms, _epoch_shift_ms(gap_ms))
        .groupBy("symbol", session_window("ts", format_duration(gap_ms)))
        .agg(
            F.min("event_time").alias("first_ms"),
            F.max("event_time").alias("last_ms"),
            count("*").alias("trade_rows"),
            F.sum("quantity").alias("volume"),
            vwap().alias("vwap"),
        )
        .drop("session_window")
    )


def start_windows(
    streams: Streams,
    name: str,
    trades: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    path: str,
) -> None:
    """Apply ``aggregate_fn`` to ``trades`` and start appending closed windows to the Parquet table at ``path``.

    Trades with an invalid event time are quarantined at ``<path>-set-aside`` with the rejection reason.
    """
    streams.append(name, aggregate_fn(trades), path, LOCAL_SESSION_MERGE_CONF)
    streams.append(
        f"{name}-set-aside",
        filter_invalid_time(trades),
        f"{path.rstrip('/')}-set-aside",
    )
