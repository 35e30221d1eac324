"""Queries for the cumulative, sliding and candle metrics of the trade archive."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.candle_table import build_candles, open_candle_table, refresh_candles
from tickloom.operators import metrics
from tickloom.operators.records import decode_valid_trades
from tickloom.sources.tables import read_messages, read_table, read_with_partitions
from tickloom.workspace import new_work_dir


def cumulative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's total volume, trade count, VWAP and latest event time.

    Returns one row per symbol, over all trades with a non-null event time. ``trade_count`` excludes null trade IDs.
    """
    return metrics.cumulative_metrics(read_table(spark, data_dir, "trades"))


def sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP, volume, volatility and price range over one-minute windows that slide every five seconds.

    Returns one row per symbol and non-empty window, so each trade contributes to twelve rows. Volatility is the
    unweighted sample standard deviation of prices, or 0.0 if all prices are equal.
    """
    return metrics.sliding_metrics(read_table(spark, data_dir, "trades"))


def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute OHLC candles per symbol, with volume and trend.

    Returns one row per symbol and minute with at least one trade. ``is_closed`` is false for candles that the
    watermark has not passed, which could still change.
    """
    return metrics.build_candle_history(read_table(spark, data_dir, "trades"))


def latest_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest closed sliding window and latest closed candle.

    Returns one row per symbol, as a screen would show it at the end of the archive. An inactive symbol keeps
    its last values. Candle columns are null if the symbol has no closed candle.
    """
    return metrics.latest_closed_windows(
        read_with_partitions(spark, data_dir, "trades")
    ).drop("candle_end_ms")


def candle_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candle table from the archive, then merge in new and late trades from the topic.

    Returns one row per stored candle. Incoming trades are deduplicated against the archive by trade ID.
    ``merge_action`` is ``kept`` for an untouched candle, ``inserted`` for one built only from new trades, and
    ``updated`` otherwise.
    """
    archived_trades = read_table(spark, data_dir, "trades")
    table = open_candle_table(spark, new_work_dir(spark, "candles"))
    build_candles(archived_trades, table)
    refresh_candles(
        archived_trades,
        decode_valid_trades(read_messages(spark, data_dir, "trade_records")),
        table,
    )
    return table.read().drop("candle_date")
