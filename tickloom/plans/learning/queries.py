"""Approximate and model-based queries: sketches, forecasts, clustering and anomaly scores."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, forecasts, segments
from tickloom.operators import sketches
from tickloom.operators.metrics import sliding_metrics
from tickloom.operators.records import decode_valid_trades
from tickloom.sources.tables import read_messages, read_table


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of price and trade size per symbol.

    Returns one row per symbol and percentile (1, 25, 50, 75 and 99). Each estimate is an observed value with a
    rank error of at most 0.05 percent of the row count.
    """
    return sketches.estimate_trade_quantiles(read_table(spark, data_dir, "trades"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-minute latency percentiles within the exchange and from the exchange to the broker.

    Returns one row per append-time minute and ``stage``: ``exchange`` (match to send) or ``transit`` (send to
    append). Negative latencies caused by clock skew are clamped to 0.
    """
    return sketches.estimate_delay_percentiles(
        decode_valid_trades(read_messages(spark, data_dir, "trade_records"))
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trades and active symbols per hour, per day and overall.

    Returns one row per period. The standard error is under 1 percent and ``trade_rows`` is exact, so the
    difference approximates the number of duplicates.
    """
    return sketches.distinct_trades(read_table(spark, data_dir, "trades"))


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys by finding the topic's most frequent symbols in each ten-minute window.

    Returns one row per window and symbol with an estimated 1.5 percent or more of the window's valid records.
    """
    return sketches.find_hot_symbols(
        decode_valid_trades(read_messages(spark, data_dir, "trade_records"))
    )


def next_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to predict whether a symbol's next candle is Bullish, and score the last 25% of history.

    Returns one row per held-out candle that directly follows another, with the actual outcome, the predicted
    probability and the base rate as a baseline.
    """
    return forecasts.trend_forecasts(read_table(spark, data_dir, "trades"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict a symbol's next-minute relative price range, and score the last 25% of history.

    Returns one row per held-out candle that directly follows another, with the actual range, the forecast and
    the previous minute's range as a baseline.
    """
    return forecasts.range_forecasts(read_table(spark, data_dir, "trades"))


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the symbols into five segments by activity and price movement.

    Returns one row per symbol with its three features. Segments range from 0 (least active) to 4 (most active).
    """
    return segments.cluster_symbols(read_table(spark, data_dir, "trades"))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-symbol baseline of sliding volume, volatility and range, and score every window against it.

    Returns one row per sliding window. ``anomaly_score`` is the distance from the baseline in standard
    deviations, ``is_anomaly`` flags outliers, and ``main_measure`` names the feature that deviates most.
    """
    return anomalies.score_history(
        sliding_metrics(read_table(spark, data_dir, "trades"))
    )
