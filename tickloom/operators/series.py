"""Time series analytics on each symbol's candles.

Trades are first aggregated to one row per symbol and minute. Each symbol then has at most 1,440 rows per
day regardless of trading activity, so heavily traded symbols do not skew the per-symbol windows here.
"""

from collections.abc import Iterator, Sequence
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from tickloom.functions.epoch import HOUR_MS, MINUTE_MS, floor_to
from tickloom.functions.prices import candle_trend, first_trade, last_trade, notional
from tickloom.operators.metrics import candles, filter_valid_price, filter_valid_time
from tickloom.schemas import DOUBLE, LONG, STRING, schema_of

ROLLUP_MINUTES = (5, 15, 60, 1440)

# The weight (alpha) that each exponential moving average gives to the latest candle.
SMOOTHING_FACTORS = {"ema_12": 2 / 13, "ema_26": 2 / 27, "gain": 1 / 14, "loss": 1 / 14}


def minute_start() -> Column:
    return floor_to("event_time", MINUTE_MS).alias("window_start_ms")


def symbol_minute_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by candle start time."""
    return Window.partitionBy("symbol").orderBy("window_start_ms")


def compute_minute_closes(trades: DataFrame) -> DataFrame:
    """Return the last valid price per symbol and minute."""
    return (
        filter_valid_price(trades)
        .groupBy("symbol", minute_start())
        .agg(last_trade()["price"].alias("close_1m"))
    )


def compute_minute_returns(trades: DataFrame) -> DataFrame:
    """Compute the ``log_return`` between closes of consecutive minutes, skipping returns across gaps."""
    is_consecutive = (
        col("window_start_ms") - lag("window_start_ms").over(symbol_minute_window())
        == MINUTE_MS
    )
    log_return = when(
        is_consecutive,
        log(col("close_1m") / lag("close_1m").over(symbol_minute_window())),
    )
    returns = compute_minute_closes(trades).select(
        "symbol", "window_start_ms", log_return.alias("log_return")
    )
    return returns.where("log_return IS NOT NULL")


def candle_rollups(
    trades: DataFrame, sizes_minutes: Sequence[int] = ROLLUP_MINUTES
) -> DataFrame:
    """Build candles of several sizes by aggregating trades once at a common base interval and rolling up."""
    base_interval_ms = gcd(*sizes_minutes) * MINUTE_MS
    base_candles = (
        filter_valid_time(trades)
        .groupBy("symbol", floor_to("event_time", base_interval_ms).alias("start_ms"))
        .agg(
            first_trade().alias("first"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            last_trade().alias("last"),
            F.sum("quantity").alias("volume"),
            count("trade_id").alias("trade_count"),
            notional().alias("notional"),
        )
    )
    window_start = floor_to("start_ms", col("size_minutes").cast("bigint") * MINUTE_MS)
    return (
        base_candles.withColumn("size_minutes", explode(lit(list(sizes_minutes))))
        .groupBy("size_minutes", "symbol", window_start.alias("window_start_ms"))
        .agg(
            F.min("first")["price"].alias("open_price"),
            F.max("high").alias("high_price"),
            F.min("low").alias("low_price"),
            F.max("last")["price"].alias("close_price"),
            F.sum("volume").alias("volume"),
            F.sum("trade_count").alias("trade_count"),
            try_divide(F.sum("notional"), F.sum("volume")).alias("vwap"),
        )
    )


def filled_candles(trades: DataFrame, max_age_minutes: int = 60) -> DataFrame:
    """Build candles and forward-fill gaps between them with the last close, for up to ``max_age_minutes``."""
    minutes_to_next = (
        lead("window_start_ms").over(symbol_minute_window()) - col("window_start_ms")
    ) / MINUTE_MS
    fill_count = least(
        coalesce(minutes_to_next - 1, lit(0)), lit(max_age_minutes)
    ).cast("int")
    age = col("age_minutes")
    return (
        candles(trades)
        .withColumn("fills", fill_count)
        .withColumn("age_minutes", explode(sequence(lit(0), "fills")))
        .select(
            "symbol",
            (col("window_start_ms") + age.cast("bigint") * MINUTE_MS).alias(
                "window_start_ms"
            ),
            *[
                when(age == 0, col(name)).otherwise(col("close_1m")).alias(name)
                for name in ("open_1m", "high_1m", "low_1m")
            ],
            "close_1m",
            when(age == 0, col("volume_1m_tumble"))
            .otherwise(0.0)
            .alias("volume_1m_tumble"),
            age,
        )
    )


def top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers per hour, ranked by close-to-open ratio."""
    ratio = col("price_ratio")
    rank_window = Window.partitionBy("hour_ms", "side").orderBy(
        when(ratio > 1, -ratio).otherwise(ratio), "symbol"
    )
    return (
        filter_valid_price(trades)
        .groupBy("symbol", floor_to("event_time", HOUR_MS).alias("hour_ms"))
        .agg(
            first_trade()["price"].alias("open_price"),
            last_trade()["price"].alias("close_price"),
        )
        .withColumn("price_ratio", expr("round(close_price / open_price, 9)"))
        .where(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "hour_ms",
            "side",
            "place",
            "symbol",
            "open_price",
            "close_price",
            "price_ratio",
        )
    )


def trend_streaks(trades: DataFrame) -> DataFrame:
    """Find streaks of consecutive minutes with the same trend. Empty and Pending minutes end a streak."""
    trend_window = Window.partitionBy("symbol", "trend").orderBy("window_start_ms")
    # Gaps and islands: a candle's minute minus its row number within the trend is constant across a streak.
    streak_id = (
        col("window_start_ms")
        - row_number().over(trend_window).cast("bigint") * MINUTE_MS
    )
    return (
        candles(trades)
        .withColumn("trend", candle_trend(col("open_1m"), col("close_1m")))
        .where("trend != 'Pending'")
        .withColumn("streak", streak_id)
        .groupBy("symbol", "trend", "streak")
        .agg(
            F.min("window_start_ms").alias("start_ms"),
            F.max("window_end_ms").alias("end_ms"),
            count("*").alias("candles"),
            min_by("open_1m", "window_start_ms").alias("open_price"),
            max_by("close_1m", "window_start_ms").alias("close_price"),
            F.sum("volume_1m_tumble").alias("volume"),
        )
        .select(
            "symbol",
            "start_ms",
            "end_ms",
            "trend",
            "candles",
            "open_price",
            "close_price",
            "volume",
        )
    )


def realized_volatility(trades: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared minute returns per symbol and hour."""
    return (
        compute_minute_returns(trades)
        .groupBy("symbol", floor_to("window_start_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            count("*").alias("return_count"),
            expr("sqrt(sum(log_return * log_return))").alias("realized_volatility"),
            F.max(F.abs("log_return")).alias("max_abs_return"),
        )
    )


def compute_bollinger_bands(
    trades: DataFrame, length: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average and Bollinger Bands over the last ``length`` closes, and flag breakouts."""
    rolling_window = symbol_minute_window().rowsBetween(1 - length, 0)
    close = col("close_1m")
    mean = col(f"mean_{length}")
    tolerance = close * 1e-9
    breakout = (
        when(close - col("upper_band") > tolerance, "above")
        .when(col("lower_band") - close > tolerance, "below")
        .otherwise("inside")
    )
    return (
        compute_minute_closes(trades)
        .withColumns(
            {
                "position": row_number().over(symbol_minute_window()),
                f"mean_{length}": avg(close).over(rolling_window),
                "width": stddev_samp(close).over(rolling_window) * num_stddevs,
            }
        )
        .where(col("position") >= length)
        .withColumns(
            {"upper_band": mean + col("width"), "lower_band": mean - col("width")}
        )
        .select(
            "symbol",
            "window_start_ms",
            close,
            mean,
            "upper_band",
            "lower_band",
            breakout.alias("breakout"),
        )
    )


def find_volume_spikes(
    trades: DataFrame,
    factor: float = 5.0,
    lookback_minutes: int = 60,
    min_candles: int = 5,
) -> DataFrame:
    """Find minutes whose volume exceeds ``factor`` times the symbol's mean candle volume over the lookback window."""
    lookback = symbol_minute_window().rangeBetween(-lookback_minutes * MINUTE_MS, -1)
    return (
        filter_valid_time(trades)
        .groupBy("symbol", minute_start())
        .agg(F.sum("quantity").alias("volume"))
        .withColumns(
            {
                "baseline": avg("volume").over(lookback),
                "baseline_candles": count("*").over(lookback),
            }
        )
        .where((col("baseline_candles") >= min_candles) & (col("baseline") > 0))
        .withColumn("volume_ratio", try_divide("volume", "baseline"))
        .where(F.round("volume_ratio", 9) > factor)
    )


def compute_taker_flow(trades: DataFrame) -> DataFrame:
    """Compute per-minute volume by taker side, with the per-minute and cumulative buy share."""
    buyer_maker_flags = {
        "buy_volume": False,
        "sell_volume": True,
        "unknown_volume": None,
    }
    volumes = [
        F.sum(
            when(col("is_buyer_maker").eqNullSafe(flag), col("quantity")).otherwise(0.0)
        ).alias(name)
        for name, flag in buyer_maker_flags.items()
    ]
    running_window = symbol_minute_window().rowsBetween(Window.unboundedPreceding, 0)
    running_buy = F.sum("buy_volume").over(running_window)
    running_sell = F.sum("sell_volume").over(running_window)
    return (
        filter_valid_time(trades)
        .groupBy("symbol", minute_start())
        .agg(*volumes)
        .withColumn(
            "buy_share", expr("try_divide(buy_volume, buy_volume + sell_volume)")
        )
        .withColumn(
            "running_buy_share", try_divide(running_buy, running_buy + running_sell)
        )
    )


def candle_indicators(trades: DataFrame) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI over each symbol's full history.

    Each value depends on the previous result, which a window frame cannot express. Candles are therefore
    streamed through pandas in Arrow batches, and only the last averages are carried between batches.
    """
    smoothing_factors = dict(SMOOTHING_FACTORS)

    def compute_emas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_row = None
        for batch in batches:
            # Prepend the previous batch's last result so the recurrence resumes exactly where it stopped.
            pdf = pd.concat([last_row, batch], ignore_index=True)
            symbol_groups = pdf.groupby(
                np.cumsum(pdf["symbol"] != pdf["symbol"].shift())
            )
            averages = {
                name: symbol_groups[name]
                .ewm(alpha=alpha, adjust=False)
                .mean()
                .to_numpy()
                for name, alpha in smoothing_factors.items()
            }
            pdf = pdf.assign(**averages)
            last_row = pdf.tail(1)
            yield pdf.tail(len(batch))

    close = col("close_1m")
    change = close - lag(close).over(symbol_minute_window())
    inputs = {
        "ema_12": close,
        "ema_26": close,
        "gain": greatest(change, lit(0.0)),
        "loss": greatest(0 - change, lit(0.0)),
    }
    schema = schema_of(
        symbol=STRING,
        window_start_ms=LONG,
        close_1m=DOUBLE,
        **dict.fromkeys(inputs, DOUBLE),
    )
    return (
        compute_minute_closes(trades)
        .repartition("symbol")
        .withColumns(inputs)
        .sortWithinPartitions("symbol", "window_start_ms")
        .mapInPandas(compute_emas, schema)
        .withColumn("rsi_14", expr("100 * try_divide(gain, gain + loss)"))
        .drop("gain", "loss")
    )
