"""Queries for market analysis of the trade archive."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import correlation, execution, markets, series, strategies
from tickloom.sources.tables import read_table


def _read_trades_and_markets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "markets")


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into 5-minute, 15-minute, hourly and daily candles for longer-range charts.

    Returns one row per interval size, symbol and non-empty period, complete or not, with trade count and VWAP.
    """
    return series.candle_rollups(read_table(spark, data_dir, "trades"))


def filled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular one-minute series per symbol, forward-filling the last close into minutes without trades.

    Gaps between candles are filled for up to an hour with flat, zero-volume candles. ``age_minutes`` is the age
    of the forward-filled price, or 0 for an observed candle.
    """
    return series.filled_candles(read_table(spark, data_dir, "trades"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten biggest gainers and losers of each hour.

    Symbols are ranked by the ratio of their last to first valid price in the hour, with ties broken by name.
    """
    return series.top_movers(read_table(spark, data_dir, "trades"))


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's streaks of consecutive Bullish or Bearish minutes.

    Returns one row per streak, including one-minute streaks. A Pending minute or one without trades ends a streak.
    """
    return series.trend_streaks(read_table(spark, data_dir, "trades"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility from one-minute returns, so it is comparable across symbols.

    Returns one row per symbol and hour with the square root of the sum of squared log returns, not annualized.
    Each return requires valid closes in two consecutive minutes.
    """
    return series.realized_volatility(read_table(spark, data_dir, "trades"))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands around a 20-candle moving average and flag closes outside them.

    Returns one row per candle, starting at each symbol's twentieth. The bands are two standard deviations from
    the mean. Minutes without trades are skipped.
    """
    return series.compute_bollinger_bands(read_table(spark, data_dir, "trades"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a symbol's volume exceeded five times its baseline.

    The baseline is the mean candle volume over the preceding hour and requires at least five candles.
    """
    return series.find_volume_spikes(read_table(spark, data_dir, "trades"))


def taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each minute's volume into taker buy and taker sell volume.

    Returns one row per symbol and minute, with both the per-minute and the cumulative buy share. A trade is a
    sell if the buyer was the maker.
    """
    return series.compute_taker_flow(read_table(spark, data_dir, "trades"))


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the relative strength index over each symbol's full history.

    Returns one row per candle with a valid price, with the 12- and 26-period EMAs and the 14-period RSI.
    """
    return series.candle_indicators(read_table(spark, data_dir, "trades"))


def running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's cumulative volume, trade count and VWAP over time.

    Returns one row per symbol and event time to support point-in-time lookups.
    """
    return execution.compute_running_metrics(read_table(spark, data_dir, "trades"))


def vwap_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with the latest published sliding VWAP as of that trade.

    Returns one row per trade. The benchmark is the symbol's latest window that ended at least 3 seconds earlier,
    with no staleness limit.
    """
    return execution.vwap_slippage(read_table(spark, data_dir, "trades"))


def hourly_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) alongside the VWAP per symbol and hour.

    Each valid price is weighted by how long it was in effect, including into the next hour, so a burst of large
    trades does not dominate.
    """
    return execution.hourly_twap(read_table(spark, data_dir, "trades"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown from trade-level prices.

    Returns one row per symbol with the time and price of the peak and trough. Defaulted prices are excluded.
    """
    return execution.max_drawdown(read_table(spark, data_dir, "trades"))


def clipped_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly VWAP and price range, excluding defaulted prices and outliers.

    Returns one row per symbol and hour. Sigma clipping removes prices more than three standard deviations from
    the mean, for up to five iterations.
    """
    return execution.clipped_vwap(read_table(spark, data_dir, "trades"))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the symbols' one-minute returns.

    Returns one row per pair with at least 10 overlapping minutes of returns, over which both have nonzero variance.
    """
    return correlation.return_correlations(read_table(spark, data_dir, "trades"))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph.

    Returns one row per symbol. An edge requires a correlation of 0.7 or more over at least 20 minutes. Each
    component is identified by its first symbol.
    """
    return correlation.comovement_groups(read_table(spark, data_dir, "trades"))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each symbol's daily volume by price level.

    Returns one row per listed symbol, UTC date and ten-tick price bucket, with its share and cumulative share of
    daily volume.
    """
    return markets.volume_profile(*_read_trades_and_markets(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover per quote asset by day and base asset, with subtotals.

    ``grain`` is ``market``, ``day`` or ``total``, and ``*`` marks a rolled-up dimension. There is no grand total
    because amounts in different quote assets cannot be summed.
    """
    return markets.compute_turnover_rollup(*_read_trades_and_markets(spark, data_dir))


def cross_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross market's price with the rate implied by its two cash markets.

    Returns one row per market and minute in which all three traded. A ratio that deviates from 1 indicates a
    stale price or an arbitrage opportunity.
    """
    return markets.compute_cross_rate_gaps(*_read_trades_and_markets(spark, data_dir))


def asset_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's hourly cash value, converting through intermediate markets as needed.

    Returns one row per hour and traded asset, with the hop count and first market of the shortest conversion
    path. Values are null for assets with no path to cash.
    """
    return markets.asset_valuation(*_read_trades_and_markets(spark, data_dir))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the Bullish/Bearish candle signal, filling at the first traded price after each candle closes.

    Returns one row per entry, with its exit, if any, and the symbol's ``equity`` compounded from 1.
    Fees are not included.
    """
    return strategies.trend_backtest(read_table(spark, data_dir, "trades"))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far prices move in the taker's favour, from one second to five minutes after each trade.

    Returns one row per symbol, hour and horizon, with winning and losing trade counts and the quantity-weighted
    mean markout in basis points. A trade is excluded from horizons that extend past the end of the archive.
    """
    return strategies.trade_markouts(read_table(spark, data_dir, "trades"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-minute price index of all cash markets, weighted by turnover and rebalanced hourly.

    Returns one row per minute with trades, with counts of constituents up and down since the start of the hour.
    Constituents are the markets that traded in the previous hour. The index has a base value of 100.
    """
    return strategies.market_index(*_read_trades_and_markets(spark, data_dir))
