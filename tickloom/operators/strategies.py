"""Trading strategy performance: a trend-following backtest, taker markouts and a market index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    product,
    sequence,
    sort_array,
    struct,
    when,
)

from tickloom.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, floor_to
from tickloom.functions.prices import candle_trend, first_trade, last_trade, notional
from tickloom.operators.metrics import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    filter_valid_price_and_quantity,
    filter_valid_price,
)
from tickloom.operators.ordered import (
    as_of_join,
    join_lookup_table,
    with_running_aggregate,
)
from tickloom.operators.series import minute_start
from tickloom.schemas import CASH_ASSET
from tickloom.workspace import materialize

MARKOUT_HORIZONS_MS = (1_000, 5_000, MINUTE_MS, 5 * MINUTE_MS)
INDEX_BASE = 100.0

_EPSILON_BPS = 1e-4


def trend_backtest(
    trades: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return the round trips from buying after a Bullish candle closes and selling after a Bearish one closes.

    Signals fill at the first trade of a one-minute window offset by the watermark delay. A single aggregation over
    candle and fill windows yields both, so the window functions process only a few rows per symbol and minute.
    """
    size_ms = windowing.size_ms
    event_time = col("event_time")
    bucket_cols = (floor_to(event_time, size_ms) + size_ms).alias("end_ms"), floor_to(
        event_time - windowing.delay_ms, size_ms
    ).alias("fill_ms")
    partial_aggs = (
        filter_valid_price(trades)
        .groupBy("symbol", *bucket_cols)
        .agg(first_trade().alias("first"), last_trade().alias("last"))
    )
    open_price, close_price = (
        expr(f"{agg_expr} FILTER (WHERE NOT is_fill)")["price"]
        for agg_expr in ("min(first)", "max(last)")
    )
    symbol_window = Window.partitionBy("symbol").orderBy("minute_ms")
    is_long = last("trend", ignorenulls=True).over(symbol_window).eqNullSafe("Bullish")
    price_ratio = col("sale.price") / col("fill.price")
    return (
        partial_aggs.selectExpr(
            "*", "stack(2, end_ms, false, fill_ms, true) AS (minute_ms, is_fill)"
        )
        .repartition("symbol")
        .groupBy("symbol", "minute_ms")
        .agg(
            candle_trend(open_price, close_price).alias("trend"),
            expr("min(first) FILTER (WHERE is_fill)").alias("fill"),
        )
        .withColumn("is_held", is_long)
        .filter("fill IS NOT NULL")
        .withColumn("was_held", lag("is_held", 1, False).over(symbol_window))
        .filter("is_held != was_held")
        .withColumn("sale", lead("fill").over(symbol_window))
        .filter("is_held")
        .select(
            "symbol",
            col("fill.event_time").alias("entry_ms"),
            col("fill.price").alias("entry_price"),
            col("sale.event_time").alias("exit_ms"),
            col("sale.price").alias("exit_price"),
            price_ratio.alias("price_ratio"),
            product(coalesce(price_ratio, lit(1.0)))
            .over(symbol_window)
            .alias("equity"),
        )
    )


def trade_markouts(
    trades: DataFrame, horizons_ms: Sequence[int] = MARKOUT_HORIZONS_MS
) -> DataFrame:
    """Compute taker markouts (post-trade price moves in the taker's favour) per symbol, hour and horizon."""
    valid_trades = filter_valid_price_and_quantity(trades)
    price_requests = (
        valid_trades.filter("is_buyer_maker IS NOT NULL")
        .select("symbol", "event_time", "price", "is_buyer_maker", "quantity")
        .withColumn("horizon_ms", explode(lit(list(horizons_ms)).cast("array<bigint>")))
        .withColumn("later_ms", expr("event_time + horizon_ms"))
        .filter(col("later_ms") <= valid_trades.agg(F.max("event_time")).scalar())
        .withColumn("hour_ms", floor_to("event_time", HOUR_MS))
        .drop("event_time")
    )
    lookup_cols = {"later": struct("event_time", "trade_id", "price")}
    taker_return = expr("(later.price / price - 1) * IF(is_buyer_maker, -1, 1)")
    markout_bps = 10_000 * F.sum(taker_return * col("quantity")) / F.sum("quantity")
    return (
        as_of_join(
            price_requests,
            valid_trades,
            lookup_cols,
            keys=["symbol"],
            request_time="later_ms",
            event_time="event_time",
        )
        .groupBy("symbol", "hour_ms", "horizon_ms")
        .agg(
            count("*").alias("trade_rows"),
            count_if(taker_return > 0).alias("gaining_rows"),
            count_if(taker_return < 0).alias("losing_rows"),
            when(F.abs(markout_bps) < _EPSILON_BPS, 0.0)
            .otherwise(markout_bps)
            .alias("markout_bps"),
        )
    )


def market_index(
    trades: DataFrame, markets: DataFrame, cash_asset: str = CASH_ASSET
) -> DataFrame:
    """Compute a per-minute price index of cash-quoted markets, weighted by the previous hour's turnover."""
    cash_markets = markets.filter(col("quote_asset") == cash_asset)
    minute_closes = materialize(
        filter_valid_price_and_quantity(trades)
        .groupBy("symbol", minute_start())
        .agg(last_trade()["price"].alias("close"), notional().alias("turnover"))
        .join(cash_markets, "symbol", "semi")
        .withColumn("hour_ms", floor_to("window_start_ms", HOUR_MS)),
        "cash-closes",
    )

    price_path = sort_array(collect_list(struct("window_start_ms", "close")))
    symbol_window = Window.partitionBy("symbol").orderBy("hour_ms")
    next_hour = col("hour_ms") + HOUR_MS
    observed_closes = F.filter(
        "next_path", lambda point: point["window_start_ms"] <= col("window_start_ms")
    )
    price_ratio = coalesce(array_max(observed_closes)["close"] / col("base"), lit(1.0))
    # A market that trades in one hour is an index constituent for all 60 minutes of the next hour.
    minute_growth = materialize(
        minute_closes.groupBy("symbol", "hour_ms")
        .agg(F.sum("turnover").alias("weight"), price_path.alias("path"))
        .withColumns(
            {
                "base": array_max("path")["close"],
                "next_path": lead("path").over(symbol_window),
            }
        )
        .withColumn(
            "window_start_ms",
            explode(sequence(next_hour, next_hour + HOUR_MS - 1, lit(MINUTE_MS))),
        )
        .withColumn("ratio", price_ratio)
        .groupBy("hour_ms", "window_start_ms")
        .agg(
            count("*").alias("members"),
            expr("count_if(ratio > 1)").alias("advancing"),
            expr("count_if(ratio < 1)").alias("declining"),
            expr("try_divide(sum(weight * ratio), sum(weight))").alias("growth"),
        )
        .join(
            minute_closes.select("window_start_ms").distinct(),
            "window_start_ms",
            "semi",
        ),
        "index-minutes",
    )
    hourly_growth = minute_growth.groupBy("hour_ms").agg(
        max_by("growth", "window_start_ms").alias("last_growth")
    )
    growth_cols = {"before": col("last_growth")}
    cumulative_growth = with_running_aggregate(
        hourly_growth,
        product,
        growth_cols,
        keys=[],
        order=["hour_ms"],
        block_size=DAY_MS,
        inclusive=False,
    )
    index_level = INDEX_BASE * coalesce("before", lit(1.0)) * col("growth")
    return join_lookup_table(minute_growth, cumulative_growth, ["hour_ms"]).select(
        "window_start_ms",
        "members",
        "advancing",
        "declining",
        index_level.alias("index_level"),
    )
