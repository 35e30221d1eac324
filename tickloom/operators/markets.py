"""Analytics that use market reference data: tick sizes and each market's base and quote assets.

The markets table is joined without a hint. Spark broadcasts it when its files are under the broadcast
threshold and shuffles otherwise; wherever possible, trades are aggregated before the join.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    grouping,
    lit,
    struct,
    when,
)

from tickloom.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, floor_to, utc_date
from tickloom.functions.prices import notional, vwap
from tickloom.operators.metrics import (
    filter_valid_price_and_quantity,
    filter_valid_time,
)
from tickloom.schemas import CASH_ASSET
from tickloom.workspace import materialize

ROLLUP_WILDCARD = "*"


def compute_market_prices(
    trades: DataFrame, markets: DataFrame, period_ms: int
) -> DataFrame:
    """Compute VWAP (``price``) and ``trade_rows`` per listed market and period, with its base and quote assets."""
    return (
        filter_valid_price_and_quantity(trades)
        .groupBy("symbol", floor_to("event_time", period_ms).alias("period_ms"))
        .agg(vwap().alias("price"), count("*").alias("trade_rows"))
        .join(markets.select("symbol", "base_asset", "quote_asset"), "symbol")
    )


def volume_profile(
    trades: DataFrame, markets: DataFrame, ticks_per_level: int = 10
) -> DataFrame:
    """Compute daily volume per symbol and price level, with each level's share and cumulative share.

    Trades are aggregated by level first, so window partition size depends on the day's price range, not its trade count.
    """
    ticks = floor(col("price") / col("tick_size") + 0.5)
    daily_window = Window.partitionBy("symbol", "trade_date").orderBy("level_ticks")
    cumulative_volume = F.sum("volume").over(
        daily_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_volume = F.sum("volume").over(
        daily_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        filter_valid_price_and_quantity(trades)
        .join(markets.select("symbol", "tick_size"), "symbol")
        .groupBy(
            "symbol",
            utc_date("event_time").alias("trade_date"),
            floor_to(ticks, ticks_per_level).alias("level_ticks"),
        )
        .agg(count("*").alias("trade_rows"), F.sum("quantity").alias("volume"))
        .withColumns(
            {
                "volume_share": col("volume") / total_volume,
                "cumulative_share": cumulative_volume / total_volume,
            }
        )
    )


def compute_turnover_rollup(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Roll up turnover per quote asset at three grains: day and base asset, day, and total."""
    daily_turnover = (
        filter_valid_time(trades)
        .groupBy("symbol", floor_to("event_time", DAY_MS).alias("day_ms"))
        .agg(notional().alias("turnover"), count("trade_id").alias("trade_count"))
        .withColumn("trade_date", utc_date("day_ms").cast("string"))
        .join(markets, "symbol")
    )
    dimensions = ["quote_asset", "trade_date", "base_asset"]
    grain = (
        when(grouping("trade_date") == 1, "total")
        .when(grouping("base_asset") == 1, "day")
        .otherwise("market")
    )
    return (
        daily_turnover.groupingSets(
            [dimensions, dimensions[:2], dimensions[:1]], *dimensions
        )
        .agg(
            grain.alias("grain"),
            F.sum("turnover").alias("turnover"),
            F.sum("trade_count").alias("trade_count"),
            count_distinct("symbol").alias("symbols"),
        )
        .select("grain", *dimensions, "turnover", "trade_count", "symbols")
        .fillna(ROLLUP_WILDCARD, dimensions[1:])
    )


def compute_cross_rate_gaps(
    trades: DataFrame, markets: DataFrame, cash_asset: str = CASH_ASSET
) -> DataFrame:
    """Compare each cross market's price per minute with the rate implied by its two assets' cash prices."""
    prices = materialize(
        compute_market_prices(trades, markets, MINUTE_MS).drop("trade_rows"),
        "minute-prices",
    )

    def get_leg_prices(side: str) -> DataFrame:
        cash_prices = prices.filter(col("quote_asset") == cash_asset)
        return cash_prices.selectExpr(
            "period_ms", f"base_asset AS {side}_asset", f"price AS {side}_price"
        )

    implied_price = col("base_price") / col("quote_price")
    return (
        prices.join(get_leg_prices("quote"), ["period_ms", "quote_asset"])
        .join(get_leg_prices("base"), ["period_ms", "base_asset"])
        .select(
            "symbol",
            col("period_ms").alias("window_start_ms"),
            col("price").alias("direct_price"),
            implied_price.alias("implied_price"),
            (col("price") / implied_price).alias("price_ratio"),
        )
    )


def asset_valuation(
    trades: DataFrame, markets: DataFrame, cash_asset: str = CASH_ASSET
) -> DataFrame:
    """Compute the hourly cash value of each traded asset using the shortest conversion path to cash.

    Runs a breadth-first search from the cash asset, with one join per hop for all hours at once.
    Ties between shortest paths go to the market with the most trades in that hour.
    """
    bidirectional_edges_expr = """inline(array(
        named_struct('asset', base_asset, 'nearer', quote_asset, 'is_base', true),
        named_struct('asset', quote_asset, 'nearer', base_asset, 'is_base', false)))"""
    edges = materialize(
        compute_market_prices(trades, markets, HOUR_MS).selectExpr(
            "period_ms AS hour_ms",
            "symbol AS via_symbol",
            "price",
            "trade_rows",
            bidirectional_edges_expr,
        ),
        "market-links",
    )
    node_keys = ["hour_ms", "asset"]
    assets = edges.select(*node_keys).distinct()
    source_nodes = assets.filter(col("asset") == cash_asset).selectExpr(
        *node_keys,
        "0 AS hops",
        "CAST(NULL AS STRING) AS via_symbol",
        "1D AS cash_value",
    )
    cash_value = expr(
        "IF(is_base, nearer_value * price, try_divide(nearer_value, price))"
    ).alias("cash_value")
    best_path = F.min(struct(-col("trade_rows"), "via_symbol", cash_value)).alias("way")

    levels = [source_nodes]
    while True:
        frontier = levels[-1].selectExpr(
            "hour_ms", "asset AS nearer", "cash_value AS nearer_value"
        )
        # Edges are bidirectional, so any visited neighbour must be in one of the last two levels.
        next_level = materialize(
            edges.join(frontier, ["hour_ms", "nearer"])
            .join(
                reduce(DataFrame.unionByName, levels[-2:]).select(*node_keys),
                node_keys,
                "left_anti",
            )
            .groupBy(*node_keys)
            .agg(best_path)
            .select(
                *node_keys,
                lit(len(levels)).alias("hops"),
                "way.via_symbol",
                "way.cash_value",
            ),
            "valued-assets",
        )
        if next_level.isEmpty():
            return assets.join(reduce(DataFrame.unionByName, levels), node_keys, "left")
        levels.append(next_level)
