"""Trade-level execution analytics per symbol.

A symbol's full history is never sorted at once. Trades are pre-aggregated and sorted only within
time blocks, so even a heavily skewed symbol is distributed across as many tasks as it has blocks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tickloom.functions.epoch import HOUR_MS, MINUTE_MS, floor_to
from tickloom.functions.prices import (
    TRADE_ORDER,
    last_trade,
    notional,
    pooled_mean,
    pooled_stddev,
    vwap,
)
from tickloom.operators.metrics import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    filter_valid_price,
    sliding_metrics,
    filter_valid_time,
)
from tickloom.operators.ordered import (
    ROWS_PER_BLOCK,
    as_of_join,
    deduplicate_in_blocks,
    with_running_aggregate,
)
from tickloom.workspace import materialize


def compute_running_metrics(trades: DataFrame) -> DataFrame:
    """Compute cumulative volume, trade count and VWAP per symbol at each event time."""
    aggregates = {
        "volume": F.sum("quantity"),
        "trade_count": count("trade_id"),
        "notional": notional(),
    }
    per_event_time = (
        filter_valid_time(trades)
        .groupBy("symbol", "event_time")
        .agg(*[v.alias(k) for k, v in aggregates.items()])
    )
    columns = {name: col(name) for name in aggregates}
    running_totals = with_running_aggregate(
        per_event_time, F.sum, columns, keys=["symbol"], order=["event_time"]
    )
    return running_totals.withColumn(
        "global_vwap", try_divide("notional", "volume")
    ).drop("notional")


def vwap_slippage(
    trades: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute the ratio of each trade's price to the VWAP of the latest sliding window closed as of that trade."""
    closed_by = floor_to(col("event_time") - windowing.delay_ms, windowing.slide_ms)
    columns = ("symbol", "trade_id", "event_time", "price")
    return as_of_join(
        filter_valid_time(trades).select(*columns, closed_by.alias("closed_by_ms")),
        sliding_metrics(trades, windowing),
        {"shown": struct("window_end_ms", "vwap_1m")},
        keys=["symbol"],
        request_time="closed_by_ms",
        event_time="window_end_ms",
    ).select(
        *columns, "shown.*", try_divide("price", "shown.vwap_1m").alias("price_ratio")
    )


def hourly_twap(trades: DataFrame) -> DataFrame:
    """Compute TWAP and VWAP per symbol and hour. For TWAP, each price is carried forward until the next trade."""
    hour = col("hour_ms")
    event_time = col("event_time")
    next_event_time = lead(event_time).over(
        Window.partitionBy("symbol", "hour_ms").orderBy(event_time)
    )
    hourly_stats = (
        filter_valid_price(trades)
        .groupBy("symbol", "event_time")
        .agg(
            last_trade()["price"].alias("price"),
            F.sum("quantity").alias("volume"),
            notional().alias("notional"),
        )
        .withColumn("hour_ms", floor_to(event_time, HOUR_MS))
        .withColumn("held_ms", coalesce(next_event_time, hour + HOUR_MS) - event_time)
        .groupBy("symbol", "hour_ms")
        .agg(
            F.sum("held_ms").alias("held_ms"),
            expr("sum(price * held_ms)").alias("area"),
            max_by("price", event_time).alias("close"),
            try_divide(F.sum("notional"), F.sum("volume")).alias("vwap"),
        )
    )
    prev_close = lag("close").over(Window.partitionBy("symbol").orderBy(hour))
    covered_ms = when(prev_close.isNull(), col("held_ms")).otherwise(HOUR_MS)
    weighted_sum = col("area") + coalesce(
        prev_close * (HOUR_MS - col("held_ms")), lit(0.0)
    )
    return hourly_stats.select(
        "symbol",
        hour,
        covered_ms.alias("covered_ms"),
        (weighted_sum / covered_ms).alias("twap"),
        "vwap",
    )


def _drawdown(price: Column, peak: Column) -> Column:
    return F.round(1 - price / peak, 12)


def _peak_struct() -> Column:
    """Build a struct whose maximum is the highest price, with ties broken by earliest event time."""
    return struct("price", (-col("event_time")).alias("negated_ms"))


def _find_drawdown_candidates(trades: DataFrame) -> DataFrame:
    """Find the minutes that could contain a symbol's maximum drawdown trough, each with its ``earlier_peak``.

    A minute's high and low, together with the earlier peak, bound the largest drawdown ending in that minute.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("minute_ms")
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def drawdown_from(price_col: str) -> Column:
        """Return the drawdown to the minute's low from ``price_col`` or a higher earlier peak. Earlier minutes win ties."""
        drawdown = _drawdown(col("low"), greatest("earlier_peak.price", price_col))
        return struct(drawdown.alias("depth"), (-col("minute_ms")).alias("negated_ms"))

    return (
        trades.groupBy("symbol", "minute_ms")
        .agg(F.max(_peak_struct()).alias("high"), F.min("price").alias("low"))
        .withColumn("earlier_peak", F.max("high").over(preceding_window))
        .withColumn("certain_fall", F.max(drawdown_from("low")).over(full_window))
        .filter(drawdown_from("high.price") >= col("certain_fall"))
        .select("symbol", "minute_ms", "earlier_peak")
    )


def max_drawdown(trades: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Compute the maximum drawdown per symbol, returning the earliest one in case of a tie.

    Only candidate minutes are shuffled and scanned at trade level.
    """
    df = filter_valid_price(trades).select(
        "symbol", *TRADE_ORDER, floor_to("event_time", MINUTE_MS).alias("minute_ms")
    )
    candidate_minutes = materialize(_find_drawdown_candidates(df), "drawdown-minutes")
    df = materialize(
        df.join(candidate_minutes, ["symbol", "minute_ms"]), "drawdown-trades"
    )
    df = deduplicate_in_blocks(
        df,
        keys=["symbol"],
        order=TRADE_ORDER,
        block_size=MINUTE_MS,
        max_rows=rows_per_block,
    )
    peak = {"peak": greatest("earlier_peak", _peak_struct())}
    drawdown = _drawdown(col("price"), col("peak.price"))
    return (
        with_running_aggregate(
            df,
            F.max,
            peak,
            keys=["symbol"],
            order=["block", *TRADE_ORDER],
            block_size=1,
        )
        .groupBy("symbol")
        .agg(F.min(struct(0 - drawdown, *TRADE_ORDER, "peak")).alias("trough"))
        .selectExpr(
            "symbol",
            "-trough.peak.negated_ms AS peak_ms",
            "trough.peak.price AS peak_price",
            "trough.event_time AS trough_ms",
            "trough.price AS trough_price",
            "1 - trough.price / trough.peak.price AS drawdown",
        )
    )


def clipped_vwap(
    trades: DataFrame, max_deviations: float = 3.0, max_iterations: int = 5
) -> DataFrame:
    """Compute hourly VWAP and price range, sigma clipping until no outliers remain or ``max_iterations`` is reached.

    Trades are aggregated by price level once. An hour's remaining prices always form one contiguous range,
    so each iteration needs only one row of statistics per hour and processes only hours that still have outliers.
    """
    group_keys = ["symbol", "hour_ms"]
    price_levels = materialize(
        filter_valid_time(trades)
        .groupBy("symbol", floor_to("event_time", HOUR_MS).alias("hour_ms"), "price")
        .agg(count("*").alias("rows"), F.sum("quantity").alias("quantity")),
        "price-levels",
    )

    def is_outlier(price_col: str) -> Column:
        z_score = try_divide(F.abs(col(price_col) - col("mean")), col("stddev"))
        exceeds_threshold = (z_score > max_deviations) & (
            F.round(z_score, 6) > max_deviations
        )
        return (col("low_price") < col("high_price")) & exceeds_threshold.eqNullSafe(
            True
        )

    aggregates = [
        F.sum("rows").alias("kept_rows"),
        coalesce(F.max("all_rows"), F.sum("rows")).alias("all_rows"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        vwap().alias("vwap"),
        pooled_mean(col("rows"), col("price")).alias("mean"),
        pooled_stddev(col("rows"), col("price"), lit(0.0)).alias("stddev"),
    ]
    has_outlier = is_outlier("low_price") | is_outlier("high_price")
    is_inlier = col("price").between(col("low_price"), col("high_price")) & ~is_outlier(
        "price"
    )

    remaining_levels = price_levels.withColumn("all_rows", lit(None).cast("bigint"))
    results = []
    for iteration in range(max_iterations + 1):
        hourly_stats = (
            remaining_levels.groupBy(*group_keys)
            .agg(*aggregates)
            .withColumn("goes_on", has_outlier & (iteration < max_iterations))
        )
        hourly_stats = materialize(hourly_stats, "clipped-hours")
        results.append(
            hourly_stats.filter("NOT goes_on").withColumn("rounds", lit(iteration))
        )
        pending_hours = hourly_stats.filter("goes_on")
        if pending_hours.isEmpty():
            break
        remaining_levels = price_levels.join(pending_hours, group_keys).filter(
            is_inlier
        )
    return reduce(DataFrame.unionByName, results).selectExpr(
        *group_keys,
        "rounds",
        "kept_rows",
        "all_rows - kept_rows AS removed_rows",
        "low_price",
        "high_price",
        "vwap"
    )
