"""Approximate aggregations using mergeable sketches. Memory per group is roughly independent of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    try_subtract,
    xxhash64,
)

from tickloom.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS, floor_to
from tickloom.operators.metrics import filter_valid_time

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error under 1 percent.
DISTINCT_PRECISION = 14
# This many counters keep a frequent item's count error under 0.2 percent of the total row count.
TRACKED_ITEMS = 1_500


def estimate_trade_quantiles(
    trades: DataFrame, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate price and quantity percentiles per symbol."""
    probabilities = [percent / 100 for percent in percents]
    return (
        filter_valid_time(trades)
        .groupBy("symbol")
        .agg(
            count("*").alias("trade_rows"),
            lit(list(percents)).alias("pct"),
            percentile_approx("price", probabilities, QUANTILE_ACCURACY).alias("price"),
            percentile_approx("quantity", probabilities, QUANTILE_ACCURACY).alias(
                "quantity"
            ),
        )
        .select("symbol", "trade_rows", inline(arrays_zip("pct", "price", "quantity")))
        .select("symbol", "pct", "trade_rows", "price", "quantity")
    )


def estimate_delay_percentiles(
    records: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate per-minute latency percentiles within the exchange and from the exchange to the broker."""
    delays = records.select(
        floor_to("append_ms", MINUTE_MS).alias("minute_ms"),
        try_subtract("event_time", "trade_time").alias("exchange"),
        try_subtract("append_ms", "event_time").alias("transit"),
    ).unpivot("minute_ms", ["exchange", "transit"], "stage", "delay_ms")
    clamped_delay = greatest("delay_ms", lit(0))
    estimates = percentile_approx(
        clamped_delay, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        delays.filter("delay_ms IS NOT NULL")
        .groupBy("stage", "minute_ms")
        .agg(
            count("*").alias("records"),
            *[
                estimates[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ],
            F.max(clamped_delay).alias("max_ms"),
        )
    )


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Estimate distinct trades and symbols per hour, per day and overall, using one scan to build hourly sketches."""
    key_hashes = {
        "distinct_trades": xxhash64("symbol", "trade_id"),
        "distinct_symbols": xxhash64("symbol"),
    }
    hourly_sketches = (
        filter_valid_time(trades)
        .filter("trade_id IS NOT NULL")
        .groupBy(floor_to("event_time", HOUR_MS).alias("hour"))
        .agg(
            count("*").alias("trade_rows"),
            *[
                hll_sketch_agg(key_hash, DISTINCT_PRECISION).alias(name)
                for name, key_hash in key_hashes.items()
            ],
        )
    )
    return (
        hourly_sketches.withColumns(
            {"day": floor_to("hour", DAY_MS), "all": lit(0).cast("bigint")}
        )
        .unpivot(
            ["trade_rows", *key_hashes], ["hour", "day", "all"], "grain", "period_ms"
        )
        .groupBy("grain", "period_ms")
        .agg(
            F.sum("trade_rows").alias("trade_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ],
        )
    )


def find_hot_symbols(
    records: DataFrame, period_ms: int = 10 * MINUTE_MS, min_share: float = 0.015
) -> DataFrame:
    """Find symbols estimated to account for at least ``min_share`` of a period's records."""
    # An upper bound on how many symbols can reach ``min_share``, so the top-k query omits none of them.
    top_k = min(int(2 / min_share), TRACKED_ITEMS)
    return (
        records.groupBy(floor_to("append_ms", period_ms).alias("period_ms"))
        .agg(
            count("*").alias("period_records"),
            expr(f"approx_top_k(symbol, {top_k}, {TRACKED_ITEMS})").alias("frequent"),
        )
        .select(
            "period_ms",
            "period_records",
            inline("frequent").alias("symbol", "estimated_records"),
        )
        .filter(col("estimated_records") >= col("period_records") * min_share)
        .select("period_ms", "symbol", "period_records", "estimated_records")
    )
