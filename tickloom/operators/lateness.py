"""Measure the impact of late and out-of-order topic records. All functions take valid records with ``append_ms``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
)

from tickloom.functions.epoch import floor_to, minute_end
from tickloom.functions.prices import first_trade, last_trade, ohlcv
from tickloom.operators.metrics import DEFAULT_WINDOW_CONFIG, WindowConfig
from tickloom.operators.ordered import join_lookup_table, with_running_aggregate
from tickloom.workspace import materialize

CANDIDATE_DELAYS_MS = (0, 1_000, 3_000, 10_000, 60_000, 300_000)
ARRIVAL_ORDER = ("append_ms", "partition_no", "record_offset")


def with_prior_max_event_time(records: DataFrame, *columns: str) -> DataFrame:
    """Select the append time, event time and ``columns``, adding ``frontier_ms``: the max event time appended earlier.

    The records are read twice and decoding dominates the cost, so these columns are materialized first.
    """
    arrivals = materialize(
        records.select("append_ms", "event_time", *columns), "arrivals"
    )
    per_append_time = arrivals.groupBy("append_ms").agg(
        F.max("event_time").alias("frontier_ms")
    )
    prior_max_times = with_running_aggregate(
        per_append_time,
        F.max,
        {"frontier_ms": col("frontier_ms")},
        keys=[],
        order=["append_ms"],
        inclusive=False,
    )
    return join_lookup_table(arrivals, prior_max_times, ["append_ms"])


def find_late_trades(
    records: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Find records that arrived behind the watermark and report the closed windows they missed."""
    size = windowing.size_ms
    slide = windowing.slide_ms
    event_time = col("event_time")
    watermark = col("frontier_ms") - windowing.delay_ms
    elapsed_slides = floor((watermark - floor_to(event_time, slide)) / slide)
    columns = ("partition_no", "record_offset", "symbol")
    return (
        with_prior_max_event_time(records, *columns)
        .filter(event_time < watermark)
        .select(
            *columns,
            "event_time",
            (watermark - event_time).alias("late_ms"),
            least(elapsed_slides, lit(size // slide))
            .cast("int")
            .alias("sliding_windows_missed"),
            (floor_to(event_time, size) + size <= watermark).alias("candle_missed"),
        )
    )


def compare_watermark_delays(
    records: DataFrame, delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS
) -> DataFrame:
    """Count late records, records dropped from their candle, and affected candles for each watermark delay.

    All delays are evaluated in a single pass to avoid replicating the records per delay.
    """
    event_lag_ms = col("frontier_ms") - col("event_time")
    candle_end_lag_ms = col("frontier_ms") - minute_end("event_time")
    per_candle = (
        with_prior_max_event_time(records, "symbol")
        .groupBy("symbol", minute_end("event_time"))
        .agg(
            count("*").alias("records"),
            *[
                count_if(event_lag_ms > delay).alias(f"late_{delay}")
                for delay in delays_ms
            ],
            *[
                count_if(candle_end_lag_ms >= delay).alias(f"lost_{delay}")
                for delay in delays_ms
            ],
        )
    )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    delay_stats = [
        struct(
            lit(delay).cast("bigint").alias("delay_ms"),
            sum_or_zero("records").alias("records"),
            sum_or_zero(f"late_{delay}").alias("late_records"),
            sum_or_zero(f"lost_{delay}").alias("lost_records"),
            count_if(col(f"lost_{delay}") > 0).alias("candles_affected"),
        )
        for delay in delays_ms
    ]
    return per_candle.agg(array(*delay_stats).alias("choices")).select(
        inline("choices")
    )


def candle_corrections(
    records: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return candles that missed late trades, with published (``live_``) and corrected (``final_``) OHLCV values."""
    window_end = floor_to("event_time", windowing.size_ms) + windowing.size_ms
    is_dropped = (window_end <= col("frontier_ms") - windowing.delay_ms).eqNullSafe(
        True
    )
    ohlcv_fields = ("open", "high", "low", "close", "volume")
    return (
        with_prior_max_event_time(records, "symbol", "trade_id", "price", "quantity")
        .withColumns({"window_end_ms": window_end, "is_lost": is_dropped})
        .groupBy("symbol", "window_end_ms")
        .agg(
            count_if("is_lost").alias("lost_records"),
            *ohlcv([f"live_{field}" for field in ohlcv_fields], ~col("is_lost")),
            *ohlcv([f"final_{field}" for field in ohlcv_fields]),
        )
        .filter("lost_records > 0")
    )


def open_close_order_audit(records: DataFrame) -> DataFrame:
    """Find candles whose open or close differs between event-time order and arrival order."""
    arrival = struct(*ARRIVAL_ORDER, "price")
    return (
        records.groupBy("symbol", minute_end("event_time").alias("window_end_ms"))
        .agg(
            count("*").alias("trade_rows"),
            first_trade()["price"].alias("event_open"),
            F.min(arrival)["price"].alias("arrival_open"),
            last_trade()["price"].alias("event_close"),
            F.max(arrival)["price"].alias("arrival_close"),
        )
        .filter("event_open != arrival_open OR event_close != arrival_close")
    )
