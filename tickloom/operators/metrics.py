"""Per-symbol metrics: cumulative totals, sliding windows and candles.

All three use partial aggregation before the shuffle, so a symbol with a third of
all trades shuffles no more data than any other continuously traded symbol.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    call_function,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.epoch import (
    HOUR_MS,
    MAX_EVENT_MS,
    MINUTE_MS,
    floor_to,
    utc_text,
)
from tickloom.functions.prices import (
    candle_trend,
    notional,
    ohlcv,
    null_unless,
    pooled_stddev,
    vwap,
)
from tickloom.operators.ordered import join_lookup_table
from tickloom.schemas import ARCHIVE_PARTITION_COLUMNS, CANDLE_FIELDS, SLIDING_FIELDS
from tickloom.workspace import materialize

# Panes are merged in blocks of this many window lengths; only a block's last window length is shuffled twice.
_WINDOW_LENGTHS_PER_BLOCK = 30
# Each summary row tracks its non-empty panes in a single integer bitmask.
_PANES_PER_SUMMARY = 60
_MAX_TIME_RANGES = 32


@dataclass(frozen=True)
class WindowConfig:
    """Window and candle duration, slide interval, and watermark delay."""

    size_ms: int = MINUTE_MS
    slide_ms: int = 5_000
    delay_ms: int = 3_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.slide_ms <= self.size_ms
            or self.size_ms % self.slide_ms
            or self.delay_ms < 0
        ):
            raise ValueError(
                "The size must be a multiple of a positive slide, and the delay at least 0."
            )


DEFAULT_WINDOW_CONFIG = WindowConfig()


def has_valid_event_time() -> Column:
    return col("event_time").between(-MAX_EVENT_MS, MAX_EVENT_MS)


def filter_valid_time(trades: DataFrame) -> DataFrame:
    """Keep trades whose event time is in range for windowing. Duplicates and prices defaulted to 0.0 are retained."""
    return trades.filter(has_valid_event_time())


def filter_invalid_time(trades: DataFrame) -> DataFrame:
    """Return the trades excluded by :func:`filter_valid_time`, with the rejection ``reason``."""
    reason = when(isnull("event_time"), "no_event_time").otherwise(
        "event_time_out_of_range"
    )
    return trades.filter(isnull("event_time") | ~has_valid_event_time()).withColumn(
        "reason", reason
    )


def filter_valid_price(trades: DataFrame) -> DataFrame:
    """Keep trades with a valid event time and a positive price."""
    return filter_valid_time(trades).filter("price > 0")


def filter_valid_price_and_quantity(trades: DataFrame) -> DataFrame:
    """Keep trades with a valid event time and a positive price and quantity."""
    return filter_valid_price(trades).filter("quantity > 0")


def final_watermark(
    trades: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> Column:
    """Return a scalar subquery for the watermark shared by all symbols. Windows ending at or before it are closed."""
    return (
        filter_valid_time(trades).agg(F.max("event_time") - windowing.delay_ms).scalar()
    )


def cumulative_metrics(trades: DataFrame) -> DataFrame:
    """Compute volume, trade count, VWAP and latest event time per symbol for a batch or streaming DataFrame."""
    return (
        trades.filter("event_time IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.sum("quantity").alias("volume"),
            count("trade_id").alias("trade_count"),
            vwap().alias("global_vwap"),
            F.max("event_time").alias("event_time"),
        )
    )


def sliding_aggregates(condition: Column | None = None) -> list[Column]:
    """Build the aggregate expressions for one sliding window, optionally limited to trades matching ``condition``."""
    price = null_unless(condition, col("price"))
    spread = F.max(price) - F.min(price)
    return [
        vwap(condition).alias("vwap_1m"),
        F.sum(null_unless(condition, col("quantity"))).alias("volume_1m"),
        # Merging partial moments across tasks introduces floating-point error even when all prices are equal.
        when(spread > 0, stddev_samp(price)).otherwise(0.0).alias("volatility_1m"),
        spread.alias("spread_1m"),
    ]


def candle_aggregates(condition: Column | None = None) -> list[Column]:
    """Build the OHLCV aggregate expressions for one candle, optionally limited to trades matching ``condition``."""
    return ohlcv(
        ("open_1m", "high_1m", "low_1m", "close_1m", "volume_1m_tumble"), condition
    )


def sliding_metrics(
    trades: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Compute metrics for each symbol and non-empty sliding window.

    Trades are aggregated once into panes of one slide interval, and only the panes are exploded into
    overlapping windows (Li et al., "No Pane, No Gain", 2005). That explode happens after the shuffle.
    """
    size = windowing.size_ms
    slide = windowing.slide_ms
    block_size = size * _WINDOW_LENGTHS_PER_BLOCK
    panes = (
        filter_valid_time(trades)
        .groupBy("symbol", floor_to("event_time", slide).alias("pane_ms"))
        .agg(
            count("*").alias("rows"),
            avg("price").alias("mean"),
            (var_pop("price") * count("*")).alias("squared_deviations"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum("quantity").alias("volume"),
            notional().alias("notional"),
        )
    )
    first_end = col("pane_ms") + slide
    last_end = col("pane_ms") + size
    block_start = col("block_ms")
    block_starts = sequence(
        floor_to(first_end, block_size), floor_to(last_end, block_size), lit(block_size)
    )
    window_ends = sequence(
        greatest(first_end, block_start),
        least(last_end, block_start + block_size - 1),
        lit(slide),
    )
    spread = F.max("high") - F.min("low")
    volatility = pooled_stddev(col("rows"), col("mean"), col("squared_deviations"))
    return (
        panes.withColumn("block_ms", explode(block_starts))
        .repartition("symbol", "block_ms")
        .withColumn("window_end_ms", explode(window_ends))
        .groupBy("symbol", "block_ms", "window_end_ms")
        .agg(
            try_divide(F.sum("notional"), F.sum("volume")).alias("vwap_1m"),
            F.sum("volume").alias("volume_1m"),
            when(spread > 0, volatility).otherwise(0.0).alias("volatility_1m"),
            spread.alias("spread_1m"),
        )
        .withColumn("window_start_ms", col("window_end_ms") - size)
        .select("symbol", "window_start_ms", "window_end_ms", *SLIDING_FIELDS)
    )


def candles(trades: DataFrame, *others: Column, size_ms: int = MINUTE_MS) -> DataFrame:
    """Compute OHLCV candles, plus any extra aggregates in ``others``, for each symbol and non-empty tumbling window."""
    window_end = col("window_start_ms") + size_ms
    return (
        filter_valid_time(trades)
        .groupBy("symbol", floor_to("event_time", size_ms).alias("window_start_ms"))
        .agg(window_end.alias("window_end_ms"), *candle_aggregates(), *others)
        .withColumn("candle_end_time", utc_text("window_end_ms"))
    )


def build_candle_history(
    trades: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return all candles with their ``trend`` and an ``is_closed`` flag based on the final watermark."""
    return candles(trades, size_ms=windowing.size_ms).withColumns(
        {
            "trend": candle_trend(col("open_1m"), col("close_1m")),
            "is_closed": col("window_end_ms") <= final_watermark(trades, windowing),
        }
    )


def latest_closed_windows(
    trades: DataFrame, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> DataFrame:
    """Return each symbol's latest closed sliding window and its latest closed candle, if any.

    The first pass scans two columns to find the window end times. The second reads only the hours
    containing those windows, so the rest of the history is never windowed.
    """
    return _aggregate_latest_windows(
        trades, _summarize_panes(trades, windowing, ()), windowing, ()
    )


def compute_final_metrics(
    trades: DataFrame,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative totals together with :func:`latest_closed_windows`, sharing the first pass.

    Totals, windows and the watermark are computed per group of the ``by`` columns, which must not be null.
    """
    sum_aggregates = {
        "volume": F.sum("quantity"),
        "trade_count": count("trade_id"),
        "notional": notional(),
    }
    aggregates = {**sum_aggregates, "newest_ms": F.max("event_time")}
    summaries = _summarize_panes(
        trades, windowing, by, *(expr.alias(name) for name, expr in aggregates.items())
    )
    totals = summaries.groupBy(*by, "symbol").agg(
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
        try_divide(F.sum("notional"), F.sum("volume")).alias("global_vwap"),
        F.max("newest_ms").alias("event_time"),
    )
    return totals.join(
        _aggregate_latest_windows(trades, summaries, windowing, by),
        [*by, "symbol"],
        "left",
    )


def _summarize_panes(
    trades: DataFrame, windowing: WindowConfig, by: Sequence[str], *others: Column
) -> DataFrame:
    """Compute a bitmask of non-empty ``panes``, the latest valid event time and ``others`` per symbol and pane range."""
    event_time = when(has_valid_event_time(), col("event_time"))
    span_ms = _PANES_PER_SUMMARY * windowing.slide_ms
    pane_bit = _bit_mask(pmod(event_time, lit(span_ms)) / windowing.slide_ms)
    grouped = trades.filter("event_time IS NOT NULL").groupBy(
        *by, "symbol", floor_to(event_time, span_ms).alias("start_ms")
    )
    return materialize(
        grouped.agg(
            bit_or(pane_bit).alias("panes"),
            F.max(event_time).alias("event_time"),
            *others,
        ),
        "panes",
    )


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), place.cast("int"))


def _aggregate_latest_windows(
    trades: DataFrame, summaries: DataFrame, windowing: WindowConfig, by: Sequence[str]
) -> DataFrame:
    size = windowing.size_ms
    slide = windowing.slide_ms
    event_time = col("event_time")

    def last_pane_before(cutoff: Column) -> Column:
        pane_count = least(
            greatest((cutoff - col("start_ms")) / slide, lit(0)),
            lit(_PANES_PER_SUMMARY),
        )
        pane_bits = col("panes").bitwiseAND(_bit_mask(pane_count) - 1)
        return when(
            pane_bits > 0,
            col("start_ms") + (length(F.bin(pane_bits)) - 1).cast("bigint") * slide,
        )

    watermarks = summaries.groupBy(*by).agg(
        (F.max(event_time) - windowing.delay_ms).alias("watermark_ms")
    )
    with_watermark = (
        join_lookup_table(summaries, watermarks, by)
        if by
        else summaries.withColumn("watermark_ms", watermarks.scalar())
    )
    sliding_cutoff = floor_to("watermark_ms", slide)
    candle_cutoff = floor_to("watermark_ms", size)
    last_pane = last_pane_before(sliding_cutoff)
    window_ends = with_watermark.groupBy(*by, "symbol").agg(
        F.max(
            when(last_pane.isNotNull(), least(last_pane + size, sliding_cutoff))
        ).alias("sliding_end_ms"),
        F.max(floor_to(last_pane_before(candle_cutoff), size) + size).alias(
            "candle_end_ms"
        ),
    )
    window_ends = materialize(window_ends, "window-ends")
    window_bounds = [
        (col(end_col) - size, col(end_col) - 1)
        for end_col in ("sliding_end_ms", "candle_end_ms")
    ]
    in_window, in_candle = (event_time.between(*bounds) for bounds in window_bounds)
    required_times = window_ends.select(
        explode(array(*window_bounds[0], *window_bounds[1])).alias("event_time")
    )
    # Group by a struct: grouping by the join key would prevent Spark from splitting skewed partitions in the join.
    return (
        _prune_by_time_ranges(trades, required_times, HOUR_MS * -(-size // HOUR_MS))
        .join(window_ends, [*by, "symbol"])
        .filter(in_window | in_candle)
        .groupBy(struct(*window_ends.columns).alias("ends"))
        .agg(*sliding_aggregates(in_window), *candle_aggregates(in_candle))
        .select("*", "ends.*", utc_text("ends.candle_end_ms").alias("candle_end_time"))
        .select(
            *by,
            "symbol",
            "sliding_end_ms",
            *SLIDING_FIELDS,
            "candle_end_ms",
            *CANDLE_FIELDS,
        )
    )


def _prune_by_time_ranges(
    trades: DataFrame, required_times: DataFrame, bucket_ms: int
) -> DataFrame:
    """Filter trades to time ranges covering ``required_times``, using partition pruning and predicate pushdown.

    Collects one value per time bucket. Merging them into ranges skips only the widest gaps, so extra trades may remain.
    """
    bucket_starts = sorted(
        row[0]
        for row in required_times.dropna()
        .select(floor_to("event_time", bucket_ms))
        .distinct()
        .collect()
    )
    if not bucket_starts:
        return trades.limit(0)
    gaps = [
        (start + bucket_ms, next_start)
        for start, next_start in pairwise(bucket_starts)
        if start + bucket_ms < next_start
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    bounds = sorted(
        [
            bucket_starts[0],
            *(bound for gap in widest_gaps for bound in gap),
            bucket_starts[-1] + bucket_ms,
        ]
    )

    def in_time_ranges(time_ms: Column) -> Column:
        return reduce(
            or_,
            (
                time_ms.between(start, end - 1)
                for start, end in zip(bounds[::2], bounds[1::2])
            ),
        )

    if set(ARCHIVE_PARTITION_COLUMNS) <= set(trades.columns):
        trades = trades.filter(
            in_time_ranges(
                F.expr(f"(unix_date(trade_date) * 24L + trade_hour) * {HOUR_MS}")
            )
        )
    return trades.filter(in_time_ranges(col("event_time")))
