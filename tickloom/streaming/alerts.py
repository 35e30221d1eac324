"""Alerts for trades that deviate from their symbol's VWAP for the previous minute.

Joining the stream to its own windows would put every trade through the state store. However, a trade only
needs buffering while the previous minute's window is open, during the first seconds of a minute. Each batch
is therefore evaluated with a regular join and passes only two small state tables to the next: the sums for
the latest minutes and the pending trades.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, try_divide

from tickloom.functions.epoch import floor_to
from tickloom.operators.metrics import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    filter_valid_price_and_quantity,
    filter_invalid_time,
)
from tickloom.schemas import DOUBLE, LONG, STRING, schema_of
from tickloom.sources.batches import BatchTable, QuarantiningTable
from tickloom.streaming.runner import Streams
from tickloom.streaming.windows import compute_watermark
from tickloom.workspace import cached

_TRADE_SCHEMA = schema_of(symbol=STRING, trade_id=LONG, event_time=LONG, price=DOUBLE)
_PENDING_TRADES_SCHEMA = schema_of(_TRADE_SCHEMA, minute_ms=LONG)
_MINUTE_SUMS_SCHEMA = schema_of(
    symbol=STRING, minute_ms=LONG, event_time=LONG, quantity=DOUBLE, notional=DOUBLE
)
PRICE_ALERTS_SCHEMA = schema_of(
    _TRADE_SCHEMA, reference_vwap=DOUBLE, price_ratio=DOUBLE
)


def start_price_alerts(
    streams: Streams,
    trades: DataFrame,
    path: str,
    tolerance: float = 0.01,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
) -> QuarantiningTable:
    """Start a query that appends trades deviating by more than ``tolerance`` to the table at ``path``.

    Each alert is written exactly once. Trades that arrive after their own window has closed, or have an invalid
    event time, cannot be evaluated and are quarantined.
    """
    alerts_table = QuarantiningTable(streams.spark, path, PRICE_ALERTS_SCHEMA)
    sums_table = BatchTable(
        streams.spark, f"{streams.progress_dir}/alert-sums", _MINUTE_SUMS_SCHEMA
    )
    pending_table = BatchTable(
        streams.spark, f"{streams.progress_dir}/alert-waiting", _PENDING_TRADES_SCHEMA
    )
    size_ms = windowing.size_ms
    minute = col("minute_ms")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_sums = sums_table.read_batch(batch_id - 1)
        watermark = compute_watermark(previous_sums, windowing.delay_ms)
        valid = filter_valid_price_and_quantity(batch).withColumn(
            "minute_ms", floor_to("event_time", size_ms)
        )
        on_time = valid.filter(minute + size_ms > watermark)
        late = valid.filter(minute + size_ms <= watermark).select(
            *batch.columns, lit("late").alias("reason")
        )
        with cached(batch):
            all_sums = _aggregate_minute_sums(
                on_time, previous_sums.filter(minute + 2 * size_ms > watermark)
            )
            sums_table.hand_on(
                _select_reference_minutes(all_sums, watermark, tolerance, windowing),
                batch_id,
            )
            new_sums = sums_table.read_batch(batch_id)
            pending = on_time.select(*_PENDING_TRADES_SCHEMA.names).unionByName(
                pending_table.read_batch(batch_id - 1)
            )
            is_ready = _is_reference_closed(
                compute_watermark(new_sums, windowing.delay_ms), windowing
            )
            pending_table.hand_on(pending.filter(~is_ready), batch_id)
            alerts = _find_price_alerts(
                pending.filter(is_ready), new_sums, tolerance, size_ms
            )
            alerts_table.record(
                alerts, filter_invalid_time(batch).unionByName(late), batch_id
            )

    streams.start(
        "alerts",
        trades.select(*_TRADE_SCHEMA.names, "quantity").writeStream.foreachBatch(
            process_batch
        ),
    )
    return alerts_table


def _aggregate_minute_sums(trades: DataFrame, previous_sums: DataFrame) -> DataFrame:
    """Aggregate the latest event time and the running quantity and notional per symbol and minute.

    ``low`` and ``high`` are the minimum and maximum prices in ``trades`` only.
    """
    totals = [F.sum(name).alias(name) for name in ("quantity", "notional")]
    price_bounds = F.min("price").alias("low"), F.max("price").alias("high")
    return (
        trades.withColumn("notional", expr("price * quantity"))
        .select(*_MINUTE_SUMS_SCHEMA.names, "price")
        .unionByName(previous_sums, allowMissingColumns=True)
        .groupBy("symbol", "minute_ms")
        .agg(F.max("event_time").alias("event_time"), *totals, *price_bounds)
    )


def _select_reference_minutes(
    sums: DataFrame, watermark: int, tolerance: float, windowing: WindowConfig
) -> DataFrame:
    """Select the reference minutes that can still raise an alert, few enough to join without shuffling the trades.

    These are a symbol's latest minutes, minutes reached by earlier batches that pending trades may depend on, and
    minutes whose VWAP puts the next minute's low or high outside the tolerance.
    """
    minute = col("minute_ms")
    window = Window.partitionBy("symbol").orderBy("minute_ms")
    max_time = F.max("event_time").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_latest = minute + 2 * windowing.size_ms > max_time - windowing.delay_ms
    may_have_pending = minute <= watermark + windowing.delay_ms
    has_next_minute = lead(minute).over(window) == minute + windowing.size_ms
    low, high = (
        try_divide(lead(name).over(window), expr("notional / quantity"))
        for name in ("low", "high")
    )
    raises_alert = has_next_minute & (
        _exceeds_tolerance(low, tolerance) | _exceeds_tolerance(high, tolerance)
    )
    return sums.withColumn(
        "is_needed", is_latest | may_have_pending | raises_alert
    ).filter("is_needed")


def _is_reference_closed(watermark: int, windowing: WindowConfig) -> Column:
    """Check whether a trade's previous minute has closed. Always true once the watermark is in the latest minute."""
    max_time = watermark + windowing.delay_ms
    return (
        lit(True)
        if max_time - max_time % windowing.size_ms <= watermark
        else col("minute_ms") <= watermark
    )


def _exceeds_tolerance(ratio: Column, tolerance: float) -> Column:
    """Check whether a price ratio is outside the tolerance, rounding to ignore floating-point noise."""
    bounds = round(1 - tolerance, 9), round(1 + tolerance, 9)
    return ~ratio.between(*bounds) & ~F.round(ratio, 9).between(*bounds)


def _find_price_alerts(
    trades: DataFrame, sums: DataFrame, tolerance: float, size_ms: int
) -> DataFrame:
    """Return the trades that deviate from the previous minute's VWAP by more than ``tolerance``."""
    reference_vwaps = sums.selectExpr(
        "symbol",
        f"minute_ms + {size_ms} AS minute_ms",
        "notional / quantity AS reference_vwap",
    )
    return (
        trades.join(reference_vwaps, ["symbol", "minute_ms"])
        .withColumn("price_ratio", try_divide("price", "reference_vwap"))
        .filter(_exceeds_tolerance(col("price_ratio"), tolerance))
    )
