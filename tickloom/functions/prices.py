"""Aggregates and labels over the trade columns, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

# Sort key for a symbol's trades. It is a total order, so open and close prices never depend on arrival order.
TRADE_ORDER = ("event_time", "trade_id", "price")


def null_unless(condition: Column | None, value: Column) -> Column:
    """Return ``value``, or null where the optional ``condition`` is not met, so that aggregates skip the row."""
    return value if condition is None else when(condition, value)


def notional(condition: Column | None = None) -> Column:
    """Sum the notional value, in the quote asset, of trades matching ``condition``."""
    return F.sum(null_unless(condition, expr("price * quantity")))


def vwap(condition: Column | None = None) -> Column:
    """Compute the volume-weighted average price of trades matching ``condition``; null if there is no volume."""
    return try_divide(
        notional(condition), F.sum(null_unless(condition, col("quantity")))
    )


def first_trade(condition: Column | None = None) -> Column:
    """Return the group's earliest trade matching ``condition``. Merge partial aggregates with ``min``."""
    return F.min(null_unless(condition, struct(*TRADE_ORDER)))


def last_trade(condition: Column | None = None) -> Column:
    """Return the group's latest trade matching ``condition``. Merge partial aggregates with ``max``."""
    return F.max(null_unless(condition, struct(*TRADE_ORDER)))


def ohlcv(aliases: Sequence[str], condition: Column | None = None) -> list[Column]:
    """Return open, high, low, close and volume aggregates of trades matching ``condition``, named by ``aliases``."""
    price = null_unless(condition, col("price"))
    quantity = null_unless(condition, col("quantity"))
    aggregates = (
        first_trade(condition)["price"],
        F.max(price),
        F.min(price),
        last_trade(condition)["price"],
        F.sum(quantity),
    )
    return [
        aggregate.alias(name)
        for name, aggregate in zip(aliases, aggregates, strict=True)
    ]


def pooled_mean(row_count: Column, mean: Column) -> Column:
    """Combine partial counts and means into the overall mean."""
    return F.sum(row_count * mean) / F.sum(row_count)


def pooled_stddev(
    row_count: Column, mean: Column, squared_deviations: Column
) -> Column:
    """Combine the moments of partial aggregates into the overall sample standard deviation.

    The total sum of squares is the within-group plus the between-group sum (Chan, Golub and LeVeque, 1983).
    The latter uses Spark's online covariances, which are centred incrementally. Raw sums of squares
    would suffer catastrophic cancellation for a price of 50,000 that moves by cents.
    """
    between_sum_squares = count(mean) * (
        covar_pop(row_count * mean, mean)
        - pooled_mean(row_count, mean) * covar_pop(row_count, mean)
    )
    total_sum_squares = F.sum(squared_deviations) + greatest(
        between_sum_squares, lit(0.0)
    )
    return sqrt(try_divide(total_sum_squares, F.sum(row_count) - 1))


def candle_trend(open_price: Column, close_price: Column) -> Column:
    """Label a candle ``Pending`` if its open is 0 (not yet set), else ``Bullish`` (including flat) or ``Bearish``."""
    return (
        when(open_price == 0, "Pending")
        .when(close_price >= open_price, "Bullish")
        .when(close_price < open_price, "Bearish")
    )
