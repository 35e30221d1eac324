"""Tests for cumulative, candle and sliding-window metrics against hand-computed results."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import T0, assert_rows_equal, trade
from tickloom.operators import metrics
from tickloom.operators.metrics import WindowConfig
from tickloom.operators.store import get_latest_rows
from tickloom.schemas import SLIDING_FIELDS
from tickloom.streaming import windows

SAMPLE_TRADES = [
    trade(0, "AAA", 2, 102, 2),
    trade(0, "AAA", 1, 100, 1),
    trade(30_000, "AAA", 3, 98, 1),
    trade(59_999, "AAA", 4, 104, 4),
    trade(60_000, "AAA", 5, 103, 2),
    trade(90_000, "AAA", 6, 101, 2),
    trade(None, "AAA", 9, 999, 9),
    trade(10_000, "BBB", 7, 50, 0),
    trade(130_000, "BBB", None, 52, 3),
]


def test_cumulative_metrics(table):
    expected = [
        ("AAA", 12.0, 6, 1226 / 12, T0 + 90_000),
        ("BBB", 3.0, 1, 52.0, T0 + 130_000),
    ]
    assert_rows_equal(metrics.cumulative_metrics(table(SAMPLE_TRADES)), expected)


def test_candles(table):
    expected = [
        (
            "AAA",
            100.0,
            104.0,
            98.0,
            104.0,
            8.0,
            "2026-06-30 00:01:00.000",
            "Bullish",
            True,
        ),
        (
            "AAA",
            103.0,
            103.0,
            101.0,
            101.0,
            4.0,
            "2026-06-30 00:02:00.000",
            "Bearish",
            True,
        ),
        (
            "BBB",
            50.0,
            50.0,
            50.0,
            50.0,
            0.0,
            "2026-06-30 00:01:00.000",
            "Bullish",
            True,
        ),
        (
            "BBB",
            52.0,
            52.0,
            52.0,
            52.0,
            3.0,
            "2026-06-30 00:03:00.000",
            "Bullish",
            False,
        ),
    ]
    assert_rows_equal(
        metrics.build_candle_history(table(SAMPLE_TRADES)).drop(
            "window_start_ms", "window_end_ms"
        ),
        expected,
    )


def test_breaks_ties_by_trade_id_nulls_first_then_by_price(table):
    tied_trades = [
        trade(5, trade_id=-4, price=1),
        trade(5, price=7),
        trade(5, price=0),
        trade(5, trade_id=-4, price=2),
    ]
    candle = metrics.build_candle_history(table(tied_trades)).first()
    assert (candle.open_1m, candle.close_1m, candle.trend) == (0.0, 2.0, "Pending")


def test_sliding_metrics(table):
    actual = {
        (row.symbol, row.window_end_ms - T0): row[3:]
        for row in metrics.sliding_metrics(table(SAMPLE_TRADES)).collect()
    }
    assert len(actual) == 54
    assert actual["AAA", 5_000] == pytest.approx((304 / 3, 3, math.sqrt(2), 2))
    assert actual["AAA", 60_000] == pytest.approx((102.25, 8, math.sqrt(20 / 3), 6))
    assert actual["AAA", 65_000] == pytest.approx((720 / 7, 7, math.sqrt(31 / 3), 6))
    assert actual["AAA", 125_000] == (101, 2, 0, 0)
    assert actual["BBB", 70_000] == (None, 0, 0, 0)


def test_inactive_symbol_retains_latest_closed_windows(table):
    latest = metrics.latest_closed_windows(
        table([*SAMPLE_TRADES, trade(121_000, "NEW"), trade(125_000, "NEWER")])
    )
    expected = [
        ("AAA", T0 + 125_000, 101.0, 101.0),
        ("BBB", T0 + 70_000, None, 50.0),
        ("NEW", T0 + 125_000, 1.0, None),
    ]
    assert_rows_equal(
        latest.select("symbol", "sliding_end_ms", "vwap_1m", "close_1m"), expected
    )


TRADES = st.lists(
    st.builds(
        trade,
        st.integers(-200, 200).map(lambda seconds: seconds * 999),
        st.sampled_from(["AAA", "aaa"]),
        st.none() | st.integers(0, 5),
        st.integers(0, 40).map(lambda cents: 45_000 + cents / 100),
        st.integers(0, 4),
    ),
    min_size=60,
)


@pytest.mark.parametrize(
    "windowing",
    [WindowConfig(), WindowConfig(size_ms=6_000, slide_ms=2_000, delay_ms=0)],
)
@given(TRADES)
def test_optimized_metrics_match_direct_window_aggregation(table, windowing, rows):
    trades = table(rows).repartition(3)
    expected = windows.sliding_metrics(trades, windowing)
    assert_rows_equal(
        metrics.sliding_metrics(trades, windowing).drop("window_start_ms"), expected
    )

    closed_windows = expected.filter(
        col("window_end_ms") <= max(row[0] for row in rows) - windowing.delay_ms
    )
    latest = metrics.latest_closed_windows(trades, windowing).select(
        "symbol", "sliding_end_ms", *SLIDING_FIELDS
    )
    assert_rows_equal(
        latest, get_latest_rows(closed_windows, ["symbol"], ["window_end_ms"])
    )


@pytest.mark.parametrize(
    "settings", [{"slide_ms": 7_000}, {"slide_ms": 0}, {"size_ms": 0}, {"delay_ms": -1}]
)
def test_rejects_invalid_window_config(settings):
    with pytest.raises(ValueError):
        WindowConfig(**settings)
