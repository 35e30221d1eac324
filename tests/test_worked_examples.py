"""Tests that run queries on small inputs and compare them with hand-calculated results."""

from datetime import date

import pytest

from tests.support import (
    T0,
    assert_rows_equal,
    frame_text,
    frames,
    record,
    trade,
    write_tables,
)
from tickloom.functions.epoch import HOUR_MS, MINUTE_MS
from tickloom.plans.catalog import discover_queries
from tickloom.schemas import TRADE_TOPIC

QUERIES = discover_queries()


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def make_trade_records(*trades) -> list[tuple]:
    return [record(offset, row) for offset, row in enumerate(trades)]


def test_twap_carries_price_into_next_hour_and_to_end_of_hour(query):
    trades = [
        trade(minute * MINUTE_MS, price=p, quantity=q)
        for minute, p, q in [(30, 10, 1), (45, 20, 3), (75, 40, 1)]
    ]
    expected = [
        ("AAA", T0, HOUR_MS // 2, 15.0, 17.5),
        ("AAA", T0 + HOUR_MS, HOUR_MS, 35.0, 40.0),
    ]
    assert_rows_equal(query("hourly_twap", trades=trades), expected)


def test_slippage_uses_latest_closed_window(query):
    trades = [
        trade(0, price=10),
        trade(7_999, price=30),
        trade(8_000, price=20),
        trade(HOUR_MS, price=50),
    ]
    result_df = query("vwap_slippage", trades=trades).select(
        "price", "window_end_ms", "vwap_1m", "price_ratio"
    )
    unmatched = [(price, None, None, None) for price in (10.0, 30.0)]
    assert_rows_equal(
        result_df,
        [*unmatched, (20.0, T0 + 5_000, 10.0, 2.0), (50.0, T0 + 65_000, 25.0, 2.0)],
    )


def test_latency_incident_spans_consecutive_windows_with_majority_red_readings(query):
    readings = {
        0: 1_000,
        5_000: 2_500,
        5_001: 1_200,
        5_002: 10,
        10_000: 3_000,
        10_001: 999,
        15_000: 1_001,
    }
    polls = [
        (n, n % 2, "AAA", T0 + ms, T0 + ms - latency)
        for n, (ms, latency) in enumerate(readings.items())
    ]
    expected = [
        (T0, T0 + 10_000, 4, 3, 2, 2_500),
        (T0 + 15_000, T0 + 20_000, 1, 1, 1, 1_001),
    ]
    assert_rows_equal(query("latency_incidents", polls=polls), expected)


def test_record_dropped_as_late_changes_only_final_candle(query):
    records = make_trade_records(
        trade(10, price=5),
        trade(63_000),
        trade(0, price=9, quantity=2),
        trade(1, "BBB", price=3),
    )
    live = (5.0, 5.0, 5.0, 5.0, 1.0)
    final = (9.0, 9.0, 5.0, 5.0, 3.0)
    expected = [
        ("AAA", T0 + 60_000, 1, *live, *final),
        ("BBB", T0 + 60_000, 1, *[None] * 5, *[3.0] * 4, 1.0),
    ]
    assert_rows_equal(query("candle_corrections", trade_records=records), expected)


def test_delivery_reconciliation_reports_each_mismatch_type(query):
    frame_trades = [trade(0, trade_id=trade_id) for trade_id in (1, 2, 4, 5)] + [
        trade(9, trade_id=6)
    ]
    records = make_trade_records(
        *(trade(0, trade_id=trade_id) for trade_id in (1, 3, 5, 5)),
        trade(0, trade_id=4, price=2),
    )
    result_df = query(
        "delivery_reconciliation",
        raw_frames=frames(map(frame_text, frame_trades)),
        trade_records=records,
    )
    statuses = ["matched", "not_published", "no_frame", "altered", "count_differs"]
    assert_rows_equal(result_df.select("trade_id", "status"), enumerate(statuses, 1))


def test_candle_gap_is_forward_filled_with_close_for_up_to_one_hour(query):
    result_df = query(
        "filled_candles",
        trades=[trade(0, price=3), trade(1, price=4), trade(90 * MINUTE_MS, price=7)],
    )
    filled = [(T0 + age * MINUTE_MS, 4.0, 0.0, age) for age in range(1, 61)]
    expected = [(T0, 3.0, 2.0, 0), *filled, (T0 + 90 * MINUTE_MS, 7.0, 1.0, 0)]
    assert_rows_equal(
        result_df.select(
            "window_start_ms", "open_1m", "volume_1m_tumble", "age_minutes"
        ),
        expected,
    )


def test_half_tick_rounds_up_to_next_price_level(query):
    trades = [
        trade(0, price=4.5),
        trade(1, price=4.75, quantity=2),
        trade(2, price=9.5),
        trade(3, "UNLISTED"),
    ]
    result_df = query(
        "volume_profile", trades=trades, markets=[("AAA", "A", "DENQ", 0.5)]
    )
    group_key = ("AAA", date(2026, 6, 30))
    assert_rows_equal(
        result_df,
        [(*group_key, 0, 1, 1.0, 0.25, 0.25), (*group_key, 10, 2, 3.0, 0.75, 1.0)],
    )


def test_clock_drift_misclassifies_green_reading_as_yellow(query):
    probes = [(1, 1, T0, T0, T0), (2, 1, T0 + 2_000, T0 + 2_000, T0 + 1_800)]
    polls = [
        (n, 1, "AAA", T0 + ms, T0 + ms - 400) for n, ms in enumerate((1_000, 3_000))
    ]
    assert_rows_equal(
        query("calibration_error", polls=polls, clock_probes=probes),
        [(1, 2, 100.0, 200, 1)],
    )


def test_key_audit_counts_null_keys_mismatched_keys_and_misrouted_records(query):
    partition_key_pairs = [(2, b"AAA"), (2, None), (2, b"aaa"), (0, b"AAA")]
    value = record(0, trade(0))[-1]
    records = [
        (offset, TRADE_TOPIC, partition, T0, key, value)
        for offset, (partition, key) in enumerate(partition_key_pairs)
    ]
    assert_rows_equal(
        query("record_key_audit", trade_records=records), [("AAA", 4, 1, 1, 2, 2, 1)]
    )


def test_partition_that_never_resumes_is_stalled_until_end_of_log(query):
    appends = [(0, 0), (0, 30_000), (0, 600_000), (1, 10_000)]
    records = [
        record(n, b"", partition=partition, appended=ms)
        for n, (partition, ms) in enumerate(appends)
    ]
    expected = [
        (0, T0 + 30_000, T0 + 600_000, 570_000),
        (1, T0 + 10_000, None, 590_000),
    ]
    assert_rows_equal(
        query("partition_stalls", trade_records=records).drop("topic"), expected
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("minute_candles", 1),
        ("sliding_metrics", 12),
        ("open_close_order_audit", 0),
        ("trade_time_rejects", 2),
    ],
)
def test_queries_handle_min_and_max_long_timestamps(query, name, rows):
    trades = [trade(0), trade(2**63 - 1 - T0), trade(-(2**63) - T0)]
    assert (
        len(
            query(
                name, trades=trades, trade_records=make_trade_records(*trades)
            ).collect()
        )
        == rows
    )


def test_backtest_fills_at_first_price_after_each_candle_closes(query):
    # An up candle, a down candle, then two candles that map to the same fill; the later of the two is up.
    prices = {
        0: 10,
        1: 11,
        62_999: 30,
        63_000: 12,
        123_000: 18,
        124_000: 9,
        180_000: 5,
        600_000: 6,
    }
    result_df = query(
        "trend_backtest",
        trades=[trade(ms, price=price) for ms, price in prices.items()],
    )
    expected = [
        (T0 + 63_000, 12.0, T0 + 123_000, 18.0, 1.5, 1.5),
        (T0 + 600_000, 6.0, None, None, None, 1.5),
    ]
    assert_rows_equal(result_df.drop("symbol"), expected)


def test_markout_is_signed_by_taker_side_and_weighted_by_quantity(query):
    trades = [
        trade(0, price=100, quantity=3),
        trade(1_000, price=110, is_buyer_maker=True),
        trade(2_000, price=132),
    ]
    assert_rows_equal(
        query("trade_markouts", trades=trades), [("AAA", T0, 1_000, 2, 1, 1, 250.0)]
    )


def test_market_index_is_rebalanced_hourly_and_chain_linked(query):
    prices = [
        (0, "A", 30),
        (0, "B", 10),
        (60, "A", 60),
        (61, "B", 5),
        (62, "NEW", 35),
        (120, "NEW", 70),
        (300, "A", 1),
    ]
    trades = [
        trade(minute * MINUTE_MS, symbol, price=price)
        for minute, symbol, price in prices
    ]
    markets = [(symbol, symbol, "DENQ", 1.0) for symbol in ("A", "B", "NEW")]
    expected = [
        (60, 2, 1, 0, 175.0),
        (61, 2, 1, 1, 162.5),
        (62, 2, 1, 1, 162.5),
        (120, 3, 1, 0, 162.5 * 1.35),
    ]
    result_df = query("market_index", trades=trades, markets=markets)
    assert_rows_equal(
        result_df, [(T0 + minute * MINUTE_MS, *rest) for minute, *rest in expected]
    )


def test_each_run_is_reconciled_under_its_own_watermark(query):
    trades = [(1, *trade(0, trade_id=1, price=2)), (2, *trade(HOUR_MS))]
    stored_metrics = {
        "volume": "1.0000005",
        "trade_count": " +1",
        "global_vwap": "2.1",
        "event_time": "1e3",
        "vwap_1m": "2",
    }
    store_rows = [
        (1, "AAA_volume_agg", field, value) for field, value in stored_metrics.items()
    ]
    result_df = query("store_reconciliation", run_trades=trades, run_stores=store_rows)
    statuses = ["matched", "matched", "differs", "malformed", "unexpected"]
    expected = [(1, *pair) for pair in zip(stored_metrics, statuses)] + [
        (2, field, "missing") for field in list(stored_metrics)[:4]
    ]
    assert_rows_equal(result_df.select("run_id", "metric_field", "status"), expected)
