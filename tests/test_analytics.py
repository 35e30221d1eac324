"""Tests for analytics code paths that small samples do not cover: multiple tiles, time spans, batches and hops."""

import random

from tests.support import T0, assert_rows_equal, run_sql, trade, write_tables
from tickloom.functions.epoch import DAY_MS, MINUTE_MS
from tickloom.operators import correlation, execution, markets, series
from tickloom.plans.catalog import load_duckdb_sql
from tickloom.schemas import LONG, MARKETS_SCHEMA, schema_of
from tickloom.session import using_settings
from tickloom.sources.tables import read_table


def test_correlations_match_duckdb_across_tiles_and_spans(table, tmp_path):
    rng = random.Random(3)
    minutes = [
        day * DAY_MS + minute * MINUTE_MS for day in (0, 9, 18) for minute in range(14)
    ]
    rows = [
        trade(ms, f"S{n}", price=rng.uniform(9, 11))
        for n in range(9)
        for ms in minutes
        if rng.random() < 0.9
    ]
    # Constant returns: STEADY always doubles, STEPPED is constant only within each day, ALONE wherever others trade.
    rows += [trade(ms, "STEADY", price=2 ** (i % 14)) for i, ms in enumerate(minutes)]
    rows += [
        trade(ms, "STEPPED", price=(2 + i // 14) ** (i % 14))
        for i, ms in enumerate(minutes)
    ]
    rows += [trade(ms, "ALONE", price=5) for ms in minutes] + [
        trade(14 * MINUTE_MS, "ALONE", price=6)
    ]
    expected = run_sql(
        load_duckdb_sql("return_correlations"), write_tables(tmp_path, trades=rows)
    )
    paired_symbols = {
        *expected["symbol_a"].to_pylist(),
        *expected["symbol_b"].to_pylist(),
    }
    assert paired_symbols & {"STEADY", "STEPPED", "ALONE"} == {"STEPPED"}
    assert_rows_equal(
        correlation.return_correlations(table(rows), symbols_per_tile=2), expected
    )


def test_connected_components_handles_long_chain(table):
    chain = random.Random(5).sample(range(100, 160), 60)
    pairs = [*zip(chain, chain[1:]), (1, 2)]
    edges = table(
        pairs + [(b, a) for a, b in pairs], schema_of(node=LONG, neighbour=LONG)
    )
    assert_rows_equal(
        correlation.connected_components(edges),
        [(1, 1), (2, 1), *[(node, 100) for node in chain]],
    )


def test_indicator_state_carries_over_between_arrow_batches(spark, awkward_dir):
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = series.candle_indicators(read_table(spark, awkward_dir, "trades"))
        assert_rows_equal(
            actual, run_sql(load_duckdb_sql("candle_indicators"), awkward_dir)
        )


def test_valuation_prefers_shortest_path_then_most_traded_market(table):
    pairs = [
        ("A", "DENQ", 2),
        ("DENQ", "B", 4),
        ("C", "A", 3),
        ("C", "B", 8),
        ("D", "C", 5),
        ("X", "Y", 7),
    ]
    market_rows = [(base + quote, base, quote, 0.01) for base, quote, _ in pairs]
    rows = [trade(0, base + quote, price=price) for base, quote, price in pairs] + [
        trade(1, "CB", price=8)
    ]
    expected = [
        ("DENQ", 0, None, 1.0),
        ("A", 1, "ADENQ", 2.0),
        ("B", 1, "DENQB", 0.25),
        ("C", 2, "CB", 2.0),
        ("D", 3, "DC", 10.0),
        ("X", None, None, None),
        ("Y", None, None, None),
    ]
    assert_rows_equal(
        markets.asset_valuation(table(rows), table(market_rows, MARKETS_SCHEMA)).drop(
            "hour_ms"
        ),
        expected,
    )


def test_clipping_stops_after_five_passes(table):
    rows = [trade(0, price=1)] * 100 + [
        trade(0, price=100**power) for power in range(1, 8)
    ]
    assert_rows_equal(
        execution.clipped_vwap(table(rows)),
        [("AAA", T0, 5, 102, 5, 1.0, 1e4, 10_200 / 102)],
    )


def test_max_drawdown_requires_peak_before_trough(table):
    prices = {
        "RISE": (1, 9, 9),
        "TWICE": (10, 5, 10, 20, 10),
        "INSIDE": (8, 7, 2, 50, 10),
    }
    rows = [
        trade(25_000 * n, symbol, price=price)
        for symbol, history in prices.items()
        for n, price in enumerate(history)
    ]
    expected = [
        ("RISE", T0, 1.0, T0, 1.0, 0.0),
        ("TWICE", T0, 10.0, T0 + 25_000, 5.0, 0.5),
        ("INSIDE", T0 + 75_000, 50.0, T0 + 100_000, 10.0, 0.8),
    ]
    assert_rows_equal(execution.max_drawdown(table(rows)), expected)


def test_max_drawdown_is_unchanged_when_skewed_minutes_are_split_into_blocks(
    spark, awkward_dir
):
    actual = execution.max_drawdown(
        read_table(spark, awkward_dir, "trades"), rows_per_block=1
    )
    assert_rows_equal(actual, run_sql(load_duckdb_sql("max_drawdown"), awkward_dir))
