"""Tests for clock offsets, feed states and screens against hand-computed expected values."""

import pytest

from tests.support import T0, assert_rows_equal
from tickloom.operators import feed, screens, snapshots
from tickloom.operators.clocks import compute_clock_drift, clock_offsets
from tickloom.operators.store import get_stored_fields
from tickloom.schemas import CLOCK_PROBES_SCHEMA, METRIC_WRITES_SCHEMA, POLLS_SCHEMA

PROBES = [
    (1, 1, T0, T0 + 101, T0),
    (2, 2, T0, T0 + 100, T0 + 250),
    (3, 3, T0, T0 + 3_000, None),
    (4, 3, T0 + 1, T0 + 3, T0 + 900),
]
# Poll time and observed event time, followed by the expected state, latency, idle seconds and band.
POLL_SCENARIO = [
    (1_000, None, "Active", 0, 0.0, "green"),
    (1_349, 1_000, "Active", 299, 0.0, "green"),
    (2_849, 1_000, "Idle", 299, 1.5, "green"),
    (3_350, 3_000, "Active", 300, 0.0, "yellow"),
    (4_020, 4_000, "Active", 0, 0.0, "green"),
    (4_550, 3_500, "Active", 1_000, 0.0, "red"),
    (4_650, None, "Active", 0, 0.0, "green"),
    (4_750, 3_500, "Idle", 1_000, 0.2, "red"),
    (9_550, 3_500, "Idle", 1_000, 5.0, "red"),
]
POLL_ROWS = [
    (n, 1, "AAA", T0 + step[0], T0 + step[1] if step[1] else 0)
    for n, step in enumerate(POLL_SCENARIO)
]
EXPECTED_STATES = [(n, *step[2:]) for n, step in enumerate(POLL_SCENARIO)]


def writes(*fields):
    return [
        (n, T0 + ms, f"{symbol}_volume_agg", name, text)
        for n, (ms, symbol, name, text) in enumerate(fields)
    ]


def test_clock_offsets_use_only_startup_probe(table):
    expected = [(1, 1, True, 50), (2, 2, True, -200), (3, 3, False, 0)]
    assert_rows_equal(clock_offsets(table(PROBES, CLOCK_PROBES_SCHEMA)), expected)


def test_clock_drift_is_null_when_server_time_is_constant(spark):
    # Each observer has seven probes in one partition and eight in another, all with the same server time.
    probes = spark.range(0, 15, 1, 2).selectExpr(
        "id AS probe_id",
        "id AS start_ms",
        "id AS end_ms",
        "explode(sequence(0L, 200L)) AS observer_id",
    )
    drifts = compute_clock_drift(probes.withColumn("server_ms", probes.observer_id))
    assert_rows_equal(drifts.select("drift_ppm").distinct(), [(None,)])


@pytest.mark.parametrize(
    ("block_ms", "max_rows"),
    [(1, 99), (100, 99), (2_000, 99), (60_000, 99), (60_000, 9)],
)
def test_feed_states_are_independent_of_block_size(table, block_ms, max_rows):
    polls = feed.with_reading(table(POLL_ROWS * 2, POLLS_SCHEMA), block_ms, max_rows)
    states = feed.with_feed_state(
        polls, clock_offsets(table(PROBES, CLOCK_PROBES_SCHEMA))
    )
    assert_rows_equal(
        states.select("poll_id", "state", "latency_ms", "idle_sec", "band"),
        EXPECTED_STATES,
    )


@pytest.mark.parametrize("block_ms", [1, 2_000])
def test_last_poll_state_matches_full_history(table, block_ms):
    # Each symbol's history is truncated at a different poll.
    rows = [
        (n, 1, f"S{end}", *rest)
        for end in range(len(POLL_SCENARIO))
        for n, _, _, *rest in POLL_ROWS[: end + 1]
    ]
    polls = feed.last_polls(table(rows, POLLS_SCHEMA), block_ms)
    states = feed.with_feed_state(
        polls, clock_offsets(table(PROBES, CLOCK_PROBES_SCHEMA))
    )
    assert_rows_equal(
        states.select("poll_id", "state", "latency_ms", "idle_sec", "band"),
        EXPECTED_STATES,
    )


def test_snapshots_default_missing_fields_and_drop_malformed_rows(table):
    write_log = writes(
        (0, "PART", "volume", " 1234.5 "),
        (0, "PART", "vwap_1m", "9"),
        (1, "PART", "vwap_1m", None),
        (0, "BAD", "trade_count", "12"),
        (1, "BAD", "trade_count", "12.0"),
        (0, "FLAT", "open_1m", "0.125"),
        (0, "FLAT", "close_1m", "1.25E-1"),
        (0, "FLAT", "candle_end_time", "2026-06-30 00:08:00.000"),
        (0, "GONE", "volume", None),
    )
    report = snapshots.with_metric_labels(
        snapshots.typed_snapshots(
            get_stored_fields(table(write_log, METRIC_WRITES_SCHEMA))
        )
    )
    expected = [
        ("PART", "1,234.5000", "0.00", "0.00", "N/A", "N/A", "Pending"),
        ("FLAT", "0.0000", "0.00", "0.12", "N/A", "00:08:00", "Bullish"),
    ]
    columns = (
        "symbol",
        "volume",
        "vwap_1m",
        "open_1m",
        "event_time",
        "candle_end_time",
        "trend",
    )
    assert_rows_equal(report.select(*columns), expected)


def test_final_screen_shows_store_as_of_corrected_last_poll_time(table):
    write_log = writes(
        (9_500, "AAA", "volume", "2"),
        (9_501, "AAA", "volume", "3"),
        (0, "BAD", "volume", ""),
        (0, "ODD", "note", "x"),
        (6, "SOON", "volume", "1"),
    )
    other_polls = [
        (100 + n, 9, symbol, T0 + 5, None)
        for n, symbol in enumerate(("BAD", "ODD", "SOON"))
    ]
    offsets = clock_offsets(table(PROBES, CLOCK_PROBES_SCHEMA))
    final_screens = screens.get_final_screens(
        table(POLL_ROWS + other_polls, POLLS_SCHEMA),
        offsets,
        table(write_log, METRIC_WRITES_SCHEMA),
    )
    expected = [
        ("AAA", "shown", "2.0000", "1,000 ms", "Idle: 5.0s", "+50 ms"),
        ("BAD", "unreadable", None, "0 ms", "Active", "+0 ms"),
        ("ODD", "shown", "0.0000", "0 ms", "Active", "+0 ms"),
        ("SOON", "waiting", None, "0 ms", "Active", "+0 ms"),
    ]
    columns = ("symbol", "screen", "volume", "latency", "state", "clock_offset")
    assert_rows_equal(
        screens.format_screen_labels(final_screens).select(*columns), expected
    )
