"""Stateful streams. Each delivery is a full stop and restart from saved progress."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    T0,
    ReadCounter,
    assert_rows_equal,
    delete_last_commit,
    write_stream_input,
    run_sql,
    trade,
    write_tables,
)
from tests.test_observers import POLL_ROWS, PROBES, EXPECTED_STATES
from tickloom.operators import metrics
from tickloom.operators.clocks import clock_offsets
from tickloom.operators.metrics import cumulative_metrics
from tickloom.operators.records import encode_trades, decode_valid_trades
from tickloom.plans.catalog import load_duckdb_sql
from tickloom.plans.streams.queries import trade_dedup_stream
from tickloom.schemas import (
    CLOCK_PROBES_SCHEMA,
    LONG,
    METRIC_WRITES_SCHEMA,
    POLLS_SCHEMA,
    STRING,
    TRADE_TOPIC,
    TRADES_SCHEMA,
    schema_of,
)
from tickloom.session import disk_state_conf
from tickloom.sources.batches import BatchTable
from tickloom.sources.tables import read_table, stream_parquet, table_path
from tickloom.sources.topics import FileTopics
from tickloom.streaming import windows
from tickloom.streaming.alerts import start_price_alerts
from tickloom.streaming.feed import start_feed_states, start_screens
from tickloom.streaming.repeats import DEDUP_STATE_SCHEMA, start_unique_trades
from tickloom.streaming.replay import INBOX_OPTIONS, Replay, bucket_index
from tickloom.streaming.revisions import RevisionTable, start_revisions
from tickloom.streaming.runner import Streams
from tickloom.streaming.silences import (
    ACTIVITY_INTERVALS_SCHEMA,
    get_current_silences,
    start_silences,
)


class StreamingTestJob:
    """Test harness that runs a streaming transformation in append mode over the given input rows."""

    def __init__(self, spark, base_dir, transform, schema):
        self.spark = spark
        self.folder = base_dir
        self.schema = schema
        self.output = transform(stream_parquet(spark, str(base_dir / "in"), schema))

    def deliver(self, *rows):
        write_stream_input(self.folder / "in", rows, self.schema)
        with Streams(self.spark, str(self.folder / "progress")) as self.streams:
            self.streams.append(
                "job",
                self.output,
                str(self.folder / "out"),
                windows.LOCAL_SESSION_MERGE_CONF,
            )
        return self.spark.read.schema(self.output.schema).parquet(
            str(self.folder / "out")
        )

    def state_rows(self):
        return sum(
            state.numRowsTotal
            for state in self.streams.queries["job"].lastProgress.stateOperators
        )


@pytest.fixture
def job(spark, tmp_path):
    return lambda transform, schema=TRADES_SCHEMA: StreamingTestJob(
        spark, tmp_path, transform, schema
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes input rows, restarts a job with ``start_job`` and returns its output table."""

    def run(start_job, *rows, schema=TRADES_SCHEMA, **options):
        write_stream_input(tmp_path / "in", rows, schema)
        with Streams(spark, str(tmp_path / "progress")) as streams:
            stream_df = stream_parquet(spark, str(tmp_path / "in"), schema)
            return start_job(streams, stream_df, path=str(tmp_path / "out"), **options)

    return run


@pytest.mark.parametrize(
    ("name", "transform"),
    [
        ("sliding_metrics_stream", windows.sliding_metrics),
        ("minute_candles_stream", windows.candles),
        ("trading_bursts_stream", windows.trading_bursts),
    ],
)
def test_restarts_with_state_on_disk_do_not_change_the_result(
    spark, awkward_dir, name, transform
):
    replay = Replay(spark, awkward_dir, "trades")
    for trades_df in replay.in_order_of("event_time", at_least=3):
        with replay.streams() as streams:
            streams.append(
                "job", transform(trades_df), replay.path("out"), disk_state_conf(spark)
            )
    assert_rows_equal(
        spark.read.parquet(replay.path("out")),
        run_sql(load_duckdb_sql(name), awkward_dir),
    )


def test_large_table_is_replayed_in_multiple_batches(spark, awkward_dir, monkeypatch):
    size_bytes = Path(table_path(awkward_dir, "trade_records")).stat().st_size
    monkeypatch.setattr(
        "tickloom.streaming.replay._BYTES_PER_TASK",
        size_bytes / 3 / spark.sparkContext.defaultParallelism,
    )
    deduplicated_df = trade_dedup_stream(spark, awkward_dir)
    assert len(deduplicated_df.inputFiles()) >= 3
    assert_rows_equal(
        deduplicated_df, run_sql(load_duckdb_sql("trade_dedup_stream"), awkward_dir)
    )


def test_replay_writes_each_row_once_with_one_file_per_batch(
    spark, awkward_dir, tmp_path
):
    trades_df = read_table(spark, awkward_dir, "trades")
    trades_df.repartition(4).write.parquet(table_path(tmp_path, "trades"))
    replay = Replay(spark, str(tmp_path), "trades")
    assert len(list(replay.in_order_of("event_time", at_least=10))) == 10
    replayed_df = spark.read.options(**INBOX_OPTIONS).parquet(replay.inbox)
    assert len(replayed_df.inputFiles()) == 10
    assert_rows_equal(replayed_df, trades_df)


def test_replay_balances_batches_despite_outlier_timestamp_and_splits_small_table_in_two(
    spark, tmp_path
):
    replay = Replay(
        spark,
        write_tables(tmp_path, trades=[*map(trade, range(999)), trade(T0 * 999)]),
        "trades",
    )
    sizes_df = replay.rows.groupBy(
        bucket_index("event_time", replay.cuts(replay.rows, "event_time", 10))
    ).count()
    assert [size for _, size in sizes_df.collect()] == pytest.approx([100] * 10, abs=3)
    assert len(list(replay.in_order_of("event_time"))) == 2


@pytest.mark.parametrize("name", ["sliding_metrics", "candles"])
def test_pre_epoch_windows_match_batch_and_invalid_timestamps_are_rejected(
    spark, table, deliver, tmp_path, name
):
    def start_job(streams, trades_df, path):
        windows.start_windows(streams, name, trades_df, getattr(windows, name), path)

    pre_epoch = [trade(ms - T0) for ms in (-(2**52), -90_001, -1)]
    invalid = [trade(2**63 - 1 - T0), trade(None)]
    deliver(start_job, *pre_epoch[:2], *invalid)
    deliver(start_job, pre_epoch[2], trade(0))
    streamed_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(
        streamed_df,
        getattr(metrics, name)(table(pre_epoch + invalid)).select(*streamed_df.columns),
    )
    expected_rejects = [
        (*invalid[0], "event_time_out_of_range"),
        (*invalid[1], "no_event_time"),
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out-set-aside")), expected_rejects
    )


def test_pre_epoch_burst_is_emitted(job):
    bursts_df = job(windows.trading_bursts).deliver(
        trade(-T0 - 90_000), trade(-T0 - 89_000), trade(0)
    )
    assert_rows_equal(bursts_df.select("first_ms", "last_ms"), [(-90_000, -89_000)])


def test_candle_is_emitted_once_when_watermark_reaches_window_end(job, tmp_path):
    candle_job = job(
        lambda df: windows.candles(df).select("open_1m", "close_1m", "volume_1m_tumble")
    )
    assert candle_job.deliver(trade(10_000, price=5), trade(62_999)).isEmpty()
    assert_rows_equal(
        candle_job.deliver(trade(0, price=4), trade(63_000)), [(4.0, 5.0, 2.0)]
    )
    assert candle_job.state_rows() == 1
    delete_last_commit(tmp_path / "progress/job")
    assert_rows_equal(candle_job.deliver(trade(59_000, price=9)), [(4.0, 5.0, 2.0)])
    assert candle_job.streams.dropped_as_late() == 1


def test_late_trade_counts_only_in_open_windows(job):
    count_job = job(
        lambda df: windows.compute_sliding_counts(df).select("symbol", "window_end_ms")
    )
    count_job.deliver(trade(43_000))
    count_job.deliver(trade(1_000, "LATE"))
    assert count_job.streams.dropped_as_late() == 8
    result_df = count_job.deliver(trade(500_000)).filter("symbol = 'LATE'")
    assert_rows_equal(
        result_df, [("LATE", T0 + end) for end in (45_000, 50_000, 55_000, 60_000)]
    )
    assert count_job.state_rows() == 12


def test_dedup_state_survives_restart_and_later_expires(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.batches._FAN_IN", 2)
    monkeypatch.setattr("tickloom.sources.batches._SPANS", [1, 2])
    first = trade(0, trade_id=1)
    changed = trade(0, trade_id=1, quantity=2)
    no_id = trade(0)
    deliver(start_unique_trades, first, first, no_id, no_id, memory_ms=10_000)
    delete_last_commit(tmp_path / "progress/unique-trades")
    later = trade(60_000, trade_id=2)
    output_table = deliver(
        start_unique_trades, first, changed, no_id, *[later] * 4, memory_ms=10_000
    )
    assert_rows_equal(output_table.read(), [first, changed, later, *[no_id] * 3])
    # The changed trade arrived late, so its state TTL is measured from its arrival.
    state_table = BatchTable(
        spark, str(tmp_path / "progress/recent-trades"), DEDUP_STATE_SCHEMA
    )
    assert_rows_equal(state_table.read().drop("seen_ms"), [changed, later])


def test_dedup_keeps_new_trades_that_are_late_or_follow_a_microsecond_timestamp(
    deliver,
):
    batch_times = ([0], [T0 * 999], [1, 2, -2 * 3_600_000])
    for batch in batch_times:
        output_table = deliver(
            start_unique_trades, *(trade(ms, trade_id=1) for ms in 2 * batch)
        )
    assert_rows_equal(
        output_table.read(),
        [trade(ms, trade_id=1) for batch in batch_times for ms in batch],
    )


def test_dedup_keeps_trades_without_id_on_topic_without_broker_offsets(
    spark, table, tmp_path
):
    topics = FileTopics(str(tmp_path / "topics"))
    for _ in range(2):
        topics.publish(
            encode_trades(table([trade(0), trade(0), trade(0, trade_id=1)]).coalesce(1))
        )
    with Streams(spark, str(tmp_path / "progress")) as streams:
        records_df = topics.subscribe(
            spark, TRADE_TOPIC, "earliest", streams.progress_dir
        )
        output_table = start_unique_trades(
            streams, decode_valid_trades(records_df), str(tmp_path / "out")
        )
    assert_rows_equal(output_table.read(), [trade(0, trade_id=1), *[trade(0)] * 4])


@pytest.fixture
def alerts_after(deliver):
    """Provide a function that restarts the alert job with new trades and returns the prices of all alerts so far."""
    return (
        lambda *trades: deliver(start_price_alerts, *trades)
        .results()
        .select("price", "reference_vwap")
    )


def test_alerts_reject_late_and_out_of_range_trades_with_reason(deliver):
    deliver(start_price_alerts, trade(600_000), trade(2**63 - 1 - T0))
    rejected_df = deliver(start_price_alerts, trade(0), trade(600_001)).set_aside()
    assert_rows_equal(
        rejected_df.select("event_time", "reason"),
        [(T0, "late"), (2**63 - 1, "event_time_out_of_range")],
    )


def test_alert_waits_for_previous_minute_to_close_and_state_expires(
    spark, alerts_after, tmp_path
):
    assert alerts_after(
        trade(0, price=90), trade(60_000, price=102), trade(60_001, price=101)
    ).isEmpty()
    assert_rows_equal(
        alerts_after(trade(59_000, price=110), trade(600_000)), [(102.0, 100.0)]
    )
    delete_last_commit(tmp_path / "progress/alerts")
    assert_rows_equal(
        alerts_after(trade(61_000, price=500), trade(1_200_000)), [(102.0, 100.0)]
    )
    latest_state_dirs = [
        max((tmp_path / "progress" / name).iterdir())
        for name in ("alert-sums", "alert-waiting")
    ]
    assert [
        spark.read.parquet(str(state_dir)).count() for state_dir in latest_state_dirs
    ] == [2, 1]


def test_crash_before_alert_write_does_not_double_count_trades(
    alerts_after, monkeypatch
):
    def crash(*_):
        raise OSError("made-up crash")

    alerts_after(trade(0, price=90))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(BatchTable, "append", crash)
        alerts_after(trade(1, price=110), trade(60_000, price=98))
    assert_rows_equal(alerts_after(trade(63_000, price=99)), [(98.0, 100.0)])


def test_minutes_with_stable_prices_are_not_stored_or_joined_to_trades(
    spark, alerts_after, tmp_path
):
    stable_trades = [
        trade(minute * 60_000 + 30_000, price=100, quantity=1_000)
        for minute in range(50)
    ]
    outliers = [trade(10 * 60_000, price=98), trade(20 * 60_000, price=102)]
    assert_rows_equal(
        alerts_after(*stable_trades, *outliers), [(98.0, 100.0), (102.0, 100.0)]
    )
    state_df = spark.read.parquet(str(tmp_path / "progress/alert-sums"))
    assert_rows_equal(
        state_df.select("minute_ms"),
        [(T0 + minute * 60_000,) for minute in (9, 19, 48, 49)],
    )


def test_alerts_handle_nulls_duplicates_infinite_price_and_empty_batch(deliver):
    pending = trade(60_000, trade_id=1, price=2)
    outlier = trade(600_000, price=3)
    infinite_price = trade(600_000, price="inf")
    null_or_zero = [
        (T0 + 60_000, "AAA", 2, *amounts, None, None)
        for amounts in ((None, 1.0), (9.0, None), (9.0, 0.0))
    ]
    first_batch = [
        trade(0),
        pending,
        pending,
        *null_or_zero,
        trade(None),
        trade(0, None),
        trade(60_000, None, price=5),
    ]
    for batch in (
        first_batch,
        [],
        [trade(540_000), outlier, outlier, infinite_price, trade(1_230_000)],
    ):
        alerts = deliver(start_price_alerts, *batch)
    expected = [(2.0, 1.0), (2.0, 1.0), (3.0, 1.0), (3.0, 1.0), (float("inf"), 1.0)]
    assert_rows_equal(alerts.results().select("price", "reference_vwap"), expected)
    assert_rows_equal(alerts.set_aside().select("reason"), [("no_event_time",)])


def test_restarts_do_not_change_the_alerts(spark, awkward_dir):
    replay = Replay(spark, awkward_dir, "trades")
    for trades_df in replay.in_order_of("event_time", at_least=3):
        with replay.streams() as streams:
            alerts = start_price_alerts(streams, trades_df, replay.path("out"))
    assert_rows_equal(
        alerts.results(), run_sql(load_duckdb_sql("price_alerts_stream"), awkward_dir)
    )


def test_silence_is_reported_while_open_and_closed_when_trading_resumes(deliver):
    def detect_silences(*trades):
        return (
            get_current_silences(deliver(start_silences, *trades))
            .filter("symbol = 'AAA'")
            .drop("symbol")
        )

    assert detect_silences(trade(0), trade(63_000, "OTHER")).isEmpty()
    assert_rows_equal(detect_silences(trade(63_001, "OTHER")), [(T0, None)])
    assert_rows_equal(detect_silences(trade(70_000)), [(T0, T0 + 70_000)])
    assert_rows_equal(
        detect_silences(trade(68_000), trade(128_001)), [(T0, T0 + 68_000)]
    )
    assert_rows_equal(
        detect_silences(trade(189_000)),
        [(T0, T0 + 68_000), (T0 + 128_001, T0 + 189_000)],
    )
    assert_rows_equal(detect_silences(trade(187_000)), [(T0, T0 + 68_000)])


def test_silence_detection_handles_outlier_timestamps(deliver):
    deliver(start_silences, trade(-T0 - 5), trade(0), trade(T0 * 999))
    reports = deliver(start_silences, trade(-1), trade(1))
    assert_rows_equal(
        get_current_silences(reports), [("AAA", -5, T0), ("AAA", T0 + 1, T0 * 1_000)]
    )
    assert_rows_equal(
        reports.set_aside().select("event_time", "reason"), [(T0 - 1, "late")]
    )


def test_unordered_trades_for_hot_symbol_are_aggregated_to_one_row_per_minute(
    spark, deliver, tmp_path
):
    deliver(start_silences, *map(trade, Random(1).sample(range(600_000), 30_000)))
    assert (
        BatchTable(
            spark, str(tmp_path / "progress/stretches"), ACTIVITY_INTERVALS_SCHEMA
        )
        .read_batch(0)
        .count()
        == 10
    )


def test_dedup_keeps_trades_with_outlier_timestamps(deliver):
    trades = [trade(ms - T0, trade_id=1) for ms in (-5, 0, 2**62)]
    assert_rows_equal(deliver(start_unique_trades, *trades * 2).read(), trades)


def test_totals_update_only_affected_symbols_and_include_late_trades(spark, tmp_path):
    totals_df = cumulative_metrics(
        stream_parquet(spark, str(tmp_path / "in"), TRADES_SCHEMA)
    )
    for batch in (
        [trade(10**9, trade_id=1), trade(0, "BBB")],
        [trade(0, trade_id=2, price=3)],
    ):
        write_stream_input(tmp_path / "in", batch, TRADES_SCHEMA)
        with Streams(spark, str(tmp_path / "progress")) as streams:
            revisions = start_revisions(
                streams, "totals", totals_df, ["symbol"], str(tmp_path / "out")
            )
    assert_rows_equal(
        revisions.table.read().select("symbol", "batch_id"),
        [("AAA", 0), ("BBB", 0), ("AAA", 1)],
    )
    assert_rows_equal(
        revisions.read(), [("AAA", 2.0, 2, 2.0, T0 + 10**9), ("BBB", 1.0, 0, 1.0, T0)]
    )


def test_revisions_are_compacted_periodically(spark, table, tmp_path):
    schema = schema_of(key=STRING, value=LONG)
    revisions = RevisionTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    for batch_id, key in enumerate("abbbb"):
        revisions.write_batch(table([(key, batch_id)], schema), batch_id)
    assert_rows_equal(revisions.read(), [("a", 0), ("b", 4)])
    assert revisions.table.read().count() == 3


def test_feed_states_forward_fill_readings_and_survive_batch_retry(
    spark, table, tmp_path
):
    offsets_df = clock_offsets(table(PROBES, CLOCK_PROBES_SCHEMA))
    polls_df = stream_parquet(spark, str(tmp_path / "in"), POLLS_SCHEMA)
    for batch in (POLL_ROWS[:2], POLL_ROWS[2:7], POLL_ROWS[7:]):
        write_stream_input(tmp_path / "in", batch[::-1] * 2, POLLS_SCHEMA)
        with Streams(spark, str(tmp_path / "progress")) as streams:
            states = start_feed_states(
                streams, polls_df, lambda: offsets_df, str(tmp_path / "out")
            )
        delete_last_commit(tmp_path / "progress/feed-states")
    assert_rows_equal(
        states.results().select("poll_id", "state", "latency_ms", "idle_sec", "band"),
        EXPECTED_STATES,
    )


def test_duplicate_or_late_poll_does_not_change_results_or_state(table, deliver):
    options = {
        "schema": POLLS_SCHEMA,
        "read_offsets": lambda: clock_offsets(table([], CLOCK_PROBES_SCHEMA)),
    }
    old, active, late, idle = (
        (n, 1, "AAA", *times)
        for n, times in enumerate([(9, 1), (20, 2), (15, 3), (30, 2)])
    )
    deliver(start_feed_states, old, active, **options)
    deliver(start_feed_states, old, late, **options)
    states = deliver(start_feed_states, active, idle, **options)
    expected = [(0, "Active", 8), (1, "Active", 18), (3, "Idle", 18)]
    assert_rows_equal(
        states.results().select("poll_id", "state", "latency_ms"), expected
    )
    assert_rows_equal(
        states.set_aside().select(*POLLS_SCHEMA.names), [old, late, active]
    )


def test_screens_reflect_metric_store_and_only_shown_screens_update_state(
    table, deliver
):
    changes = [(10, "event_time", "4"), (20, "volume", "1,5"), (30, "volume", "2.5")]
    writes_df = table(
        [(ms, ms, "AAA_volume_agg", field, value) for ms, field, value in changes],
        METRIC_WRITES_SCHEMA,
    )
    offsets_df = clock_offsets(table([], CLOCK_PROBES_SCHEMA))
    options = {
        "schema": POLLS_SCHEMA,
        "read_offsets": lambda: offsets_df,
        "read_writes": lambda: writes_df,
    }
    polls = [(ms, 1, "AAA", ms, 999) for ms in (9, 10, 25, 1_010)]
    deliver(start_screens, *polls[:3], **options)
    screens_df = deliver(start_screens, *polls[1:], **options).results()
    assert_rows_equal(
        screens_df.select(
            "poll_ms", "screen", "state", "latency_ms", "idle_sec", "volume"
        ),
        [
            (9, "waiting", None, None, None, None),
            (10, "shown", "Active", 6, 0.0, 0.0),
            (25, "unreadable", None, None, None, None),
            (1_010, "shown", "Idle", 6, 1.0, 2.5),
        ],
    )


def test_screens_batch_reads_write_log_once_and_polls_twice(
    spark, table, tmp_path, monkeypatch
):
    log_counter = ReadCounter(spark)
    input_counter = ReadCounter(spark)
    original_read_batch = BatchTable.read_batch

    def read_with_counter(self, batch_id):
        rows = original_read_batch(self, batch_id)
        return input_counter.wrap(rows) if self.path.endswith("-given") else rows

    monkeypatch.setattr(BatchTable, "read_batch", read_with_counter)
    writes = [
        (1, 1, "AAA_volume_agg", "event_time", "1"),
        (2, 2, "AAA_volume_agg", "unknown", "x"),
    ]
    offsets_df = clock_offsets(table(PROBES, CLOCK_PROBES_SCHEMA))
    writes_df = log_counter.wrap(table(writes, METRIC_WRITES_SCHEMA))
    polls_df = stream_parquet(spark, str(tmp_path / "in"), POLLS_SCHEMA)
    for start_ms in (T0, T0 + 5):
        write_stream_input(
            tmp_path / "in",
            [(ms, 1, "AAA", ms, None) for ms in range(start_ms, start_ms + 5)],
            POLLS_SCHEMA,
        )
        with Streams(spark, str(tmp_path / "progress")) as streams:
            screens = start_screens(
                streams,
                polls_df,
                lambda: offsets_df,
                lambda: writes_df,
                str(tmp_path / "out"),
            )
        assert streams.queries["screens"].lastProgress.numInputRows == 2 * 5
    assert (log_counter.rows.value, input_counter.rows.value) == (
        2 * len(writes),
        3 * 10,
    )
    assert_rows_equal(
        screens.results().select("state"), [("Active",), *[("Idle",)] * 9]
    )
    assert not list((tmp_path / "progress").glob("scratch-*"))


def test_screens_handle_nulls_ties_duplicates_and_empty_batch(table, deliver):
    key = "AAA_volume_agg"
    other_key = "BBB_volume_agg"
    changes = [
        (5, key, "event_time", "4"),
        (None, key, "volume", "7"),
        (5, key, None, "7"),
        (5, None, "volume", "7"),
    ]
    changes += [(5, other_key, "unknown", "x"), (15, other_key, "unknown", None)]
    writes_df = table(
        [(n, *change) for n, change in enumerate(changes)] * 2, METRIC_WRITES_SCHEMA
    )
    offsets_df = clock_offsets(table([], CLOCK_PROBES_SCHEMA))
    options = {
        "schema": POLLS_SCHEMA,
        "read_offsets": lambda: offsets_df,
        "read_writes": lambda: writes_df,
    }
    lower_id_poll, first_poll, higher_id_poll = (
        (n, 1, "AAA", 10, None) for n in (1, 2, 3)
    )
    polls_with_nulls = [
        (4, None, "AAA", 10, None),
        (5, 1, None, 10, None),
        (6, 1, "AAA", None, None),
    ]
    null_time_poll = (7, 1, "AAA", None, None)
    other_symbol_polls = [(8, 1, "BBB", 10, None), (9, 1, "BBB", 20, None)]
    for batch in (
        [first_poll, first_poll, *polls_with_nulls],
        [],
        [null_time_poll],
        [lower_id_poll, higher_id_poll, *other_symbol_polls],
    ):
        screens = deliver(start_screens, *batch, **options)
    expected_shown = [
        (2, "shown", "Active", 0.0),
        (3, "shown", "Idle", 0.0),
        (8, "shown", "Active", 0.0),
    ]
    assert_rows_equal(
        screens.results().select("poll_id", "screen", "state", "volume"),
        [*expected_shown, (9, "waiting", None, None)],
    )
    assert_rows_equal(screens.set_aside().select("poll_id"), [(1,), (7,)])


def test_one_failing_query_stops_the_others_and_settings_are_restored(spark, tmp_path):
    write_stream_input(tmp_path / "in", [trade(0)], TRADES_SCHEMA)
    trades_df = stream_parquet(spark, str(tmp_path / "in"), TRADES_SCHEMA)
    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        with Streams(
            spark, str(tmp_path / "progress"), "1 second", disk_state_conf(spark)
        ) as streams:
            streams.append(
                "healthy",
                trades_df,
                str(tmp_path / "healthy"),
                {"spark.sql.shuffle.partitions": "1"},
            )
            streams.append(
                "broken",
                trades_df.filter("raise_error('made-up failure') IS NULL"),
                str(tmp_path / "broken"),
            )
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf
