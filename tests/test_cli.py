import pytest

from tests.support import (
    T0,
    assert_rows_equal,
    frame_text,
    write_stream_input,
    record,
    trade,
)
from tickloom.cli import main
from tickloom.jobs.candle_table import open_candle_table
from tickloom.operators.snapshots import typed_snapshots
from tickloom.operators.store import key_to_symbol
from tickloom.plans.catalog import discover_queries
from tickloom.schemas import (
    CLOCK_PROBES_SCHEMA,
    METRIC_WRITES_SCHEMA,
    POLLS_SCHEMA,
    TRADE_RECORDS_SCHEMA,
    TRADES_SCHEMA,
)
from tickloom.sources.batches import QuarantiningTable
from tickloom.sources.metric_store import MetricStore
from tickloom.streaming.alerts import PRICE_ALERTS_SCHEMA
from tickloom.streaming.feed import FEED_STATES_SCHEMA, SCREENS_SCHEMA


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout. ``@name`` expands to ``tmp_path/name``."""

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landed(tmp_path):
    (tmp_path / "frames").mkdir()
    trades = (
        trade(0, trade_id=1, price=1500),
        trade(1, trade_id=2, price=2500),
        trade(63_000, "BBB"),
    )
    (tmp_path / "frames/0.jsonl").write_text("\n".join(map(frame_text, trades)))


def test_list_and_query(run, spark, awkward_dir, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )
    assert "One row per poll." in run("describe feed_states")
    assert "global_vwap" in run(f"query cumulative_metrics --data {awkward_dir}")
    run(f"query clock_offsets --data {awkward_dir} --save @offsets")
    assert not spark.read.parquet(str(tmp_path / "offsets")).isEmpty()


def test_service_board_and_watch(run, spark, landed, tmp_path):
    options = (
        "--store @store --log @metric_writes.parquet --quarantine @q --progress @p"
    )
    run(
        f"service --frames @frames --frame-format text --topics @topics --start latest {options}"
    )
    board = run("board --store @store --symbols AAA")
    assert "2,000.00" in board and "Bullish" in board and "BBB" not in board
    for _ in range(2):
        run(
            "watch --store @store --symbols AAA NONE --observer 4 --polls @polls --output @screens --progress @w"
        )
    polls = spark.read.parquet(str(tmp_path / "polls"))
    assert_rows_equal(
        polls.select("observer_id", "latest_event_ms"), 2 * [(4, T0 + 1), (4, None)]
    )
    screens = QuarantiningTable(
        spark, str(tmp_path / "screens"), SCREENS_SCHEMA
    ).results()
    shown_rows = [("shown", state, "Bullish", 2000.0) for state in ("Active", "Idle")]
    assert_rows_equal(
        screens.select("screen", "state", "trend", "global_vwap"),
        shown_rows + 2 * [("waiting", None, None, None)],
    )

    # Replaying the service's write log reproduces the screens and gives the publish delay of its only candle.
    run(
        "live-screens --polls @polls --writes @metric_writes.parquet --output @replayed --progress @w"
    )
    assert_rows_equal(
        QuarantiningTable(spark, str(tmp_path / "replayed"), SCREENS_SCHEMA).results(),
        screens,
    )
    assert discover_queries()["candle_publish_delay"](spark, str(tmp_path)).count() == 1


def test_sql_defined_metrics_are_written_to_store(run, spark, landed, tmp_path):
    statements = {
        "record": "SELECT symbol, max(event_time) AS event_time, max(price) AS top FROM {trades} GROUP BY symbol",
        "pace": """SELECT symbol, unix_millis(window.end) AS window_end_ms, count(*) AS trades_10s
            FROM {trades} GROUP BY symbol, window(ts, '10 seconds')""",
    }
    for name, statement in statements.items():
        (tmp_path / f"{name}.sql").write_text(statement)
    run("ingest --frames @frames --frame-format text --topics @topics --progress @p")
    family_options = "--family @record.sql --family @pace.sql"
    run(
        f"metrics --topics @topics --start earliest --store @store --quarantine @q --progress @p {family_options}"
    )
    stored = (
        MetricStore(spark, str(tmp_path / "store"))
        .read()
        .filter("metric_field IN ('top', 'trades_10s')")
    )
    expected = [
        ("AAA", "top", "2500.0"),
        ("AAA", "trades_10s", "2"),
        ("BBB", "top", "1.0"),
    ]
    assert_rows_equal(
        stored.select(key_to_symbol(), "metric_field", "metric_value"), expected
    )


def test_alerts_and_feed_states(run, spark, tmp_path):
    trades = (trade(0, price=100), trade(63_000, price=104), trade(63_001, price=106))
    write_stream_input(
        tmp_path / "log",
        [record(offset, row) for offset, row in enumerate(trades)],
        TRADE_RECORDS_SCHEMA,
    )
    run(
        "alerts --topics @log --start earliest --tolerance 0.05 --output @alerts --progress @p"
    )
    assert_rows_equal(
        QuarantiningTable(spark, str(tmp_path / "alerts"), PRICE_ALERTS_SCHEMA)
        .results()
        .select("price"),
        [(106.0,)],
    )

    write_stream_input(tmp_path / "polls", [(1, 1, "AAA", T0 + 500, T0)], POLLS_SCHEMA)
    write_stream_input(
        tmp_path / "probes", [(1, 1, T0, T0, T0 - 100)], CLOCK_PROBES_SCHEMA
    )
    run("feed-states --polls @polls --probes @probes --output @states --progress @p")
    assert_rows_equal(
        QuarantiningTable(spark, str(tmp_path / "states"), FEED_STATES_SCHEMA)
        .results()
        .select("latency_ms"),
        [(400,)],
    )


def test_archive_commands(run, spark, landed, tmp_path):
    with pytest.raises(SystemExit, match="no archive"):
        run("rebuild --archive @archive --store @store")
    write_stream_input(tmp_path / "old", [trade(-3_600_000, trade_id=0)], TRADES_SCHEMA)
    write_stream_input(
        tmp_path / "log",
        [record(0, trade(2, trade_id=3, price=7))],
        TRADE_RECORDS_SCHEMA,
    )
    run("load --trades @old --archive @archive --quarantine @q")
    run(
        "backfill --frames @frames --frame-format text --archive @archive --quarantine @q"
    )
    run("candles --archive @archive --topics @log --candles @candles")
    run("merge --topics @log --archive @archive --quarantine @q")
    run("rebuild --archive @archive --store @store")
    run("republish --archive @archive --topics @topics")
    run(
        "stream candles --topics @topics --start earliest --output @streamed --progress @p"
    )

    snapshots = typed_snapshots(MetricStore(spark, str(tmp_path / "store")).read())
    assert_rows_equal(
        snapshots.select("symbol", "trade_count", "close_1m"),
        [("AAA", 4, 7.0), ("BBB", 0, 0.0)],
    )
    columns = ("symbol", "window_end_ms", "open_1m", "close_1m")
    stored = (
        open_candle_table(spark, str(tmp_path / "candles"))
        .read()
        .filter("symbol = 'AAA'")
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "streamed")).select(*columns),
        stored.select(*columns),
    )


def test_upsert_and_compact(run, spark, tmp_path):
    write_stream_input(
        tmp_path / "writes",
        [(1, 1, "k", "a", "old"), (2, 2, "k", "a", "new")],
        METRIC_WRITES_SCHEMA,
    )
    run("upsert --writes @writes --store @store --progress @p")
    assert "-append-" in run("compact --store @store")
    assert_rows_equal(
        MetricStore(spark, str(tmp_path / "store")).read().select("metric_value"),
        [("new",)],
    )
