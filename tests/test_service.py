"""End-to-end service tests using file-based topics in place of Kafka and a fake hash store client."""

import sqlite3
from datetime import UTC, datetime

import pytest

from tests.support import (
    T0,
    assert_rows_equal,
    delete_last_commit,
    frame_text,
    frames,
    write_stream_input,
    record,
    trade,
    write_tables,
)
from tickloom.jobs.store_rebuild import rebuild_store
from tickloom.operators.records import decode_dead_letters, decode_valid_trades
from tickloom.operators.snapshots import typed_snapshots
from tickloom.plans.store.queries import live_market_service
from tickloom.schemas import (
    METRIC_WRITES_SCHEMA,
    RAW_FRAMES_SCHEMA,
    STRING,
    TRADE_RECORDS_SCHEMA,
    TRADES_SCHEMA,
    schema_of,
)
from tickloom.sources.hash_store import HashStore
from tickloom.sources.landing import stream_frames
from tickloom.sources.metric_store import MetricStore
from tickloom.sources.topics import (
    FileTopics,
    KafkaTopics,
    from_kafka,
    open_topics,
    to_kafka,
)
from tickloom.streaming.runner import SHUFFLE_PARTITIONS_KEY, Streams
from tickloom.streaming.service import start_ingest, start_metrics, start_service
from tickloom.streaming.watch import poll_store


def make_hash_store(path) -> HashStore:
    """Create a hash store with a fake client backed by one SQLite file that all tasks can open."""

    class FakeHashClient:
        def __init__(self):
            self.file = sqlite3.connect(path, timeout=60)
            self.file.execute(
                "CREATE TABLE IF NOT EXISTS hashes (key, field, value, PRIMARY KEY (key, field))"
            )

        def pipeline(self, transaction):
            self.queued = []
            return self

        def hset(self, key, mapping):
            self.queued += [
                ("REPLACE INTO hashes VALUES (?, ?, ?)", (key, *entry))
                for entry in mapping.items()
            ]

        def hdel(self, key, *fields):
            self.queued += [
                ("DELETE FROM hashes WHERE key = ? AND field = ?", (key, field))
                for field in fields
            ]

        def hgetall(self, *values):
            self.queued.append(
                ("SELECT field, value FROM hashes WHERE key = ?", values)
            )

        def execute(self):
            with self.file:
                return [dict(self.file.execute(*command)) for command in self.queued]

        def close(self):
            self.file.close()

    return HashStore(FakeHashClient, commands_per_call=3)


@pytest.fixture(params=["parquet", "hashes"])
def store(request, spark, tmp_path):
    path = str(tmp_path / "store")
    return (
        MetricStore(spark, path)
        if request.param == "parquet"
        else make_hash_store(path)
    )


def test_upsert_keeps_latest_write_and_deletes_null_fields(store, table):
    store.upsert(
        table(
            [(2, 5, "k", "a", "new"), (1, 5, "k", "a", "old"), (3, 5, "k", "b", "x")],
            METRIC_WRITES_SCHEMA,
        ),
        "w",
    )
    store.upsert(
        table(
            [(4, 6, "k", "b", None), (5, 6, "k", "c", ""), (6, 6, "K", "a", "y")],
            METRIC_WRITES_SCHEMA,
        ),
        "w",
    )
    keys = table([("k",), ("k",), ("absent",)], schema_of(metric_key=STRING))
    assert_rows_equal(store.fetch(keys), [("k", "a", "new"), ("k", "c", "")])


def test_rebuild_store_overwrites_and_deletes_fields(store, table):
    key = "AAA_volume_agg"
    store.upsert(
        table(
            [(1, 2 * T0, key, name, "9") for name in ("volume", "global_vwap", "x")],
            METRIC_WRITES_SCHEMA,
        ),
        "w",
    )
    rebuild_store(table([trade(0, quantity=0)]), store)
    expected = [
        ("volume", "0.0"),
        ("trade_count", "0"),
        ("event_time", str(T0)),
        ("x", "9"),
    ]
    assert_rows_equal(
        store.fetch(table([(key,)], schema_of(metric_key=STRING))).drop("metric_key"),
        expected,
    )


def test_live_service_coalesces_small_files_and_allocates_state_partitions(
    spark, tmp_path
):
    (tmp_path / "frames").mkdir()
    for n in range(12):
        (tmp_path / "frames" / f"{n}.jsonl").write_text(frame_text(trade(n)))
    topics = FileTopics(f"{tmp_path}/topics")
    store = MetricStore(spark, f"{tmp_path}/store")
    raw_frames = stream_frames(spark, f"{tmp_path}/frames", "text")
    with Streams(
        spark, f"{tmp_path}/progress", "0 seconds", {SHUFFLE_PARTITIONS_KEY: "6"}
    ) as streams:
        start_service(streams, raw_frames, topics, store, f"{tmp_path}/quarantine")
        streams.catch_up()
        streams.stop()
    assert (
        len(list(tmp_path.glob("topics/*.parquet"))) == 1
        and topics.read(spark).count() == 12
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    for family, num_partitions in {"cumulative": 1, "sliding": 3, "candles": 1}.items():
        assert (
            len(list(tmp_path.glob(f"progress/{family}/state/0/[0-9]*")))
            == num_partitions
        )


def test_sql_metric_family_requires_time_column_and_unique_name(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path / "store"))
    topics = FileTopics(str(tmp_path / "topics"))
    for name, column, expected_error in (
        ("top", "top", "needs a symbol"),
        ("candles", "event_time", "Two queries"),
    ):
        sql_families = {
            name: f"SELECT symbol, max(event_time) AS {column} FROM {{trades}} GROUP BY symbol"
        }
        with pytest.raises(ValueError, match=expected_error), Streams(
            spark, str(tmp_path / name)
        ) as streams:
            start_metrics(
                streams, topics, store, str(tmp_path / "bad"), sql_families=sql_families
            )
        assert not spark.streams.active


def test_live_service_updates_snapshots_as_frames_arrive(spark, table, store, tmp_path):
    topics = FileTopics(str(tmp_path / "topics"))
    keys = table([("AAA_volume_agg",)], schema_of(metric_key=STRING))

    def ingest_and_get_snapshot(*frame_texts):
        write_stream_input(tmp_path / "frames", frames(frame_texts), RAW_FRAMES_SCHEMA)
        streams.catch_up()
        return typed_snapshots(store.fetch(keys)).select(
            "volume", "vwap_1m", "close_1m", "trend"
        )

    with Streams(
        spark, str(tmp_path / "progress"), interval="100 milliseconds"
    ) as streams:
        start_service(
            streams,
            stream_frames(spark, str(tmp_path / "frames")),
            topics,
            store,
            str(tmp_path / "bad"),
        )
        initial_frames = (
            frame_text(trade(0, price=5)),
            frame_text(trade(1, price=3)),
            "pong",
        )
        assert_rows_equal(
            ingest_and_get_snapshot(*initial_frames), [(2.0, 0.0, 0.0, "Pending")]
        )
        assert_rows_equal(
            ingest_and_get_snapshot(frame_text(trade(63_000, price=7, quantity=0))),
            [(2.0, 4.0, 3.0, "Bearish")],
        )
        # The latest closed window has no volume, so its null VWAP must clear the previous value.
        assert_rows_equal(
            ingest_and_get_snapshot(frame_text(trade(200_000, "BBB"))),
            [(2.0, 0.0, 7.0, "Bullish")],
        )
        streams.stop()

    assert_rows_equal(
        decode_dead_letters(topics.read(spark)).select("frame_text", "reason"),
        [("pong", "bad_json")],
    )
    polls = poll_store(
        store, table([("AAA",), ("NONE",)], schema_of(symbol=STRING)), observer_id=1
    )
    assert_rows_equal(
        polls.select("symbol", "latest_event_ms"),
        [("AAA", T0 + 63_000), ("NONE", None)],
    )


def test_live_service_measures_latest_trade_latency_for_both_sources_with_hash_store(
    spark, tmp_path
):
    trade_records = [
        record(n, trade(ms, symbol), appended=ms + 30)
        for n, (ms, symbol) in enumerate([(0, "A"), (9, "A")])
    ]
    raw_frames = [
        (n, 1, 1, T0 + ms + 40, frame_text(trade(ms, "B")))
        for n, ms in enumerate([2_000, 100_000])
    ]
    data_dir = write_tables(
        tmp_path, raw_frames=raw_frames, trade_records=trade_records
    )
    rows = live_market_service(
        spark, data_dir, store=make_hash_store(tmp_path / "hashes"), deliveries=2
    ).collect()
    assert_rows_equal(
        [row[:4] for row in rows], [("A", T0 + 9, 0, 30), ("B", T0 + 100_000, 1, 40)]
    )
    assert all(
        0 < row.landing_to_screen_ms == row.latency_ms - row.exchange_to_landing_ms
        for row in rows
    )


def test_new_run_overwrites_metrics_after_out_of_range_event_time_or_rebuild(
    spark, table, tmp_path
):
    store = MetricStore(spark, str(tmp_path / "store"))

    def run_and_get_volume(run_name: str, row: tuple):
        write_stream_input(
            tmp_path / run_name / "log", [record(0, row)], TRADE_RECORDS_SCHEMA
        )
        with Streams(spark, str(tmp_path / run_name / "progress")) as streams:
            start_metrics(
                streams,
                FileTopics(str(tmp_path / run_name / "log")),
                store,
                str(tmp_path / run_name / "bad"),
            )
        return typed_snapshots(store.read()).first().volume

    assert run_and_get_volume("poisoned", trade(2**63 - 1 - T0)) == 1
    assert (
        spark.read.parquet(str(tmp_path / "poisoned/bad")).first().reason
        == "event_time_out_of_range"
    )
    assert run_and_get_volume("fresh", trade(0, quantity=50)) == 50
    rebuild_store(table([trade(10**9, quantity=7)]), store)
    assert run_and_get_volume("fresh", trade(1)) == 51


def test_ingest_resumes_after_crash_without_data_loss_or_duplicates(spark, tmp_path):
    topics = FileTopics(str(tmp_path / "topics"))
    trades = [trade(n, trade_id=n) for n in range(2)]
    for row in trades:
        write_stream_input(
            tmp_path / "frames", frames([frame_text(row), "pong"]), RAW_FRAMES_SCHEMA
        )
        with Streams(spark, str(tmp_path / "progress")) as streams:
            start_ingest(
                streams, stream_frames(spark, str(tmp_path / "frames")), topics
            )
        delete_last_commit(tmp_path / "progress/ingest")
    assert_rows_equal(
        decode_valid_trades(topics.read(spark)).select(*TRADES_SCHEMA.names), trades
    )
    assert decode_dead_letters(topics.read(spark)).count() == 2


def test_metrics_job_starts_at_latest_offset_and_resumes_after_crash(spark, tmp_path):
    store = MetricStore(spark, str(tmp_path / "store"))
    log_dir = tmp_path / "log"

    def publish_and_run_metrics(*records):
        write_stream_input(log_dir, records, TRADE_RECORDS_SCHEMA)
        with Streams(spark, str(tmp_path / "progress")) as streams:
            start_metrics(
                streams,
                FileTopics(str(log_dir)),
                store,
                str(tmp_path / "bad"),
                pattern="a|b",
                start="latest",
            )

    publish_and_run_metrics(record(0, trade(0, quantity=100), "a"))
    publish_and_run_metrics(
        record(1, trade(1_000, price=2), "a"),
        record(2, b"{", "b"),
        record(3, trade(0, quantity=100), "ab"),
    )
    for query in ("cumulative", "sliding", "candles", "quarantine"):
        delete_last_commit(tmp_path / "progress" / query)
    publish_and_run_metrics(
        record(4, trade(2_000, price=4), "b", partition=7),
        record(5, trade(63_000, "BBB"), "a"),
    )

    snapshot = typed_snapshots(store.read()).filter("symbol = 'AAA'")
    assert_rows_equal(
        snapshot.select("volume", "vwap_1m", "open_1m", "close_1m"),
        [(2.0, 3.0, 2.0, 4.0)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad")).select("record_value", "reason"),
        [(b"{", "bad_json")],
    )


def test_kafka_producer_and_consumer_options():
    topics = open_topics("kafka://one:9092,two:9092", {"kafka.linger.ms": "1"})
    assert topics == KafkaTopics("one:9092,two:9092", {"kafka.linger.ms": "1"})
    assert (
        topics.producer_options().items()
        >= {"kafka.acks": "all", "kafka.linger.ms": "1"}.items()
    )
    latest_options = topics.consumer_options("t.*", "latest")
    timestamp_options = topics.consumer_options("t", 99)
    assert (latest_options["subscribePattern"], latest_options["startingOffsets"]) == (
        "t.*",
        "latest",
    )
    assert (
        timestamp_options["startingTimestamp"] == "100"
        and "startingOffsets" not in timestamp_options
    )


def test_kafka_messages_round_trip_through_trade_records(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = spark.createDataFrame(
        [(b"k", b"v", "t", 2, 9, datetime.fromtimestamp(T0 / 1000, UTC))], kafka_schema
    )
    records = from_kafka(messages)
    assert records.schema == TRADE_RECORDS_SCHEMA
    assert_rows_equal(records, [(9, "t", 2, T0, b"k", b"v")])
    assert_rows_equal(to_kafka(records), messages.select("topic", "key", "value"))
