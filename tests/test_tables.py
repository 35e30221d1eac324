"""Tests for stored tables and the batch jobs that maintain them, including reruns and failures."""

from itertools import starmap
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    T0,
    ReadCounter,
    assert_rows_equal,
    frame_text,
    frames,
    record,
    to_sorted_rows,
    trade,
)
from tickloom.functions.epoch import DAY_MS, HOUR_MS
from tickloom.jobs import archive as archiving
from tickloom.jobs import candle_table
from tickloom.jobs.quarantine import Quarantine
from tickloom.jobs.store_rebuild import load_store, rebuild_store
from tickloom.plans.metrics.queries import cumulative_metrics
from tickloom.plans.streams.queries import minute_candles_stream
from tickloom.schemas import (
    LONG,
    METRIC_WRITES_SCHEMA,
    RAW_FRAMES_SCHEMA,
    STRING,
    TRADE_RECORDS_SCHEMA,
    TRADES_SCHEMA,
    schema_of,
)
from tickloom.sources.batches import BatchTable
from tickloom.sources.files import FileSystemClient
from tickloom.sources.metric_store import MetricStore
from tickloom.sources.tables import open_archive, table_path
from tickloom.sources.versioned import VersionedTable
from tickloom.workspace import shared_dir

SCHEMA = schema_of(value=LONG, part=STRING)


@pytest.fixture
def archive(spark, tmp_path):
    return open_archive(spark, str(tmp_path / "archive"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


def inject_failure_before_marker(patch):
    def crash(self, path):
        raise OSError("made-up crash")

    patch.setattr(FileSystemClient, "touch", crash)


def test_commits_replace_only_their_partitions_and_readers_keep_their_snapshot(
    spark, table, tmp_path
):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, ["part"])
    assert versioned_table.read().isEmpty() and not versioned_table.exists()
    versioned_table.append(table([(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    snapshot_df = versioned_table.read()
    versioned_table.replace(table([(4, "a")], SCHEMA), [("b",)])
    versioned_table.append(table([(5, "a")], SCHEMA))
    assert_rows_equal(versioned_table.read(), [(4, "a"), (5, "a"), (3, "c")])
    assert_rows_equal(versioned_table.read([("b",), ("c",)]), [(3, "c")])
    assert_rows_equal(snapshot_df, [(1, "a"), (2, "b"), (3, "c")])


def test_vacuum_removes_only_files_written_by_same_instance(spark, table, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).append(table([(1, "a")], SCHEMA))
    (other_writer_dir,) = tmp_path.iterdir()
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    versioned_table.append(table([(2, "a")], SCHEMA))
    versioned_table.replace(table([(3, "a")], SCHEMA))
    versioned_table.vacuum()
    assert versioned_table.superseded() == [str(other_writer_dir)]
    assert_rows_equal(versioned_table.read(), [(3, "a")])


def test_compaction_drops_superseded_writes_but_keeps_tombstones(
    spark, table, tmp_path
):
    store = MetricStore(spark, str(tmp_path), compact_every=2)
    writes_df = table(
        [(1, 1, "k", "a", "1"), (2, 2, "k", "a", "2"), (3, 9, "k", "b", None)],
        METRIC_WRITES_SCHEMA,
    )
    store.upsert(writes_df, "w")
    store.upsert(writes_df, "w")
    store.vacuum("w")
    assert spark.read.parquet(str(tmp_path)).count() == 2
    store.upsert(table([(4, 8, "k", "b", "late")], METRIC_WRITES_SCHEMA), "other")
    assert_rows_equal(store.read().select("metric_field", "metric_value"), [("a", "2")])


def test_compaction_by_another_writer_does_not_break_active_readers(
    spark, table, tmp_path
):
    store = MetricStore(spark, str(tmp_path))
    store.upsert(table([(1, 1, "k", "a", "1")], METRIC_WRITES_SCHEMA), "one")
    snapshot_df = store.read().select("metric_value")
    store.compact("one")
    store.compact("other")
    assert_rows_equal(snapshot_df, [("1",)])


def test_store_is_compacted_when_job_runs_one_batch_per_start(spark, table, tmp_path):
    for value in "123":
        store = MetricStore(spark, str(tmp_path), compact_every=3)
        store.put(table([(1, 1, "k", "a", value)], METRIC_WRITES_SCHEMA), "w")
    assert_rows_equal(store.table.read().select("metric_value"), [("3",)])


def test_batches_are_written_once_and_compacted_across_restarts_without_listing(
    spark, table, tmp_path, monkeypatch
):
    patterns = []
    original_glob = FileSystemClient.glob
    monkeypatch.setattr(
        FileSystemClient,
        "glob",
        lambda self, pattern: patterns.append(pattern) or original_glob(self, pattern),
    )
    for batch_id in range(12):
        for part in ("first", "again"):
            batch_table = BatchTable(spark, str(tmp_path), SCHEMA)
            batch_table.append(table([(batch_id, part)], SCHEMA), batch_id)
    assert_rows_equal(
        batch_table.read(), [(batch_id, "first") for batch_id in range(12)]
    )
    assert_rows_equal(batch_table.read_batch(11), [(11, "first")])
    assert len(batch_table.read().inputFiles()) == 3
    assert not [pattern for pattern in patterns if "batches=*" in pattern]
    assert len(batch_table.superseded()) == 10
    for out_of_sequence_id in (0, 13):
        with pytest.raises(ValueError, match="saved progress"):
            batch_table.append(table([], SCHEMA), out_of_sequence_id)


def test_run_deletes_its_own_superseded_batches_at_next_compaction(
    spark, table, tmp_path
):
    BatchTable(spark, str(tmp_path), SCHEMA).append(
        table([(0, "earlier run")], SCHEMA), 0
    )
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(1, 20):
        batch_table.append(table([(batch_id, "this run")], SCHEMA), batch_id)
    assert_rows_equal(
        spark.read.parquet(*batch_table.superseded()).select("value"),
        [(n,) for n in (0, *range(10, 20))],
    )
    assert batch_table.read().count() == 20


def test_incremental_load_with_late_trade_preserves_previous_hour(
    table, archive, quarantine
):
    existing = [trade(0, trade_id=1), trade(1, trade_id=2)]
    incoming = [trade(2, trade_id=3), trade(HOUR_MS, trade_id=4)]
    archiving.backfill(
        table(frames(map(frame_text, existing)), RAW_FRAMES_SCHEMA), archive, quarantine
    )
    for _ in range(2):
        archiving.add_frames(
            table(frames(map(frame_text, incoming)), RAW_FRAMES_SCHEMA),
            archive,
            quarantine,
        )
    assert_rows_equal(archive.read().select(*TRADES_SCHEMA.names), existing + incoming)


def test_backfill_overwrites_only_affected_hourly_partitions(
    table, archive, quarantine
):
    early = trade(0, trade_id=1)
    stale = trade(HOUR_MS, trade_id=2)
    fresh = trade(HOUR_MS, trade_id=3)
    archiving.backfill(
        table(frames(map(frame_text, (early, stale))), RAW_FRAMES_SCHEMA),
        archive,
        quarantine,
    )
    backfill_df = table(
        frames([frame_text(fresh), frame_text(fresh), "pong"]), RAW_FRAMES_SCHEMA
    )
    for _ in range(2):
        archiving.backfill(backfill_df, archive, quarantine)
    assert_rows_equal(
        archive.read().select(*TRADES_SCHEMA.names), [early, fresh, fresh]
    )
    assert_rows_equal(
        quarantine.read("frames").select("frame_text", "reason"), [("pong", "bad_json")]
    )
    assert {Path(file).parts[-3:-1] for file in archive.read().inputFiles()} == {
        ("trade_date=2026-06-30", "trade_hour=0"),
        ("trade_date=2026-06-30", "trade_hour=1"),
    }


def test_merge_is_atomic_and_idempotent(table, archive, quarantine, monkeypatch):
    untouched = trade(-DAY_MS, trade_id=1)
    old = trade(0, trade_id=2)
    moved = trade(DAY_MS, trade_id=2)
    no_id = trade(DAY_MS)
    archiving.load_trades(
        table([untouched, old, old, trade(None)]), archive, quarantine
    )
    records_df = table(
        [record(n, value) for n, value in enumerate([moved, no_id, no_id, b"{"])],
        TRADE_RECORDS_SCHEMA,
    )
    files_before = set(archive.read().inputFiles())

    quarantine.screen_records(records_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Quarantine, "_add", lambda *_: None)
        inject_failure_before_marker(patch)
        archiving.merge_records(records_df, archive, quarantine)
    assert_rows_equal(archive.read().select(*TRADES_SCHEMA.names), [untouched, old])

    archiving.merge_records(records_df, archive, quarantine)
    files_after = set(archive.read().inputFiles())
    archiving.merge_records(records_df, archive, quarantine)
    expected = [(*untouched, None), (*moved, "updated"), (*no_id, "inserted")]
    assert_rows_equal(
        archive.read().select(*TRADES_SCHEMA.names, "merge_action"), expected
    )
    assert (
        set(archive.read().inputFiles()) == files_after
        and len(files_before & files_after) == 1
    )
    assert (quarantine.read("records").count(), quarantine.read("trades").count()) == (
        1,
        1,
    )


def test_merge_deduplicates_trade_id_across_hourly_partitions(
    table, archive, quarantine
):
    duplicates = [trade(hours * HOUR_MS, trade_id=5) for hours in (-30, 0, 0, 2)]
    unrelated_trade = trade(HOUR_MS, trade_id=6)
    archiving.backfill(
        table(
            frames(map(frame_text, [*duplicates, unrelated_trade])), RAW_FRAMES_SCHEMA
        ),
        archive,
        quarantine,
    )
    files_before = set(archive.read().inputFiles())
    archiving.merge_records(
        table([record(0, duplicates[1])], TRADE_RECORDS_SCHEMA), archive, quarantine
    )
    assert_rows_equal(
        archive.read().select(*TRADES_SCHEMA.names), [duplicates[-1], unrelated_trade]
    )
    assert len(files_before & set(archive.read().inputFiles())) == 1


def test_merge_scans_partitions_preceding_incoming_ids_only_once(
    spark, table, archive, quarantine, monkeypatch
):
    earlier = [trade(n * HOUR_MS, trade_id=n) for n in range(3)]
    last = trade(3 * HOUR_MS, trade_id=3)
    archiving.load_trades(table([*earlier, last]), archive, quarantine)
    counter = ReadCounter(spark)
    original_read = archive._read

    def read_with_counter(paths):
        counted_paths = [path for path in paths if not path.endswith("trade_hour=3")]
        return counter.wrap(original_read(counted_paths)).union(
            original_read([path for path in paths if path not in counted_paths])
        )

    incoming = [trade(3 * HOUR_MS + 1, trade_id=n) for n in (3, 4)]
    with monkeypatch.context() as patch:
        patch.setattr(archive, "_read", read_with_counter)
        archiving.merge_records(
            table(starmap(record, enumerate(incoming)), TRADE_RECORDS_SCHEMA),
            archive,
            quarantine,
        )
    assert counter.rows.value == len(earlier)
    assert_rows_equal(archive.read().select(*TRADES_SCHEMA.names), earlier + incoming)


def test_merge_handles_nulls_duplicates_and_id_range_boundaries(
    table, archive, quarantine
):
    with_nulls = (T0, "AAA", 1, 1.0, 1.0, None, None)
    no_id = trade(HOUR_MS)
    mid_range = trade(2 * HOUR_MS, trade_id=2)
    newer = trade(3 * HOUR_MS, trade_id=3)
    no_symbol = trade(0, None, 1)
    unchanged = [no_id, mid_range, newer, no_symbol]
    archiving.load_trades(
        table([with_nulls, with_nulls, trade(4 * HOUR_MS, trade_id=-1), *unchanged]),
        archive,
        quarantine,
    )
    updated = [trade(0, trade_id=1), trade(DAY_MS, trade_id=-1)]
    inserted = trade(HOUR_MS, price=2)
    for incoming in ([], [*updated, inserted, no_id, trade(0, trade_id=3), None] * 2):
        archiving.merge_records(
            table(starmap(record, enumerate(incoming)), TRADE_RECORDS_SCHEMA),
            archive,
            quarantine,
        )
    expected = [
        *((*row, None) for row in unchanged),
        *((*row, "updated") for row in updated),
        (*inserted, "inserted"),
    ]
    assert_rows_equal(
        archive.read().select(*TRADES_SCHEMA.names, "merge_action"), expected
    )


def test_queries_ignore_superseded_archive_files(spark, table, quarantine, tmp_path):
    archive = open_archive(spark, table_path(tmp_path, "trades"))
    for quantity in (100, 2):
        archiving.load_trades(
            table([trade(0, quantity=quantity), trade(63_000)]), archive, quarantine
        )
    assert_rows_equal(
        cumulative_metrics(spark, str(tmp_path)).select("volume"), [(3.0,)]
    )
    assert_rows_equal(
        minute_candles_stream(spark, str(tmp_path)).select("volume_1m_tumble"), [(2.0,)]
    )


def test_id_range_filter_excludes_ids_between_resent_id_and_new_id(table):
    archived_df = table(
        [trade(0, trade_id=n * 10**6) for n in range(-1, 9)]
        + [trade(0, "BBB", 0), trade(0)]
    )
    incoming_df = table(
        [trade(0, trade_id=-(10**6)), trade(0, trade_id=8 * 10**6 + 1), trade(1)]
    )
    candidates_df = archiving.filter_by_id_ranges(
        archived_df, archiving.id_ranges(incoming_df)
    )
    assert_rows_equal(
        candidates_df.select("trade_id"), [(-(10**6),), (8 * 10**6,), (None,)]
    )


def test_refresh_rewrites_only_affected_dates_and_is_idempotent(spark, table, tmp_path):
    candles = candle_table.open_candle_table(spark, str(tmp_path))
    archived_df = table([trade(-DAY_MS, trade_id=1), trade(5, trade_id=2, price=5)])
    recent_df = table(
        [
            trade(9, trade_id=1, price=99),
            trade(0, trade_id=3, price=4),
            trade(60_000, price=6),
        ]
    )
    candle_table.build_candles(archived_df, candles)
    files_before = set(candles.read().inputFiles())
    for _ in range(2):
        candle_table.refresh_candles(archived_df, recent_df, candles)
    expected = [
        (1.0, 1.0, 1, "kept"),
        (4.0, 5.0, 2, "updated"),
        (6.0, 6.0, 1, "inserted"),
    ]
    assert_rows_equal(
        candles.read().select("open_1m", "close_1m", "trade_rows", "merge_action"),
        expected,
    )
    assert len(files_before & set(candles.read().inputFiles())) == 1


def test_merge_and_refresh_tolerate_microsecond_timestamps(
    spark, table, archive, quarantine, tmp_path
):
    valid = trade(0, trade_id=1)
    outlier = trade(T0 * 999, trade_id=2)
    corrected = (*outlier[:3], 2.0, *outlier[4:])
    archiving.load_trades(table([valid, outlier]), archive, quarantine)
    archiving.merge_records(
        table([record(0, corrected)], TRADE_RECORDS_SCHEMA), archive, quarantine
    )
    assert_rows_equal(archive.read().select(*TRADES_SCHEMA.names), [valid, corrected])

    candles = candle_table.open_candle_table(spark, str(tmp_path / "candles"))
    candle_table.build_candles(archive.read(), candles)
    candle_table.refresh_candles(
        archive.read(), table([trade(T0 * 999, "BBB")]), candles
    )
    assert_rows_equal(
        candles.read().select("merge_action"), [("kept",), ("kept",), ("inserted",)]
    )


@pytest.mark.parametrize("write_id", [7, 2**63 - 1])
def test_rebuild_overrides_newer_writes_and_is_idempotent(
    spark, table, tmp_path, write_id
):
    store = MetricStore(spark, str(tmp_path))
    fields = ("volume", "global_vwap", "open_1m")
    load_store(
        table(
            [(write_id, T0 + DAY_MS, "AAA_volume_agg", name, "9") for name in fields],
            METRIC_WRITES_SCHEMA,
        ),
        store,
    )
    trades_df = table([trade(0, quantity=0)])
    rebuild_store(trades_df, store)
    write_log = to_sorted_rows(store.table.read())
    rebuild_store(trades_df, store)
    assert to_sorted_rows(store.table.read()) == write_log
    expected = [
        ("volume", "0.0"),
        ("trade_count", "0"),
        ("event_time", str(T0)),
        ("open_1m", "9"),
    ]
    assert_rows_equal(store.read().select("metric_field", "metric_value"), expected)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(make_fake_session({}))
