"""Poll the metric store while a running service writes to it."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, unix_millis, xxhash64

from tickloom.operators.screens import with_screen, with_shown_feed_state
from tickloom.operators.snapshots import assemble_snapshots
from tickloom.operators.store import symbol_to_key
from tickloom.schemas import LONG, POLLS_SCHEMA, schema_of
from tickloom.sources.metric_store import Store
from tickloom.sources.versioned import empty_dataframe
from tickloom.streaming.feed import SCREENS_SCHEMA, FeedTracker, TableReader
from tickloom.streaming.runner import Streams
from tickloom.workspace import cached


def poll_store(store: Store, symbols: DataFrame, observer_id: int) -> DataFrame:
    """Poll the store once for each of ``symbols``, returning poll and screen columns from the same read."""
    symbol_keys = (
        symbols.select("symbol").distinct().withColumn("metric_key", symbol_to_key())
    )
    snapshots = assemble_snapshots(
        store.fetch(symbol_keys.select("metric_key")), ["metric_key"]
    )
    now_ms = unix_millis(current_timestamp())
    return with_screen(symbol_keys, snapshots, ["metric_key"]).withColumns(
        {
            "poll_id": xxhash64(lit(observer_id), "symbol", now_ms),
            "observer_id": lit(observer_id).cast("bigint"),
            "poll_ms": now_ms,
            "latest_event_ms": col("event_time"),
        }
    )


@contextmanager
def observing(
    store: Store, symbols: DataFrame, observer_id: int, polls_dir: str
) -> Iterator[None]:
    """Poll the store continuously during the ``with`` block and once more on exit, appending to ``polls_dir``."""
    stop_event = Event()

    def poll_until_stopped() -> None:
        is_final_poll = False
        while not is_final_poll:
            is_final_poll = stop_event.is_set()
            poll_store(store, symbols, observer_id).select(
                *POLLS_SCHEMA.names
            ).write.mode("append").parquet(polls_dir)

    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_until_stopped)
        try:
            yield
        finally:
            stop_event.set()
        poll_future.result()


def start_watch(
    streams: Streams,
    store: Store,
    symbols: DataFrame,
    observer_id: int,
    polls_dir: str,
    screens_dir: str | None = None,
    read_offsets: TableReader | None = None,
) -> None:
    """Start polling the store on every trigger and appending the results to the table at ``polls_dir``.

    If ``screens_dir`` is set, each poll also appends a row there with the metrics, trend, latency and feed state.
    Without ``read_offsets``, the observer is assumed to have no clock skew.
    """
    tracker = screens_dir and FeedTracker(
        streams, "watch", screens_dir, SCREENS_SCHEMA, with_shown_feed_state
    )
    empty_offsets = empty_dataframe(
        streams.spark, schema_of(observer_id=LONG, offset_ms=LONG)
    )

    def poll(batch_df: DataFrame, batch_id: int) -> None:
        with cached(poll_store(store, symbols, observer_id)) as polls:
            polls.select(*POLLS_SCHEMA.names).write.mode("append").parquet(polls_dir)
            if tracker:
                tracker.track(
                    polls, read_offsets() if read_offsets else empty_offsets, batch_id
                )

    rate_stream = (
        streams.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    streams.start("watch", rate_stream.writeStream.foreachBatch(poll))
