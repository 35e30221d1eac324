"""Market data service: ingest frames into the trade topic and write the topic's metrics to the store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickloom.operators.frames import parse_frames
from tickloom.operators.metrics import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    cumulative_metrics,
    filter_invalid_time,
)
from tickloom.operators.records import (
    decode_records,
    select_rejected_records,
    route_frames,
    valid_records,
    drop_valid_payloads,
)
from tickloom.operators.store import metrics_to_writes, get_latest_rows
from tickloom.schemas import REJECTED_RECORDS_SCHEMA, TRADE_TOPIC
from tickloom.session import heap_state_conf
from tickloom.sources.metric_store import MetricStore, Store
from tickloom.sources.tables import stream_parquet
from tickloom.sources.topics import Position, Topics
from tickloom.streaming import windows
from tickloom.streaming.runner import Streams

STREAM_WRITER = "stream"
# Windows close only every few seconds, so a faster trigger would just add contention with the cumulative query.
WINDOW_INTERVAL = "2 seconds"


def start_ingest(
    streams: Streams,
    frames: DataFrame,
    topics: Topics,
    topic: str = TRADE_TOPIC,
    relayed: DataFrame | None = None,
) -> None:
    """Start publishing the trades parsed from ``frames``. Rejected frames go to the dead-letter topic.

    ``relayed`` is a stream of pre-encoded records, such as another broker's log, to publish alongside them.
    """
    records = route_frames(parse_frames(frames), topic)
    if relayed is not None:
        records = records.unionByName(relayed, allowMissingColumns=True)
    streams.start("ingest", topics.stream_writer(records), is_urgent=True)


def start_metrics(
    streams: Streams,
    topics: Topics,
    store: Store,
    quarantine_dir: str,
    *,
    pattern: str = TRADE_TOPIC,
    start: Position = "earliest",
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
    decoded_dir: str | None = None,
    sql_families: Mapping[str, str] | None = None,
) -> None:
    """Start writing all 14 metrics for the matching topics to ``store`` and quarantining invalid records.

    One query decodes the topic into a table at ``decoded_dir`` (next to the checkpoints by default), which the
    others read. Only a live job's cumulative query reads the topic directly, because latency is measured on it.

    ``sql_families`` maps additional family names to Spark SQL aggregations accepted by :func:`start_metric_family`.
    They query the table ``{trades}``, which is watermarked on ``ts``. Spark's watermark starts at the Unix epoch.
    """
    topic_records = decode_records(
        topics.subscribe(streams.spark, pattern, start, streams.progress_dir)
    )
    staged_records = drop_valid_payloads(topic_records)
    decoded_dir = decoded_dir or f"{streams.progress_dir}/decoded"
    streams.append("decode", staged_records, decoded_dir)
    streams.end_stage()
    decoded_records = stream_parquet(streams.spark, decoded_dir, staged_records.schema)
    trades = valid_records(decoded_records)
    totals = cumulative_metrics(
        valid_records(topic_records) if streams.interval else trades
    )
    start_metric_family(streams, "cumulative", totals, store, share=1 / 8)
    start_metric_family(
        streams,
        "sliding",
        windows.sliding_metrics(trades, windowing),
        store,
        share=1 / 2,
    )
    start_metric_family(
        streams, "candles", windows.candles(trades, windowing), store, share=1 / 8
    )
    for name, statement in (sql_families or {}).items():
        metrics = streams.spark.sql(
            statement, trades=windows.with_watermark(trades, windowing.delay_ms)
        )
        start_metric_family(streams, name, metrics, store)
    invalid_time_records = filter_invalid_time(
        decoded_records.filter("is_valid")
    ).select(*REJECTED_RECORDS_SCHEMA.names)
    streams.append(
        "quarantine",
        select_rejected_records(decoded_records).unionByName(invalid_time_records),
        quarantine_dir,
    )


def start_metric_family(
    streams: Streams, name: str, metrics: DataFrame, store: Store, share: float = 1.0
) -> None:
    """Start writing a streaming aggregation keyed by ``symbol`` to ``store``, one field per metric column.

    Aggregations with a ``window_end_ms`` column are written when their windows close. All others are updated every
    micro-batch and must include the latest ``event_time``. Observers measure latency on the latter, so their
    write path adds nothing beyond the aggregation's own shuffle.

    Families run concurrently, and each state partition commits files every batch. Each family therefore gets a
    ``share`` of the shuffle partitions based on its state size; trades are partially aggregated before the shuffle.
    """
    is_windowed = "window_end_ms" in metrics.columns
    as_of_col = "window_end_ms" if is_windowed else "event_time"
    if not {"symbol", as_of_col} <= set(metrics.columns):
        raise ValueError(
            f"The family {name!r} needs a symbol, and a window_end_ms or an event_time."
        )
    fields = [
        column
        for column in metrics.columns
        if column not in ("symbol", "window_end_ms")
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A batch can close multiple windows per symbol, but the store exposes only the latest.
        latest_metrics = (
            get_latest_rows(batch_df, ["symbol"], [as_of_col])
            if is_windowed
            else batch_df
        )
        store.put(metrics_to_writes(latest_metrics, {as_of_col: fields}), name)

    partition_conf = streams.share_of_partitions(share)
    if is_windowed:
        streams.start(
            name,
            metrics.writeStream.outputMode("append").foreachBatch(write_batch),
            partition_conf,
        )
    else:
        writer = metrics.writeStream.outputMode("update").foreachBatch(write_batch)
        streams.start(
            name,
            writer,
            partition_conf | heap_state_conf(streams.spark),
            is_urgent=True,
        )


def start_service(
    streams: Streams,
    frames: DataFrame,
    topics: Topics,
    store: Store,
    quarantine_dir: str,
    *,
    start: Position = "earliest",
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
    relayed: DataFrame | None = None,
) -> None:
    """Start the ingest and metrics queries. Each has its own checkpoint and can restart independently.

    A ``start`` of ``latest`` is resolved before ingest begins, so every record this service publishes is included.
    """
    start = topics.pin(streams.spark, start, streams.progress_dir)
    start_ingest(streams, frames, topics, relayed=relayed)
    streams.end_stage()
    start_metrics(
        streams, topics, store, quarantine_dir, start=start, windowing=windowing
    )


def start_upserts(
    streams: Streams,
    writes: DataFrame,
    store: MetricStore,
    writer_name: str = STREAM_WRITER,
) -> None:
    """Start upserting a stream of precomputed writes, such as another store's log, into ``store``."""
    streams.start(
        writer_name,
        writes.writeStream.foreachBatch(
            lambda batch_df, _: store.upsert(batch_df, writer_name)
        ),
    )
