"""Streaming deduplication of trades redelivered by a topic.

Spark's built-in deduplication drops every row behind its watermark, duplicate or not. Instead, each batch is
anti-joined with a state table of recent trades. State expiry can let a duplicate through, but never loses a trade.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    try_subtract,
)

from tickloom.functions.epoch import HOUR_MS
from tickloom.schemas import LONG, TRADES_SCHEMA, schema_of
from tickloom.sources.batches import BatchTable
from tickloom.streaming.runner import Streams
from tickloom.workspace import cached

DEDUP_STATE_SCHEMA = schema_of(TRADES_SCHEMA, seen_ms=LONG)


def start_unique_trades(
    streams: Streams, trades: DataFrame, path: str, memory_ms: int = HOUR_MS
) -> BatchTable:
    """Start a query that appends ``trades`` to the table at ``path``, dropping exact duplicates that have an id.

    A trade stays in state until stream time is at least ``memory_ms`` past its event time, or past its arrival if it
    was late. Stream time is the median event time of a batch, so an outlier timestamp cannot shift it permanently.
    """
    output_table = BatchTable(streams.spark, path, TRADES_SCHEMA)
    state_table = BatchTable(
        streams.spark, f"{streams.progress_dir}/recent-trades", DEDUP_STATE_SCHEMA
    )
    dedup_key = struct(*TRADES_SCHEMA.names).alias("trade")
    has_id = isnotnull("trade_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            times = batch.agg(
                F.min("event_time"),
                F.max("event_time"),
                percentile_approx("event_time", 0.5),
            ).first()
            min_time, max_time, stream_time = (
                lit(time).cast("bigint") for time in times
            )
            seen = (
                state_table.read()
                .filter(col("event_time").between(min_time, max_time))
                .select(dedup_key)
            )
            new_trades = (
                batch.filter(has_id)
                .select(dedup_key)
                .distinct()
                .join(seen, "trade", "anti")
                .select("trade.*")
            )
            output_table.append(new_trades.unionByName(batch.filter(~has_id)), batch_id)
        new_state = (
            output_table.read_batch(batch_id)
            .filter(has_id)
            .withColumn("seen_ms", greatest("event_time", stream_time))
        )
        is_recent = coalesce(
            col("seen_ms") >= try_subtract(stream_time, lit(memory_ms)), lit(True)
        )
        state_table.append(new_state, batch_id, reduce=lambda df: df.filter(is_recent))

    streams.start(
        "unique-trades",
        trades.select(*TRADES_SCHEMA.names).writeStream.foreachBatch(process_batch),
    )
    return output_table
