"""Compute feed states and full screens from a stream of polls."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from pyspark.sql.types import StructType

from tickloom.functions.epoch import MINUTE_MS
from tickloom.operators.feed import (
    FEED_STATE_COLUMNS,
    POLL_ORDER,
    WATCH_KEY,
    with_feed_state,
    with_reading,
)
from tickloom.operators.ordered import count_rows_per_block, join_lookup_table
from tickloom.operators.screens import with_screen_from_log, with_shown_feed_state
from tickloom.operators.store import get_latest_rows
from tickloom.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    METRICS_SCHEMA,
    POLLS_SCHEMA,
    STRING,
    schema_of,
)
from tickloom.sources.batches import BatchTable, QuarantiningTable
from tickloom.streaming.runner import Streams
from tickloom.workspace import cached, scratch_tables

FEED_STATES_SCHEMA = schema_of(
    POLLS_SCHEMA, state=STRING, latency_ms=LONG, idle_sec=DOUBLE, band=STRING
)
SCREENS_SCHEMA = schema_of(
    FEED_STATES_SCHEMA, METRICS_SCHEMA, trend=STRING, offset_ms=LONG, screen=STRING
)

TableReader = Callable[[], DataFrame]


class FeedTracker:
    """Appends polls with their feed state to ``table`` and tracks the latest poll and reading per watch key.

    Polls may be in any order within a batch. A poll that is not newer than its key's latest poll from earlier batches
    is quarantined as duplicate or late, so it produces no result and does not update state.

    Keyed state would shuffle and sort all of a busy observer's polls in one task. Instead, each batch runs the
    block-parallel batch operator, seeded with the latest readings for only the watch keys in that batch.
    """

    def __init__(
        self,
        streams: Streams,
        name: str,
        path: str,
        schema: StructType,
        with_state: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self.table = QuarantiningTable(streams.spark, path, schema)
        state_schema = schema_of(POLLS_SCHEMA, is_reading=BOOLEAN)
        self._memory = BatchTable(
            streams.spark, f"{streams.progress_dir}/{name}-memory", state_schema
        )
        input_schema = StructType(
            [
                field
                for field in schema
                if field.name not in ("offset_ms", *FEED_STATE_COLUMNS)
            ]
        )
        self._given = BatchTable(
            streams.spark, f"{streams.progress_dir}/{name}-given", input_schema
        )
        self._with_state = with_state

    def track(self, polls: DataFrame, offsets: DataFrame, batch_id: int) -> None:
        # Materialize the polls so that their observed values stay the same across multiple reads and batch retries.
        self._given.hand_on(polls, batch_id)
        polls = self._given.read_batch(batch_id)
        counts = count_rows_per_block(polls, WATCH_KEY, "poll_ms", MINUTE_MS)
        with cached(counts), cached(self._carried(counts)) as previous_state:
            new, stale = _split_new_and_stale_polls(
                polls, counts, previous_state.filter("NOT is_reading")
            )
            seeded_polls = new.unionByName(
                previous_state.filter("is_reading"), allowMissingColumns=True
            )
            readings = with_reading(seeded_polls, MINUTE_MS, counts=counts)
            stale = stale.select(
                *POLLS_SCHEMA.names, lit("repeated_or_late").alias("reason")
            )
            self.table.record(
                self._with_state(readings.filter("is_reading IS NULL"), offsets),
                stale,
                batch_id,
            )

        is_reading = expr(
            "explode(IF(state = 'Active' AND latest_event_ms > 0, array(false, true), array(false)))"
        )
        accepted = self.table.read_batch(batch_id).filter("reason IS NULL")
        self._memory.append(
            _get_latest_state(
                accepted.select(*POLLS_SCHEMA.names, is_reading.alias("is_reading"))
            ),
            batch_id,
            _get_latest_state,
        )

    def _carried(self, counts: DataFrame) -> DataFrame:
        return _get_latest_state(
            self._memory.read().join(
                counts.select(*WATCH_KEY).distinct(), list(WATCH_KEY), "semi"
            )
        )


def _split_new_and_stale_polls(
    polls: DataFrame, counts: DataFrame, last_polls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split polls into ``(new, stale)``. A poll is stale if it is at or before its watch key's row in ``last_polls``.

    The row-level comparison is skipped unless a block in ``counts`` starts that early. Null timestamps sort first.
    """
    if (
        not counts.join(last_polls, list(WATCH_KEY))
        .filter("first_time IS NULL OR first_time <= poll_ms")
        .count()
    ):
        return polls, polls.limit(0)
    sort_key = struct(*POLL_ORDER)
    joined = join_lookup_table(
        polls, last_polls.select(*WATCH_KEY, sort_key.alias("last_poll")), WATCH_KEY
    )
    is_new = coalesce(sort_key > col("last_poll"), lit(True))
    return joined.filter(is_new).drop("last_poll"), joined.filter(~is_new).drop(
        "last_poll"
    )


def _get_latest_state(remembered: DataFrame) -> DataFrame:
    return get_latest_rows(remembered, [*WATCH_KEY, "is_reading"], POLL_ORDER)


def start_feed_states(
    streams: Streams, polls: DataFrame, read_offsets: TableReader, path: str
) -> QuarantiningTable:
    """Start a query that appends each poll's feed state to the table at ``path``, exactly once.

    Clock offsets are reloaded for each batch, so observers that start later are calibrated too.
    """
    tracker = FeedTracker(
        streams, "feed-states", path, FEED_STATES_SCHEMA, with_feed_state
    )
    writer = polls.select(*POLLS_SCHEMA.names).writeStream
    streams.start(
        "feed-states",
        writer.foreachBatch(
            lambda df, batch_id: tracker.track(df, read_offsets(), batch_id)
        ),
    )
    return tracker.table


def start_screens(
    streams: Streams,
    polls: DataFrame,
    read_offsets: TableReader,
    read_writes: TableReader,
    path: str,
) -> QuarantiningTable:
    """Start a query that appends each poll's full screen to ``path``, using the store's write log as of poll time."""
    tracker = FeedTracker(
        streams, "screens", path, SCREENS_SCHEMA, with_shown_feed_state
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(read_offsets()) as offsets, scratch_tables(
            streams.spark, streams.progress_dir
        ) as materialize:
            screens = with_screen_from_log(batch, offsets, read_writes(), materialize)
            tracker.track(
                screens.withColumn("latest_event_ms", col("event_time")),
                offsets,
                batch_id,
            )

    streams.start(
        "screens",
        polls.select(*POLLS_SCHEMA.names).writeStream.foreachBatch(process_batch),
    )
    return tracker.table
