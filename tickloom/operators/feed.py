"""Feed latency and activity metrics, derived from observer polls.

A *reading* is a poll whose event time differs from the last one its observer saw for that symbol.
Only readings measure latency. Polls that repeat a reading are idle and carry its latency forward.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    last,
    lead,
    lit,
    struct,
    when,
)

from tickloom.functions.epoch import DAY_MS, MINUTE_MS, SECOND_MS, floor_to
from tickloom.operators.clocks import with_latest_offset, with_offset
from tickloom.operators.ordered import (
    ROWS_PER_BLOCK,
    deduplicate_in_blocks,
    exact_percentiles,
    join_lookup_table,
    with_running_aggregate,
)
from tickloom.workspace import materialize

# A watch is one (observer, symbol) pair.
WATCH_KEY = ("observer_id", "symbol")
POLL_ORDER = ("poll_ms", "poll_id")
FEED_STATE_COLUMNS = ("state", "latency_ms", "idle_sec", "band")
_BLOCK_KEY = (*WATCH_KEY, "block")

# Lower bounds of the yellow and red display bands, and the service's latency target.
YELLOW_THRESHOLD_MS = 300
RED_THRESHOLD_MS = 1_000
LATENCY_TARGET_MS = 200


def latency_band(
    latency_ms: Column,
    yellow_ms: int = YELLOW_THRESHOLD_MS,
    red_ms: int = RED_THRESHOLD_MS,
) -> Column:
    return (
        when(latency_ms < yellow_ms, "green")
        .when(latency_ms < red_ms, "yellow")
        .otherwise("red")
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_BLOCK_KEY).orderBy(*POLL_ORDER)


def _with_change_flags(
    polls: DataFrame, block_ms: int, max_rows: int, counts: DataFrame | None = None
) -> DataFrame:
    """Deduplicate polls in blocks and set ``_change`` where the event time differs from the block's previous one.

    ``_is_telling`` flags the polls needed to summarize a block: changes, the first with an event, and the last poll.
    """
    event_time = col("_seen")
    prev_event_time = col("_seen_before")
    preceding_window = _block_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        deduplicate_in_blocks(
            polls,
            keys=WATCH_KEY,
            order=POLL_ORDER,
            block_size=block_ms,
            max_rows=max_rows,
            counts=counts,
        )
        .withColumn("_seen", expr("IF(latest_event_ms > 0, latest_event_ms, NULL)"))
        .withColumns(
            {
                "_seen_before": last(event_time, ignorenulls=True).over(
                    preceding_window
                ),
                "_next_id": lead("poll_id").over(_block_window()),
            }
        )
        .withColumns(
            {
                "_change": when(event_time != prev_event_time, struct(*POLL_ORDER)),
                "_is_telling": expr(
                    "_seen != coalesce(_seen_before, 0) OR _next_id IS NULL"
                ),
            }
        )
    )


def _summarize_blocks(flagged_polls: DataFrame) -> DataFrame:
    """Return one row per block with its ``last_poll``, its ``opening`` reading and the watch's ``final_reading``."""
    observation = when(
        isnotnull("_seen"), struct(struct(*POLL_ORDER).alias("place"), "_seen")
    )
    watch_window = Window.partitionBy(*WATCH_KEY).orderBy("block")
    preceding_window = watch_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = watch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    repeats_prev_reading = col("first._seen").eqNullSafe(
        last("last._seen", ignorenulls=True).over(preceding_window)
    )
    latest_reading = F.max(coalesce("last_change", "own_opening"))
    return (
        flagged_polls.filter("_is_telling")
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
            F.max("_change").alias("last_change"),
            F.max(struct(*POLL_ORDER, "latest_event_ms")).alias("last_poll"),
        )
        .withColumn("own_opening", when(~repeats_prev_reading, col("first.place")))
        .select(
            *_BLOCK_KEY,
            "last_poll",
            coalesce("own_opening", latest_reading.over(preceding_window)).alias(
                "opening"
            ),
            latest_reading.over(full_window).alias("final_reading"),
        )
    )


def with_reading(
    polls: DataFrame,
    block_ms: int = MINUTE_MS,
    max_rows: int = ROWS_PER_BLOCK,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate polls and add the ``reading`` each one starts or repeats, or null if it saw no event.

    ``reading`` and ``final_reading`` (the last reading per observer and symbol) are structs of
    ``poll_ms`` and ``poll_id``. Polls are compared within time blocks to distribute a skewed observer
    across many tasks. One summary row per block then determines each block's opening reading.
    Passing block ``counts`` saves a scan. They only determine which blocks are split, so they can be approximate.
    """
    flagged_polls = _with_change_flags(polls, block_ms, max_rows, counts)
    last_change = F.max("_change").over(
        _block_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    reading = when(isnotnull("_seen"), coalesce("_change", "opening"))
    return (
        flagged_polls.withColumn("_change", last_change)
        .join(_summarize_blocks(flagged_polls), list(_BLOCK_KEY), "left")
        .select(*polls.columns, reading.alias("reading"), "final_reading")
    )


def last_polls(
    polls: DataFrame, block_ms: int = MINUTE_MS, max_rows: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return the last poll per observer and symbol, with its ``reading`` as in :func:`with_reading`."""
    summaries = _summarize_blocks(_with_change_flags(polls, block_ms, max_rows))
    return (
        summaries.groupBy(*WATCH_KEY)
        .agg(F.max("last_poll").alias("poll"), F.max("final_reading").alias("reading"))
        .selectExpr(
            *WATCH_KEY,
            "poll.*",
            "IF(poll.latest_event_ms > 0, reading, NULL) AS reading",
        )
    )


def with_feed_state(polls_with_reading: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``offset_ms``, ``state``, the clock-corrected ``latency_ms``, ``idle_sec`` and ``band``."""
    is_idle = col("reading.poll_id") != col("poll_id")
    idle_ms = col("poll_ms") - col("reading.poll_ms")
    latency = expr("greatest(reading.poll_ms - offset_ms - latest_event_ms, 0)")
    return with_offset(polls_with_reading, offsets).withColumns(
        {
            "state": when(is_idle, "Idle").otherwise("Active"),
            "latency_ms": latency,
            "idle_sec": when(is_idle, idle_ms / SECOND_MS).otherwise(0.0),
            "band": latency_band(latency),
        }
    )


def feed_states(polls: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the state, latency, idle time and colour band of each distinct poll."""
    return with_feed_state(with_reading(polls), offsets).select(
        "poll_id", *WATCH_KEY, "poll_ms", "state", "latency_ms", "idle_sec", "band"
    )


def readings(polls: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the polls that measure latency, with their feed state."""
    return with_feed_state(
        with_reading(polls).filter("reading.poll_id = poll_id"), offsets
    )


def find_idle_episodes(polls: DataFrame) -> DataFrame:
    """Return one row for each reading that was followed by idle polls."""
    return (
        with_reading(polls)
        .filter("reading.poll_id != poll_id")
        .groupBy(
            *WATCH_KEY,
            col("reading.poll_id").alias("first_poll_id"),
            col("reading.poll_ms").alias("since_ms"),
            "latest_event_ms",
        )
        .agg(
            count("*").alias("idle_polls"),
            F.max(col("poll_ms") - col("reading.poll_ms")).alias("idle_ms"),
            bool_or(col("reading") != col("final_reading")).alias("has_resumed"),
        )
    )


def compute_landing_latencies(polls: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the latency of each event time seen in ``polls``. ``receipts`` provides the original ``received_ms``,
    the ``delivery`` that replayed the event, and the replay time ``landed_ms``."""
    latency = col("exchange_to_landing_ms") + col("landing_to_screen_ms")
    return (
        polls.groupBy("symbol", col("latest_event_ms").alias("event_time"))
        .agg(F.min("poll_ms").alias("poll_ms"))
        .join(receipts, ["symbol", "event_time"])
        .withColumn("landing_to_screen_ms", expr("greatest(poll_ms - landed_ms, 0)"))
        .withColumn(
            "exchange_to_landing_ms", expr("greatest(received_ms - event_time, 0)")
        )
        .select(
            "symbol",
            "event_time",
            "delivery",
            "exchange_to_landing_ms",
            "landing_to_screen_ms",
        )
        .withColumns({"latency_ms": latency, "band": latency_band(latency)})
    )


def build_latency_report(latencies: DataFrame) -> DataFrame:
    """Summarize :func:`readings` per symbol: exact percentiles, band counts and the share within the latency target."""
    latency = col("latency_ms")
    total_count = F.sum("rows")
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    bands = ("green", "yellow", "red")

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return exact_percentiles(
        latencies,
        ["symbol"],
        "latency_ms",
        percentiles,
        total_count.alias("readings"),
        *[count_rows_if(latency_band(latency) == band).alias(band) for band in bands],
        (count_rows_if(latency <= LATENCY_TARGET_MS) / total_count).alias(
            "share_within_200"
        ),
    ).select("symbol", "readings", *percentiles, *bands, "share_within_200")


def calibration_error(latencies: DataFrame, probes: DataFrame) -> DataFrame:
    """Measure how each observer's :func:`readings` would change using the latest clock probe instead of the first.

    A positive error means that latency was overstated. Readings before the first probe response are excluded.
    """
    columns = ("observer_id", "poll_ms", "latest_event_ms", "offset_ms", "band")
    error = col("fresh_offset_ms") - col("offset_ms")
    recalibrated_band = latency_band(
        expr("poll_ms - fresh_offset_ms - latest_event_ms")
    )
    return (
        with_latest_offset(materialize(latencies.select(*columns), "readings"), probes)
        .filter("fresh_offset_ms IS NOT NULL")
        .groupBy("observer_id")
        .agg(
            count("*").alias("readings"),
            avg(error).alias("mean_error_ms"),
            F.max(F.abs(error)).alias("max_error_ms"),
            count_if(recalibrated_band != col("band")).alias("wrong_bands"),
        )
    )


def latency_incidents(latencies: DataFrame, slot_ms: int = 5 * SECOND_MS) -> DataFrame:
    """Find runs of consecutive exchange-time slots in which more than half of all :func:`readings` were red."""
    slot = floor_to(col("poll_ms") - col("offset_ms"), slot_ms)
    by_observer = materialize(
        latencies.groupBy(slot.alias("slot_ms"), "observer_id").agg(
            count("*").alias("readings"),
            count_if(col("latency_ms") >= RED_THRESHOLD_MS).alias("red_readings"),
            F.max("latency_ms").alias("max_latency_ms"),
        ),
        "slot-readings",
    )
    degraded_slots = (
        by_observer.groupBy("slot_ms")
        .agg((F.sum("red_readings") * 2 > F.sum("readings")).alias("is_bad"))
        .filter("is_bad")
    )
    # Gaps and islands: slot time minus cumulative degraded time is constant within a run and increases at each gap.
    degraded_duration = {"bad_ms": lit(slot_ms).cast("bigint")}
    incidents = with_running_aggregate(
        degraded_slots,
        F.sum,
        degraded_duration,
        keys=[],
        order=["slot_ms"],
        block_size=DAY_MS,
    )
    return (
        join_lookup_table(
            by_observer,
            incidents.selectExpr("slot_ms", "slot_ms - bad_ms AS incident"),
            ["slot_ms"],
            "inner",
        )
        .groupBy("incident")
        .agg(
            F.min("slot_ms").alias("start_ms"),
            (F.max("slot_ms") + slot_ms).alias("end_ms"),
            F.sum("readings").alias("readings"),
            F.sum("red_readings").alias("red_readings"),
            count_distinct(when(col("red_readings") > 0, col("observer_id"))).alias(
                "observers"
            ),
            F.max("max_latency_ms").alias("max_latency_ms"),
        )
        .drop("incident")
    )
