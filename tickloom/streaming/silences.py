"""Streaming detection of silences: gaps during which a symbol stops trading, until it resumes.

No built-in operator emits output when rows are absent. Each micro-batch uses a regular aggregation to group trades
into activity intervals too short to contain a silence, giving one row per symbol and interval regardless of trade
count or order. Intervals that can still change are saved as state for the next batch, with their reported silences.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from tickloom.functions.epoch import MINUTE_MS, floor_to
from tickloom.operators.metrics import (
    DEFAULT_WINDOW_CONFIG,
    filter_valid_time,
    filter_invalid_time,
)
from tickloom.operators.ordered import join_lookup_table
from tickloom.operators.store import get_latest_rows
from tickloom.schemas import BOOLEAN, LONG, STRING, schema_of
from tickloom.sources.batches import BatchTable, QuarantiningTable
from tickloom.streaming.runner import Streams
from tickloom.streaming.windows import compute_watermark
from tickloom.workspace import cached

# ``event_time`` is populated only for quarantined trades.
SILENCE_REPORTS_SCHEMA = schema_of(
    symbol=STRING,
    last_trade_ms=LONG,
    resumed_ms=LONG,
    is_withdrawn=BOOLEAN,
    revision=LONG,
    event_time=LONG,
)
ACTIVITY_INTERVALS_SCHEMA = schema_of(
    symbol=STRING,
    first_ms=LONG,
    event_time=LONG,
    next_ms=LONG,
    silence=schema_of(last_trade_ms=LONG, resumed_ms=LONG),
)


def start_silences(
    streams: Streams,
    trades: DataFrame,
    path: str,
    gap_ms: int = MINUTE_MS,
    delay_ms: int = DEFAULT_WINDOW_CONFIG.delay_ms,
) -> QuarantiningTable:
    """Start appending reports of silences over ``gap_ms`` to the table at ``path``; see :func:`get_current_silences`.

    A silence is reported once the watermark passes the gap threshold, and again when trading resumes. An out-of-order
    trade can shorten a reported silence, or fill the gap so that the report is retracted. Trades with an invalid
    event time, or older than both the watermark and their symbol's retained state, are quarantined.
    """
    reports = QuarantiningTable(streams.spark, path, SILENCE_REPORTS_SCHEMA)
    state_table = BatchTable(
        streams.spark, f"{streams.progress_dir}/stretches", ACTIVITY_INTERVALS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read_batch(batch_id - 1)
        previous_watermark = compute_watermark(previous_state, delay_ms)
        # A silence that ended at or before the watermark is final, so evict the preceding interval from state.
        retained_state = previous_state.filter(
            isnull("next_ms") | (col("next_ms") > previous_watermark)
        )
        late_cutoffs = retained_state.groupBy("symbol").agg(
            least(F.min("first_ms"), lit(previous_watermark)).alias("horizon_ms")
        )
        is_late = coalesce(col("event_time") < col("horizon_ms"), lit(False))
        trades_with_cutoff = join_lookup_table(
            filter_valid_time(batch_df), late_cutoffs, ["symbol"]
        )
        with cached(batch_df), cached(
            _build_activity_intervals(
                trades_with_cutoff.filter(~is_late), retained_state, gap_ms
            )
        ) as intervals:
            updated_state = _with_silence(
                intervals, compute_watermark(intervals, delay_ms), gap_ms
            )
            state_table.hand_on(updated_state, batch_id)
            late_trades = trades_with_cutoff.filter(is_late).select(
                *batch_df.columns, lit("late").alias("reason")
            )
            reports.record(
                _changes(updated_state, batch_id),
                filter_invalid_time(batch_df).unionByName(late_trades),
                batch_id,
            )

    streams.start(
        "silences",
        trades.select("symbol", "event_time").writeStream.foreachBatch(process_batch),
    )
    return reports


def _build_activity_intervals(
    trades: DataFrame, retained_state: DataFrame, gap_ms: int
) -> DataFrame:
    return (
        trades.withColumn("first_ms", col("event_time"))
        .unionByName(retained_state, allowMissingColumns=True)
        .groupBy("symbol", floor_to("event_time", gap_ms).alias("stretch_ms"))
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("event_time").alias("event_time"),
            *_reported_times(),
        )
    )


def _reported_times() -> list[Column]:
    return [
        F.max(f"silence.{name}").alias(f"reported_{name}")
        for name in ("last_trade_ms", "resumed_ms")
    ]


def _with_silence(intervals: DataFrame, watermark: int, gap_ms: int) -> DataFrame:
    next_ms = lead("first_ms").over(Window.partitionBy("symbol").orderBy("stretch_ms"))
    is_silent = coalesce("next_ms", lit(watermark)) > col("event_time") + gap_ms
    silence = struct(
        col("event_time").alias("last_trade_ms"), col("next_ms").alias("resumed_ms")
    )
    return intervals.withColumn("next_ms", next_ms).withColumn(
        "silence", when(is_silent, silence)
    )


def _changes(updated_state: DataFrame, revision: int) -> DataFrame:
    """Return reports for new or updated silences, and retractions for those that are no longer valid."""
    has_same_start = expr("silence.last_trade_ms <=> reported_last_trade_ms")
    is_new_or_updated = isnotnull("silence") & ~(
        has_same_start & expr("silence.resumed_ms <=> reported_resumed_ms")
    )
    report = struct(
        "silence.last_trade_ms", "silence.resumed_ms", lit(False).alias("is_withdrawn")
    )
    retraction = expr(
        "struct(reported_last_trade_ms AS last_trade_ms, NULL AS resumed_ms, true AS is_withdrawn)"
    )
    return (
        updated_state.select(
            "symbol",
            inline(
                array(
                    when(is_new_or_updated, report), when(~has_same_start, retraction)
                )
            ),
        )
        .filter("last_trade_ms IS NOT NULL")
        .withColumn("revision", lit(revision).cast("bigint"))
    )


def get_current_silences(reports: QuarantiningTable) -> DataFrame:
    """Return the latest report for each silence, excluding retracted ones. ``resumed_ms`` is null while ongoing."""
    latest_reports = get_latest_rows(
        reports.results(), ["symbol", "last_trade_ms"], ["revision"]
    )
    return latest_reports.filter("NOT is_withdrawn").select(
        "symbol", "last_trade_ms", "resumed_ms"
    )
