"""Metric store audits based on the write log or on reconciliation with the source trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    struct,
    try_add,
    try_sum,
    when,
)

from tickloom.functions.epoch import MINUTE_MS, parse_utc_text
from tickloom.functions.numbers import parse_long
from tickloom.operators.ordered import (
    deduplicate_in_blocks,
    exact_percentiles,
    with_previous_row,
)
from tickloom.operators.snapshots import field_value, with_parsed_value
from tickloom.operators.store import (
    FIELD_KEY,
    WRITE_ORDER,
    compute_metric_writes,
    get_stored_fields,
    with_split_value,
)
from tickloom.schemas import METRIC_FIELDS


def audit_store(writes: DataFrame) -> DataFrame:
    """Report missing, unknown and malformed fields, inconsistent OHLC prices and staleness for each key."""
    is_known = col("metric_field").isin(*METRIC_FIELDS)
    ohlc_fields = ("open_1m", "high_1m", "low_1m", "close_1m")
    key_stats = (
        with_parsed_value(get_stored_fields(writes))
        .groupBy("metric_key")
        .agg(
            (len(METRIC_FIELDS) - count_if(is_known))
            .cast("int")
            .alias("missing_fields"),
            count_if(~is_known).cast("int").alias("unknown_fields"),
            count_if("is_malformed").cast("int").alias("malformed_fields"),
            F.min("written_ms").alias("oldest_ms"),
            F.max("written_ms").alias("newest_ms"),
            *[field_value(name).alias(name) for name in ohlc_fields],
        )
    )
    has_candle = expr(" AND ".join(f"{name} IS NOT NULL" for name in ohlc_fields))
    is_out_of_range = expr(
        "least(open_1m, close_1m) < low_1m OR greatest(open_1m, close_1m) > high_1m"
    )
    latest_write_ms = writes.agg(F.max("written_ms")).scalar()
    return key_stats.select(
        "metric_key",
        "missing_fields",
        "unknown_fields",
        "malformed_fields",
        when(has_candle, is_out_of_range).alias("is_torn"),
        (latest_write_ms - col("oldest_ms")).alias("oldest_age_ms"),
        (latest_write_ms - col("newest_ms")).alias("newest_age_ms"),
    )


def reconcile_stores(
    trades: DataFrame,
    stored_fields: DataFrame,
    by: Sequence[str] = (),
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compare stored fields with those recomputed from ``trades`` per ``by`` group, assigning each a ``status``.

    Decimals are compared with a relative ``tolerance`` because streaming and batch jobs sum in different orders.
    """
    join_keys = [*by, *FIELD_KEY]
    computed_fields = with_split_value(
        compute_metric_writes(trades, by=by).filter("metric_value IS NOT NULL")
    )
    expected_fields = computed_fields.selectExpr(
        *join_keys, "text_value AS expected_text", "number_value AS expected_number"
    )
    expected_number = col("expected_number")
    is_match = coalesce(
        F.abs(col("decimal_value") - expected_number)
        <= tolerance * F.abs(expected_number) + 1e-12,
        coalesce(col("integer_value").cast("string"), "metric_value")
        == col("expected_text"),
    )
    status = (
        when(isnull("metric_value"), "missing")
        .when(isnull("expected_text") & expected_number.isNull(), "unexpected")
        .when(col("is_malformed"), "malformed")
        .when(is_match, "matched")
        .otherwise("differs")
    )
    return expected_fields.join(
        with_parsed_value(stored_fields), join_keys, "full"
    ).select(
        *join_keys,
        col("metric_value").alias("stored_value"),
        "expected_text",
        expected_number,
        status.alias("status"),
    )


def counter_resets(writes: DataFrame) -> DataFrame:
    """Count trade counter resets caused by restarts, and total the trade count across runs, for each key."""
    trade_counts = (
        writes.filter("metric_field = 'trade_count'")
        .select(
            "metric_key", *WRITE_ORDER, parse_long(col("metric_value")).alias("trades")
        )
        .filter("trades IS NOT NULL")
    )
    deduped_counts = deduplicate_in_blocks(
        trade_counts, keys=["metric_key"], order=WRITE_ORDER, block_size=MINUTE_MS
    )
    is_reset = col("trades") < col("previous.trades")
    current_count = F.max(struct(*WRITE_ORDER, "trades"))["trades"]
    prior_runs_total = try_sum(when(is_reset, col("previous.trades")).otherwise(0))
    return (
        with_previous_row(
            deduped_counts,
            keys=["metric_key"],
            order=["block", *WRITE_ORDER],
            block_size=1,
        )
        .groupBy("metric_key")
        .agg(
            count_if(is_reset).alias("resets"),
            F.max(when(is_reset, col("written_ms"))).alias("last_reset_ms"),
            current_count.alias("current_count"),
            try_add(current_count, prior_runs_total).alias("lifetime_count"),
        )
    )


def candle_publish_delay(writes: DataFrame) -> DataFrame:
    """Summarize the delay from window end to each candle's first write to the store, per minute."""
    delays = (
        writes.filter("metric_field = 'candle_end_time'")
        .withColumn("window_end_ms", parse_utc_text("metric_value"))
        .filter("window_end_ms IS NOT NULL")
        .groupBy("window_end_ms", "metric_key")
        .agg((F.min("written_ms") - col("window_end_ms")).alias("delay_ms"))
    )
    percentiles = {"min_delay_ms": 0, "median_delay_ms": 50, "max_delay_ms": 100}
    delay_stats = exact_percentiles(
        delays,
        ["window_end_ms"],
        "delay_ms",
        percentiles,
        F.sum("rows").alias("candles"),
    )
    return delay_stats.select("window_end_ms", "candles", *percentiles)
