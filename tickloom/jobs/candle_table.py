"""A table of one-minute candles, partitioned by UTC date and incrementally refreshed from the trade topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, when

from tickloom.functions.epoch import MINUTE_MS, floor_to, utc_date
from tickloom.jobs.archive import id_ranges, filter_by_id_ranges
from tickloom.operators.metrics import candles, filter_valid_time
from tickloom.operators.ordered import join_lookup_table
from tickloom.schemas import DATE, DOUBLE, LONG, STRING, TRADES_SCHEMA, schema_of
from tickloom.sources.versioned import VersionedTable
from tickloom.workspace import materialize

log = logging.getLogger(__name__)

CANDLE_KEY = ["symbol", "window_end_ms"]
CANDLE_TABLE_SCHEMA = schema_of(
    symbol=STRING,
    window_end_ms=LONG,
    open_1m=DOUBLE,
    high_1m=DOUBLE,
    low_1m=DOUBLE,
    close_1m=DOUBLE,
    volume_1m_tumble=DOUBLE,
    trade_rows=LONG,
    merge_action=STRING,
    candle_date=DATE,
)


def open_candle_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, CANDLE_TABLE_SCHEMA, ["candle_date"])


def _build_candle_rows(trades: DataFrame) -> DataFrame:
    """Aggregate trades into candles, deriving ``merge_action`` from the trades' ``is_new`` flags."""
    action = (
        when(bool_and("is_new"), "inserted")
        .when(bool_or("is_new"), "updated")
        .otherwise("kept")
    )
    candle_rows = candles(
        trades, count("*").alias("trade_rows"), action.alias("merge_action")
    )
    return candle_rows.withColumn("candle_date", utc_date("window_start_ms")).select(
        *CANDLE_TABLE_SCHEMA.names
    )


def build_candles(archived: DataFrame, table: VersionedTable) -> None:
    """Build candles from the archived trades, overwriting the affected date partitions."""
    table.replace(
        _build_candle_rows(archived.withColumn("is_new", lit(False))).hint(
            "rebalance", "candle_date"
        )
    )


def refresh_candles(
    archived: DataFrame, recent: DataFrame, table: VersionedTable
) -> None:
    """Upsert the candles affected by ``recent`` trades whose ids are not in the archive.

    Each affected candle is fully recomputed from its archived and new trades, so the refresh is
    idempotent. ``recent`` must contain all unarchived trades for those minutes.
    """
    archived = filter_valid_time(archived).select(*TRADES_SCHEMA.names)
    recent = materialize(
        filter_valid_time(recent).select(*TRADES_SCHEMA.names), "recent-trades"
    )
    minute_start = floor_to("event_time", MINUTE_MS)
    trade_date = utc_date("event_time")
    daily_bounds = (
        recent.groupBy(trade_date.cast("string"))
        .agg(F.min(minute_start), F.max(minute_start) + MINUTE_MS)
        .collect()
    )
    log.info("The refresh covers %d dates of %s.", len(daily_bounds), table.path)
    if not daily_bounds:
        return
    dates, starts, ends = zip(*daily_bounds)

    archived_ids = (
        filter_by_id_ranges(archived, id_ranges(recent))
        .select("symbol", "trade_id")
        .distinct()
    )
    new_trades = join_lookup_table(
        recent, archived_ids, archived_ids.columns, "left_anti"
    )
    # This predicate is pushed down to the archive scan, so only the relevant minutes are read.
    in_time_range = col("event_time").between(min(starts), max(ends) - 1)
    existing_trades = archived.filter(
        in_time_range & trade_date.isin([lit(date).cast("date") for date in dates])
    )
    all_trades = existing_trades.withColumn("is_new", lit(False)).unionByName(
        new_trades.withColumn("is_new", lit(True))
    )
    changed = materialize(
        _build_candle_rows(all_trades).filter("merge_action != 'kept'"),
        "touched-candles",
    )

    unchanged = table.read([(date,) for date in dates]).join(
        changed, CANDLE_KEY, "left_anti"
    )
    table.replace(unchanged.unionByName(changed).hint("rebalance", "candle_date"))
