"""Jobs that maintain the trade archive, partitioned by the UTC date and hour of the event time."""

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from tickloom.functions.epoch import HOUR_MS, floor_to, utc_date, utc_hour
from tickloom.jobs.quarantine import Quarantine
from tickloom.operators.frames import select_accepted_trades
from tickloom.schemas import ARCHIVE_SCHEMA, ARCHIVE_PARTITION_COLUMNS, TRADES_SCHEMA
from tickloom.sources.versioned import VersionedTable
from tickloom.workspace import materialize

log = logging.getLogger(__name__)

# When a trade has multiple rows, the one that sorts last by these columns is the current version.
VERSION_ORDER = ("event_time", "price", "quantity", "trade_time", "is_buyer_maker")
_TRADE_KEY = ("trade_id", "symbol", "content")
_ID_RANGE_BITS = 16


def _with_partition_columns(trades: DataFrame) -> DataFrame:
    return trades.withColumns(
        {"trade_date": utc_date("event_time"), "trade_hour": utc_hour("event_time")}
    )


def _collect_hour_partitions(trades: DataFrame) -> list[Row]:
    """Collect the distinct archive partitions of ``trades``. Only one small row per hour reaches the driver."""
    hour_starts = trades.select(
        floor_to("event_time", HOUR_MS).alias("event_time")
    ).distinct()
    # Collect dates as strings, because a bad event time can be outside Python's date range.
    return (
        _with_partition_columns(hour_starts)
        .selectExpr("string(trade_date)", "trade_hour")
        .collect()
    )


def _repartition_for_write(trades: DataFrame) -> DataFrame:
    """Spread each hour across write tasks and sort within partitions to enable data skipping by symbol."""
    if "merge_action" not in trades.columns:
        trades = trades.withColumn("merge_action", lit(None).cast("string"))
    rebalanced = trades.withColumn(
        "quarter_ms", floor_to("event_time", HOUR_MS // 4)
    ).hint("rebalance", "quarter_ms")
    return (
        _with_partition_columns(rebalanced)
        .select(*ARCHIVE_SCHEMA.names)
        .sortWithinPartitions(*ARCHIVE_PARTITION_COLUMNS, "symbol", "event_time")
    )


def _with_trade_key(trades: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the trade key and version. The key is symbol and id, or the full row content if the id is null."""
    version = struct(*VERSION_ORDER)
    content = when(isnull("trade_id"), version)
    return trades.select(
        "symbol",
        "trade_id",
        content.alias("content"),
        version.alias("version"),
        *extra_columns,
    )


def _join_on_trade_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    join_condition = reduce(
        and_, (expr(f"one.{name} <=> other.{name}") for name in _TRADE_KEY)
    )
    return left.alias("one").join(
        right.select(*_TRADE_KEY).alias("other"), join_condition, how
    )


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate ``trades``, keeping the latest version of each trade."""
    latest = (
        _with_trade_key(trades)
        .groupBy(*_TRADE_KEY)
        .agg(F.max("version").alias("version"))
    )
    return latest.select("symbol", "trade_id", "version.*")


def _trade_id_or_time() -> Column:
    """Return the trade id, falling back to the event time if the id is null."""
    return coalesce("trade_id", "event_time")


def _id_range() -> Column:
    """Return the index of the id range containing a trade."""
    return shiftright(_trade_id_or_time(), _ID_RANGE_BITS).alias("id_range")


def id_ranges(incoming: DataFrame) -> DataFrame:
    """Compute the per-symbol id ranges covered by ``incoming``, for :func:`filter_by_id_ranges`."""
    bounds = F.min(_trade_id_or_time()).alias("least_id"), F.max(
        _trade_id_or_time()
    ).alias("greatest_id")
    return materialize(
        incoming.groupBy("symbol", _id_range()).agg(*bounds), "id-ranges"
    )


def filter_by_id_ranges(
    archived: DataFrame, ranges: DataFrame, trimmed: bool = False
) -> DataFrame:
    """Filter ``archived`` to trades that could match incoming ones, based on their id ``ranges``.

    Ids are increasing, so a few ranges cover all incoming trades and prune nearly the whole archive
    before it is shuffled for a join on id. A replayed old id adds only its own range.

    For a low-volume symbol, one range can span the whole history. If ``trimmed``, each range is narrowed
    to its minimum and maximum incoming id, so that it also prunes whole hourly partitions.
    """
    join_condition = expr("trade.symbol = ids.symbol AND trade.id_range = ids.id_range")
    if trimmed:
        join_condition &= _trade_id_or_time().between(
            col("least_id"), col("greatest_id")
        )
    with_id_range = archived.select("*", _id_range()).alias("trade")
    return with_id_range.join(ranges.alias("ids"), join_condition, "left_semi").select(
        *archived.columns
    )


def backfill(
    frames: DataFrame, archive: VersionedTable, quarantine: Quarantine
) -> None:
    """Load the trades in ``frames``, including duplicates, overwriting the affected hourly partitions."""
    archive.replace(
        _repartition_for_write(select_accepted_trades(quarantine.screen_frames(frames)))
    )


def add_frames(
    frames: DataFrame, archive: VersionedTable, quarantine: Quarantine
) -> None:
    """Idempotently append the trades in newly landed ``frames`` to their hourly partitions.

    A row that occurs m times in the archive and n times in ``frames`` ends up with max(m, n) copies.
    """
    incoming = select_accepted_trades(quarantine.screen_frames(frames))
    archive.append(
        _repartition_for_write(
            incoming.exceptAll(
                archive.read(_collect_hour_partitions(incoming)).select(
                    *TRADES_SCHEMA.names
                )
            )
        )
    )


def load_trades(
    trades: DataFrame, archive: VersionedTable, quarantine: Quarantine
) -> None:
    """Deduplicate and load historical trades, overwriting the affected hourly partitions."""
    archive.replace(
        _repartition_for_write(deduplicate_trades(quarantine.screen_trades(trades)))
    )


def merge_records(
    records: DataFrame, archive: VersionedTable, quarantine: Quarantine
) -> None:
    """Upsert the trades in ``records``, leaving one row per trade.

    Only hourly partitions that gain or lose a row are rewritten, all in one commit. The merge is atomic
    and idempotent: neither an interrupted run nor a repeated one changes the archive.
    """
    incoming = quarantine.screen_records(records).select(*TRADES_SCHEMA.names)
    ranges = id_ranges(incoming)
    # Scan only symbol, id and time across the archive; read the other columns from matching partitions only.
    partition_rows = archive.read(
        _collect_hour_partitions(
            filter_by_id_ranges(archive.read(), ranges, trimmed=True)
        )
    )
    archived_candidates = _with_trade_key(
        filter_by_id_ranges(partition_rows, ranges, trimmed=True)
    )
    all_versions = archived_candidates.withColumn("is_archived", lit(True)).unionByName(
        _with_trade_key(incoming).withColumn("is_archived", lit(False))
    )
    changes = materialize(
        all_versions.groupBy(*_TRADE_KEY)
        .agg(
            F.max("version").alias("version"),
            expr("max(version) FILTER (WHERE is_archived)").alias("archived_version"),
            count_if("is_archived").alias("archived_rows"),
        )
        .filter("archived_rows != 1 OR version != archived_version"),
        "archive-changes",
    )
    # Each change identifies its old and new partitions. Only archived duplicates can be in other partitions.
    event_times = changes.selectExpr(
        "explode(array(version.event_time, archived_version.event_time)) AS event_time"
    )
    duplicates = _join_on_trade_key(
        archived_candidates, changes.filter("archived_rows > 1"), "left_semi"
    )
    affected_partitions = _collect_hour_partitions(
        event_times.dropna().union(duplicates.select("version.event_time"))
    )
    log.info(
        "The merge changes %d hours of %s.", len(affected_partitions), archive.path
    )
    if not affected_partitions:
        return

    action = expr(
        "CASE WHEN archived_rows = 0 THEN 'inserted' WHEN version != archived_version THEN 'updated' END"
    )
    replacements = changes.filter("archived_rows > 0")
    unchanged = _join_on_trade_key(
        _with_trade_key(archive.read(affected_partitions), "merge_action"),
        replacements,
        "left_anti",
    )
    merged = unchanged.unionByName(
        changes.select(*_TRADE_KEY, "version", action.alias("merge_action"))
    )
    archive.replace(
        _repartition_for_write(
            merged.select("symbol", "trade_id", "version.*", "merge_action")
        ),
        affected_partitions,
    )


def compute_hourly_inventory(archived: DataFrame) -> DataFrame:
    """Summarize the archive's counts, volume and event time range per hour and symbol."""
    return archived.groupBy(*ARCHIVE_PARTITION_COLUMNS, "symbol").agg(
        count("*").alias("trade_rows"),
        count("trade_id").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.min("event_time").alias("first_ms"),
        F.max("event_time").alias("last_ms"),
    )
