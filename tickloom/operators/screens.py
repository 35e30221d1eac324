"""Reconstruct observers' screens with point-in-time joins between their polls and the store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_number,
    greatest,
    isnotnull,
    least,
    lit,
    nvl,
    struct,
    substring_index,
    translate,
    when,
)

from tickloom.functions.epoch import utc_text
from tickloom.functions.numbers import format_fixed_point
from tickloom.operators.clocks import with_offset
from tickloom.operators.feed import (
    FEED_STATE_COLUMNS,
    POLL_ORDER,
    WATCH_KEY,
    last_polls,
    with_feed_state,
)
from tickloom.operators.ordered import (
    as_of_join,
    count_rows_per_block,
    join_lookup_table,
    with_running_aggregate,
)
from tickloom.operators.snapshots import (
    SNAPSHOT_COLUMNS,
    with_defaults_and_trend,
    value_column_name,
    with_metric_labels,
    with_parsed_value,
)
from tickloom.operators.store import FIELD_KEY, WRITE_ORDER, symbol_to_key
from tickloom.schemas import METRIC_FIELDS
from tickloom.workspace import Materializer, materialize

PRICE_FIELDS = ("global_vwap", "vwap_1m", "close_1m")
_FEED_COLUMNS = (*WATCH_KEY, "poll_ms", "offset_ms", *FEED_STATE_COLUMNS)
_STORE_LOOKUP_KEY = ("metric_key", "as_of_ms")
_MAX_LONG = 2**63 - 1


def _with_store_lookup_key(polls: DataFrame) -> DataFrame:
    """Add the store key that each poll reads and the poll time adjusted to the exchange clock."""
    return polls.withColumns(
        {"metric_key": symbol_to_key(), "as_of_ms": expr("poll_ms - offset_ms")}
    )


def _write() -> Column:
    return struct(*WRITE_ORDER, "metric_value")


def get_store_as_of_polls(
    polls: DataFrame,
    offsets: DataFrame,
    writes: DataFrame,
    fields: Sequence[str] = PRICE_FIELDS,
) -> DataFrame:
    """Return the raw value and age of each of ``fields`` as of each distinct poll."""
    joined = as_of_join(
        _with_store_lookup_key(
            with_offset(polls.select(*WATCH_KEY, *POLL_ORDER).distinct(), offsets)
        ),
        writes.filter(col("metric_field").isin(*fields)),
        {name: when(col("metric_field") == name, _write()) for name in fields},
        keys=["metric_key"],
        request_time="as_of_ms",
        event_time="written_ms",
    )
    columns = []
    for name in fields:
        raw_value = col(name)["metric_value"]
        age_ms = col("as_of_ms") - col(name)["written_ms"]
        columns += [
            raw_value.alias(name),
            when(raw_value.isNotNull(), age_ms).alias(f"{name}_age_ms"),
        ]
    return joined.select("poll_id", "as_of_ms", *columns)


def select_relevant_writes(lookups: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the latest ``write`` per requested key, field and time ``at_ms``, up to the key's last lookup.

    Writes before the key's first lookup are clamped to that time, so they reduce to one per field before the shuffle.
    """
    bounds = lookups.groupBy("metric_key").agg(
        F.min("as_of_ms").alias("from_ms"), F.max("as_of_ms").alias("until_ms")
    )
    return (
        join_lookup_table(writes, bounds, ["metric_key"], "inner")
        .filter("written_ms <= until_ms")
        .groupBy(*FIELD_KEY, greatest("written_ms", "from_ms").alias("at_ms"))
        .agg(F.max(_write()).alias("write"))
    )


def _changes(lookups: DataFrame, writes: DataFrame) -> DataFrame:
    is_known = col("metric_field").isin(*METRIC_FIELDS).alias("is_known")
    return select_relevant_writes(lookups, writes).select(
        *FIELD_KEY, "at_ms", "write.metric_value", is_known
    )


def with_snapshot(
    lookups: DataFrame, writes: DataFrame, materializer: Materializer | None = None
) -> DataFrame:
    """Add the typed snapshot of each lookup's ``metric_key`` as of its ``as_of_ms``.

    ``is_readable`` is null if the key has no fields at that time.

    The 14 fields become 14 columns of one timeline per key, so each write is parsed once regardless of how many
    lookups read it. Only the presence of unknown fields matters, so they all share one extra column holding the
    time until which at least one of them has a value.

    ``materializer`` persists shared intermediate results, so the log is scanned once and the lookups twice.
    """
    if materializer:
        counts = materializer(
            count_rows_per_block(lookups, ["metric_key"], "as_of_ms"), "look-counts"
        )
        boundary_lookups = counts.selectExpr(
            "metric_key", "explode(array(first_time, last_time)) AS as_of_ms"
        )
        changes = materializer(
            _changes(boundary_lookups, writes), "changes", ["is_known"]
        )
    else:
        counts, changes = None, _changes(lookups, writes)
    is_known = col("is_known")
    has_value = isnotnull("metric_value")
    time_reversed = changes.filter(~is_known).withColumn("ago_ms", -col("at_ms"))
    next_write = {"next_ms": col("at_ms")}
    unknown = with_running_aggregate(
        time_reversed,
        F.min,
        next_write,
        keys=FIELD_KEY,
        order=["ago_ms"],
        inclusive=False,
    )
    events = with_parsed_value(changes.filter(is_known)).unionByName(
        unknown, allowMissingColumns=True
    )

    is_valid = when(has_value, ~col("is_malformed")).alias("is_sound")
    values = {
        name: when(
            col("metric_field") == name,
            struct("at_ms", is_valid, value_column_name(name)),
        )
        for name in METRIC_FIELDS
    }
    values["others_until_ms"] = when(
        ~is_known & has_value, nvl("next_ms", lit(_MAX_LONG))
    )
    joined = as_of_join(
        lookups,
        events,
        values,
        keys=["metric_key"],
        request_time="as_of_ms",
        event_time="at_ms",
        counts=counts,
    )

    has_unknown_fields = when(col("others_until_ms") > col("as_of_ms"), True)
    is_readable = least(
        has_unknown_fields, *[col(name)["is_sound"] for name in METRIC_FIELDS]
    )
    metrics = [col(name)[value_column_name(name)].alias(name) for name in METRIC_FIELDS]
    return with_defaults_and_trend(
        joined.select(*lookups.columns, *metrics, is_readable.alias("is_readable"))
    )


def get_snapshots_as_of(lookups: DataFrame, writes: DataFrame) -> DataFrame:
    """Return a typed snapshot for each distinct ``metric_key`` and ``as_of_ms`` at which the key had any fields."""
    return with_snapshot(lookups.select(*_STORE_LOOKUP_KEY).distinct(), writes).filter(
        "is_readable IS NOT NULL"
    )


def _screen_columns(lookups: DataFrame, join_keys: Sequence[str]) -> list[Column]:
    is_readable = col("is_readable")
    return [
        *[col(name) for name in lookups.columns if name not in join_keys],
        when(is_readable, "shown")
        .when(~is_readable, "unreadable")
        .otherwise("waiting")
        .alias("screen"),
        *[when(is_readable, col(name)).alias(name) for name in SNAPSHOT_COLUMNS],
    ]


def with_screen(
    lookups: DataFrame, snapshots: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join lookups to snapshots, replacing ``join_keys`` with the ``screen`` status, metrics and trend.

    ``screen`` is ``waiting`` if the store had no data for the symbol at that time, ``unreadable`` if it had a
    malformed number, and ``shown`` otherwise. Metrics are null unless the screen is ``shown``.
    """
    return join_lookup_table(lookups, snapshots, join_keys).select(
        *_screen_columns(lookups, join_keys)
    )


def with_screen_from_log(
    polls: DataFrame,
    offsets: DataFrame,
    writes: DataFrame,
    materializer: Materializer | None = None,
) -> DataFrame:
    """Add each poll's ``offset_ms`` and its screen, reconstructed from the store's write log as of the poll time."""
    lookups = _with_store_lookup_key(with_offset(polls, offsets))
    return with_snapshot(lookups, writes, materializer).select(
        *_screen_columns(lookups, _STORE_LOOKUP_KEY)
    )


def with_shown_feed_state(
    screens_with_reading: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Add the feed state columns, which are null unless the screen is ``shown``."""
    masked_columns = {
        name: when(col("screen") == "shown", col(name)) for name in FEED_STATE_COLUMNS
    }
    return with_feed_state(screens_with_reading, offsets).withColumns(masked_columns)


def get_final_screens(
    polls: DataFrame, offsets: DataFrame, writes: DataFrame
) -> DataFrame:
    """Return the screen at the last poll for each observer and symbol. See :func:`with_screen`."""
    lookups = materialize(
        _with_store_lookup_key(with_feed_state(last_polls(polls), offsets)),
        "last-polls",
    )
    screens = with_screen(
        lookups, get_snapshots_as_of(lookups, writes), _STORE_LOOKUP_KEY
    )
    return screens.select(*_FEED_COLUMNS, "screen", *SNAPSHOT_COLUMNS)


def format_screen_labels(screens: DataFrame) -> DataFrame:
    """Format :func:`get_final_screens` output for display, with status labels like ``1,204 ms`` and ``Idle: 1.5s``."""
    offset = col("offset_ms")
    idle_label = concat(
        lit("Idle: "),
        translate(format_fixed_point(col("idle_sec"), 1), ",", ""),
        lit("s"),
    )
    sign = when(offset >= 0, "+").otherwise("")
    return with_metric_labels(screens).select(
        *WATCH_KEY,
        "screen",
        *SNAPSHOT_COLUMNS,
        concat(format_number("latency_ms", 0), lit(" ms")).alias("latency"),
        "band",
        when(col("state") == "Idle", idle_label).otherwise(col("state")).alias("state"),
        concat(sign, format_number(offset, 0), lit(" ms")).alias("clock_offset"),
        substring_index(utc_text("poll_ms"), ".", 1).alias("polled_at"),
    )
