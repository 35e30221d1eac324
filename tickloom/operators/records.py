"""Encode and decode trades as keyed JSON records. All functions accept batch or streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, struct, to_json, when

from tickloom.functions.epoch import to_instant
from tickloom.functions.json_fields import JsonField, with_json_fields
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.frames import ACCEPTED, SKIPPED
from tickloom.operators.metrics import has_valid_event_time
from tickloom.schemas import (
    RAW_FRAMES_SCHEMA,
    REJECT_TOPIC,
    REJECTED_FRAMES_SCHEMA,
    TRADE_RECORDS_SCHEMA,
    TRADE_TOPIC,
    TRADES_SCHEMA,
)

RECORD_FIELDS = tuple(
    JsonField(field.name, field.name, field.dataType.simpleString())
    for field in TRADES_SCHEMA
)
REQUIRED_FIELDS = ("event_time", "symbol", "price", "quantity")
# These columns uniquely identify a record in the log.
LOG_POSITION_COLUMNS = ("topic", "partition_no", "record_offset")


def _to_json_bytes(*columns: Column | str) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def encode_trades(trades: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    """Encode each trade as a record with the symbol as key and all seven fields as a JSON value, both UTF-8."""
    return trades.select(
        lit(topic).alias("topic"),
        col("symbol").cast("binary").alias("record_key"),
        _to_json_bytes(*TRADES_SCHEMA.names).alias("record_value"),
    )


def route_frames(
    parsed: DataFrame, topic: str = TRADE_TOPIC, reject_topic: str = REJECT_TOPIC
) -> DataFrame:
    """Route accepted frames to the trade topic and rejected ones, with their text and reason, to the dead-letter topic.

    Using a single output lets a stream parse each frame once and commit both record types together.
    """
    is_accepted = col("outcome") == ACCEPTED
    dead_letter = _to_json_bytes(
        *RAW_FRAMES_SCHEMA.names, col("outcome").alias("reason")
    )
    return parsed.filter(col("outcome") != SKIPPED).select(
        when(is_accepted, topic).otherwise(reject_topic).alias("topic"),
        when(is_accepted, col("symbol").cast("binary")).alias("record_key"),
        when(is_accepted, _to_json_bytes(*TRADES_SCHEMA.names))
        .otherwise(dead_letter)
        .alias("record_value"),
    )


def decode_dead_letters(
    records: DataFrame, reject_topic: str = REJECT_TOPIC
) -> DataFrame:
    """Decode the rejected frames that :func:`route_frames` sent to the dead-letter topic."""
    frame = from_json(col("record_value").cast("string"), REJECTED_FRAMES_SCHEMA)
    return (
        filter_by_topic(records, reject_topic)
        .select(frame.alias("frame"))
        .select("frame.*")
    )


def filter_by_topic(records: DataFrame, topic: str = TRADE_TOPIC) -> DataFrame:
    return records.filter(col("topic") == topic)


def decode_records(records: DataFrame) -> DataFrame:
    """Add the seven trade columns, the event timestamp ``ts``, ``is_valid`` and a ``reason`` for invalid records.

    A record is valid if it has a correctly typed event time, symbol, price and quantity.
    """
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'no_{name}'" for name in REQUIRED_FIELDS
    )
    reason = expr(f"CASE WHEN NOT is_object THEN 'bad_json' {null_checks} END")
    return (
        with_json_fields(records, "record_value", RECORD_FIELDS)
        .withColumns(
            {name: finite_or_null(col(name)) for name in ("price", "quantity")}
        )
        .withColumns(
            {
                "ts": to_instant("event_time"),
                "is_valid": reason.isNull(),
                "reason": reason,
            }
        )
        .drop("is_object")
    )


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Reduce storage size by keeping the raw key and value only for records that may be quarantined."""
    is_suspect = ~col("is_valid") | ~has_valid_event_time()
    payloads = {
        name: when(is_suspect, col(name)) for name in ("record_key", "record_value")
    }
    return decoded.withColumns(payloads).drop("ts")


def valid_records(decoded: DataFrame) -> DataFrame:
    """Return the log position, append time and trade columns of valid decoded records."""
    return decoded.filter("is_valid").select(
        *LOG_POSITION_COLUMNS, "append_ms", *TRADES_SCHEMA.names
    )


def select_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return invalid records in their original form, with the rejection ``reason``."""
    return decoded.filter("NOT is_valid").select(*TRADE_RECORDS_SCHEMA.names, "reason")


def decode_valid_trades(records: DataFrame) -> DataFrame:
    """Decode the trade topic from a multi-topic log and return its valid records."""
    return valid_records(decode_records(filter_by_topic(records)))
