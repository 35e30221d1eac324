"""Validate raw exchange messages, normalize them into trades, and report on the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    struct,
    when,
)

from tickloom.functions.json_fields import (
    JsonField,
    evaluate_once,
    get_member,
    cast_member,
    get_member_type,
    parse_object_members,
    with_json_fields,
)
from tickloom.functions.numbers import parse_double
from tickloom.schemas import RAW_FRAMES_SCHEMA, TRADES_SCHEMA

ACCEPTED = "accepted"
SKIPPED = "skipped"

# The exchange's JSON keys. Price and quantity may be quoted or unquoted, so they are read as text.
FRAME_FIELDS = (
    JsonField("kind", "e", "string"),
    JsonField("event_time", "E", "bigint"),
    JsonField("symbol", "s", "string"),
    JsonField("trade_id", "t", "bigint"),
    JsonField("price_text", "p", "text"),
    JsonField("quantity_text", "q", "text"),
    JsonField("trade_time", "T", "bigint"),
    JsonField("is_buyer_maker", "m", "boolean"),
)


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``kind``, the seven trade columns and an ``outcome`` to a batch or a stream of frames.

    The outcome is ``accepted``, ``skipped`` for non-trade messages, or the rejection reason.
    A missing price or quantity defaults to 0.0; a malformed one causes the frame to be rejected.
    """
    numeric_columns = [
        parse_double(expr(f"coalesce({name}_text, '0')")).alias(name)
        for name in ("price", "quantity")
    ]
    outcome = f"""CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN kind IS DISTINCT FROM 'trade' THEN '{SKIPPED}'
        WHEN price IS NULL OR quantity IS NULL THEN 'bad_number'
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN event_time IS NULL THEN 'no_event_time'
        ELSE '{ACCEPTED}'
    END AS outcome"""
    return (
        with_json_fields(frames, "frame_text", FRAME_FIELDS)
        .withColumn("amounts", struct(*numeric_columns))
        .selectExpr("*", evaluate_once("amounts.*"))
        .selectExpr(*frames.columns, "kind", *TRADES_SCHEMA.names, outcome)
    )


def select_accepted_trades(parsed_frames: DataFrame) -> DataFrame:
    """Return the trade columns of accepted frames."""
    return parsed_frames.filter(col("outcome") == ACCEPTED).select(*TRADES_SCHEMA.names)


def rejected_frames(parsed_frames: DataFrame) -> DataFrame:
    """Return the raw columns of rejected frames, with the rejection ``reason``."""
    rejected = parsed_frames.filter(~col("outcome").isin(ACCEPTED, SKIPPED))
    return rejected.select(*RAW_FRAMES_SCHEMA.names, col("outcome").alias("reason"))


def get_first_receipts(parsed_frames: DataFrame) -> DataFrame:
    """Return the earliest ``received_ms`` of accepted trades per symbol and event time."""
    accepted = parsed_frames.filter(col("outcome") == ACCEPTED)
    return accepted.groupBy("symbol", "event_time").agg(
        F.min("received_ms").alias("received_ms")
    )


def summarize_connection_health(parsed_frames: DataFrame) -> DataFrame:
    """Return each connection's frame counts by outcome and the collector's downtime until its next connection."""
    outcome = col("outcome")
    connections = parsed_frames.groupBy("collector_id", "connection_id").agg(
        F.min("received_ms").alias("first_ms"),
        F.max("received_ms").alias("last_ms"),
        count("*").alias("frames"),
        count_if(outcome == ACCEPTED).alias("accepted"),
        count_if(outcome == SKIPPED).alias("skipped"),
        count_if(~outcome.isin(ACCEPTED, SKIPPED)).alias("rejected"),
    )
    collector_window = Window.partitionBy("collector_id").orderBy(
        "first_ms", "connection_id"
    )
    gap = lead("first_ms").over(collector_window) - col("last_ms")
    return connections.withColumn("downtime_ms", when(gap < 0, 0).otherwise(gap))


def profile_json_keys(frames: DataFrame) -> DataFrame:
    """Return frame counts and first and last receipt times per message kind, top-level JSON key and value type."""
    json_objects = frames.selectExpr(
        "received_ms", evaluate_once(f"{parse_object_members('frame_text')} AS members")
    )
    # Messages have few distinct schemas, so aggregate by schema before exploding the keys.
    schema_counts = json_objects.groupBy(
        expr(
            f"coalesce({cast_member(get_member('members', 'e'), 'string')}, '(none)')"
        ).alias("kind"),
        expr("members.key").alias("keys"),
        expr(f"transform(members.value, value -> {get_member_type('value')})").alias(
            "types"
        ),
    ).agg(
        count("*").alias("frames"),
        F.min("received_ms").alias("first_ms"),
        F.max("received_ms").alias("last_ms"),
    )
    return (
        schema_counts.withColumn("key", explode(array_distinct("keys")))
        .groupBy(
            "kind",
            expr(cast_member("key", "string")).alias("json_key"),
            expr("element_at(types, int(array_position(keys, key)))").alias(
                "json_type"
            ),
        )
        .agg(
            F.sum("frames").alias("frames"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
    )
