"""Explicit schemas and names shared by producers and consumers. Schemas are never inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_FRAMES_SCHEMA = schema_of(
    frame_id=LONG,
    collector_id=LONG,
    connection_id=LONG,
    received_ms=LONG,
    frame_text=STRING,
)
TRADE_RECORDS_SCHEMA = schema_of(
    record_offset=LONG,
    topic=STRING,
    partition_no=LONG,
    append_ms=LONG,
    record_key=BINARY,
    record_value=BINARY,
)
TRADES_SCHEMA = schema_of(
    event_time=LONG,
    symbol=STRING,
    trade_id=LONG,
    price=DOUBLE,
    quantity=DOUBLE,
    trade_time=LONG,
    is_buyer_maker=BOOLEAN,
)
METRIC_WRITES_SCHEMA = schema_of(
    write_id=LONG,
    written_ms=LONG,
    metric_key=STRING,
    metric_field=STRING,
    metric_value=STRING,
)
POLLS_SCHEMA = schema_of(
    poll_id=LONG, observer_id=LONG, symbol=STRING, poll_ms=LONG, latest_event_ms=LONG
)
CLOCK_PROBES_SCHEMA = schema_of(
    probe_id=LONG, observer_id=LONG, start_ms=LONG, end_ms=LONG, server_ms=LONG
)
MARKETS_SCHEMA = schema_of(
    symbol=STRING, base_asset=STRING, quote_asset=STRING, tick_size=DOUBLE
)
RUN_TRADES_SCHEMA = schema_of(schema_of(run_id=LONG), TRADES_SCHEMA)
RUN_STORES_SCHEMA = schema_of(
    run_id=LONG, metric_key=STRING, metric_field=STRING, metric_value=STRING
)

# ``merge_action`` records the action taken by the merge that wrote the row. It is null for directly loaded rows.
ARCHIVE_SCHEMA = schema_of(
    TRADES_SCHEMA, merge_action=STRING, trade_date=DATE, trade_hour=INT
)
ARCHIVE_PARTITION_COLUMNS = ("trade_date", "trade_hour")

REJECTED_FRAMES_SCHEMA = schema_of(RAW_FRAMES_SCHEMA, reason=STRING)
REJECTED_RECORDS_SCHEMA = schema_of(TRADE_RECORDS_SCHEMA, reason=STRING)

# Topic names.
TRADE_TOPIC = "crypto-trades"
REJECT_TOPIC = "rejected-frames"

# The reference asset used to value all other assets.
CASH_ASSET = "DENQ"

# Metric store layout: one key per symbol, with 14 fields in three groups.
KEY_SUFFIX = "_volume_agg"
CUMULATIVE_FIELDS = ("volume", "trade_count", "global_vwap", "event_time")
SLIDING_FIELDS = ("vwap_1m", "volume_1m", "volatility_1m", "spread_1m")
CANDLE_FIELDS = (
    "open_1m",
    "high_1m",
    "low_1m",
    "close_1m",
    "volume_1m_tumble",
    "candle_end_time",
)
METRIC_FIELDS = CUMULATIVE_FIELDS + SLIDING_FIELDS + CANDLE_FIELDS

INTEGER_FIELDS = ("trade_count", "event_time")
TEXT_FIELDS = ("candle_end_time",)
DECIMAL_FIELDS = tuple(
    name for name in METRIC_FIELDS if name not in INTEGER_FIELDS + TEXT_FIELDS
)
METRICS_SCHEMA = schema_of(
    **{
        name: (
            DOUBLE
            if name in DECIMAL_FIELDS
            else LONG if name in INTEGER_FIELDS else STRING
        )
        for name in METRIC_FIELDS
    }
)
