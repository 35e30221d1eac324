"""Parse the store's string fields into typed snapshots and format them for display."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    format_number,
    get,
    isnull,
    lit,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from tickloom.functions.epoch import utc_text
from tickloom.functions.numbers import format_fixed_point, parse_double, parse_long
from tickloom.functions.prices import candle_trend
from tickloom.operators.store import symbol_to_key, key_to_symbol
from tickloom.schemas import DECIMAL_FIELDS, INTEGER_FIELDS, METRIC_FIELDS

NOT_AVAILABLE = "N/A"
SNAPSHOT_COLUMNS = (*METRIC_FIELDS, "trend")

# Number of decimal places to display for each metric.
DECIMAL_PLACES = {
    "volume": 4,
    "global_vwap": 2,
    "vwap_1m": 2,
    "volume_1m": 4,
    "volatility_1m": 4,
    "spread_1m": 2,
    "open_1m": 2,
    "high_1m": 2,
    "low_1m": 2,
    "close_1m": 2,
    "volume_1m_tumble": 4,
}


def look_up_snapshots(stored_fields: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return all field names and raw values, sorted by name, for each of ``symbols`` present in the store."""
    requested_keys = (
        symbols.select("symbol").distinct().withColumn("metric_key", symbol_to_key())
    )
    fields = sort_array(collect_list(struct("metric_field", "metric_value")))
    return (
        stored_fields.join(requested_keys, "metric_key")
        .groupBy("symbol")
        .agg(fields.alias("fields"))
        .selectExpr(
            "symbol",
            "fields.metric_field AS field_names",
            "fields.metric_value AS field_values",
        )
    )


def with_parsed_value(stored_fields: DataFrame) -> DataFrame:
    """Add each field's parsed ``decimal_value`` or ``integer_value`` and an ``is_malformed`` flag."""
    field = col("metric_field")
    raw_value = col("metric_value")
    is_decimal = field.isin(*DECIMAL_FIELDS)
    is_integer = field.isin(*INTEGER_FIELDS)
    return stored_fields.withColumns(
        {
            "decimal_value": when(is_decimal, parse_double(raw_value)),
            "integer_value": when(is_integer, parse_long(raw_value)),
        }
    ).withColumn(
        "is_malformed",
        (is_decimal | is_integer) & isnull("decimal_value") & isnull("integer_value"),
    )


def value_column_name(name: str) -> str:
    """Return the name of the :func:`with_parsed_value` column that holds the typed value of field ``name``."""
    return (
        "decimal_value"
        if name in DECIMAL_FIELDS
        else "integer_value" if name in INTEGER_FIELDS else "metric_value"
    )


def field_value(name: str) -> Column:
    """Return an aggregate expression that extracts the typed value of field ``name`` from a key's parsed fields."""
    return expr(
        f"max({value_column_name(name)}) FILTER (WHERE metric_field = '{name}')"
    )


def _default_value(name: str) -> Column:
    return lit(0 if name in DECIMAL_FIELDS + INTEGER_FIELDS else NOT_AVAILABLE)


def assemble_snapshots(
    stored_fields: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Pivot stored fields into one row of typed metrics per group, with defaults, ``trend`` and ``is_readable``."""
    metrics = [
        coalesce(field_value(name), _default_value(name)).alias(name)
        for name in METRIC_FIELDS
    ]
    return (
        with_parsed_value(stored_fields)
        .groupBy(*group_keys)
        .agg(*metrics, (~bool_or("is_malformed")).alias("is_readable"))
        .withColumn("trend", candle_trend(col("open_1m"), col("close_1m")))
    )


def with_defaults_and_trend(snapshots: DataFrame) -> DataFrame:
    """Fill null metrics with defaults and add ``trend``. Expects one typed column named after each field."""
    metrics = {name: coalesce(name, _default_value(name)) for name in METRIC_FIELDS}
    return snapshots.withColumns(metrics).withColumn(
        "trend", candle_trend(col("open_1m"), col("close_1m"))
    )


def typed_snapshots(stored_fields: DataFrame) -> DataFrame:
    """Build the market board with one typed row per symbol, excluding symbols with any malformed number."""
    fields = stored_fields.withColumn("symbol", key_to_symbol()).filter(
        "symbol IS NOT NULL"
    )
    return (
        assemble_snapshots(fields, ["symbol"])
        .filter("is_readable")
        .select("symbol", *SNAPSHOT_COLUMNS)
    )


def with_metric_labels(snapshots: DataFrame) -> DataFrame:
    """Format the 14 metrics as display strings, independent of locale and time zone."""
    end_time = col("candle_end_time")
    event_time = col("event_time")
    time_of_day = substring_index(get(split(end_time, " "), 1), ".", 1)
    return snapshots.withColumns(
        {
            **{
                name: format_fixed_point(col(name), decimals)
                for name, decimals in DECIMAL_PLACES.items()
            },
            "trade_count": format_number("trade_count", 0),
            "event_time": when(event_time > 0, utc_text(event_time)).when(
                event_time <= 0, NOT_AVAILABLE
            ),
            "candle_end_time": when(
                end_time.contains(".") & end_time.contains(" "), time_of_day
            ).otherwise(end_time),
        }
    )
