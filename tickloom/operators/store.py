"""Operators for the metric store, which holds string values by key and field with last-write-wins semantics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    left,
    length,
    lit,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from tickloom.operators.metrics import (
    DEFAULT_WINDOW_CONFIG,
    WindowConfig,
    compute_final_metrics,
)
from tickloom.schemas import (
    CANDLE_FIELDS,
    CUMULATIVE_FIELDS,
    DECIMAL_FIELDS,
    KEY_SUFFIX,
    METRIC_WRITES_SCHEMA,
    SLIDING_FIELDS,
)

FIELD_KEY = ("metric_key", "metric_field")
WRITE_ORDER = ("written_ms", "write_id")


def symbol_to_key() -> Column:
    """Build the store key from the ``symbol`` column."""
    return concat("symbol", lit(KEY_SUFFIX))


def key_to_symbol() -> Column:
    """Extract the symbol from the ``metric_key`` column, or null if the key lacks the expected suffix."""
    key = col("metric_key")
    return when(key.endswith(KEY_SUFFIX), left(key, length(key) - len(KEY_SUFFIX)))


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, using partial aggregation to reduce the shuffle."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_rows = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *value_cols)).alias("newest")
    )
    return latest_rows.select(*key_cols, "newest.*")


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write per key and field, including tombstones (null values)."""
    return get_latest_rows(writes, FIELD_KEY, WRITE_ORDER)


def get_stored_fields(writes: DataFrame) -> DataFrame:
    """Return the store's state after applying ``writes``: the latest writes, excluding tombstones."""
    return get_latest_writes(writes).filter("metric_value IS NOT NULL")


def metrics_to_writes(
    metrics: DataFrame,
    fields_by_time_col: Mapping[str, Sequence[str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``metrics`` into rows of key, field and string value, preceded by the ``by`` columns.

    ``fields_by_time_col`` maps each timestamp column to its fields. Fields with a null timestamp are skipped.
    """
    stack_rows = [
        f"{time_col}, '{name}', string(`{name}`)"
        for time_col, fields in fields_by_time_col.items()
        for name in fields
    ]
    return (
        metrics.selectExpr(
            *by,
            f"symbol || '{KEY_SUFFIX}' AS metric_key",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (as_of_ms, metric_field, metric_value)",
        )
        .filter("as_of_ms IS NOT NULL")
        .drop("as_of_ms")
    )


def with_write_metadata(writes: DataFrame) -> DataFrame:
    """Add a write timestamp and ID to each row. ``writes`` must be unique by key and field."""
    now_ms = unix_millis(current_timestamp())
    return writes.withColumns(
        {"written_ms": now_ms, "write_id": xxhash64(*FIELD_KEY, now_ms)}
    ).select(*METRIC_WRITES_SCHEMA.names)


def compute_metric_writes(
    trades: DataFrame,
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the final cumulative, sliding and candle metric writes in batch, independently per ``by`` group."""
    fields_by_time_col = {
        "event_time": CUMULATIVE_FIELDS,
        "sliding_end_ms": SLIDING_FIELDS,
        "candle_end_ms": CANDLE_FIELDS,
    }
    return metrics_to_writes(
        compute_final_metrics(trades, windowing, by), fields_by_time_col, by
    )


def with_split_value(
    stored_fields: DataFrame, is_computed: Column | None = None
) -> DataFrame:
    """Add ``number_value`` for computed decimal fields and ``text_value`` for all others."""
    is_number = col("metric_field").isin(*DECIMAL_FIELDS)
    if is_computed is not None:
        is_number &= is_computed
    value = col("metric_value")
    return stored_fields.withColumns(
        {
            "text_value": when(~is_number, value),
            "number_value": when(is_number, value.try_cast("double")),
        }
    )
