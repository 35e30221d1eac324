"""Restore the metric store by replaying its write log or by recomputing metrics from the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.operators.metrics import DEFAULT_WINDOW_CONFIG, WindowConfig
from tickloom.operators.store import FIELD_KEY, compute_metric_writes
from tickloom.sources.metric_store import MetricStore, Store

LOG_WRITER = "log"
REBUILD_WRITER = "rebuild"


def load_store(writes: DataFrame, store: MetricStore) -> None:
    """Upsert a full write log into the store."""
    store.upsert(writes, LOG_WRITER)


def rebuild_store(
    trades: DataFrame, store: Store, windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
) -> None:
    """Recompute all 14 metrics from ``trades`` and overwrite the stored values."""
    writes = compute_metric_writes(trades, windowing)
    store.put(
        (
            _filter_unapplied_writes(writes, store)
            if isinstance(store, MetricStore)
            else writes
        ),
        REBUILD_WRITER,
    )


def _filter_unapplied_writes(writes: DataFrame, store: MetricStore) -> DataFrame:
    """Drop writes whose value is already in the store from an earlier rebuild."""
    stored = store.read().select(
        *FIELD_KEY, "writer", col("metric_value").alias("stored_value")
    )
    is_applied = f"stored_value <=> metric_value AND (writer IS NULL OR writer = '{REBUILD_WRITER}')"
    return writes.join(stored, list(FIELD_KEY), "left").filter(f"NOT ({is_applied})")
