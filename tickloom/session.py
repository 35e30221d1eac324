"""SparkSession defaults for the CLI, and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_SETTINGS_LOCK = RLock()

# On a local file system, Spark's default checkpoint file manager spawns several shell processes per file commit.
LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The service's queries together generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    app_name: str = "tickloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and parallelism are left to ``spark-submit``.

    In local mode, shuffles and streaming state use one partition per core unless configured explicitly.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_CONF, **(settings or {})})
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def disk_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings for RocksDB state, which spills to executor disks, unless a provider is already set."""
    if spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None):
        return {}
    return {
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }


def heap_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings for on-heap state, which commits faster with one row per symbol, unless a provider is set."""
    if spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None):
        return {}
    provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    return {f"{_STATE_STORE_PREFIX}.providerClass": provider}


def file_packing_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that pack a micro-batch's files into 16 MB partitions, omitting any already set.

    Otherwise Spark would launch a task per small file, and each task would write another small file downstream.
    """
    defaults = {
        "minPartitionNum": "1",
        "maxPartitionBytes": "16m",
        "openCostInBytes": "256k",
    }
    settings = {f"spark.sql.files.{name}": value for name, value in defaults.items()}
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit. A lock serializes concurrent use."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
