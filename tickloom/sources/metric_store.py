"""Parquet-backed store for the latest value of each metric.

Writes are appended, and conflicts are resolved per key and field on read. A job's own writes are *direct*: as in a
hash store, the last one applied wins, so an incorrect stored timestamp can never block later updates to a field.
Logged writes are ordered by their own timestamp and id, so duplicates and arrival order do not affect the result.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tickloom.operators.store import (
    FIELD_KEY,
    WRITE_ORDER,
    get_latest_writes,
    with_write_metadata,
)
from tickloom.schemas import BOOLEAN, LONG, METRIC_WRITES_SCHEMA, STRING, schema_of
from tickloom.sources.versioned import VersionedTable
from tickloom.workspace import cached

_STORED_WRITES_SCHEMA = schema_of(
    METRIC_WRITES_SCHEMA, commit_no=LONG, is_direct=BOOLEAN, writer=STRING
)


class Store(Protocol):
    """Metric store interface used by the service, implemented by both the Parquet store and the hash store."""

    def put(self, writes: DataFrame, writer: str) -> None: ...

    def fetch(self, keys: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class LoggedStore:
    """Store wrapper that also appends each write and its timestamp to the ``metric_writes`` table at ``log_dir``."""

    store: Store
    log_dir: str

    def put(self, writes: DataFrame, writer: str) -> None:
        with cached(writes):
            self.store.put(writes, writer)
            with_write_metadata(writes).write.mode("append").parquet(
                f"{self.log_dir}/writer={writer}"
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        return self.store.fetch(keys)


def _resolve_write_conflicts(writes: DataFrame) -> DataFrame:
    """Return each field's latest direct write, unless the latest logged write was written and committed after it."""
    is_direct = col("is_direct").eqNullSafe(True)
    version = when(is_direct, col("commit_no")).alias("version")
    write = struct(
        version, *WRITE_ORDER, "commit_no", "metric_value", "is_direct", "writer"
    )
    logged_wins = "direct IS NULL OR logged.commit_no > direct.commit_no AND logged.written_ms > direct.written_ms"
    return (
        writes.groupBy(*FIELD_KEY)
        .agg(
            F.max(when(is_direct, write)).alias("direct"),
            F.max(when(~is_direct, write)).alias("logged"),
        )
        .withColumn("winner", expr(f"IF({logged_wins}, logged, direct)"))
        .select(*FIELD_KEY, "winner.*")
        .drop("version")
    )


class MetricStore:
    """Parquet metric store at ``path``. Concurrent jobs must use different ``writer`` names."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 10):
        open_table = partial(
            VersionedTable, spark, path, _STORED_WRITES_SCHEMA, ["writer"]
        )
        self.table = open_table()
        self.compact_every = compact_every
        # Use a separate table handle per writer so that each vacuums only its own files.
        self._handles: defaultdict[str, VersionedTable] = defaultdict(open_table)
        self._changes: dict[str, int] = {}

    def upsert(self, writes: DataFrame, writer: str) -> None:
        """Upsert logged writes (:data:`tickloom.schemas.METRIC_WRITES_SCHEMA`). A null value deletes its field."""
        self._append(get_latest_writes(writes), writer, is_direct=False)

    def put(self, writes: DataFrame, writer: str) -> None:
        """Overwrite fields unconditionally. Expects one ``metric_value`` per ``metric_key`` and ``metric_field``."""
        self._append(with_write_metadata(writes), writer, is_direct=True)

    def _append(self, writes: DataFrame, writer: str, is_direct: bool) -> None:
        if writer not in self._changes:
            # Count appends from previous runs so that jobs with many short runs still trigger compaction.
            self._changes[writer] = self.table.appends_to([writer])
        metadata = {
            "commit_no": lit(self.table.next_commit()).cast("bigint"),
            "is_direct": lit(is_direct),
        }
        self._handles[writer].append(
            writes.withColumns({**metadata, "writer": lit(writer)})
        )
        self._changes[writer] += 1
        if self._changes[writer] >= self.compact_every:
            self.compact(writer)

    def compact(self, writer: str) -> None:
        """Rewrite a writer's partition without its superseded writes.

        Tombstones are retained so that a late-arriving older write cannot restore a deleted field.
        Files superseded by this compaction are retained until the next one, for in-flight readers.
        """
        self.vacuum(writer)
        self._handles[writer].replace(
            _resolve_write_conflicts(self.table.read([(writer,)]))
        )
        self._changes[writer] = 0

    def vacuum(self, writer: str) -> None:
        """Delete files that ``writer`` wrote through this instance and that compaction has superseded."""
        self._handles[writer].vacuum()

    def read(self) -> DataFrame:
        """Return the current row for each key and field, excluding deleted fields."""
        return _resolve_write_conflicts(self.table.read()).filter(
            "metric_value IS NOT NULL"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the current field values for each ``metric_key`` in ``keys``."""
        matched = self.table.read().join(keys, "metric_key", "left_semi")
        return (
            _resolve_write_conflicts(matched)
            .filter("metric_value IS NOT NULL")
            .select(*FIELD_KEY, "metric_value")
        )
