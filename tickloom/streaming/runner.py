"""Start, monitor and stop the queries of a streaming job as a group."""

import logging
import time
import uuid
from collections.abc import Mapping
from math import ceil
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import LOCAL_CHECKPOINT_CONF, file_packing_conf, using_settings
from tickloom.sources.files import FileSystemClient

log = logging.getLogger(__name__)

# Spark retains progress for only the last 100 batches of a query, so collect dropped-row counts before they expire.
_REPORT_INTERVAL_SEC = 15

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class Streams:
    """A group of streaming queries, each checkpointed to its own directory under ``progress_dir``.

    With a trigger ``interval``, such as ``"1 second"``, the queries run indefinitely. Without one, they process
    the available input and stop. A new group using the same directory resumes from the checkpoints.
    Exiting a ``with`` block waits for the queries to terminate; if one fails, the others are stopped.

    ``relaxed_interval`` sets a separate trigger interval for non-urgent queries to reduce contention with urgent ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress_dir: str,
        interval: str | None = None,
        settings: Mapping[str, str] | None = None,
        relaxed_interval: str | None = None,
    ):
        self.spark = spark
        self.progress_dir = progress_dir
        self.interval = interval
        self.relaxed_interval = relaxed_interval
        self.settings = {
            **(
                LOCAL_CHECKPOINT_CONF
                if FileSystemClient(spark, progress_dir).is_local
                else {}
            ),
            **(settings or {}),
        }
        self._file_settings = file_packing_conf(spark) if interval else {}
        self.queries: dict[str, StreamingQuery] = {}
        self._reported_batch: dict[str, int] = {}
        self._dropped = 0

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
        is_urgent: bool = False,
    ) -> None:
        """Start a query from ``writer``. ``settings`` apply only to this query; the session config is restored."""
        if name in self.queries:
            raise ValueError(
                f"Two queries named {name!r} would share their saved progress."
            )
        interval = (
            self.interval if is_urgent else self.relaxed_interval or self.interval
        )
        trigger = (
            {"processingTime": interval} if self.interval else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.progress_dir}/{name}"
        )
        with using_settings(self.spark, {**self.settings, **(settings or {})}):
            self.queries[name] = writer.queryName(
                f"{name}-{uuid.uuid4().hex[:8]}"
            ).start()

    def append(
        self,
        name: str,
        df: DataFrame,
        path: str,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Start appending ``df`` to the Parquet table at ``path`` with exactly-once semantics."""
        self.start(
            name, df.writeStream.format("parquet").option("path", path), settings
        )

    def share_of_partitions(self, share: float) -> dict[str, str]:
        """Return the config giving a query a ``share`` of the shuffle partitions. Checkpointed state keeps its count."""
        return {
            SHUFFLE_PARTITIONS_KEY: str(
                ceil(
                    share
                    * int(
                        self.settings.get(SHUFFLE_PARTITIONS_KEY)
                        or self.spark.conf.get(SHUFFLE_PARTITIONS_KEY)
                    )
                )
            )
        }

    def end_stage(self) -> None:
        """Wait for the upstream stage in an ``availableNow`` run. Call before starting a stage that reads its output."""
        if not self.interval:
            self.wait()

    def catch_up(self, *names: str) -> None:
        """Block until each named query (all by default), in order, has processed its available input."""
        for name in names or self.queries:
            self.queries[name].processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate, logging dropped late updates. Raise as soon as a query fails."""
        active_queries, next_report_time = (
            list(self.queries.values()),
            time.monotonic() + _REPORT_INTERVAL_SEC,
        )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            if not active_queries or time.monotonic() >= next_report_time:
                self._report_losses()
                next_report_time = time.monotonic() + _REPORT_INTERVAL_SEC

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def dropped_as_late(self) -> int:
        """Return the number of state updates dropped by the watermark across all queries."""
        self._report_losses()
        return self._dropped

    def _report_losses(self) -> None:
        for name, query in self.queries.items():
            last_progress = query.lastProgress
            if last_progress is None or "watermark" not in last_progress.eventTime:
                continue
            for progress in query.recentProgress:
                dropped_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if dropped_count and progress.batchId > self._reported_batch.get(
                    name, -1
                ):
                    log.warning(
                        "Batch %d of %s dropped %d updates as late.",
                        progress.batchId,
                        name,
                        dropped_count,
                    )
                    self._reported_batch[name] = progress.batchId
                    self._dropped += dropped_count

    def __enter__(self) -> "Streams":
        # File sources read config from their original session, not the query's clone, so set these for the whole block.
        for key, value in self._file_settings.items():
            self.spark.conf.set(key, value)
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            if error is None:
                self.wait()
        finally:
            for key in self._file_settings:
                self.spark.conf.unset(key)
            self.stop()
