"""Parquet tables written once per micro-batch, with a write cost that does not grow with table history.

Directories are named by batch ID range, so they can be located without listing the table. Compaction is tiered
and spans job restarts: every ten batches are compacted into one directory, then every ten of those, and so on.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.schemas import STRING, schema_of
from tickloom.sources.files import FileSystemClient
from tickloom.sources.versioned import COMMIT_MARKER, empty_dataframe

_FAN_IN = 10
_SPANS = [_FAN_IN**level for level in range(8)]
# Compaction targets small files and is not worth blocking the stream for above this size.
_MAX_COMPACTION_BYTES = 1 << 30

Reduction = Callable[[DataFrame], DataFrame]


class BatchTable:
    """Rows at ``path``. The table belongs to the saved progress of one query."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._files = FileSystemClient(spark, path)
        self._own: set[str] = set()
        self._merged_away: list[str] = []

    def has_batch(self, batch_id: int) -> bool:
        return any(self._find(batch_id - batch_id % span, span) for span in _SPANS)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._read(self._live_folders())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one of the two most recent batches. The result is empty if the batch has not been written."""
        directory = self._find(batch_id, 1)
        return self._read([directory] if directory else [])

    def append(
        self, df: DataFrame, batch_id: int, reduce: Reduction | None = None
    ) -> None:
        """Append a batch idempotently. If given, ``reduce`` is applied to the combined rows during compaction."""
        if (
            self.has_batch(batch_id + 1)
            or batch_id
            and not self.has_batch(batch_id - 1)
        ):
            raise ValueError(
                f"The table at {self.path} was not written under this query's saved progress."
            )
        self._write(df, batch_id, 1)
        if (batch_id + 1) % _FAN_IN == 0:
            self._merge(batch_id + 1, reduce)

    def hand_on(self, df: DataFrame, batch_id: int) -> None:
        """Write carry-over rows that only the next batch reads, via :meth:`read_batch`."""
        self._write(df, batch_id, 1)
        self._remove_own([self._find(batch_id - 2, 1)])

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer use, so a retention policy can expire them."""
        markers = self._files.glob(f"{self.path}/batches=*/*/{COMMIT_MARKER}")
        committed_dirs = {
            "/".join([self.path, *marker.split("/")[-3:-1]]) for marker in markers
        }
        return sorted(committed_dirs.difference(self._live_folders()))

    def _merge(self, end_batch: int, reduce: Reduction | None) -> None:
        # Delete the previous compaction's inputs, which were retained until now for in-flight readers.
        self._remove_own(self._merged_away)
        self._merged_away = []
        for span in (span for span in _SPANS[1:] if end_batch % span == 0):
            input_dirs = [
                self._find(start_batch, span // _FAN_IN)
                for start_batch in range(end_batch - span, end_batch, span // _FAN_IN)
            ]
            if (
                not all(input_dirs)
                or not reduce
                and sum(map(self._files.size, input_dirs)) > _MAX_COMPACTION_BYTES
            ):
                return
            self._write(
                (
                    reduce(self._read(input_dirs))
                    if reduce
                    else self._read(input_dirs).hint("rebalance")
                ),
                end_batch - span,
                span,
            )
            self._merged_away += input_dirs

    def _place(self, start_batch: int, span: int) -> str:
        return f"{self.path}/batches={start_batch:012d}-{start_batch + span - 1:012d}"

    def _find(self, start_batch: int, span: int) -> str | None:
        range_dir = self._place(start_batch, span)
        markers = self._files.glob(f"{range_dir}/*/{COMMIT_MARKER}")
        return f"{range_dir}/{markers[0].split('/')[-2]}" if markers else None

    def _write(self, df: DataFrame, start_batch: int, span: int) -> None:
        if not self._find(start_batch, span):
            attempt_dir = (
                f"{self._place(start_batch, span)}/attempt={uuid.uuid4().hex[:12]}"
            )
            is_first_attempt = not self._files.exists(self._place(start_batch, span))
            df.select(*self.schema.names).write.parquet(attempt_dir)
            self._files.touch(f"{attempt_dir}/{COMMIT_MARKER}")
            if is_first_attempt:
                self._own.add(attempt_dir)

    def _remove_own(self, directories: Sequence[str | None]) -> None:
        for directory in self._own.intersection(directories):
            self._files.remove_folder(directory.rpartition("/")[0])
            self._own.remove(directory)

    def _live_folders(self) -> list[str]:
        directories, start_batch = [], 0
        while True:
            candidates = (
                (self._find(start_batch, span), span)
                for span in reversed(_SPANS)
                if start_batch % span == 0
            )
            directory, span = next(
                (candidate for candidate in candidates if candidate[0]), (None, 0)
            )
            if not directory:
                return directories
            directories.append(directory)
            start_batch += span

    def _read(self, directories: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*directories)
            if directories
            else empty_dataframe(self.spark, self.schema)
        )


class QuarantiningTable(BatchTable):
    """A table that atomically commits a query's results with its quarantined input rows, which carry a ``reason``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema_of(schema, reason=STRING))

    def record(
        self, results_df: DataFrame, quarantined_df: DataFrame, batch_id: int
    ) -> None:
        self.append(
            results_df.unionByName(quarantined_df, allowMissingColumns=True), batch_id
        )

    def results(self) -> DataFrame:
        return self.read().filter("reason IS NULL").drop("reason")

    def set_aside(self) -> DataFrame:
        return self.read().filter("reason IS NOT NULL")
