"""A versioned Parquet table with atomic commits, so a failed job cannot corrupt it.

Overwriting a partition in place deletes the old files before the new ones exist. Instead, each change
is a regular Spark write to a new ``commit=...`` directory, which becomes visible once it has a marker file.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickloom.sources.files import FileSystemClient

COMMIT_MARKER = "_COMMITTED"
# Spark's placeholder for null in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each partition is identified by its partition column values: dates, integers or strings that need no escaping.
Partitions = Iterable[Sequence[object]]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


class VersionedTable:
    """Table at ``path``, partitioned by ``partition_by``. Each partition supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._files = FileSystemClient(spark, path)
        self._own_commits: set[str] = set()

    def exists(self) -> bool:
        return bool(self._commits())

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of the table or the given ``partitions``. Later commits do not affect the result."""
        live_dirs = self._live_folders()
        if partitions is not None:
            partition_dirs = set(map(self._partition_folder, partitions))
            live_dirs = [
                directory
                for directory in live_dirs
                if directory.partition("/")[2] in partition_dirs
            ]
        return self._read(live_dirs)

    def append(self, df: DataFrame) -> None:
        self._commit("append", df, ())

    def replace(self, df: DataFrame, partitions: Partitions = ()) -> None:
        """Overwrite every partition present in ``df``, plus ``partitions``, which may end up empty."""
        self._commit("replace", df, partitions)

    def next_commit(self) -> int:
        """Return a commit number higher than any used so far."""
        commit_dirs = self._files.glob(f"{self.path}/commit=*")
        return (
            int(commit_dirs[-1].rpartition("commit=")[2].partition("-")[0]) + 1
            if commit_dirs
            else 1
        )

    def appends_to(self, partition: Sequence[object]) -> int:
        """Count the append commits to a partition since it was last replaced."""
        suffix = f"/{self._partition_folder(partition)}"
        return sum(
            "-append-" in directory and directory.endswith(suffix)
            for directory in self._live_folders()
        )

    def superseded(self) -> list[str]:
        """List commit directories outside the current snapshot, which a retention policy can expire."""
        # List commits first so that a concurrent commit is not mistaken for a superseded one.
        commits = self._commits()
        live_commits = {
            directory.partition("/")[0] for directory in self._live_folders()
        }
        return [f"{self.path}/{name}" for name in commits if name not in live_commits]

    def vacuum(self) -> None:
        """Delete superseded commit directories, but only those written by this instance."""
        for commit_dir in self._own_commits.intersection(self.superseded()):
            self._files.remove_folder(commit_dir)
            self._own_commits.discard(commit_dir)

    def _read(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/{directory}" for directory in directories]
        ).select(*self.schema.names)

    def _commit(self, action: str, df: DataFrame, partitions: Partitions) -> None:
        commit_dir = f"{self.path}/commit={self.next_commit():012d}-{action}-{uuid.uuid4().hex[:12]}"
        df.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(
            commit_dir
        )
        for values in partitions:
            self._files.make_folder(f"{commit_dir}/{self._partition_folder(values)}")
        self._files.touch(f"{commit_dir}/{COMMIT_MARKER}")
        self._own_commits.add(commit_dir)

    def _partition_folder(self, values: Sequence[object]) -> str:
        path_values = (_NULL_PARTITION if value is None else value for value in values)
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, path_values, strict=True)
        )

    def _commits(self) -> list[str]:
        markers = self._files.glob(f"{self.path}/commit=*/{COMMIT_MARKER}")
        return [marker.split("/")[-2] for marker in markers]

    def _live_folders(self) -> list[str]:
        """List each partition's directories from its latest replace commit onwards."""
        committed = set(self._commits())
        levels = ["commit=*", *(f"{name}=*" for name in self.partition_by)]
        dirs_by_partition: dict[tuple[str, ...], list[str]] = {}
        for directory in self._files.glob("/".join([self.path, *levels])):
            commit, *partition = directory.split("/")[-len(levels) :]
            if commit in committed:
                previous_dirs = (
                    []
                    if "-replace-" in commit
                    else dirs_by_partition.get(tuple(partition), [])
                )
                dirs_by_partition[tuple(partition)] = [
                    *previous_dirs,
                    "/".join([commit, *partition]),
                ]
        return [
            directory
            for directories in dirs_by_partition.values()
            for directory in directories
        ]
