"""An upsert sink for continuously updated aggregates, such as running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickloom.operators.store import get_latest_rows
from tickloom.schemas import LONG, schema_of
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.runner import Streams


class RevisionTable:
    """The newest row of each key, as micro-batches revise it. It belongs to one query's saved progress."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 10,
    ):
        self.table = VersionedTable(spark, path, schema_of(schema, batch_id=LONG))
        self.keys = list(keys)
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch's revisions. Retries are safe because they write the same revisions."""
        if batch_id and batch_id % self.compact_every == 0:
            self.table.vacuum()
            self.table.replace(
                get_latest_rows(self.table.read(), self.keys, ["batch_id"])
            )
        # Do not skip retried batches: Spark commits aggregation state only when the batch is fully consumed.
        self.table.append(batch.withColumn("batch_id", lit(batch_id).cast("bigint")))

    def read(self) -> DataFrame:
        """Return the latest revision for each key."""
        return get_latest_rows(self.table.read(), self.keys, ["batch_id"]).drop(
            "batch_id"
        )


def start_revisions(
    streams: Streams, name: str, agg_df: DataFrame, keys: Sequence[str], path: str
) -> RevisionTable:
    """Start a query that writes a revision to ``path`` for each key of ``agg_df`` updated by a batch."""
    revisions = RevisionTable(streams.spark, path, agg_df.schema, keys)
    streams.start(
        name,
        agg_df.writeStream.outputMode("update").foreachBatch(revisions.write_batch),
    )
    return revisions
