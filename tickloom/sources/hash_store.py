"""A metric store that keeps the latest value of each metric in an external hash store such as Redis.

Executors connect to the store directly, using one connection per task and pipelined commands.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.operators.store import get_latest_writes
from tickloom.schemas import STRING, schema_of

_FIELDS_SCHEMA = schema_of(metric_key=STRING, metric_field=STRING, metric_value=STRING)


@dataclass(frozen=True)
class HashStore:
    """A hash-backed metric store. ``connect`` runs on executors and returns a ``redis.Redis``-compatible client.

    Hashes are unversioned, so the last write applied wins. This is safe for the metric job, which processes
    batches in order and can only retry its most recent batch.
    """

    connect: Callable[[], Any]
    commands_per_call: int = 1_000

    def upsert(self, writes: DataFrame, writer: str) -> None:
        """Set each field to its latest value in ``writes``, or delete the field if that value is null."""
        self.put(
            get_latest_writes(writes)
            .repartition("metric_key")
            .sortWithinPartitions("metric_key"),
            writer,
        )

    def put(self, writes: DataFrame, writer: str) -> None:
        """Apply ``writes`` like :meth:`upsert`, but without a shuffle. Requires at most one write per key and field.

        Consecutive writes to the same key are combined into one command, so readers never see a partial candle.
        """
        connect = self.connect
        chunk_size = self.commands_per_call

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            hashes = (
                (key, {field: value for _, field, value in group})
                for key, group in groupby(rows, itemgetter(0))
            )
            with closing(connect()) as client:
                for chunk in batched(hashes, chunk_size):
                    pipeline = client.pipeline(transaction=True)
                    for key, fields in chunk:
                        if updates := {
                            field: value
                            for field, value in fields.items()
                            if value is not None
                        }:
                            pipeline.hset(key, mapping=updates)
                        if fields_to_delete := fields.keys() - updates.keys():
                            pipeline.hdel(key, *fields_to_delete)
                    pipeline.execute()
            return iter(())

        writes.select(*_FIELDS_SCHEMA.names).mapInArrow(
            write_partition, _FIELDS_SCHEMA
        ).write.format("noop").mode("append").save()

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Fetch all fields for each distinct ``metric_key`` in ``keys``."""
        connect = self.connect
        chunk_size = self.commands_per_call
        columns = _FIELDS_SCHEMA.names

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with closing(connect()) as client:
                for chunk in batched(
                    (key for batch in batches for key in batch["metric_key"]),
                    chunk_size,
                ):
                    pipeline = client.pipeline(transaction=False)
                    for key in chunk:
                        pipeline.hgetall(key)
                    hashes = zip(chunk, pipeline.execute())
                    rows = [
                        (key, *entry)
                        for key, fields in hashes
                        for entry in fields.items()
                    ]
                    yield pd.DataFrame(rows, columns=columns)

        return (
            keys.select("metric_key")
            .distinct()
            .mapInPandas(fetch_partition, _FIELDS_SCHEMA)
        )


def open_redis_store(url: str) -> HashStore:
    """Return a store backed by the Redis database at ``url``. Requires the ``redis`` package on every node."""
    try:
        import redis
    except ImportError as error:
        raise RuntimeError(
            "Install the 'redis' package to use a redis:// store."
        ) from error
    return HashStore(partial(redis.Redis.from_url, url, decode_responses=True))
