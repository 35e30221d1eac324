"""Quarantine invalid batch input so that it can be inspected and reprocessed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tickloom.operators.frames import ACCEPTED, SKIPPED, parse_frames, rejected_frames
from tickloom.operators.records import (
    decode_records,
    select_rejected_records,
    valid_records,
    drop_valid_payloads,
)
from tickloom.schemas import (
    REJECTED_FRAMES_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    STRING,
    TRADES_SCHEMA,
    schema_of,
)
from tickloom.sources.versioned import VersionedTable
from tickloom.workspace import materialize

SCHEMAS_BY_KIND: dict[str, StructType] = {
    "frames": REJECTED_FRAMES_SCHEMA,
    "records": REJECTED_RECORDS_SCHEMA,
    "trades": schema_of(TRADES_SCHEMA, reason=STRING),
}


class Quarantine:
    """Stores rejected rows in one table per input kind. Reprocessing the same input adds no rows."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = {
            kind: VersionedTable(spark, f"{path}/{kind}", schema)
            for kind, schema in SCHEMAS_BY_KIND.items()
        }

    def read(self, kind: str) -> DataFrame:
        """Read the rejected ``frames``, ``records`` or ``trades`` in their original form, with a ``reason``."""
        return self._tables[kind].read()

    def screen_frames(self, frames: DataFrame) -> DataFrame:
        """Parse ``frames`` once, quarantine the rejected ones, and return all frames with their outcome."""
        text_if_rejected = when(
            ~col("outcome").isin(ACCEPTED, SKIPPED), col("frame_text")
        )
        parsed = materialize(
            parse_frames(frames).withColumn("frame_text", text_if_rejected),
            "parsed-frames",
        )
        self._add("frames", rejected_frames(parsed))
        return parsed.drop("frame_text")

    def screen_records(self, records: DataFrame) -> DataFrame:
        """Decode ``records`` once, quarantine the invalid ones, and return the valid ones."""
        decoded = materialize(
            drop_valid_payloads(decode_records(records)), "decoded-records"
        )
        self._add("records", select_rejected_records(decoded))
        return valid_records(decoded)

    def screen_trades(self, trades: DataFrame) -> DataFrame:
        """Quarantine trades with a null event time and return the rest."""
        self._add(
            "trades",
            trades.filter("event_time IS NULL").withColumn(
                "reason", lit("no_event_time")
            ),
        )
        return trades.filter("event_time IS NOT NULL")

    def _add(self, kind: str, rejected: DataFrame) -> None:
        table = self._tables[kind]
        rejected = rejected.select(*table.schema.names)
        table.append(rejected.exceptAll(table.read()) if table.exists() else rejected)
