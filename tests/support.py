"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import TRADE_TOPIC, TRADES_SCHEMA
from tickloom.sources.tables import TABLE_SCHEMAS, table_path

# 2026-06-30 00:00:00 UTC in epoch milliseconds. Test timestamps are offsets from this.
T0 = 1_782_777_600_000


def trade(
    ms, symbol="AAA", trade_id=None, price=1.0, quantity=1.0, is_buyer_maker=False
) -> tuple:
    """Build a trades table row timestamped ``ms`` milliseconds after T0."""
    event_time = None if ms is None else T0 + ms
    return (
        event_time,
        symbol,
        trade_id,
        float(price),
        float(quantity),
        event_time,
        is_buyer_maker,
    )


def frame_text(row: tuple, **changes) -> str:
    """Serialize a trade as an exchange JSON message, applying ``changes`` as field overrides."""
    event_time, symbol, trade_id, price, quantity, trade_time, is_buyer_maker = row
    message = {
        "e": "trade",
        "E": event_time,
        "s": symbol,
        "t": trade_id,
        "p": str(price),
        "q": str(quantity),
    }
    return json.dumps({**message, "T": trade_time, "m": is_buyer_maker, **changes})


def frames(texts: Iterable[str], first_id: int = 0) -> list[tuple]:
    return [
        (frame_id, 1, 1, T0 + frame_id, text)
        for frame_id, text in enumerate(texts, first_id)
    ]


def record(
    offset: int,
    value: tuple | bytes | None,
    topic=TRADE_TOPIC,
    partition=0,
    appended=None,
) -> tuple:
    """Build a broker log row from a trade or from raw bytes."""
    key = None
    if isinstance(value, tuple):
        key = value[1].encode()
        value = json.dumps(dict(zip(TRADES_SCHEMA.names, value))).encode()
    return (
        offset,
        topic,
        partition,
        T0 + (offset if appended is None else appended),
        key,
        value,
    )


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table to ``data_dir`` and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_stream_input(
    input_dir: Path, rows: Iterable[Sequence], schema: StructType
) -> None:
    """Atomically add one Parquet file to a streaming source directory."""
    input_dir.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(input_dir.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table(rows, schema), input_dir / f".{name}")
    (input_dir / f".{name}").rename(input_dir / name)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch runs but before it commits."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class ReadCounter:
    """Count the rows read from wrapped DataFrames. Rows are counted once per scan."""

    def __init__(self, spark: SparkSession):
        self.rows = spark.sparkContext.accumulator(0)

    def wrap(self, df: DataFrame) -> DataFrame:
        accumulator = self.rows

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return sorted row tuples, rounding floats in the sort key so floating-point noise does not affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
            for c in result.columns
        )
        result = zip(*(column.to_pylist() for column in columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.7e}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_rows_equal(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a relative tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=tolerance)
                if isinstance(a, float) and isinstance(b, int | float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)
