"""Tests that the block-parallel operators match a sequential pass over each key."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from tests.support import assert_rows_equal
from tickloom.operators import ordered
from tickloom.schemas import LONG, STRING, schema_of
from tickloom.session import using_settings

SCHEMA = schema_of(key=STRING, time=LONG, value=LONG)
RNG = random.Random(7)
SERIES = {
    key: [
        (key, time, RNG.randrange(-9, 9))
        for time in sorted(RNG.sample(range(-3_000_000, 3_000_000), size))
    ]
    for key, size in (("hot", 200), ("sparse", 4), ("single", 1))
}
ROWS = [row for rows in SERIES.values() for row in rows]


@pytest.mark.parametrize("block_size", [1, 250_000, 10**9])
def test_running_sums_and_previous_rows_are_independent_of_block_size(
    table, block_size
):
    window_args = {"keys": ["key"], "order": ["time"], "block_size": block_size}
    running_totals = ordered.with_running_aggregate(
        table(ROWS, SCHEMA), F.sum, {"total": col("value")}, **window_args
    )
    expected_totals = [
        (*row, total)
        for rows in SERIES.values()
        for row, total in zip(rows, accumulate(r[2] for r in rows))
    ]
    assert_rows_equal(running_totals, expected_totals)

    lagged = ordered.with_previous_row(table(ROWS, SCHEMA), **window_args).select(
        "key", "time", "previous.value"
    )
    expected_lags = [
        (*row[:2], value)
        for rows in SERIES.values()
        for row, value in zip(rows, [None] + [r[2] for r in rows])
    ]
    assert_rows_equal(lagged, expected_lags)


def test_deduplicate_splits_skewed_timestamp_into_ordered_blocks(table):
    skewed_rows = [("hot", 0, value) for value in RNG.sample(range(10**15), 600)]
    df = table(ROWS + skewed_rows + [skewed_rows[0]] * 600, SCHEMA)
    actual = ordered.deduplicate_in_blocks(
        df, keys=["key"], order=["time", "value"], block_size=1_000, max_rows=100
    )
    actual = sorted(actual.collect())
    assert [row[:3] for row in actual] == sorted(ROWS + skewed_rows)
    blocks = [row.block for row in actual if row.key == "hot"]
    assert blocks == sorted(blocks) and max(Counter(blocks).values()) <= 100


def test_as_of_join_matches_latest_event_with_unbounded_lookback(table):
    requests = [
        (key, time + shift) for key, time, _ in ROWS for shift in (-1, 0, 0, 10**8)
    ] + [("unknown", 0)]
    joined = ordered.as_of_join(
        table(requests, schema_of(key=STRING, asked=LONG)),
        table(ROWS, SCHEMA),
        {"newest": struct("time", "value")},
        keys=["key"],
        request_time="asked",
        event_time="time",
    )

    def get_value_as_of(key, request_time):
        return max(
            (row for row in SERIES.get(key, []) if row[1] <= request_time),
            default=(None,) * 3,
        )[2]

    assert_rows_equal(
        joined.select("key", "asked", "newest.value"),
        [(*request, get_value_as_of(*request)) for request in requests],
    )


def test_as_of_join_distributes_skewed_block_across_partitions(spark, table):
    events = table(
        [("hot", -3_000_000, 1), ("hot", 500, 3), ("hot", 500, 2), ("hot", 900, 4)],
        SCHEMA,
    )
    requests = spark.range(0, 4_000, 1, 8).selectExpr(
        "'hot' AS key", "IF(id % 2 = 0, 500, id % 1000) AS asked"
    )
    event_columns = {"newest": struct("time", "value")}
    joined = ordered.as_of_join(
        requests,
        events,
        event_columns,
        keys=["key"],
        request_time="asked",
        event_time="time",
        max_rows=100,
    )
    with using_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        rows = joined.select(
            "asked", "newest.value", spark_partition_id().alias("task")
        ).collect()
    expected = {
        (ms, 1 if ms < 500 else 3 if ms < 900 else 4): 4 for ms in range(1, 1_000, 2)
    } | {(500, 3): 2_000}
    assert Counter((row.asked, row.value) for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < 4_000 / 3


def test_as_of_join_does_not_match_null_key_or_time(table):
    joined = ordered.as_of_join(
        table([(None, 5), ("a", None), ("a", 5)], schema_of(key=STRING, asked=LONG)),
        table([(None, 1, 1), ("a", None, 2), ("a", 1, 3)], SCHEMA),
        {"newest": struct("time", "value")},
        keys=["key"],
        request_time="asked",
        event_time="time",
    )
    assert_rows_equal(
        joined.select("key", "asked", "newest.value"),
        [(None, 5, None), ("a", None, None), ("a", 5, 3)],
    )


def test_exact_percentiles_use_nearest_rank(table):
    percentiles = {"least": 0, "median": 50, "p95": 95, "greatest": 100}
    actual = ordered.exact_percentiles(
        table(ROWS + ROWS[:50], SCHEMA), ["key"], "time", percentiles
    )
    expected = []
    for key in SERIES:
        values = sorted(row[1] for row in ROWS + ROWS[:50] if row[0] == key)
        expected.append(
            (
                key,
                *[
                    values[max(0, (len(values) * p + 99) // 100 - 1)]
                    for p in percentiles.values()
                ],
            )
        )
    assert_rows_equal(actual, expected)
