"""Tests for the physical plan properties that jobs need to scale to very large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.support import T0, assert_rows_equal, trade
from tickloom.functions.epoch import DAY_MS, HOUR_MS
from tickloom.jobs.archive import load_trades
from tickloom.jobs.quarantine import Quarantine
from tickloom.operators import ordered
from tickloom.operators.clocks import clock_offsets
from tickloom.operators.screens import (
    select_relevant_writes,
    get_snapshots_as_of,
    with_screen_from_log,
)
from tickloom.plans.catalog import discover_queries
from tickloom.schemas import METRIC_WRITES_SCHEMA
from tickloom.session import using_settings
from tickloom.sources.tables import open_archive, read_table, table_path

QUERIES = discover_queries()
# Maximum shuffle count for each query whose returned plan covers all of its work.
SHUFFLE_COUNTS = {
    "trade_normalize": 0,
    "trade_record_decode": 0,
    "cumulative_metrics": 1,
    "clock_offsets": 1,
    "open_close_order_audit": 1,
    "approx_trade_quantiles": 1,
    "sliding_metrics": 2,
    "minute_candles": 2,
    "typed_snapshots": 2,
    "market_report": 2,
    "candle_rollups": 2,
    "top_movers": 2,
    "trend_streaks": 2,
    "realized_volatility": 2,
    "partition_throughput": 2,
    "record_key_audit": 2,
    "hourly_twap": 3,
}


def get_shuffled_columns(plan_text):
    """Return the input column names of each shuffle in a formatted plan."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_text, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan(spark, awkward_dir, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_query_runs_in_jvm_within_shuffle_limit(plan, name):
    operators = Counter(re.findall(r"^\(\d+\) (\w+)", plan(name), re.MULTILINE))
    assert operators["Scan"] and operators["Exchange"] <= SHUFFLE_COUNTS[name]
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operator)
    ]


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("trade_record_decode", "EqualTo(topic,crypto-trades)", "record_key"),
        ("counter_resets", "EqualTo(metric_field,trade_count)", None),
        ("top_movers", "GreaterThan(price,0.0)", "quantity"),
        ("sliding_metrics", "IsNotNull(event_time)", "trade_id"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan, name, pushed, unread):
    plan_text = plan(name)
    assert pushed in re.search("PushedFilters: .*", plan_text)[0]
    assert unread not in re.findall(
        r"(\w+):", re.search("ReadSchema: (.*)", plan_text)[1]
    )


def test_filters_on_parsed_fields_do_not_reparse_json(plan):
    assert plan("trade_normalize").count("from_json(StructField") == 1
    assert plan("record_key_audit").count("from_json(StructField") == 1


def test_latest_closed_windows_prunes_archive_partitions(
    spark, table, plan_of, tmp_path
):
    trades = [
        *(trade(hours * HOUR_MS + 90_000) for hours in range(8)),
        trade(90_000, "QUIET"),
        trade(8 * HOUR_MS - 1),
    ]
    archive = open_archive(spark, table_path(tmp_path, "trades"))
    load_trades(table(trades), archive, Quarantine(spark, str(tmp_path / "quarantine")))
    latest_windows = QUERIES["latest_closed_windows"](spark, str(tmp_path))
    expected_ends = [("QUIET", T0 + 150_000), ("AAA", T0 + 7 * HOUR_MS + 150_000)]
    assert_rows_equal(latest_windows.select("symbol", "sliding_end_ms"), expected_ends)
    for filter_type in ("PartitionFilters", "PushedFilters"):
        bounds = set(
            map(
                int,
                re.findall(
                    r"\b\d{13}\b",
                    re.search(f"{filter_type}: .*", plan_of(latest_windows))[0],
                ),
            )
        )
        assert bounds == {T0, T0 + HOUR_MS - 1, T0 + 7 * HOUR_MS, T0 + 8 * HOUR_MS - 1}


def test_unknown_fields_do_not_fan_out_per_lookup(spark, table):
    lookups = spark.range(3_000).selectExpr("'key' AS metric_key", "id AS as_of_ms")
    rows = [
        (n, ms, "key", f"unknown {n}", value)
        for n in range(10_000)
        for ms, value in ((1_000, "x"), (2_000, None))
    ]
    writes = table(
        [*rows, (0, 0, "unwatched", "volume", "1"), (0, 3_000, "key", "volume", "1")],
        METRIC_WRITES_SCHEMA,
    )
    assert select_relevant_writes(lookups, writes).count() == len(rows)
    assert_rows_equal(
        get_snapshots_as_of(lookups, writes).select("as_of_ms"),
        [(ms,) for ms in range(1_000, 2_000)],
    )


def test_screen_lookup_joins_polls_to_parsed_writes_in_one_shuffle(
    spark, awkward_dir, plan_of
):
    polls, probes, writes = (
        read_table(spark, awkward_dir, n)
        for n in ("polls", "clock_probes", "metric_writes")
    )
    plan_text = plan_of(with_screen_from_log(polls, clock_offsets(probes), writes))
    assert [
        "volume" in columns
        for columns in get_shuffled_columns(plan_text)
        if {"poll_id", "as_of_ms"} <= columns
    ] == [True]
    assert not any("trend" in columns for columns in get_shuffled_columns(plan_text))
    # Operators are listed in execution order.
    assert plan_text.rindex("RLIKE") < plan_text.rindex(") Window")


def test_markouts_shuffle_measured_trades_once(plan):
    shuffles = get_shuffled_columns(plan("trade_markouts"))
    assert [
        "later" in columns for columns in shuffles if "is_buyer_maker" in columns
    ] == [True]


def test_top_movers_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_movers"))


def test_running_aggregate_distributes_hot_key_across_partitions(spark):
    df = spark.range(T0, T0 + DAY_MS, 1_000).select(
        lit("hot").alias("key"), col("id").alias("time")
    )
    running_totals = ordered.with_running_aggregate(
        df, F.sum, {"total": lit(1)}, keys=["key"], order=["time"]
    )
    with using_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        partition_stats = (
            running_totals.groupBy(spark_partition_id())
            .agg(count("*"), F.max("total"))
            .collect()
        )
    assert max(size for _, size, _ in partition_stats) < 86_400 / 4
    assert max(total for _, _, total in partition_stats) == 86_400


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark, plan_of):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    counts = spark.range(5_000).groupBy((col("id") % 1_000).alias("key")).count()
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with using_settings(spark, skew_join_settings):
        joined = ordered.join_lookup_table(df, counts, ["key"])
        assert Counter(joined.toArrow()["count"].to_pylist()) == {5: 90_000}
    assert "skew=true" in plan_of(joined)
