"""Order-dependent operators that stay parallel under key skew.

``Window.partitionBy(key)`` sends all rows for a key to one task. These operators instead split each key's
rows into ordered blocks. Each block is one window partition and gets the state of preceding blocks from a
summary with one row per block: a two-level prefix scan (Blelloch, 1990).
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.epoch import MINUTE_MS, floor_to
from tickloom.workspace import materialize

# A block holds at most 600,000 rows when rows are unique per key and millisecond.
TIME_BLOCK_MS = 10 * MINUTE_MS
ROWS_PER_BLOCK = 600_000


def count_rows_per_block(
    rows: DataFrame, keys: Sequence[str], time_col: str, block_size: int = TIME_BLOCK_MS
) -> DataFrame:
    """Return the row ``count``, ``first_time`` and ``last_time`` per ``keys`` and block of ``time_col``."""
    return rows.groupBy(*keys, floor_to(time_col, block_size).alias("_block")).agg(
        count("*").alias("count"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    )


def deduplicate_in_blocks(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block_size: int,
    max_rows: int = ROWS_PER_BLOCK,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate on ``keys`` and ``order``, partitioning by the keys and a ``block`` that increases with ``order``.

    Use this when any number of rows may share a timestamp. Blocks are ranges of ``block_size`` values of
    the first order column. Rows are counted per key and block to find blocks larger than ``max_rows``. Only
    those blocks are materialized, after being deduplicated and range-partitioned into roughly equal splits.
    The keys and the first order column must not be null. Pass ``counts`` from :func:`count_rows_per_block`
    to avoid recounting.
    """
    bucketed = rows.withColumn("_range", floor_to(order[0], block_size))
    range_keys = [*keys, "_range"]
    counts = (
        count_rows_per_block(rows, keys, order[0], block_size)
        if counts is None
        else counts
    )
    skewed_blocks = counts.withColumnRenamed("_block", "_range").filter(
        col("count") > max_rows
    )
    blocked = bucketed.withColumnRenamed("_range", "block")
    if skewed_row_count := skewed_blocks.agg(F.sum("count")).first()[0]:
        skewed_blocks = materialize(skewed_blocks.select(*range_keys), "crowded-blocks")
        num_splits = 2 * ceil(skewed_row_count / max_rows)
        splits = (
            bucketed.join(skewed_blocks, range_keys, "semi")
            .distinct()
            .repartitionByRange(num_splits, *keys, *order)
        )
        blocked = (
            materialize(splits.withColumn("_part", spark_partition_id()), "even-blocks")
            .unionByName(
                bucketed.join(skewed_blocks, range_keys, "anti").withColumn(
                    "_part", lit(0)
                )
            )
            .select(
                *rows.columns,
                expr(f"(_range div {block_size}) * {num_splits} + _part AS block"),
            )
        )
    # A join on these columns would push this filter into only one branch, preventing shuffle reuse.
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "block"))
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    is_duplicate = reduce(
        and_, (col(name).eqNullSafe(lag(name).over(block_window)) for name in order)
    )
    return (
        blocked.filter(keys_not_null)
        .withColumn("_is_copy", is_duplicate)
        .filter("NOT _is_copy")
        .drop("_is_copy")
    )


def with_running_aggregate(
    rows: DataFrame,
    agg_func: Callable[[str], Column],
    columns: Mapping[str, Column],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block_size: int = TIME_BLOCK_MS,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running aggregate of each of ``columns``, partitioned by ``keys`` and sorted by ``order``.

    ``agg_func`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``. Blocks are
    ranges of ``block_size`` values of the first order column, which must be a non-null integer.
    If ``inclusive`` is false, the aggregate covers only preceding rows.
    """
    blocked = rows.withColumns({"_block": floor_to(order[0], block_size), **columns})
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        blocked.groupBy(*keys, "_block")
        .agg(*[agg_func(name).alias(name) for name in columns])
        .withColumns(
            {
                "_carried": lit(True),
                **{name: agg_func(name).over(prefix_window) for name in columns},
            }
        )
    )
    # Prepend the aggregate of preceding blocks to each block as an extra row to avoid a join.
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        blocked.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in columns})
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )


def with_previous_row(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block_size: int = TIME_BLOCK_MS,
) -> DataFrame:
    """Add a ``previous`` struct holding the key's preceding row. ``order`` must be unique within a key."""
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    columns = {"previous": struct(*order, *value_columns)}
    return with_running_aggregate(
        rows,
        F.max,
        columns,
        keys=keys,
        order=order,
        block_size=block_size,
        inclusive=False,
    )


def join_lookup_table(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to an aggregated ``lookup`` table with one or a few rows per key.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution splits the skewed
    partitions of ``rows``, but only if both sides come directly from a shuffle. An aggregate on the join
    keys would propagate its own partitioning instead, so the lookup table is rebalanced first.
    """
    return rows.join(lookup.hint("rebalance"), list(keys), how)


def as_of_join(
    requests: DataFrame,
    events: DataFrame,
    values: Mapping[str, Column],
    *,
    keys: Sequence[str],
    request_time: str,
    event_time: str,
    max_rows: int = ROWS_PER_BLOCK,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join each request, including duplicates, to the latest of each of ``values`` at or before its time.

    Each value is a struct that starts with the event time and any tie-breakers, or null if the event
    does not update it. Requests with a null key or time get null values.

    Events are reduced to one row per key and millisecond, unioned with the requests and forward-filled in
    one scan, so each request is shuffled once and no results are joined back. Blocks with more than
    ``max_rows`` requests are salted into splits of about that size, with their events replicated to each.
    Pass ``counts`` from :func:`count_rows_per_block`, computed on the same requests, to avoid an extra scan.
    """
    block_keys = [*keys, "_block"]
    block = floor_to(request_time, TIME_BLOCK_MS)
    keys_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in block_keys))
    latest_values = [F.max(name).alias(name) for name in values]
    tagged_requests = requests.withColumns({"_block": block, "_is_request": lit(True)})
    # Events may already be partitioned by key alone, which would leave all blocks of a hot key in one task.
    reduced_events = (
        events.select(
            *keys,
            col(event_time).alias(request_time),
            *[v.alias(name) for name, v in values.items()],
        )
        .groupBy(*keys, block.alias("_block"), request_time)
        .agg(*latest_values)
        .repartition(*block_keys)
    )
    counts = (
        count_rows_per_block(requests, keys, request_time) if counts is None else counts
    )
    split_counts = counts.filter(keys_not_null).select(
        *block_keys, F.ceil(col("count") / max_rows).alias("_parts")
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The state from preceding blocks becomes a synthetic event whose timestamp sorts first in the block.
    block_prefixes = (
        reduced_events.groupBy(*block_keys)
        .agg(F.max(request_time).alias(request_time), *latest_values)
        .join(split_counts, block_keys, "full")
        .withColumns(
            {name: F.max(name).over(prefix_window) for name in (request_time, *values)}
        )
        .filter("_parts IS NOT NULL")
    )

    # Safe to broadcast: this has fewer than one row per ``max_rows`` requests.
    skewed_blocks = broadcast(split_counts.filter("_parts > 1"))
    num_splits = coalesce("_parts", lit(1))
    salted_requests = tagged_requests.join(
        skewed_blocks, block_keys, "left"
    ).withColumn(
        "_part", pmod(xxhash64(spark_partition_id(), request_time), num_splits)
    )
    replicated_events = (
        reduced_events.join(skewed_blocks, block_keys, "left")
        .unionByName(block_prefixes, allowMissingColumns=True)
        .withColumn("_part", explode(sequence(lit(0), num_splits - 1)))
    )
    running_window = (
        Window.partitionBy(*block_keys, "_part")
        .orderBy(request_time, "_is_request")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_requests.unionByName(replicated_events, allowMissingColumns=True)
        .withColumns({name: F.max(name).over(running_window) for name in values})
        .filter("_is_request")
        .select(
            *requests.columns,
            *[when(keys_not_null, col(name)).alias(name) for name in values],
        )
    )


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer column per key, without collecting a key's values.

    ``extra_aggs`` are evaluated over the histogram, which has one row per value with its count in ``rows``.
    """
    counts = rows.groupBy(*keys, value_col).agg(count("*").alias("rows"))
    ranked = with_running_aggregate(
        counts, F.sum, {"_rank": col("rows")}, keys=keys, order=[value_col]
    )
    totals = counts.groupBy(*keys).agg(F.sum("rows").alias("_total"))
    percentiles = [
        F.min(when(expr(f"_rank * 100 >= _total * {percent}"), col(value_col))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return (
        join_lookup_table(ranked, totals, keys)
        .groupBy(*keys)
        .agg(*percentiles, *extra_aggs)
    )
